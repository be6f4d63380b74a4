"""The full refresh: crawl extraction, listing processing and the store import.

Three stages run in order, each optional, and they talk to each other
only through what they store below the output folder:

1. ``crawl``: stored result pages -> the raw history (``raw/records``,
   partitioned by run, plus ``raw/manifest``).
2. ``process``: the raw history -> a new version of the processed set.
   The raw history is the ``raw_listings`` table, and for runs that it
   lacks the records that the crawl extracted from their pages.
3. ``load``: the newest processed set -> a new version of the store,
   which starts from the store tables of the data folder.

A stage that finds nothing to work on is reported and does not stop the
run; an empty processing run publishes nothing, and the load then uses
only a processed set published by this refresh's own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.plans import crawl as C
from leadsmith.plans import listings as L
from leadsmith.plans import store as P
from leadsmith.plans.common import AS_OF, output_root, run_time, sub
from leadsmith.sources import store
from leadsmith.sources.tables import read_table


def raw_history(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    raw = L.raw_listings(spark, data_dir)
    if not store.path_exists(spark, sub(root, "raw", "manifest")):
        return raw
    crawled = C.current_records(spark, sub(root, "raw")).select("run_id", "seq", "record")
    return raw.unionByName(crawled.join(raw.select("run_id").distinct(), "run_id", "left_anti"))


def run_full_refresh(spark: SparkSession, data_dir: str, crawl: bool = True, process: bool = True,
                     load: bool = True, run_ts: str | None = AS_OF, out: str | None = None) -> DataFrame:
    """Run the chosen stages; one summary row per stage."""
    root = output_root(spark, "full_refresh", out)
    ts = run_time(run_ts)
    summary = []
    if crawl:
        manifest = C.write_snapshot(spark, read_table(spark, data_dir, "scrape_runs"),
                                    C.stored_page_facts(spark, data_dir), sub(root, "raw"))
        n = manifest.agg(F.coalesce(F.sum("total_results"), F.lit(0))).first()[0]
        summary.append(("crawl", "done", int(n)))
    else:
        summary.append(("crawl", "skipped", 0))
    if process:
        run = L.run_listing_job(spark, raw_history(spark, data_dir, root), sub(root, "processed"), ts,
                                source="raw history")
        summary.append(("process", "done" if run.version else "empty", run.counts["written"]))
    else:
        summary.append(("process", "skipped", 0))
    if load:
        processed = store.read_latest(spark, sub(root, "processed"), "processed")
        if processed is None:
            summary.append(("load", "no processed set", 0))
        else:
            imported = P.run_import(spark, processed, sub(root, "store"), data_dir, ts)
            summary.append(("load", "done", imported.imported))
    else:
        summary.append(("load", "skipped", 0))
    return spark.createDataFrame(summary, "stage string, status string, rows long")
