"""The listing job: raw listing elements to a processed contractor set.

``raw_listings`` holds one row per element of a crawl run's record list,
``(run_id, seq, record)``, where ``record`` is the element's JSON text.
The job parses every element, quarantines what is not a JSON object,
cleans and scores the records, keeps the best record per contractor id,
enriches it and publishes the processed set.

Plan shape: parsing, cleaning and enrichment are narrow expressions fused
into whole-stage code generation.  The processed set needs one shuffle,
on ``id``, to keep the best record; the ``row_number() == 1`` filter lets
Spark cut every id down to one row per map task before the exchange, so
a chain firm with a large share of all rows costs no more shuffle than
any other.  Repeated deliveries of an element are identical rows, so
that choice absorbs them too; element-level outputs drop them with a
shuffle on ``(run_id, seq)``.

Each function named after a query takes ``(spark, data_dir)`` and reads
the tables of ``data_dir``; the operators it uses take DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from leadsmith.functions.text import strip_ws, utc_timestamp
from leadsmith.operators import enrich as E
from leadsmith.operators import monitoring
from leadsmith.operators import records as R
from leadsmith.plans.common import AS_OF, output_root, run_time, sub
from leadsmith.sources import store
from leadsmith.sources.tables import read_table


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings", spread_out=True).select("run_id", "seq", "record")


def _elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct elements with their parse status (copies of an element count once)."""
    return R.with_parsed(R.distinct_elements(raw_listings(spark, data_dir)))


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.extract_fields(_elements(spark, data_dir))


# --- element-level queries ----------------------------------------------------

def parse_listing_elements(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Status of every distinct element; rejects are written to quarantine."""
    root = output_root(spark, "parse_listing_elements", out)
    parsed = _elements(spark, data_dir)
    R.rejects(parsed).write.mode("overwrite").parquet(sub(root, "quarantine"))
    return parsed.select("run_id", "seq", "status", "reason")


def coerce_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("run_id", "seq", "rating")


def coerce_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("run_id", "seq", "certifications")


def split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fields(spark, data_dir)
    city, state = R.split_address(F.col("_raw_address"))
    return f.select("run_id", "seq", city.alias("city"), state.alias("state"))


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fields(spark, data_dir)
    return f.select("run_id", "seq", *[R.null_if_sentinel(F.col("_raw_" + n)).alias(n) for n in R.TEXT_FIELDS])


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).select("run_id", "seq", "id")


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).select("run_id", "seq", "data_quality_score")


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = R.objects(_elements(spark, data_dir))
    return parsed.select("run_id", "seq", R.valid_required(F.col(R.VALUE)).alias("valid"))


def clean_rows(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF) -> DataFrame:
    """Cleaned records, one per distinct element that is a JSON object (lazy)."""
    return R.clean(_elements(spark, data_dir), run_time(run_ts))


def clean_records(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                  out: str | None = None) -> DataFrame:
    """Cleaned records, with rejects quarantined and stage counts recorded.

    Writes ``quarantine`` (rejects with text and reason), ``records`` and a
    one-row ``counts`` table (read, rejected, cleaned) below the output
    folder and returns the written records.
    """
    root = output_root(spark, "clean_records", out)
    parsed = _elements(spark, data_dir)
    R.rejects(parsed).write.mode("overwrite").parquet(sub(root, "quarantine"))
    obs = Observation("clean_records")
    observed = parsed.observe(
        obs, F.count(F.lit(1)).alias("read"), F.count_if(F.col("status") == "reject").alias("rejected"),
    )
    R.clean(observed, run_time(run_ts)).write.mode("overwrite").parquet(sub(root, "records"))
    m = obs.get
    spark.createDataFrame(
        [(int(m["read"]), int(m["rejected"]), int(m["read"]) - int(m["rejected"]))],
        "read long, rejected long, cleaned long",
    ).write.mode("overwrite").parquet(sub(root, "counts"))
    return spark.read.parquet(sub(root, "records"))


# Example conversions for the records' named fields; any Column -> Column works.
EXAMPLE_FIELD_PROCESSORS = {
    "name": strip_ws,
    "phone": lambda c: F.regexp_replace(c, r"[^0-9+]", ""),
    "website": F.lower,
    "rating": lambda c: F.round(c, 1),
}


def field_processors(spark: SparkSession, data_dir: str, processors=None) -> DataFrame:
    """Cleaned records after the configured field conversions (NULLs pass through)."""
    procs = processors if processors is not None else EXAMPLE_FIELD_PROCESSORS
    cleaned = clean_rows(spark, data_dir)
    return R.apply_field_processors(cleaned, procs).select("run_id", "seq", *procs.keys())


# --- record-level jobs -------------------------------------------------------

def best_records(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF) -> DataFrame:
    """Best cleaned record per id.

    Repeated deliveries of an element are identical rows, so they need no
    separate de-duplication here: the best-row choice keeps one of them.
    """
    return best_of(raw_listings(spark, data_dir), run_time(run_ts))


def best_of(raw: DataFrame, ts: Column) -> DataFrame:
    """Best cleaned record per id of raw elements.

    City and state follow from the address, so they are set on the chosen
    records only and cross no shuffle.
    """
    city, state = R.split_address(F.col("address"))
    return E.dedup_best(R.clean(R.with_parsed(raw), ts)).withColumns({"city": city, "state": state})


def dedup_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_records(spark, data_dir)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.enrich(clean_rows(spark, data_dir))


def estimate_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select("run_id", "seq", "estimated_size")


def tag_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select("run_id", "seq", "services")


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select("run_id", "seq", "high_value_prospect")


def enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def processed_rows(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF) -> DataFrame:
    """The processed contractor set as a lazy plan (nothing is written)."""
    return E.enrich(best_records(spark, data_dir, run_ts))


@dataclass
class ListingRun:
    """Outcome of one listing job run."""

    root: str
    version: str | None
    counts: dict[str, int]

    def processed(self, spark: SparkSession) -> DataFrame | None:
        return store.read_latest(spark, self.root, "processed")


def element_status(raw: DataFrame) -> DataFrame:
    """One row per distinct element: status, reason, and the text of rejects only.

    Only keys, status and reject texts cross the shuffle that drops
    repeated deliveries; the record texts of good elements never do.
    """
    parsed = R.with_parsed(raw)
    return parsed.select(
        "run_id", "seq", "status", "reason",
        F.when(F.col("status") == "reject", F.col("record")).alias("record"),
    ).dropDuplicates(["run_id", "seq"])


def run_listing_job(spark: SparkSession, raw: DataFrame, root: str, run_ts=None,
                    source: str = "raw_listings") -> ListingRun:
    """Parse, clean, deduplicate, enrich and publish one processed set.

    Two passes over the input.  The first finds the status of every
    distinct element, counts them on the way and writes the rejects, with
    their text, to the quarantine.  The second cleans the
    elements and keeps the best record per id; repeated deliveries are
    identical rows, so the best-row choice absorbs them without a
    shuffle of the raw texts.  The new ``processed`` version is published
    (with a manifest row of process time, record count and source) only
    when it holds rows, so an input without any record leaves the
    previous set in place.
    """
    ts = run_ts if run_ts is not None else F.current_timestamp()
    version = store.new_version()
    o_in = Observation("elements")
    status = element_status(raw).observe(
        o_in, F.count(F.lit(1)).alias("read"), F.count_if(F.col("status") == "reject").alias("rejected"))
    status.filter(F.col("status") == "reject").select("run_id", "seq", "record", "reason").write.mode(
        "overwrite").parquet(sub(root, "quarantine", "version=" + version))
    totals = o_in.get

    o_out = Observation("written")
    processed = E.enrich(best_of(raw, ts)).observe(
        o_out, F.count(F.lit(1)).alias("written"))
    processed.write.mode("overwrite").parquet(store.table_path(root, version, "processed"))
    counts = {"read": int(totals["read"]), "rejected": int(totals["rejected"])}
    counts["cleaned"] = counts["read"] - counts["rejected"]
    counts["deduplicated"] = counts["written"] = int(o_out.get["written"])
    if counts["written"] == 0:
        # Nothing to publish: drop the empty set this run wrote; the previous set stays current.
        store.remove_unpublished(spark, root, version)
        return ListingRun(root, None, counts)
    manifest = spark.createDataFrame(
        [(counts["written"], source)], "record_count long, source_file string",
    ).select(ts.cast("timestamp").alias("process_date"), "record_count", "source_file")
    manifest.coalesce(1).write.mode("overwrite").parquet(store.table_path(root, version, "manifest"))
    store.publish(spark, root, {}, version=version, written=("processed", "manifest"))
    return ListingRun(root, version, counts)


def process_listings(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                     out: str | None = None) -> DataFrame:
    """Run the listing job over the whole ``raw_listings`` table; return the published set."""
    root = output_root(spark, "process_listings", out)
    run = run_listing_job(spark, raw_listings(spark, data_dir), root, run_time(run_ts))
    published = run.processed(spark)
    return published if published is not None else processed_rows(spark, data_dir, run_ts).limit(0)


STAGES = ("read", "rejected", "cleaned", "deduplicated", "written")


def stage_counts(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                 out: str | None = None) -> DataFrame:
    """Rows per stage of one listing job run."""
    root = output_root(spark, "stage_counts", out)
    run = run_listing_job(spark, raw_listings(spark, data_dir), root, run_time(run_ts))
    return spark.createDataFrame([(s, run.counts[s]) for s in STAGES], "stage string, rows long")


def top_prospects(spark: SparkSession, data_dir: str, k: int = 100, run_ts: str | None = AS_OF) -> DataFrame:
    """The k best high-value prospects by quality, then name, then id, with their rank."""
    return top_k_prospects(processed_rows(spark, data_dir, run_ts), k)


def top_k_prospects(processed: DataFrame, k: int = 100) -> DataFrame:
    order = [F.desc("data_quality_score"), F.asc_nulls_last("name"), F.asc("id")]
    top = processed.filter(F.col("high_value_prospect")).orderBy(*order).limit(k)
    # The window runs over at most k rows, after the top-k.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def run_times(runs: DataFrame) -> DataFrame:
    """The scrape runs with ``scraped_at``, their start as a timestamp."""
    return runs.withColumn("scraped_at", utc_timestamp(F.col("scrape_date")))


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contractor's rating in every crawl run that listed it, and whether its latest rating fell."""
    cleaned = R.clean_records(raw_listings(spark, data_dir), run_time(AS_OF))
    rated = cleaned.groupBy("id", "run_id").agg(F.max_by(
        "rating", F.when(F.col("rating").isNotNull(), F.struct("data_quality_score", -F.col("seq")))).alias("rating"))
    runs = run_times(read_table(spark, data_dir, "scrape_runs")).select("run_id", "scraped_at")
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("scraped_at"), "run_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    trend = rated.join(runs, "run_id", "left").withColumn("previous_rating", F.last("rating", ignorenulls=True).over(earlier))
    fell = F.when(F.col("rating").isNotNull(), F.coalesce(F.col("rating") < F.col("previous_rating"), F.lit(False)))
    return trend.withColumn("falling", F.coalesce(F.last(fell, ignorenulls=True).over(every), F.lit(False))).select(
        "id", "run_id", "scraped_at", "rating", "previous_rating", "falling")


def broken_extractions(spark: SparkSession, data_dir: str, max_ratio: float = 0.5) -> DataFrame:
    """Crawl runs in which a field was extracted far less often than before, as after a change of the site."""
    return monitoring.broken_extractions(clean_rows(spark, data_dir), run_times(read_table(spark, data_dir, "scrape_runs")), max_ratio)
