"""Loading processed listings into the contractor store, and reading the store.

The import job takes a processed batch (the output of the listing job),
quarantines rows the store cannot hold (no name, or a NULL list element),
validates what is left and then writes five new tables: contractors,
both dimensions and both link tables.  The five are published together
as one store version (see :mod:`leadsmith.sources.store`), so a failed or
interrupted load changes nothing that readers see.

The batch is written once to the run's staging folder before the five
tables are derived from it: that cuts the lineage back to the raw
listings, so a lost executor recomputes from the staged batch, and the
listing job runs once instead of five times.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.operators import envelopes as V
from leadsmith.operators import store as S
from leadsmith.plans.common import AS_OF, output_root, run_time, sub
from leadsmith.plans.envelopes import saved_elements
from leadsmith.plans.listings import clean_rows, processed_rows, run_times
from leadsmith.sources import store
from leadsmith.sources.envelopes import read_document, write_document
from leadsmith.sources.tables import read_table, table_path

LOADED_TABLES = ("contractors", "certifications", "contractor_certifications", "services",
                 "contractor_services")


class BatchRejected(ValueError):
    """The batch holds a row the store cannot take; nothing was changed."""


@dataclass
class ImportRun:
    root: str
    version: str
    imported: int

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return store.read_version(spark, self.root, self.version, name)


def load_batch(spark: SparkSession, batch: DataFrame, root: str, base_dir: str | None,
               run_ts: Column) -> ImportRun:
    """Validate ``batch`` and publish the five loaded tables as one new version.

    Raises :class:`BatchRejected` before any write to the store when a row
    has a NULL name or a NULL list element.
    """
    version = store.new_version()
    staged_path = sub(root, "staging", version, "batch")
    batch.write.mode("overwrite").parquet(staged_path)
    return _load_staged(spark, spark.read.parquet(staged_path), root, base_dir, run_ts, version)


def _load_staged(spark: SparkSession, staged: DataFrame, root: str, base_dir: str | None,
                 run_ts: Column, version: str, stored: DataFrame | None = None) -> ImportRun:
    """``stored`` has the rows of ``staged`` as they lie in files, for steps that needn't have an id's rows together."""
    stored = staged if stored is None else stored
    has_id = F.col("id").isNotNull() & (F.col("id") != "")
    check = stored.agg(
        F.count_if(has_id).alias("imported"),
        F.count_if(S.batch_problem(stored).isNotNull()).alias("bad"),
    ).first()
    if check["bad"]:
        raise BatchRejected(f"{check['bad']} batch rows have a NULL name or a NULL list element")
    with_id = staged.filter(has_id)
    rows = S.loadable(with_id)

    versions = store.latest_versions(spark, root)

    def old(name: str) -> DataFrame:
        df = store.current_table(spark, name, root, base_dir, versions)
        if df is None:
            df = spark.createDataFrame([], S.TABLE_SCHEMAS[name])
        return df

    # Dimensions first: the links are built from the written dimension rows.
    certs = S.extend_dimension(old("certifications"), stored.filter(has_id).select(F.explode("certifications").alias("name")))
    services = S.extend_dimension(old("services"), stored.filter(has_id).select(F.explode("services").alias("name")))
    certs.write.mode("overwrite").parquet(store.table_path(root, version, "certifications"))
    services.write.mode("overwrite").parquet(store.table_path(root, version, "services"))
    certs = store.read_version(spark, root, version, "certifications")
    services = store.read_version(spark, root, version, "services")
    # Dimensions and links read every batch row: an id's last non-empty list counts.
    store.publish(spark, root, {
        "contractors": S.upsert_contractors(old("contractors"), rows, run_ts),
        "contractor_certifications": S.replace_links(
            old("contractor_certifications"), certs, with_id, "certifications", "certification_id"),
        "contractor_services": S.replace_links(
            old("contractor_services"), services, with_id, "services", "service_id"),
    }, version=version, written=("certifications", "services"))
    return ImportRun(root, version, int(check["imported"]))


def run_import(spark: SparkSession, processed: DataFrame, root: str, base_dir: str | None,
               run_ts: Column) -> ImportRun:
    """Quarantine unloadable rows, then load the rest (see :func:`load_batch`).

    The processed rows are written once; the quarantine and the load both
    read the written copy, so the listing job behind them runs once.
    """
    version = store.new_version()
    staged_path = sub(root, "staging", version, "processed")
    S.split_reason(processed).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.filter(F.col("reason").isNotNull()).write.mode("append").parquet(sub(root, "quarantine"))
    # The batch has one row per id, so sorting whole files before the shuffle would only hold them in memory.
    good = staged.filter(F.col("reason").isNull()).drop("reason")
    return _load_staged(spark, good.repartition("id"), root, base_dir, run_ts, version, good)


def _import(spark: SparkSession, data_dir: str, job: str, run_ts: str | None, out: str | None) -> ImportRun:
    root = output_root(spark, job, out)
    return run_import(spark, processed_rows(spark, data_dir, run_ts), root, data_dir, run_time(run_ts))


def import_contractors(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                       out: str | None = None) -> DataFrame:
    """Process ``raw_listings`` and load it into the store of ``data_dir``; one row ``imported``."""
    run = _import(spark, data_dir, "import_contractors", run_ts, out)
    return spark.createDataFrame([(run.imported,)], "imported long")


def import_saved_contractors(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                             out: str | None = None) -> DataFrame:
    """Load saved processed files into the store of ``data_dir``; one row per contractor loaded.

    A file with a record that the store can't take loads nothing and is named
    in ``rejected_files``, with the first such record and the reason.  The
    others load as if one after the other by ``file_id``: a contractor's last
    record sets all data columns, and its last non-empty list of
    certifications or services replaces the old links.  All of them are
    published as one store version.
    """
    root = output_root(spark, "saved_contractors", out)
    V.processed_records(saved_elements(spark, data_dir, "processed", root)).write.mode("overwrite").parquet(sub(root, "records"))
    records = spark.read.parquet(sub(root, "records"))
    V.file_problems(records).withColumnRenamed("run_id", "file_id").write.mode("overwrite").parquet(sub(root, "rejected_files"))
    rejected = spark.read.parquet(sub(root, "rejected_files")).select(F.col("file_id").alias("run_id"))
    batch = records.drop("problem").filter("id <> ''").join(rejected, "run_id", "left_anti")
    run = load_batch(spark, batch, root, data_dir, run_time(run_ts))
    loaded = S.loadable(batch).select("id", F.col("run_id").alias("file_id"), "seq")
    before = read_table(spark, data_dir, "contractors").select("id", F.lit(False).alias("is_new"))
    rows = run.table(spark, "contractors").join(loaded, "id").join(before, "id", "left")
    for links, dim, key, name in (("contractor_certifications", "certifications", "certification_id", "certifications"),
                                  ("contractor_services", "services", "service_id", "services")):
        own = run.table(spark, links).join(loaded.select(F.col("id").alias("contractor_id")), "contractor_id", "left_semi")
        rows = rows.join(S.nest_names(loaded, own, run.table(spark, dim), key, name), "id")
    return rows.select(
        "id", "file_id", "seq", F.coalesce("is_new", F.lit(True)).alias("is_new"), "name", "rating", "address", "phone", "certifications",
        "description", "website", "source", "zip_code", "city", "state", "processed_date", "data_quality_score", "years_in_business",
        "estimated_size", "services", "high_value_prospect")


def delisted_contractors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stored contractors that directory searches listed once, but the newest run of no search does.

    Who was listed in which run is written once, to ``listed``, as several steps read it.
    """
    path = sub(output_root(spark, "delisted_contractors", out), "listed")
    clean_rows(spark, data_dir).select("run_id", "id").distinct().write.mode("overwrite").parquet(path)
    listed = spark.read.parquet(path)
    runs = run_times(read_table(spark, data_dir, "scrape_runs").filter("error is null"))
    return S.delisted(read_table(spark, data_dir, "contractors"), listed, runs)


def drop_closed_firms(spark: SparkSession, data_dir: str, min_missed: int = 2, out: str | None = None) -> DataFrame:
    """Write the store of ``data_dir`` without firms that at least ``min_missed`` newer runs no longer listed.

    Their links and briefs go with them, and so does every row that refers to
    nothing.  The new tables are published below ``out`` as one store version.
    Returns what each contractor lost.
    """
    root = output_root(spark, "drop_closed_firms", out)
    tables = {n: read_table(spark, data_dir, n) for n in (*LOADED_TABLES, "insights")}
    # Briefs that were imported without lists have no such tables.
    lists = {n: store.try_read_parquet(spark, table_path(data_dir, n)) for n in ("selling_points", "recommended_products")}
    tables |= {n: t for n, t in lists.items() if t is not None}
    closed_path = sub(root, "closed")
    delisted_contractors(spark, data_dir, root).filter(F.col("missed_runs") >= min_missed).write.mode("overwrite").parquet(closed_path)
    version = store.publish(spark, root, S.without_contractors(tables, spark.read.parquet(closed_path)))
    new = {n: store.read_version(spark, root, version, n) for n in ("contractors", "contractor_certifications", "contractor_services", "insights")}
    return S.removed_rows(tables, new)


def export_store_file(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the store of ``data_dir`` as one processed JSON file at ``path``; return the rows as read back from it."""
    path = path or sub(output_root(spark, "export_store_file"), "contractors.json")
    rows = S.processed_form(*[read_table(spark, data_dir, n) for n in (
        "contractors", "contractor_certifications", "certifications", "contractor_services", "services")])
    write_document(rows, path, {"process_date": datetime.now(timezone.utc).isoformat(), "source_file": data_dir})
    return V.from_document(read_document(spark, path))


def upsert_contractors(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                       out: str | None = None) -> DataFrame:
    run = _import(spark, data_dir, "upsert_contractors", run_ts, out)
    return run.table(spark, "contractors").select(*S.CONTRACTOR_COLUMNS)


def certification_dim(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                      out: str | None = None) -> DataFrame:
    run = _import(spark, data_dir, "certification_dim", run_ts, out)
    return run.table(spark, "certifications").select("id", "name")


def service_dim(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                out: str | None = None) -> DataFrame:
    run = _import(spark, data_dir, "service_dim", run_ts, out)
    return run.table(spark, "services").select("id", "name")


def certification_links(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                        out: str | None = None) -> DataFrame:
    run = _import(spark, data_dir, "certification_links", run_ts, out)
    return S.named_links(run.table(spark, "contractor_certifications"), run.table(spark, "certifications"),
                         "certification_id", "certification")


def service_links(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                  out: str | None = None) -> DataFrame:
    run = _import(spark, data_dir, "service_links", run_ts, out)
    return S.named_links(run.table(spark, "contractor_services"), run.table(spark, "services"),
                         "service_id", "service")


def prospect_changes(spark: SparkSession, data_dir: str, run_ts: str | None = AS_OF,
                     out: str | None = None) -> DataFrame:
    """Load the processed listings into the store and list whose prospect status changed.

    New prospects, contractors that became prospects and ones that stopped
    being prospects, between the store before and after the load.
    """
    run = _import(spark, data_dir, "prospect_changes", run_ts, out)
    return S.prospect_changes(read_table(spark, data_dir, "contractors"), run.table(spark, "contractors"))


# --- reading ------------------------------------------------------------------

def nest_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.nest_names(
        read_table(spark, data_dir, "contractors"), read_table(spark, data_dir, "contractor_certifications"),
        read_table(spark, data_dir, "certifications"), "certification_id", "certifications",
    )


def nest_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.nest_names(
        read_table(spark, data_dir, "contractors"), read_table(spark, data_dir, "contractor_services"),
        read_table(spark, data_dir, "services"), "service_id", "services",
    )


def list_contractors(spark: SparkSession, data_dir: str, limit: int | None = 100, offset: int = 0,
                     high_value_only: bool = False) -> DataFrame:
    """One listing page of the stored contractors, with their names nested."""
    t = {n: read_table(spark, data_dir, n) for n in LOADED_TABLES}
    return S.list_contractors(
        t["contractors"], t["contractor_certifications"], t["certifications"],
        t["contractor_services"], t["services"], limit=limit, offset=offset,
        high_value_only=high_value_only,
    )


def statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.statistics(read_table(spark, data_dir, "contractors"), read_table(spark, data_dir, "insights"))


def zip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched ZIP code: stored contractors, prospects, mean rating and briefs."""
    return S.zip_summary(read_table(spark, data_dir, "contractors"), read_table(spark, data_dir, "insights"))


def insight_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company size: stored contractors and prospects, and how many have a brief."""
    return S.insight_coverage(read_table(spark, data_dir, "contractors"), read_table(spark, data_dir, "insights"))


# How many stored contractors and prospects of each size have a brief, stated in SQL.
INSIGHT_COVERAGE_SQL = """
WITH briefed AS (SELECT DISTINCT contractor_id AS id FROM insights),
labelled AS (
  SELECT CASE WHEN c.estimated_size IS NULL OR c.estimated_size = '' THEN 'Unknown' ELSE c.estimated_size END
           AS estimated_size,
         c.high_value_prospect, b.id IS NOT NULL AS briefed
  FROM contractors c LEFT JOIN briefed b ON b.id = c.id)
SELECT estimated_size, count(*) AS contractors, count(*) FILTER (WHERE briefed) AS briefed_contractors,
       count(*) FILTER (WHERE high_value_prospect) AS prospects,
       count(*) FILTER (WHERE high_value_prospect AND briefed) AS briefed_prospects
FROM labelled GROUP BY estimated_size
"""


def same_firm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored contractors that share a phone number or website under different ids."""
    return S.same_firm_groups(read_table(spark, data_dir, "contractors"))


# Contractors sharing a phone number or website under different ids, stated in SQL.
SHARED_CONTACTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT 'phone' AS key, phone AS value, id FROM contractors WHERE phone IS NOT NULL
  UNION
  SELECT DISTINCT 'website', website, id FROM contractors WHERE website IS NOT NULL),
shared AS (SELECT key, value, count(*) AS ids FROM pairs GROUP BY key, value HAVING count(*) >= 2)
SELECT p.key, p.value, p.id, s.ids FROM pairs p JOIN shared s ON s.key = p.key AND s.value = p.value
"""


def create_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Create, as one new store version, every store table that the store lacks.

    The store starts from the tables of ``data_dir``; absent tables are
    published empty with their declared types.  Returns one row per table:
    whether it existed, whether it was created, and its columns.
    """
    root = output_root(spark, "create_tables", out)
    existing = {n: store.current_table(spark, n, root, data_dir) is not None for n in S.TABLE_SCHEMAS}
    missing = {n: spark.createDataFrame([], S.TABLE_SCHEMAS[n]) for n, ok in existing.items() if not ok}
    if missing:
        store.publish(spark, root, missing)
    rows = [(n, existing[n], n in missing, S.TABLE_SCHEMAS[n]) for n in S.TABLE_SCHEMAS]
    return spark.createDataFrame(rows, "table string, existed boolean, created boolean, columns string")


def _name_lists_sql(links: str, dim: str, id_col: str, out: str) -> str:
    return f"""
SELECT c.id, coalesce(list_sort(list_distinct(list(d.name) FILTER (WHERE d.name IS NOT NULL))), []) AS {out}
FROM contractors c
LEFT JOIN {links} l ON l.contractor_id = c.id
LEFT JOIN {dim} d ON d.id = l.{id_col}
GROUP BY c.id
"""


# Each stored contractor's sorted certification and service names, stated in SQL.
CERTIFICATION_NAME_LISTS_SQL = _name_lists_sql("contractor_certifications", "certifications", "certification_id",
                                               "certifications")
SERVICE_NAME_LISTS_SQL = _name_lists_sql("contractor_services", "services", "service_id", "services")

# The first listing page (100 rows, all contractors) with nested names, stated in SQL.
FIRST_LISTING_PAGE_SQL = f"""
WITH certs AS ({CERTIFICATION_NAME_LISTS_SQL}), svcs AS ({SERVICE_NAME_LISTS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY data_quality_score DESC NULLS LAST, name ASC NULLS LAST, id) AS position
  FROM contractors)
SELECT k.id, k.name, k.rating, k.address, k.phone, k.website, k.description, k.source, k.zip_code, k.city,
       k.state, timezone('UTC', k.processed_date) AS processed_date, k.data_quality_score, k.years_in_business,
       k.estimated_size, k.high_value_prospect, timezone('UTC', k.created_at) AS created_at,
       timezone('UTC', k.updated_at) AS updated_at, c.certifications, s.services, k.position
FROM ranked k JOIN certs c ON c.id = k.id JOIN svcs s ON s.id = k.id
WHERE k.position <= 100
"""
