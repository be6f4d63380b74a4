"""Keeping the contractor table current from a stream of raw listing files.

New raw listing files land in a folder; a Structured Streaming query
picks them up and, per micro-batch:

1. cleans the elements and keeps the best record per ``(run_id, id)``
   (a run is deduplicated on its own, never against other runs),
2. enriches it and marks rows the store cannot hold (no name, or a NULL
   list element); malformed elements and marked rows are quarantined,
3. appends these rows to the table of changes.

Readers take the best record of each run and id, whichever micro-batch it
came with, and of those that the store can hold the one of the highest run.
The result is therefore the same as applying whole runs one at a time in
ascending ``run_id`` order, even if a run's files arrive in several
micro-batches, and a micro-batch writes its own rows only, however large the
contractor table is.  Each micro-batch
publishes one version named after its batch id; a batch whose
version already exists (the query stopped after publishing but before
committing its offsets) is skipped on restart.  Spark's checkpoint keeps
which files were consumed, so a restart neither skips nor repeats a run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsmith.operators import enrich as E
from leadsmith.operators import records as R
from leadsmith.operators import store as S
from leadsmith.sources import store
from leadsmith.sources.tables import spread

RAW_SCHEMA = "run_id bigint, seq bigint, record string"
CHANGES = "contractor_changes"
CHANGES_SCHEMA = S.TABLE_SCHEMAS["contractors"].replace(" not null", "") + ", run_id bigint, seq bigint, loadable boolean"
APPLIED_RUNS = "applied_runs"


def best_per_run(parsed: DataFrame, run_ts) -> DataFrame:
    """Best row per ``(run_id, id)`` of parsed elements, with the ``reason`` why the store can't hold it."""
    w = Window.partitionBy("run_id", "id").orderBy(F.desc("data_quality_score"), "seq")
    best = R.clean(parsed, run_ts).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return S.split_reason(E.enrich(best))


class ListingUpserts:
    """The foreachBatch sink: appends each micro-batch's changes below ``root``."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"batch-{batch_id:012d}"
        if store.has_version(spark, self.root, version):
            return
        run_ts = F.current_timestamp()
        parsed = R.with_parsed(spread(batch))
        best_per_run(parsed, run_ts).select(
            "id", *S.DATA_COLUMNS, run_ts.alias("created_at"), run_ts.alias("updated_at"), "run_id", "seq",
            F.col("reason").isNull().alias("loadable"), "reason",
        ).write.mode("overwrite").parquet(store.table_path(self.root, version, CHANGES))
        # The records are cleaned and compared once; what follows reads the few columns it needs of the written rows.
        changes = store.read_version(spark, self.root, version, CHANGES)
        quarantine = os.path.join(self.root, "quarantine", "version=" + version)
        R.rejects(parsed).withColumnRenamed("record", "detail").unionByName(
            changes.filter("reason is not null").select("run_id", "seq", F.col("id").alias("detail"), "reason"),
        ).write.mode("overwrite").parquet(quarantine)
        # The runs folded in by this version, published with the table they changed.  A run of broken elements only has no change.
        runs = changes.select("run_id").union(spark.read.schema("run_id bigint").parquet(quarantine)).distinct()
        applied = runs.withColumn("batch_id", F.lit(batch_id).cast("long"))
        store.publish(spark, self.root, {APPLIED_RUNS: applied}, version=version, written=(CHANGES,))


def start(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming query over the raw listing files at ``source``, a folder or one file.

    Progress is kept in ``<root>/_checkpoint``; starting again with the
    same ``root`` resumes after the last committed micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.parquet(source).select("run_id", "seq", "record")
    writer = raw.writeStream.foreachBatch(ListingUpserts(root)).option(
        "checkpointLocation", os.path.join(root, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    """The contractor table: ``base``, where given, with the newest change of each id."""
    # Dealt by id once, the changes lie right for both groupings and for the join.
    changes = store.read_appended(spark, root, CHANGES, CHANGES_SCHEMA).repartition("id")
    # A run's best record may be one that the store can't hold; an earlier run's then stays.
    best = changes.groupBy("id", "run_id").agg(
        F.max_by(F.struct(*S.DATA_COLUMNS, "updated_at", "loadable"), F.struct("data_quality_score", -F.col("seq"))).alias("_new"),
        F.min("created_at").alias("_since")).where("_new.loadable")
    newest = best.groupBy("id").agg(F.max_by("_new", "run_id").alias("_new"), F.min("_since").alias("_since"))
    if base is None:
        base = spark.createDataFrame([], S.TABLE_SCHEMAS["contractors"])
    changed = F.col("_new").isNotNull()
    return base.select(*S.CONTRACTOR_COLUMNS).join(newest, "id", "full").select(
        "id", *[F.when(changed, F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in S.DATA_COLUMNS],
        F.coalesce("created_at", "_since").alias("created_at"),
        F.when(changed, F.col("_new.updated_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    ).withColumn("high_value_prospect", F.coalesce("high_value_prospect", F.lit(False))).select(*S.CONTRACTOR_COLUMNS)


def applied_runs(spark: SparkSession, root: str) -> DataFrame:
    """``(run_id, batch_id)`` of every run folded into the table so far."""
    return store.read_appended(spark, root, APPLIED_RUNS, "run_id bigint, batch_id bigint")
