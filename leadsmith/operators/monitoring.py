"""Watching what the crawl extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.sources.workspace import shared_root

EXTRACTED_FIELDS = ("name", "rating", "address", "phone", "certifications", "description", "website", "source", "zip_code")


def totals_before(rows: DataFrame, group: str, order: list, sums: tuple[str, ...]) -> DataFrame:
    """Add ``<column>_before``: the sum over the earlier rows of the same group; NULL on its first row.

    The rows are sorted over all tasks and kept as a checkpoint.  Sums run
    inside each partition and start from the group's totals in the partitions
    before, so a group that holds most rows is still summed by many tasks.
    """
    shared_root(rows.sparkSession)  # makes sure a checkpoint folder is set
    placed = rows.orderBy(group, *order).checkpoint().withColumn("_part", F.spark_partition_id())
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part", F.col(group).alias("_group")).agg(*[F.sum(c).alias(c) for c in sums]).select(
        F.col("_part").alias("_of"), "_group", *[F.sum(c).over(earlier).alias("_start_" + c) for c in sums])
    inside = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.select("*", *[F.sum(c).over(inside).alias("_own_" + c) for c in sums])
    both = summed.join(parts, (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))

    def before(c: str):
        own, start = F.col("_own_" + c), F.col("_start_" + c)
        return F.coalesce(own + start, own, start).alias(c + "_before")

    return both.select(*rows.columns, *[before(c) for c in sums])


def broken_extractions(cleaned: DataFrame, runs: DataFrame, max_ratio: float = 0.5) -> DataFrame:
    """Per run and field, the share of records that have it, against all earlier runs of the same source.

    ``broken`` marks a share below ``max_ratio`` times the usual one.  An
    empty list counts as missing.  Only counts per run are ever sorted.
    """
    def has(field: str):
        return F.size(field) > 0 if field == "certifications" else F.col(field).isNotNull()

    counts = cleaned.groupBy("run_id").agg(F.count("*").alias("records"), *[F.count_if(has(f)).alias(f) for f in EXTRACTED_FIELDS])
    timed = counts.join(runs.select("run_id", "scraped_at", F.col("source").alias("of_source")), "run_id")
    known = totals_before(timed, "of_source", [F.asc_nulls_first("scraped_at"), F.asc("run_id")], ("records", *EXTRACTED_FIELDS))
    shares = F.explode(F.array(*[F.struct(
        F.lit(f).alias("field"), (F.col(f) / F.col("records")).alias("filled_share"),
        (F.col(f + "_before") / F.col("records_before")).alias("usual_share")) for f in EXTRACTED_FIELDS])).alias("s")
    broken = F.coalesce(F.col("filled_share") < max_ratio * F.col("usual_share"), F.lit(False))
    return known.select("run_id", "records", shares).select("run_id", "s.field", "records", "s.filled_share", "s.usual_share").withColumn(
        "broken", broken)
