"""Dense surrogate keys without a global sort.

New dimension rows and new insights need ids that no existing row uses.
``row_number()`` over an unpartitioned window would pull every new row
into one task, so ids are built the way ``zipWithIndex`` does it: rows are
numbered inside each partition, a tiny table of per-partition counts
(one row per partition) gives each partition its offset, and the id is
``start + offset + number``.  The result is deterministic when the input
is read from files or hash-partitioned (never round-robin); callers
write the keyed rows before they reuse them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_dense_index(df: DataFrame, order_cols: list, name: str = "_n") -> DataFrame:
    """Add ``name``: distinct consecutive numbers 0, 1, 2, ... over all rows.

    Rows are sorted by ``order_cols`` (names or Columns) inside each
    partition, without a shuffle, and numbered in that order;
    ``monotonically_increasing_id`` carries the partition index in its
    upper bits and the position in its lower bits.  Partitions follow
    their index, so a range-partitioned sort gives numbers in global sort
    order.  The input is read twice (for the counts and for the rows), so
    pass a frame read from files or written just before.
    """
    tagged = (df.sortWithinPartitions(*order_cols) if order_cols else df).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).withColumn("_pid", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a size bound by the partition count.
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.shiftleft("_pid", 33)).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )


def next_id(existing: DataFrame, id_col: str = "id") -> Column:
    """Scalar-subquery column: one more than the largest existing id, or 1."""
    return existing.select(F.coalesce(F.max(id_col) + 1, F.lit(1)).cast("long")).scalar()
