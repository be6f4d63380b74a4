"""Intermediate tables in the shared folder, and positions in a sorted table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadsmith.functions.keys import with_dense_index
from leadsmith.sources.workspace import new_location, shared_root


def staged(df: DataFrame, job: str, narrow: bool = False) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later steps then read files that survive lost executors, instead of
    computing ``df`` again.  ``narrow`` rows are gathered into files of a good
    size first, as each task has few bytes of them.
    """
    path = new_location(df.sparkSession, job)
    (df.hint("rebalance") if narrow else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, longer by underscores where ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_position(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name``: the row's position from 0 when all rows are sorted by ``order``.

    The sort is spread over the cluster by ranges; no task sees all rows.
    """
    shared_root(df.sparkSession)  # sets the checkpoint folder where the session has none yet
    return with_dense_index(df.orderBy(*order).checkpoint(), [], name)
