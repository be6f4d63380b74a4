"""Keeping rows by a condition on columns that are costly to compute.

``df.filter(cond)`` is pushed below the projection that computes the
columns ``cond`` reads, with their definitions substituted in, so a JSON
parse feeding both the condition and the output runs twice per row (and
filters get no common-subexpression elimination).  Expanding each row
into a one- or zero-element array keeps the condition above the
projection: the costly columns are computed once and read by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` for which ``condition`` is true, evaluated after ``df``'s columns."""
    flag = F.explode(F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", flag.alias("_keep")).drop("_keep")


def positions(df: DataFrame, keep: list[str], list_col: str, pos_name: str, value_name: str) -> DataFrame:
    """One row per element of ``list_col`` with its 0-based position; empty or NULL lists give none.

    A plain ``posexplode`` makes Spark infer a "list is not empty" filter
    and push it below the projection that computes the list, so a costly
    list (a parse, a line scan) would be computed twice.  ``posexplode_outer``
    infers nothing; the position filter above it drops the empty lists.
    """
    rows = df.select(*keep, F.posexplode_outer(list_col).alias(pos_name, value_name))
    return rows.filter(F.col(pos_name).isNotNull())
