"""Shared pieces of the runnable jobs: run time stamps and output folders."""

from __future__ import annotations

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadsmith.sources.workspace import new_location

# Run time stamped on rows by the jobs' (spark, data_dir) entry points, so
# that their results are reproducible from run to run.  Library functions
# take ``run_ts`` as a parameter and default to the current time.
AS_OF = "2026-01-01 00:00:00"


def run_time(run_ts: str | None) -> Column:
    """The stamp for a run: the given time (UTC), else the query's current time."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def output_root(spark: SparkSession, job: str, out: str | None = None) -> str:
    """``out`` if given, else a fresh folder for this run below the shared checkpoint folder."""
    return out if out is not None else new_location(spark, job)


def sub(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)
