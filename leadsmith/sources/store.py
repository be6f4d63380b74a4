"""Versioned Parquet datasets with all-or-nothing publication.

Parquet folders have no transactions, so a job that changes several
tables writes each new table into a fresh version folder and only then
writes a one-row version record.  Readers look up the newest version
record and read the tables it names, so they see either every old table
or every new one.  A job that fails before its version record leaves only
an unreferenced folder behind.  One writer per store is assumed.

Layout below a store root::

    <root>/tables/<version>/<table>/   Parquet files of each table
    <root>/_versions/<version>/        one JSON row: version, published_at, tables

Everything is written and read through Spark, so the root can be any
shared file system the cluster reaches.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_unpublished(spark: SparkSession, root: str, version: str) -> None:
    """Delete the table folder of a version this run wrote but decided not to publish."""
    if has_version(spark, root, version):
        raise ValueError(f"version {version} is published and stays")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "tables", version))
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    if not path_exists(spark, os.path.join(root, "_versions")):
        return None
    try:
        return spark.read.schema("version string, published_at timestamp, tables array<string>").option(
            "recursiveFileLookup", "true").json(
            os.path.join(root, "_versions")
        )
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str, table: str | None = None) -> str | None:
    """Newest published version, or the newest that holds ``table``."""
    v = _versions(spark, root)
    if v is None:
        return None
    if table is not None:
        v = v.filter(F.array_contains("tables", table))
    row = v.agg(F.max("version")).first()
    return row[0] if row else None


def table_path(root: str, version: str, name: str) -> str:
    return os.path.join(root, "tables", version, name)


def has_version(spark: SparkSession, root: str, version: str) -> bool:
    v = _versions(spark, root)
    return v is not None and v.filter(F.col("version") == version).limit(1).count() > 0


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
            version: str | None = None, written: tuple[str, ...] = ()) -> str:
    """Write every table, then the version record that makes them visible.

    ``written`` names tables the caller has already written into the
    version's folder (see :func:`table_path`).
    """
    version = version or new_version()
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(root, version, name))
    record = spark.createDataFrame(
        [(version, sorted({*tables, *written}))], "version string, tables array<string>"
    ).select("version", F.current_timestamp().alias("published_at"), "tables")
    record.coalesce(1).write.mode("overwrite").json(os.path.join(root, "_versions", version))
    return version


def read_version(spark: SparkSession, root: str, version: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, version, name))


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest published copy of one table, or None if nothing is published."""
    version = latest_version(spark, root, name)
    if version is None:
        return None
    return read_version(spark, root, version, name)


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Per table name, the newest version that holds it (one small job for all tables)."""
    v = _versions(spark, root)
    if v is None:
        return {}
    rows = v.select("version", F.explode("tables").alias("table")).groupBy("table").agg(
        F.max("version").alias("version")).collect()
    return {r["table"]: r["version"] for r in rows}


def current_table(spark: SparkSession, name: str, root: str | None, base_dir: str | None,
                  versions: dict[str, str] | None = None) -> DataFrame | None:
    """A store table as readers see it now.

    The newest version published below ``root`` wins; before the first
    publication the store starts from the tables in ``base_dir``
    (``<base_dir>/<name>.parquet``).  ``versions`` is a lookup from
    :func:`latest_versions`, to read several tables with one lookup.
    """
    if root is not None:
        if versions is None:
            df = read_latest(spark, root, name)
        else:
            df = read_version(spark, root, versions[name], name) if name in versions else None
        if df is not None:
            return df
    if base_dir is not None:
        return try_read_parquet(spark, os.path.join(base_dir, name + ".parquet"))
    return None


def read_appended(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All rows appended to an append-only table: the union of its published versions.

    For tables where each version holds only new rows (insights and their
    children), so an import rewrites nothing that exists.
    """
    v = _versions(spark, root)
    paths = []
    if v is not None:
        paths = [table_path(root, r[0], name) for r in
                 v.filter(F.array_contains("tables", name)).select("version").collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
