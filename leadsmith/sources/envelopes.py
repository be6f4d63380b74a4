"""JSON envelope files on disk: ``{"data": [...], "metadata": {...}}``.

Saved job outputs are JSON documents that wrap a record list with
metadata; readers also accept a bare list.  :func:`read_envelope_files`
turns a folder of such files into the ``envelope_files`` layout (one row
per file with its whole text), which :mod:`leadsmith.operators.envelopes`
expands into element rows.  :func:`write_envelopes` saves a DataFrame as
envelope files, one per partition, so a file never holds more than one
task's rows and the writers run in parallel.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_envelope_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One row per file below ``path``: ``(file_id, run_id, kind, file_name, body)``.

    A JSON document is parsed as a whole, so each file is one task; many
    files, not one large file, give parallelism.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_name"),
    )
    return files.select(
        F.xxhash64("file_name").alias("file_id"), F.lit(None).cast("long").alias("run_id"),
        F.lit(kind).alias("kind"), "file_name", "body",
    )


def write_envelopes(df: DataFrame, path: str, metadata: Mapping[str, object]) -> None:
    """Write ``df`` as envelope files: each partition becomes ``{"data": [rows], "metadata": ...}``.

    Rows are rendered to JSON by Spark (``to_json``).  Each becomes a line of
    its partition's file, between a first line that opens the document and a
    last one that closes it, so no task holds more than a batch of rows.
    """
    meta = json.dumps(dict(metadata), default=str)
    rendered = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))

    def wrap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = '{"data": [\n'
        for pdf in batches:
            for i in range(0, len(pdf), 1000):
                rows = pdf["row"].iloc[i:i + 1000]
                yield pd.DataFrame({"value": [before + ",\n".join(rows)]})
                before = ","
        if before == ",":
            yield pd.DataFrame({"value": ['], "metadata": ' + meta + "}"]})

    rendered.mapInPandas(wrap, "value string").write.mode("overwrite").text(path)


def write_document(df: DataFrame, path: str, metadata: Mapping[str, object]) -> None:
    """Write all of ``df`` as one JSON file at ``path``: ``{"data": [rows], "metadata": ...}``.

    ``metadata`` also gets ``record_count``.  Rows are rendered by many tasks;
    one task then passes them on, a batch at a time, since a file has one
    writer.  The file takes its place when it is complete, in one step, so
    readers of an older one there never see a part.  NaN and infinite numbers
    become null, and times are in UTC.
    """
    spark = df.sparkSession
    aside = os.path.join(os.path.dirname(path), "_writing-" + uuid.uuid4().hex)
    finite = [F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    rendered = df.select(F.to_json(F.struct(*finite), {
        "ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("row"))
    # Rows repeat their keys, so a strong compression leaves the one writer far less to read.
    rendered.write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": 9}).parquet(os.path.join(aside, "rows"))
    rows = spark.read.schema("row string").parquet(os.path.join(aside, "rows"))
    end = '], "metadata": ' + json.dumps({**metadata, "record_count": rows.count()}, default=str) + "}"

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"value": ['{"data": [']})
        before = " "
        for pdf in batches:
            if len(pdf):
                values = "," + pdf["row"]
                values.iloc[0] = before + pdf["row"].iloc[0]
                before = ","
                yield pd.DataFrame({"value": values})
        yield pd.DataFrame({"value": [end]})

    rows.coalesce(1).mapInPandas(lines, "value string").write.text(os.path.join(aside, "file"))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(aside)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = [f.getPath() for f in fs.listStatus(hadoop.Path(aside, "file")) if f.getPath().getName().startswith("part-")]
    replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        written[0], fs.makeQualified(hadoop.Path(path)), replace)
    fs.delete(folder, True)  # made above


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the JSON text of each row of a file by :func:`write_document`.

    Such a file has a row a line, so many tasks can read one large file.
    """
    return spark.read.text(path).where(F.col("value").startswith(" ") | F.col("value").startswith(",")).select(
        F.expr("substring(value, 2)").alias("record"))
