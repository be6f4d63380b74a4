"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name + ".parquet")


#: Session setting: partitions into which inputs that get parsed are dealt first.
INPUT_PARTITIONS = "spark.leadsmith.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows to as many partitions as the session setting says, if it is set.

    Parsing JSON or HTML is per-row CPU work, and a file with one row group
    is read by one task.  Whoever runs a job on such files can set
    ``spark.leadsmith.inputPartitions``; without it, inputs stay as they are.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, data_dir: str, name: str, spread_out: bool = False) -> DataFrame:
    """One table of a data folder, stored as ``<name>.parquet``.

    ``spread_out`` is for tables whose rows are parsed (see :func:`spread`).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_out else df
