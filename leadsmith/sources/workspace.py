"""Locations for job outputs.

Jobs write their outputs below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  When the setting is missing and Spark runs
in local mode, a fresh folder is created for this session; on a cluster
the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints, set up for ``checkpoint()`` too."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_location(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder path for one run of ``job``."""
    return os.path.join(shared_root(spark), "leadsmith", job, uuid.uuid4().hex)
