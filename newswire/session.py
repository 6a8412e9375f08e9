"""Session helpers: table paths and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, topics and targets below this folder so that
    every executor sees them and a lost executor loses nothing. When the
    setting is absent on a local master (tests, a laptop) a fresh local folder
    is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster"
        )
    root = tempfile.mkdtemp(prefix="newswire-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/newswire/{name}-{uuid.uuid4().hex[:12]}"
