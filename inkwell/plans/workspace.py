"""Where jobs keep what they write: snapshots, stream checkpoints and sinks.

Everything goes under the shared folder named by the session setting
``spark.checkpoint.dir``, which on a cluster points at storage every executor
can reach. Only when the setting is absent (a local session, as in tests) is a
fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="inkwell-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for one run of one job."""
    return f"{shared_root(spark)}/inkwell/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the session's shared
    checkpoint folder and read back, so later stages (and retries after a
    lost executor) start from the written data instead of recomputing its
    whole lineage."""
    folder = run_folder(df.sparkSession, f"stages/{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
