"""Where jobs keep the files they make: checkpoints, staged tables and models.

Jobs write only under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach, so a lost executor's
work can be recomputed or re-read from there. Models and job outputs lie in that
folder itself, not in a session's part of it, so a later session finds them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder, the same for every session that names the same setting.

    In local mode an unset folder is created once per session (single-machine
    trials); on a cluster it must be configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        # Spark keeps its checkpoints in a folder of its own below the one it was given.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    created = tempfile.mkdtemp(prefix="fitserve-")
    sc.setCheckpointDir(created)
    return created


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return os.path.join(shared_dir(spark), *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new folder under the shared folder for one run's output.

    Jobs write their default outputs to a fresh folder each run instead of replacing
    what an earlier run left, so nothing they did not make themselves is removed.
    """
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex}")


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder of the shared one and read back.

    Later steps start from these files: nothing upstream is computed twice, and a lost
    executor costs only the tasks it ran. ``options`` are those of Spark's Parquet writer.
    """
    path = run_path(df.sparkSession, "staged", name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
