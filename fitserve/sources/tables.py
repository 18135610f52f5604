"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The application's own tables.
MIX_TESTS = "mix_tests"
MIX_CSV_LINES = "mix_csv_lines"
NEWS_ARTICLES = "news_articles"
REQUEST_LOG = "request_log"
REPLY_LOG = "reply_log"
MODEL_REGISTRY = "model_registry"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, max_partitions: int | None = None) -> DataFrame:
    """The table over at least as many partitions as the cluster runs tasks at once
    (at most ``max_partitions``).

    A small table stored as one file is read by one task; per-row work such as JSON
    parsing or tree aggregation would then run on one core. A table that already has
    enough partitions (any large input) is returned as it is, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if max_partitions is not None:
        target = max(1, min(target, max_partitions))
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_spread(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """:func:`read_table`, spread over the cluster's task slots when it is small."""
    return spread(read_table(spark, tables_dir, name))
