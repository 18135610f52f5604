"""Places of rows within large groups, found without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitserve.workspace import staged

# The row number that Spark gives starts at the partition's number times two to this power.
_PARTITION_BITS = 33


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``position``, their place in their group from 0, and ``total``, its rows.

    Rows are sorted across the cluster by ``group`` and ``order``, so a group of any size lies in
    as many partitions as it fills. How many of its rows each partition holds, one small row for
    each, gives the places. Rows that tie are numbered in any order. The result is read from
    files under ``name``, so the places stay the same when a task runs again.
    """
    number = F.monotonically_increasing_id()
    placed = staged(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("_number", number), name)
    part = F.shiftright("_number", _PARTITION_BITS)
    runs = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.min("_number").alias("_first"), F.count("*").alias("_rows"))
    group_runs = Window.partitionBy("_group")
    before = F.sum("_rows").over(group_runs.orderBy("_part")) - F.col("_rows")
    runs = runs.select("_group", "_part", (before - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(group_runs).alias("total"))
    same = (F.col(group) == F.col("_group")) & (part == F.col("_part"))
    return (placed.join(runs, same).withColumn("position", F.col("_number") + F.col("_shift"))
            .select(*rows.columns, "position", "total"))
