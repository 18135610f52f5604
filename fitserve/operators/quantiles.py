"""Exact quantiles of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitserve import workspace


def quantiles(values: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int] = (5, 50, 95),
              bins: int = 1000) -> DataFrame:
    """Per group its ``keys``, ``min``, ``max`` and one column ``p<percent>`` for each percent.

    A quantile is the least value that at least so many percent of the group's values do not
    exceed. Nulls and NaN do not count, infinity does; keys must not be null. Equal values are
    counted before they move, and a group is cut into bins by value, of which only those that
    hold a wanted quantile are sorted, so no task sorts a whole group. The counts are read several
    times, so they are written once; what makes ``values`` runs once.
    """
    v = F.col(value)
    counts = workspace.staged(values.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys, value)
                              .agg(F.count(F.lit(1)).alias("_n")), "value_counts")
    finite = F.when(F.abs(v) != float("inf"), v)
    groups = counts.groupBy(*keys).agg(
        F.min(v).alias("min"), F.max(v).alias("max"), F.sum("_n").alias("_total"),
        _scaled(F.min(finite)).alias("_low"), _scaled(F.max(finite)).alias("_high"))
    # Rounded arithmetic keeps the order of values, so bins never overlap.
    place = F.try_divide(_scaled(v) - F.col("_low"), F.col("_high") - F.col("_low")) * bins
    place = F.greatest(F.least(place, F.lit(bins + 1.0)), F.lit(-1.0))
    binned = counts.join(groups, list(keys)).withColumn(
        "_bin", F.coalesce(place, F.lit(0.0)).cast("int"))
    upto = Window.partitionBy(*keys).orderBy("_bin")
    held = (binned.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_held"), F.first("_total").alias("_all"))
            .withColumn("_end", F.sum("_held").over(upto))
            .withColumn("_start", F.col("_end") - F.col("_held")))
    wanted = F.lit(False)
    for percent in percents:
        rank = F.col("_all") * percent
        wanted = wanted | ((F.col("_start") * 100 < rank) & (F.col("_end") * 100 >= rank))
    within = Window.partitionBy(*keys, "_bin").orderBy(value)
    ranked = (binned.join(held.where(wanted).select(*keys, "_bin", "_start"), [*keys, "_bin"])
              .withColumn("_rank", F.col("_start") + F.sum("_n").over(within)))
    return ranked.groupBy(*keys).agg(
        F.first("min").alias("min"), F.first("max").alias("max"),
        *[F.min(F.when(F.col("_rank") * 100 >= F.col("_total") * percent, v)).alias(f"p{percent}")
          for percent in percents])


def _scaled(value: Column) -> Column:
    """Values on a scale on which a few very large ones do not crowd the rest into one bin."""
    return F.signum(value) * F.log1p(F.abs(value))
