"""Quality reports on the testing labs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitserve.functions.dates import utc_day
from fitserve.operators.prepare import is_finite
from fitserve.schema import MIX_FEATURES, MIX_KEY, MIX_TARGET
from fitserve.sources.tables import MIX_TESTS, read_table


def strength_by_month(tests: DataFrame) -> DataFrame:
    """Mean strength and row count per lab and month, beside the lab's mean over all months.

    A lab whose monthly means leave its own mean has drifted. Rows without a strength or a test
    time do not count; a null lab code is a lab of its own. Sums are formed per lab and month
    before anything moves, so a lab with a third of all tests costs no more than another.
    """
    strength = F.col(MIX_TARGET)
    counted = tests.where(strength.isNotNull() & ~F.isnan(strength) & F.col("tested_at").isNotNull())
    months = (counted.groupBy("lab_code", F.trunc(utc_day("tested_at"), "month").alias("month"))
              .agg(F.count("*").alias("rows"), F.sum(strength).alias("total")))
    labs = months.groupBy(F.col("lab_code").alias("lab")).agg(
        (F.sum("total") / F.sum("rows")).alias("lab_mean_strength"))
    return (months.join(labs, F.col("lab_code").eqNullSafe(F.col("lab")))
            .select("lab_code", "month", "rows", (F.col("total") / F.col("rows"))
                    .alias("mean_strength"), "lab_mean_strength"))


def lab_strength_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`strength_by_month` of the whole ``mix_tests`` table."""
    return strength_by_month(read_table(spark, tables_dir, MIX_TESTS))


def compare_replicates(tests: DataFrame) -> DataFrame:
    """Neighbouring specimens of the same mix and how far their strengths differ.

    Specimens with equal features are ordered by test time (unknown times last), then by id, and
    each is compared with the next, so copies of a mix give one row fewer than there are of them.
    Rows with one id are one specimen; those with a missing or infinite measure do not count.
    """
    measures = [*MIX_FEATURES, MIX_TARGET]
    specimens = (tests.select(MIX_KEY, "lab_code", "tested_at",
                              *[F.col(name).cast("double").alias(name) for name in measures])
                 .where(is_finite(measures)).dropDuplicates([MIX_KEY]))
    order = Window.partitionBy(*MIX_FEATURES).orderBy(F.asc_nulls_last("tested_at"), MIX_KEY)
    pairs = specimens.select(
        F.col(MIX_KEY).alias("first_id"), F.lead(MIX_KEY).over(order).alias("second_id"),
        F.col("lab_code").alias("first_lab"), F.lead("lab_code").over(order).alias("second_lab"),
        F.col(MIX_TARGET).alias("first_strength"),
        F.lead(MIX_TARGET).over(order).alias("second_strength")).where("second_id is not null")
    difference = F.abs(F.col("first_strength") - F.col("second_strength"))
    mean = F.abs(F.col("first_strength") + F.col("second_strength")) / 2
    return pairs.select("*", difference.alias("difference"),
                        F.try_divide(difference, mean).alias("relative_difference"))


def replicate_specimen_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`compare_replicates` of the whole ``mix_tests`` table."""
    return compare_replicates(read_table(spark, tables_dir, MIX_TESTS))
