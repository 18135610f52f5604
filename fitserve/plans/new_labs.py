"""How well the strength model serves labs that it has never seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve import workspace
from fitserve.functions.split import TEST, TRAIN
from fitserve.operators.prepare import clean
from fitserve.plans import training
from fitserve.schema import MIX_FEATURES, MIX_TARGET
from fitserve.sources.tables import MIX_TESTS, read_table


def errors_on_new_labs(tests: DataFrame, params: dict | None = None) -> DataFrame:
    """For each lab, the error on its tests of a strength forest fitted on all other labs' tests.

    Returns ``lab_code``, ``train_rows``, ``test_rows``, ``rmse`` and ``bias``, the mean of predicted
    less measured strength. Tests without a lab code only train. A lab that has all the tests gets
    null errors, as there is nothing to learn from. Models are fitted one after the other, each by
    the whole cluster, so time grows with the number of labs. ``params`` overrides the preset.
    """
    spark = tests.sparkSession
    workspace.shared_dir(spark)  # forests checkpoint there
    prepared = clean(tests, MIX_FEATURES, MIX_TARGET, ["lab_code"])
    counts = {row.lab_code: row["count"] for row in prepared.groupBy("lab_code").count().collect()}
    rows = sum(counts.values())
    prepared = training.persisted(prepared, rows)
    found = []
    try:
        for lab in sorted(counts.keys() - {None}):
            errors = (None, None)
            if counts[lab] < rows:
                held_out = F.col("lab_code").eqNullSafe(lab)
                sides = prepared.withColumn("side", F.when(held_out, TEST).otherwise(TRAIN))
                _, scored = training.fit_regressor(sides, MIX_FEATURES, MIX_TARGET, "rf", params)
                error = F.col("prediction") - F.col(MIX_TARGET)
                errors = scored.agg(F.sqrt(F.avg(error * error)), F.avg(error)).first()
            found.append((lab, rows - counts[lab], counts[lab], *errors))
    finally:
        prepared.unpersist()
    return spark.createDataFrame(
        found, "lab_code string, train_rows bigint, test_rows bigint, rmse double, bias double")


def strength_error_on_new_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`errors_on_new_labs` of the whole ``mix_tests`` table."""
    return errors_on_new_labs(read_table(spark, tables_dir, MIX_TESTS))
