"""Choosing and inspecting strength models: tuning, held-out predictions, feature influence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitserve import workspace
from fitserve.functions.split import TEST, TRAIN
from fitserve.operators import metrics, models
from fitserve.operators.forest import ForestGrower
from fitserve.plans import training
from fitserve.schema import MIX_CLASS, MIX_FEATURES, MIX_KEY, MIX_TARGET
from fitserve.sources.tables import MIX_TESTS, read_table

TUNED_MODEL_PATH = "models/concrete_strength_tuned"


def tune_regressor(tests: DataFrame, model_path: str | None = None, depths: Sequence[int] = (4, 8, 12),
                   folds: int = 3, params: dict | None = None) -> DataFrame:
    """Choose the strength forest's depth by cross-validation on the training side, fit it again
    on all training rows, evaluate it on the test side and save it (replacing an earlier one).

    Rows with the same id share a fold. Returns per depth the mean held-out error and whether it
    was chosen (the lower one of equals), with the test error and R² of the chosen one.
    """
    spark = tests.sparkSession
    workspace.shared_dir(spark)
    prepared, counts = training.prepare_mix(tests)
    fold = F.pmod(F.xxhash64(MIX_KEY), F.lit(folds)).cast("int")
    prepared = training.persisted(prepared.withColumn("fold", fold), counts["clean_rows"])
    forest = models.estimator("regression", "rf", MIX_TARGET, **{"numTrees": 100, **(params or {})})
    search = CrossValidator(
        estimator=Pipeline(stages=[models.assembler(MIX_FEATURES, "keep"), ForestGrower(forest)]),
        estimatorParamMaps=ParamGridBuilder().addGrid(forest.maxDepth, sorted(depths)).build(),
        evaluator=RegressionEvaluator(labelCol=MIX_TARGET), numFolds=folds, foldCol="fold")
    try:
        tuned = search.fit(prepared.where(F.col("side") == TRAIN))
        errors = [float(error) for error in tuned.avgMetrics]
        scored = models.score(tuned.bestModel, prepared.where(F.col("side") == TEST))
        test = metrics.regression_metrics(scored, MIX_TARGET).first()
    finally:
        prepared.unpersist()
    if model_path:
        models.save_model(tuned.bestModel, model_path)
    best = errors.index(min(errors))
    return spark.createDataFrame(
        [(depth, errors[i], i == best, *((test["rmse"], test["r2"]) if i == best else (None, None)))
         for i, depth in enumerate(sorted(depths))],
        "max_depth int, cv_rmse double, chosen boolean, test_rmse double, test_r2 double")


def tune_strength_regressor(spark: SparkSession, tables_dir: str,
                            model_root: str | None = None) -> DataFrame:
    """:func:`tune_regressor` on ``mix_tests``; the model is saved under the model root."""
    return tune_regressor(read_table(spark, tables_dir, MIX_TESTS),
                          training.model_location(spark, TUNED_MODEL_PATH, model_root))


def held_out_band_predictions(tests: DataFrame, model_path: str,
                              params: dict | None = None) -> DataFrame:
    """Train the strength-class forest and list every test row with its true class, the predicted
    one and the class probabilities, in the order of the label dictionary.

    The model, its label dictionary and class distribution are written as in any training; the
    predictions lie beside them.
    """
    result = training.train_band_classifier(tests, "rf", model_path, params=params)
    listed = result.scored_test.select(
        MIX_KEY, MIX_TARGET, MIX_CLASS, F.col(models.PREDICTED_CLASS_COL).alias("predicted_class"),
        vector_to_array("probability").alias("probability"))
    path = f"{model_path}_reports/predictions"
    listed.write.mode("errorifexists").parquet(path)
    return tests.sparkSession.read.parquet(path)


def list_held_out_band_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`held_out_band_predictions` on ``mix_tests``, in a new folder for every run."""
    return held_out_band_predictions(read_table(spark, tables_dir, MIX_TESTS),
                                     workspace.run_path(spark, "held_out_bands") + "/model")


def exchange_values(rows: DataFrame, column: str, groups: int, seed: int = 42) -> DataFrame:
    """``rows`` with the values of ``column`` exchanged at random, each used exactly once.

    Rows are dealt at random into ``groups`` and put in random order; each takes the value of the
    next one in its group, the last that of the first.
    """
    def drawn(purpose: str) -> F.Column:
        return F.xxhash64(F.lit(f"{seed} {column} {purpose}"), *rows.columns)

    group = Window.partitionBy(F.pmod(drawn("group"), F.lit(groups)))
    ordered = group.orderBy(drawn("order"), *rows.columns)
    value = F.struct(column)
    taken = F.coalesce(F.lead(value).over(ordered), F.first(value).over(ordered))
    return rows.select(*[taken.getField(column).alias(column) if name == column else name
                         for name in rows.columns])


def feature_influence(tests: DataFrame, params: dict | None = None,
                      group_rows: int = 100_000) -> DataFrame:
    """How much the strength forest's held-out error grows when one feature is scrambled among the
    test rows: feature, test_rows, rmse and scrambled_rmse.

    The model is fitted once. Values are exchanged within random groups of about ``group_rows``.
    """
    result = training.train_regressor(tests, "rf", None, params=params)
    summary = result.summary.first()
    rows = result.scored_test.select(*MIX_FEATURES, MIX_TARGET)
    groups = max(1, -(-summary["test_rows"] // group_rows))
    scrambled = None
    for name in MIX_FEATURES:
        own = exchange_values(rows, name, groups).withColumn("feature", F.lit(name))
        scrambled = own if scrambled is None else scrambled.unionByName(own)
    error = F.col("prediction") - F.col(MIX_TARGET)
    return models.score(result.model, scrambled).groupBy("feature").agg(
        F.count(F.lit(1)).alias("test_rows"), F.lit(summary["rmse"]).cast("double").alias("rmse"),
        F.sqrt(F.avg(error * error)).alias("scrambled_rmse"))


def strength_feature_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`feature_influence` of the default strength forest on ``mix_tests``."""
    return feature_influence(read_table(spark, tables_dir, MIX_TESTS))
