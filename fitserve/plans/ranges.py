"""Ranges that should hold a mix's strength, beside the predicted strength."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve import workspace
from fitserve.functions.split import TEST, TRAIN
from fitserve.operators import models
from fitserve.operators.quantiles import quantiles
from fitserve.plans import training
from fitserve.schema import MIX_FEATURES, MIX_KEY, MIX_TARGET
from fitserve.sources.tables import MIX_TESTS, read_table

RANGES_MODEL_PATH = "models/concrete_strength_with_ranges"


def fit_ranges(prepared: DataFrame, model_path: str, percent: int = 90, folds: int = 3,
               params: dict | None = None) -> None:
    """Fit the strength forest on the training side and save it with the margin of its ranges.

    The margin is the error that ``percent`` percent of the training rows do not exceed when models
    of the other folds predict them. Rows with one id share a fold. An earlier model is replaced.
    """
    train = prepared.where(F.col("side") == TRAIN)
    fold = F.pmod(F.xxhash64(MIX_KEY), F.lit(folds))
    errors = []
    for held_out in range(folds):
        sides = train.withColumn("side", F.when(fold == held_out, TEST).otherwise(TRAIN))
        _, scored = training.fit_regressor(sides, MIX_FEATURES, MIX_TARGET, "rf", params)
        errors.append(scored.select(F.lit(percent).alias("percent"),
                                    F.abs(F.col(MIX_TARGET) - F.col("prediction")).alias("error")))
    margin = quantiles(reduce(DataFrame.unionByName, errors), ["percent"], "error", (percent,))
    model, _ = training.fit_regressor(prepared, MIX_FEATURES, MIX_TARGET, "rf", params)
    models.save_model(model, model_path)
    (margin.select("percent", F.col(f"p{percent}").alias("margin"))
     .write.mode("overwrite").parquet(f"{model_path}_reports/margin"))


def predict_ranges(mixes: DataFrame, model_path: str) -> DataFrame:
    """``mixes`` with ``prediction``, ``lower`` and ``upper`` by a model that :func:`fit_ranges`
    saved. No strength is needed."""
    margin = mixes.sparkSession.read.parquet(f"{model_path}_reports/margin").first()["margin"]
    scored = models.score(models.load_model(model_path), mixes)
    return scored.select(*mixes.columns, "prediction", (F.col("prediction") - margin).alias("lower"),
                         (F.col("prediction") + margin).alias("upper"))


def predict_strength_ranges(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                            params: dict | None = None) -> DataFrame:
    """Give every held-out mix test a range that should hold its strength nine times in ten.

    The model and the margin are saved under the model root, so that :func:`predict_ranges` gives
    ranges for new mixes."""
    workspace.shared_dir(spark)
    prepared, counts = training.prepare_mix(read_table(spark, tables_dir, MIX_TESTS))
    prepared = training.persisted(prepared, counts["clean_rows"])
    path = training.model_location(spark, RANGES_MODEL_PATH, model_root)
    try:
        fit_ranges(prepared, path, params=params)
    finally:
        prepared.unpersist()
    return predict_ranges(prepared.where(F.col("side") == TEST), path).select(
        MIX_KEY, MIX_TARGET, "prediction", "lower", "upper")
