"""Retraining the registered models and choosing which of them serve."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve import workspace
from fitserve.functions.bands import band
from fitserve.operators import metrics, models
from fitserve.operators.prepare import cast_double, log_target, random_side, strip_names
from fitserve.operators.registry import (
    SERVING,
    STAGING,
    RegisteredModel,
    all_features,
    registered_models,
)
from fitserve.plans import training
from fitserve.schema import MIX_CLASS, MIX_KEY, MIX_TARGET, NEWS_TARGET
from fitserve.sources.tables import MIX_TESTS, MODEL_REGISTRY, NEWS_ARTICLES, read_table


def _require_trainable(trained: list[RegisteredModel], tables: Mapping[str, DataFrame]) -> None:
    """Fail before any training, naming every model with an unknown target and every feature or
    target column that its table lacks."""
    faults = []
    for model in trained:
        if model.target not in tables:
            faults.append(f"{model.name}: no table for target {model.target}")
            continue
        measured = MIX_TARGET if model.target == MIX_CLASS else model.target
        missing = [name for name in (*model.features, measured)
                   if name not in tables[model.target].columns]
        if missing:
            faults.append(f"{model.name}: missing columns {', '.join(missing)}")
    if faults:
        raise ValueError("; ".join(faults))


def _prepared(target: str, table: DataFrame, features: list[str]) -> DataFrame:
    """The rows that all models of one target train and are tested on, with their side."""
    if target == NEWS_TARGET:
        rows = cast_double(table.select(*features, target), features)
        return training.persisted(random_side(log_target(rows, target)), table.count())
    rows, counts = training.prepare_mix(table, features, MIX_TARGET, MIX_KEY)
    if target == MIX_CLASS:
        rows = rows.withColumn(MIX_CLASS, band(MIX_TARGET))
    return training.persisted(rows, counts["clean_rows"])


def _train(model: RegisteredModel, prepared: DataFrame, path: str,
           params: dict) -> tuple[int, float | None]:
    """Fit, save and test one model: the number of test rows and its score."""
    if model.task == "classification":
        fitted, scored, _ = training.fit_band_classifier(prepared, model.features, model.algorithm,
                                                         params)
        report = metrics.classification_metrics(metrics.confusion_counts(
            scored, model.target, models.PREDICTED_CLASS_COL)).first()
        score = report["accuracy"] if report else None
    else:
        if model.target == NEWS_TARGET and model.algorithm == "rf":
            params = {**models.NEWS_FOREST_PRESET, **params}
        fitted, scored = training.fit_regressor(prepared, model.features, model.target,
                                                model.algorithm, params)
        score = metrics.regression_metrics(scored, model.target).first()["rmse"]
    models.save_model(fitted, path)
    return scored.count(), score


def best_model(trained: list[RegisteredModel], scores: Mapping[str, float | None]) -> str:
    """The name of the model with the least error or highest accuracy; of equal ones the one that
    served before, then the first by name. A model without a score comes last."""
    def rank(model: RegisteredModel) -> tuple:
        score = scores[model.name]
        if score is None or math.isnan(score):
            cost = math.inf
        else:
            cost = -score if model.task == "classification" else score
        return cost, model.status != SERVING, model.name

    return min(trained, key=rank).name


def promote_models(registry: DataFrame, tables: Mapping[str, DataFrame], model_root: str,
                   registry_path: str, params: Mapping[str, dict] | None = None) -> DataFrame:
    """Retrain every serving or staging model and let the best of each target serve.

    ``tables`` has the training table of each target. Models that share a target are compared on
    the same held-out rows: regressors by their error (rmse), classifiers by their accuracy. Every
    model is saved at its path under ``model_root``, replacing the earlier one. The registry with
    the new statuses is written to ``registry_path``, which must not exist yet, after all models
    are saved: a run that fails leaves the old registry in force. ``params`` overrides the presets
    by algorithm.

    Returns ``model_name``, ``target``, ``status``, ``new_status``, ``test_rows`` and ``score`` of
    every registry row; models that aren't trained keep their status and have no score.
    """
    spark = registry.sparkSession
    workspace.shared_dir(spark)  # tree learners checkpoint there
    tables = {target: strip_names(table) for target, table in tables.items()}
    trained = registered_models(registry, (SERVING, STAGING))
    _require_trainable(trained, tables)
    paths = {model.name: model.location(model_root) for model in trained}
    results = []
    for target in sorted({model.target for model in trained}):
        rivals = [model for model in trained if model.target == target]
        prepared = _prepared(target, tables[target], all_features(rivals))
        try:
            found = {model.name: _train(model, prepared, paths[model.name],
                                        (params or {}).get(model.algorithm, {}))
                     for model in rivals}
        finally:
            prepared.unpersist()
        best = best_model(rivals, {name: score for name, (_, score) in found.items()})
        results += [(name, SERVING if name == best else STAGING, *result)
                    for name, result in found.items()]
    results = spark.createDataFrame(
        results, "model_name string, new_status string, test_rows bigint, score double")
    judged = registry.join(results, "model_name", "left").withColumn(
        "new_status", F.coalesce("new_status", "status"))
    (judged.withColumn("status", F.col("new_status")).select(*registry.columns)
     .write.mode("errorifexists").parquet(registry_path))
    return judged.select("model_name", "target", "status", "new_status", "test_rows", "score")


def promote_registered_models(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                              registry_path: str | None = None,
                              params: Mapping[str, dict] | None = None) -> DataFrame:
    """:func:`promote_models` of the ``model_registry`` table, with mix tests and news articles.

    Without other paths, models are saved under the shared folder and the registry in a new folder
    there.
    """
    mixes = read_table(spark, tables_dir, MIX_TESTS)
    tables = {MIX_TARGET: mixes, MIX_CLASS: mixes,
              NEWS_TARGET: read_table(spark, tables_dir, NEWS_ARTICLES)}
    return promote_models(read_table(spark, tables_dir, MODEL_REGISTRY), tables,
                          model_root or workspace.shared_dir(spark),
                          registry_path or workspace.run_path(spark, "model_registry"), params)
