"""Training jobs: prepare, split, fit, evaluate on held-out rows and save.

One routine serves all jobs; a job is a choice of table, features, target,
split, stages and algorithm preset. The prepared table is persisted while the
estimator makes its passes, every count comes from one aggregation over the raw
table, and all metrics of a job come from one aggregation over the scored test
rows. Only fitted parameters and those one-row summaries reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fitserve import workspace
from fitserve.functions.bands import band
from fitserve.functions.split import TEST, TRAIN, row_side, side
from fitserve.operators import metrics, models
from fitserve.operators.registry import registered_models
from fitserve.operators.prepare import (
    cast_double,
    class_distribution,
    drop_columns,
    is_complete,
    log_target,
    preview,
    random_side,
    require_columns,
    select_features,
    strip_names,
)
from fitserve.schema import (
    MIX_CLASS,
    MIX_FEATURES,
    MIX_KEY,
    MIX_TARGET,
    NEWS_TARGET,
    NEWS_URL,
)
from fitserve.sources.csv_files import read_csv
from fitserve.sources.tables import MIX_TESTS, MODEL_REGISTRY, NEWS_ARTICLES, read_table

# Where each trained model is stored, relative to the model root (as the registry names them).
MODEL_PATHS = {
    ("regression", "rf"): "models/concrete_strength_regression_model",
    ("regression", "lr"): "models/concrete_strength_lr",
    ("regression", "gbt"): "models/concrete_strength_gbt",
    ("regression", "gbt_alt"): "models/concrete_strength_gbt_alt",
    ("classification", "rf"): "models/concrete_en206_classification_model",
    ("classification", "lr"): "models/concrete_en206_lr",
    ("news", "scaled"): "models/online_news_rf_regression",
    ("news", "unscaled"): "models/online_news_rf_regression_unscaled",
}


@dataclass
class TrainingResult:
    """A fitted, saved model with its held-out summary."""
    model: PipelineModel
    summary: DataFrame
    path: str | None
    scored_test: DataFrame
    extra: dict = field(default_factory=dict)


def model_location(spark: SparkSession, relative: str, model_root: str | None = None) -> str:
    """Absolute location of a model path under ``model_root`` (default: the shared folder)."""
    import os

    return os.path.join(model_root or workspace.shared_dir(spark), relative)


def _summary(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([Row(**values)], schema)


# Forests sample rows partition by partition, so the number of partitions is part of a model's
# definition like its seed. It follows from the number of rows alone, not from the machine.
ROWS_PER_PARTITION = 250_000
FEWEST_PARTITIONS = 8


def training_partitions(rows: int) -> int:
    """How many parts a training table of so many rows is cut into."""
    return max(FEWEST_PARTITIONS, -(-rows // ROWS_PER_PARTITION))


def persisted(df: DataFrame, rows: int) -> DataFrame:
    """The prepared table of ``rows`` rows in parts that depend on its rows alone, kept while the
    learner makes its passes (memory first, then local disk; lost blocks are recomputed)."""
    order = F.xxhash64(*df.columns)
    return (df.repartition(training_partitions(rows), order)
            .sortWithinPartitions(order, *df.columns).persist(StorageLevel.MEMORY_AND_DISK))


def _write_report(report: DataFrame, model_path: str | None, name: str) -> None:
    """Write a report of a training beside its model, replacing the earlier training's."""
    if model_path:
        report.coalesce(1).write.mode("overwrite").parquet(f"{model_path}_reports/{name}")


# ------------------------------------------------------------ concrete strength

def prepare_mix(df: DataFrame, features: Sequence[str] = MIX_FEATURES, target: str = MIX_TARGET,
                key: str | None = MIX_KEY, lenient: bool = False) -> tuple[DataFrame, dict]:
    """Clean rows with their side, and the row counts (one pass over the raw table).

    Without a key, the side is drawn by the whole row.
    """
    keys = [key] if key else []
    require_columns(df, [*keys, *features, target])
    cols = [*features, target]
    typed = cast_double(select_features(df, target, features, keys), cols, lenient)
    typed = typed.withColumn("side", side(key) if key else row_side(cols))
    ok = is_complete(cols)
    counts = typed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(ok, 1)).alias("clean_rows"),
        F.count(F.when(ok & (F.col("side") == TRAIN), 1)).alias("train_rows"),
        F.count(F.when(ok & (F.col("side") == TEST), 1)).alias("test_rows"),
    ).first().asDict()
    return typed.filter(ok), counts


def fit_regressor(prepared: DataFrame, features: Sequence[str], target: str, algorithm: str,
                  params: dict | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit assembler + preset regressor on the 'train' side; return it and the scored test side."""
    stages = [models.assembler(features, "keep"),
              models.estimator("regression", algorithm, target, **(params or {}))]
    model = models.fit(stages, prepared.filter(F.col("side") == TRAIN))
    return model, models.score(model, prepared.filter(F.col("side") == TEST))


def train_regressor(df: DataFrame, algorithm: str = "rf", model_path: str | None = None,
                    features: Sequence[str] = MIX_FEATURES, target: str = MIX_TARGET,
                    key: str | None = MIX_KEY, params: dict | None = None,
                    lenient: bool = False) -> TrainingResult:
    """Train a strength regressor on an 80/20 split, evaluate it on the test side and save it
    (replacing an earlier model at ``model_path``). The split is by ``key``, or by the whole
    row for tables without one. The summary and a preview of 10 scored test rows are written
    to ``<model_path>_reports``.

    Summary: input_rows, clean_rows, train_rows, test_rows, rmse, r2.
    """
    spark = df.sparkSession
    workspace.shared_dir(spark)  # boosting checkpoints its state there
    prepared, counts = prepare_mix(df, features, target, key, lenient)
    prepared = persisted(prepared, counts["clean_rows"])
    shown = [*([key] if key else []), target, "prediction"]
    try:
        model, scored = fit_regressor(prepared, features, target, algorithm, params)
        m = metrics.regression_metrics(scored, target).first()
        _write_report(preview(scored, shown, 10), model_path, "preview")
    finally:
        prepared.unpersist()
    if model_path:
        models.save_model(model, model_path)
    summary = _summary(spark, {**counts, "rmse": m["rmse"], "r2": m["r2"]},
                       "input_rows bigint, clean_rows bigint, train_rows bigint, test_rows bigint, "
                       "rmse double, r2 double")
    _write_report(summary, model_path, "summary")
    return TrainingResult(model, summary, model_path, scored, {"preview": preview(scored, shown, 10)})


def linear_coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, int, float]]:
    """(term, position, coefficient) of a fitted least-squares pipeline, on the original
    feature scale; the intercept comes last."""
    lr = model.stages[-1]
    rows = [(f, i, float(c)) for i, (f, c) in enumerate(zip(features, lr.coefficients.toArray()))]
    rows.append(("intercept", len(features), float(lr.intercept)))
    return rows


def train_linear_regressor(df: DataFrame, model_path: str | None = None) -> TrainingResult:
    """Least squares with intercept, no penalty; the summary lists its coefficients."""
    result = train_regressor(df, "lr", model_path)
    coef = linear_coefficients(result.model, MIX_FEATURES)
    spark = df.sparkSession
    result.extra["metrics"] = result.summary
    result.summary = spark.createDataFrame(coef, "term string, position int, coefficient double")
    return result


def compare_regressors(df: DataFrame, algorithms: Sequence[str] = ("lr", "rf", "gbt"),
                       params: dict | None = None) -> DataFrame:
    """Fit each preset on the same keyed split: algorithm, train_rows, test_rows, rmse, r2."""
    for a in algorithms:
        if a not in models.REGRESSOR_PRESETS:
            raise ValueError(f"unknown regression algorithm: {a!r}")
    spark = df.sparkSession
    workspace.shared_dir(spark)
    prepared, counts = prepare_mix(df, MIX_FEATURES, MIX_TARGET, MIX_KEY, False)
    prepared = persisted(prepared, counts["clean_rows"])
    rows = []
    try:
        for a in algorithms:
            _, scored = fit_regressor(prepared, MIX_FEATURES, MIX_TARGET, a,
                                      (params or {}).get(a))
            m = metrics.regression_metrics(scored, MIX_TARGET).first()
            rows.append((a, counts["train_rows"], counts["test_rows"], m["rmse"], m["r2"]))
    finally:
        prepared.unpersist()
    return spark.createDataFrame(
        rows, "algorithm string, train_rows bigint, test_rows bigint, rmse double, r2 double")


# ------------------------------------------------------------- strength classes

def fit_band_classifier(prepared: DataFrame, features: Sequence[str], algorithm: str,
                        params: dict | None = None) -> tuple[PipelineModel, DataFrame, list[str]]:
    """Label dictionary from all prepared rows, then indexer + assembler + preset
    classifier + decoder fitted on the 'train' side."""
    indexer = models.index_labels(prepared, MIX_CLASS)
    labels = list(indexer.labels)
    stages = [indexer,
              models.assembler(features, "keep"),
              models.estimator("classification", algorithm, models.LABEL_INDEX_COL,
                               **(params or {})),
              models.decode_labels(labels)]
    model = models.fit(stages, prepared.filter(F.col("side") == TRAIN))
    return model, models.score(model, prepared.filter(F.col("side") == TEST)), labels


def train_band_classifier(df: DataFrame, algorithm: str = "rf", model_path: str | None = None,
                          features: Sequence[str] = MIX_FEATURES, key: str | None = MIX_KEY,
                          params: dict | None = None, lenient: bool = False) -> TrainingResult:
    """Band strength into classes, train a classifier on an 80/20 split, evaluate and save.

    The split is by ``key``, or by the whole row for tables without one. The summary, the label
    dictionary, the class distribution and a preview of 15 scored test rows with their probabilities are written to
    ``<model_path>_reports``.

    Summary: clean_rows, train_rows, test_rows, num_labels, accuracy, weighted_f1,
    weighted_precision, weighted_recall (true-class weights).
    """
    spark = df.sparkSession
    workspace.shared_dir(spark)
    prepared, counts = prepare_mix(df, features, MIX_TARGET, key, lenient)
    prepared = persisted(prepared.withColumn(MIX_CLASS, band(MIX_TARGET)), counts["clean_rows"])
    shown = [*([key] if key else []), MIX_TARGET, MIX_CLASS, models.PREDICTED_CLASS_COL,
             "probability"]
    try:
        distribution = class_distribution(prepared, MIX_CLASS)
        _write_report(distribution, model_path, "class_distribution")
        distribution = distribution.collect()
        model, scored, labels = fit_band_classifier(prepared, features, algorithm, params)
        _write_report(spark.createDataFrame(list(enumerate(labels)), f"label_index int, {MIX_CLASS} string"),
                      model_path, "labels")
        m = metrics.classification_metrics(
            metrics.confusion_counts(scored, MIX_CLASS, models.PREDICTED_CLASS_COL)).first()
        _write_report(preview(scored.withColumn("probability", vector_to_array("probability")),
                              shown, 15), model_path, "preview")
    finally:
        prepared.unpersist()
    if model_path:
        models.save_model(model, model_path)
    values = {"clean_rows": counts["clean_rows"], "train_rows": counts["train_rows"],
              "test_rows": counts["test_rows"], "num_labels": len(labels),
              "accuracy": m["accuracy"], "weighted_f1": m["weighted_f1"],
              "weighted_precision": m["weighted_precision"],
              "weighted_recall": m["weighted_recall"]}
    summary = _summary(spark, values,
                       "clean_rows bigint, train_rows bigint, test_rows bigint, num_labels int, "
                       "accuracy double, weighted_f1 double, weighted_precision double, "
                       "weighted_recall double")
    _write_report(summary, model_path, "summary")
    return TrainingResult(model, summary, model_path, scored, {
        "labels": labels,
        "class_distribution": [(r[MIX_CLASS], r["rows"]) for r in distribution],
        "preview": preview(scored, shown, 15),
    })


# ----------------------------------------------------------- article popularity

def prepare_news(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Trim names, drop url, replace shares with ln(1 + shares); a null target fails.

    Returns the table (features in table order, then shares) and the feature names.
    """
    df = drop_columns(strip_names(df), [NEWS_URL])
    require_columns(df, [NEWS_TARGET])
    features = [c for c in df.columns if c != NEWS_TARGET]
    checked = df.withColumn(NEWS_TARGET, F.when(
        F.col(NEWS_TARGET).isNull(), F.raise_error(F.lit("null share count")))
        .otherwise(F.col(NEWS_TARGET)))
    out = log_target(checked, NEWS_TARGET)
    return cast_double(out.select(*features, NEWS_TARGET), features), features


def train_news_regressor(df: DataFrame, model_path: str | None = None, scale: bool = True,
                         params: dict | None = None, seed: int = 42,
                         expected: Sequence[str] = ()) -> TrainingResult:
    """Forest on log shares with an optional scaling stage, 80/20 split row by row; a
    null feature fails (the assembler runs in error mode), and so do missing columns of those
    ``expected``, naming all of them. Predictions stay in log space.

    Summary: rows, train_rows, test_rows, rmse, r2.
    """
    spark = df.sparkSession
    workspace.shared_dir(spark)  # tree learners checkpoint there
    if expected:
        require_columns(strip_names(df), [*expected, NEWS_TARGET])
    prepared, features = prepare_news(df)
    prepared = persisted(random_side(prepared, seed=seed), df.count())
    try:
        train = prepared.filter(F.col("side") == TRAIN)
        test = prepared.filter(F.col("side") == TEST)
        stages = [models.assembler(features, "error")]
        features_col = models.FEATURES_COL
        if scale:
            stages.append(models.scaler())
            features_col = models.SCALED_COL
        rf_params = {**models.NEWS_FOREST_PRESET, **(params or {})}
        from pyspark.ml.regression import RandomForestRegressor

        stages.append(models.tree_execution(
            RandomForestRegressor(featuresCol=features_col, labelCol=NEWS_TARGET, **rf_params)))
        model = models.fit(stages, train)
        scored = models.score(model, test)
        sides = prepared.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("side") == TRAIN, 1)).alias("train_rows")).first()
        m = metrics.regression_metrics(scored, NEWS_TARGET).first()
    finally:
        prepared.unpersist()
    if model_path:
        models.save_model(model, model_path)
    rows = sides["rows"]
    train_rows = sides["train_rows"] or 0
    summary = _summary(spark, {"rows": rows, "train_rows": train_rows,
                               "test_rows": rows - train_rows, "rmse": m["rmse"], "r2": m["r2"]},
                       "rows bigint, train_rows bigint, test_rows bigint, rmse double, r2 double")
    _write_report(summary, model_path, "summary")
    return TrainingResult(model, summary, model_path, scored, {"features": features})


# ------------------------------------------------------------------ job entries

def _mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MIX_TESTS)


def _regression_job(algorithm: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
        path = model_location(spark, MODEL_PATHS[("regression", algorithm)], model_root)
        return train_regressor(_mix(spark, tables_dir), algorithm, path).summary
    run.__name__ = f"train_strength_{algorithm}_regressor"
    run.__doc__ = (f"Train the '{algorithm}' strength regressor preset on mix_tests, evaluate "
                   "it on the keyed test side and save it under the model root.")
    return run


train_strength_regressor = _regression_job("rf")
train_strength_boosted_regressor = _regression_job("gbt")
train_strength_boosted_regressor_alt = _regression_job("gbt_alt")


def train_strength_linear_regressor(spark: SparkSession, tables_dir: str,
                                    model_root: str | None = None) -> DataFrame:
    """Fit, evaluate and save the least-squares strength model; report its coefficients."""
    path = model_location(spark, MODEL_PATHS[("regression", "lr")], model_root)
    return train_linear_regressor(_mix(spark, tables_dir), path).summary


def compare_strength_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the lr, rf and gbt presets on one keyed split."""
    return compare_regressors(_mix(spark, tables_dir))


def _classifier_job(algorithm: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
        path = model_location(spark, MODEL_PATHS[("classification", algorithm)], model_root)
        return train_band_classifier(_mix(spark, tables_dir), algorithm, path).summary
    run.__name__ = f"train_band_{algorithm}_classifier"
    run.__doc__ = (f"Band strength into classes, train the '{algorithm}' classifier preset, "
                   "evaluate it on the keyed test side and save it with its label dictionary.")
    return run


train_strength_band_classifier = _classifier_job("rf")
train_band_logistic_classifier = _classifier_job("lr")


def _news_job(scale: bool) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
        path = model_location(spark, MODEL_PATHS[("news", "scaled" if scale else "unscaled")],
                              model_root)
        served = [model for model in registered_models(
            read_table(spark, tables_dir, MODEL_REGISTRY), None) if model.target == NEWS_TARGET]
        expected = sorted({name for model in served for name in model.features})
        return train_news_regressor(read_table(spark, tables_dir, NEWS_ARTICLES), path,
                                    scale=scale, expected=expected).summary
    run.__name__ = "train_news_share_regressor" + ("" if scale else "_unscaled")
    run.__doc__ = ("Train the article popularity forest on log shares"
                   + (" with scaled features" if scale else " without scaling")
                   + ", evaluate in log space and save it for serving.")
    return run


train_news_share_regressor = _news_job(True)
train_news_share_regressor_unscaled = _news_job(False)


def train_strength_models_from_plain_csv(spark: SparkSession, csv_path: str,
                                         model_root: str | None = None,
                                         params: dict | None = None) -> DataFrame:
    """Train and save the default strength forest and strength-class forest from a plain CSV
    file with a header and only the eight features and the strength.

    There is no key, so the rows themselves are split; both models share the split. Returns
    one row per task with row counts and held-out scores. ``params`` overrides presets of both.
    """
    table = read_csv(spark, csv_path)
    paths = {task: model_location(spark, MODEL_PATHS[(task, "rf")], model_root)
             for task in ("regression", "classification")}
    regression = train_regressor(table, "rf", paths["regression"], key=None, params=params)
    classes = train_band_classifier(table, "rf", paths["classification"], key=None, params=params)
    counts, scores = regression.summary.first(), classes.summary.first()
    rows = [(counts.input_rows, counts.clean_rows, counts.train_rows, counts.test_rows)] * 2
    return spark.createDataFrame(
        [("regression", *rows[0], counts.rmse, counts.r2, None, None),
         ("classification", *rows[1], None, None, scores.accuracy, scores.weighted_f1)],
        "task string, input_rows bigint, clean_rows bigint, train_rows bigint, test_rows bigint, "
        "rmse double, r2 double, accuracy double, weighted_f1 double")


# ------------------------------------------------------- from raw CSV exports

def _csv_prepared(spark: SparkSession, tables_dir: str, quarantine_path: str | None):
    from fitserve.plans.ingest import parse_mix_exports

    parsed = parse_mix_exports(spark, tables_dir, allow_empty=False)
    quarantine_path = quarantine_path or workspace.run_path(spark, "ingest", "training_quarantine")
    parsed.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    quarantined = spark.read.parquet(quarantine_path).count()
    prepared = parsed.rows.withColumn("side", side("file_name", "line_no"))
    return persisted(prepared, prepared.count()), quarantined


def _side_counts(prepared: DataFrame) -> dict:
    return prepared.agg(
        F.count(F.lit(1)).alias("used_lines"),
        F.count(F.when(F.col("side") == TRAIN, 1)).alias("train_rows"),
        F.count(F.when(F.col("side") == TEST, 1)).alias("test_rows"),
    ).first().asDict()


def train_strength_regressor_from_csv(spark: SparkSession, tables_dir: str,
                                      model_root: str | None = None,
                                      quarantine_path: str | None = None) -> DataFrame:
    """Train the default strength forest straight from raw CSV exports: lines with nine
    numbers are used (split keyed by file and line), others are quarantined.

    Summary: used_lines, quarantined_lines, train_rows, test_rows, rmse, r2.
    """
    workspace.shared_dir(spark)
    prepared, quarantined = _csv_prepared(spark, tables_dir, quarantine_path)
    try:
        counts = _side_counts(prepared)
        model, scored = fit_regressor(prepared, MIX_FEATURES, MIX_TARGET, "rf")
        m = metrics.regression_metrics(scored, MIX_TARGET).first()
    finally:
        prepared.unpersist()
    models.save_model(model, model_location(spark, MODEL_PATHS[("regression", "rf")], model_root))
    return _summary(spark, {"used_lines": counts["used_lines"], "quarantined_lines": quarantined,
                            "train_rows": counts["train_rows"], "test_rows": counts["test_rows"],
                            "rmse": m["rmse"], "r2": m["r2"]},
                    "used_lines bigint, quarantined_lines bigint, train_rows bigint, "
                    "test_rows bigint, rmse double, r2 double")


def train_strength_band_classifier_from_csv(spark: SparkSession, tables_dir: str,
                                            model_root: str | None = None,
                                            quarantine_path: str | None = None) -> DataFrame:
    """Train the default strength-class forest straight from raw CSV exports.

    Summary: used_lines, train_rows, test_rows, num_labels, accuracy, weighted_f1.
    """
    workspace.shared_dir(spark)
    cached, _ = _csv_prepared(spark, tables_dir, quarantine_path)
    prepared = cached.withColumn(MIX_CLASS, band(MIX_TARGET))
    try:
        counts = _side_counts(prepared)
        model, scored, labels = fit_band_classifier(prepared, MIX_FEATURES, "rf")
        m = metrics.classification_metrics(
            metrics.confusion_counts(scored, MIX_CLASS, models.PREDICTED_CLASS_COL)).first()
    finally:
        cached.unpersist()
    models.save_model(model, model_location(spark, MODEL_PATHS[("classification", "rf")],
                                            model_root))
    return _summary(spark, {"used_lines": counts["used_lines"], "train_rows": counts["train_rows"],
                            "test_rows": counts["test_rows"], "num_labels": len(labels),
                            "accuracy": m["accuracy"], "weighted_f1": m["weighted_f1"]},
                    "used_lines bigint, train_rows bigint, test_rows bigint, num_labels int, "
                    "accuracy double, weighted_f1 double")
