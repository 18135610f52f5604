"""Evaluation and batch scoring with saved pipelines.

Each job loads its pipeline once on the driver; Spark ships the fitted stages to
the executors with the tasks, so scoring is a map-only pass over the table (no
shuffle), and a metric set is one more aggregation over the scored rows.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve import workspace
from fitserve.functions.bands import band
from fitserve.functions.split import TEST, side
from fitserve.operators import metrics, models
from fitserve.operators.prepare import clean, preview, strip_names
from fitserve.plans.training import prepare_news
from fitserve.schema import MIX_FEATURES, MIX_KEY, MIX_TARGET, NEWS_TARGET, NEWS_URL
from fitserve.sources.tables import MIX_TESTS, NEWS_ARTICLES, read_spread


def _clean_mix(spark: SparkSession, tables_dir: str, keep=(MIX_KEY,)) -> DataFrame:
    # Forest scoring costs about a millisecond of CPU per row, so a small table is
    # spread over all task slots first.
    return clean(read_spread(spark, tables_dir, MIX_TESTS), MIX_FEATURES, MIX_TARGET, keep=keep)


def _write(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a result table and return it as written; ``replace`` swaps out an earlier
    table at ``path``, otherwise an existing table is an error."""
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ evaluation

def evaluate_saved_strength_regressor(spark: SparkSession, tables_dir: str,
                                      model_path: str) -> DataFrame:
    """Score every clean mix test with a saved strength regressor: scored_rows, rmse,
    r2 (mean over scored rows) and mean_prediction."""
    model = models.load_model(model_path)
    scored = models.score(model, _clean_mix(spark, tables_dir, keep=()))
    return metrics.regression_metrics(scored, MIX_TARGET).select(
        F.col("rows").alias("scored_rows"), "rmse", "r2", "mean_prediction")


def evaluate_saved_news_regressor(spark: SparkSession, tables_dir: str,
                                  model_path: str) -> DataFrame:
    """Score every news article with a saved news pipeline: scored_rows, rmse and r2 of
    ln(1 + shares), in log space. A null feature fails the job."""
    model = models.load_model(model_path)
    prepared, _ = prepare_news(read_spread(spark, tables_dir, NEWS_ARTICLES))
    scored = models.score(model, prepared)
    return metrics.regression_metrics(scored, NEWS_TARGET).select(
        F.col("rows").alias("scored_rows"), "rmse", "r2")


def evaluate_saved_band_classifier(spark: SparkSession, tables_dir: str,
                                   model_path: str) -> DataFrame:
    """Score every clean mix test with a saved band classifier: scored_rows, accuracy and
    true-class-weighted f1, precision and recall, against the band of Strength."""
    model = models.load_model(model_path)
    rows = _clean_mix(spark, tables_dir, keep=()).withColumn("true_class", band(MIX_TARGET))
    # The label column is not needed for scoring; without it the indexer stage is skipped.
    scored = models.score(model, rows)
    confusion = metrics.confusion_counts(scored, "true_class", models.PREDICTED_CLASS_COL)
    return metrics.classification_metrics(confusion).select(
        F.col("rows").alias("scored_rows"), "accuracy", "weighted_f1", "weighted_precision",
        "weighted_recall")


def preview_scored_test_rows(spark: SparkSession, tables_dir: str, model_path: str,
                             n: int = 10, ordered: bool = False) -> DataFrame:
    """``n`` scored rows of the keyed test side beside their measured strength:
    sample_id, Strength, prediction (in sample_id order when ``ordered``)."""
    model = models.load_model(model_path)
    test = _clean_mix(spark, tables_dir).filter(side(MIX_KEY) == F.lit(TEST))
    # Only the rows to show are scored.
    shown = preview(test, [MIX_KEY, MIX_TARGET, *MIX_FEATURES], n, [MIX_KEY] if ordered else None)
    return models.score(model, shown).select(MIX_KEY, MIX_TARGET, "prediction")


# --------------------------------------------------------------- batch scoring

def score_mix_tests(spark: SparkSession, tables_dir: str, model_path: str,
                    output_path: str | None = None) -> DataFrame:
    """Predicted strength for every clean mix test: sample_id, lab_code, Strength,
    prediction; written to ``output_path`` (replacing an earlier table) and read back."""
    model = models.load_model(model_path)
    rows = _clean_mix(spark, tables_dir, keep=(MIX_KEY, "lab_code"))
    out = models.score(model, rows).select(MIX_KEY, "lab_code", MIX_TARGET, "prediction")
    return _write(out, output_path or workspace.work_path(spark, "predictions", "mix_tests"),
                  replace=True)


def score_news_articles(spark: SparkSession, tables_dir: str, model_path: str,
                        output_path: str | None = None) -> DataFrame:
    """Predicted log share count for every news article: url, shares, log_shares,
    prediction; written and read back. A null feature fails the job (the pipeline's
    assembler runs in error mode)."""
    model = models.load_model(model_path)
    raw = strip_names(read_spread(spark, tables_dir, NEWS_ARTICLES))
    features = [c for c in raw.columns if c not in (NEWS_URL, NEWS_TARGET)]
    shares = F.col(NEWS_TARGET)
    rows = raw.select(NEWS_URL, NEWS_TARGET,
                      F.when(shares > -1, F.log1p(shares.cast("double"))).alias("log_shares"),
                      *[F.col(f).cast("double").alias(f) for f in features])
    out = models.score(model, rows).select(NEWS_URL, NEWS_TARGET, "log_shares", "prediction")
    return _write(out, output_path or workspace.run_path(spark, "predictions", "news_articles"))


def score_band_probabilities(spark: SparkSession, tables_dir: str, model_path: str,
                             output_path: str | None = None) -> DataFrame:
    """Predicted strength class and class probabilities (label-index order, the last for
    unseen classes) for every clean mix test; written and read back."""
    model = models.load_model(model_path)
    scored = models.score(model, _clean_mix(spark, tables_dir))
    out = scored.select(MIX_KEY, F.col(models.PREDICTED_CLASS_COL).alias("predicted_class"),
                        vector_to_array(F.col("probability")).alias("probability"))
    return _write(out, output_path or workspace.run_path(spark, "predictions", "band_probabilities"))
