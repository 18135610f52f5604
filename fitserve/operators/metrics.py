"""Model quality metrics as lazy aggregations.

Each metric set is one aggregation pass (partial aggregation on every executor,
then a single tiny final merge), instead of one evaluator job per metric.
Class metrics start from confusion counts, whose size is bounded by the number of
classes squared, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or null when den is 0 or null."""
    return F.when(den != F.lit(0), num / den)


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """One row: rows, rmse, r2 (1 - SSE/SST with this table's mean; null when SST = 0), mae,
    mean_prediction."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    err = y - p
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(y).alias("_var"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(p).alias("mean_prediction"),
    )
    sst = F.col("_var") * F.col("rows")
    return agg.select(
        "rows",
        F.sqrt(F.col("_sse") / F.col("rows")).alias("rmse"),
        F.when(sst > F.lit(0.0), F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
        "mae",
        "mean_prediction",
    )


def confusion_counts(scored: DataFrame, label: str, prediction: str,
                     out: str = "rows") -> DataFrame:
    """Rows per (true, predicted) class pair that occurs."""
    return scored.groupBy(F.col(label).alias("true_class"),
                          F.col(prediction).alias("predicted_class")).agg(
        F.count(F.lit(1)).alias(out))


def _class_totals(confusion: DataFrame, rows: str = "rows") -> DataFrame:
    """Per class: n (true rows), predicted (rows predicted as it), correct."""
    r = F.col(rows)
    zero = F.lit(0).cast("bigint")
    hit = F.when(F.col("true_class") == F.col("predicted_class"), r).otherwise(zero)
    both_sides = F.array(
        F.struct(F.col("true_class").alias("c"), r.alias("n"), zero.alias("m"), hit.alias("tp")),
        F.struct(F.col("predicted_class").alias("c"), zero.alias("n"), r.alias("m"),
                 zero.alias("tp")),
    )
    return (confusion.select(F.inline(both_sides))
            .groupBy("c")
            .agg(F.sum("n").alias("n"), F.sum("m").alias("predicted"), F.sum("tp").alias("correct")))


def _scores(totals: DataFrame) -> DataFrame:
    n, m, tp = F.col("n"), F.col("predicted"), F.col("correct")
    precision = F.when(m > F.lit(0), tp / m).otherwise(F.lit(0.0))
    recall = tp / n
    f1 = F.when((F.col("precision") + F.col("recall")) > F.lit(0.0),
                F.lit(2.0) * F.col("precision") * F.col("recall")
                / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return (totals.filter(n > F.lit(0))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", f1))


def per_class_scores(confusion: DataFrame, rows: str = "rows") -> DataFrame:
    """Per true class: n, predicted, correct, precision (0 if never predicted), recall, f1
    (0 if precision and recall are 0) and weight n/N."""
    from pyspark.sql.window import Window

    scored = _scores(_class_totals(confusion, rows))
    # The table has one row per class (bounded by the label set), so one window
    # partition over it is cheap.
    total = F.sum("n").over(Window.partitionBy())
    return scored.select(
        F.col("c").alias("concrete_class"), "n", "predicted", "correct",
        "precision", "recall", "f1", (F.col("n") / total).alias("weight"))


def classification_metrics(confusion: DataFrame, rows: str = "rows") -> DataFrame:
    """One row: rows N, accuracy, and true-class-weighted f1, precision and recall."""
    scored = _scores(_class_totals(confusion, rows))
    agg = scored.agg(
        F.sum("n").alias("rows"),
        F.sum("correct").alias("_tp"),
        F.sum(F.col("n") * F.col("f1")).alias("_f1"),
        F.sum(F.col("n") * F.col("precision")).alias("_p"),
        F.sum(F.col("n") * F.col("recall")).alias("_r"),
    )
    n = F.coalesce(F.col("rows"), F.lit(0).cast("bigint"))
    return agg.select(
        n.alias("rows"),
        _safe_ratio(F.col("_tp"), n).alias("accuracy"),
        _safe_ratio(F.col("_f1"), n).alias("weighted_f1"),
        _safe_ratio(F.col("_p"), n).alias("weighted_precision"),
        _safe_ratio(F.col("_r"), n).alias("weighted_recall"),
    )
