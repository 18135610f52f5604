"""Jobs over the concrete mix tests: cleaning, labelling, splits, baselines and
stand-in predictor metrics.

Every job reads ``mix_tests`` from a tables folder and returns a lazy
DataFrame. Aggregations are partial on each executor, and the only shuffles are
keyed on a class or a whole row, so a hot lab code or a repeated sample cannot
pile up in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitserve import workspace
from fitserve.functions.bands import band
from fitserve.functions.split import TEST, TRAIN, side
from fitserve.operators import metrics, models
from fitserve.operators.prepare import clean, random_side
from fitserve.schema import MIX_CLASS, MIX_FEATURES, MIX_KEY, MIX_TARGET
from fitserve.sources.tables import MIX_TESTS, read_table

MEASURES = (*MIX_FEATURES, MIX_TARGET)


def mix_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MIX_TESTS)


def clean_mix(df: DataFrame, keep=(MIX_KEY,)) -> DataFrame:
    """Clean rows: key columns, the eight features and Strength as double, none null or NaN.
    Signs are not checked and repeated rows each stay."""
    return clean(df, MIX_FEATURES, MIX_TARGET, keep=keep)


def labelled(df: DataFrame) -> DataFrame:
    """Clean rows with their strength class and keyed split side."""
    return (clean_mix(df)
            .withColumn(MIX_CLASS, band(MIX_TARGET))
            .withColumn("side", side(MIX_KEY)))


# ---------------------------------------------------------------- reports

def cleaning_report(df: DataFrame) -> DataFrame:
    """input_rows, null_rows, nan_rows, clean_rows and repeated_rows (rows minus distinct rows).

    One shuffle: rows are grouped by all their columns (NaN equals NaN, null equals
    null), counted map-side first, and every figure comes from those groups.
    """
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for c in MEASURES:
        x = F.col(c)
        any_null = any_null | x.isNull()
        any_nan = any_nan | F.isnan(x.cast("double"))
    groups = (df.groupBy(*df.columns)
              .agg(F.count(F.lit(1)).alias("_n"))
              .select("_n", any_null.alias("_null"), (~any_null & any_nan).alias("_nan")))
    zero = F.lit(0).cast("bigint")
    summary = groups.agg(
        F.coalesce(F.sum("_n"), zero).alias("input_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), zero).alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("_nan"), F.col("_n"))), zero).alias("nan_rows"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return summary.select(
        "input_rows", "null_rows", "nan_rows",
        (F.col("input_rows") - F.col("null_rows") - F.col("nan_rows")).alias("clean_rows"),
        (F.col("input_rows") - F.col("_distinct")).alias("repeated_rows"),
    )


def class_distribution(df: DataFrame) -> DataFrame:
    """Clean rows per strength class, sorted by class name (binary order)."""
    return (clean_mix(df, keep=())
            .select(band(MIX_TARGET).alias(MIX_CLASS))
            .groupBy(MIX_CLASS).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col(MIX_CLASS).asc()))


def label_dictionary(df: DataFrame) -> DataFrame:
    """Classes of all clean rows numbered by falling count, ties by name: concrete_class,
    rows, label_index. The same order the classifiers' label indexer uses."""
    counts = (clean_mix(df, keep=())
              .select(band(MIX_TARGET).alias(MIX_CLASS))
              .groupBy(MIX_CLASS).agg(F.count(F.lit(1)).alias("rows")))
    # One row per class (at most the number of bands), so a global window is cheap.
    order = Window.orderBy(F.col("rows").desc(), F.col(MIX_CLASS).asc())
    return counts.select(MIX_CLASS, "rows",
                         (F.row_number().over(order) - 1).cast("int").alias("label_index"))


def decode_label_indexes(df: DataFrame) -> DataFrame:
    """Each clean row's class index (as the classifier sees it) decoded back to its name
    with the label dictionary; an index outside it fails the job."""
    rows = clean_mix(df).withColumn(MIX_CLASS, band(MIX_TARGET))
    indexer = StringIndexer(inputCol=MIX_CLASS, outputCol="label_index", handleInvalid="error",
                            stringOrderType="frequencyDesc").fit(rows)
    decoder = IndexToString(inputCol="label_index", outputCol="decoded_class",
                            labels=list(indexer.labels))
    indexed = indexer.transform(rows.select(MIX_KEY, MIX_CLASS))
    return decoder.transform(indexed).select(
        MIX_KEY, F.col("label_index").cast("double").alias("label_index"),
        F.col("decoded_class").alias(MIX_CLASS))


def random_split_sizes(df: DataFrame, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """clean_rows, train_rows, test_rows of a random split without a key, in which equal rows are
    drawn one by one."""
    return random_side(clean_mix(df, keep=()), train_share, seed).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count(F.when(F.col("side") == TRAIN, 1)).alias("train_rows"),
        F.count(F.when(F.col("side") == TEST, 1)).alias("test_rows"),
    )


def assemble_features(df: DataFrame) -> DataFrame:
    """sample_id and the eight features as one array of doubles, as the models' assembler
    packs them: null becomes NaN; NaN, infinity and negatives stay. No row is dropped."""
    nan = F.lit(float("nan"))
    return df.select(
        MIX_KEY,
        F.array(*[F.coalesce(F.col(c).cast("double"), nan) for c in MIX_FEATURES])
        .alias("features"))


def label_mix_tests(df: DataFrame) -> DataFrame:
    """The prepared training table: sample_id, features, Strength, concrete_class, side."""
    return labelled(df).select(MIX_KEY, *MIX_FEATURES, MIX_TARGET, MIX_CLASS, "side")


# --------------------------------------------------------- trivial baselines

def mean_predictor_baseline(df: DataFrame) -> DataFrame:
    """Test error of always predicting the training mean: train_mean, test_rows, rmse, r2."""
    rows = labelled(df).select(MIX_TARGET, "side")
    train_mean = (rows.filter(F.col("side") == TRAIN)
                  .agg(F.avg(MIX_TARGET).alias("m")).first()["m"])
    test = (rows.filter(F.col("side") == TEST)
            .select(MIX_TARGET, F.lit(train_mean).cast("double").alias("prediction")))
    m = metrics.regression_metrics(test, MIX_TARGET, "prediction")
    return m.select(F.lit(train_mean).cast("double").alias("train_mean"),
                    F.col("rows").alias("test_rows"), "rmse", "r2")


def majority_class_baseline(df: DataFrame) -> DataFrame:
    """The most common training class (ties by name) and its share of test rows."""
    per_class = (labelled(df)
                 .groupBy(MIX_CLASS)
                 .agg(F.count(F.when(F.col("side") == TRAIN, 1)).alias("train_n"),
                      F.count(F.when(F.col("side") == TEST, 1)).alias("test_n")))
    rank = F.when(F.col("train_n") > 0, F.struct((-F.col("train_n")).alias("k"),
                                                 F.col(MIX_CLASS).alias("c")))
    zero = F.lit(0).cast("bigint")
    agg = per_class.agg(
        F.min_by(F.struct(F.col(MIX_CLASS).alias("c"), F.col("test_n").alias("t")), rank)
        .alias("_top"),
        F.coalesce(F.sum("train_n"), zero).cast("bigint").alias("train_rows"),
        F.coalesce(F.sum("test_n"), zero).cast("bigint").alias("test_rows"),
    )
    return agg.select(
        F.col("_top.c").alias("majority_class"), "train_rows", "test_rows",
        F.when(F.col("test_rows") > 0,
               F.coalesce(F.col("_top.t"), zero) / F.col("test_rows"))
        .otherwise(F.lit(0.0)).alias("accuracy"))


# ------------------------------------------------- stand-in formula predictor

def formula_prediction() -> Column:
    """A physical rule of thumb for strength: 22(C + S/2 + F/4)/W x A/(A + 8).

    Null where a divisor is zero; such rows are dropped with the other non-finite ones.
    """
    c, s, fa, w, a = (F.col(n) for n in ("Cement", "BlastFurnaceSlag", "FlyAsh", "Water", "Age"))
    binder = F.lit(22.0) * (c + s / F.lit(2.0) + fa / F.lit(4.0))
    return F.try_divide(F.try_divide(binder, w) * a, a + F.lit(8.0))


def formula_test_rows(df: DataFrame) -> DataFrame:
    """Test rows scored by the stand-in rule: Strength, prediction and both classes."""
    inf = float("inf")
    p = F.col("prediction")
    return (labelled(df)
            .filter(F.col("side") == TEST)
            .select(MIX_TARGET, MIX_CLASS, formula_prediction().alias("prediction"))
            .filter(p.isNotNull() & ~F.isnan(p) & (p != F.lit(inf)) & (p != F.lit(-inf)))
            .withColumn("predicted_class", band("prediction")))


def formula_regression_metrics(df: DataFrame) -> DataFrame:
    """rows, rmse, r2 (test mean) and mae of the stand-in rule on test rows."""
    return metrics.regression_metrics(formula_test_rows(df), MIX_TARGET, "prediction").select(
        "rows", "rmse", "r2", "mae")


def formula_confusion_counts(df: DataFrame) -> DataFrame:
    """Test rows per (true_class, predicted_class) of the stand-in rule."""
    return metrics.confusion_counts(formula_test_rows(df), MIX_CLASS, "predicted_class")


def formula_classification_metrics(df: DataFrame) -> DataFrame:
    """rows, accuracy and true-class-weighted f1, precision, recall of the stand-in rule."""
    return metrics.classification_metrics(formula_confusion_counts(df))


def formula_per_class_scores(df: DataFrame) -> DataFrame:
    """Per true class of test rows: n, predicted, correct, precision, recall, f1, weight."""
    return metrics.per_class_scores(formula_confusion_counts(df))


# ------------------------------------------------------------ job entries

def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(mix_tests(spark, tables_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


run_cleaning_report = _job(cleaning_report)
run_class_distribution = _job(class_distribution)
run_decode_label_indexes = _job(decode_label_indexes)
run_random_split_sizes = _job(random_split_sizes)
run_assemble_features = _job(assemble_features)


def run_label_dictionary(spark: SparkSession, tables_dir: str,
                         model_path: str | None = None) -> DataFrame:
    """:func:`label_dictionary` of all mix tests. The fitted label indexer that holds it is saved
    at ``model_path`` (default: under the shared folder)."""
    tests = mix_tests(spark, tables_dir)
    classes = clean_mix(tests, keep=()).select(band(MIX_TARGET).alias(MIX_CLASS))
    models.save_model(models.index_labels(classes, MIX_CLASS),
                      model_path or workspace.work_path(spark, "models", "strength_class_indexer"))
    return label_dictionary(tests)


def run_label_mix_tests(spark: SparkSession, tables_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """Build the prepared training table of clean mix tests with their strength class and
    keyed side, write it and return it as written."""
    output_path = output_path or workspace.run_path(spark, "prepared", "mix_training_table")
    label_mix_tests(mix_tests(spark, tables_dir)).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)
run_mean_predictor_baseline = _job(mean_predictor_baseline)
run_majority_class_baseline = _job(majority_class_baseline)
run_formula_regression_metrics = _job(formula_regression_metrics)
run_formula_classification_metrics = _job(formula_classification_metrics)
run_formula_confusion_counts = _job(formula_confusion_counts)
run_formula_per_class_scores = _job(formula_per_class_scores)
