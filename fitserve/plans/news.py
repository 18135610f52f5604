"""Jobs over the news export: the scale factors of the popularity model, the scaled
feature table, and how often articles are shared by channel and weekday."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve import workspace
from fitserve.operators import models
from fitserve.operators.prepare import strip_names
from fitserve.operators.quantiles import quantiles
from fitserve.schema import NEWS_TARGET, NEWS_URL
from fitserve.sources.tables import NEWS_ARTICLES, read_table


def _news(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    df = strip_names(read_table(spark, tables_dir, NEWS_ARTICLES))
    return df, [c for c in df.columns if c not in (NEWS_URL, NEWS_TARGET)]


def feature_stddevs(df: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: feature, position, stddev (sample; 0 with fewer than two rows)
    and factor = 1 / stddev (0 when stddev is 0). One aggregation pass over the table."""
    n = F.count(F.lit(1))
    stats = df.agg(n.alias("_n"), *[F.stddev_samp(F.col(f).cast("double")).alias(f"_s{i}")
                                    for i, f in enumerate(features)])
    per_feature = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                 F.when(F.col("_n") >= 2, F.col(f"_s{i}")).otherwise(F.lit(0.0)).alias("stddev"))
        for i, f in enumerate(features)])
    out = stats.select(F.inline(per_feature))
    return out.select("feature", F.col("position").cast("int"), "stddev",
                      F.when(F.col("stddev") != 0.0, F.lit(1.0) / F.col("stddev"))
                      .otherwise(F.lit(0.0)).alias("factor"))


def news_feature_stddevs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature scale factors of the news model over all articles."""
    df, features = _news(spark, tables_dir)
    return feature_stddevs(df, features)


def scale_news_features(spark: SparkSession, tables_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """Every article's 59 features divided by their sample standard deviation, without
    centring (a constant feature becomes 0): url, scaled. The fitted scaling stage,
    which stores the factors, is saved at ``model_path`` (default: under the shared
    folder)."""
    df, features = _news(spark, tables_dir)
    typed = df.select(NEWS_URL, *[F.col(f).cast("double").alias(f) for f in features])
    fitted = Pipeline(stages=[models.assembler(features, "error"), models.scaler()]).fit(typed)
    models.save_model(fitted, model_path or workspace.work_path(spark, "models", "news_feature_scaler"))
    return fitted.transform(typed).select(
        NEWS_URL, vector_to_array(F.col(models.SCALED_COL)).alias("scaled"))


def _flagged(df: DataFrame, prefix: str) -> Column:
    """Name endings of the columns with this prefix that equal 1, ``none`` without any."""
    names = F.filter(F.array(*[F.when(F.col(name) == 1, name.removeprefix(prefix))
                               for name in df.columns if name.startswith(prefix)]),
                     lambda name: name.isNotNull())
    return F.when(F.size(names) > 0, names).otherwise(F.array(F.lit("none")))


def shares_by_channel_and_weekday(articles: DataFrame) -> DataFrame:
    """How often articles are shared, by channel and weekday: articles, median_shares (the least
    value that half of them do not exceed) and mean_log_shares, the scale the model predicts.

    An article of several channels counts in each. One that was crawled again counts once, with its
    highest shares; articles without url are told apart. Negative share counts are left out.
    """
    group = ["channel", "weekday"]
    rows = (articles.where(F.col(NEWS_TARGET) >= 0)
            .select(NEWS_URL, F.col(NEWS_TARGET).alias("shares"),
                    F.explode(_flagged(articles, "data_channel_is_")).alias("channel"),
                    _flagged(articles, "weekday_is_").alias("weekdays"))
            .select(NEWS_URL, "shares", "channel", F.explode("weekdays").alias("weekday")))
    crawled = (rows.where(F.col(NEWS_URL).isNotNull()).groupBy(*group, NEWS_URL)
               .agg(F.max("shares").alias("shares")).select(*group, "shares"))
    counted = crawled.unionByName(rows.where(F.col(NEWS_URL).isNull()).select(*group, "shares"))
    means = counted.groupBy(*group).agg(F.count(F.lit(1)).alias("articles"),
                                        F.avg(F.log1p("shares")).alias("mean_log_shares"))
    medians = quantiles(counted.withColumn("shares", F.col("shares").cast("double")), group,
                        "shares", (50,))
    return means.join(medians, group).select(
        *group, "articles", F.col("p50").cast("int").alias("median_shares"), "mean_log_shares")


def news_shares_by_channel_and_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`shares_by_channel_and_weekday` of the whole ``news_articles`` table."""
    return shares_by_channel_and_weekday(_news(spark, tables_dir)[0])
