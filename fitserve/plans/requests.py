"""Jobs over the request topic and the model registry: decoding, admission audit,
traffic profile, routing and request encoding.

The request log is the biggest input. Every job here is a per-record projection
and filter, with at most one aggregation whose groups are (model, outcome) or
(model, id); partial aggregation on each executor collapses a hot key such as a
monitoring canary before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve import workspace
from fitserve.operators import protocol, registry
from fitserve.operators.prepare import strip_names
from fitserve.schema import (
    MIX_CLASS,
    MIX_FEATURES,
    MIX_KEY,
    MIX_TARGET,
    NEWS_REGRESSION_MODEL,
    NEWS_TARGET,
    NEWS_URL,
    STRENGTH_REGRESSION_MODEL,
)
from fitserve.sources.streams import write_records
from fitserve.sources.tables import (
    MIX_TESTS,
    MODEL_REGISTRY,
    NEWS_ARTICLES,
    REPLY_LOG,
    REQUEST_LOG,
    read_spread,
    read_table,
)


def _serving(spark: SparkSession, tables_dir: str) -> list[registry.RegisteredModel]:
    return registry.registered_models(read_table(spark, tables_dir, MODEL_REGISTRY))


def decode_request_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request record as a typed row: partition, offset, record_key, request_id, model
    and the eight concrete features. Nothing is dropped or deduplicated."""
    records = read_spread(spark, tables_dir, REQUEST_LOG)
    return protocol.decode_requests(records, MIX_FEATURES, keep_meta=("partition", "offset")).drop(
        "parsed")


def decode_response_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply record as a typed row, for clients that match replies to their requests:
    partition, offset, timestamp, record_key, request_id, model, prediction (text), probability
    and status. Nothing is dropped or deduplicated."""
    return protocol.decode_replies(read_table(spark, tables_dir, REPLY_LOG))


def _audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = _serving(spark, tables_dir)
    records = read_spread(spark, tables_dir, REQUEST_LOG)
    decoded = protocol.decode_requests(records, registry.all_features(models))
    return decoded.withColumn("outcome", registry.outcome(models))


def request_admission_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per requested model and outcome (answered, or why not), non-zero counts only."""
    return (_audited(spark, tables_dir)
            .groupBy("model", "outcome")
            .agg(F.count(F.lit(1)).alias("records")))


def ignored_request_records(spark: SparkSession, tables_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """Every record no serving model answers, with the first reason: partition, offset,
    timestamp, model, reason. Written to a quarantine table and returned as written."""
    ignored = (_audited(spark, tables_dir)
               .filter(F.col("outcome") != F.lit(registry.ANSWERED))
               .select("partition", "offset", "timestamp", "model",
                       F.col("outcome").alias("reason")))
    output_path = output_path or workspace.run_path(spark, "quarantine", "ignored_requests")
    ignored.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each admitted record with the serving model that answers it: partition, offset,
    request_id, model_name."""
    return (_audited(spark, tables_dir)
            .filter(F.col("outcome") == F.lit(registry.ANSWERED))
            .select("partition", "offset", "request_id", F.col("model").alias("model_name")))


def requests_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per requested model name (exact text, null its own group): records,
    distinct non-null ids, first and last record time."""
    records = read_spread(spark, tables_dir, REQUEST_LOG)
    decoded = protocol.decode_requests(records, (), keep_meta=("timestamp",))
    return decoded.groupBy("model").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("request_id").alias("distinct_ids"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def request_fields_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required payload fields of every serving or staging model, in order."""
    return registry.request_fields(read_table(spark, tables_dir, MODEL_REGISTRY))


def check_training_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each registry model's training table has its features and target.

    Concrete models train on mix_tests, the news model on news_articles; the
    strength class is derived from Strength, so Strength is what is checked.
    """
    mix_cols = read_table(spark, tables_dir, MIX_TESTS).columns
    news_cols = read_table(spark, tables_dir, NEWS_ARTICLES).columns
    return registry.training_column_check(
        read_table(spark, tables_dir, MODEL_REGISTRY),
        target_table={MIX_TARGET: MIX_TESTS, MIX_CLASS: MIX_TESTS, NEWS_TARGET: NEWS_ARTICLES},
        table_columns={MIX_TESTS: mix_cols, NEWS_ARTICLES: news_cols},
        derived_targets={MIX_CLASS: MIX_TARGET},
    )


def _to_folder(spark: SparkSession, records: DataFrame, folder: str | None, name: str) -> DataFrame:
    folder = folder or workspace.run_path(spark, "outbox", name)
    write_records(records, folder, mode="errorifexists")
    return spark.read.parquet(folder)


def encode_mix_requests(spark: SparkSession, tables_dir: str,
                        model_name: str = STRENGTH_REGRESSION_MODEL,
                        folder: str | None = None) -> DataFrame:
    """Every mix test as a request record keyed by its sample_id, repeats included,
    written to a record folder (use ``kafka_write`` for a topic) and returned as written."""
    df = read_table(spark, tables_dir, MIX_TESTS)
    records = protocol.encode_requests(df, model_name, MIX_FEATURES, id_col=MIX_KEY)
    return _to_folder(spark, records, folder, "mix_requests")


def news_features(df: DataFrame) -> list[str]:
    """The news model's features: every column but url and shares, in table order."""
    return [c for c in df.columns if c not in (NEWS_URL, NEWS_TARGET)]


def encode_news_requests(spark: SparkSession, tables_dir: str,
                         model_name: str = NEWS_REGRESSION_MODEL,
                         folder: str | None = None) -> DataFrame:
    """Every news article as a request record keyed by its url (null url, null key),
    written to a record folder and returned as written."""
    df = strip_names(read_table(spark, tables_dir, NEWS_ARTICLES))
    records = protocol.encode_requests(df, model_name, news_features(df), id_col=NEWS_URL)
    return _to_folder(spark, records, folder, "news_requests")
