"""Reports on served traffic: unanswered requests, waiting times and drift of the inputs.

A monitoring probe may send a tenth of all records under one id. Its records are aggregated
before they move wherever one figure per id is enough, and cut by the hour where single
records must be matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitserve import workspace
from fitserve.functions.dates import utc_day
from fitserve.operators import protocol, registry
from fitserve.operators.prepare import clean, strip_names
from fitserve.operators.quantiles import quantiles
from fitserve.schema import MIX_FEATURES, MIX_TARGET, NEWS_TARGET
from fitserve.sources.tables import (
    MIX_TESTS,
    MODEL_REGISTRY,
    NEWS_ARTICLES,
    REPLY_LOG,
    REQUEST_LOG,
    read_spread,
    read_table,
)

# What identifies a record of any topic; a record delivered twice has the same place.
PLACE = ("topic", "partition", "offset")


def find_unanswered(requests: DataFrame, replies: DataFrame,
                    models: list[registry.RegisteredModel]) -> DataFrame:
    """Valid requests to ``models`` without a reply to their id and model at or after their own
    time: topic, partition, offset, timestamp, request_id and model, once per record."""
    valid = (protocol.decode_requests(requests, registry.all_features(models), (*PLACE, "timestamp"))
             .where(registry.outcome(models) == registry.ANSWERED)
             .select(*PLACE, "timestamp", "request_id", "model"))
    last = (protocol.decode_requests(replies, (), ("timestamp",))
            .groupBy("request_id", "model").agg(F.max("timestamp").alias("last_reply")))
    return (valid.join(last, ["request_id", "model"], "left")
            .where(F.col("last_reply").isNull() | (F.col("last_reply") < F.col("timestamp")))
            .select(*PLACE, "timestamp", "request_id", "model").dropDuplicates([*PLACE]))


def unanswered_requests(spark: SparkSession, tables_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """Write the valid requests of the request log that never got a reply to a table, so that they
    can be answered or sent again, and return it."""
    found = find_unanswered(read_spread(spark, tables_dir, REQUEST_LOG),
                            read_spread(spark, tables_dir, REPLY_LOG),
                            registry.registered_models(read_table(spark, tables_dir, MODEL_REGISTRY)))
    output_path = output_path or workspace.run_path(spark, "unanswered_requests")
    found.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def reply_delays(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """``model`` and ``delay`` in seconds of every reply, from the latest request with its id and
    model that is not after it; null without such a request.

    Records of one id are matched hour by hour. What an hour inherits from earlier ones is a single
    time, so an id with very many records is spread over as many tasks as there are hours.
    """
    def decoded(records: DataFrame) -> DataFrame:
        return (protocol.decode_requests(records, (), (*PLACE, "timestamp"))
                .where(F.col("request_id").isNotNull() & F.col("model").isNotNull())
                .withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600)))

    key = ["request_id", "model"]
    asked = decoded(requests).select(*key, "hour", "timestamp", F.col("timestamp").alias("asked"))
    asked = asked.distinct()
    answered = decoded(replies).dropDuplicates([*PLACE]).select(
        *key, "hour", "timestamp", F.lit(None).cast("timestamp").alias("asked"))
    records = asked.withColumn("is_reply", F.lit(False)).unionByName(
        answered.withColumn("is_reply", F.lit(True)))
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    inherited = records.groupBy(*key, "hour").agg(F.max("asked").alias("latest")).select(
        *key, "hour", F.max("latest").over(earlier).alias("inherited"))
    # The frame ends with all records of the same time, so a request at a reply's time counts.
    so_far = Window.partitionBy(*key, "hour").orderBy("timestamp").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = (records.withColumn("latest", F.max("asked").over(so_far)).where("is_reply")
               .join(inherited, [*key, "hour"], "left"))
    start = F.coalesce("latest", "inherited")
    return matched.select("model", ((F.unix_micros("timestamp") - F.unix_micros(start)) / 1e6)
                          .alias("delay"))


def next_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """``requests`` with ``next_reply``, the time of the first reply to their id and model that is
    not before them, null without one.

    As in :func:`reply_delays`, the records of one id are matched hour by hour.
    """
    def by_hour(records: DataFrame) -> DataFrame:
        return records.withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600))

    key = ["request_id", "model"]
    answered = by_hour(protocol.decode_requests(replies, (), ("timestamp",))
                       .select(*key, "timestamp", F.col("timestamp").alias("replied")).distinct())
    records = by_hour(requests).unionByName(answered, allowMissingColumns=True)
    later = Window.partitionBy(*key).orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    inherited = answered.groupBy(*key, "hour").agg(F.min("replied").alias("first")).unionByName(
        by_hour(requests).select(*key, "hour").distinct(), allowMissingColumns=True)
    inherited = inherited.groupBy(*key, "hour").agg(F.min("first").alias("first")).select(
        *key, "hour", F.min("first").over(later).alias("inherited"))
    from_now = Window.partitionBy(*key, "hour").orderBy("timestamp").rangeBetween(
        Window.currentRow, Window.unboundedFollowing)
    return (records.withColumn("next", F.min("replied").over(from_now)).where("replied is null")
            .join(inherited, [*key, "hour"], "left")
            .select(*requests.columns, F.coalesce("next", "inherited").alias("next_reply")))


def find_outages(requests: DataFrame, replies: DataFrame, models: list[registry.RegisteredModel],
                 patience: int = 600, least: int = 5) -> DataFrame:
    """Spells in which a model left at least ``least`` valid requests in a row without a reply for
    more than ``patience`` seconds: model, first and last request time, requests and how many of
    them never got a reply.

    A model's requests are numbered hour by hour, so no task holds all requests of one model.
    """
    valid = (protocol.decode_requests(requests, registry.all_features(models), (*PLACE, "timestamp"))
             .where(registry.outcome(models) == registry.ANSWERED)
             .select(*PLACE, "timestamp", "request_id", "model").dropDuplicates([*PLACE]))
    waited = F.unix_micros("next_reply") - F.unix_micros("timestamp")
    in_time = F.coalesce(waited <= patience * 1_000_000, F.lit(False)).cast("long")
    judged = (next_replies(valid, replies).withColumn("in_time", in_time)
              .withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600)))
    # Late requests with the same number of punctual ones before them are one spell.
    hours = Window.partitionBy("model").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = judged.groupBy("model", "hour").agg(F.sum("in_time").alias("punctual")).select(
        "model", "hour", F.coalesce(F.sum("punctual").over(hours), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("model", "hour").orderBy("timestamp", *PLACE).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (judged.withColumn("within", F.sum("in_time").over(so_far)).where("in_time = 0")
            .join(before, ["model", "hour"])
            .groupBy("model", (F.col("before") + F.col("within")).alias("spell"))
            .agg(F.min("timestamp").alias("first_request"), F.max("timestamp").alias("last_request"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("next_reply").isNull()).alias("unanswered"))
            .where(F.col("requests") >= least).drop("spell"))


def find_serving_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`find_outages` of all serving models over the whole request and reply logs."""
    return find_outages(read_spread(spark, tables_dir, REQUEST_LOG),
                        read_spread(spark, tables_dir, REPLY_LOG),
                        registry.registered_models(read_table(spark, tables_dir, MODEL_REGISTRY)))


def reply_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long requests waited for their reply, per model: replies, those without a request,
    and the least, median, 95% and longest delay in seconds."""
    delays = workspace.staged(reply_delays(read_spread(spark, tables_dir, REQUEST_LOG),
                                           read_spread(spark, tables_dir, REPLY_LOG)), "reply_delays")
    counts = delays.groupBy("model").agg(
        F.count(F.lit(1)).alias("replies"), F.count_if(F.col("delay").isNull()).alias("unmatched"))
    return (counts.join(quantiles(delays, ["model"], "delay", (50, 95)), "model", "left")
            .select("model", "replies", "unmatched", F.col("min").alias("min_delay"),
                    F.col("p50").alias("median_delay"), F.col("p95").alias("p95_delay"),
                    F.col("max").alias("max_delay")))


def _long(table: DataFrame, keys: list[str], features: Column) -> DataFrame:
    """One row per non-null feature value: the keys, ``feature`` and ``value``."""
    return (table.select(*keys, F.inline(features)).where(F.col("value").isNotNull()))


def _named(features) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"))
                     for name in features])


def _profile(values: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    names = {"min": "min", "p5": "p05", "p50": "median", "p95": "p95", "max": "max"}
    return quantiles(values, keys, "value").select(
        *keys, *[F.col(name).alias(f"{prefix}_{shown}") for name, shown in names.items()])


_PROFILE = ("min", "p05", "median", "p95", "max")
_DRIFT_SCHEMA = ", ".join([
    "model string, day date, feature string, requests bigint, outside bigint",
    *[f"{side}_{name} double" for side in ("request", "train") for name in _PROFILE]])


def input_drift(requests: DataFrame, models: list[registry.RegisteredModel],
                training: dict[str, DataFrame]) -> DataFrame:
    """Requested feature values per model, UTC day and feature beside those of the training table.

    ``training`` gives the training rows of each model by name; models may share a table.
    ``outside`` counts requested values beyond the training range, and NaN. Without models there
    are no rows. Decoded requests and training ranges are written before they are compared: each
    is used several times, and one plan of all steps would take much of the driver's memory.
    """
    if not models:
        return requests.sparkSession.createDataFrame([], _DRIFT_SCHEMA)
    features = F.lit(None)
    for model in models:
        features = F.when(F.col("model") == model.name, _named(model.features)).otherwise(features)
    decoded = protocol.decode_requests(requests, registry.all_features(models), ("timestamp",))
    keys = ["model", "day", "feature"]
    served = workspace.staged(
        decoded.where(F.col("model").isin([model.name for model in models]))
        .select("model", utc_day("timestamp").alias("day"), *registry.all_features(models)),
        "served_requests")
    asked = _long(served, ["model", "day"], features)
    # Each table is profiled once, for all features that its models take.
    tables: dict[int, list[registry.RegisteredModel]] = {}
    for model in models:
        tables.setdefault(id(training[model.name]), []).append(model)
    ranges = None
    for users in tables.values():
        profile = _profile(_long(training[users[0].name], [], _named(registry.all_features(users))),
                           ["feature"], "train")
        names = F.array(*[F.struct(F.lit(user.name).alias("model"), F.array(
            *map(F.lit, user.features)).alias("own")) for user in users])
        profile = profile.select("*", F.inline(names)).where(
            F.array_contains("own", F.col("feature"))).drop("own")
        ranges = profile if ranges is None else ranges.unionByName(profile)
    # One row per model and feature of the registry.
    ranges = F.broadcast(workspace.staged(ranges, "training_ranges"))
    value = F.col("value")
    beyond = F.isnan(value) | (value < F.col("train_min")) | (value > F.col("train_max"))
    counts = (asked.join(ranges.select("model", "feature", "train_min", "train_max"),
                         ["model", "feature"], "left")
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"),
                                  F.count_if(beyond).alias("outside")))
    return (counts.join(_profile(asked, keys, "request"), keys, "left")
            .join(ranges, ["model", "feature"], "left")
            .select(*keys, "requests", "outside",
                    *[f"{side}_{name}" for side in ("request", "train")
                      for name in _PROFILE]))


def serving_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`input_drift` of the request log for all serving models. Article models were trained
    on ``news_articles``, strength models on the clean rows of ``mix_tests``."""
    models = registry.registered_models(read_table(spark, tables_dir, MODEL_REGISTRY))
    news = strip_names(read_table(spark, tables_dir, NEWS_ARTICLES))
    mixes = clean(read_table(spark, tables_dir, MIX_TESTS), MIX_FEATURES, MIX_TARGET, keep=())
    return input_drift(read_spread(spark, tables_dir, REQUEST_LOG), models,
                       {model.name: news if model.target == NEWS_TARGET else mixes for model in models})
