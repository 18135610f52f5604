"""The request/response protocol as DataFrame operators.

Records arrive as a message bus delivers them (``key``, ``value`` as binary,
plus ``partition``, ``offset``, ``timestamp``). Every operator here is a
per-record projection or filter: no shuffle, no state, so the same code serves a
batch backfill over a whole topic and a streaming query on live records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitserve.functions.requests import (
    encode_request,
    feature_value,
    is_one_object,
    last_values,
    parse_request_raw,
    record_key,
)
from fitserve.functions.responses import (
    class_or_index,
    classification_reply,
    parse_reply,
    probability_json,
    regression_reply,
)
from fitserve.operators import models
from fitserve.operators.prepare import is_complete, is_finite

# Columns that carry a record's place in the topic, when the source has them.
RECORD_META = ("partition", "offset", "timestamp")


def project_envelope(records: DataFrame, keep_meta: Sequence[str] = RECORD_META) -> DataFrame:
    """Record key and value as text, plus the record's topic coordinates."""
    meta = [c for c in keep_meta if c in records.columns]
    return records.select(*meta, record_key(F.col("key")).alias("record_key"),
                          F.col("value").cast("string").alias("json_str"))


def decode_requests(records: DataFrame, features: Sequence[str],
                    keep_meta: Sequence[str] = RECORD_META) -> DataFrame:
    """One typed row per record, none dropped: topic coordinates, record_key, request_id,
    model, one column per feature and ``parsed`` (the value was one JSON object).

    The JSON is parsed once per record: the parse is materialised through a
    generator so later filters on its fields do not re-run it.
    """
    meta = [c for c in keep_meta if c in records.columns]
    text = F.col("json_str")
    # Generators materialise the parse and the object check once per record, so
    # the filters and field accesses that follow do not each re-run them.
    raw = project_envelope(records, meta).select(
        *meta, "record_key", "json_str",
        F.inline(F.array(F.struct(parse_request_raw(text, features).alias("_raw")))),
    )
    checked = raw.select(
        *meta, "record_key", "_raw",
        F.inline(F.array(F.struct(is_one_object(F.col("_raw"), text).alias("parsed"),
                                  last_values(F.col("_raw"), text, features).alias("_last")))),
    )
    ok = F.col("parsed")
    return checked.select(
        *meta, "record_key",
        F.when(ok, F.col("_raw.request_id")).alias("request_id"),
        F.when(ok, F.col("_raw.model")).alias("model"),
        *[F.when(ok, feature_value(F.col("_raw"), F.col("_last"), f)).alias(f)
          for f in features],
        "parsed",
    )


def route(decoded: DataFrame, model_name: str) -> DataFrame:
    """Requests naming ``model_name`` exactly (case and spaces count)."""
    return decoded.filter(F.col("model") == F.lit(model_name))


def admissible(features: Sequence[str], finite_only: bool = False) -> Column:
    """A request can be answered: it has an id (empty allowed) and every feature.

    NaN and infinity count as present unless ``finite_only``.
    """
    values = (is_finite(features) if finite_only
              else _all_not_null(features))
    return F.col("request_id").isNotNull() & values


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def admit(decoded: DataFrame, model_name: str, features: Sequence[str],
          finite_only: bool = False) -> DataFrame:
    """Requests this model answers: routed to it and admissible."""
    return route(decoded, model_name).filter(admissible(features, finite_only))


def replies(scored: DataFrame, model: PipelineModel, task: str,
            keep: Sequence[str] = ()) -> DataFrame:
    """``(key, value)`` reply records for scored requests; keyed by the body's request_id and
    preceded by the columns to ``keep``."""
    rid, name = F.col("request_id"), F.col("model")
    if task == "classification":
        class_col = (F.col(models.PREDICTED_CLASS_COL) if models.has_decoder(model) else None)
        value = classification_reply(rid, name, class_or_index(class_col, F.col("prediction")),
                                     probability_json(F.col("probability")))
    else:
        value = regression_reply(rid, name, F.col("prediction"))
    return scored.select(*keep, rid.alias("key"), value.alias("value"))


def respond_decoded(decoded: DataFrame, model: PipelineModel, model_name: str, task: str,
                    features: Sequence[str] | None = None, finite_only: bool = False,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Replies of ``model`` to already decoded requests (see :func:`decode_requests`)."""
    features = list(features or models.pipeline_features(model))
    admitted = admit(decoded, model_name, features, finite_only)
    scored = models.score(model, admitted.select(*keep, "request_id", "model", *features))
    return replies(scored, model, task, keep)


def respond(records: DataFrame, model: PipelineModel, model_name: str, task: str,
            features: Sequence[str] | None = None, finite_only: bool = False,
            keep: Sequence[str] = ()) -> DataFrame:
    """Answer every admissible request for ``model_name``: one (key, value) reply per record.

    Works on batch and streaming DataFrames alike. Requests are filtered before
    scoring, so invalid rows never reach the model; repeats get a reply each time. Columns
    of the record to ``keep`` (its place in the topic, say) stand before key and value.
    """
    features = list(features or models.pipeline_features(model))
    decoded = decode_requests(records, features, keep_meta=keep)
    return respond_decoded(decoded, model, model_name, task, features, finite_only, keep)


def encode_requests(df: DataFrame, model_name: str | Column, features: Sequence[str],
                    id_col: str | Column | None = None) -> DataFrame:
    """Wrap rows as request records ``(key, value)`` keyed by their id.

    The id is ``id_col`` as text, or a fresh UUID when there is none (short
    random ids collide at volume).
    """
    rid = (F.expr("uuid()") if id_col is None
           else (F.col(id_col) if isinstance(id_col, str) else id_col).cast("string"))
    name = F.lit(model_name) if isinstance(model_name, str) else model_name
    with_id = df.withColumn("_request_id", rid)
    return with_id.select(
        F.col("_request_id").alias("key"),
        encode_request(F.col("_request_id"), name, features).alias("value"),
    )


def decode_replies(records: DataFrame) -> DataFrame:
    """Typed reply rows from reply records: record_key, request_id, model, prediction
    (text; a number for regression, a class for classification), probability, status."""
    meta = [c for c in RECORD_META if c in records.columns]
    return records.select(
        *meta,
        record_key(F.col("key")).alias("record_key"),
        F.inline(F.array(parse_reply(F.col("value").cast("string")))),
    )


__all__ = [
    "admissible", "admit", "decode_replies", "decode_requests", "encode_requests",
    "is_complete", "project_envelope", "replies", "respond", "respond_decoded", "route",
]
