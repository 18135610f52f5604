"""Prediction request codec: JSON text <-> typed columns.

A request is ``{"request_id": str, "model": str, "payload": {feature: number}}``.
Decoding is lenient, the way a JSON reader on a message bus has to be:

* single quotes are accepted, unknown fields and text after the closing brace
  are ignored, and a repeated field keeps its last value;
* names are case-sensitive;
* a feature is a JSON number (``1e999`` is infinity) or ``NaN`` / ``Infinity``,
  quoted or bare, optionally signed; anything else (a quoted number, a boolean)
  makes only that feature null;
* a numeric ``request_id`` reads as its digits;
* a value that is not one JSON object nulls every field, and a payload that is
  not an object nulls every feature.

Everything is Spark's own JSON reader (``from_json``), so decoding runs in the
JVM, per record, with no shuffle, in batch and in streaming queries alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hidden field that Spark fills with the raw text when any part of a record fails.
_CORRUPT = "_unparsed_text"

# Numbers that may stand in quotes.
_QUOTED_NUMBERS = ("NaN", "Infinity", "+Infinity", "-Infinity", "INF", "+INF", "-INF")

# Reader options shared by every request parse.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": _CORRUPT,
}


def request_schema(features: Sequence[str]) -> T.StructType:
    """Schema of a request whose payload carries ``features`` as doubles."""
    payload = T.StructType([T.StructField(f, T.DoubleType(), True) for f in features])
    return T.StructType([
        T.StructField("request_id", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("payload", payload, True),
    ])


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType(), True)])


def parse_request_raw(text: Column, features: Sequence[str]) -> Column:
    """Spark's lenient parse of a request text: ``<request_id, model, payload, marker>``.

    The marker holds the raw text when any part of the record failed to read.
    """
    return F.from_json(text, _with_corrupt(request_schema(features)), JSON_OPTIONS)


def is_one_object(raw: Column, text: Column) -> Column:
    """True when ``text`` (parsed as ``raw``) is one JSON object.

    Spark's reader marks a record as damaged both when the text is not an object
    and when only a field has the wrong type; only in that rare case a second,
    field-less parse tells the two apart, so ordinary records are parsed once.
    """
    shape = F.from_json(text, T.StructType([T.StructField(_CORRUPT, T.StringType(), True)]),
                        JSON_OPTIONS)
    return (F.when(raw.isNull(), F.lit(False))
            .when(raw.getField(_CORRUPT).isNull(), F.lit(True))
            .otherwise(shape.isNotNull() & shape.getField(_CORRUPT).isNull()))


def last_values(raw: Column, text: Column, features: Sequence[str]) -> Column:
    """What the last payload of a request holds: ``<texts, kinds>`` with every feature's last value
    as text and as a variant, only for records that Spark's reader marks.

    When a field is repeated and its last value is no number (or a last payload no object), the
    reader marks the record but keeps the value before it. Texts tell objects, arrays and flags
    from numbers, variants tell quoted numbers from bare ones.
    """
    payload = F.from_json(text, "payload string", JSON_OPTIONS).getField("payload")
    as_variant = F.from_json(text, "payload variant", JSON_OPTIONS).getField("payload")
    quoted = (F.schema_of_variant(as_variant) == "STRING") & (as_variant.cast("string") == payload)
    last = F.when(payload.startswith("{") & ~F.coalesce(quoted, F.lit(False)), payload)

    def values(kind: T.DataType) -> Column:
        return F.from_json(last, T.StructType([T.StructField(f, kind, True) for f in features]),
                           JSON_OPTIONS)

    return F.when(raw.getField(_CORRUPT).isNotNull(),
                  F.struct(values(T.StringType()).alias("texts"),
                           values(T.VariantType()).alias("kinds")))


def feature_value(raw: Column, last: Column, feature: str) -> Column:
    """A feature of a parsed record, null if its last value is no number (see last_values)."""
    text, kind = last.getField("texts").getField(feature), last.getField("kinds").getField(feature)
    quoted = (F.schema_of_variant(kind) == "STRING") & ~text.isin(*_QUOTED_NUMBERS)
    is_number = text.try_cast("double").isNotNull() & ~F.coalesce(quoted, F.lit(False))
    return F.when(raw.getField(_CORRUPT).isNull() | is_number,
                  raw.getField("payload").getField(feature))


def parse_request(text: Column, features: Sequence[str]) -> Column:
    """Struct ``<request_id, model, payload<features>, parsed>`` for a JSON text column."""
    raw = parse_request_raw(text, features)
    ok, last = is_one_object(raw, text), last_values(raw, text, features)
    payload = F.struct(*[feature_value(raw, last, f).alias(f) for f in features])
    return F.struct(F.when(ok, raw.getField("request_id")).alias("request_id"),
                    F.when(ok, raw.getField("model")).alias("model"),
                    F.when(ok, payload).alias("payload"), ok.alias("parsed"))


def record_key(key: Column) -> Column:
    """A record key as UTF-8 text; null when absent or empty."""
    return F.nullif(key.cast("string"), F.lit(""))


def encode_request(request_id: Column, model: Column, features: Sequence[str]) -> Column:
    """JSON text of a request carrying the columns named in ``features``.

    Nulls are written as JSON null and NaN / infinity as the bare tokens that
    the lenient reader reads back, so decoding returns every value exactly.
    """
    payload = F.struct(*[F.col(f).cast("double").alias(f) for f in features])
    body = F.struct(request_id.cast("string").alias("request_id"),
                    model.cast("string").alias("model"),
                    payload.alias("payload"))
    return F.to_json(body, {"ignoreNullFields": "false"})
