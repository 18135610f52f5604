"""Raw CSV exports stored line by line: parse them into typed rows with a quarantine.

Input: one row per physical line, ``(file_name, line_no, line)``, line 1 of each
file being its header. Each line loses a final ``\\r`` and a leading byte-order
mark; header names are trimmed and map fields by name, so files may order their
columns freely. Data lines split on commas outside double quotes, fields are
trimmed, and a line is valid with exactly the header's fields, each an ASCII
decimal number (or, when allowed, empty for null). Everything else goes to the
quarantine with a reason, a header that names other columns included; blank lines are
skipped. The checked lines are written once, and all outputs are read from them.

All of it is column expressions plus one join of the lines with their file's
header (one row per file), so it scales with the number of lines; the header
side is small and Spark's adaptive execution broadcasts it when it measures it
small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitserve.workspace import staged

# An ASCII decimal number with optional sign, fraction and exponent. ``\z`` is the end of the
# field, where ``$`` would also match before a final line separator.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A comma with an even number of double quotes after it, i.e. outside quotes.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Quarantine reasons.
BAD_HEADER = "bad_header"
NO_HEADER = "no_header"
REPEATED_HEADER = "repeated_header"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


@dataclass
class ParsedLines:
    """Typed rows, quarantined lines and per-file counts of one parse."""
    rows: DataFrame
    quarantine: DataFrame
    per_file: DataFrame


def normalise_line(line: Column) -> Column:
    """Drop a final carriage return, then a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), "^﻿", "")


def split_fields(text: Column) -> Column:
    """Fields split on commas outside double quotes, trimmed of spaces, outer quotes removed."""
    raw = F.split(text, SPLIT_OUTSIDE_QUOTES, -1)
    return F.transform(raw, lambda x: F.regexp_replace(F.trim(x), r'^"(.*)"$', "$1"))


def _header_names(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), lambda x: F.trim(x))


def parse_csv_lines(lines: DataFrame, columns: Sequence[str], allow_empty: bool = True,
                    file_col: str = "file_name", line_no_col: str = "line_no",
                    line_col: str = "line") -> ParsedLines:
    """Parse CSV export lines into ``file_name, line_no, <columns as double>``.

    ``allow_empty`` reads an empty field as null; otherwise the line is quarantined.
    """
    columns = list(columns)
    expected = F.array_sort(F.array(*[F.lit(c) for c in columns]))
    text = normalise_line(F.col(line_col))
    base = lines.select(F.col(file_col).alias("file_name"), F.col(line_no_col).alias("line_no"),
                        F.col(line_col).alias("line"), text.alias("_text"))

    headers = (base.filter(F.col("line_no") == 1)
               .select("file_name", _header_names(F.col("_text")).alias("_names"))
               .withColumn("_header_ok", (F.size("_names") == len(columns))
                           & (F.array_sort("_names") == expected)))

    data = base.filter(F.trim(F.col("_text")) != F.lit(""))
    joined = data.join(headers, on="file_name", how="left")

    fields = split_fields(F.col("_text"))
    number = (lambda x: (x == F.lit("")) | x.rlike(DECIMAL_PATTERN)) if allow_empty else (
        lambda x: x.rlike(DECIMAL_PATTERN))
    reason = (F.when(F.col("_header_ok").isNull(), F.lit(NO_HEADER))
              .when(~F.col("_header_ok"), F.lit(BAD_HEADER))
              .when(_header_names(F.col("_text")) == F.col("_names"), F.lit(REPEATED_HEADER))
              .when(F.size(fields) != F.lit(len(columns)), F.lit(FIELD_COUNT))
              .when(~F.forall(fields, number), F.lit(BAD_VALUE)))
    # A header that is as it should be is no data line.
    first = F.col("line_no") == 1
    checked = staged(
        joined.filter(~first | ~F.col("_header_ok"))
        .select("file_name", "line_no", "line", "_names", fields.alias("_fields"),
                F.when(first, F.lit(BAD_HEADER)).otherwise(reason).alias("reason")),
        "checked_lines")

    def value(name: str) -> Column:
        cell = F.element_at(F.col("_fields"), F.array_position(F.col("_names"), F.lit(name)).cast("int"))
        return F.when(cell != F.lit(""), cell.try_cast("double")).alias(name)

    rows = (checked.filter(F.col("reason").isNull())
            .select("file_name", "line_no", *[value(c) for c in columns]))
    quarantine = (checked.filter(F.col("reason").isNotNull())
                  .select("file_name", "line_no", "line", "reason"))
    per_file = (checked.groupBy("file_name")
                .agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
                     F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined_lines")))
    return ParsedLines(rows, quarantine, per_file)
