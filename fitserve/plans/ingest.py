"""Ingestion jobs: raw CSV exports of mix tests, and the news export prepared for training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fitserve import workspace
from fitserve.plans.training import prepare_news
from fitserve.schema import MIX_FEATURES, MIX_TARGET
from fitserve.sources.csv_lines import ParsedLines, parse_csv_lines
from fitserve.sources.tables import MIX_CSV_LINES, NEWS_ARTICLES, read_spread, read_table

MEASURES = (*MIX_FEATURES, MIX_TARGET)


def parse_mix_exports(spark: SparkSession, tables_dir: str, allow_empty: bool = True) -> ParsedLines:
    """The mix CSV export lines parsed into typed rows, a quarantine and per-file counts."""
    return parse_csv_lines(read_spread(spark, tables_dir, MIX_CSV_LINES), MEASURES, allow_empty)


def write_parsed(parsed: ParsedLines, output_dir: str) -> DataFrame:
    """Write the typed table, the quarantine and the per-file counts under a new
    ``output_dir``; return the typed table as written."""
    rows_path = os.path.join(output_dir, "rows")
    parsed.rows.write.mode("errorifexists").parquet(rows_path)
    parsed.quarantine.write.mode("errorifexists").parquet(os.path.join(output_dir, "quarantine"))
    parsed.per_file.write.mode("errorifexists").parquet(os.path.join(output_dir, "per_file"))
    return parsed.rows.sparkSession.read.parquet(rows_path)


def ingest_mix_csv_exports(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Parse raw mix CSV exports into typed rows (empty cells are null), quarantining lines
    that do not parse; writes rows, quarantine and per-file counts under ``output_dir``."""
    output_dir = output_dir or workspace.run_path(spark, "ingest", "mix_csv_exports")
    return write_parsed(parse_mix_exports(spark, tables_dir), output_dir)


def prepare_news_training_table(spark: SparkSession, tables_dir: str,
                                output_path: str | None = None) -> DataFrame:
    """The news export ready for training: trimmed names, no url, shares as ln(1 + shares);
    one row per input row. Written to ``output_path`` and read back."""
    prepared, _ = prepare_news(read_table(spark, tables_dir, NEWS_ARTICLES))
    output_path = output_path or workspace.run_path(spark, "prepared", "news_training_table")
    prepared.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)
