"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and its result is written before
the next begins, so a failed run can start again from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitserve.llm.exact_dedup import drop_copies
from fitserve.llm.language_id import keep_known_languages
from fitserve.llm.near_dedup import drop_near_copies
from fitserve.llm.packing import pack
from fitserve.llm.tokens import default_tokenizer
from fitserve.sources.tables import read_table
from fitserve.workspace import staged


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents in none of the languages that the corpus declares."""
    return keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
