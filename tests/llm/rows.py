"""Small tables that the tests build themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None] | dict[int | None, str | None],
              lang: str | None = "en", source: str | None = "site") -> DataFrame:
    """A documents table; a list numbers its texts from 0."""
    items = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(
        [(doc_id, text, lang, source, len(text or "")) for doc_id, text in items], DOCUMENTS)


def save(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as table ``name`` of ``folder`` and return the folder."""
    df.write.parquet(f"{folder}/{name}.parquet")
    return folder
