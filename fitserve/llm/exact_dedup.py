"""Exact deduplication by recipes of content-defined chunks.

A text is cut where a rolling hash of its last bytes meets a condition, so equal texts are
cut alike wherever they stand. Its recipe is the ordered list of its chunks' identifiers.
Documents are grouped by recipe, which moves a few bytes per chunk instead of whole texts.
Only the chunks of documents that share a recipe travel, once per distinct content and task,
to verify that an identifier stands for one content; where it does not, the contents get
identifiers of their own and the recipes are compared again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitserve.sources.tables import read_table
from fitserve.workspace import staged

_SPACES = re.compile(r"[\x20\x09-\x0D]+")
_ROLLING_BYTES = 16
# Odd multiplier that spreads byte values over 32 bits.
_SPREAD = np.uint32(2654435761)


def normalise(text: str | None) -> str:
    """The text with every run of ASCII white space as one space; null is empty."""
    return _SPACES.sub(" ", text or "")


def chunks(data: bytes, average: int = 2048) -> list[bytes]:
    """Cut ``data`` where the rolling hash of the last bytes has its low bits all zero.

    A chunk holds ``average`` bytes in the mean and any number at most; joined, the chunks
    give ``data`` again. ``average`` is a power of two.
    """
    if len(data) <= _ROLLING_BYTES:
        return [data]
    values = (np.frombuffer(data, dtype=np.uint8).astype(np.uint32) + np.uint32(1)) * _SPREAD
    values ^= values >> np.uint32(15)
    width = 1
    while width < _ROLLING_BYTES:
        # The hash of 2w bytes from the hashes of two neighbouring runs of w bytes.
        values = values[width:] + values[:-width] * np.uint32(2 * width + 1)
        width *= 2
    values ^= values >> np.uint32(16)
    cuts = np.flatnonzero(values & np.uint32(average - 1) == 0) + _ROLLING_BYTES
    edges = [0, *cuts[cuts < len(data)].tolist(), len(data)]
    return [data[start:end] for start, end in zip(edges, edges[1:])]


def _recipes(documents: DataFrame, average: int, id_bytes: int) -> DataFrame:
    """Per document: its recipe (identifiers joined), digest and chunk identifiers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, recipes = [], []
            for text in batch["text"]:
                data = normalise(text.as_py()).encode()
                digests.append(hashlib.sha256(data).hexdigest())
                recipes.append(b"".join(hashlib.sha256(chunk).digest()[:id_bytes]
                                        for chunk in chunks(data, average)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_sha256": digests,
                                   "recipe": pa.array(recipes, pa.binary())})

    return documents.mapInArrow(run, "doc_id long, text_sha256 string, recipe binary")


def _chunk_rows(documents: DataFrame, average: int, id_bytes: int) -> DataFrame:
    """One row per chunk: doc_id, place, identifier and content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, place, hashlib.sha256(chunk).digest()[:id_bytes], chunk)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for place, chunk in enumerate(
                        chunks(normalise(text.as_py()).encode(), average))]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch({
                "doc_id": pa.array(columns[0], pa.int64()),
                "place": pa.array(columns[1], pa.int64()),
                "chunk_id": pa.array(columns[2], pa.binary()),
                "chunk": pa.array(columns[3], pa.binary())})

    return documents.mapInArrow(run, "doc_id long, place long, chunk_id binary, chunk binary")


def _ambiguous(rows: DataFrame) -> DataFrame:
    """The contents of identifiers that stand for more than one, numbered per identifier.

    Distinct contents are formed in each task before anything moves, so a chunk that a
    third of all documents share arrives once per task.
    """
    contents = rows.select("chunk_id", "chunk").distinct()
    shared = (contents.groupBy("chunk_id").agg(F.count("*").alias("contents"))
              .where("contents > 1").select("chunk_id"))
    number = F.dense_rank().over(Window.partitionBy("chunk_id").orderBy("chunk"))
    return contents.join(shared, "chunk_id").select("chunk_id", "chunk", number.alias("number"))


def exact_groups(documents: DataFrame, average: int = 2048, id_bytes: int = 16) -> DataFrame:
    """Group documents whose texts are equal up to the length of white space.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``keep_id`` (the smallest id of its group), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text). Null texts count as empty and form a group with
    the empty ones. A null id is never preferred to another, and a group of null ids alone
    keeps them. Repeated rows of the kept id are all kept. An empty table gives no rows.
    ``id_bytes`` sets how many bytes of a chunk's SHA-256 identify it; identifiers are
    verified, so the groups are exact for any number (rows without an id are not verified).
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    recipes = staged(_recipes(documents, average, id_bytes), "recipes")
    groups = _groups(recipes)

    members = recipes.join(groups.where("group_size > 1"), "recipe", "left_semi")
    candidates = documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    rows = _chunk_rows(candidates, average, id_bytes)
    ambiguous = staged(_ambiguous(rows), "ambiguous_chunks")
    if not ambiguous.isEmpty():
        recipes = staged(_with_numbers(recipes, rows, ambiguous), "verified_recipes")
        groups = _groups(recipes)

    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def _groups(recipes: DataFrame) -> DataFrame:
    return recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _with_numbers(recipes: DataFrame, rows: DataFrame, ambiguous: DataFrame) -> DataFrame:
    """Recipes that also tell apart the contents behind one identifier."""
    numbers = (rows.join(ambiguous, ["chunk_id", "chunk"])
               .groupBy("doc_id")
               .agg(F.sort_array(F.collect_set(F.struct("place", "number"))).alias("numbers")))
    marked = F.concat("recipe", F.coalesce(F.to_json("numbers"), F.lit("")).cast("binary"))
    return (recipes.join(numbers, "doc_id", "left")
            .select("doc_id", "text_sha256", marked.alias("recipe")))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies: of each group the row with the smallest id stays,
    with all its columns."""
    kept = exact_groups(documents).where("kept").select("doc_id").distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def group_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact groups of the whole ``documents`` table, dropped rows included."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
