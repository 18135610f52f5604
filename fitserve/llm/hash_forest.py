"""Approximate nearest neighbours by a forest of hash prefixes.

Every vector gets one long hash string for each tree: symbol after symbol names the random axis
to which the vector points most. A tree is the sorted array of these strings, so the vectors that
share a prefix with a query stand together in it. A search descends in all trees to the longest
prefix that any of them shares with the query, then ascends in all of them together, one symbol
at a time, until enough vectors are gathered. These are compared exactly.

Vectors are dealt into shards of bounded size, each with a forest of its own, and queries into
blocks. Every block meets every shard in a task of its own, and a task passes on only the best
answers of each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitserve.sources.tables import read_table
from fitserve.workspace import staged

# A string has this many symbols; a symbol names one of the axes and its side.
_SYMBOLS = 8
_AXES = 8
_SYMBOL_BITS = 4
_QUERIES_AT_ONCE = 1024


def hash_strings(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The hash string of each vector as one number, its first symbol in the highest bits."""
    along = (vectors @ axes).reshape(len(vectors), _SYMBOLS, _AXES)
    nearest = np.abs(along).argmax(axis=2)
    side = np.take_along_axis(along, nearest[:, :, None], axis=2)[:, :, 0] > 0
    symbols = (2 * nearest + side).astype(np.uint64)
    places = np.arange(_SYMBOLS - 1, -1, -1, dtype=np.uint64) * np.uint64(_SYMBOL_BITS)
    return np.bitwise_or.reduce(symbols << places, axis=1)


class Forest:
    """Sorted hash strings of one set of vectors, in several independent trees."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.size = len(vectors)
        self.axes = random.standard_normal((trees, vectors.shape[1], _SYMBOLS * _AXES),
                                           dtype=np.float32)
        strings = [hash_strings(vectors, axes) for axes in self.axes]
        self.order = [np.argsort(tree, kind="stable") for tree in strings]
        self.strings = [tree[order] for tree, order in zip(strings, self.order)]

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query the places of at least ``least`` vectors (all, if there are fewer)."""
        own = [hash_strings(queries, axes) for axes in self.axes]
        # Where the strings that share so many symbols with the query begin and end, by tree.
        begins, ends = [], []
        for shared in range(1, _SYMBOLS + 1):
            rest = np.uint64((1 << _SYMBOL_BITS * (_SYMBOLS - shared)) - 1)
            begins.append([np.searchsorted(tree, strings & ~rest)
                           for tree, strings in zip(self.strings, own)])
            ends.append([np.searchsorted(tree, strings | rest, side="right")
                         for tree, strings in zip(self.strings, own)])
        begins, ends = np.array(begins), np.array(ends)
        longest = ((ends > begins).any(axis=1) * np.arange(1, _SYMBOLS + 1)[:, None]).max(axis=0)
        for query, shared in enumerate(longest):
            near = np.zeros(self.size, dtype=bool)
            while shared and np.count_nonzero(near) < least:
                for order, begin, end in zip(self.order, begins[shared - 1, :, query],
                                             ends[shared - 1, :, query]):
                    near[order[begin:end]] = True
                shared -= 1
            yield (np.flatnonzero(near) if np.count_nonzero(near) >= least
                   else np.arange(self.size))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, each scaled by a power of two so that no square overflows."""
    rows = column.combine_chunks()
    values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal values wherever they stand."""
    return ((vectors * query).sum(axis=1)
            / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())))


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           k: int, trees: int, share: float, least: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest found of each query as (query id, id, cosine), in no fixed order.

    Equal vectors are one entry of the forest, with all their ids, so a crowd of copies neither
    fills a query's candidates nor hides other vectors.
    """
    sortable = np.ascontiguousarray(vectors).view(f"V{vectors.dtype.itemsize * vectors.shape[1]}")
    _, first, entry = np.unique(sortable.ravel(), return_index=True, return_inverse=True)
    by_entry = np.lexsort((ids, entry))
    starts = np.searchsorted(entry[by_entry], np.arange(len(first) + 1))
    entries = vectors[first]
    units = (entries / np.linalg.norm(entries, axis=1)[:, None]).astype(np.float32)
    forest = Forest(units, trees)
    wanted = max(least, math.ceil(share * len(entries)))
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        block = queries[start:start + _QUERIES_AT_ONCE]
        turned = (block / np.linalg.norm(block, axis=1)[:, None]).astype(np.float32)
        for place, near in enumerate(forest.candidates(turned, wanted)):
            own = query_ids[start + place]
            # Single precision picks the entries to compare exactly. One of them may hold
            # nothing but the query itself.
            rough = units[near] @ turned[place]
            if len(near) > k + 1:
                least_rough = np.partition(rough, -k - 1)[-k - 1]
                near = near[rough >= least_rough - 1e-5]
            found = [(-cosine, vec_id)
                     for member, cosine in zip(near, _cosines(entries[near], block[place]))
                     for vec_id in ids[by_entry[starts[member]:starts[member + 1]][:k + 1]]
                     if vec_id != own]
            for cosine, vec_id in sorted(found)[:k]:
                yield own, vec_id, -cosine


def _usable(vector: Column) -> Column:
    """The vector points somewhere: it has finite components only, and one that is not zero."""
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, trees: int = 96,
            share: float = 0.15, least: int = 2048, shard_rows: int = 1 << 16) -> DataFrame:
    """The ``k`` nearest vectors by cosine to every vector for which ``is_query`` holds.

    Takes ``vec_id`` and ``embedding``; other columns serve only ``is_query``. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact cosine in double
    precision; equal scores go to the smaller id. A query is no neighbour of itself.

    Every query compares at least ``least`` vectors of a shard and at least ``share`` of them,
    so small tables are searched exactly. More trees or a larger share find more of the true
    neighbours; a shard has ``shard_rows`` rows on average.

    Vectors that are null, empty, zero or hold null or non-finite components take no part, nor do
    rows without an id. Rows that repeat an id count once, with the greatest vector. Vectors of
    different lengths are not compared. A query without any candidate gives no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = staged(vectors.select(F.col("vec_id").cast("long"), vector.alias("embedding"),
                                 F.coalesce(is_query, F.lit(False)).alias("is_query"))
                  .where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
                  .groupBy("vec_id").agg(F.max("embedding").alias("embedding"),
                                         F.max("is_query").alias("is_query"))
                  .withColumn("length", F.size("embedding")), "vectors")
    total = max(1, rows.count())
    shards = math.ceil(total / shard_rows)

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    queries = rows.where("is_query")
    blocks = math.ceil(max(1, queries.count()) / shard_rows)
    cell = ["length", "shard", "block"]
    stored = rows.select("length", dealt(shards).alias("shard"), numbers(blocks).alias("block"),
                         "vec_id", "embedding")
    asked = queries.select("length", numbers(shards).alias("shard"), dealt(blocks).alias("block"),
                           "vec_id", "embedding")

    def find(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(stored) and len(asked):
            found = list(search(stored["vec_id"].to_numpy(), _matrix(stored["embedding"]),
                                asked["vec_id"].to_numpy(), _matrix(asked["embedding"]),
                                k, trees, share, least))
        query_ids, ids, scores = list(zip(*found)) or [[]] * 3
        return pa.table({"query_id": pa.array(query_ids, pa.int64()),
                         "vec_id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    found = (stored.groupBy(*cell).cogroup(asked.groupBy(*cell))
             .applyInArrow(find, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search the whole ``embeddings`` table for the five vectors nearest to every fiftieth id."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
