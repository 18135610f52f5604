"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles. In each of several independent trees a node of
documents branches by their smallest shingle under a random order that belongs to the level:
two documents stay together with a probability equal to their Jaccard similarity. The number of
trees sets the chance that two similar documents meet after the first few levels, and every node
found there is compared whole on the full sets.

A large node is compared in two steps. Branching first goes on until its parts are small, which
links most of its similar documents at little cost. What these links leave apart is then compared
in blocks, every pair of blocks by its own task, so no pair is lost to the further branching.

Documents with equal sets are one document to the trees, so groups of copies cost nothing.
Nodes found again in other trees are compared once. A node passes on links that connect its
similar documents, not all their pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.llm.components import components
from fitserve.sources.tables import read_table
from fitserve.workspace import staged

_FIRST_DEPTH = 3
_LAST_DEPTH = 10
_ROWS_AT_ONCE = 8192


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are what stands between ASCII white space, with A-Z in lower case. A text with
    fewer words is one shingle; a text without words has none.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), dtype=np.uint64, count=len(parts))
    width = min(words, len(parts))
    runs = np.full(len(parts) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        runs = _mix(runs ^ hashes[place:place + len(runs)])
    return np.unique(runs)


def _mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the constants are odd)."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _orders(trees: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(17)
    size = trees * _LAST_DEPTH
    return (rng.integers(1 << 63, size=size, dtype=np.uint64),
            rng.integers(1 << 63, size=size, dtype=np.uint64) * np.uint64(2) + np.uint64(1))


def smallest(hashes: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each random order, as 32 bits."""
    least = np.full(len(flips), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), _ROWS_AT_ONCE):
        part = hashes[start:start + _ROWS_AT_ONCE, None]
        np.minimum(least, ((part ^ flips) * factors).min(axis=0), out=least)
    return (least >> np.uint64(16)).astype(np.uint32)


def trees_for(similarity: float, recall: float) -> int:
    """Trees needed for two documents of this similarity to meet in one with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** _FIRST_DEPTH))


def _profiles(documents: DataFrame, words: int, trees: int) -> DataFrame:
    """Per document: its set's size and digest and its smallest shingles along each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips, factors = _orders(trees)
        for batch in batches:
            sizes, digests, paths = [], [], []
            for text in batch["text"]:
                hashes = shingles(text.as_py(), words)
                sizes.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                paths.append(smallest(hashes, flips, factors).tobytes())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                "set_id": pa.array(digests, pa.binary()), "paths": pa.array(paths, pa.binary())})

    return documents.mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, paths binary")


def _nodes(sets: DataFrame, trees: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Which documents (``doc_id``) meet in which node (``node``) of the trees.

    Returns the small nodes, parts of large ones included, and the large nodes whole.
    """
    width = 4 * _LAST_DEPTH
    waiting = sets.select("doc_id", "paths", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
                          .alias("tree"))
    waiting = waiting.select("doc_id", "tree", F.substring(
        "paths", F.col("tree") * width + 1, F.lit(width)).alias("path"))
    small = None
    for depth in range(_FIRST_DEPTH, _LAST_DEPTH + 1):
        keyed = waiting.withColumn(
            "node", F.xxhash64("tree", F.lit(depth), F.substring("path", 1, 4 * depth)))
        ends = [F.min(F.struct(F.xxhash64("doc_id", F.lit(k)), "doc_id"))["doc_id"].alias(f"end{k}")
                for k in range(3)]
        counted = keyed.groupBy("node").agg(F.count("*").alias("size"), *ends).where("size > 1")
        met = staged(keyed.join(counted, "node"), "nodes")
        found = met.where(F.col("size") <= most).select("node", "doc_id")
        small = found if small is None else small.unionByName(found)
        waiting = met.where(F.col("size") > most)
        if depth == _FIRST_DEPTH:
            large = waiting.select("node", "doc_id")
        if waiting.isEmpty():
            return small, large
        if depth < _LAST_DEPTH:
            waiting = waiting.select("doc_id", "tree", "path")
    # Documents that agree in so many draws are alike: split them, with three of them in
    # every part so that the parts hold together.
    part = F.pmod(F.xxhash64("doc_id", "tree"), F.ceil(F.col("size") / most))
    split = waiting.withColumn("node", F.xxhash64("node", part))
    members = split.select("node", F.explode(F.array("doc_id", "end0", "end1", "end2"))
                           .alias("doc_id")).distinct()
    return small.unionByName(members), large


def _without_repeats(nodes: DataFrame) -> DataFrame:
    """Of nodes with the same documents, one."""
    hashed = F.xxhash64("doc_id")
    groups = nodes.groupBy("node").agg(
        F.count("*").alias("size"), F.bit_xor(hashed).alias("mixed"),
        F.sum(F.shiftright(hashed, 24)).alias("total"))
    chosen = groups.groupBy("size", "mixed", "total").agg(F.min("node").alias("node"))
    return nodes.join(chosen.select("node"), "node", "left_semi")


def connecting_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar documents of one node that connect all those that any of its
    similar pairs connect. Pairs already connected are not compared."""
    group = list(range(len(ids)))

    def root(place: int) -> int:
        while group[place] != place:
            group[place] = group[group[place]]
            place = group[place]
        return place

    links = []
    for first in range(len(ids)):
        for second in range(first):
            small, large = sorted((len(sets[first]), len(sets[second])))
            if 100 * small < percent * large or root(first) == root(second):
                continue
            shared = np.intersect1d(sets[first], sets[second], assume_unique=True).size
            if 100 * shared >= percent * (small + large - shared):
                group[root(first)] = root(second)
                links.append((ids[first], ids[second]))
    return links


def crossing_links(ids: np.ndarray, groups: np.ndarray, first: np.ndarray, second: np.ndarray,
                   sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar documents of two blocks, given as places in ``ids``.

    Documents of one group are connected already. The links connect all groups that any similar
    pair across the blocks connects.
    """
    groups, links = groups.copy(), []
    sizes = np.array([len(item) for item in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, sizes.cumsum()[:-1])
    others = np.concatenate([codes[place] for place in second])
    starts = sizes[second].cumsum() - sizes[second]
    own = np.zeros(len(values), dtype=np.uint8)
    for place in first:
        if (groups[second] == groups[place]).all():
            continue
        own[codes[place]] = 1
        shared = np.add.reduceat(own[others], starts, dtype=np.int64)
        own[codes[place]] = 0
        alike = 100 * shared >= percent * (sizes[place] + sizes[second] - shared)
        for other in second[alike]:
            if groups[other] != groups[place]:
                links.append((int(ids[place]), int(ids[other])))
                groups[groups == groups[other]] = groups[place]
    return links


def _full_sets(documents: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """The shingles of the documents that ``members`` names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words).tobytes() for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "hashes": pa.array(sets, pa.binary())})

    # The members grow with the corpus; a merge join treats them alike at every size.
    members = members.select("doc_id").distinct().hint("merge")
    return (documents.join(members, "doc_id", "left_semi")
            .mapInArrow(run, "doc_id long, hashes binary"))


def similar_links(documents: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the documents of every node on their full sets."""

    def compare(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(item.as_py(), dtype=np.uint64) for item in group["hashes"]]
        links = connecting_links(group["doc_id"].to_pylist(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    sets = _full_sets(documents, nodes, words)
    return nodes.join(sets, "doc_id").groupBy("node").applyInArrow(compare, "a long, b long")


def _block_pairs(nodes: DataFrame, found: DataFrame, most: int) -> DataFrame:
    """Deal every large node out to pairs of blocks of about ``most`` documents.

    ``found`` has the components known so far. Nodes within one component need no comparison,
    nor do two blocks of the same one: a component that fills blocks has its own, the others
    share theirs. Returns ``pair``, ``block``, ``doc_id`` and ``component``.
    """
    members = staged(nodes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")), "large_nodes")
    counts = members.groupBy("node", "component").agg(F.count("*").alias("size"))
    fills = F.col("size") >= most
    nodes = (counts.groupBy("node")
             .agg(F.count("*").alias("components"), F.sum(F.when(~fills, F.col("size"))).alias("rest"))
             .where("components > 1").select("node", "rest"))
    filling = counts.where(fills).select("node", "component", "size")
    dealt = (members.join(nodes, "node").join(filling, ["node", "component"], "left")
             .withColumn("owner", F.when(F.col("size").isNotNull(), F.col("component")))
             .withColumn("part", F.pmod(F.xxhash64("doc_id"),
                                        F.ceil(F.coalesce("size", "rest") / most)))
             .withColumn("block", F.xxhash64("owner", "part", F.col("owner").isNull()))
             .select("node", "block", "owner", "doc_id", "component"))
    dealt = staged(dealt, "blocks")
    blocks = staged(dealt.select("node", "block", "owner").distinct(), "block_list")
    other = blocks.select("node", F.col("block").alias("other"), F.col("owner").alias("other_owner"))
    pairs = (blocks.join(other, "node").where("block <= other")
             .where(F.coalesce(F.col("owner") != F.col("other_owner"), F.lit(True)))
             .select("node", F.xxhash64("node", "block", "other").alias("pair"),
                     F.explode(F.array_distinct(F.array("block", "other"))).alias("block")))
    return dealt.drop("owner").join(pairs, ["node", "block"]).drop("node")


def remaining_links(documents: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the documents of every pair of blocks on their full sets."""

    def compare(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(item.as_py(), dtype=np.uint64) for item in group["hashes"]]
        blocks = group["block"].to_numpy()
        first, second = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
        links = crossing_links(group["doc_id"].to_numpy(), group["component"].to_numpy(),
                               first, second, sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    sets = _full_sets(documents, pairs, words)
    return pairs.join(sets, "doc_id").groupBy("pair").applyInArrow(compare, "a long, b long")


def near_groups(documents: DataFrame, words: int = 5, percent: int = 80, recall: float = 0.9995,
                node_size: int = 64) -> DataFrame:
    """Group documents that a chain of near-duplicates connects.

    Two documents are near-duplicates when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` in 100; every link is confirmed on the full
    sets, and a pair at exactly that similarity is found with probability ``recall`` at
    least. Takes ``doc_id`` and ``text``; other columns are ignored. Returns per input row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``
    (whether it is that document). Documents without words, null texts included, stay alone.
    A row without an id joins its copies' group and links nothing else. Repeated rows are
    returned each. An empty table gives no rows.
    """
    trees = trees_for(percent / 100, recall)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = staged(_profiles(documents, words, trees), "profiles")
    sets = (profiles.where("n_shingles > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.first("paths").alias("paths")))
    nodes, large = _nodes(sets.where("doc_id is not null"), trees, node_size)
    nodes = staged(_without_repeats(staged(nodes, "small_nodes")), "distinct_nodes")
    links = staged(similar_links(documents, nodes, words, percent), "similar_links")
    found = components(links)
    if not large.isEmpty():
        pairs = staged(_block_pairs(_without_repeats(large), found, 4 * node_size), "block_pairs")
        if not pairs.isEmpty():
            more = remaining_links(documents, pairs, words, percent)
            found = components(links.unionByName(more))
    groups = (sets.select("set_id", F.col("doc_id").alias("node")).join(found, "node", "left")
              .select("set_id", F.coalesce("component", "node").alias("component_id")))
    return (profiles.drop("paths").join(groups, "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of near-duplicates, with all their columns."""
    kept = near_groups(documents).where("kept").select("doc_id").distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, on 3-word shingles with a
    similarity of at least 0.85."""
    return near_groups(read_table(spark, tables_dir, "documents"), words=3, percent=85)
