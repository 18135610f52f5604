"""A uniform shuffle of a table into shards of exact sizes.

Rows are dealt into blocks by a hash of their key. How many rows each block sends to each
shard is drawn beforehand: the counts of a uniform permutation follow a multivariate
hypergeometric law, so drawing that matrix fixes every shard's size exactly without looking
at single rows. Each block then permutes its rows and sends the first to shard 0, the next to
shard 1 and so on, and the rows are permuted again where they arrive. The driver sees one
count per block; all else are DataFrame operations.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitserve.sources.tables import read_table


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are among the ``good`` ones.

    Inverts the distribution around its mode; the values left out, 15 standard deviations
    away, together have a probability below 1e-40.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = (draws * (good / total) * (bad / total) * (total - draws) / max(total - 1, 1)) ** 0.5
    reach = int(15 * spread) + 20
    values = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=float)
    before = values[:-1]
    steps = (np.log(good - before) + np.log(draws - before)
             - np.log(before + 1) - np.log(bad - draws + before + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return int(values[np.searchsorted(chances, rng.random() * chances[-1], side="right")])


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard sizes differ by one row at most."""
    rng = np.random.default_rng(seed)
    total = sum(blocks)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for rows in blocks:
        sent, free = [], sum(room)
        for shard in range(shards):
            free -= room[shard]
            sent.append(hypergeometric(rng, room[shard], free, rows))
            room[shard] -= sent[-1]
            rows -= sent[-1]
        matrix.append(sent)
    return matrix


def _plan(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a known, small number of rows."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)),
                                                      f"array<struct<{schema}>>")))


def shuffle_into_shards(table: DataFrame, shards: int, key: list[str], seed: int = 0,
                        blocks: int = 2048) -> DataFrame:
    """Put every row of ``table`` into one of ``shards`` shards in uniformly random order.

    Adds ``shard`` and ``slot``, the row's place in its shard counted from 0 without gaps.
    Shard sizes differ by one row at most. ``key`` names columns that tell rows apart (nulls
    are a value; rows with equal keys are all placed); the same rows, key and seed give the
    same result whatever their partitions. ``blocks`` bounds the driver's plan and sets how
    finely the work is split: a block, a ``blocks``-th of the rows, is sorted by one task.
    Input columns called ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    spark = table.sparkSession
    table = table.drop("shard", "slot")
    own = [f"__{name}" for name in ("block", "rank", "cell", "order", "bounds", "first")]
    block, rank, cell, order, bounds, first = own

    def mixed(purpose: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(purpose), *key)

    dealt = F.pmod(mixed(0), F.lit(blocks))
    counts = {row[0]: row[1] for row in table.groupBy(dealt).count().collect()}
    numbers = sorted(counts)
    matrix = communication_matrix([counts[number] for number in numbers], shards, seed)
    plan = _plan(spark, [{block: number, bounds: np.cumsum(sent).tolist()}
                         for number, sent in zip(numbers, matrix)],
                 f"{block} bigint, {bounds} array<bigint>")

    def sent(rows: DataFrame) -> DataFrame:
        within = Window.partitionBy(block).orderBy(mixed(1), *key)
        return (rows.withColumn(block, dealt)
                .withColumn(rank, F.row_number().over(within))
                .join(F.broadcast(plan), block)
                .withColumn("shard", F.size(F.filter(bounds, lambda end: end < F.col(rank))))
                .withColumn(order, mixed(2))
                .withColumn(cell, F.pmod(order, F.lit(max(1, blocks // shards))))
                .drop(block, rank, bounds))

    # Where each cell of a shard begins: at most `blocks` rows, found from the keys alone.
    sizes = sent(table.select(*key)).groupBy("shard", cell).count().collect()
    starts, ends = [], dict.fromkeys(range(shards), 0)
    for row in sorted(sizes):
        starts.append({"shard": row[0], cell: row[1], first: ends[row[0]]})
        ends[row[0]] += row[2]
    begins = _plan(spark, starts, f"shard int, {cell} bigint, {first} bigint")
    arrived = Window.partitionBy("shard", cell).orderBy(order, *key)
    return (sent(table)
            .withColumn(rank, F.row_number().over(arrived))
            .join(F.broadcast(begins), ["shard", cell])
            .withColumn("slot", F.col(first) + F.col(rank) - 1)
            .select(*table.columns, "shard", "slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle the whole ``documents`` table into 8 shards of equal row counts.

    Returns each document's size and checksum, computed where its text arrived.
    """
    placed = shuffle_into_shards(read_table(spark, tables_dir, "documents"), 8, ["doc_id"])
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
