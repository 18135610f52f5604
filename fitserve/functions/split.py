"""Deterministic keyed train/test split.

A row's side depends only on its key, so repeated rows and replicate copies of a
key always land on the same side, whatever the partitioning or the cluster size.
No shuffle is needed: the side is a pure column expression. Tables without a key are
split by a hash of the whole row, which is as independent of partitions and machines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitserve.schema import SPLIT_SEED, TRAIN_PERCENT

TRAIN = "train"
TEST = "test"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_bucket(*key_parts: Column | str, seed: int = SPLIT_SEED) -> Column:
    """Bucket 0-99 of a key: first 8 hex digits of MD5('<seed>:' + parts joined by ':'),
    read as an unsigned number, modulo 100."""
    pieces = [F.lit(f"{seed}:")]
    for i, part in enumerate(key_parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(_as_col(part).cast("string"))
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)


def is_train(*key_parts: Column | str, seed: int = SPLIT_SEED,
             train_percent: int = TRAIN_PERCENT) -> Column:
    """True when the key falls on the training side."""
    return split_bucket(*key_parts, seed=seed) < F.lit(train_percent)


def side(*key_parts: Column | str, seed: int = SPLIT_SEED,
         train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' for the key."""
    return F.when(is_train(*key_parts, seed=seed, train_percent=train_percent),
                  F.lit(TRAIN)).otherwise(F.lit(TEST))


def row_side(columns: Sequence[str], train_share: float = TRAIN_PERCENT / 100,
             seed: int = SPLIT_SEED) -> Column:
    """'train' with probability ``train_share``, drawn by a hash of the row's ``columns``.

    Rows that are equal in all of them share a side."""
    steps = 1 << 30
    drawn = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(steps))
    return F.when(drawn < F.lit(int(train_share * steps)), F.lit(TRAIN)).otherwise(F.lit(TEST))

