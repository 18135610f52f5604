import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitserve.llm.hash_forest import Forest, nearest, search_embeddings
from fitserve.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, is_query, k=5):
    """Nearest by cosine, one pair at a time."""
    vectors = {vec_id: np.array(v, dtype=float) for vec_id, v in rows
               if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    expected = {}
    for query in filter(is_query, vectors):
        q = vectors[query]
        scores = [(-float(v @ q / np.linalg.norm(v) / np.linalg.norm(q)), vec_id)
                  for vec_id, v in vectors.items() if vec_id != query and len(v) == len(q)]
        expected[query] = [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]
    return expected


def found(df):
    out = {}
    for row in sorted(df.collect()):
        answers = out.setdefault(row.query_id, [])
        answers.append((row.vec_id, row.score))
        assert row.rank == len(answers)
    return out


def assert_same(got, expected):
    assert {q for q, answers in expected.items() if answers} == set(got)
    for query, answers in got.items():
        assert [a[0] for a in answers] == [a[0] for a in expected[query]]
        assert [a[1] for a in answers] == pytest.approx([a[1] for a in expected[query]], abs=1e-12)


def test_small_tables_are_searched_exactly_whatever_their_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4)]) for i in range(60)]
    rows += [(i, [1.0, 2.0, 3.0, 0.5]) for i in range(100, 140)]  # a crowd of copies
    rows += [(200, None), (201, []), (202, [0.0] * 4), (203, [1.0, None, 1.0, 1.0]),
             (204, [float("nan")] * 4), (205, [float("inf"), 1.0, 1.0, 1.0]),
             (210, [1.0, 1.0]), (220, [3.0, 1.0]), (230, [5.0]), (None, [1.0, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*row, 0) for row in rows + rows[:5]], SCHEMA)
    expected = brute_force([row for row in rows if row[0] is not None], lambda i: i % 10 == 0)
    assert_same(found(nearest(table, F.col("vec_id") % 10 == 0)), expected)


def test_shards_and_blocks_change_nothing_when_all_is_compared(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    rows = [(row.vec_id, row.embedding) for row in table.collect()]
    expected = brute_force(rows, lambda i: i % 50 == 0)
    assert_same(found(search_embeddings(spark, sf001)), expected)
    # Blocks of seven shards: some cells hold no query.
    assert_same(found(nearest(table, F.col("vec_id") % 50 == 0, shard_rows=75)), expected)


def test_recall_without_structure_in_the_vectors(spark):
    """Independent random directions are the hardest case for hashing."""
    rng = np.random.default_rng(11)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(rng.standard_normal((12_000, 64)))]
    got = found(nearest(spark.createDataFrame(rows, SCHEMA).repartition(8),
                        F.col("vec_id") % 50 == 0))
    units = np.array([row[1] for row in rows], dtype=np.float32)
    units /= np.linalg.norm(units, axis=1)[:, None]
    hits = 0
    for query, answers in got.items():
        scores = units @ units[query]
        scores[query] = -2
        hits += len({a[0] for a in answers} & set(np.argsort(-scores)[:5].tolist()))
    assert len(got) == 240 and hits / (5 * len(got)) >= 0.9


def test_candidates_share_the_longest_prefixes_first():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    forest = Forest(vectors, trees=4)
    few, more, everything = (next(forest.candidates(vectors[:1], least)) for least in (1, 50, 9999))
    assert 0 in few and set(few) <= set(more) and 50 <= len(more) < 3000
    assert len(everything) == 3000


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
