from collections import Counter, defaultdict

import numpy as np

from fitserve.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards
from tests.llm.rows import documents


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    table = documents(spark, [f"text {i}" for i in range(1003)]).withColumnRenamed("source", "slot")
    rows = shuffle_into_shards(table.repartition(5), 8, ["doc_id"], seed=4, blocks=64).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.text == f"text {row.doc_id}"
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    again = shuffle_into_shards(table.repartition(2), 8, ["doc_id"], seed=4, blocks=64).collect()
    assert sorted(again) == sorted(rows)
    other = shuffle_into_shards(table, 8, ["doc_id"], seed=5, blocks=64).collect()
    moved = {row.doc_id: row.shard for row in other}
    assert 750 < sum(moved[row.doc_id] != row.shard for row in rows) < 950


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    table = documents(spark, {None: None, 1: "a"})
    rows = shuffle_into_shards(table.unionAll(table).unionAll(table), 4, ["doc_id"]).collect()
    assert sorted(Counter(row.shard for row in rows).values()) == [1, 1, 2, 2]
    assert shuffle_into_shards(documents(spark, {}), 4, ["doc_id"]).count() == 0


def test_matrix_sums_are_exact_and_draws_follow_the_law():
    blocks = [17, 0, 4000, 250]
    matrix = communication_matrix(blocks, 3, seed=1)
    assert [sum(row) for row in matrix] == blocks
    assert sorted(sum(column) for column in zip(*matrix)) == [1422, 1422, 1423]
    rng = np.random.default_rng(3)
    draws = [hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    expected = np.random.default_rng(9).hypergeometric(30, 70, 20, 20_000)
    assert abs(np.mean(draws) - 6) < 0.06 and abs(np.var(draws) - np.var(expected)) < 0.15
    assert abs(hypergeometric(rng, 10**13, 10**13, 10**10) - 5 * 10**9) < 10**6
