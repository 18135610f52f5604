import hashlib
import random
from collections import defaultdict

import pytest

from fitserve.llm.exact_dedup import chunks, drop_copies, exact_groups, normalise
from tests.llm.rows import documents


def expected(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[normalise(text)].append(doc_id)
    return {(doc_id, min(ids), len(ids), doc_id == min(ids),
             hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for doc_id in ids}


def invented_texts():
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "é中", "x"]
    base = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 3, 40, 900])))
            for _ in range(25)]
    texts = base + [rng.choice(base).replace(" ", rng.choice([" ", "\n", "\t\r "]))
                    for _ in range(60)]
    texts += [None, "", "  ", " lead", "lead", "\x1clead", "\xa0lead", "a" * 50_000, "a" * 50_001]
    return dict(enumerate(texts))


@pytest.mark.parametrize("id_bytes", [16, 0])
def test_groups_equal_brute_force_even_when_identifiers_collide(spark, id_bytes):
    texts = invented_texts()
    rows = exact_groups(documents(spark, texts), average=64, id_bytes=id_bytes)
    assert rows.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(row) for row in rows.collect()} == expected(texts)


def test_chunks_join_to_the_text_and_follow_its_content():
    data = random.Random(1).randbytes(60_000)
    parts = chunks(data, 256)
    assert b"".join(parts) == data and 120 < len(parts) < 480
    shifted = chunks(b"a new start" + data, 256)
    assert len(set(parts) - set(shifted)) <= 1
    assert chunks(b"") == [b""]


def test_dropping_copies_keeps_the_other_columns(spark):
    table = documents(spark, ["same", "same ", "same", "other", None, ""])
    assert sorted(row.doc_id for row in drop_copies(table).collect()) == [0, 1, 3, 4]
    assert drop_copies(table).columns == table.columns


def test_empty_table_and_null_ids(spark):
    assert exact_groups(documents(spark, {})).count() == 0
    rows = exact_groups(documents(spark, {None: "a", 3: "a"})).collect()
    assert {(row.doc_id, row.keep_id, row.kept) for row in rows} == {(None, 3, False), (3, 3, True)}
