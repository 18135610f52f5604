import random
import re

import pytest

from fitserve.llm.near_dedup import drop_near_copies, near_groups, trees_for
from tests.llm.rows import documents
from tests.llm.test_components import by_hand


def word_sets(text, words):
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    parts = [part for part in re.split(r"[\x20\x09-\x0D]+", parts) if part]
    if not parts:
        return set()
    return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))}


def expected(texts, words, percent):
    sets = {doc_id: word_sets(text, words) for doc_id, text in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = by_hand(links)
    return {(doc_id, len(found), groups.get(doc_id, doc_id), groups.get(doc_id, doc_id) == doc_id)
            for doc_id, found in sets.items()}


def invented_texts(edits):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(rng.choice([2, 30, 120]))] for _ in range(20)]
    texts = [" ".join(text) for text in base]
    for _ in range(60):
        copy = list(rng.choice(base))
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy).upper())
    large = [rng.choice(words) for _ in range(200)]
    for _ in range(50):
        copy = list(large)
        copy[rng.randrange(200)] = "changed"
        texts.append("\n".join(copy))
    return dict(enumerate(texts + [None, "", " ", "one", "ONE", "É", "é"]))


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    texts = invented_texts(edits=4)
    rows = near_groups(documents(spark, texts), words, percent, node_size=8)
    assert {tuple(row) for row in rows.collect()} == expected(texts, words, percent)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(100))
    table = documents(spark, [text, text + " end", "another text", None, ""])
    kept = drop_near_copies(table)
    assert kept.columns == table.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2, 3, 4]


def test_empty_table_and_null_ids(spark):
    assert near_groups(documents(spark, {})).count() == 0
    rows = near_groups(documents(spark, {None: "a b c", 4: "a b c", 5: None})).collect()
    assert {(row.doc_id, row.component_id, row.kept) for row in rows} == {
        (None, 4, False), (4, 4, True), (5, 5, True)}


def test_more_trees_for_more_recall():
    assert trees_for(0.85, 0.9995) < trees_for(0.8, 0.9995) < trees_for(0.8, 0.99999)


@pytest.mark.parametrize("shared", [70, 76])
def test_pairs_inside_a_large_family_are_found(spark, shared):
    """Made-up texts that share a template; two of them by two stand out just enough."""
    own = (100 - shared) // 2
    texts = {}
    for number in range(2000):
        both = [f"pair{number // 2}word{place}" for place in range(7 if number < 100 else 0)]
        words = [f"own{number}word{place}" for place in range(own - len(both))]
        texts[number] = " ".join([f"template{place}" for place in range(shared)] + both + words)
    rows = near_groups(documents(spark, texts), words=1, percent=80).collect()
    assert {row.doc_id for row in rows if not row.kept} == set(range(1, 100, 2))
