import random
from array import array
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fitserve.llm.packing import fill_combinations, pack, repeat_counts
from fitserve.llm.tokens import WordTokenizer, default_tokenizer
from tests.llm.rows import documents

# Invented texts with unusual spacing, symbols and a special token's name.
ODD_TEXTS = ["", " ", "a", "  two  spaces ", "line\n\n next\tTab \n", "don't 'll 's", "é中文 😀",
             "x\x1c! \x1c!", "<|endoftext|> inside", "a b   c", "word " * 30, "\x00 nul"]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(default_tokenizer())


def test_word_lookup_gives_the_tokenizers_ids(plain):
    ours = WordTokenizer(default_tokenizer(), max_words=3)
    for text in ODD_TEXTS * 2:
        expected = plain.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == array("I", expected).tobytes(), text


@pytest.mark.parametrize("space", [" ", "\n", " \n"])
def test_a_million_spaces_are_encoded(spark, plain, space):
    text = "a" + space * 1_000_000 + "b c"
    expected = array("I", plain.encode(text, add_special_tokens=False).ids).tobytes()
    assert WordTokenizer(default_tokenizer()).encode(text) == expected
    pieces = pack(documents(spark, [text]), default_tokenizer()).collect()
    assert sum(piece.length for piece in pieces) == len(expected) // 4 + 1


def test_every_id_lies_in_one_piece_and_nothing_is_padded(spark, plain):
    rng = random.Random(3)
    texts = ODD_TEXTS + [None] + ["same length text"] * 40 + [
        " ".join(rng.choice(["alpha", "beta", "gamma,", "delta."]) for _ in range(rng.randint(1, 300)))
        for _ in range(60)]
    rows = pack(documents(spark, texts).repartition(3), default_tokenizer(), window=64, end_id=1,
                block=50).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert len(ids) == row.length
        found[row.doc_id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids = [token for _, part, _ in sorted(found[doc_id]) for token in part]
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert {total for _, _, total in found[doc_id]} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_empty_table_and_null_ids(spark):
    assert pack(documents(spark, {}), default_tokenizer()).count() == 0
    rows = pack(documents(spark, {None: "text without an id"}), default_tokenizer()).collect()
    assert {row.doc_id for row in rows} == {None}


def test_least_squares_uses_up_a_histogram_that_fits():
    counts = np.zeros(100, dtype=int)
    counts[[30, 70, 20, 50]] = [50, 40, 10, 30]
    combinations = fill_combinations(counts)
    assert (combinations.sum(axis=1) == 100).all()
    repeats = repeat_counts(combinations, counts, steps=2000)
    used = np.bincount(combinations.ravel(), np.repeat(repeats, 3), minlength=100)
    assert np.abs(used - counts)[1:].max() < 1
