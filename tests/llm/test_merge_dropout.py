import os

import numpy as np
import pytest
import sentencepiece

from fitserve.llm.merge_dropout import MergeDropout, decode_texts, encode_texts
from tests.llm.rows import documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Invented texts with odd spacing, symbols outside the vocabulary and control names.
TEXTS = ["The quick brown fox", "  two  spaces ", "a\n\tb ", "▁mark ▁▁ a▁b", "é中文 😀 ﷐", "<s> </s> <unk>",
         " ", "x", "international internationalisation " * 20, "\x00", "<0x41>"]


def ids(encoded: bytes) -> list[int]:
    return memoryview(encoded).cast("I").tolist()


def test_without_dropout_the_ids_are_the_models_own():
    own = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoder = MergeDropout(MODEL, dropout=0, seed=1, max_words=5)
    for text in TEXTS:
        if "▁" not in text and "﷐" not in text:
            assert ids(encoder.encode(1, text)) == own.encode(text), text


@pytest.mark.parametrize("dropout", [0, 0.1, 0.6, 1])
def test_every_segmentation_decodes_to_the_text(dropout):
    encoder = MergeDropout(MODEL, dropout, seed=3)
    for key, text in enumerate(TEXTS):
        assert encoder.decode(ids(encoder.encode(key, text))) == text


@pytest.mark.parametrize("dropout", [0, 0.1, 0.5])
def test_words_segmented_together_equal_single_agendas(dropout):
    encoder = MergeDropout(MODEL, dropout, seed=7)
    words = sorted({f"▁{word}" for text in TEXTS for word in text.split(" ")}
                   | {"▁" * 9, "aaaaaaaaaaaa", "▁understandably", "▁00000000"}, key=len)
    short = [word for word in words if len(word) <= 32]
    limit = int(dropout * 2 ** 32)
    for start in (1, 2 ** 63):
        draws = np.arange(start, start + len(short), dtype=np.uint64) * np.uint64(977)
        found, candidates, sizes = encoder._segment_all(short, draws, limit)
        alone = [encoder._segment(word, int(draw), limit) for word, draw in zip(short, draws)]
        assert found == [ids for ids, _ in alone]
        assert candidates.tolist() == [tried for _, own in alone for tried in own]
        assert sizes.tolist() == [len(own) for _, own in alone]


def test_remembered_agendas_change_nothing():
    """Every word equals one whose agenda is worked off alone."""
    encoder = MergeDropout(MODEL, 0.2, seed=4)
    words = ["▁understandably", "▁segmentations", "▁a", "▁" + "long" * 20]
    text = " ".join(word[1:] for word in words * 50)
    draws = encoder._draws([7], np.array([200]))
    expected = b"".join(encoder._segment(word, int(draw), encoder._limit)[0]
                        for word, draw in zip(words * 50, draws))
    assert encoder.encode(7, text) == expected


def test_variety_grows_with_the_number_of_texts():
    encoder = MergeDropout(MODEL, 0.1, seed=1)
    text = "international understanding of complicated segmentations " * 5
    assert len(set(encoder.encode_all(list(range(1000)), [text] * 1000))) > 900


def test_seed_and_key_vary_the_segmentation():
    text = "international understanding of complicated segmentations " * 5
    found = {MergeDropout(MODEL, 0.3, seed).encode(key, text) for seed in (1, 2) for key in range(9)}
    assert len(found) > 8
    assert MergeDropout(MODEL, 0.3, 1).encode(2, text) == MergeDropout(MODEL, 0.3, 1).encode(2, text)
    plain = ids(MergeDropout(MODEL, 0, 1).encode(1, text))
    assert all(len(ids(item)) > len(plain) for item in found)


def test_tables_with_nulls_and_repeated_rows(spark):
    table = documents(spark, dict(enumerate([*TEXTS, None, ""])) | {None: "no id"})
    encoded = encode_texts(table.unionAll(table), MODEL, dropout=0.2, seed=5)
    rows = decode_texts(encoded, MODEL).collect()
    assert sorted(map(str, rows)) == sorted(map(str, table.unionAll(table).select("doc_id", "text").collect()))
    assert encode_texts(documents(spark, {}), MODEL).count() == 0
