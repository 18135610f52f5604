"""SentencePiece encoding with seeded merge-dropout, and decoding.

A BPE model joins neighbouring symbols, best merge first. With merge-dropout every candidate
merge is skipped with some probability when its turn comes, so one text gets varied
segmentations that all decode to it. Whether a candidate is skipped follows from a keyed hash
of the seed, the text's key, the word's place in the text and the merge, so the same seed always
gives the same ids, whatever the partitions or repeated tasks.

A word's agenda without any skip is remembered. An occurrence that skips none of its candidates,
as most do at a usual dropout, takes the remembered ids; the others work off agendas of their own,
many words at a time.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.sources.tables import read_table

_SPACE = "▁"
# No piece of such a model has a space mark after another character, so merges never cross
# from one of these parts to the next.
_PARTS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
# Stands for a space mark in the text itself, which would otherwise decode to a space. No text
# holds half a surrogate pair.
_LITERAL_MARK = "\ud800"


# Words up to this length are segmented many at a time, longer ones each along their own agenda.
_SHORT = 32
# About so many characters of text are cut into words at once.
_GROUP_CHARS = 2_000_000
_TOGETHER = 4096
_WORDS_AT_ONCE = 100_000
_64_BITS = 2 ** 64 - 1


def _mixed(value):
    """Spread every bit of a number, or of unsigned 64-bit numbers (the factor is odd)."""
    for _ in range(2):
        value = (value ^ value >> 33) * 0xFF51AFD7ED558CCD & _64_BITS
    return value


class MergeDropout:
    """Encodes with a SentencePiece BPE model that falls back to bytes.

    ``dropout`` is the chance to skip a candidate merge; 0 gives the model's own ids. Every
    occurrence of a word is drawn anew. Agendas without a skip are remembered for about
    ``max_words`` words.
    """

    def __init__(self, model_file: str, dropout: float, seed: int, max_words: int = 500_000):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.model.get_piece_size()
        self._ids = {self.model.id_to_piece(number): number for number in range(size) if not (
            self.model.is_control(number) or self.model.is_unknown(number)
            or self.model.is_byte(number))}
        # By id; the last one stands for no piece (-1).
        self._scores = np.array([*map(self.model.get_score, range(size)), -np.inf], np.float32)
        self._bytes = [self.model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        # A character's piece; -1 if it is none but occurs in some; else below -1, as it never merges.
        self._characters = -2 - np.arange(0x110000)
        self._characters[[ord(character) for character in set("".join(self._ids))]] = -1
        pairs = {}
        for piece, number in self._ids.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = number
            for cut in range(1, len(piece)):
                left, right = self._ids.get(piece[:cut]), self._ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * len(self._scores) + right] = number
        # Pairs of pieces that can merge, in order, and what they give.
        self._pairs = np.array(sorted(pairs) + [len(self._scores) ** 2])
        self._merged = np.array([pairs[pair] for pair in sorted(pairs)] + [-1])
        self._limit = int(dropout * 2 ** 32)
        self._seed, self._max_words = seed, max_words
        self._forget()

    def _forget(self) -> None:
        """Start anew with the words' numbers, their ids and the candidates of their agendas."""
        self._numbers: dict[str, int] = {}
        self._plain: list[bytes] = []
        self._candidates = np.empty(0, np.uint64)
        self._starts = np.zeros(1, int)

    def encode(self, key: int | None, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of ``text``."""
        return self.encode_all([key], [text])[0]

    def encode_all(self, keys: list[int | None], texts: list[str | None]) -> list[bytes | None]:
        """The ids of every text, None for None."""
        found, start, chars = [], 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars >= _GROUP_CHARS or end == len(texts):
                found += self._encode_group(keys[start:end], texts[start:end])
                start, chars = end, 0
        return found

    def _encode_group(self, keys: list[int | None], texts: list[str | None]) -> list[bytes | None]:
        if len(self._numbers) > self._max_words:
            self._forget()
        cut = [_PARTS.findall(_SPACE + text.replace(_SPACE, _LITERAL_MARK).replace(" ", _SPACE))
               if text else [] for text in texts]
        words = [word for parts in cut for word in parts]
        self._learn(sorted(set(words) - self._numbers.keys(), key=len))
        numbers = np.fromiter(map(self._numbers.__getitem__, words), int, len(words))
        ends = np.cumsum([len(parts) for parts in cut])
        draws = self._draws(keys, ends)
        ids = [self._plain[number] for number in numbers.tolist()]
        skipping = np.flatnonzero(self._skips_any(numbers, draws))
        skipping = skipping[np.argsort([len(words[place]) for place in skipping], kind="stable")]
        for start in range(0, len(skipping), _TOGETHER):
            places = skipping[start:start + _TOGETHER]
            found, _, _ = self._segment_all([words[place] for place in places], draws[places],
                                            self._limit)
            for place, own in zip(places.tolist(), found):
                ids[place] = own
        return [None if text is None else b"".join(ids[end - len(parts):end])
                for text, parts, end in zip(texts, cut, ends.tolist())]

    def _draws(self, keys: list[int | None], ends: np.ndarray) -> np.ndarray:
        """A number for every word of every text, from the seed, the text's key and its place."""
        first = np.array([xxhash.xxh64_intdigest(str(key), self._seed) for key in keys], np.uint64)
        sizes = np.diff(ends, prepend=0)
        places = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
        return _mixed(np.repeat(first, sizes) + places.astype(np.uint64))

    def _skips_any(self, numbers: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Whether an occurrence skips a candidate of its word's remembered agenda."""
        skips = np.zeros(len(numbers), dtype=bool)
        for start in range(0, len(numbers), _WORDS_AT_ONCE):
            part = numbers[start:start + _WORDS_AT_ONCE]
            sizes = self._starts[part + 1] - self._starts[part]
            owner = np.repeat(np.arange(start, start + len(part)), sizes)
            places = np.arange(len(owner)) + np.repeat(
                self._starts[part] - np.cumsum(sizes) + sizes, sizes)
            skips[owner[self._skipped(draws[owner], self._candidates[places])]] = True
        return skips

    def _learn(self, words: list[str]) -> None:
        """Remember the agendas of new words, given by length, without any skip."""
        for start in range(0, len(words), _TOGETHER):
            part = words[start:start + _TOGETHER]
            ids, candidates, sizes = self._segment_all(part, np.zeros(len(part), np.uint64), 0)
            self._numbers.update(zip(part, range(len(self._plain), len(self._plain) + len(part))))
            self._plain += ids
            self._candidates = np.concatenate([self._candidates, candidates])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])

    def _skipped(self, draw, candidate, limit: int | None = None):
        """Whether a candidate is passed over. Takes numbers or unsigned 64-bit arrays."""
        return _mixed(candidate ^ draw) >> 32 < (self._limit if limit is None else limit)

    def _segment_all(self, words: list[str], draws: np.ndarray,
                     limit: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of every word (given by length), the candidates that came up, and how many."""
        short = sum(len(word) <= _SHORT for word in words)
        ids: list[bytes | None] = [None] * len(words)
        tried = []
        if short:
            ids[:short], rows, candidates = self._segment_together(words[:short], draws[:short], limit)
            tried.append((rows, candidates))
        for place, own in enumerate(ids):
            if own is None:
                ids[place], candidates = self._segment(words[place], int(draws[place]), limit)
                tried.append((np.full(len(candidates), place), np.array(candidates, np.uint64)))
        rows, candidates = (np.concatenate(part) for part in zip(*tried))
        return ids, candidates[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(words))

    def _segment_together(self, words: list[str], draws: np.ndarray, limit: int):
        """Work off the agendas of many words at once, a candidate of each word at a time.

        Every row holds a word's symbols. The last column stands for what lies beyond either
        end, so the place before the first symbol (-1) is that column as well. Words with a
        character that is only part of longer pieces are left out (None).
        """
        sizes = np.fromiter(map(len, words), int, len(words))
        width = int(sizes[-1])
        symbols = np.full((len(words), width + 1), -1)
        inside = np.arange(width + 1) < sizes[:, None]
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols[inside] = self._characters[codes]
        whole = np.flatnonzero((symbols != -1).sum(axis=1) == sizes)
        symbols, draws = symbols[whole], draws[whole]
        before = np.tile(np.arange(-1, width), (len(whole), 1))
        after = before + 2
        merged = np.full(symbols.shape, -1)
        merged[:, :-1] = self._merge(symbols[:, :-1], symbols[:, 1:])
        scores = self._scores[merged]
        rows = np.arange(len(whole))
        tried = [(rows[:0], draws[:0])]
        while len(rows):
            left = (scores if len(rows) == len(scores) else scores[rows]).argmax(axis=1)
            open_ = scores[rows, left] > -np.inf
            rows, left = rows[open_], left[open_]
            result = merged[rows, left]
            scores[rows, left] = -np.inf
            candidates = result.astype(np.uint64) << np.uint64(32) | left.astype(np.uint64)
            tried.append((whole[rows], candidates))
            kept = ~self._skipped(draws[rows], candidates, limit)
            row, left, result = rows[kept], left[kept], result[kept]
            right = after[row, left]
            beyond, ahead = after[row, right], before[row, left]
            symbols[row, left], symbols[row, right] = result, -1
            scores[row, right] = -np.inf
            after[row, left], before[row, beyond] = beyond, left
            row, place = np.tile(row, 2), np.concatenate([left, ahead])
            number = self._merge(np.concatenate([result, symbols[rows[kept], ahead]]),
                                 np.concatenate([symbols[rows[kept], beyond], result]))
            merged[row, place] = number
            scores[row, place] = self._scores[number]
        present = symbols != -1
        together = symbols[present].astype("<u4").tobytes()
        ends = (4 * present.sum(axis=1).cumsum()).tolist()
        ids: list[bytes | None] = [None] * len(words)
        for place, start, end in zip(whole.tolist(), [0, *ends], ends):
            ids[place] = together[start:end]
        for place in np.flatnonzero((symbols < -1).any(axis=1)):
            # Characters outside the vocabulary become bytes.
            found = []
            for number in symbols[place][present[place]].tolist():
                found += [number] if number >= 0 else self._as_bytes(chr(-2 - number))
            ids[whole[place]] = np.array(found, "<u4").tobytes()
        return ids, *(np.concatenate(part) for part in zip(*tried))

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of pieces gives, -1 for none."""
        pairs = np.where((left >= 0) & (right >= 0), left * len(self._scores) + right, -1)
        places = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[places] == pairs, self._merged[places], -1)

    def _segment(self, word: str, draw: int, limit: int) -> tuple[bytes, list[int]]:
        """Merge the word's characters along an agenda of candidates, best score first and
        leftmost among equals, passing over those that are skipped. Returns the ids and the
        candidates that came up."""
        symbols: list[str | None] = list(word)
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        agenda: list[tuple[float, int, str]] = []
        tried = []

        def propose(left: int) -> None:
            if left >= 0 and after[left] < len(word):
                merged = symbols[left] + symbols[after[left]]
                if merged in self._ids:
                    heapq.heappush(agenda, (-float(self._scores[self._ids[merged]]), left, merged))

        for place in range(len(word)):
            propose(place)
        while agenda:
            _, left, merged = heapq.heappop(agenda)
            right = after[left]
            if (symbols[left] is None or right >= len(word)
                    or symbols[left] + symbols[right] != merged):
                continue
            tried.append(self._ids[merged] << 32 | left)
            if self._skipped(draw, tried[-1], limit):
                continue
            symbols[left], symbols[right] = merged, None
            after[left] = after[right]
            if after[right] < len(word):
                before[after[right]] = left
            propose(before[left])
            propose(left)
        ids = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif symbol is not None:
                ids += self._as_bytes(symbol)
        return np.array(ids, "<u4").tobytes(), tried

    def _as_bytes(self, character: str) -> list[int]:
        return [self._bytes[value] for value in character.replace(_LITERAL_MARK, _SPACE).encode()]

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


def encode_texts(table: DataFrame, model_file: str, dropout: float = 0.1,
                 seed: int = 0) -> DataFrame:
    """Encode ``text`` of every row; its segmentation is drawn by ``doc_id`` and ``seed``.

    Returns ``doc_id``, ``token_ids`` (little-endian unsigned 32-bit) and ``n_tokens``. A null
    text has null ids, an empty one none. A null ``doc_id`` is a key like any other, repeated
    rows get the same ids, other columns are ignored and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MergeDropout(model_file, dropout, seed)
        for batch in batches:
            ids = encoder.encode_all(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "token_ids": pa.array(ids, pa.binary())})

    rows = table.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, token_ids binary").withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` back to ``text``, row by row; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = [None if ids.as_py() is None
                     else model.decode(memoryview(ids.as_py()).cast("I").tolist())
                     for ids in batch["token_ids"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def encode_documents(spark: SparkSession, tables_dir: str,
                     model_file: str | None = None) -> DataFrame:
    """Encode the whole ``documents`` table with a tenth of the merges dropped."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, tables_dir, "documents"), model_file)
