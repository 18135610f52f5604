"""Packing documents into training sequences of one length, with almost no padding.

Every document is turned into token ids and an end id. Full windows are cut off first; what
remains of each document is a piece shorter than a window. How to combine the pieces is
solved on the histogram of their lengths: shallow combinations (two or three lengths that
fill a window exactly) are enumerated, non-negative least squares finds how often to repeat
each so that together they use up the histogram, and the rounded counts are carried out.
Pieces no combination uses are packed greedily end to end and cut where a window is full.

A task packs its own documents in blocks of bounded size, so nothing is shuffled, memory
does not grow with the input, and a lost task is simply run again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.llm.tokens import WordTokenizer, default_tokenizer
from fitserve.sources.tables import read_table

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def fill_combinations(counts: np.ndarray, choices: int = 8) -> np.ndarray:
    """Pairs and triples of present lengths that fill a window of ``len(counts)``.

    One row of three lengths per combination, 0 where only two are used. For every length,
    all its pairs and up to ``choices`` triples, spread over the lengths, are listed.
    """
    window = len(counts)
    present = np.flatnonzero(counts)
    pairs = present[(2 * present <= window)]
    pairs = pairs[counts[window - pairs] > 0]
    listed = [np.stack([pairs, window - pairs, np.zeros_like(pairs)], axis=1)]
    for first in present:
        second = present[(present >= first) & (2 * present <= window - first)]
        second = second[counts[window - first - second] > 0]
        if len(second):
            second = second[np.unique(np.linspace(0, len(second) - 1, choices).astype(int))]
            listed.append(np.stack([np.full_like(second, first), second,
                                    window - first - second], axis=1))
    return np.concatenate(listed)


def repeat_counts(combinations: np.ndarray, counts: np.ndarray, steps: int = 60) -> np.ndarray:
    """Non-negative least squares: how often to repeat each combination so that the lengths
    they use come closest to ``counts`` (multiplicative updates, which keep the sign)."""
    target = counts.astype(float)
    target[0] = 0
    used = combinations > 0
    wanted = (target[combinations] * used).sum(axis=1)
    repeats = np.ones(len(combinations))
    for _ in range(steps):
        covered = np.bincount(combinations.ravel(), (repeats[:, None] * used).ravel(),
                              minlength=len(counts))
        repeats *= wanted / np.maximum((covered[combinations] * used).sum(axis=1), 1e-9)
    return repeats


class _Packer:
    """Packs the pieces of one task; sequences are numbered from ``first_sequence``."""

    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.next_sequence = first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.n_waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Cut the full windows off a document and keep the rest waiting."""
        total, size = len(ids) // 4, self.window * 4
        full = len(ids) // size * size
        for at in range(0, full, size):
            yield (doc_id, at // 4, self.window, ids[at:at + size], total, self.sequence(), 0)
        if full < len(ids):
            rest = ids[full:]
            self.waiting[len(rest) // 4].append((doc_id, full // 4, rest, total))
            self.n_waiting += 1

    def sequence(self) -> int:
        self.next_sequence += 1
        return self.next_sequence - 1

    def combine(self) -> Iterator[tuple]:
        """Carry out the combinations that least squares finds for the waiting pieces."""
        counts = np.zeros(self.window, dtype=np.int64)
        for length, pieces in self.waiting.items():
            counts[length] = len(pieces)
        combinations = fill_combinations(counts)
        repeats = repeat_counts(combinations, counts)
        for place in np.argsort(-repeats, kind="stable"):
            lengths = [int(length) for length in combinations[place] if length]
            for _ in range(int(np.ceil(repeats[place]))):
                if any(len(self.waiting[n]) < lengths.count(n) for n in lengths):
                    break
                sequence, offset = self.sequence(), 0
                for length in lengths:
                    doc_id, start, ids, total = self.waiting[length].pop()
                    self.n_waiting -= 1
                    yield doc_id, start, length, ids, total, sequence, offset
                    offset += length

    def fill(self) -> Iterator[tuple]:
        """Lay all waiting pieces end to end, the longest first, cutting at full windows.

        The last, partly filled window becomes sequences whose lengths are powers of two,
        which need no padding.
        """
        left = sum(length * len(pieces) for length, pieces in self.waiting.items())
        sequence, room, offset = None, 0, 0
        for length in sorted(self.waiting, reverse=True):
            for doc_id, start, ids, total in self.waiting[length]:
                at = 0
                while at < length:
                    if not room:
                        room = self.window if left >= self.window else 1 << left.bit_length() - 1
                        left -= room
                        sequence, offset = self.sequence(), 0
                    part = min(room, length - at)
                    yield (doc_id, start + at, part, ids[4 * at:4 * (at + part)], total,
                           sequence, offset)
                    at, room, offset = at + part, room - part, offset + part
        self.waiting.clear()
        self.n_waiting = 0


def pack(documents: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
         block: int = 16_384) -> DataFrame:
    """Pack ``documents`` (columns ``doc_id`` and ``text``; others are ignored).

    Returns one row per piece: ``start`` counts the document's ids before it, ``ids`` are
    little-endian unsigned 32-bit, ``doc_tokens`` counts all ids of the document with its end
    id, and ``offset`` is the piece's place in its sequence. Every id lies in exactly one
    piece. A null or empty text is the end id alone; a null ``doc_id`` is kept; repeated rows
    are packed each; an empty table gives no rows. Sequences are full windows but for the
    last few of a task, whose lengths are powers of two. ``block`` bounds the pieces a task
    holds at once.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        packer = _Packer(window, TaskContext.get().partitionId() << 33)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    yield from packer.add(doc_id.as_py(),
                                          tokenizer.encode(text.as_py() or "") + end)
                    if packer.n_waiting >= block:
                        yield from packer.combine()
                        if packer.n_waiting >= block // 2:
                            yield from packer.fill()
            if packer.n_waiting:
                yield from packer.combine()
                yield from packer.fill()

        rows: list[tuple] = []
        for piece in pieces():
            rows.append(piece)
            if len(rows) == window:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, PIECES))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type)
                            for column, field in zip(zip(*rows), _ARROW)], schema=_ARROW)


def pack_documents(spark: SparkSession, tables_dir: str,
                   tokenizer_path: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens.

    Returns the pieces with a checksum in place of their ids.
    """
    packed = pack(read_table(spark, tables_dir, "documents"),
                  tokenizer_path or default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
