"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn. Each
turn can be kept (K), given the role that is due (R) or deleted (D), and an empty turn can be
inserted (I). The repair with the least cost is taken; of several, the one whose edits read first
in the alphabet.

Costs are found from the last turn to the first. The edits that lie on a cheapest way are then
ranked by the audits that start with them: first by one letter, then by two, four and so on, each
rank coming from two ranks of half the length, and with them grow pointers to the edit that comes
so many letters later. The best-ranked first edit and these pointers give the whole audit.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}

# What stands before a turn: nothing (0), or a system (1), user (2) or assistant (3) turn.
# The state after a kept turn, by its role and the state before it; other turns can't be kept.
_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}
# The state after the turn that is due.
_DUE = (2, 2, 3, 2)

_REROLE, _DELETE, _INSERT, _CUT_OFF = 1, 2, 5, 5
# Costs at the end of a conversation, where a pair may have to be completed.
_END = (0, 2 * _INSERT, _INSERT, 0)
# Turns whose edits are ranked together.
_PART = 4096
_MEMORY_BYTES = 1 << 26


def _edits(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and following state of each edit of one turn.

    ``code`` is the first letter of the turn's role, a capital if its text is cut off, or ``x``
    if it has to go.
    """
    yield "D", _DELETE, state
    if code != "x":
        cut_off = _CUT_OFF if code.isupper() else 0
        if (code.lower(), state) in _KEPT:
            yield "K", cut_off, _KEPT[code.lower(), state]
        yield "R", _REROLE + cut_off, _DUE[state]


def _costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from before a turn to the end, by state, given those from behind it."""
    costs = [min(cost + after[to] for _, cost, to in _edits(code, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], _INSERT + costs[_DUE[state]]) for state in range(4)]
    return tuple(costs)


def _cheapest_edits(codes: str, end: tuple[int, ...], closing: bool) -> list[tuple[int, str, int]]:
    """The edits on cheapest ways as (node, letter, next node), a node being a turn and a state.

    Where nothing is left to do, an edit without a letter leads back to its own node.
    """
    costs = [end]
    for code in reversed(codes):
        costs.append(_costs_before(code, costs[-1]))
    costs.reverse()
    edits = []
    for turn, own in enumerate(costs):
        for state in range(4):
            node, found = 4 * turn + state, len(edits)
            if turn < len(codes):
                edits += [(node, letter, 4 * turn + 4 + to)
                          for letter, cost, to in _edits(codes[turn], state)
                          if own[state] == cost + costs[turn + 1][to]]
            if (turn < len(codes) or closing) and own[state] == _INSERT + own[_DUE[state]]:
                edits.append((node, "I", 4 * turn + _DUE[state]))
            if len(edits) == found:
                edits.append((node, "", node))
    return sorted(edits)


def _least_audit(edits: list[tuple[int, str, int]], start: int) -> tuple[str, int]:
    """The first audit in the alphabet that leads from ``start`` to an end, and that end.

    No two edits of a node share a letter, so a word of letters has only one way.
    """
    nodes = np.array([edit[0] for edit in edits])
    letters = np.array([ord(edit[1] or "\0") for edit in edits])
    # The edit that follows each edit: the first in the alphabet at the node it leads to.
    later = np.searchsorted(nodes, [edit[2] for edit in edits])
    ranks, jumps = letters, []
    while letters[later].any():
        jumps.append(later)
        ranks = np.unique(ranks * (ranks.max() + 1) + ranks[later], return_inverse=True)[1]
        later = later[later]
    jumps.append(later)
    choices = np.flatnonzero(nodes == start)
    path = choices[[ranks[choices].argmin()]]
    for later in jumps:
        path = np.concatenate([path, later[path]])
    return "".join(edits[edit][1] for edit in path), edits[path[-1]][2]


def audit(codes: str) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation given by its turns' codes.

    Long conversations are ranked part by part; each part begins where the last one ended.
    """
    ends = [_END]
    for start in range((len(codes) - 1) // _PART * _PART, 0, -_PART):
        costs = ends[-1]
        for code in reversed(codes[start:start + _PART]):
            costs = _costs_before(code, costs)
        ends.append(costs)
    letters, state, cost = [], 0, None
    for start in range(0, max(1, len(codes)), _PART):
        end, part = ends.pop(), codes[start:start + _PART]
        if cost is None:
            cost = end
            for code in reversed(part):
                cost = _costs_before(code, cost)
        found, node = _least_audit(_cheapest_edits(part, end, closing=not ends), state)
        letters.append(found)
        state = node % 4
    return cost[0], "".join(letters)


_known_audit = lru_cache(1 << 16)(audit)


class _Conversation:
    """One conversation, read turn by turn. Its texts wait in a file of the task if they are
    long; memory holds some bytes for each turn."""

    def __init__(self, turns: Iterable[tuple]):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.places = 0
        codes, seen, before, numbers = [], set(), None, []
        self._texts = tempfile.SpooledTemporaryFile(_MEMORY_BYTES)
        for _, turn, role, text in turns:
            role, text = role or "", text or ""
            pickle.dump((role, text), self._texts)
            fault = self._fault(role, text, seen)
            if fault:
                self.faults[fault] += 1
            code = role[:1] if role[:1] in ("s", "u", "a") else "o"
            self.illegal += before is not None and before + code not in ("su", "ua", "au")
            before = code
            codes.append("x" if fault in ("blank", "duplicate") else
                         code.upper() if fault == "truncated" else code)
            if turn is not None:
                self.places += not numbers or numbers[-1] != turn
                numbers = [numbers[0] if numbers else turn, turn]
        self.gaps = numbers[1] - numbers[0] + 1 - self.places if numbers else 0
        codes = "".join(codes)
        self.cost, self.audit = (_known_audit if len(codes) < 32 else audit)(codes)

    @staticmethod
    def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
        own = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        repeated = own in seen
        seen.add(own)
        written = text.rstrip(_SPACES)
        if not written:
            return "blank"
        if repeated:
            return "duplicate"
        return None if written[-1] in ".!?" else "truncated"

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of every turn that the repaired conversation has."""
        self._texts.seek(0)
        last = None
        for edit in self.audit:
            role, text = ("", "") if edit == "I" else pickle.load(self._texts)
            if edit == "D":
                continue
            if edit != "K":
                role = _ROLES["a" if last == "u" else "u"]
            last = role[:1]
            yield edit, role, text
        self._texts.close()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Conversation]]:
    rows = (row for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        yield conv_id, _Conversation(turns)


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation one after the other, in one partition."""
    columns = ["conv_id", "turn", "role", "text"]
    return turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*waiting), schema.types)],
                schema=schema)
            waiting = []
    if waiting:
        yield from _batches(iter(waiting), schema, len(waiting))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text``, ``edit``.

    ``edit`` tells how a turn came about: K kept, R given another role, I inserted without text.
    See :func:`repair_report` for what is repaired.
    """
    schema = pa.schema({"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(),
                        "text": pa.string(), "edit": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv_id, turn, role, text, edit)
                         for conv_id, found in _conversations(batches)
                         for turn, (edit, role, text) in enumerate(found.repaired())), schema)

    return _in_order(turns).mapInArrow(
        run, "conv_id long, turn long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and best repair of every conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; turns stand by number, null first, ties by
    role and text. Returns for each conversation:

    * ``gaps``: numbers missing between its first and last turn
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no text, role and text
      seen before, no ``.``, ``!`` or ``?`` at the end
    * ``illegal``: neighbours whose roles can't follow each other
    * ``cost`` and ``audit``: the edits of the cheapest repair. Rerole costs 1, delete 2, insert
      5, leaving a truncated turn 5. Blank and duplicate turns have to go.
    * ``repaired_sha256``: of ``role:text`` of all repaired turns, joined by line feeds

    A null role is an unknown one and a null text is empty. Turns without ``conv_id`` are one
    conversation. ``conversations`` names ids to report even if they have no turns left. A
    conversation is read by one task, as its digest is one chain, but not held in memory.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema({"conv_id": pa.int64(), **dict.fromkeys(names, pa.int64()),
                        "audit": pa.string(), "repaired_sha256": pa.string()})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, found in _conversations(batches):
            digest = hashlib.sha256()
            for place, (_, role, text) in enumerate(found.repaired()):
                digest.update(f"{'\n' if place else ''}{role}:{text}".encode())
            yield (conv_id, found.gaps, *found.faults.values(), found.illegal, found.cost,
                   found.audit, digest.hexdigest())

    report = _in_order(turns).mapInArrow(
        lambda batches: _batches(rows(batches), schema),
        f"conv_id long, {', '.join(f'{name} long' for name in names)}, "
        "audit string, repaired_sha256 string")
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    nothing = hashlib.sha256().hexdigest()
    return (ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"),
                    *[F.coalesce(name, F.lit(0)).alias(name) for name in names],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")))
