"""Formatting conversations as prefix trees, so that shared beginnings are trained on once.

Conversations are sorted by their turns, which puts those with the same beginning next to each
other. A task walks its part of that order and emits a tree as one token sequence, depth
first: a turn that the previous conversation shares is not emitted again. Every token carries
its position in its own conversation, and every node the intervals of the sequence that it may
attend to, which are its ancestors'.

Trees are bounded in tokens and conversations. A beginning that a third of all conversations
share is spread over many trees and repeated once in each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.llm.tokens import WordTokenizer, default_tokenizer
from fitserve.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")

_NODE = pa.struct([
    ("role", pa.string()), ("parent", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
    ("loss_start", pa.int32()), ("loss_end", pa.int32()),
    ("attends", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
_LEAF = pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])
_TREE = pa.schema([("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
                   ("nodes", pa.list_(_NODE)), ("conversations", pa.list_(_LEAF))])
TREES = ("token_ids array<int>, position_ids array<int>, nodes array<struct<role:string,"
         "parent:int,start:int,end:int,loss_start:int,loss_end:int,"
         "attends:array<struct<start:int,end:int>>>>, "
         "conversations array<struct<conv_id:bigint,node:int>>")


def escape(text: str) -> str:
    """``text`` without control strings: each ``<|`` gets a backslash inside, and one that has
    backslashes gets one more."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"<\1|", text)


@dataclass
class _Tree:
    """One sequence under construction; ``path`` holds the turns and nodes of its last
    conversation."""

    tokens: list[int] = field(default_factory=list)
    positions: list[int] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    leaves: list[dict] = field(default_factory=list)
    path: list[tuple[tuple[str, str], int]] = field(default_factory=list)

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the last conversation has in common with ``turns``."""
        count = 0
        for (turn, _), other in zip(self.path, turns):
            if turn != other:
                break
            count += 1
        return count

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], tokenizer: WordTokenizer):
        del self.path[self.shared(turns):]
        for role, text in turns[len(self.path):]:
            parent = self.path[-1][1] if self.path else -1
            before = self.nodes[parent] if self.path else None
            start = len(self.tokens)
            position = self.positions[before["end"] - 1] + 1 if before else 0
            # Marks and text are encoded apart, so the loss covers exactly the text's tokens.
            parts = [_ids(tokenizer, part) for part in
                     (f"{START}{escape(role)}\n", escape(text), f"{END}\n")]
            for part in parts:
                self.tokens += part
            self.positions += range(position, position + len(self.tokens) - start)
            loss = start + len(parts[0])
            ends = loss + len(parts[1]) if role == "assistant" else loss
            self.nodes.append({
                "role": role, "parent": parent, "start": start, "end": len(self.tokens),
                "loss_start": loss, "loss_end": ends, "attends": _attended(before)})
            self.path.append(((role, text), len(self.nodes) - 1))
        self.leaves.append({"conv_id": conv_id, "node": self.path[-1][1] if self.path else -1})


def _ids(tokenizer: WordTokenizer, text: str) -> list[int]:
    return memoryview(tokenizer.encode(text)).cast("I").tolist()


def _attended(parent: dict | None) -> list[dict]:
    """The parent's intervals and its own, joined where they touch."""
    if parent is None:
        return []
    *rest, last = parent["attends"] or [None]
    if last is None:
        return [{"start": parent["start"], "end": parent["end"]}]
    if last["end"] == parent["start"]:
        return [*rest, {"start": last["start"], "end": parent["end"]}]
    return [*rest, last, {"start": parent["start"], "end": parent["end"]}]


def conversation_rows(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order and a sort key of their digests.

    The order of rows with an equal ``turn`` is that of their role and text; a null turn
    comes first. Null roles and texts are empty.
    """
    said = F.struct(F.col("turn").cast("long").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turn_digest = F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
    return (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(said)).alias("turns"))
            .withColumn("digests", turn_digest))


def format_trees(turns: DataFrame, tokenizer_path: str, max_tokens: int = 32_768,
                 max_conversations: int = 512) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as prefix trees.

    Returns one row per tree: ``token_ids``, ``position_ids``, ``nodes`` (one per distinct
    turn: its span, parent, the span under the loss mask, which is an assistant's text, and
    the earlier intervals it attends to) and ``conversations`` (each id with its last node).
    A conversation lies in one tree; one longer than ``max_tokens`` has a tree of its own.
    Rows with a null ``conv_id`` form one conversation. Repeated rows are turns of their own.
    Other columns are ignored, and an empty table gives no trees.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path, special_as_text=True)
        tree = _Tree()
        for batch in batches:
            for conv_id, said in zip(batch["conv_id"], batch["turns"]):
                turns = [(turn["role"], turn["text"]) for turn in said.as_py()]
                full = (len(tree.tokens) >= max_tokens or len(tree.leaves) >= max_conversations)
                if tree.leaves and (full or not tree.shared(turns)):
                    yield _batch(tree)
                    tree = _Tree()
                tree.add(conv_id.as_py(), turns, tokenizer)
        if tree.leaves:
            yield _batch(tree)

    # The id comes last in the order, so even equal conversations spread over partitions.
    ordered = (conversation_rows(turns).repartitionByRange("digests", "conv_id")
               .sortWithinPartitions("digests", "conv_id"))
    return ordered.select("conv_id", "turns").mapInArrow(run, TREES)


def _batch(tree: _Tree) -> pa.RecordBatch:
    columns = [tree.tokens, tree.positions, tree.nodes, tree.leaves]
    return pa.record_batch([pa.array([column], item.type)
                            for column, item in zip(columns, _TREE)], schema=_TREE)


def read_conversations(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read every conversation back from the trees' tokens.

    Returns per conversation ``conv_id``, ``turns`` (role and text), ``loss_text`` (all text
    under the loss mask) and ``formatted_chars`` (code points with marks and escapes).
    """
    schema = ("conv_id long, turns array<struct<role:string,text:string>>, "
              "loss_text string, formatted_chars long")
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path, special_as_text=True)
        for batch in batches:
            for ids, nodes, leaves in zip(batch["token_ids"], batch["nodes"],
                                          batch["conversations"]):
                ids, nodes = ids.as_py(), nodes.as_py()
                parts = [_read_node(tokenizer, ids, node) for node in nodes]
                rows = []
                for leaf in leaves.as_py():
                    path, at = [], leaf["node"]
                    while at >= 0:
                        path.append(parts[at])
                        at = nodes[at]["parent"]
                    path.reverse()
                    rows.append((leaf["conv_id"], [turn for turn, _, _ in path],
                                 "".join(loss for _, loss, _ in path),
                                 sum(size for _, _, size in path)))
                conv_ids, said, losses, sizes = zip(*rows)
                yield pa.record_batch({
                    "conv_id": pa.array(conv_ids, pa.int64()), "turns": pa.array(said, turn_type),
                    "loss_text": pa.array(losses, pa.string()),
                    "formatted_chars": pa.array(sizes, pa.int64())})

    return (trees.select("token_ids", "nodes", "conversations").mapInArrow(run, schema))


def _read_node(tokenizer: WordTokenizer, ids: list[int], node: dict) -> tuple[dict, str, int]:
    """A node's turn, its text under the loss mask and its formatted length."""
    # The loss mask begins where the text does, so a role may hold line feeds itself.
    head = tokenizer.decode(ids[node["start"]:node["loss_start"]])
    body = tokenizer.decode(ids[node["loss_start"]:node["end"]])
    loss = tokenizer.decode(ids[node["loss_start"]:node["loss_end"]])
    turn = {"role": unescape(head.removeprefix(START).removesuffix("\n")),
            "text": unescape(body.removesuffix(f"{END}\n"))}
    return turn, unescape(loss), len(head) + len(body)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of conversations that were read back."""
    turns = F.concat_ws("", F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))))
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def format_conversations(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Format all conversations as trees, read them back and return their digests."""
    path = tokenizer_path or default_tokenizer()
    return conversation_digests(read_conversations(format_trees(turns, path), path))


def read_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``conversations`` table: a row per turn."""
    return read_table(spark, tables_dir, "conversations")
