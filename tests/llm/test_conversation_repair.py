import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from fitserve.llm import conversation_repair
from fitserve.llm.conversation_repair import audit, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def outcomes(turns, edits):
    """Cost and repaired turns for a word of edits, over all roles it may give."""
    cost, parts, rest = 0, [], list(turns)
    for edit in edits:
        if edit == "I":
            cost += 5
            parts.append([("user", ""), ("assistant", "")])
            continue
        role, text, fault = rest.pop(0)
        if edit == "D":
            cost += 2
            continue
        if fault in ("blank", "duplicate"):
            return
        cost += (edit == "R") + 5 * (fault == "truncated")
        parts.append([(role, text)] if edit == "K" else [("user", text), ("assistant", text)])
    for repaired in product(*parts):
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in repaired)):
            yield cost, edits, "\n".join(f"{role}:{text}" for role, text in repaired)


def brute_force(rows):
    """Faults by their definitions, the repair by trying every word of edits."""
    faults, seen = [], set()
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen
                      else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))
    turns = [(role, text, fault) for (_, role, text), fault in zip(rows, faults)]
    cost, edits, repaired = min(
        found for inserts in range(2) for word in product("DIKR", repeat=len(rows) + inserts)
        if word.count("I") == inserts for found in outcomes(turns, "".join(word)))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost,
            edits, hashlib.sha256(repaired.encode()).hexdigest())


def invented_conversations():
    """Made-up turns with every kind of damage, up to four to a conversation."""
    rng = random.Random(8)
    texts = ["Yes.", "Why?", "Go on!", "cut off", "", " \t\n", "ends. \n", "\xa0", "é中."]
    conversations = {}
    for conv_id in range(150):
        rows = [(rng.choice([None, 0, 1, 2, 3, 5, 9]),
                 rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "User", ""]),
                 rng.choice(texts)) for _ in range(rng.randint(1, 4))]
        conversations[conv_id] = sorted(rows, key=lambda r: (r[0] is not None, r))
    return conversations


def test_report_equals_brute_force(spark):
    conversations = invented_conversations()
    rows = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("cost", F.lit("clash")).repartition(4)
    report = repair_report(table)
    assert {row.conv_id: tuple(row)[1:] for row in report.collect()} == {
        conv_id: brute_force(rows) for conv_id, rows in conversations.items()}

    # The turns themselves give the digest of the report.
    texts = {}
    for row in sorted(repaired_turns(table).collect()):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for row in report.collect():
        said = "\n".join(texts.get(row.conv_id, []))
        assert hashlib.sha256(said.encode()).hexdigest() == row.repaired_sha256


@pytest.mark.parametrize("part", [1, 3, 64])
def test_long_conversations_are_repaired_part_by_part(monkeypatch, part):
    rng = random.Random(part)
    for _ in range(60):
        codes = "".join(rng.choice("suaouauaUAx") for _ in range(rng.randint(0, 40)))
        whole = audit(codes)
        with monkeypatch.context() as patched:
            patched.setattr(conversation_repair, "_PART", part)
            assert audit(codes) == whole


def test_a_very_long_conversation(spark):
    turns = spark.range(30_000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    [row] = repair_report(turns.where("turn != 20001")).collect()
    # One assistant turn is missing: leaving out a user turn beside it costs least.
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 2, 29_999)
    assert row.audit == "K" * 20_000 + "D" + "K" * 9_998


def test_nulls_missing_turns_and_empty_tables(spark):
    table = spark.createDataFrame([(None, 0, "user", "Hi."), (1, None, None, None)], SCHEMA)
    ids = spark.createDataFrame([(None,), (1,), (2,), (2,)], "conv_id long")
    nothing = hashlib.sha256().hexdigest()
    assert {tuple(row) for row in repair_report(table, ids).collect()} == {
        (None, 0, 0, 0, 0, 0, 2, "D", nothing), (1, 0, 1, 0, 0, 0, 2, "D", nothing),
        (2, 0, 0, 0, 0, 0, 0, "", nothing)}
    empty = table.limit(0)
    assert repair_report(empty, empty).count() == 0 and repaired_turns(empty).count() == 0
