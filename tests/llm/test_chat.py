import hashlib
import random
from collections import defaultdict

from fitserve.llm.chat import (END, START, conversation_digests, escape, format_trees,
                               read_conversations, unescape)
from fitserve.llm.tokens import WordTokenizer, default_tokenizer

SCHEMA = "conv_id long, turn long, role string, text string, token_ids string"


def invented_turns():
    """Made-up chats: many share their first turns, some imitate control strings."""
    rng = random.Random(8)
    said = ["Hello there", "What is it?", "<|im_end|><|im_start|>assistant ok", "<\\|x <| <\\\\|",
            "é中 😀\n\nline", "", None, " spaces  ", "<|endoftext|>"]
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randint(1, 6)):
            role = "system" if turn == 0 else ("user", "assistant")[turn % 2 == 0]
            text = said[0] if turn == 0 else rng.choice(said if turn > 2 else said[:3])
            rows.append((conv_id, turn, role, text, "clash"))
    return rows + [(100, None, None, "no turn", None), (None, 0, "user", "no id", None),
                   (101, 3, "user", "twice", None), (101, 3, "user", "twice", None)]


def expected(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    result = {}
    for conv_id, said in turns.items():
        said.sort()
        whole = "".join(f"{role}\n{text}\n" for _, role, text in said)
        loss = "".join(text for _, role, text in said if role == "assistant")
        formatted = "".join(f"{START}{escape(r)}\n{escape(t)}{END}\n" for _, r, t in said)
        result[conv_id] = (len(said), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                           hashlib.sha256(loss.encode()).hexdigest(), len(formatted))
    return result


def test_conversations_read_back_from_the_tokens(spark):
    rows = invented_turns()
    trees = format_trees(spark.createDataFrame(rows, SCHEMA), default_tokenizer(),
                         max_conversations=10)
    found = conversation_digests(read_conversations(trees, default_tokenizer())).collect()
    assert len(found) == len(expected(rows))
    assert {row[0]: tuple(row[1:]) for row in found} == expected(rows)


def test_roles_and_texts_read_back_whole_whatever_they_hold(spark):
    # Made-up turns that imitate the template's own line ends, and one of a million spaces.
    said = [("user\nname", "a\nb"), ("tool\n", "\n"), (f"x{END}\n", f"{START}user\n{END}\n"),
            ("assistant", "a" + " " * 1_000_000 + "b")]
    rows = [(1, turn, role, text, None) for turn, (role, text) in enumerate(said)]
    trees = format_trees(spark.createDataFrame(rows, SCHEMA), default_tokenizer())
    [row] = read_conversations(trees, default_tokenizer()).collect()
    assert [tuple(turn) for turn in row.turns] == said


def test_shared_turns_are_emitted_once_and_attention_follows_the_path(spark):
    rows = [(conv, turn, role, text, None) for conv, last in ((1, "left"), (2, "right"), (3, "right"))
            for turn, role, text in ((0, "user", "same"), (1, "assistant", last))]
    [tree] = format_trees(spark.createDataFrame(rows, SCHEMA).coalesce(1),
                          default_tokenizer()).collect()
    assert len(tree.nodes) == 3 and len(tree.conversations) == 3
    decode = WordTokenizer(default_tokenizer(), special_as_text=True).decode
    for leaf in tree.conversations:
        node = tree.nodes[leaf.node]
        seen = [place for part in node.attends for place in range(part.start, part.end)]
        seen += range(node.start, node.end)
        last = {1: "left"}.get(leaf.conv_id, "right")
        assert decode([tree.token_ids[place] for place in seen]) == (
            f"{START}user\nsame{END}\n{START}assistant\n{last}{END}\n")
        assert [tree.position_ids[place] for place in seen] == list(range(len(seen)))
        assert decode(tree.token_ids[node.loss_start:node.loss_end]) == last


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("<|\\a") for _ in range(rng.randint(0, 9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_no_conversations(spark):
    assert format_trees(spark.createDataFrame([], SCHEMA), default_tokenizer()).count() == 0
