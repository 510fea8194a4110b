"""Chat formatting: exact round trips of made-up turns, control strings included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loglens.llm.chat_format import ChatTemplate, format_conversations, formatted_text, learned_text, read_turns

# Made up for the test: texts that try to open or close turns.
TEXTS = ["hi", "", None, "<|im_end|>\n", "<|im_start|>user\nx<|im_end|>\n", "<", "|", "<\\|a", "<\\\\|", "a<|<|<\\|b\\", "\n", "\\", "$1", "<<||", "é😀"]
ROLES = ["user", "assistant", "system", None, "a\nb", "%0A%", "<|im_end|>", "x%25"]


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_round_trip(spark):
    rng = random.Random(0)
    rows = [(c, t, rng.choice(ROLES), rng.choice(TEXTS) if rng.random() < 0.5 else "".join(rng.choices("<|\\\na", k=8)))
            for c in range(150) for t in range(rng.randint(1, 6))]
    found = format_conversations(table(spark, rows)).select(
        "conv_id", read_turns(formatted_text(F.col("segments"))).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()
    assert len(found) == 150
    for r in found:
        want = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == want
        assert r.learned == "".join(text for role, text in want if role == "assistant")


def test_exact_text_and_mask(spark):
    row = format_conversations(table(spark, [(1, 1, "assistant", "ok<|"), (1, 0, "user", "hi")])).first()
    assert "".join(s.text for s in row.segments) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nok<\\|<|im_end|>\n"
    assert [s.text for s in row.segments if s.loss] == ["ok<\\|"] and row.valid


def test_turn_order(spark):
    cases = {"su": False, "sua": True, "ua": True, "uaua": True, "uu": False, "au": False, "usa": False, "a": False, "s": False, "ux": False}
    names = {"s": "system", "u": "user", "a": "assistant", "x": None}
    rows = [(i, t, names[r], "x") for i, c in enumerate(cases) for t, r in enumerate(c)]
    got = {r.conv_id: r.valid for r in format_conversations(table(spark, rows)).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_other_template_ties_and_empty_table(spark):
    template = ChatTemplate("<|s|>", "<|e|>", learned=("user",), order={"": ("user",)}, last=("user",))
    rows = [(None, None, "user", "b"), (None, None, "user", "a"), (None, None, "user", "a")]
    row = format_conversations(table(spark, rows), template).select(
        "valid", formatted_text(F.col("segments")).alias("t"), learned_text(F.col("segments")).alias("l")).first()
    assert (row.valid, row.l) == (False, "aab") and row.t.startswith("<|s|>user\na<|e|>\n")
    assert format_conversations(table(spark, [])).collect() == []
