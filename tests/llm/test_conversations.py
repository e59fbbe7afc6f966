"""Repairs against a plain search through all sequences of edits; all turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from stratus.llm import conversations
from stratus.llm.conversations import cheapest_repair, repair_conversations

COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def repairs(turns, inserts=2):
    """Every way to repair ``turns``, as (cost, audit, roles), with at most ``inserts`` inserted turns."""
    for extra in range(inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), extra):
            choices = []
            for at in range(len(turns) + 1):
                choices += [[("I", 5, "u"), ("I", 5, "a")]] * places.count(at)
                if at < len(turns):
                    role, fault = turns[at]
                    more = 5 * (fault == "t")
                    kept = [("K", more, role), ("R", 1 + more, "u"), ("R", 1 + more, "a")]
                    choices.append([("D", 2, "")] + kept * (fault not in "bd"))
            for edits in itertools.product(*choices):
                roles = "".join(role for _, _, role in edits)
                if re.fullmatch("(s?(ua)+)?", roles):
                    yield sum(cost for _, cost, _ in edits), "".join(letter for letter, _, _ in edits), roles


def test_no_repair_is_cheaper():
    own = random.Random(1)
    for _ in range(150):
        turns = [own.choice("uuaas x") + own.choice("---btd") for _ in range(own.randrange(6))]
        assert cheapest_repair(turns) == min(repairs(turns))[:2], turns


def test_long_conversations_take_few_steps():
    own = random.Random(2)
    turns = [own.choice("uas") + own.choice("---btd") for _ in range(100_000)]
    cost, audit = cheapest_repair(turns)
    assert len(audit) - audit.count("I") == len(turns) and cost >= 2 * sum(turn[1] in "bd" for turn in turns)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 3, "assistant", " \n"), (1, 4, "assistant", "Hi!"),
        (2, 5, "user", "And then"), (3, None, None, None), (4, 0, "assistant", "One. "), (4, 1, "user", "Two?"), (None, 1, "user", "Lost."),
        (None, 2, "assistant", "Found."), (5, 0, "user", "Why?"), (5, 1, "user", "Because."), (5, 7, "user", "Ah."), (5, 8, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, at string").repartition(3)
    plans, repaired = repair_conversations(turns)
    assert {row[0]: tuple(row)[1:] for row in plans.collect()} == {
        1: (1, 1, 1, 0, 2, 4, "KKDDK"), 2: (0, 0, 0, 1, 0, 2, "D"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 2, "RR"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 5: (5, 0, 0, 0, 2, 1, "KRKK")}
    found = sorted((tuple(row) for row in repaired.collect()), key=lambda row: (row[0] or 0, row[1]))
    assert found == [
        (None, 0, "user", "Lost."), (None, 1, "assistant", "Found."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (4, 0, "user", "One. "), (4, 1, "assistant", "Two?"), (5, 0, "user", "Why?"), (5, 1, "assistant", "Because."), (5, 2, "user", "Ah."), (5, 3, "assistant", "So.")]
    assert conversations.digests(repaired).count() == 4


def test_many_long_conversations_over_small_batches(spark):
    """Plans and texts stay together when a conversation goes on over many batches."""
    own = random.Random(4)
    rows = [(conv, turn, own.choice(["user", "assistant", "system"]), own.choice(["Yes.", "No", "", f"Text {turn}."])) for conv in range(12) for turn in range(conv * 9)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        plans, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
        audits = {row["conv_id"]: row["audit"] for row in plans.collect()}
        found = repaired.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv in range(1, 12):
        own_rows = sorted((row["position"], row["role"], row["text"]) for row in found if row["conv_id"] == conv)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in own_rows))
        texts = iter(sorted((turn, role, text) for c, turn, role, text in rows if c == conv))
        expected = ["" if letter == "I" else next(texts)[2] if letter != "D" else next(texts) and None for letter in audits[conv]]
        assert [text for *_, text in own_rows] == [text for text in expected if text is not None]


def test_empty_table(spark):
    plans, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plans.count() == repaired.count() == 0
