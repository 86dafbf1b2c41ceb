"""Repairs against a forward search that keeps whole audits. All turns here are made up for the test."""

import random
from collections import defaultdict

import pytest
from plain_conversations import plain_repair

from storeledger.llm import conversations


def check(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repairs = conversations.conversation_repairs(df)
    reports = {r[0]: tuple(r)[1:] for r in repairs.collect()}
    turns = defaultdict(list)
    for r in conversations.repaired_turns(df, repairs).collect():
        assert r["place"] == len(turns[r["conv_id"]])
        turns[r["conv_id"]].append((r["role"], r["text"]))
    by_id = defaultdict(list)
    for conv_id, *row in rows:
        by_id[conv_id].append(row)
    assert set(reports) == set(by_id)
    for conv_id, own in by_id.items():
        report, kept = plain_repair(own)
        assert reports[conv_id] == report, own
        assert turns[conv_id] == kept, own


def random_rows(seed, conversations_of, turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    texts = [f"Line {i}." for i in range(60)] + ["cut off", "Why?\n", " \t", "", None, "Done!"]
    return [(c, rng.choice([t, t, t, t + 2, None]), rng.choice(roles), rng.choice(texts))
            for c in range(conversations_of) for t in range(rng.randint(1, turns))]


@pytest.mark.parametrize("piece_turns", [2, 1 << 16])
def test_random_conversations(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece_turns)
    check(spark, random_rows(piece_turns, 150, 9))


def test_one_long_conversation_in_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_TURNS", 64)
    rng = random.Random(3)
    check(spark, [(7, t, rng.choice(["user", "assistant", "tool"]), f"Turn {t}" + rng.choice([".", ".", ""]))
                  for t in range(600)] + [(None, 1, "user", "Hello.")])


def test_guessed_costs_only_shift_after_some_turns():
    """Whatever a piece assumes about its end, it finds the same costs at its start up to one amount."""
    for after in [(0, 0, 0, 0), (9, 0, 4, 1), conversations.AT_END]:
        costs, _ = conversations.backward("uauauaua", "........", after)
        assert costs[-1] == conversations.backward("uauauaua", "........", conversations.AT_END)[0][-1]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = conversations.conversation_repairs(empty)
    assert repairs.collect() == [] and conversations.repaired_turns(empty, repairs).collect() == []
