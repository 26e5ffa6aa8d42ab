"""Repairs of conversations against an exhaustive search, on short turns made up for the test."""

import hashlib
import random
from functools import cache

import numpy as np
import pytest

from tessera.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, place int"


def search(rows):
    """Cheapest (cost, audit) and what it leaves, trying every edit at every turn."""
    @cache
    def best(i, at, inserted):
        found = [(10**9, "", ())]
        want = "a" if at == "u" else "u"
        name = {"a": "assistant", "u": "user"}[want]
        if inserted < 2:
            cost, audit, left = best(i, want, inserted + 1)
            found.append((cost + 2, "I" + audit, (f"{name}:", *left)))
        if i == len(rows):
            return min(found + ([(0, "", ())] if at in ("", "a") else []))
        role, text, fault = rows[i]
        cost, audit, left = best(i + 1, at, 0)
        found.append((cost + 3, "D" + audit, left))
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            cost, audit, left = best(i + 1, want, 0)
            found.append((cost + 2 + extra, "R" + audit, (f"{name}:{text}", *left)))
            if role[:1] == want or (role[:1] == "s" and at == ""):
                cost, audit, left = best(i + 1, role[:1], 0)
                found.append((cost + extra, "K" + audit, (f"{role}:{text}", *left)))
        return min(found)
    return best(0, "", 0)


def expected(turns):
    turns = sorted(((t is not None, t or 0), r or " " if r is None else r, " " if x is None else x) for t, r, x in turns)
    rows, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, audit, left = search(rows)
    known = [t for (there, t), _, _ in turns if there]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    faults = [fault for _, _, fault in rows]
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())


@pytest.mark.parametrize("batch", [10_000, 3])
def test_repairs_match_an_exhaustive_search(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rng, talks = random.Random(8), {}
    for conv in [None, *range(150)]:
        talks[conv] = [(rng.choice([None, *range(9)]) if conv and conv % 5 == 0 else 2 * turn,
                        rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
                        rng.choice(["Yes.", "No!\n", "Why?", "and so", "é", "", " \t", None, f"Turn {turn}.", f"Said {turn}"]))
                       for turn in range(rng.choice([1, 2, 3, 5, 8, 20]))]
    rows = [(conv, *turn, 1) for conv, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    try:
        found = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_conversations(
            spark.createDataFrame(rows, TURNS)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == talks.keys()
    for conv, turns in talks.items():
        assert found[conv] == expected(turns), (conv, turns)


def test_plans_do_not_depend_on_how_many_turns_are_worked_on_at_once(monkeypatch):
    rng, plans = np.random.default_rng(1), []
    codes = [rng.integers(0, 16, n).astype(np.uint8) for n in (1, 40, 3, 7, 200, 2)]
    for piece in (1 << 17, 5, 1):
        monkeypatch.setattr(conversations, "PIECE", piece)
        made = [conversations.Conversation({}, [part[:1], part[1:]]) for part in codes]
        conversations.plan(made)
        plans.append([(one.audit, one.cost) for one in made])
    assert plans[0] == plans[1] == plans[2]


def test_repair_of_no_and_of_very_long_conversations(spark):
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", 0) for i in range(30_001)]
    turns = spark.createDataFrame(long, TURNS)
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
    row = conversations.repair_conversations(turns).collect()[0]
    assert row["cost"] == 2 and row["audit"] == "K" * 30_001 + "I" and row["gaps"] == row["illegal"] == 0
