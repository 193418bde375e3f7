"""Conversation repair against all possible edits of short conversations."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from hydromart.llm import queries, repair

TURN = "conv_id long, turn long, role string, text string, cost string"
WHOLE = re.compile("(s?(ua)+)?")


def all_repairs(initials, faults):
    """Cost and audit of every edit that leaves a whole conversation, with up to two new turns at a place."""
    added = [("I" * n, "".join(r), 3 * n) for n in range(3) for r in product("ua", repeat=n)]
    steps = [added]
    for initial, fault in zip(initials, faults):
        more = 3 if fault == "truncated" else 0
        treated = [("D", "", 4)]
        if fault in ("", "truncated"):
            treated += [("K", initial or "-", more), ("R", "u", 3 + more), ("R", "a", 3 + more)]
        steps += [treated, added]
    for choice in product(*steps):
        if WHOLE.fullmatch("".join(c[1] for c in choice)):
            yield sum(c[2] for c in choice), "".join(c[0] for c in choice).encode()


@pytest.mark.parametrize("initials", ["", *"sua ", *map("".join, product("sua ", repeat=2))])
def test_cheapest_of_all_edits(initials):
    for faults in product(["", "blank", "truncated"], repeat=len(initials)):
        assert repair.cheapest_edits(list(initials), list(faults)) == min(all_repairs(initials, faults))


def test_cheapest_of_all_edits_of_three_turns():
    pick = random.Random(3)
    for _ in range(6):
        initials, faults = pick.choices("suua", k=3), pick.choices(["", "", "duplicate", "truncated"], k=3)
        assert repair.cheapest_edits(initials, faults) == min(all_repairs(initials, faults))


def test_long_conversations_end():
    pick = random.Random(5)
    n = 50_000
    cost, audit = repair.cheapest_edits(pick.choices("suua", k=n), pick.choices(["", "", "blank", "truncated"], k=n))
    assert 0 < cost < 4 * n and len(audit) - audit.count(b"I") == n


def test_faults_and_repaired_turns(spark):
    # made-up chat turns with one fault of each kind
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "Yes."),
             (1, 5, "assistant", "\t "), (1, None, None, None), (2, 3, "user", "Why"), (None, 1, "user", "Lost?"),
             (None, 2, "assistant", "Found! ")]
    rows = spark.createDataFrame([(*t, "x") for t in turns], TURN)
    got = {r.conv_id: r for r in repair.repair_conversations(rows).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 2, 1, 0, 3)
    assert (one.cost, one.audit) == (15, "DKKDRD")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Yes.")]
    assert (got[2].cost, got[2].audit, got[2].turns) == (4, "D", [])
    assert (got[None].cost, got[None].audit, len(got[None].turns)) == (0, "KK", 2)
    assert repair.repair_conversations(rows.where("false")).count() == 0

    digests = {r.conv_id: r for r in queries.repair_digests(rows.where("conv_id = 2"), rows).collect()}
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert set(digests) == {1, 2, None} and digests[2].truncated == 1
    assert tuple(digests[None])[1:] == (0, 0, 0, 0, 0, 0, "", empty) and digests[2].repaired_sha256 == empty
