"""Repair of conversations, against a search over all edits. The turns are made
up for the test."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np

from roamsettle.llm import turn_repair
from roamsettle.llm.turn_repair import Turns, cheapest_edits, repair_conversations

SOUND, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def search(roles, faults):
    """Cost and audit of the best repair, trying edits in order of cost and audit."""
    heap, visits = [(0, "", 0, "")], {}
    while True:
        cost, audit, i, made = heapq.heappop(heap)
        if i == len(roles) and SOUND.fullmatch(made):
            return cost, audit
        state = i, made[-1:]
        visits[state] = visits.get(state, 0) + 1
        if visits[state] > 60:
            continue
        options = [(5, "I", i, r) for r in "ua"]
        if i < len(roles):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, made))
            if faults[i] not in (1, 2):
                left = 5 if faults[i] == 3 else 0
                options += [(left, "K", i + 1, roles[i])] + [(left + 1, "R", i + 1, r) for r in "ua" if r != roles[i]]
        for price, initial, then, role in options:
            if BEGUN.fullmatch(made + role):
                heapq.heappush(heap, (cost + price, audit + initial, then, made + role))


def test_edits_equal_search():
    chance = random.Random(8)
    cases = [([chance.choice("suauaux") for _ in range(n)], [chance.choice([0, 0, 0, 0, 1, 2, 3]) for _ in range(n)])
             for n in [0, 1, 2, 3, 4, 5, 6, 7] * 60]
    starts = np.cumsum([0] + [len(roles) for roles, _ in cases])
    turns = Turns(starts, np.array([r for roles, _ in cases for r in roles]), np.array([f for _, fs in cases for f in fs]))
    cost, owner, codes, _ = cheapest_edits(turns)
    for one, (roles, faults) in enumerate(cases):
        assert (cost[one], "".join(turn_repair.AUDIT[c] for c in codes[owner == one])) == search(roles, faults)


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),                                         # sound
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Yes?"),                     # repeated, gap
        (3, None, None, None), (3, 1, "assistant", "cut sho"),                                        # nulls, cut short
        (4, 0, "system", "Be kind."), (4, 1, "assistant", "Who?"), (4, 2, "assistant", "Me. \n"),     # wrong role
        *[(5, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(300)],
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(table.union(table.where("conv_id = 2"))).collect()}
    assert (got[1].cost, got[1].audit, [tuple(t) for t in got[1].repaired]) == (
        0, "KK", [("user", "Hi."), ("assistant", "Hello!")])
    assert (got[2].gaps, got[2].duplicate, got[2].cost, got[2].audit) == (2, 4, 8, "KDDDKD")
    assert (got[3].gaps, got[3].blank, got[3].truncated, got[3].cost, got[3].audit, got[3].repaired) == (0, 1, 1, 4, "DD", [])
    assert (got[4].illegal, got[4].audit, got[4].repaired[1].role) == (2, "KRK", "user")
    assert got[5].audit == "K" * 300
    assert repair_conversations(table.limit(0)).collect() == []
