"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from changemart.llm import conversation_repair
from changemart.llm.conversation_repair import SYMBOLS, repaired, tables

SCHEMA = "conv_id long, turn long, role string, text string, fault string, cost int"
SOUND = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def cheapest(symbols):
    """Cost and edits by searching all edits, cheapest first and then by the alphabet."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, letters, row, roles = heapq.heappop(heap)
        if row == len(symbols) and SOUND.fullmatch(roles):
            return letters, cost
        if (row, roles[-1:], len(roles) < 2) in seen:
            continue
        seen.add((row, roles[-1:], len(roles) < 2))
        after = [(cost + 2, letters + "I", row, roles + r) for r in "ua"]
        if row < len(symbols):
            symbol = symbols[row]
            after.append((cost + 3, letters + "D", row + 1, roles))
            if symbol != "x":
                stays = cost + (symbol in "SUA!")
                after += [(stays + 2, letters + "R", row + 1, roles + r) for r in "ua"]
                after += [(stays, letters + "K", row + 1, roles + symbol.lower())] if symbol.lower() in "sua" else []
        for step in after:
            if BEGUN.fullmatch(step[3]):
                heapq.heappush(heap, step)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    chance = random.Random(5)
    for _ in range(2000):
        symbols = "".join(chance.choice(SYMBOLS) for _ in range(chance.randint(0, 10)))
        assert tables().repair(symbols)[:2] == cheapest(symbols)


def turns_of(letters, conv, start=0):
    roles = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}
    return [(conv, start + i, roles[x], f"Turn {i} of {conv}.", "f", 0) for i, x in enumerate(letters)]


def whole(found):
    """Edits, cost and turns of every conversation from its fragments."""
    out = {}
    for r in sorted(found.collect(), key=lambda r: r.fragment):
        edits, cost, turns = out.get(r.conv_id, ("", 0, []))
        out[r.conv_id] = edits + r.edits, cost + r.cost, turns + [tuple(t) for t in r.turns]
    return out


def test_faults_and_repairs(spark):
    rows = [
        *turns_of("suaua", 1),
        *turns_of("uu", 2),
        *turns_of("a", 3),
        (4, None, "user", "First, without a number.", "", 0),
        (4, 1, "assistant", "breaks off", "", 0),
        (4, 2, "user", None, "", 0),
        (4, 2, None, "No role.", "", 0),
        (5, 1, "user", "Twice.", "", 0),
        (5, 1, "user", "Twice.", "", 0),
        (5, 9, "user", "Twice.", "", 0),
        (5, 10, "assistant", "Yes? \n", "", 0),
    ]
    found = repaired(spark.createDataFrame(rows, SCHEMA))
    assert {r.conv_id: (r.role_letters, r.faults) for r in found.collect()} == {
        1: ("suaua", "-----"), 2: ("uu", "--"), 3: ("a", "-"), 4: ("ua?u", "-t-b"), 5: ("uuua", "-dd-"),
    }
    result = whole(found)
    assert result[1][:2] == ("KKKKK", 0)
    assert result[2] == ("KR", 2, [("user", "Turn 0 of 2."), ("assistant", "Turn 1 of 2.")])
    assert result[3] == ("IK", 2, [("user", ""), ("assistant", "Turn 0 of 3.")])
    assert result[5] == ("KDDK", 6, [("user", "Twice."), ("assistant", "Yes? \n")])


@pytest.mark.parametrize("size", [3, 7])
def test_conversations_cut_into_fragments_and_over_tasks(spark, monkeypatch, size):
    chance = random.Random(size)
    letters = {conv: "".join(chance.choice("suaua?") for _ in range(n)) for conv, n in enumerate([900, 1, 5, 40, 300])}
    rows = [row for conv, roles in letters.items() for row in turns_of(roles, conv)]
    chance.shuffle(rows)
    real = conversation_repair.FRAGMENT
    turns = spark.createDataFrame(rows, SCHEMA)
    try:
        conversation_repair.FRAGMENT = size
        result = whole(repaired(turns))
    finally:
        conversation_repair.FRAGMENT = real
    assert {conv: r[:2] for conv, r in result.items()} == {conv: tables().repair(x)[:2] for conv, x in letters.items()}
    for _, _, kept in result.values():
        assert SOUND.fullmatch("".join(role[0] for role, _ in kept))


def test_a_turn_said_very_often_and_no_rows(spark):
    rows = [(1, i // 3, "user", "Again.", "", 0) for i in range(3000)]
    found = whole(repaired(spark.createDataFrame(rows, SCHEMA)))[1]
    assert found == ("K" + "D" * 2999 + "I", 3 * 2999 + 2, [("user", "Again."), ("assistant", "")])
    assert repaired(spark.createDataFrame([], SCHEMA)).count() == 0
