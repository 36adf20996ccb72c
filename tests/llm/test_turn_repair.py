"""Repairs against a search over all edit scripts in order of cost."""

import heapq
import random

import pytest

from bizlens.llm import turn_repair

TURNS = "conv_id long, turn int, role string, text string"


def plain_repair(initials, faults):
    """Scripts taken from a heap by cost, then alphabet; the first complete one is the answer."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, script, turn, roles = heapq.heappop(heap)
        sound = roles[1:] if roles.startswith("s") else roles
        if turn == len(initials) and len(sound) % 2 == 0 and roles != "s":
            return script
        place = (turn, roles[-1:])
        if (place, script) in done or len(script) > 2 * len(initials) + 2:
            continue
        done.add((place, script))
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        for role in allowed.replace("s", ""):
            heapq.heappush(heap, (cost + 2, script + "I", turn, roles + role))
        if turn < len(initials):
            heapq.heappush(heap, (cost + 3, script + "D", turn + 1, roles))
            if faults[turn] not in ("blank", "duplicate"):
                extra = faults[turn] == "truncated"
                if initials[turn] in list(allowed):
                    heapq.heappush(heap, (cost + extra, script + "K", turn + 1, roles + initials[turn]))
                for role in allowed.replace("s", ""):
                    heapq.heappush(heap, (cost + 2 + extra, script + "R", turn + 1, roles + role))


@pytest.mark.parametrize("block", [1, 2, 16])
def test_repairs_equal_a_search_over_all_scripts(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    monkeypatch.setattr(turn_repair, "WIDTH", 3 * (1 + 3 * block + 2))
    rng = random.Random(block)
    for _ in range(400):
        n = rng.randint(0, 7)
        initials = rng.choices(["s", "u", "a", "", "x"], [2, 6, 6, 1, 1], k=n)
        faults = rng.choices([None, "blank", "duplicate", "truncated"], [6, 1, 1, 2], k=n)
        audit = turn_repair.cheapest_edits(initials, faults)
        assert audit == plain_repair(initials, faults)


def test_long_conversation():
    # 40,000 turns with one assistant turn missing near the start: an insert, or a delete and a role further on, would do.
    initials = list("suau" + "ua" * 20_000)
    assert turn_repair.cheapest_edits(initials, [None] * len(initials)) == "KKKKI" + "K" * 40_000


def test_repaired_turns(spark):
    # Chats made up for the test, with missing, repeated and cut turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi"), (1, 5, "user", "So."),
            (2, None, None, "What?"), (2, 3, "assistant", " \n"), (3, 0, "system", None), (4, 1, "user", "a.\x0b "), (4, 2, "assistant", "b!"),
            (None, 1, "user", "nowhere.")]
    table = spark.createDataFrame([(*r, "k", 1) for r in rows], TURNS + ", key string, step int").repartition(3)
    found = {}
    for r in sorted(turn_repair.repair_turns(table).collect(), key=lambda r: (r.conv_id, r.step)):
        found.setdefault(r.conv_id, []).append(r)
    assert {c: "".join(r.edit for r in f) for c, f in found.items()} == {1: "KKDKKI", 2: "DD", 3: "D", 4: "KK"}
    assert [(r.turn, r.role, r.text, r.fault, r.cost, r.illegal) for r in found[1]] == [
        (0, "system", "Be kind.", None, 0, False), (1, "user", "Hello?", None, 0, False), (1, "user", None, "duplicate", 3, True),
        (2, "assistant", "Hi", "truncated", 1, False), (5, "user", "So.", None, 0, False),
        (None, "assistant", "", None, 2, False)]
    assert [r.fault for r in found[2]] == [None, "blank"] and found[4][0].text == "a.\x0b "
    assert turn_repair.repair_turns(table.where("false")).count() == 0
