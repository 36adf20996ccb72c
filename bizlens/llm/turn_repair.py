"""Repair of the turn structure of conversations with the fewest and mildest edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Every way to edit a conversation into that form is a path through
a graph with four places after each turn; the weight of a path is one integer.
Its high digits are the cost, and its low digits spell the edits, so that the least
integer is the cheapest path and, of equally cheap ones, the first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import stored

EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
SPACES = " \t\n\v\f\r"
#: Where a user or assistant turn leads from each place: nothing kept yet, after system, after user, after assistant.
NEXT = (2, 2, 3, 2)
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND = (0, 3)
BLOCK = 16
#: Bits of the digits of one block: its first digit ranks what came before, and each turn has up to two inserts before it.
WIDTH = 3 * (1 + 3 * BLOCK + 2)


def _insert(paths: list[tuple[int, int] | None]) -> list[tuple[int, int] | None]:
    """Paths after up to two inserted turns."""
    for _ in range(2):
        longer = list(paths)
        for place, path in enumerate(paths):
            if path:
                new = (path[0] + (COSTS["I"] << WIDTH) + (INSERT << path[1]), path[1] - 3)
                to = NEXT[place]
                longer[to] = min(longer[to] or new, new)
        paths = longer
    return paths


def _letters(weight: int) -> str:
    digits = (weight >> shift & 7 for shift in range(WIDTH - 6, -1, -3))
    return "".join(EDITS[d - 1] for d in digits if d)


def cheapest_edits(initials: list[str], faults: list[str | None]) -> str:
    """The edits of a conversation, given the initials of its roles and each turn's fault.

    Inserts stand before the turn that follows them.  Two different paths to the same turn then differ before either
    ends, so the order of their digits holds whatever follows.  That also lets the digits of a long conversation be
    set aside after every ``BLOCK`` turns: one digit, their rank, stands for them from there on.
    """
    top = WIDTH - 3
    paths: list[tuple[int, int] | None] = [(1 << top, top - 3), None, None, None]
    spelled: list[tuple] = [(None, "")]

    def set_aside() -> dict[int, int]:
        """Spell out the digits of all paths, and rank them; returns the place of each in ``spelled``."""
        nonlocal paths, spelled
        order = sorted((path[0] & (1 << WIDTH) - 1, place) for place, path in enumerate(paths) if path)
        spelled = [(spelled[(digits >> top) - 1], _letters(digits)) for digits, _ in order]
        ranks = {place: rank for rank, (_, place) in enumerate(order)}
        paths = [path and ((path[0] >> WIDTH << WIDTH) + (ranks[place] + 1 << top), top - 3) for place, path in enumerate(paths)]
        return ranks

    for number, (initial, fault) in enumerate(zip(initials, faults), 1):
        after: list[tuple[int, int] | None] = [None] * 4
        lost, extra = fault in ("blank", "duplicate"), int(fault == "truncated")
        for place, path in enumerate(_insert(paths)):
            if not path:
                continue
            weight, shift = path
            steps = [(place, COSTS["D"], DELETE)]
            if not lost:
                steps.append((NEXT[place], COSTS["R"] + extra, REROLE))
                if initial in KEPT[place]:
                    steps.append((KEPT[place][initial], COSTS["K"] + extra, KEEP))
            for to, cost, edit in steps:
                new = (weight + (cost << WIDTH) + (edit << shift), shift - 3)
                after[to] = min(after[to] or new, new)
        paths = after
        if number % BLOCK == 0:
            set_aside()
    paths = _insert(paths)
    last = min((p[0], place) for place, p in enumerate(paths) if p and place in SOUND)[1]
    last = set_aside()[last]
    node, letters = spelled[last], []
    while node:
        letters.append(node[1])
        node = node[0]
    return "".join(reversed(letters))


def edited_turns(initials: list[str], audit: str) -> Iterator[tuple[int | None, str, str | None]]:
    """For every edit: the number of the turn it is about (none for an insert), its letter, and a role that it sets."""
    place, turn = 0, 0
    for edit in audit:
        if edit in "IR":
            place = NEXT[place]
        elif edit == "K":
            place = KEPT[place][initials[turn]]
        yield None if edit == "I" else turn, edit, ("user" if place == 2 else "assistant") if edit in "IR" else None
        turn += edit != "I"


SCHEMA = "conv_id long, step long, edit string, cost int, turn long, role string, fault string, illegal boolean, key binary"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of sorted turns; a task holds a few fields of one conversation's turns, but never their texts."""
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.binary()]
    rows: list[tuple] = []

    def finished() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def finish(conv_id, turns) -> Iterator[pa.RecordBatch]:
        seen, faults, initials = set(), [], []
        for turn, role, fault, key in turns:
            faults.append("duplicate" if fault != "blank" and key in seen else fault)
            seen.add(key)
            initials.append((role or "")[:1])
        audit = cheapest_edits(initials, faults)
        for step, (at, edit, role) in enumerate(edited_turns(initials, audit)):
            if at is None:
                rows.append((conv_id, step, edit, COSTS[edit], None, role, None, False, None))
            else:
                illegal = at > 0 and initials[at - 1] + initials[at] not in ("su", "ua", "au")
                cost = COSTS[edit] + (edit != "D" and faults[at] == "truncated")
                turn, old, _, key = turns[at]
                rows.append((conv_id, step, edit, cost, turn, role or old, faults[at], illegal, key if edit != "D" else None))
            if len(rows) >= 10_000:
                yield finished()

    current, turns = None, []
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != current and turns:
                yield from finish(current, turns)
                turns = []
            current = conv_id
            turns.append(turn)
    if turns:
        yield from finish(current, turns)
    yield finished()


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit that turns each conversation of ``turns(conv_id, turn, role, text)`` into a sound one.

    Sound is an optional system turn and then one or more pairs of user and assistant, or nothing.  ``edit`` is K (keep, cost
    0), R (keep with another role, 2), D (delete, 3) or I (insert an empty turn, 2), in the order of ``step``; ``cost``
    includes 1 for a turn that is kept although truncated.  ``turn`` and ``fault`` (blank, duplicate or truncated) are
    those of the turn edited; ``illegal`` tells that its role may not follow the one before.  Rows other than D are the
    repaired conversation, with ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, then by role and a digest of the text.  A null text is blank, a null role
    is none of the three, and turns without ``conv_id`` are left out.  Texts are joined to the edits by their
    digests, so that those of one long conversation stay spread over the cluster.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    trimmed = F.rtrim(text, F.lit(SPACES))
    fault = F.when(trimmed == "", "blank").when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated")
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text", fault.alias("fault"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("key"))
    edits = stored(turns.select("conv_id", "turn", "role", "fault", "key").repartition("conv_id")
                   .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "key").mapInArrow(_repair, SCHEMA))
    # A kept turn is the first with its role and text, so each digest meets one edit.
    texts = turns.groupBy("conv_id", "key").agg(F.first("text").alias("text"))
    kept = edits.where("key is not null").join(texts, ["conv_id", "key"])
    without = edits.where("key is null").withColumn("text", F.when(F.col("edit") == "I", ""))
    return kept.select(*without.columns).unionByName(without).drop("key")
