"""Repair the order of roles in conversations with the fewest edits.

A whole conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant.  A depth-first branch-and-bound search decides what
happens to each turn: it is kept, given another role or deleted, and empty turns may be
inserted.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = b"KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Where a repaired conversation stands: at its start, or after a turn of one of the roles.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that an edit adds at each place, as the place after it.
NEXT = (USER, USER, ASSISTANT, USER)
ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
BLANK = " \t\n\v\f\r"
#: Characters of repaired turns in one Arrow batch.
BATCH = 1 << 22

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, turns array<struct<role: string, text: string>>")


def after_keeping(place: int, initial: str) -> int | None:
    """The place after a kept turn; None where its role may not stand."""
    if place == START and initial == "s":
        return SYSTEM
    return NEXT[place] if initial == "  ua"[NEXT[place]] else None


def turn_faults(turns: Iterable[tuple[str, str]]) -> list[str]:
    """The first fault of each ``(role, text)``: blank, duplicate, truncated or none ("")."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANK)
        faults.append("blank" if not text else "duplicate" if turn in seen
                      else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def edits(place: int, initial: str, fault: str) -> Iterator[tuple[int, int, int]]:
    """``edit, cost, place after it`` for each way to treat a turn."""
    yield DELETE, DELETE_COST, place
    if fault not in ("blank", "duplicate"):
        cost = TRUNCATED_COST if fault else 0
        yield REROLE, REROLE_COST + cost, NEXT[place]
        if (then := after_keeping(place, initial)) is not None:
            yield KEEP, cost, then


def suffix_bounds(initials: list[str], faults: list[str]) -> array:
    """The least cost of all turns from each one on, for each place (four a turn)."""
    bounds = array("q", bytes(32 * (len(initials) + 1)))
    for i in range(len(initials), -1, -1):
        if i == len(initials):
            own = [0 if place in ENDS else math.inf for place in range(4)]
        else:
            own = [min(cost + bounds[4 * i + 4 + then] for _, cost, then in edits(place, initials[i], faults[i]))
                   for place in range(4)]
        for place in range(4):
            # a third inserted turn would only lead back
            once = NEXT[place]
            bounds[4 * i + place] = min(own[place], INSERT_COST + own[once], 2 * INSERT_COST + own[NEXT[once]])
    return bounds


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, bytes]:
    """Cost and initials of the cheapest edits; of equal costs, the first in ASCII order.

    The branch with the least bound is taken first, and of equal ones the first edit in
    ASCII order.  So whatever is left on the stack at the cost of the best solution has a
    later audit, and the search ends when nothing left is cheaper.  Time and memory grow
    with the number of turns.
    """
    bounds = suffix_bounds(initials, faults)
    best, audit = (math.inf, b""), bytearray()
    reached: dict[int, int] = {}
    stack = [(0, START, 0, 0, KEEP)]
    while stack:
        i, place, cost, depth, edit = stack.pop()
        node = 4 * i + place
        if cost + bounds[node] >= best[0] or reached.get(node, math.inf) <= cost:
            continue
        reached[node] = cost
        if depth:
            audit[depth - 1:] = (edit,)
        if i == len(initials) and place in ENDS:
            best = cost, bytes(audit)
            continue
        branches = [(cost + INSERT_COST + bounds[4 * i + NEXT[place]], INSERT, INSERT_COST, i, NEXT[place])]
        if i < len(initials):
            branches += [(cost + more + bounds[4 * i + 4 + then], e, more, i + 1, then)
                         for e, more, then in edits(place, initials[i], faults[i])]
        stack.extend((at, then, cost + more, depth + 1, e) for _, e, more, at, then in sorted(branches, reverse=True))
    return best


def apply_edits(turns: list[tuple[str, str]], audit: bytes) -> list[tuple[str, str]]:
    """The repaired turns."""
    out, place, rest = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        place = after_keeping(place, role[:1]) if edit == KEEP else NEXT[place]
        out.append((role if edit == KEEP else ROLES[place], text))
    return out


def repaired(conv_id: int | None, numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """One conversation's row of :func:`repair_conversations`."""
    faults, initials = turn_faults(turns), [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(initials, faults)
    return (conv_id, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit.decode(),
            [{"role": role, "text": text} for role, text in apply_edits(turns, audit)])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation in ``conv_id, turn, role, text`` and repair it.

    Returns one row per ``conv_id``, null being one of them: missing turn numbers (``gaps``),
    turns by their first fault, neighbours whose roles may not follow each other
    (``illegal``), and the cost, initials (``audit``) and turns of the cheapest repair.
    Turns stand in the order of ``turn``, null first; equal numbers by role and text.  A null
    role or text counts as one space.  A task holds one conversation at a time.
    """
    types = pa.schema([(n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                      + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        done, size = [], 0
        for conv_id, group in groupby(rows, itemgetter(0)):
            numbers, said = [], []
            for _, number, role, text in group:
                numbers.append(number)
                said.append((role, text))
                size += len(text)
            done.append(repaired(conv_id, numbers, said))
            if size > BATCH or len(done) == 10_000:
                yield batch(done)
                done, size = [], 0
        if done:
            yield batch(done)

    space = F.lit(" ")
    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                            F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(search, REPAIRED)
