"""Conversation repair: the cheapest edits that give a conversation a regular structure.

A regular conversation has an optional system turn, then pairs of a user and an
assistant turn. Four edits lead there, named in an audit by their initials:

- Delete a turn (4). Blank turns and repeated ones must go.
- Insert a user or assistant turn without text (3).
- Keep a turn (nothing).
- Rerole a turn to user or assistant (3).

A truncated turn, one whose text doesn't end in ``.``, ``!`` or ``?``, costs 3 more
unless deleted. Of the cheapest audits the least one in ASCII order is taken.

Points of the edit lattice are (turns used up, state of the structure). Two Dijkstra
searches, from the start and back from the regular ends, meet in the middle. They go
on until every crossing of least total cost is known; the audit is then read off from
the front, always by the least letter that still leads over such a crossing. From
any point a letter leads to one point at most, so this gives the least audit, and no
strings are kept along the way.

Turns are put in order by a sort within partitions and passed through once; memory
holds one conversation. Null roles and texts count as empty, null turn numbers come
first, and turns with equal numbers are ordered by role and text. Turns without a
conversation id form one conversation, whose id is null.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
DELETE, CHANGE, TRUNCATED = 4, 3, 3
#: States of the structure: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The state that a role's initial leads to from each state.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: What (role initial, fault) pairs say about the fault of a turn.
SOUND, CUT, LOST = ".", "t", "x"
#: Characters of conversations sent on at once.
BATCH_CHARS = 8_000_000

Point = tuple[int, int]


def spoken(state: int) -> int:
    """The state after the one user or assistant turn that may follow ``state``."""
    return ASSISTANT if state == USER else USER


def edits_from(point: Point, turns: str) -> Iterator[tuple[str, int, Point]]:
    """(initial, cost, next point) of every edit at ``point``, in ASCII order of the initials."""
    used, state = point
    role, fault = turns[2 * used:2 * used + 2] or (None, None)
    extra = TRUNCATED if fault == CUT else 0
    if role is not None:
        yield "D", DELETE, (used + 1, state)
    yield "I", CHANGE, (used, spoken(state))
    if role is not None and fault != LOST:
        if role in FOLLOWS[state]:
            yield "K", extra, (used + 1, FOLLOWS[state][role])
        yield "R", CHANGE + extra, (used + 1, spoken(state))


def edits_to(point: Point, turns: str) -> Iterator[tuple[str, int, Point]]:
    """(initial, cost, point before) of every edit that leads to ``point``."""
    used, state = point
    earlier = [(used - 1, s) for s in range(4)] if used else []
    for before in (*earlier, *[(used, s) for s in range(4)]):
        for letter, cost, after in edits_from(before, turns):
            if after == point:
                yield letter, cost, before


@lru_cache(maxsize=10_000)
def least_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; ``turns`` has a role initial and a fault for each turn."""
    start, ends = (0, START), [(len(turns) // 2, s) for s in ENDS]
    steps = (edits_from, edits_to)
    reached = ({start: 0}, dict.fromkeys(ends, 0))
    heaps = ([(0, start)], [(0, e) for e in ends])
    settled: tuple[dict, dict] = ({}, {})
    best = inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        cost, point = heapq.heappop(heaps[side])
        if point in settled[side]:
            continue
        settled[side][point] = cost
        best = min(best, cost + reached[1 - side].get(point, inf))
        for _, more, other in steps[side](point, turns):
            if cost + more < reached[side].get(other, inf):
                reached[side][other] = cost + more
                heapq.heappush(heaps[side], (cost + more, other))

    ahead, behind = settled[0], dict.fromkeys(ends, 0) | settled[1]
    # Points before the crossings that lie on a cheapest way.
    leading = [p for p, cost in ahead.items()
               if cost + behind.get(p, inf) == best
               or any(cost + more + behind.get(other, inf) == best for _, more, other in edits_from(p, turns))]
    on_way = set(leading)
    while leading:
        point = leading.pop()
        for _, more, other in edits_to(point, turns):
            if other not in on_way and ahead.get(other, inf) + more == ahead[point]:
                on_way.add(other)
                leading.append(other)
    audit, point, cost = [], start, 0
    while point not in ends or cost < best:
        letter, cost, point = next(
            (letter, cost + more, other) for letter, more, other in edits_from(point, turns)
            if cost + more + behind.get(other, inf) == best or (other in on_way and cost + more == ahead[other]))
        audit.append(letter)
    return best, "".join(audit)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated, or empty for none."""
    seen, found = set(), []
    for role, text in turns:
        stripped = text.rstrip(SPACE)
        found.append("blank" if not stripped else "duplicate" if (role, text) in seen
                     else "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of ``audit``."""
    rest, out = iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit != "D":
            out.append((role, text))
    return out


def repaired(turns: list[tuple[str, str]]) -> dict:
    """Faults, cost, audit and repaired turns of one conversation."""
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    marks = {"": SOUND, "truncated": CUT}
    cost, audit = least_repair("".join((i if i in ("s", "u", "a") else "-") + marks.get(f, LOST)
                                       for i, f in zip(initials, found)))
    return {**{f: found.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "turns": [{"role": r, "text": t} for r, t in apply_audit(turns, audit)]}


SCHEMA = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (conv_id, turn, role, text).

    gaps counts the turn numbers missing between the first and the last one; blank,
    duplicate and truncated count turns by their first fault, illegal the neighbours
    whose roles don't follow each other. cost and audit tell the repair, and turns
    holds the repaired (role, text) list.
    """
    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        conv, numbers, turns = None, [], []

        def result() -> dict:
            known = [n for n in numbers if n is not None]
            gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
            return {"conv_id": conv, "gaps": gaps, **repaired(turns)}

        for batch in batches:
            for conv_id, turn, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if turns and conv_id != conv:
                    yield result()
                    numbers, turns = [], []
                conv = conv_id
                numbers.append(turn)
                turns.append((role, text))
        if turns:
            yield result()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for row in conversations(batches):
            held.append(row)
            chars += sum(len(t["text"]) for t in row["turns"]) + 100
            if chars >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(held, SCHEMA)
                held, chars = [], 0
        yield pa.RecordBatch.from_pylist(held, SCHEMA)

    ordered = (rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string, turns array<struct<role string, text string>>")
