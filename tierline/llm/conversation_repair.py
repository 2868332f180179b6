"""Conversations with lost, emptied, repeated or mislabelled turns, repaired by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn; an empty one is sound too. Turns can be kept, given the other
role, deleted, or an empty one inserted, each at a price. All ways to read the
turns and write a sound conversation form a lattice: a node is a number of
turns read and the kind of turn written last. Two Dijkstra searches run through
it, forward from the start and in reverse from the sound ends, and meet in the
middle. Every crossing of equal cost is finished, and of the cheapest ways the
one whose audit (the initials of its edits) comes first in ASCII is taken.

Long conversations are cut: the searches run over BLOCK turns at a time, for
every kind of turn at either end, so that work stays in proportion to length.

Defined results: rows are read in order of `turn`, nulls first, and rows of one
turn by role and text. Null roles and texts count as one space. Rows without a
`conv_id` belong to no conversation and are left out. One conversation is one
row of the result, as a document is, and is put together in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that stays although it breaks off costs.
TRUNCATED = 5
#: Turns that both searches cover at once.
BLOCK = 200

#: Kinds of turn written last, by what may follow: nothing yet, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND = NOTHING, ASSISTANT
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
FITTING = {("s", "u"), ("u", "a"), ("a", "u")}

_sound_end = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
_word = re.compile(r"[^\x20\x09-\x0D]")


def edits(turn: str, before: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, kind written) of each way to read a turn after `before`.

    A turn is the initial of its role, upper-case if it breaks off, or `-` if it has to go.
    """
    yield DELETE, COST[DELETE], before
    if turn == "-":
        return
    more = TRUNCATED if turn.isupper() else 0
    for role in "sua":
        after = NEXT.get((before, role))
        if after is not None and role == turn.lower():
            yield KEEP, COST[KEEP] + more, after
        elif after is not None and role != "s":
            yield REROLE, COST[REROLE] + more, after


@lru_cache(maxsize=100_000)
def steps(turn: str | None) -> tuple[dict, dict]:
    """Edits of one turn (None: insertions) as (initial, cost, kind), by the kind before and by the kind after."""
    ahead, back = {k: [] for k in range(4)}, {k: [] for k in range(4)}
    for before in range(4):
        ways = edits(turn, before) if turn else ((INSERT, COST[INSERT], NEXT[before, r]) for r in ROLES if (before, r) in NEXT)
        for initial, cost, after in ways:
            ahead[before].append((initial, cost, after))
            back[after].append((initial, cost, before))
    return ahead, back


@lru_cache(maxsize=50_000)
def cheapest(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Least cost and audit of the edits that read all turns, from kind `start` to one of `ends`."""
    count = len(turns)
    labels = {(0, start): (0, "")}, {(count, end): (0, "") for end in ends}
    heaps = [(0, 0, (0, start))], [(0, 0, (count, end)) for end in sorted(ends)]
    done: tuple[set, set] = set(), set()
    met = min((labels[0][n][0] for n in labels[0] if n in labels[1]), default=None)
    while heaps[0] and heaps[1] and (met is None or heaps[0][0][0] + heaps[1][0][0] <= met):
        side = int(heaps[1][0] < heaps[0][0])
        cost, _, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        at, kind = node
        audit, own, other = labels[side][node][1], labels[side], labels[1 - side]
        read = at - side
        ways = [(w, at) for w in steps(None)[side][kind]]
        if 0 <= read < count:
            ways += [(w, at + 1 - 2 * side) for w in steps(turns[read])[side][kind]]
        for (initial, price, to), place in ways:
            label = cost + price, initial + audit if side else audit + initial
            if (place, to) not in own or label < own[place, to]:
                own[place, to] = label
                # Edits without cost read a turn, so nodes of one cost are final once those with fewer turns read are.
                heappush(heaps[side], (label[0], count - place if side else place, (place, to)))
                if (place, to) in other and (met is None or label[0] + other[place, to][0] < met):
                    met = label[0] + other[place, to][0]
    ahead, back = labels
    return min(((ahead[n][0] + back[n][0], ahead[n][1] + back[n][1]) for n in ahead if n in back), default=None)


def repair_plan(turns: str) -> tuple[int, str]:
    """Least cost and audit of the edits that make the turns a sound conversation."""
    reached = {NOTHING: (0, "")}
    for at in range(0, max(1, len(turns)), BLOCK):
        block = turns[at:at + BLOCK]
        ends = [SOUND] if at + BLOCK >= len(turns) else [(kind,) for kind in range(4)]
        found = {}
        for end in ends:
            ways = [(cost + way[0], audit + way[1]) for start, (cost, audit) in reached.items() if (way := cheapest(block, start, end))]
            if ways:
                found[end[0]] = min(ways)
        reached = found
    return min(reached.values())


def rewritten(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    out, rows, before = [], iter(turns), NOTHING
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if before == USER else "u"]
        before = NEXT[before, role[0]]
        out.append((role, text))
    return out


FAULTS = ["blank", "duplicate", "truncated"]


def repaired(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults of a conversation's rows (turn, role, text), the edits that repair it, and what they give."""
    found, seen, codes = dict.fromkeys(FAULTS, 0), set(), []
    for _, role, text in rows:
        fault = "blank" if not _word.search(text) else "duplicate" if (role, text) in seen else "truncated" if not _sound_end.search(text) else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if fault:
            found[fault] += 1
        codes.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    numbers = {int(t) for t, _, _ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    cost, audit = repair_plan("".join(codes))
    return found | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(pair not in FITTING for pair in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "turns": [{"role": r, "text": t} for r, t in rewritten([r[1:] for r in rows], audit)],
    }


FIELDS = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "turns"]
SCHEMA = ", ".join(f"{c} long" for c in FIELDS[:7]) + ", audit string, turns array<struct<role: string, text: string>>"


def repair_conversations(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Each conversation of `turns` (`conv_id`, `turn`, `role`, `text`) with its faults and its repaired turns.

    `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated`
    count rows by their first fault, `illegal` neighbours whose roles do not
    follow each other. `listed` may name conversations (`conv_id`) that are
    returned even if none of their rows is left.
    """
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("real"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    if listed is not None:
        names = listed.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.union(names.select("conv_id", F.lit(False), F.lit(None), F.lit(""), F.lit("")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held = None, []
        for batch in batches:
            out = []
            turn = batch.turn.astype(object).where(batch.turn.notna(), None)
            for conv, real, number, role, text in zip(batch.conv_id.tolist(), batch.real.tolist(), turn.tolist(), batch.role, batch.text, strict=True):
                if conv != at:
                    if at is not None:
                        out.append({"conv_id": at, **repaired(held)})
                    at, held = conv, []
                if real:
                    held.append((number, role, text))
            yield pd.DataFrame(out, columns=FIELDS)
        if at is not None:
            yield pd.DataFrame([{"conv_id": at, **repaired(held)}], columns=FIELDS)

    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(run, SCHEMA)
