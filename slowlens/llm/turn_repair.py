"""Repair of conversation structure: the cheapest edits that make turns alternate.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn. Edits form a lattice of turns read and states reached; the
cheapest way through it is searched from both ends at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
USER, ASSISTANT = "user", "assistant"

#: Costs of edits. A truncated turn that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
BEGUN, TOLD, ASKED, ANSWERED = range(4)
SOUND_ENDS = (BEGUN, ANSWERED)
#: The role that comes next, and the state it leads to.
NEXT = {BEGUN: (USER, ASKED), TOLD: (USER, ASKED), ASKED: (ASSISTANT, ANSWERED), ANSWERED: (USER, ASKED)}
#: Turns searched at a time; longer conversations are searched part by part.
PART_TURNS = 64


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text) turn: blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE)
        fault = "" if text and text[-1] in SENTENCE_ENDS else "truncated"
        faults.append("blank" if not text else "duplicate" if turn in seen else fault)
        seen.add(turn)
    return faults


def _edits(initial: str, fault: str, state: int) -> Iterator[tuple[int, str, int]]:
    """What may be done with a turn in a state: (cost, edit, next state)."""
    yield DELETE, "D", state
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault else 0
    role, after = NEXT[state]
    if initial == role[0]:
        yield extra, "K", after
    if initial == "s" and state == BEGUN:
        yield extra, "K", TOLD
    yield extra + REROLE, "R", after


def cheapest(turns: list[tuple[str, str]], start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """The least cost, and of its edits the audit that sorts first, from a state to one of ``ends``.

    ``turns`` are (role initial, fault) pairs. Dijkstra's search runs forward from the start and backward from the ends,
    the side with the cheaper node first. When both heaps together cost more than the best way found, every cheapest way
    has a node known to both sides, and the least of the joined audits is the answer. Free edits always read a turn, so
    nodes of equal cost are settled in reading order.
    """
    n = len(turns)
    steps: dict[tuple[int, int], list] = {}
    into: dict[tuple[int, int], list] = {}
    for at in range(n + 1):
        for state in NEXT:
            found = [(INSERT, "I", (at, NEXT[state][1]))]
            if at < n:
                found += [(cost, edit, (at + 1, after)) for cost, edit, after in _edits(*turns[at], state)]
            steps[at, state] = found
            for cost, edit, node in found:
                into.setdefault(node, []).append((cost, edit, (at, state)))
    known = [{(0, start): (0, "")}, {(n, state): (0, "") for state in ends}]
    heaps = [[(0, 0, start)], [(0, 0, state) for state in sorted(ends)]]
    settled: list[set] = [set(), set()]
    least = min((0 for node in known[0] if node in known[1]), default=None)
    while heaps[0] and heaps[1] and (least is None or heaps[0][0][0] + heaps[1][0][0] <= least):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, read, state = heapq.heappop(heaps[side])
        node = (n - read if side else read, state)
        if node in settled[side]:
            continue
        settled[side].add(node)
        audit = known[side][node][1]
        for more, edit, other in (into.get(node, ()) if side else steps[node]):
            label = (cost + more, edit + audit if side else audit + edit)
            if other not in known[side] or label < known[side][other]:
                known[side][other] = label
                heapq.heappush(heaps[side], (label[0], n - other[0] if side else other[0], other[1]))
                if other in known[1 - side]:
                    both = label[0] + known[1 - side][other][0]
                    least = both if least is None else min(least, both)
    met = [(cost + known[1][node][0], audit + known[1][node][1]) for node, (cost, audit) in known[0].items() if node in known[1]]
    return min(met, default=None)


def repair(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str]:
    """The least cost of a sound conversation and its audit: Keep, Rerole, Delete and Insert by their initials."""
    marked = [(role[:1], fault) for role, fault in zip((t[0] for t in turns), faults, strict=True)]
    best = {BEGUN: (0, "")}
    for at in range(0, max(1, len(marked)), PART_TURNS):
        part, last = marked[at : at + PART_TURNS], at + PART_TURNS >= len(marked)
        ways: dict[int, list] = {}
        for state, (cost, audit) in best.items():
            for ends in [SOUND_ENDS] if last else [(end,) for end in NEXT]:
                found = cheapest(part, state, ends)
                if found:
                    ways.setdefault(ends[0], []).append((cost + found[0], audit + found[1]))
        best = {end: min(found) for end, found in ways.items()}
    return best[BEGUN]


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits of an audit."""
    repaired, rest, state = [], iter(turns), BEGUN
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K" and role[:1] == "s":
            state = TOLD
        else:
            role, state = role if edit == "K" else NEXT[state][0], NEXT[state][1]
        repaired.append((role, text))
    return repaired


_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_FOUND = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                    ("repaired", pa.list_(_TURN))])
_FOUND_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired array<struct<role: string, text: string>>")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the structural faults of each conversation and repair it with the cheapest edits.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, and a null role or text is empty.
    Turns follow ``turn`` (nulls first), then role and text; a repeated row is a duplicate turn. Rows without ``conv_id``
    form one conversation. Every ``conv_id`` of ``conversations`` is reported, even if it has no turns.

    Returns ``gaps`` in the turn numbers, how many turns are ``blank``, ``duplicate`` (said before by the same role) or
    ``truncated`` (no end of a sentence), each turn with its first fault only, ``illegal`` neighbours among the roles, the
    ``cost`` and ``audit`` of the edits, and the ``repaired`` turns. A conversation is one training record and is
    held in memory as such.
    """
    said = F.struct(F.col("turn").cast("long").alias("turn"), *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    rows = turns.select(F.col("conv_id").cast("long"), said.alias("t"))
    if conversations is not None:
        asked = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(asked.withColumn("t", F.lit(None).cast(rows.schema["t"].dataType)))
    # Gathered lists leave nulls out, so a conversation without turns has an empty one.
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conv_id, rows in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = rows.as_py()
                turns = [(r["role"], r["text"]) for r in rows]
                numbers = {r["turn"] for r in rows} - {None}
                faults, initials = faults_of(turns), [role[:1] for role, _ in turns]
                cost, audit = repair(turns, faults)
                found.append({
                    "conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
                    "cost": cost, "audit": audit,
                    "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]})
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=_FOUND)

    return whole.mapInArrow(run, _FOUND_DDL)
