"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn, then user and assistant take
turns, and the assistant has the last word. Blank and repeated turns must go. A turn
whose text breaks off costs extra if it stays. Turns can be deleted or given
another role, and empty turns can be inserted.

The edits are found by iterative-deepening A*: a depth-first search that tries
edits in ASCII order under a growing limit of cost, so that the first sound result is
the cheapest, and the least in ASCII order among the cheapest. A table remembers
which states have failed with how much cost left. The estimate of the remaining
cost is exact but for the rule about the last word.

Turns are taken by number, null first, then by role and text. A null role or text
counts as one blank. Repeated rows are repeated turns. One task holds one
conversation at a time. Conversations without turns are sound and empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
EDITS = "DIKR"
#: What has been said: nothing, a system turn, a user's turn last, an assistant's turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SOUND_ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"u": USER, "a": ASSISTANT, "s": SYSTEM}
SOUND_PAIRS = {"su", "ua", "au"}
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
SENTENCE_ENDS = ".!?"
TURN = "struct<role:string,text:string>"


def after_keeping(turn: str, state: int) -> int | None:
    """State after a turn that stays as it is; None if it can't follow."""
    said = INITIALS.get(turn.lower())
    return said if said == FOLLOWS[state] or (said == SYSTEM and state == START) else None


def step(edit: str, turn: str, state: int) -> tuple[int, int] | None:
    """Cost of an edit and the state after it. ``turn`` is coded as in ``turn_code``, or empty after the last one."""
    if edit == "I":
        return INSERT, FOLLOWS[state]
    if not turn:
        return None
    if edit == "D":
        return DELETE, state
    after = after_keeping(turn, state) if edit == "K" else FOLLOWS[state]
    if turn == "-" or after is None:
        return None
    return (REROLE if edit == "R" else 0) + (TRUNCATED if turn.isupper() else 0), after


def least_costs(turns: str) -> list[list[int]]:
    """Least cost from each turn and state to the end, if any turn may be the last."""
    costs = [[0] * 4]
    for turn in reversed(turns):
        after = costs[-1]
        own = [min(cost + after[to] for cost, to in filter(None, (step(edit, turn, state) for edit in "DKR"))) for state in range(4)]
        one = [min(own[s], INSERT + own[FOLLOWS[s]]) for s in range(4)]
        costs.append([min(own[s], INSERT + one[FOLLOWS[s]]) for s in range(4)])
    return costs[::-1]


@lru_cache(maxsize=10_000)
def short_edits(turns: str) -> tuple[str, int]:
    return cheapest_edits(turns)


def cheapest_edits(turns: str) -> tuple[str, int]:
    """Initials of the cheapest edits (delete, insert, keep, rerole), and their cost."""
    ahead, failed = least_costs(turns), {}
    limit = ahead[0][START]
    while True:
        path, stack = [], [[0, START, limit, 0]]
        while stack:
            at, state, left, tried = stack[-1]
            if at == len(turns) and state in SOUND_ENDS:
                return "".join(path), limit - left
            for nth in range(tried, len(EDITS)):
                move = step(EDITS[nth], turns[at : at + 1], state)
                if move:
                    to, rest = (at + (EDITS[nth] != "I"), move[1]), left - move[0]
                    if ahead[to[0]][to[1]] <= rest and failed.get(to, -1) < rest:
                        stack[-1][3] = nth + 1
                        stack.append([*to, rest, 0])
                        path.append(EDITS[nth])
                        break
            else:
                failed[at, state] = max(failed.get((at, state), -1), left)
                stack.pop()
                if path:
                    path.pop()
        limit += 1


def turn_code(role: str, fault: str | None) -> str:
    """The role's initial, ``x`` for unknown ones; in upper case if the text breaks off; ``-`` if the turn must go."""
    code = role[:1] if role[:1] in INITIALS else "x"
    return code if fault is None else code.upper() if fault == "truncated" else "-"


def first_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate or truncated."""
    seen, faults = set(), []
    for turn in turns:
        visible = turn[1].rstrip(" \t\n\v\f\r")
        fault = "blank" if not VISIBLE.search(turn[1]) else "duplicate" if turn in seen else "truncated" if visible[-1] not in SENTENCE_ENDS else None
        faults.append(fault)
        seen.add(turn)
    return faults


def repaired_turns(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    state, rest, result = START, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = after_keeping(role[:1], state) if edit == "K" else FOLLOWS[state]
        result.append((role if edit == "K" else ROLES[state], text))
    return result


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its faults, the ``cost`` and initials (``audit``) of the edits, and the ``repaired`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``gaps`` is how many turn numbers are missing
    between the first and the last, ``illegal`` how many neighbours may not follow each other.
    """
    blank = lambda name: F.coalesce(turns[name], F.lit(" ")).alias(name)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select("conv_id", turns["turn"].cast("long").alias("turn"), blank("role"), blank("text")).repartition("conv_id").sortWithinPartitions(*order)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        made = []
        for conversation, group in groupby(each, itemgetter(0)):
            _, numbers, *said = zip(*group)
            said, numbers = list(zip(*said)), {n for n in numbers if n is not None}
            faults = first_faults(said)
            codes = "".join(turn_code(role, fault) for (role, _), fault in zip(said, faults))
            edits, cost = short_edits(codes) if len(codes) <= 64 else cheapest_edits(codes)
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            illegal = sum(a[0][:1] + b[0][:1] not in SOUND_PAIRS for a, b in zip(said, said[1:]))
            repaired = [{"role": role, "text": text} for role, text in repaired_turns(said, edits)]
            made.append((conversation, gaps, *(faults.count(x) for x in counts[1:4]), illegal, cost, edits, repaired))
            if len(made) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*made), kinds)], names=names)
                made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*made), kinds)], names=names)

    names = ["conv_id", *counts, "audit", "repaired"]
    kinds = [None, *[pa.int64()] * 6, pa.string(), pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))]
    longs = ", ".join(f"{c} bigint" for c in counts)
    return rows.mapInArrow(repair, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {longs}, audit string, repaired array<{TURN}>")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every conversation in ``conversations`` (``conv_id``), also of those without turns, with a digest of the result."""
    done = repair_conversations(turns).withColumnRenamed("conv_id", "done_id")
    ids = conversations.select("conv_id").distinct()
    met = ids.join(done, ids["conv_id"].eqNullSafe(done["done_id"]), "left")
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.sha2(F.coalesce(F.array_join(lines, "\n"), F.lit("")), 256)
    return met.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest.alias("repaired_sha256"))
