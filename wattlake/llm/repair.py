"""Conversation repair: the cheapest edits that leave a chat well formed.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Every turn is kept, given another role, or deleted, and empty turns
may be inserted; ``COSTS`` says what that costs. Blank turns and repeated ones have to go, and
a turn that breaks off in mid-sentence costs more to keep.

The edits are found by depth-first branch and bound on an explicit stack. A bound for every
suffix and role says what the rest costs at least, a table per turn and role drops prefixes
that are no better than an earlier one, and branches are tried in alphabetical order, so that
of equally cheap audits (the edits' initials in a row) the first one wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlake.session import materialize

BLANKS = " \t\n\x0b\f\r"
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}  # delete, insert, keep, change the role
TRUNCATED_COST = 5  # for a truncated turn that stays
PLANS_AT_ONCE = 1000
FINE, BLANK, REPEATED, TRUNCATED = range(4)

START, SYSTEM, USER, ASSISTANT = range(4)  # role of the last turn so far
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ALTERNATE = (USER, USER, ASSISTANT, USER)  # what an inserted or changed turn becomes after each role
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "edits array<struct<at: long, edit: string, role: string>>")


def suffix_bounds(initials: list[str], faults: list[int]) -> list[list[int]]:
    """What the turns from each position on cost at least, by the role before them."""
    insert = COSTS["I"]
    bounds = [[0, 2 * insert, insert, 0]]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after = bounds[-1]
        now = [COSTS["D"] + b for b in after]
        if fault not in (BLANK, REPEATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for state in range(4):
                now[state] = min(now[state], COSTS["R"] + extra + after[ALTERNATE[state]])
            for state, role in FOLLOWS.get(initial, {}).items():
                now[state] = min(now[state], COSTS["K"] + extra + after[role])
        for _ in range(2):  # two insertions reach every role
            now = [min(now[state], insert + now[ALTERNATE[state]]) for state in range(4)]
        bounds.append(now)
    return bounds[::-1]


def cheapest_edits(initials: list[str], faults: list[int]) -> tuple[int, list[tuple[int, str, str | None]]]:
    """Cost and edits of the best repair: position of the turn (0: inserted), edit, new role."""
    bounds, n = suffix_bounds(initials, faults), len(initials)
    limit = bounds[0][START]
    cheapest: list[dict[int, int]] = [{} for _ in range(n + 1)]
    path: list[tuple[int, str, str | None]] = []
    stack = [(0, 0, START, 0, None)]
    while stack:
        length, i, state, cost, edit = stack.pop()
        del path[max(length - 1, 0):]
        if edit:
            path.append(edit)
        if cost >= cheapest[i].get(state, limit + 1):
            continue  # an earlier prefix got here as cheaply
        cheapest[i][state] = cost
        if i == n and state in (START, ASSISTANT):
            return cost, path  # nothing is cheaper than the bound, and what comes later sorts later
        branches = [("I", 0, ALTERNATE[state], COSTS["I"])]
        if i < n:
            branches.append(("D", 1, state, COSTS["D"]))
            if faults[i] not in (BLANK, REPEATED):
                extra = TRUNCATED_COST if faults[i] == TRUNCATED else 0
                branches.append(("R", 1, ALTERNATE[state], COSTS["R"] + extra))
                if state in FOLLOWS.get(initials[i], {}):
                    branches.append(("K", 1, FOLLOWS[initials[i]][state], COSTS["K"] + extra))
        for name, step, role, more in sorted(branches, reverse=True):  # the stack turns the order round
            if cost + more + bounds[i + step][role] <= limit:
                stack.append((length + 1, i + step, role, cost + more,
                              (i + 1 if step else 0, name, ROLE_NAMES.get(role) if name in "IR" else None)))
    raise AssertionError("deleting every turn is always a repair")


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, the position ``at`` from 1, and the turn's ``fault``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    rows = rows.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       role.alias("role"), text.alias("text"), end.alias("end")).repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("at", F.row_number().over(order).cast("long"))
    before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at"))
    fault = (F.when(F.col("end") == "", BLANK).when(before > 1, REPEATED)
             .when(F.col("end").isin(".", "!", "?"), FINE).otherwise(TRUNCATED))
    return rows.withColumn("fault", fault).drop("end")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cost, audit and edits of every conversation of :func:`ordered_turns`.

    A task reads a conversation's roles and faults without its texts, so a very long
    conversation takes some bytes a turn.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            _, _, turn, initials, faults = map(list, zip(*group))
            known = {t for t in turn if t is not None}
            cost, edits = cheapest_edits(initials, faults)
            found.append({
                "conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
                "blank": faults.count(BLANK), "duplicate": faults.count(REPEATED), "truncated": faults.count(TRUNCATED),
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                "cost": cost, "audit": "".join(edit for _, edit, _ in edits),
                "edits": [{"at": at or None, "edit": edit, "role": role} for at, edit, role in edits]})
            if len(found) >= PLANS_AT_ONCE or len(turn) >= PLANS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([*((c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()),
                        ("edits", pa.list_(pa.struct([("at", pa.int64()), ("edit", pa.string()), ("role", pa.string())])))])
    codes = turns.select("conv_id", "at", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    return codes.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(plan, PLAN)


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans and repaired turns of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Plans have a row per conversation: ``gaps`` in its turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns (each turn's first fault), ``illegal`` successions of roles, and the
    repair's ``cost`` and ``audit``. Repaired turns have ``conv_id``, ``position``, ``role`` and ``text``.
    Turns are ordered by number, missing numbers first, then by role and text. A missing role
    or text counts as empty. Rows without a ``conv_id`` and other columns are ignored. An empty
    table has no plans.
    """
    turns = materialize(ordered_turns(rows), "ordered-turns")
    plans = materialize(plan_repairs(turns), "repair-plans")
    edits = plans.select("conv_id", F.posexplode("edits").alias("position", "e")).where("e.edit != 'D'")
    texts = turns.select("conv_id", "at", F.col("role").alias("old"), "text")
    edits = edits.select("conv_id", F.col("position").cast("long").alias("position"), "e.at", "e.role")
    repaired = edits.join(texts, ["conv_id", "at"], "left").select(
        "conv_id", "position", F.coalesce("role", "old").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return plans.drop("edits"), repaired


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; texts stream through, one at a time."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1)))
        for conv_id, group in groupby(lines, key=lambda row: row[0]):
            whole = hashlib.sha256(next(group)[1].as_py().encode("utf-8"))
            for _, line in group:
                whole.update(b"\n" + line.as_py().encode("utf-8"))
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([whole.hexdigest()])], ["conv_id", "sha256"])

    line = F.concat("role", F.lit(":"), "text")
    return (turns.select("conv_id", "position", line.alias("line")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "position").select("conv_id", "line").mapInArrow(digest, "conv_id long, sha256 string"))
