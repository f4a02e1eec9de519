"""Repair the structure of conversations with the cheapest edits.

Sound roles are an optional system turn, then user and assistant in turn, ending with the assistant.  Keeping a row is free,
giving it another role costs 1, deleting it 2, inserting an empty turn 5, and so does a row left in the text whose text breaks off.  Rows without
words and repeated rows must go.

A conversation's rows meet in one task, sorted by turn, and stream through it in Arrow batches.  A first pass from
the last row to the first carries the least cost that still lies ahead of each of four states: nothing yet, or last a system, user or assistant turn.  These
four small numbers stay with the row as a back pointer, so Spark's own sort takes them to disk where a conversation is
giant.  The second pass, from the first row on, follows them.  Neither pass holds more than a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.common import WORD

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
BROKEN = 5
#: Names of the roles that can be given; the state after such a turn is its place here, from 2 on.
GIVEN = ("user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
#: Least costs ahead of each state when no row is left: only a conversation without turns or with an answer at its end is sound.
NO_ROWS_LEFT = (0, 2 * INSERT, INSERT, 0)


def turn_after(state: int) -> int:
    """The state after the next given turn: an answer follows a user, a user anything else."""
    return ASSISTANT if state == USER else USER


@lru_cache(None)
def choices(state: int, initial: str, must_go: bool, broken: bool) -> list[tuple[str, int, int]]:
    """Edits (letters, cost, next state) that take one row, with up to two turns inserted before it."""
    found, letters, cost = [], "", 0
    for _ in range(3):
        found.append((letters + "D", cost + DELETE, state))
        if not must_go:
            left = cost + BROKEN * broken
            found.append((letters + "R", left + REROLE, turn_after(state)))
            if initial == "s" and state == START:
                found.append((letters + "K", left + KEEP, SYSTEM))
            elif initial == " ua"[turn_after(state) - 1]:
                found.append((letters + "K", left + KEEP, turn_after(state)))
        letters, cost, state = letters + "I", cost + INSERT, turn_after(state)
    return found


@lru_cache(None)
def ahead_of(after: tuple[int, ...], initial: str, must_go: bool, broken: bool) -> tuple[int, ...]:
    """Least costs ahead of each state before a row, given those after it; the smallest is taken off all, so few different ones exist."""
    costs = [min(cost + after[state] for _, cost, state in choices(s, initial, must_go, broken)) for s in range(4)]
    return tuple(c - min(costs) for c in costs)


@lru_cache(None)
def best_edit(state: int, after: tuple[int, ...], initial: str, must_go: bool, broken: bool) -> tuple[str, int, int]:
    """The cheapest edit of a row in view of what lies ahead.  Of equally cheap ones the first by letters counts, and so for the conversation."""
    return min(choices(state, initial, must_go, broken), key=lambda c: (c[1] + after[c[2]], c[0]))


def look_ahead(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to rows, which run from each conversation's last to its first, the costs ahead of them."""
    costs, place = NO_ROWS_LEFT, 1
    for batch in batches:
        found = []
        for at, initial, must_go, broken in zip(batch.place, batch.initial, batch.must_go, batch.broken):
            if place == 1:
                costs = NO_ROWS_LEFT
            found.append(bytes(costs))
            costs, place = ahead_of(costs, initial, must_go, broken), at
        yield batch.assign(ahead=found)


def follow(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edit rows, which run from each conversation's first to its last; inserted turns stand before the row that they precede."""
    state = START
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            if row.place == 1:
                state = START
            letters, cost, after = best_edit(state, tuple(row.ahead), row.initial, row.must_go, row.broken)
            for _ in letters[:-1]:
                state = turn_after(state)
                rows.append((row.conversation, None, "I", GIVEN[state - USER], "", INSERT, None, False, False, False))
            role = GIVEN[after - USER] if letters[-1] == "R" else row.role
            rows.append((row.conversation, row.turn, letters[-1], role, row.text, cost - INSERT * (len(letters) - 1), row.fault, row.illegal, row.new_turn, row.place == 1))
            state = after
            while row.is_last and state in (SYSTEM, USER):
                state = turn_after(state)
                rows.append((row.conversation, None, "I", GIVEN[state - USER], "", INSERT, None, False, False, False))
        yield pd.DataFrame(rows, columns=EDITED)


EDITED = ["conversation", "turn", "edit", "role", "text", "cost", "fault", "illegal", "new_turn", "is_first"]


def edited_rows(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every row with its edit, and inserted ones; those of a conversation stand together and in order within one partition."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (text_col, role_col))
    of_one = Window.partitionBy("conversation")
    in_order = of_one.orderBy(F.asc_nulls_first("at"), "role", "text")
    repeats = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("at"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    # All windows and sorts below keep to the conversation, so this is the only shuffle.
    sorted_rows = rows.select(F.col(id_col).cast("string").alias("conversation"), F.col(turn_col).alias("at"), role.alias("role"), text.alias("text")).repartition("conversation").withColumn(
        "copy", F.row_number().over(repeats)).select(
        "*", F.row_number().over(in_order).cast("long").alias("place"), F.lag(F.substring("role", 1, 1)).over(in_order).alias("role_before"),
        F.lag("at").over(in_order).alias("turn_before"), F.lead(F.lit(False), 1, True).over(in_order).alias("is_last"))
    initial = F.substring("role", 1, 1)
    marked = sorted_rows.select(
        "conversation", F.col("at").cast("string").alias("turn"), "role", "text", "place", "is_last",
        F.when(~F.col("text").rlike(WORD), "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(*".!?"), "truncated").alias("fault"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"),
        (F.col("role_before").isNotNull() & ~F.concat("role_before", initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("at").isNotNull() & ~F.col("at").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
    ).withColumns({"must_go": F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)), "broken": F.coalesce(F.col("fault") == "truncated", F.lit(False))})
    planned = marked.sortWithinPartitions("conversation", F.desc("place")).mapInPandas(look_ahead, marked.withColumn("ahead", F.lit(b"")).schema)
    return planned.sortWithinPartitions("conversation", "place").mapInPandas(
        follow, "conversation string, turn string, edit string, role string, text string, cost long, fault string, illegal boolean, new_turn boolean, is_first boolean")


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows (id, turn, edit, role, text, fault) of the repaired conversations, deleted rows included with edit ``D``.

    ``edit`` is K for a kept row, R for one with a new role, D for a deleted and I for an inserted one, whose turn is null.  ``fault`` is what was found
    first: blank (no text), duplicate (role and text stood earlier in the conversation) or truncated (the text ends without ``.``, ``!`` or ``?``).

    Rows are taken by turn, null turns first and equal turns by role and text.  A null role or text counts as one space, rows without an id as one
    conversation; other columns are left out; an empty table gives no rows.
    """
    kinds = dict(rows.dtypes)
    edited = edited_rows(rows, id_col, turn_col, role_col, text_col)
    return edited.select(F.col("conversation").cast(kinds[id_col]).alias(id_col), F.col("turn").cast(kinds[turn_col]).alias(turn_col),
                         "edit", F.col("role").alias(role_col), F.col("text").alias(text_col), "fault")


def summarise(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation of edited rows.  Its repaired text is hashed as it streams by and never held."""
    def finished() -> tuple:
        gaps = int(turns[1]) - int(turns[0]) + 1 - turns[2] if turns else 0
        return (name, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits.decode(), text.hexdigest())

    started = False
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            # Turns may be inserted before a conversation's first row, so its name tells where it starts.
            if not started or row.conversation != name:
                if started:
                    rows.append(finished())
                started, name, turns, illegal, cost, edits, text, is_empty = True, row.conversation, None, 0, 0, bytearray(), hashlib.sha256(), True
                counts = {"blank": 0, "duplicate": 0, "truncated": 0}
            if row.new_turn:
                turns = (turns[0], row.turn, turns[2] + 1) if turns else (row.turn, row.turn, 1)
            if row.fault:
                counts[row.fault] += 1
            illegal, cost = illegal + row.illegal, cost + row.cost
            edits += row.edit.encode()
            if row.edit != "D":
                text.update(("" if is_empty else "\n").encode() + f"{row.role}:{row.text}".encode("utf-8", "surrogatepass"))
                is_empty = False
        yield pd.DataFrame(rows, columns=SUMMARY)
    if started:
        yield pd.DataFrame([finished()], columns=SUMMARY)


SUMMARY = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_report(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: what was wrong with it, the edits that repair it and a digest of the repaired text.

    gaps counts whole turn numbers missing between the first and the last, illegal the neighbouring rows whose roles cannot follow each other.
    ``audit`` holds the letters of the edits in order, ``repaired_sha256`` is over lines of ``role:text``.  Odd rows count as in :func:`repair_conversations`.
    """
    edited = edited_rows(rows, id_col, turn_col, role_col, text_col)
    counts = ", ".join(f"{name} long" for name in SUMMARY[1:7])
    return edited.mapInPandas(summarise, f"conversation string, {counts}, audit string, repaired_sha256 string").select(
        F.col("conversation").cast(dict(rows.dtypes)[id_col]).alias(id_col), *SUMMARY[1:])
