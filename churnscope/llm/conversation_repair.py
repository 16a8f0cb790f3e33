"""Conversations with missing, repeated or misplaced turns, brought into a trainable order.

A sound conversation may begin with a system message, and then user and
assistant take turns, the assistant having the last word. Edits lead there:

* K keeps a message, at no cost.
* R gives a message the role that is due, user or assistant, for 3.
* D deletes a message, for 4. Blank and repeated messages must go.
* I inserts an empty message of the role that is due, for 3.

A message that breaks off before its last full stop costs 3 more if it stays.
Of the cheapest repairs, that with the alphabetically least string of edits is
taken.

A repair is in one of four states: nothing yet, or the last role is system,
user or assistant. One vector of four costs comes from the beginning of a
conversation to its middle, another from the end; the best state where they
meet splits the problem in two, and so on. So no table of all turns is ever
held, only a letter for each message. Texts are never collected: the edits
of a conversation go before its messages, which pass by one after another.

Messages are ordered by turn (null first), then role and a hash of the text,
so equal ones stand together. Defined results: a null role or text is one
space; so a null text is blank. Repeated rows are repeated messages. A missing
conv_id is a conversation of its own. A role is known by its first letter.
Further columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEPS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
ENDINGS = {START: (0, ""), ASSISTANT: (0, ""), USER: (INSERT, "I"), SYSTEM: (2 * INSERT, "II")}
SPACE = " \t\n\x0b\f\r"
BATCH_CHARACTERS = 1 << 20


@lru_cache
def edits_of(letter: str) -> dict[tuple[int, int], tuple[int, str]]:
    """(state before, state after) one message: the least cost and its edits, insertions before the message included.

    The letter is the role's first one, in upper case if the message breaks off, or '-' if it must go.
    """
    found = {}
    for before in range(4):
        state, cost, inserted = before, 0, ""
        for _ in range(3):
            options = [(state, DELETE, "D")]
            if letter != "-":
                extra = BROKEN_OFF if letter.isupper() else 0
                options.append((DUE[state], REROLE + extra, "R"))
                if (letter.lower(), state) in KEEPS:
                    options.append((KEEPS[letter.lower(), state], extra, "K"))
            for after, price, edit in options:
                option = (cost + price, inserted + edit)
                found[before, after] = min(found.get((before, after), option), option)
            state, cost, inserted = DUE[state], cost + INSERT, inserted + "I"
    return found


def _ranked(vector: dict[int, tuple[int, tuple]]) -> dict[int, tuple[int, int]]:
    """Costs by state, with the edits' place in alphabetical order instead of the edits."""
    order = {key: rank for rank, key in enumerate(sorted({key for _, key in vector.values()}))}
    return {state: (cost, order[key]) for state, (cost, key) in vector.items()}


def _forward(letters: str, start: int) -> dict[int, tuple[int, int]]:
    vector = {start: (0, 0)}
    for letter in letters:
        after = {}
        for (before, state), (cost, edits) in edits_of(letter).items():
            if before in vector:
                option = (vector[before][0] + cost, (vector[before][1], edits))
                after[state] = min(after.get(state, option), option)
        vector = _ranked(after)
    return vector


def _backward(letters: str, endings: dict[int, tuple]) -> dict[int, tuple]:
    vector = endings
    for letter in reversed(letters):
        before = {}
        for (state, after), (cost, edits) in edits_of(letter).items():
            if after in vector:
                option = (cost + vector[after][0], (edits, vector[after][1]))
                before[state] = min(before.get(state, option), option)
        vector = _ranked(before)
    return vector


def _solve(letters: str, start: int, endings: dict[int, tuple]) -> tuple[int, str, int]:
    """Cost, edits and last state of the best way through the messages to one of the endings."""
    if len(letters) == 1:
        cost, edits, _, end = min((cost + endings[after][0], edits, endings[after][1], after)
                                  for (before, after), (cost, edits) in edits_of(letters).items() if before == start and after in endings)
        return cost - endings[end][0], edits, end
    middle = len(letters) // 2
    to, onward = _forward(letters[:middle], start), _backward(letters[middle:], endings)
    crossing = min(to.keys() & onward.keys(), key=lambda state: (to[state][0] + onward[state][0], to[state][1], onward[state][1]))
    cost, edits, _ = _solve(letters[:middle], start, {crossing: (0, "")})
    further, more, end = _solve(letters[middle:], crossing, endings)
    return cost + further, edits + more, end


@lru_cache(1 << 14)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and edits of the best repair; a letter for each message, as in ``edits_of``."""
    if not letters:
        return 0, ""
    cost, edits, end = _solve(letters, START, ENDINGS)
    return cost + ENDINGS[end][0], edits + ENDINGS[end][1]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and its rows, one after another, from rows that stand together."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [pa.int64()] * 7 + [pa.string()]
    out, held = [], 0
    for conversation, rows in _grouped(batches):
        letters, counts = [], {"blank": 0, "duplicate": 0, "truncated": 0}
        lowest = highest = before = None
        turns = illegal = 0
        for _, turn, role, fault in rows:
            if turn is not None and turn != highest:
                lowest, highest, turns = turn if lowest is None else lowest, turn, turns + 1
            if fault:
                counts[fault] += 1
            illegal += before is not None and before + role not in ("su", "ua", "au")
            before = role
            letters.append({None: role, "truncated": role.upper()}.get(fault, "-"))
        gaps = highest - lowest + 1 - turns if turns else 0
        cost, edits = cheapest_edits("".join(letters))
        out.append((conversation, gaps, *counts.values(), illegal, cost, edits))
        held += 100 + len(edits)
        if held > BATCH_CHARACTERS:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), types)], names)
            out, held = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), types)], names)


def _edited(edits: str, messages: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each message that the edits leave, given rows that end with role and text."""
    state = START
    for edit in edits:
        *_, role, text = (None, "") if edit == "I" else next(messages)
        if edit == "K":
            state = KEEPS[role[0], state]
            yield role, text
        elif edit != "D":
            state = DUE[state]
            yield ROLES[state], text


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = ["conv_id", "position", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
    out, held = [], 0
    for conversation, rows in _grouped(batches):
        edits = next(rows)[-1]
        for position, (role, text) in enumerate(_edited(edits, rows)):
            out.append((conversation, position, role, text))
            held += 50 + len(text)
            if held > BATCH_CHARACTERS:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), types)], names)
                out, held = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), types)], names)


def _messages(messages: DataFrame) -> DataFrame:
    return messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                           F.coalesce("text", F.lit(" ")).alias("text")).withColumn("hash", F.xxhash64("text"))


def repair_plan(messages: DataFrame) -> DataFrame:
    """messages (conv_id, turn, role, text) as a row for each conversation: its faults, and the cheapest edits with their cost.

    gaps: turns missing between the first and the last. blank, duplicate, truncated: messages by their
    first fault. illegal: neighbours whose roles can't follow each other. audit: the edits.
    """
    last = F.expr(f"right(trim(TRAILING '{SPACE}' FROM text), 1)")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "hash").orderBy("turn")) > 1
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise(F.lit("x"))
    marked = _messages(messages).withColumn("last", last).drop("text").withColumn("earlier", earlier)
    fault = F.when(F.col("last") == "", "blank").when(F.col("earlier"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return (marked.withColumns({"initial": initial, "fault": fault}).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "hash", "earlier")
            .select("conv_id", "turn", "initial", "fault")
            .mapInArrow(_plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))


def repaired_messages(messages: DataFrame, plan: DataFrame) -> DataFrame:
    """The messages that a plan for them leaves or inserts: conv_id, position (from 0), role and text."""
    edits = plan.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).cast("long").alias("hash"))
    rows = _messages(messages).withColumn("part", F.lit(1)).unionByName(edits)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "hash")
            .select("conv_id", "role", "text").mapInArrow(_repair, "conv_id long, position long, role string, text string"))
