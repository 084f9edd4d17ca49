"""Repair the structure of conversations with the cheapest edits.

A whole conversation may begin with a system turn; then user and assistant take
turns, and the assistant has the last word.  Turns that are blank or repeat an
earlier one must go.  Other turns can be kept, given the other role or dropped,
and empty turns can be put in.

The edits are found by iterative deepening A*.  A depth-first search tries them
in alphabetical order under a bound on their cost, and the bound grows until a
path reaches the end.  A table keeps, for every turn and state, the least that
the rest is known to cost.  Failed attempts raise it, so no dead end is entered
twice.  The first path found is the cheapest, and the alphabetically first of
its price.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlab.llm.grouped import batches_of, consecutive_groups, text_slices
from churnlab.session import materialize

BLANKS = " \t\n\v\f\r"
# Costs of the edits D(elete), I(nsert), K(eep) and R(erole), and of a truncated turn that stays.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 4, 3, 0, 3, 3
# States: nothing yet, after a system turn, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a turn leads to, by its role's initial, and the one that a new or changed turn leads to.
KEPT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
FITTING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# What is still to be inserted after the last turn.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# Faults of a turn; of equal turns, the repeated ones have the greatest number.
SOUND, CUT, BLANK, REPEATED = range(4)
# Turns that are searched together.
STRETCH = 64
FACTS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


class Stretch:
    """Search over some consecutive turns, given what the rest costs in each state."""

    def __init__(self, initials: str, faults: bytes, after: list[int]) -> None:
        self.initials, self.faults, self.after = initials, faults, after
        # At least this much is due for each turn, whatever comes before it.
        least = np.array([0, TRUNCATED, DELETE, DELETE])[np.frombuffer(faults, np.uint8)]
        rest = np.append(np.cumsum(least[::-1])[::-1], 0) + min(after)
        self.known = [[int(r)] * 4 for r in rest]
        self.known[-1] = list(after)

    def find(self, i: int, state: int, budget: int) -> tuple[str, int] | None:
        """The first path from turn ``i`` within ``budget``, and its last state."""
        if self.known[i][state] > budget:
            return None
        if i == len(self.initials):
            return "", state
        fault, to = self.faults[i], FITTING[state]
        steps = [("D", DELETE, i + 1, state), ("I", INSERT, i, to)]
        if fault not in (BLANK, REPEATED):
            extra = TRUNCATED if fault == CUT else 0
            if kept := KEPT.get((state, self.initials[i])):
                steps.append(("K", KEEP + extra, i + 1, kept))
            steps.append(("R", REROLE + extra, i + 1, to))
        for letter, cost, at, then in steps:
            if found := self.find(at, then, budget - cost):
                return letter + found[0], found[1]
        self.known[i][state] = max(budget + 1, min(cost + self.known[at][then] for _, cost, at, then in steps))
        return None

    def cheapest(self, state: int) -> tuple[str, int]:
        """The cheapest path over all turns; its cost is ``known[0][state]`` then."""
        while not (found := self.find(0, state, self.known[0][state])):
            pass
        return found


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation.

    Long conversations are searched in stretches, the last one first, so the
    work grows with their length and no further."""
    after = [INSERT * len(CLOSING[state]) for state in range(4)]
    stretches = []
    for at in reversed(range(0, len(initials), STRETCH)):
        stretch = Stretch(initials[at : at + STRETCH], faults[at : at + STRETCH], after)
        states = range(4) if at else [START]
        for state in states:
            stretch.cheapest(state)
        after = stretch.known[0]
        stretches.append(stretch)
    cost, state, audit = after[START], START, []
    for stretch in reversed(stretches):
        path, state = stretch.cheapest(state)
        audit.append(path)
    return cost, "".join(audit) + CLOSING[state]


def _key(id_col: str) -> Column:
    """The id as text that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("")).alias("conversation")


def _id(rows: DataFrame, id_col: str) -> Column:
    """The id that :func:`_key` was made from."""
    given = F.when(F.col("conversation") != "", F.expr("substring(conversation, 2)"))
    return given.cast(rows.schema[id_col].dataType).alias(id_col)


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Named columns, NULL role or text as one space, and a digest of both."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    return rows.select(
        _key(id_col),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("content"),
        role.alias("role"),
        text.alias("text"),
    )


def _edits(turns: DataFrame) -> DataFrame:
    """Faults, and cost and initials of the cheapest edits, per conversation.

    Only a few bytes of each turn are moved, and a task holds those of one
    conversation at a time; the result has a letter for every turn anyway."""
    trimmed = F.rtrim("text", F.lit(BLANKS))
    repeated = F.row_number().over(Window.partitionBy("conversation", "content").orderBy("turn")) > 1
    marked = turns.select(
        "conversation",
        "turn",
        "content",
        F.substring("role", 1, 1).alias("initial"),
        F.when(trimmed == "", BLANK)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), CUT)
        .otherwise(SOUND)
        .alias("fault"),
    ).repartition("conversation")
    fault = F.when((F.col("fault") != BLANK) & repeated, REPEATED).otherwise(F.col("fault"))
    ordered = marked.withColumn("fault", fault).sortWithinPartitions("conversation", "turn", "content", "fault")
    schema = StructType.fromDDL(f"conversation string, {FACTS}")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for table in consecutive_groups(batches, "conversation"):
            # A role without a name has an initial like no other.
            initials = "".join(c or " " for c in table["initial"].to_pylist())
            faults = table["fault"].to_numpy().astype(np.uint8)
            turns = table["turn"].drop_null().to_numpy()
            gaps = int(turns[-1] - turns[0] - np.count_nonzero(np.diff(turns))) if len(turns) else 0
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
            counts = np.bincount(faults, minlength=4)[[BLANK, REPEATED, CUT]].tolist()
            cost, audit = cheapest_edits(initials, faults.tobytes())
            yield table["conversation"][0].as_py(), gaps, *counts, illegal, cost, audit

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(search(batches), to_arrow_schema(schema), -1)

    return ordered.select("conversation", "turn", "initial", F.col("fault").cast("int")).mapInArrow(run, schema)


def _repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns in order: ``conversation``, ``position`` from 0,
    ``role`` and ``text``.

    The edits are sorted in before the turns of their conversation, so turns
    are changed one by one as they pass, however many there are."""
    empty = F.lit("")
    headers = edits.select(
        "conversation", F.lit(None).cast("bigint").alias("turn"), empty.alias("content"), empty.alias("role"),
        F.col("audit").alias("text"),
    )
    ordered = (
        headers.unionByName(turns)
        .repartition("conversation")
        .sortWithinPartitions("conversation", F.col("content") != "", "turn", "content")
    )
    schema = StructType.fromDDL("conversation string, position bigint, role string, text string")

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in text_slices(batches, 4):
            for conversation, _, content, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not content:
                    audit, at, state, position = text, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        state = KEPT[state, role[:1]]
                    elif edit == "R":
                        state = FITTING[state]
                        role = NAMES[state]
                    if edit != "D":
                        yield conversation, position, role, text
                        position += 1
                while audit[at : at + 1] == "I":
                    state, at = FITTING[state], at + 1
                    yield conversation, position, NAMES[state], ""
                    position += 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(apply(batches), to_arrow_schema(schema), -1)

    return ordered.mapInArrow(run, schema)


def _digests(repaired: DataFrame) -> DataFrame:
    """Digest of the lines ``role:text`` of every conversation."""
    schema = StructType.fromDDL("conversation string, repaired_sha256 string")

    def close(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        last, digest = None, hashlib.sha256()
        for batch in text_slices(batches, 3):
            for conversation, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if last is not None:
                        yield last, digest.hexdigest()
                    last, digest = conversation, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if last is not None:
            yield last, digest.hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(close(batches), to_arrow_schema(schema), -1)

    return repaired.mapInArrow(run, schema)


def repaired_turns(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: the id, ``position`` from 0,
    ``role`` and ``text``.

    Turns are taken in order of ``turn_col``, NULL first; equal turns come in an
    order that follows from role and text.  A NULL role or text counts as one
    space.  Rows with a NULL id form a conversation.  Other columns are left out.
    An empty table gives an empty result."""
    turns = _turns(rows, id_col, turn_col, role_col, text_col)
    return _repaired(turns, _edits(turns)).select(_id(rows, id_col), "position", "role", "text")


def repair_report(
    rows: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """What is wrong with each conversation, and how it is repaired.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, ``illegal`` the neighbours
    whose roles cannot follow each other.  ``cost`` and ``audit`` are those of
    the edits, and ``repaired_sha256`` is the digest of the repaired lines
    ``role:text``.  ``conversations`` may name more ids; those without a row are
    reported too, with zeros.  Rows are read as in :func:`repaired_turns`."""
    turns = _turns(rows, id_col, turn_col, role_col, text_col)
    edits = materialize(_edits(turns), "conversation-edits")
    report = edits.join(_digests(_repaired(turns, edits)), "conversation", "left")
    if conversations is not None:
        report = conversations.select(_key(id_col)).distinct().join(report, "conversation", "left")
    zeros = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select(
        _id(rows, id_col),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in zeros],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
