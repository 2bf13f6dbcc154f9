"""Repair of conversations: faulty turns, missing turns and roles out of order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Every turn is kept, given another role or
deleted, and missing turns are inserted, at the least total cost; of equally
cheap repairs the one whose edit letters come first in ASCII order is taken.

Conversations are dealt to tasks whole and sorted by turn, but never held:

1. the turns pass in descending order, and the cost of repairing all later
   turns is carried from one Arrow batch to the next, for each of the four
   places that a conversation can be in.  Every turn gets one byte that tells the
   best edit from each place;
2. Spark sorts the turns back, spilling what does not fit into memory, and the
   bytes lead from the first turn to the last.

Defined results for odd rows: turns with equal or null numbers are ordered by
role and text, nulls first; a null or white text is blank; a null, empty or
unknown role fits nowhere; null conversation ids form one conversation; extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, StructType

#: What a conversation ends with: nothing, its system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that can always come next.
NEXT = (USER, USER, ASSISTANT, USER)
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: The cost of closing a conversation from each place.
CLOSING = (0, 2 * INSERT_COST, INSERT_COST, 0)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its place in its conversation and its first fault, if any."""
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    placed = (turns.select("conv_id", F.col("turn").cast("long"), "role", "text").repartition("conv_id")
              .withColumns({"place": F.row_number().over(ordered),
                            "last": F.lead(F.lit(True), 1, False).over(ordered) == F.lit(False)}))
    return placed.withColumn("fault", (
        F.when(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), BLANK)
        .when(F.row_number().over(alike) > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)))


@lru_cache(maxsize=None)
def _step(later: tuple[int, ...], role: int, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs from each place before a turn, less the least of them, and the best edit from each place.

    ``later`` are the costs after the turn.  Costs differ little between places,
    so there are few different steps.
    """
    options = []
    for place in range(4):
        costs = {DELETE: DELETE_COST + later[place]}
        if fault in (None, TRUNCATED):
            extra = TRUNCATED_COST if fault else 0
            costs[REROLE] = REROLE_COST + extra + later[NEXT[place]]
            if (place, role) in FOLLOWS:
                costs[KEEP] = extra + later[role]
        options.append(costs)
    best = [min(costs.values()) for costs in options]
    for _ in range(2):
        best = [min(best[place], INSERT_COST + best[NEXT[place]]) for place in range(4)]
    packed = 0
    for place, costs in enumerate(options):
        costs[INSERT] = INSERT_COST + best[NEXT[place]]
        packed |= min(edit for edit, cost in costs.items() if cost == best[place]) << 2 * place
    least = min(best)
    return tuple(x - least for x in best), packed


def _role_numbers(roles: pa.Array) -> list[int]:
    return [INITIALS.find(role[0]) + 1 if role else START for role in roles.to_pylist()]


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best edits of every turn; turns come last to first."""
    costs = CLOSING
    for batch in batches:
        edits = []
        for role, fault, last in zip(_role_numbers(batch["role"]), batch["fault"].to_pylist(), batch["last"].to_pylist()):
            costs, packed = _step(CLOSING if last else costs, role, fault)
            edits.append(packed - 128)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.int8())], [*batch.schema.names, "edits"])


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every turn with the edit made to it, and the inserted turns between them."""
    now, position = START, 0
    for batch in batches:
        source, letters, roles, positions = [], [], [], []

        def add(row: int, edit: int, role: str | None) -> None:
            source.append(row)
            letters.append(LETTERS[edit])
            roles.append(role)
            positions.append(position + len(source))

        old_roles = batch["role"].to_pylist()
        rows = zip(_role_numbers(batch["role"]), batch["place"].to_pylist(), batch["last"].to_pylist(),
                   batch["edits"].to_pylist())
        for row, (role, place, last, packed) in enumerate(rows):
            if place == 1:
                now, position = START, -len(source)
            while (edit := (packed + 128) >> 2 * now & 3) == INSERT:
                now = NEXT[now]
                add(row, INSERT, ROLES[now])
            if edit != DELETE:
                now = role if edit == KEEP else NEXT[now]
            add(row, edit, ROLES[now] if edit == REROLE else old_roles[row])
            while last and CLOSING[now]:
                now = NEXT[now]
                add(row, INSERT, ROLES[now])
        position += len(source)
        inserted = pa.array([x == LETTERS[INSERT] for x in letters], pa.bool_())
        taken = batch.take(pa.array(source, pa.int64()))

        def old(name: str, instead: str | None = None) -> pa.Array:
            values = taken[name]
            return pa.compute.if_else(inserted, pa.scalar(instead, values.type), values)

        yield pa.RecordBatch.from_arrays(
            [taken["conv_id"], pa.array(positions, pa.int64()), pa.array(letters, pa.string()),
             pa.array(roles, pa.string()), old("text", ""), old("turn"), old("role"), old("fault")],
            ["conv_id", "position", "edit", "role", "text", "turn", "old_role", "fault"])


def repair(turns: DataFrame) -> DataFrame:
    """All turns of (conv_id, turn, role, text) and the inserted ones, in order of ``position``.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted);
    the repaired conversation is every turn but the deleted ones.
    """
    faulty = with_faults(turns)
    chosen = (faulty.sortWithinPartitions("conv_id", F.desc("place"))
              .mapInArrow(_choose_edits, StructType(faulty.schema.fields).add("edits", ByteType())))
    # A conversation's turns are still in one partition, so that they are only sorted again.
    return chosen.sortWithinPartitions("conv_id", "place").mapInArrow(
        _apply_edits, StructType([faulty.schema["conv_id"]]).add("position", "long").add("edit", "string")
        .add("role", "string").add("text", "string").add("turn", "long").add("old_role", "string")
        .add("fault", "string"))


COSTS = {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}
LEGAL = {"su", "ua", "au"}
SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


class _Summary:
    """The running figures of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.text, self.edits = conv_id, hashlib.sha256(), []
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = self.cost = self.turns = 0
        self.initial = self.first = self.turn = None
        self.begun = False

    def add(self, edit, role, text, turn, old_role, fault) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0)
        if edit != "D":
            self.text.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        initial = (old_role or " ")[0]
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits),
                self.text.hexdigest())


def _summarize(schema: pa.Schema):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            columns = [batch[name].to_pylist() for name in
                       ("conv_id", "position", "edit", "role", "text", "turn", "old_role", "fault")]
            for conv_id, position, *turn in zip(*columns):
                if position == 1:
                    done += [now.row()] if now else []
                    now = _Summary(conv_id)
                now.add(*turn)
            yield _rows(done)
        yield _rows([now.row()] if now else [])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], field.type) for i, field in enumerate(schema)], schema=schema)
    return summarize


def summarize_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and cost of every conversation, and a digest of its repaired turns.

    ``conversations`` holds the ids of all conversations; one without turns gets zeros.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    repaired = repair(turns)
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL(SUMMARY)])
    found = repaired.mapInArrow(_summarize(to_arrow_schema(schema)), schema)
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("_id").alias("conv_id"),
                    *[F.coalesce(name, F.lit(nothing.get(name, 0))).alias(name) for name in schema.names[1:]]))
