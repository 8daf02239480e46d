"""Repair conversations so that user and assistant turns alternate, with the fewest edits.

The rows of a conversation are dealt to one task, sorted and streamed. A first pass runs backwards
and carries, from batch to batch, the cost of the cheapest repair of everything that follows. It
leaves one byte a row: the best edit for each role that may come before. A second pass runs forwards
and follows these bytes. Python holds one Arrow batch at a time; Spark's sort between the passes
spills, so a conversation may be larger than the memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

# Edits by number, in the order that settles equal costs.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
UNFINISHED = 3
# What the repaired part ends with: nothing yet, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = (USER, USER, ASSISTANT, USER)
# The cost of ending after each of these, by inserted turns.
CLOSE = (0, 2 * COST[INSERT], COST[INSERT], 0)

STEPS = ("conv_id string, position bigint, edit string, cost bigint, role string, text string,"
         " old_role string, turn string, fault string")
REPORT = ("conv_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,"
          " cost bigint, audit string, repaired_sha256 string")


def faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, copy, fault)``: each row's first fault, or null.

    ``blank`` rows hold white space only, ``duplicate`` ones repeat the role and text of an earlier
    row of the conversation, and ``truncated`` ones do not end with a full stop, ``!`` or ``?``.
    Ids and turns become text, which pandas keeps exact beside nulls.
    """
    rows = (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role",
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(F.col("text").rlike(BLANK), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(FINISHED), "truncated"))
    return rows.withColumn("copy", F.row_number().over(earlier)).withColumn("fault", fault)


def _after(state: int, role: str | None) -> int | None:
    """What a kept row of this role leaves behind ``state``, or None where it may not follow."""
    first = (role or "")[:1]
    if first == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if first == ROLES[NEXT[state]][0] else None


@lru_cache(maxsize=1 << 16)
def _step(later: tuple[int, ...], first: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs of repairing a row and all later ones after each state, less the smallest, and the edits.

    ``later`` has the same costs for the later rows alone. The edits take two bits a state.
    """
    options = []
    for state in range(4):
        found = [(COST[DELETE] + later[state], DELETE)]
        if fault not in ("blank", "duplicate"):
            extra = UNFINISHED if fault == "truncated" else 0
            kept = _after(state, first)
            if kept is not None:
                found.append((extra + later[kept], KEEP))
            found.append((COST[REROLE] + extra + later[NEXT[state]], REROLE))
        options.append(min(found))
    # An inserted turn leads to another state of the same row; two in sequence are enough.
    for _ in range(2):
        options = [min(best, (COST[INSERT] + options[NEXT[state]][0], INSERT)) for state, best in enumerate(options)]
    low = min(cost for cost, _ in options)
    return tuple(cost - low for cost, _ in options), sum(edit << 2 * state for state, (_, edit) in enumerate(options))


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in backward order with their place from the end and their edits."""
    chat, costs, place = object(), CLOSE, 0
    for batch in batches:
        places, edits = [], []
        for conv_id, role, fault in zip(batch["conv_id"], batch["role"], batch["fault"]):
            if conv_id != chat:
                chat, costs, place = conv_id, CLOSE, 0
            costs, best = _step(costs, (role or "")[:1], fault)
            place += 1
            places.append(place)
            edits.append(best)
        yield batch.assign(place=places, edits=edits)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each conversation in order; rows come in forward order."""
    columns = [field.split()[0] for field in STEPS.split(",")]
    chat, state, position = None, START, 0

    def inserted() -> tuple:
        nonlocal state, position
        state, position = NEXT[state], position + 1
        return chat, position - 1, "I", COST[INSERT], ROLES[state], "", None, None, None

    def close() -> Iterator[tuple]:
        while state in (SYSTEM, USER):
            yield inserted()

    begun = False
    for batch in batches:
        steps = []
        for conv_id, turn, role, text, fault, edits in zip(*(batch[c] for c in (
                "conv_id", "turn", "role", "text", "fault", "edits"))):
            if not begun or conv_id != chat:
                steps += close()
                chat, state, position, begun = conv_id, START, 0, True
            while (edit := edits >> 2 * state & 3) == INSERT:
                steps.append(inserted())
            new_role, cost = role, COST[edit]
            if edit != DELETE:
                cost += UNFINISHED if fault == "truncated" else 0
                if edit == REROLE:
                    state = NEXT[state]
                    new_role = ROLES[state]
                else:
                    state = _after(state, role)
            steps.append((chat, position, EDITS[edit], cost, new_role, text, role, turn, fault))
            position += 1
        yield pd.DataFrame(steps, columns=columns)
    yield pd.DataFrame(list(close()), columns=columns)


def _steps(turns: DataFrame) -> DataFrame:
    rows = faults(turns)
    texts = [F.col(c).cast("string").alias(c) for c in ("conv_id", "turn")]
    backward = (rows.sortWithinPartitions("conv_id", *(F.desc(c) for c in ("turn", "role", "text", "copy")))
                .select(*texts, "role", "text", "fault"))
    chosen = backward.mapInPandas(
        _choose, "conv_id string, turn string, role string, text string, fault string, place bigint, edits int")
    # Still in the partitions that hold whole conversations, so another sort needs no shuffle.
    return chosen.sortWithinPartitions("conv_id", F.desc("place")).mapInPandas(_follow, STEPS)


def repair_steps(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order, with the turns they leave.

    ``turns`` has ``conv_id, turn, role, text``. A repaired conversation is empty or one optional
    system turn followed by pairs of a user and an assistant turn. Per conversation the result has
    steps ``position`` from 0: ``edit`` is K (keep, free), R (give it the other role, 3), D (delete,
    4) or I (insert an empty turn, 3). Blank and duplicate rows must go, and a truncated row that stays
    costs 3 more. Of equally cheap repairs the one whose letters sort first is taken.
    ``role`` and ``text`` are those of the repaired turn; D steps show the deleted one.

    Rows are taken by turn, nulls first, then by role and text. A null text is empty, and a null or
    unknown role has to change. Rows without a conversation id form one conversation. Texts of any
    length pass whole; no rows give no steps.
    """
    return (_steps(turns).withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
            .withColumn("turn", F.col("turn").cast("bigint")))


class _Summary:
    """The report row of one conversation, gathered step by step."""

    def __init__(self, conv_id: str | None):
        self.conv_id = conv_id
        self.turns, self.low, self.high, self.last_turn = 0, None, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.edits, self.before = 0, 0, [], None
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, edit: str, cost: int, role: str, text: str, old_role: str | None, turn: str | None,
            fault: str | None) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last_turn:
                self.last_turn, self.high = turn, int(turn)
                self.low = self.high if self.low is None else self.low
                self.turns += 1
            if fault is not None:
                self.faults[fault] += 1
            first = (old_role or "")[:1]
            self.illegal += self.before is not None and self.before + first not in ("su", "ua", "au")
            self.before = first
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits),
                self.digest.hexdigest())


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in REPORT.split(",")]
    current = None
    for batch in batches:
        done = []
        for conv_id, *step in zip(*(batch[c] for c in (
                "conv_id", "edit", "cost", "role", "text", "old_role", "turn", "fault"))):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Summary(conv_id)
            current.add(*step)
        yield pd.DataFrame(done, columns=columns)
    if current is not None:
        yield pd.DataFrame([current.row()], columns=columns)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each id of ``conversations``: its faults and the repair of its ``turns``.

    ``gaps`` counts turn numbers missing between the first and the last one, ``illegal`` neighbours
    whose roles may not follow each other, and ``cost`` and ``audit`` are those of
    :func:`repair_steps`. ``repaired_sha256`` is taken over the repaired turns, written ``role:text``
    and joined by newlines. A conversation without turns has zeros and no edits.
    """
    report = _steps(turns).mapInPandas(_summarise, REPORT)
    ids = conversations.select("conv_id").distinct()
    found = report.withColumn("conv_id", F.col("conv_id").cast(ids.schema["conv_id"].dataType)).alias("r")
    joined = ids.join(found, ids["conv_id"].eqNullSafe(F.col("r.conv_id")), "left")
    nothing = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}

    def filled(column: str) -> Column:
        return F.coalesce(F.col(f"r.{column}"), nothing.get(column, F.lit(0))).alias(column)

    return joined.select(ids["conv_id"], *(filled(c) for c in report.columns if c != "conv_id"))
