"""Repair of the structure of conversations: who speaks when, and turns that are blank, repeated or cut off.

A sound conversation is empty, or has an optional system turn and then pairs
of a user's and an assistant's turn.  The cheapest edits that make one sound
are a shortest path (Viterbi), taken in chunks of turns side by side.  Each
chunk starts from a guess of what the turns behind it cost.  It is taken again
while its neighbour's costs differ from the guess by more than a constant,
which no longer happens once a chunk is long enough to forget where it began.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.tables import cut

#: Turns in a chunk, at most.
CHUNK = 4096

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE = " \t\n\x0b\f\r"

#: Costs of the edits.  A truncated turn that stays, in whatever role, costs one more.
DELETE, INSERT, KEEP, REROLE = 3, 2, 0, 2
COSTS = {"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}

# What the turns so far end in: nothing, the system's turn, a user's turn or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
#: Who may speak next, apart from the system at the beginning.
NEXT = (USER, USER, ASSISTANT, USER)
#: Costs of ending a conversation there.
END = [0, 2 * INSERT, INSERT, 0]

# A turn is coded by the initial of its role (s, u, a or another), plus MUST_GO or CUT_OFF.
INITIALS, CUT_OFF, MUST_GO = "sua", 4, 8


def _after_keeping(state: int, code: int) -> int | None:
    """The state after a turn is kept as it is, or None if its role may not follow."""
    role = code % 4 + 1
    return role if role == NEXT[state] or (role == SYSTEM and state == NOTHING) else None


def _edits(state: int, code: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for what can be done with a turn, in the order of the letters."""
    found = [("D", DELETE, state)]
    if code < MUST_GO:
        extra, kept = code // CUT_OFF, _after_keeping(state, code)
        if kept is not None:
            found.append(("K", KEEP + extra, kept))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


EDIT = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("edit", T.StringType()), T.StructField("role", T.StringType())])
EDITS = [[_edits(state, code) for state in range(4)] for code in range(MUST_GO + 1)]


def _costs(codes: list[int], after: list[int]) -> list[list[int]]:
    """For each turn, and behind the last one, the least cost of the rest from each state on."""
    found = [after]
    for code in reversed(codes):
        best = [min(cost + after[state] for _, cost, state in options) for options in EDITS[code]]
        for _ in range(3):  # turns inserted before this one
            best = [min(cost, INSERT + best[NEXT[state]]) for state, cost in enumerate(best)]
        found.append(after := best)
    return found[::-1]


def _trace(codes: list[int], after: list[int], state: int, last: bool) -> tuple[int, list[tuple[int, str, str | None]]]:
    """The state behind the chunk, and its cheapest edits (turn, edit, new role), the least by their letters."""
    costs, edits, i = _costs(codes, after), [], 0
    while i < len(codes) or (last and costs[i][state]):
        left = costs[i][state]
        options = [("I", INSERT + costs[i][NEXT[state]], NEXT[state])]
        if i < len(codes):
            options += [(edit, cost + costs[i + 1][to], to) for edit, cost, to in EDITS[codes[i]][state]]
        edit, _, state = min(option for option in options if option[1] == left)
        edits.append((i, edit, SPEAKER[state] if edit in "IR" else None))
        i += edit != "I"
    return state, edits


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _before(codes: pd.Series, after: pd.Series) -> pd.Series:
    """The chunk's costs at its beginning, less the smallest of them."""

    def run(codes, after) -> list[int]:
        first = _costs(list(codes), list(after))[0]
        return [cost - min(first) for cost in first]

    return pd.Series([None if c is None else run(c, a) for c, a in zip(codes, after, strict=True)])


@F.pandas_udf(T.IntegerType())
def _leave(codes: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    """The state behind the chunk."""
    rows = zip(codes, after, state, strict=True)
    return pd.Series([None if c is None else _trace(list(c), list(a), int(s), False)[0] for c, a, s in rows], dtype="Int32")


@F.pandas_udf(T.ArrayType(EDIT))
def _script(codes: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    rows = zip(codes, after, state, last, strict=True)
    return pd.Series([
        [{"row": i, "edit": edit, "role": role} for i, edit, role in _trace(list(c), list(a), int(s), end)[1]] for c, a, s, end in rows
    ])


def _settle(chunks: DataFrame, given: str, found: str, neighbour: Column, run: Callable[[Column], Column]) -> DataFrame:
    """Take chunks again until each was ``given`` what its neighbour ``found``.

    ``run`` computes ``found`` for the codes it is passed.  Each pass settles
    one more chunk of a conversation at least, and mostly all of them.
    """
    while True:
        chunks = chunks.withColumn("wanted", neighbour)
        stale = F.col("wanted") != F.col(given)
        if chunks.where(stale).isEmpty():
            return chunks.drop("wanted")
        again = chunks.withColumn("stale", stale).withColumn(given, F.col("wanted"))
        chunks = cut(again.withColumn(found, F.coalesce(run(F.when(F.col("stale"), F.col("codes"))), F.col(found))).drop("wanted", "stale"))


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with their ``place``, a number that rises with conversation and turn."""
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    return cut(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))


def _with_faults(ordered: DataFrame) -> DataFrame:
    """Add each turn's first fault, or null."""
    said = ["conv_id", "role", F.sha2("text", 256)]
    first = ordered.groupBy(*said).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    end = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(end == "", BLANK).when(F.col("new").isNull(), DUPLICATE).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    return ordered.join(first, "place", "left").withColumn("fault", fault).drop("new")


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), one row for each.

    Edits are K (keep), R (give the turn to the user or the assistant), D
    (delete) and I (insert a turn without text).  They are the cheapest that
    make the conversation sound; among equally cheap ones, the first by their
    letters.  Blank turns and those that repeat an earlier role and text must
    go.  ``chunk`` and ``step`` order the edits of a conversation; ``role``
    and ``text`` are those of the repaired turn, ``was`` is the role before,
    and ``fault`` the turn's first fault (blank, duplicate or truncated).

    Turns are taken by number, null first, and then by role and text.  A null
    role or text counts as one space, a null conv_id as a conversation.  A
    long conversation is spread over tasks.
    """
    faults = cut(_with_faults(_ordered(turns)))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1))), F.lit(0))
    initial = F.when(initial == 0, len(INITIALS)).otherwise(initial - 1)
    code = F.when(F.col("fault").isin(BLANK, DUPLICATE), MUST_GO).otherwise(initial + F.when(F.col("fault") == TRUNCATED, CUT_OFF).otherwise(0))
    rows = F.array_sort(F.collect_list(F.struct("place", code.cast("int").alias("code"))))
    chunks = (
        faults.groupBy("conv_id", F.floor(F.col("place") / CHUNK).alias("chunk"))
        .agg(rows.alias("rows"))
        .select("conv_id", "chunk", F.col("rows")[0]["place"].alias("start"), F.col("rows.code").alias("codes"))
    )
    order = Window.partitionBy("conv_id").orderBy("chunk")
    end, guess = F.array(*map(F.lit, END)), F.array(*[F.lit(0)] * 4)
    last = F.lead("chunk").over(order).isNull()
    chunks = chunks.withColumn("last", last).withColumn("after", F.when(F.col("last"), end).otherwise(guess))
    chunks = cut(chunks.withColumn("before", _before("codes", "after")))
    chunks = _settle(chunks, "after", "before", F.coalesce(F.lead("before").over(order), end), lambda codes: _before(codes, "after"))
    first = F.lag("chunk").over(order).isNull()
    chunks = chunks.withColumn("state", F.when(first, NOTHING).otherwise(ASSISTANT))
    chunks = cut(chunks.withColumn("leaves", _leave(F.when(~F.col("last"), F.col("codes")), "after", "state")))
    chunks = _settle(chunks, "state", "leaves", F.coalesce(F.lag("leaves").over(order), F.lit(NOTHING)), lambda codes: _leave(codes, "after", "state"))
    script = chunks.select("conv_id", "chunk", "start", F.posexplode(_script("codes", "after", "state", "last")).alias("step", "edit"))
    edits = cut(script.select("conv_id", "chunk", "step", (F.col("start") + F.col("edit.row")).alias("place"), "edit.edit", "edit.role"))
    inserted = edits.where("edit = 'I'").select("conv_id", "chunk", "step", "edit", "role", F.lit("").alias("text"))
    others = edits.where("edit != 'I'").drop("conv_id").withColumnRenamed("role", "given").join(faults, "place")
    return others.select(
        "conv_id", "chunk", "step", "edit", F.coalesce("given", "role").alias("role"), "text", "turn", F.col("role").alias("was"), "fault"
    ).unionByName(inserted, allowMissingColumns=True)


SUMMARY = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


class _Summary:
    """Counts and digest of one conversation, fed with its edits in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0)
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.lines = 0
        self.turn: int | None = None
        self.initial: str | None = None

    def add(self, edit: str, role: str, text: str, turn: int | None, was: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COSTS[edit] + (fault == TRUNCATED and edit != "D")
        if edit != "D":
            self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
            self.lines += 1
        if edit == "I":
            return
        if fault:
            self.counts[fault] += 1
        if self.initial is not None:
            self.counts["illegal"] += self.initial + was[:1] not in ("su", "ua", "au")
        self.initial = was[:1]
        if turn is not None:
            if self.turn is not None and turn > self.turn:
                self.counts["gaps"] += turn - self.turn - 1
            self.turn = turn

    def row(self) -> list:
        return [*self.counts.values(), "".join(self.audit), self.digest.hexdigest()]


def summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: its faults, what the repair costs and does, and the result's digest.

    gaps counts missing turn numbers, illegal the neighbours whose roles may
    not follow each other.  audit holds the letters of the edits;
    repaired_sha256 is taken over the lines ``role:text``.  A digest needs its
    text in order, so a task streams through the conversations it is given and holds
    the text of some turns at a time.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "chunk", "step"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, summary = None, None
        for batch in batches:
            done: list[list] = []
            for conv, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if summary is None or conv != now:
                    if summary:
                        done.append([now, *summary.row()])
                    now, summary = conv, _Summary()
                summary.add(*edit)
            yield rows(batch.schema.field(0).type, done)
        if summary:
            yield rows(batch.schema.field(0).type, [[now, *summary.row()]])

    def rows(kind: pa.DataType, found: list[list]) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        names = ["conv_id", *(column.split()[0] for column in SUMMARY.split(", "))]
        columns = zip(*found, strict=True) if found else [[]] * len(kinds)
        return pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

    dealt = edits.repartition("conv_id").sortWithinPartitions(*order)
    return dealt.select("conv_id", "edit", "role", "text", "turn", "was", "fault").mapInArrow(run, f"conv_id {kind}, {SUMMARY}")


def report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The summary of each conversation that ``conversations`` names in conv_id; those without turns have zeros."""
    found = summaries(repair(turns))
    named = conversations.select(F.col("conv_id").alias("named")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in found.columns[1:7]]
    return named.join(found, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("named").alias("conv_id"),
        *counts,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
