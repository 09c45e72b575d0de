"""Repair of conversations whose turns were lost, emptied, cut off, repeated or given a wrong role."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII white space, which no message consists of.
SPACE = " \t\n\x0b\f\r"

#: Costs of the edits. A turn that is cut off and not deleted adds CUT_OFF.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: A conversation is an optional system message, then pairs of user and assistant. The steps between these points:
START, ASKED_FOR, ASKED, ANSWERED = range(4)
GRAMMAR = {
    (START, "s"): ASKED_FOR,
    (START, "u"): ASKED,
    (ASKED_FOR, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

#: Turns of a span that one call parses; longer conversations are parsed in several spans, which are then joined.
SPAN = 512

#: For each pair of points between which a span can lead: the least cost and, at that cost, the first audit.
Cells = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together, by the rules (p, r) -> (p, q) (q, r).

    Each rule has two parts, as in a Chomsky normal form. All divisions of a span lead to the same least cost and
    audit, because its parts can end at any point of the grammar. So one division of each span is enough.
    """
    out: Cells = {}
    for (p, q), (cost, audit) in left.items():
        for (start, r), (more, rest) in right.items():
            if q == start:
                whole = (cost + more, audit + rest)
                if (p, r) not in out or whole < out[p, r]:
                    out[p, r] = whole
    return out


def _inserted() -> Cells:
    """What insertions alone can do: the closure of single ones."""
    cells: Cells = {(p, p): (0, "") for p in range(4)}
    single = {(p, q): (INSERT, "I") for (p, role), q in GRAMMAR.items() if role != "s"} | cells
    while (more := joined(cells, single)) != cells:
        cells = more
    return cells


INSERTED = _inserted()


@lru_cache(maxsize=1 << 12)
def span_cells(turns: str) -> Cells:
    """The cells of a span, from single turns upwards.

    A turn is s, u, a or x by its role's initial (x: any other), a capital if it is cut off, and - if it must go.
    """
    if len(turns) > 1:
        half = 1 << (len(turns) - 1).bit_length() - 1
        return joined(span_cells(turns[:half]), span_cells(turns[half:]))
    if not turns:
        return INSERTED
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if turns != "-":
        extra = CUT_OFF if turns.isupper() else 0
        for (p, role), q in GRAMMAR.items():
            if role == turns.lower():
                cells[p, q] = (extra, "K")
            elif role != "s":
                cells[p, q] = (extra + REROLE, "R")
    return joined(joined(INSERTED, cells), INSERTED)


def cheapest_repair(spans: list[str]) -> tuple[int, str]:
    """The least cost of a repair and the first audit at that cost: K, R, D and I for keep, rerole, delete and insert."""
    cells = [span_cells(s) for s in spans] or [INSERTED]
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)]
        cells = pairs + cells[2 * len(pairs) :]
    return min(cells[0][START, q] for q in (START, ANSWERED) if (START, q) in cells[0])


def edits(turns: str, audit: str) -> Iterator[tuple[int | None, str, str | None]]:
    """(position, edit, role) for each letter of an audit: position is null for an insertion, role for a kept turn."""
    at, place = START, 0
    for edit in audit:
        role = None
        if edit in "RI":
            role = "assistant" if at == ASKED else "user"
            at = GRAMMAR[at, role[0]]
        elif edit == "K":
            at = GRAMMAR[at, turns[place].lower()]
        place += edit != "I"
        yield (None if edit == "I" else place), edit, role


def checked_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, position, initial and fault of each turn.

    Null roles and texts count as one space. Turns are in the order of turn, nulls first; equal ones are in the
    order of role and text. fault is the first that applies: blank (no text), duplicate (an earlier turn has the
    same role and text), truncated (the text doesn't end in a full stop, an exclamation or a question mark) or null.
    Other columns are left out.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    said = F.rtrim("text", F.lit(SPACE))
    fault = F.when(said == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.withColumn("position", F.row_number().over(order)).withColumns({"initial": F.left("role", F.lit(1)), "fault": fault})


def _symbol() -> Column:
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that make it a well-formed one.

    gaps: numbers missing between the first and the last turn. blank, duplicate, truncated: turns with this fault
    (see `checked_turns`). illegal: neighbours whose roles can't follow each other. cost and audit: see
    `cheapest_repair`. steps: position, edit and role of each edit, in order. An empty table gives no rows. Rows
    without a conv_id are one conversation. Repeated rows are duplicates.
    """
    order = Window.partitionBy("conv_id").orderBy("position")
    before = F.lag("initial").over(order)
    rows = checked_turns(turns).select(
        "conv_id",
        "turn",
        "fault",
        "position",
        _symbol().alias("symbol"),
        (~F.lag("turn").over(order).eqNullSafe(F.col("turn")) & F.col("turn").isNotNull()).alias("new"),
        (before.isNotNull() & ~F.concat(before, "initial").isin("su", "ua", "au")).alias("illegal"),
    )
    count = lambda condition: F.sum(condition.cast("long"))
    faults = {f: count(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")}
    spans = rows.groupBy("conv_id", F.floor((F.col("position") - 1) / SPAN).alias("span")).agg(
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        count(F.col("new")).alias("turns"),
        *faults.values(),
        count(F.col("illegal")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("position", "symbol"))).alias("symbols"),
    )
    whole = spans.groupBy("conv_id").agg(
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(c).alias(c) for c in (*faults, "illegal")),
        F.array_sort(F.collect_list(F.struct("span", F.array_join("symbols.symbol", "").alias("symbols")))).alias("spans"),
    )
    fields = "cost long, audit string, steps array<struct<position: int, edit: string, role: string>>"

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s["symbols"] for s in row] for row in batch["spans"].to_pylist()]
            repairs = [cheapest_repair(s) for s in spans]
            steps = [[dict(zip(("position", "edit", "role"), e, strict=True)) for e in edits("".join(s), audit)] for s, (_, audit) in zip(spans, repairs, strict=True)]
            kind = pa.list_(pa.struct([("position", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))
            columns = [pa.array([c for c, _ in repairs], pa.int64()), pa.array([a for _, a in repairs], pa.string()), pa.array(steps, kind)]
            kept = [c for c in batch.schema.names if c != "spans"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], names=[*kept, "cost", "audit", "steps"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema if f.name != "spans")
    return whole.mapInArrow(plan, f"{kept}, {fields}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of `repair_plans`: conv_id, place (from 0), turn, role, text and edit.

    Inserted turns have an empty text and no number.
    """
    steps = plans.select(F.col("conv_id").alias("of"), F.posexplode("steps").alias("place", "step")).select("of", "place", "step.*").where("edit <> 'D'")
    rows = checked_turns(turns).select("conv_id", "position", "turn", F.col("role").alias("old"), "text")
    same = F.col("of").eqNullSafe(F.col("conv_id")) & (rows["position"] == steps["position"])
    return steps.join(rows, same, "left").select(
        F.col("of").alias("conv_id"), "place", "turn", F.coalesce("role", "old").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's `role:text` lines in the order of place, read in one pass of constant memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, done, kind = None, None, [], None
        for batch in batches:
            kind = batch["conv_id"].type
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if digest is not None and conv_id == conversation:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(line.encode())
            yield hashed(done, kind)
            done = []
        if digest is not None:
            yield hashed([(conversation, digest.hexdigest())], kind)

    def hashed(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([h for _, h in done], pa.string())], names=["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
