"""Repair of damaged conversations by weighted interval parsing.

A sound conversation is an optional system turn and then pairs of a user turn
and an answer, or nothing at all. Damaged ones are mended by the cheapest edits:
each turn is kept, given the other role or deleted, and empty turns are inserted.

The grammar is in Chomsky normal form. Its symbols are pairs (p, q) of places in
a sound conversation and derive the turns that lead from p to q; the rules are
(p, q) -> (p, r) (r, q) and (p, q) -> turn. The chart has a cell for each span of
turns, which holds the least (cost, audit) of every symbol; the audit names the
edits by their initials. Cells are closed under insertion: each also allows for
turns inserted at both ends. They are combined bottom-up by span length. As any
turn may stand at any place, every division of a span gives the same cell, so
spans of 1, 2, 4 ... turns are enough, and a long conversation is parsed in
parts by many tasks.

Of equal costs the audit that comes first in ASCII order wins. No audit of a span
begins another one of the same cost (it would have to go on with insertions,
which cost), so the least audits of two spans together are the least of both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places: at the start, after the system turn, after a user turn, after an answer. Where each role leads.
LEADS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
NAMES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Turns parsed by one task before the parts of a conversation are put together.
PART_TURNS = 1024

WHITE_SPACE = " \t\n\x0b\x0c\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans together."""
    cell: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (start, q), (more, edits) in right.items():
            if r == start:
                found = (cost + more, audit + edits)
                if (p, q) not in cell or found < cell[p, q]:
                    cell[p, q] = found
    return cell


def _insertions() -> Cell:
    """Turns that may be inserted between two others: none, one or two lead from any place to any other."""
    one = {(p, p): (0, "") for p in range(4)} | {(p, q): (INSERT, "I") for (p, role), q in LEADS.items() if role in NAMES}
    return combine(one, one)


@lru_cache(maxsize=None)
def turn_cell(code: str) -> tuple[tuple[tuple[int, int], tuple[int, str]], ...]:
    """The cell of one turn by its code: its role's initial, a capital if it is truncated, or ``-`` if it must go."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if code != "-":
        more = TRUNCATED if code.isupper() else 0
        for (p, role), q in LEADS.items():
            if role == code.lower():
                cell[p, q] = (more, "K")
            elif role in NAMES:
                cell[p, q] = min(cell.get((p, q), (REROLE + more, "R")), (REROLE + more, "R"))
    return tuple(combine(combine(_insertions(), cell), _insertions()).items())


def parse(cells: Sequence[Cell]) -> Cell:
    """The cell of all spans together, combined by doubling their length; without spans that of an empty one."""
    cells = list(cells)
    while len(cells) > 1:
        pairs = [combine(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs) :]
    return cells[0] if cells else _insertions()


def cheapest(cell: Cell) -> tuple[int, str]:
    """The least (cost, audit) of a whole conversation."""
    return min(cell[0, end] for end in ENDS)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cell of each part of a conversation."""
    for batch in batches:
        cells = [parse([dict(turn_cell(c)) for c in codes]) for codes in batch.column("codes").to_pylist()]
        rows = [[{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cell.items()] for cell in cells]
        yield batch.set_column(batch.schema.get_field_index("codes"), "cell", pa.array(rows, CELL))


CELL = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
CELL_TYPE = "array<struct<p: int, q: int, cost: bigint, audit: string>>"


def _wholes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of each conversation from the cells of its parts."""
    for batch in batches:
        found = [
            cheapest(parse([{(x["p"], x["q"]): (x["cost"], x["audit"]) for x in cell} for cell in cells]))
            for cells in batch.column("cells").to_pylist()
        ]
        yield pa.record_batch(
            [*(batch.column(c) for c in batch.schema.names if c != "cells"), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found])],
            names=[*(c for c in batch.schema.names if c != "cells"), "cost", "audit"],
        )


class _Repaired:
    """The text of one repaired conversation, of which only the digest is kept."""

    def __init__(self, audit: str):
        self.audit, self.at, self.place, self.digest, self.empty = audit, 0, 0, hashlib.sha256(), True

    def _add(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
        self.empty, self.place = False, LEADS[self.place, role[0]]

    def insert(self) -> None:
        """Insert the turns that stand next in the audit."""
        while self.audit[self.at : self.at + 1] == "I":
            self._add("assistant" if self.place == 2 else "user", "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        """Edit the next turn as the audit says."""
        self.insert()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit != "D":
            self._add(role if edit == "K" else "assistant" if self.place == 2 else "user", text)

    def hexdigest(self) -> str:
        self.insert()
        return self.digest.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of repaired conversations; each comes as its audit and then its turns in order."""
    current, head = None, None
    for batch in batches:
        done, heads = [], []
        for i, (audit, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
            if audit is None:
                current.turn(role, text)
                continue
            if current:
                done.append(current.hexdigest())
                heads.append(head)
            current, head = _Repaired(audit), batch.slice(i, 1)
        if done:
            yield _with_digests(heads, done)
    if current:
        yield _with_digests([head], [current.hexdigest()])


def _with_digests(heads: list[pa.RecordBatch], digests: list[str]) -> pa.RecordBatch:
    table = pa.Table.from_batches(heads).drop_columns(["turn", "role", "text"]).combine_chunks()
    return table.append_column("repaired_sha256", pa.array(digests, pa.string())).to_batches()[0]


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _coded(turns: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Each turn with its place, its first fault and its code."""
    in_order = Window.partitionBy("conv").orderBy(*order)
    same = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    said, initial = F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.substring("role", 1, 1)
    fault = (
        F.when(said == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    before, number = F.lag(initial).over(in_order), F.lag("turn").over(in_order)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return turns.select(
        "conv", "turn", (F.row_number().over(in_order) - 1).alias("place"), fault.alias("fault"), code.alias("initial"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(number)).alias("new_number"),
    ).withColumn(
        "code", F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    )


def _joined(parts: Column, field: str) -> Column:
    """A field of collected structs in the order of their first field."""
    return F.transform(F.array_sort(parts), lambda x: x[field])


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None,
    id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    Turns are taken by ``turn_column``, null first; turns that share a number by
    role and text. A turn's first fault counts: ``blank`` (white space only),
    ``duplicate`` (the same role and text came earlier) or ``truncated`` (the last
    character is not a full stop, exclamation or question mark). Blank and
    duplicate turns have to go; truncated ones cost 3 if they stay. Deleting
    costs 4, another role or an inserted empty turn 3.

    Returns one row per conversation: ``id_column``, ``gaps`` (missing numbers
    between the first and the last turn), the numbers of ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` turns (out of turn after the one
    before), ``cost``, ``audit`` (initials of Keep, Rerole, Delete and Insert in
    order) and ``repaired_sha256`` of the repaired lines ``role:text``.
    ``conversations`` may name ids that must have a row even without turns:
    zeros, an empty audit and the digest of an empty text.

    A null text or role is empty, a null id is a conversation of its own,
    repeated rows are duplicates, an empty table gives no rows, and other columns
    are ignored. Texts stream through a task in order and are never gathered.
    """
    turns = turns.select(
        F.col(id_column).alias("conv"), F.col(turn_column).cast("bigint").alias("turn"),
        F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    coded = _coded(turns, order)
    part = F.floor(F.col("place") / PART_TURNS)
    parts = coded.groupBy("conv", part.alias("part")).agg(
        F.array_join(_joined(F.collect_list(F.struct("place", "code")), "code"), "").alias("codes"),
        F.min("turn").alias("first"), F.max("turn").alias("last"),
        *(F.count_if(F.col("fault") == x).alias(x) for x in COUNTS[1:4]), F.count_if("illegal").alias("illegal"),
        F.count_if("new_number").alias("numbers"),
    )
    kind = turns.select("conv").schema["conv"].dataType.simpleString()
    sums = ("numbers", *COUNTS[1:])
    before = ", ".join(f"{x} bigint" for x in ("part", "first", "last", *sums))
    after = ", ".join(f"{x} bigint" for x in (*COUNTS, "cost"))
    parts = parts.select("conv", "part", "first", "last", *sums, "codes").mapInArrow(_parts, f"conv {kind}, {before}, cell {CELL_TYPE}")
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0))
    found = parts.groupBy("conv").agg(
        gaps.alias("gaps"), *(F.sum(x).alias(x) for x in COUNTS[1:]), _joined(F.collect_list(F.struct("part", "cell")), "cell").alias("cells")
    ).mapInArrow(_wholes, f"conv {kind}, {after}, audit string")
    if conversations is not None:
        ids = conversations.select(F.col(id_column).alias("named")).distinct()
        found = ids.join(found, F.col("named").eqNullSafe(F.col("conv")), "left").select(
            F.col("named").alias("conv"), *(F.coalesce(x, F.lit(0)).alias(x) for x in (*COUNTS, "cost")), F.coalesce("audit", F.lit("")).alias("audit")
        )
    both = found.unionByName(turns, allowMissingColumns=True)
    streamed = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *order)
    repaired = streamed.mapInArrow(_digests, f"conv {kind}, {after}, audit string, repaired_sha256 string")
    return repaired.withColumnRenamed("conv", id_column)
