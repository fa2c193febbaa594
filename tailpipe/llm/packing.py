"""Packing documents into training sequences of a fixed length.

Each document is encoded and closed with an end token. Whole sequences are cut
off long documents; what remains of every document is distributed over windows
by Karmarkar-Karp multiway differencing: partial partitions whose imbalances
are opposed are merged, largest imbalance first, until one partition with
nearly equal windows is left. When its fullest window exceeds the capacity, the
number of windows rises and the differencing is repeated.

Remainders are dealt to groups of about 1,500 by hash, so that no group grows
with the corpus or with one source, and each group is packed on its own.
"""

from __future__ import annotations

import heapq
import math
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.llm.tokenizing import TextEncoder, Vocabulary
from tailpipe.llm.workers import tidy
from tailpipe.plans.materialize import materialize

#: Remainders packed together, on average. More make windows fuller, at a cost that grows with the square.
GROUP_PIECES = 1500


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Distribute items over ``windows`` windows with nearly equal sums; returns the items' indices.

    A partial partition is a list of (sum, items) from the fullest window down,
    without its empty windows. Items are nested pairs, unfolded at the end.
    """
    if not sizes:
        return []
    heap = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    ties = len(sizes)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        # The fullest windows of one meet the emptiest of the other.
        shared = max(0, len(a) + len(b) - windows)
        both = [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[len(a) - shared :], reversed(b[len(b) - shared :]))]
        merged = sorted(a[: len(a) - shared] + both + b[: len(b) - shared], key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], ties, merged))
        ties += 1
    found = []
    for _, tree in heap[0][2]:
        items, stack = [], [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            else:
                items.append(node)
        found.append(sorted(items))
    return found


def pack_group(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``, as few as the differencing allows."""
    windows = max(1, math.ceil(sum(sizes) / capacity))
    while True:
        found = difference(sizes, windows)
        over = sum(max(0, sum(sizes[i] for i in w) - capacity) for w in found)
        if not over:
            return found
        windows += max(1, over // capacity)


def _cut(vocabulary: Vocabulary, capacity: int, piece: int, end_id: int):
    """Pieces of each document: whole sequences first, then the rest in pieces of at most ``piece`` tokens."""
    end = end_id.to_bytes(4, "little")

    @tidy
    def run(batches):
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py()) + end
                n = len(ids) // 4
                whole = n - n % capacity
                for start in [*range(0, whole, capacity), *range(whole, n, piece)]:
                    length = min(capacity if start < whole else piece, n - start)
                    rows.append((doc, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), n))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch(
                [pa.array(columns[0], batch.column(0).type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return run


def _place(capacity: int):
    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(c, "ascending") for c in ("doc", "start", "length", "ids_crc32")])
        lengths = pieces["length"].to_pylist()
        window, offset = [0] * len(lengths), [0] * len(lengths)
        for w, items in enumerate(pack_group(lengths, capacity)):
            at = 0
            for i in items:
                window[i], offset[i] = w, at
                at += lengths[i]
        return pieces.append_column("window", pa.array(window, pa.int64())).append_column(
            "offset", pa.array(offset, pa.int64())
        )

    return run


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    end_id: int = 1,
    piece: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all documents; returns one row per piece.

    ``start`` and ``length`` are the piece's tokens within its document (of
    ``doc_tokens`` tokens, the end token included), ``ids_crc32`` the checksum
    of its ids as unsigned little-endian 32-bit integers, ``sequence_id`` its
    sequence and ``offset`` its place there. Offsets of a sequence have no gaps.
    ``piece`` is the longest piece of a remainder; smaller pieces pack tighter
    and cut more documents (default: a quarter of the capacity).

    A null or empty text is one end token. Repeated rows are packed once each;
    rows without an id are packed too. An empty table gives an empty result.
    Other columns of the input are ignored.
    """
    id_type = documents.schema[id_column].dataType
    pieces_schema = T.StructType(
        [T.StructField("doc", id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")]
    )
    pieces = materialize(
        documents.select(F.col(id_column), F.col(text_column)).mapInArrow(
            _cut(vocabulary, capacity, piece or capacity // 4, end_id), pieces_schema
        ).withColumn("place", F.monotonically_increasing_id())
    )
    rest = pieces.filter(F.col("length") < capacity)
    groups = max(1, math.ceil(rest.count() / GROUP_PIECES))
    # The place tells equal rows apart, so that any number of them spreads over all groups.
    dealt = rest.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups))).drop("place")
    placed_schema = T.StructType([*dealt.schema.fields, *(T.StructField(c, T.LongType()) for c in ("window", "offset"))])
    placed = dealt.groupBy("group").applyInArrow(_place(capacity), placed_schema)
    # Groups number their windows from 0; a group has fewer windows than pieces.
    small = placed.withColumn("sequence_id", F.col("group") + F.col("window") * F.lit(groups))
    whole = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("place"), "offset": F.lit(0).cast("long")}
    )
    columns = [F.col("doc").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return small.select(*columns).unionByName(whole.select(*columns))
