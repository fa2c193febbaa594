"""Ranked lexical search by hashed sketches of maxima.

A term's impact on a document grows with its occurrences and falls with the
document's length and with the number of documents that hold the term. Each
document's impacts fold into a sketch: terms are hashed to buckets, and a bucket
keeps the largest impact in it. What a query finds in the buckets of its terms
adds up to an upper bound of its score. One product of matrices gives the bounds
of many documents for many queries; documents are then scored exactly from the
highest bound down, until no bound reaches the last score of the list.

Each task keeps its own best documents of every query, so only those are shuffled,
and no pair of query and document leaves a task without a score worth ranking.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of terms: letters, digits and everything beyond ASCII, A-Z as a-z; other bytes part terms.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

BUCKETS = 1024
#: Documents whose sketches are held at once.
BLOCK_DOCUMENTS = 2048
#: Queries answered in one pass over the documents, on average.
BLOCK_QUERIES = 2000


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(FOLDED).split()


def _occurrences(numbers: dict[bytes, int]):
    """Length of each document that has terms, and how often it holds each of the queries' terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, held, times = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                found = terms(text.as_py())
                if found:
                    counts = Counter(found)
                    common = counts.keys() & numbers.keys()
                    rows.append(i)
                    lengths.append(len(found))
                    held.append([numbers[t] for t in common])
                    times.append([counts[t] for t in common])
            yield pa.record_batch(
                [batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()),
                 pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc", "n", "terms", "times"],
            )

    return run


@dataclass(frozen=True)
class Queries:
    """Terms of a block of queries: per query the numbers of its terms and how often it has each."""

    held: list[np.ndarray]
    times: list[np.ndarray]
    weights: np.ndarray
    buckets: np.ndarray
    documents: int
    words: int

    def lookups(self) -> np.ndarray:
        """How often each query looks at each bucket."""
        found = np.zeros((BUCKETS, len(self.held)))
        for q, (held, times) in enumerate(zip(self.held, self.times)):
            np.add.at(found[:, q], self.buckets[held], times)
        return found


class _Block:
    """Impacts of the queries' terms on a block of documents."""

    def __init__(self, queries: Queries, n: np.ndarray, ends: np.ndarray, held: np.ndarray, times: np.ndarray):
        self.sizes, self.starts, self.held, self.count = np.diff(ends, prepend=0), ends - np.diff(ends, prepend=0), held, len(n)
        length = 100 - 25 + (25 * n * queries.documents) // queries.words
        self.row = np.repeat(np.arange(self.count), self.sizes)
        self.impacts = queries.weights[held] * ((1_000_000_000 * times) // (1000 * times + 12 * length[self.row]))

    def sketches(self, buckets: np.ndarray) -> np.ndarray:
        """The largest impact in each bucket of each document."""
        sketch = np.zeros(self.count * BUCKETS)
        np.maximum.at(sketch, self.row * BUCKETS + buckets[self.held], self.impacts.astype(np.float64))
        return sketch.reshape(self.count, BUCKETS)

    def scores(self, rows: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows``, all of which hold terms; ``asked`` has the query's count of each term."""
        sizes = self.sizes[rows]
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - first, sizes)
        return np.add.reduceat(self.impacts[places] * asked[self.held[places]], first)


def _best(queries: Queries, k: int):
    """The ``k`` best documents of each query in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups, asked = queries.lookups(), np.zeros(len(queries.weights), np.int64)
        best = [(np.empty(0, np.int64), pa.array([], pa.int64())) for _ in queries.held]
        kind = None
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_DOCUMENTS):
                batch = whole.slice(at, BLOCK_DOCUMENTS)
                docs, held, times = (batch.column(c) for c in ("doc", "terms", "times"))
                if kind is None:
                    kind, best = docs.type, [(scores, pa.array([], docs.type)) for scores, _ in best]
                ends = np.cumsum(held.value_lengths().to_numpy())
                block = _Block(queries, batch.column("n").to_numpy(), ends, held.flatten().to_numpy(), times.flatten().to_numpy())
                bounds = block.sketches(queries.buckets) @ lookups
                for q in range(len(queries.held)):
                    asked[queries.held[q]] = queries.times[q]
                    best[q] = _search(block, bounds[:, q], asked, docs, *best[q], k)
                    asked[queries.held[q]] = 0
        if kind is not None:
            sizes = [len(scores) for scores, _ in best]
            yield pa.record_batch(
                [pa.array(np.repeat(np.arange(len(best)), sizes), pa.int64()), pa.concat_arrays([d for _, d in best]),
                 pa.array(np.concatenate([s for s, _ in best]), pa.int64())],
                ["query", "doc", "score"],
            )

    return run


def _search(block: _Block, bounds: np.ndarray, asked: np.ndarray, docs: pa.Array, scores: np.ndarray, kept: pa.Array, k: int):
    """Score documents from the highest bound down until the bounds fall below the ``k``-th score."""
    least = scores[k - 1] if len(scores) >= k else 1
    open_ = np.flatnonzero(bounds >= least)
    open_ = open_[np.argsort(-bounds[open_], kind="stable")]
    at, size = 0, 2 * k
    while at < len(open_) and bounds[open_[at]] >= least:
        rows = open_[at : at + size]
        at, size = at + size, 2 * size
        found = block.scores(rows, asked)
        good = found >= least
        if good.any():
            scores, kept = np.concatenate([scores, found[good]]), pa.concat_arrays([kept, docs.take(pa.array(rows[good]))])
            order = pa.table({"score": scores, "doc": kept, "at": np.arange(len(scores))}).sort_by([("score", "descending"), ("doc", "ascending")])
            first = order["at"].to_numpy()[:k]
            scores, kept = scores[first], kept.take(pa.array(first))
            least = scores[k - 1] if len(scores) >= k else 1
    return scores, kept


def _search_block(documents: DataFrame, asked: list, work_dir: str, k: int) -> DataFrame:
    """The best documents of the queries ``asked``, whose numbers are their places in the list."""
    spark = documents.sparkSession
    counts = [Counter(terms(text)) for text in asked]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    doc = documents.schema["doc"].dataType.simpleString()
    schema = f"doc {doc}, n bigint, terms array<int>, times array<bigint>"
    documents.mapInArrow(_occurrences(numbers), schema).write.parquet(work_dir)
    found = spark.read.schema(schema).parquet(work_dir)
    totals = found.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    queries = Queries(
        held=[np.array([numbers[t] for t in c], np.int64) for c in counts],
        times=[np.array(list(c.values()), np.int64) for c in counts],
        weights=np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * int(df) + 1))) for df in holding], np.int64),
        buckets=np.array([zlib.crc32(t) % BUCKETS for t in numbers], np.int64),
        documents=totals[0], words=totals[1],
    )
    named = found.filter(F.col("doc").isNotNull() & (F.size("terms") > 0))
    return named.mapInArrow(_best(queries, k), f"query bigint, doc {doc}, score bigint")


def search(
    documents: DataFrame, queries: DataFrame, work_dir: str, k: int = 20,
    id_column: str = "doc_id", text_column: str = "text", query_column: str = "item_id", query_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores for each query, equal scores by ascending id.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased. With N documents that have terms, L terms in them, n terms in a
    document and df documents that hold a term, a term weighs
    ``floor(1000 ln((2N + 2) / (2df + 1)))`` and a document has the length
    ``75 + 25nN div L``. The score adds up weight times
    ``10^9 tf div (1000 tf + 12 length)`` over the query's terms, repeats included.

    Returns ``query_column``, ``rank`` from 1, ``id_column`` and ``score``, which is
    above 0. Null and empty texts have no terms: such queries find nothing.
    Documents without an id count in the statistics but cannot be returned.
    Repeated documents are ranked each; repeated queries are answered once, those
    that share an id but not a text each. Other columns are ignored. Queries are
    taken in blocks of about 2,000, each in one pass over the texts.
    ``work_dir`` is a new folder on storage that all executors share.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("binary").alias("text"))
    asked = queries.select(F.col(query_column).alias("asked"), F.coalesce(F.col(query_text_column), F.lit("")).cast("binary").alias("text")).distinct()
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    best = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("asked", "text"), F.lit(blocks)) == block).orderBy("asked", "text").collect()
        ids = spark.createDataFrame([(i, r.asked) for i, r in enumerate(rows)], f"number bigint, asked {asked.schema['asked'].dataType.simpleString()}")
        found = _search_block(documents, [bytes(r.text) for r in rows], f"{work_dir.rstrip('/')}/block={block}", k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        named = ranked.join(F.broadcast(ids), F.col("query") == F.col("number")).select(
            F.col("asked").alias(query_column), "rank", F.col("doc").alias(id_column), "score"
        )
        best = named if best is None else best.unionByName(named)
    return best
