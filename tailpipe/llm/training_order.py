"""Token sequences in training order, as shards with a fixed stride.

A training run reads sequences in a random order that must be the same when it
resumes. Sorting by random numbers would need them stored; a keyed permutation
does not. Sequences are numbered 0 to N - 1 and a Feistel network over the next
power of four, walked until it lands below N, sends each number to its slot.
Every slot is used once, and the key alone fixes the order.

A shard holds a run of slots as one block of bytes; slot ``s`` begins at
``(s - first_slot) * stride``. Shards are written by ranges of slots, so a reader
that resumes at any slot opens the files from there on and skips to it.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema

from tailpipe.llm.tokenizing import TextEncoder, Vocabulary

ROUNDS = 4
#: Most files that shards are written to; beyond, files grow.
MOST_FILES = 20_000
#: Sequences that a task hands to Spark at once; more where one document has more.
HANDED_OVER = 2048
#: Each shard is a row group and a page of its own, so that tasks write and read one at a time;
#: by default pages are closed after 100 rows at the earliest.
SHARD_FILES = {
    "compression": "zstd",
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary#tokens": "false",
    "parquet.column.statistics.enabled#tokens": "false",
}


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Slots of the sequences ``index``: a permutation of 0 to n - 1 that depends on ``key`` only."""
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)

    def once(x):
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    slots = once(index.astype(np.uint64))
    while (outside := slots >= n).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def _sequences(vocabulary: Vocabulary, length: int, end_id: int, width: int):
    """Fixed-length sequences of each document, numbered within the task."""

    def run(batches):
        encoder, task, at = TextEncoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            held, counts, waiting = [], [], 0
            for row, text in enumerate(batch.column(1), 1):
                ids = np.frombuffer(encoder.ids(text.as_py()), np.uint32)
                count = len(ids) // length + 1
                padded = np.full(count * length, end_id, f"<u{width}")
                padded[: len(ids)] = ids
                held.append(padded)
                counts.append(count)
                waiting += count
                if waiting < HANDED_OVER and row < len(batch):
                    continue
                docs = batch.column(0)[row - len(counts) : row]
                before = np.cumsum(counts) - counts
                tokens = pa.py_buffer(np.concatenate(held))
                yield pa.record_batch(
                    [
                        pa.array(np.full(waiting, task, np.int32)),
                        pa.array(np.arange(at, at + waiting)),
                        docs.take(pa.array(np.repeat(np.arange(len(docs)), counts))),
                        pa.array((np.arange(waiting) - np.repeat(before, counts)) * length),
                        pa.Array.from_buffers(pa.binary(length * width), waiting, [None, tokens]).cast(pa.binary()),
                    ],
                    ["task", "place", "doc", "start", "tokens"],
                )
                at += waiting
                held, counts, waiting = [], [], 0

    return run


def _join_blocks(shard_sequences: int, schema: pa.Schema):
    """Rows sorted by slot to one row per shard; holds one shard at a time."""

    def shard(rows: pa.Table) -> pa.RecordBatch:
        first = rows["slot"][0].as_py()
        return pa.record_batch(
            [
                pa.array([first // shard_sequences], pa.int64()),
                pa.array([first], pa.int64()),
                pa.array([len(rows)], pa.int64()),
                pa.array([rows["doc"].to_pylist()], schema.field("docs").type),
                pa.array([rows["start"].to_pylist()], pa.list_(pa.int64())),
                pa.array([b"".join(rows["tokens"].to_pylist())], pa.binary()),
                pa.array([rows["ends_before"][0].as_py()], pa.int64()),
            ],
            schema=schema,
        )

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while len(batch):
                # Slots have no gaps, so the rows left of a shard follow from the first one's slot.
                rest = shard_sequences - batch["slot"][0].as_py() % shard_sequences
                held.append(batch[:rest])
                batch = batch[rest:]
                if held[-1]["slot"][-1].as_py() % shard_sequences == shard_sequences - 1:
                    yield shard(pa.Table.from_batches(held))
                    held = []
        if held:
            yield shard(pa.Table.from_batches(held))

    return run


def training_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    work_dir: str,
    key: int = 0,
    length: int = 512,
    end_id: int = 50256,
    width: int = 2,
    shard_sequences: int = 2048,
    file_shards: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Shards of all documents' sequences in the order that ``key`` fixes.

    Each document is encoded, closed with ``end_id`` and cut into sequences of
    ``length`` tokens; the last is filled up with ``end_id``. Tokens are unsigned
    little-endian integers of ``width`` bytes. Shards are written to the folder
    ``shards`` of ``work_dir``, a new folder on storage that all executors share,
    and returned as read from there, one row each: ``shard``, ``first_slot``,
    ``sequences``, the document and the first token of each sequence (``docs``,
    ``starts``), the block ``tokens``, and ``ends_before``, the slot after the
    last one of its file. Later sessions read the same folder with Spark.

    A task writes the shards of one range of slots, in order, to a folder of
    their own: ``file_shards`` of them, fewer if some cores had none to write,
    and more if there would be over ``MOST_FILES`` files.

    Null and empty texts give one sequence of end tokens, repeated rows one set
    of sequences each, an empty table no shard.
    """
    spark = documents.sparkSession
    encoded = os.path.join(work_dir, "sequences")
    schema = T.StructType(
        [
            T.StructField("task", T.IntegerType()),
            T.StructField("place", T.LongType()),
            T.StructField("doc", documents.schema[id_column].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("tokens", T.BinaryType()),
        ]
    )
    documents.select(F.col(id_column), F.col(text_column)).mapInArrow(
        _sequences(vocabulary, length, end_id, width), schema
    ).write.option("compression", "zstd").parquet(encoded)
    sequences = spark.read.schema(schema).parquet(encoded)
    # One row per task of the encoding stage.
    before, n = {}, 0
    for task, count in sorted(sequences.groupBy("task").count().collect()):
        before[task] = n
        n += count
    firsts = spark.createDataFrame(list(before.items()), "of int, first bigint")

    count = math.ceil(n / shard_sequences)
    most = min(file_shards, math.ceil(count / spark.sparkContext.defaultParallelism))
    range_slots = shard_sequences * max(1, most, math.ceil(count / MOST_FILES))

    @pandas_udf("bigint")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), n, key))

    placed = (
        sequences.join(F.broadcast(firsts), F.col("task") == F.col("of"))
        .select(slot(F.col("first") + F.col("place")).alias("slot"), "doc", "start", "tokens")
        .withColumn("range", F.floor(F.col("slot") / range_slots).cast("int"))
        .withColumn("ends_before", (F.col("range") + 1) * F.lit(range_slots).cast("long"))
    )
    out = T.StructType(
        [T.StructField(c, T.LongType()) for c in ("shard", "first_slot", "sequences")]
        + [T.StructField("docs", T.ArrayType(schema["doc"].dataType)), T.StructField("starts", T.ArrayType(T.LongType()))]
        + [T.StructField("tokens", T.BinaryType()), T.StructField("ends_before", T.LongType())]
    )
    shards = os.path.join(work_dir, "shards")
    (
        placed.repartitionById(max(1, math.ceil(n / range_slots)), "range")
        .sortWithinPartitions("slot")
        .mapInArrow(_join_blocks(shard_sequences, to_arrow_schema(out)), out)
        .write.options(**SHARD_FILES)
        .partitionBy("ends_before")
        .parquet(shards)
    )
    return spark.read.schema(out).parquet(shards)


def read_from(shards: DataFrame, slot: int, length: int = 512, width: int = 2) -> DataFrame:
    """Sequences from ``slot`` on, one row each (``slot``, ``tokens``), in training order.

    Only files that hold such sequences are opened.
    """
    place = F.explode(F.sequence(F.lit(0).cast("long"), F.col("sequences") - 1))
    stride = length * width
    return (
        shards.filter((F.col("ends_before") > slot) & (F.col("first_slot") + F.col("sequences") > slot))
        .select("first_slot", "tokens", place.alias("place"))
        .select(
            (F.col("first_slot") + F.col("place")).alias("slot"),
            F.substring("tokens", (F.col("place") * stride + 1).cast("int"), F.lit(stride)).alias("tokens"),
        )
        .filter(F.col("slot") >= slot)
        .orderBy("slot")
    )
