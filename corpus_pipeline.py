"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, with ``docs`` as read from Parquet
files, and returns a DataFrame. Its result
is written as Parquet to shared storage and read again by the next, so a lost
executor or a failed stage never repeats the stages before it. All stages but
the last keep all columns of the documents table, whatever their names; helper
columns take names that are free. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.jobs import TOXIC_FROM, learned_lexicon, vocabulary
from tailpipe.llm.mixing import mix
from tailpipe.llm.ngram_join import near_duplicates
from tailpipe.llm.packing import pack
from tailpipe.llm.toxicity import score
from tailpipe.plans.materialize import run_output_dir
from tailpipe.sources.tables import read_table


#: Rows that a file may hold, as a power of two; the bits above number the files.
FILE_ROWS = 36


#: Bytes of texts that go to a Python worker at once. Executors and workers hold several such batches for each task.
BATCH_BYTES = "4m"


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of ``BATCH_BYTES``.

    The setting stays in the session, because Spark runs the last part of a stage when its result is written.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that tells apart all rows, also those that share an id or have none, and the key's name.

    It is the row's place in its file, so every scan of the files gives the same keys.
    """
    key = free_name(docs, "row_key")
    paths = sorted(r.file_path for r in docs.select("_metadata.file_path").distinct().collect())
    place = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    placed = docs.withColumn(key, place).alias("d")
    files = F.broadcast(spark.createDataFrame(list(enumerate(paths)), "number bigint, path string").alias("f"))
    number = F.shiftleft("f.number", FILE_ROWS) + F.col(f"d.{key}.row")
    return placed.join(files, F.col(f"d.{key}.path") == F.col("f.path")).select(*(F.col(f"d.`{c}`") for c in docs.columns), number.alias(key)), key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; null and empty texts stay."""
    small_batches(spark)
    name = free_name(docs, "toxicity_score")
    scored = score(docs, learned_lexicon(spark, docs, data_dir), output=name)
    return scored.filter(F.col(name) < TOXIC_FROM).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, rows without an id last.

    Null and empty texts are like no other and all stay.
    """
    small_batches(spark)
    keyed, key = with_row_key(spark, docs)
    groups = near_duplicates(keyed, words=5, percent=80, id_column=key).select(F.col(key).alias("row"), "component_id")
    ids = keyed.select(F.col(key).alias("of"), "doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(ids, F.col("row") == F.col("of")).groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select(F.col("first.row").alias(key)), key, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with or without an id; repeats are repeated rows.

    Null and empty texts have no words to take and go.
    """
    keyed, key = with_row_key(spark, docs)
    taken = mix(keyed.select("doc_id", "text", "source", F.col(key).alias("row")), key_column="row").filter(F.col("copies") > 0)
    repeated = taken.select(F.col("row").alias(key), F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")).select(key)
    return keyed.join(repeated, key).select(*(F.col(f"`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens.

    Null and empty texts give their end token alone; only ``doc_id`` and ``text`` are read.
    """
    small_batches(spark)
    return pack(docs, vocabulary("word_bpe_49k.json"), capacity=2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs, out_dir = read_table(spark, data_dir, "documents"), run_output_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{out_dir}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
