"""Token counts of documents, kept in a cache of content digests.

Counting tokens is the dearest pass over a corpus, and most of a corpus has
been seen before: daily crawls repeat pages, and new versions of a dataset
share most texts with the last. Counts are therefore stored by the digest of
the content and of the tokenizer's vocabulary. A run joins its documents to
the stored counts, encodes each distinct missing text once, and appends it.

The only normalisation before the digest is null to empty text: any other
folding could change the number of tokens.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.tokenizing import TextEncoder, Vocabulary
from tailpipe.plans.materialize import materialize

CACHE_SCHEMA = "content binary, n_tokens bigint"


def _path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts, one row per content; runs at the same time may have stored a text twice."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _encode(vocabulary: Vocabulary):
    def run(batches):
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            counts = [encoder.count(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return run


def add_missing_counts(texts: DataFrame, vocabulary: Vocabulary, cache_dir: str) -> str:
    """Count each distinct text that the cache lacks and append it; returns the cache's folder.

    ``texts`` has the columns ``content`` (digest) and ``text``. Copies are
    merged before the shuffle, so a text that a third of all rows repeat costs
    one row per task.
    """
    spark, path = texts.sparkSession, os.path.join(cache_dir, f"tokenizer={vocabulary.digest}")
    missing = (
        texts.groupBy("content")
        .agg(F.first("text").alias("text"))
        .join(_stored(spark, path), "content", "left_anti")
        .mapInArrow(_encode(vocabulary), CACHE_SCHEMA)
    )
    missing.write.mode("append").parquet(path)
    return path


def token_counts(
    documents: DataFrame, vocabulary: Vocabulary, cache_dir: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """UTF-8 bytes and tokens of each document's whole text.

    Returns ``id_column``, ``n_bytes`` and ``n_tokens``, one row per input row
    (repeated rows and ids stay). Null and empty texts have 0 of both. Other
    columns of the input are ignored. ``cache_dir`` must be storage that all
    executors share.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = documents.select(
        F.col(id_column), text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content")
    )
    path = add_missing_counts(keyed.select("content", "text"), vocabulary, cache_dir)
    sized = keyed.select(id_column, F.octet_length("text").cast("long").alias("n_bytes"), "content")
    # Computed before the join: Spark splits the rows of a text with very many copies only where no aggregation shares the stage.
    counts = materialize(_stored(documents.sparkSession, path))
    return sized.join(counts, "content").select(id_column, "n_bytes", "n_tokens")
