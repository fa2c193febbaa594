"""Ready-to-run corpus jobs over a folder of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds
``documents.parquet`` and, where a job needs them, ``labels``, ``pages``,
``embeddings`` and ``benchmark``. Vocabulary files are found in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.fingerprints import compare_with_edits
from tailpipe.llm.lexical_search import search
from tailpipe.llm.mixing import mix
from tailpipe.llm.nearest import nearest_neighbours
from tailpipe.llm.ngram_join import near_duplicates
from tailpipe.llm.packing import pack
from tailpipe.llm.token_counts import token_counts
from tailpipe.llm.tokenizing import Vocabulary
from tailpipe.llm.toxicity import Lexicon, labelled_texts, learn, score
from tailpipe.llm.training_order import training_shards
from tailpipe.llm.url_filter import ListedRule, judge_urls
from tailpipe.llm.web_archive import find_captures, read_records, write_archive
from tailpipe.plans.materialize import run_output_dir
from tailpipe.sources.tables import read_table


#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def vocabulary(name: str) -> Vocabulary:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_token_counts(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    Give the same ``cache_dir`` to later runs to encode only new texts; without
    one, the run keeps its counts in a new folder beside its checkpoints.
    """
    counts = token_counts(
        read_table(spark, data_dir, "documents"),
        vocabulary("byte_bpe_50k.json"),
        cache_dir or run_output_dir(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 2,048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), capacity=2048, end_id=1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2 and 1 in turn and give 150% of all words."""
    return mix(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most_repeats=2.0).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of all, by the checksum of the id's digits."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def learned_lexicon(spark: SparkSession, documents: DataFrame, data_dir: str) -> Lexicon:
    """The toxicity lexicon of the labelled documents that are not held out."""
    return learn(labelled_texts(documents.filter(~held_out()), read_table(spark, data_dir, "labels")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a lexicon learned on the labelled ones that are not held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(documents, learned_lexicon(spark, documents, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def shards_in_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of 512 tokens, shuffled by key 0 and joined to shards."""
    return training_shards(
        read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), run_output_dir(spark, "training-order")
    )


#: Hosts and paths whose pages are taken or left without asking the learned rules.
PAGE_RULES = (
    ListedRule("allow", "com"),
    ListedRule("block", "example.com", "/en/"),
    ListedRule("allow", "www.example.com", "/en/"),
    ListedRule("block", "net", "/es/"),
    ListedRule("block", "net", "/fr/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each web page, by its address."""
    return judge_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), is_query=F.col("vec_id") % 100 == 0, k=10)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sets of four-word n-grams that are at least 85% alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85)


def passages_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, word by word."""
    items, documents = read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents")
    return search(documents, items, run_output_dir(spark, "lexical-search"), k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as its archive record tells it, after writing the archive and finding all URLs in its index."""
    pages, folder = read_table(spark, data_dir, "pages"), run_output_dir(spark, "web-archive")
    write_archive(pages, folder)
    records = read_records(find_captures(spark, folder, pages), folder, with_payload=False)
    return records.select(
        F.col("page").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to")
    )
