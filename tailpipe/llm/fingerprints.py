"""Document fingerprints: bottom-k sketches of word shingles, in built-in Spark functions.

A sketch holds the k smallest hashes of a text's distinct shingles. Sketches of
parts merge into the sketch of the whole, and two sketches estimate how alike
their texts are, how much of one the other contains, and how many distinct
shingles a text has, without the texts. Every function here takes and returns
columns, so sketches are computed inside Spark's own execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailpipe.plans.materialize import materialize

SHINGLE_WORDS = 5
SKETCH_SIZE = 256


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of the text's shingles; a text with fewer words is one shingle, one without words has none."""
    found = F.transform(F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def hashes(pair: Column) -> Column:
        last = F.greatest(F.size(pair) - words, F.lit(0))
        return F.when(
            F.size(pair) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(pair, i + 1, words)))
        ).otherwise(F.array().cast("array<bigint>"))

    # A lambda over a one-element array names the words once, so that they are not split again for each shingle.
    return F.transform(F.array(found), hashes)[0]


def bottom_k(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct hashes, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of a text; null counts as empty."""
    return bottom_k(shingle_hashes(F.coalesce(text, F.lit(""))), k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together (shingles across the seam belong to neither)."""
    return bottom_k(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty texts."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1) / F.lit(2.0**64)) + 0.5
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    alike, union = resemblance(a, b, k), distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), alike * union / distinct_shingles(a, k)))


def to_text(a: Column) -> Column:
    """A sketch as a string of Base64; equal for equal sketches."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")))


def next_documents(ids: DataFrame) -> DataFrame:
    """Adds ``next_id`` to distinct ``doc_id``: the next smaller id, and the largest for the smallest.

    Ids are cut into ranges, each ordered on its own; the seams between ranges
    come from one row per range.
    """
    ranged = materialize(ids.repartitionByRange(F.col("doc_id").desc()).withColumn("range", F.spark_partition_id()))
    inside = F.lead("doc_id").over(Window.partitionBy("range").orderBy(F.desc("doc_id")))
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    along = Window.orderBy(F.desc("top"))
    seams = tops.select(
        F.col("range").alias("of"),
        F.coalesce(F.lead("top").over(along), F.first("top").over(along)).alias("after"),
    )
    return (
        ranged.withColumn("inside", inside)
        .join(seams, F.col("range") == F.col("of"))
        .withColumn("next_id", F.coalesce("inside", "after"))
        .drop("range", "of", "inside", "after")
    )


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all texts, of edited texts, and how alike they are.

    The edited text of a document keeps its first half; its last ``floor(n / 2)``
    characters give way to as many from the start of the next document, in
    descending order of ids (the one after the last is the first). Returns
    ``id_column``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A null text counts as empty. Rows without an id are left out, and of rows
    that share an id the first text in order is kept. Other columns are ignored.
    """
    known = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    known = known.filter(F.col("doc_id").isNotNull())
    texts = known.groupBy("doc_id").agg(F.min("text").alias("text"))
    order = next_documents(known.groupBy("doc_id").agg(F.max(F.length("text")).alias("longest")))
    followers = order.select(F.col("doc_id").alias("before"), "next_id", "longest").join(
        texts, F.col("next_id") == F.col("doc_id")
    )
    followers = followers.select(
        "before", F.substring("text", F.lit(1), F.floor(F.col("longest") / 2).cast("int")).alias("start"), sketch(F.col("text")).alias("next")
    )
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("start", F.lit(1), half)
    )
    sketched = (
        texts.join(followers, F.col("doc_id") == F.col("before"))
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"), "next")
        .select(
            "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("changed"), "next",
        )
    )
    return sketched.select(
        F.col("doc_id").alias(id_column), "n_chars", "edited_sha256",
        to_text(F.col("own")).alias("fingerprint"), to_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )
