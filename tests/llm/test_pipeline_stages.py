"""Stages of the corpus pipeline on rows that share an id or have none. All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline


def words(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def stored(spark, rows, folder):
    """The rows as a documents table in several files."""
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3).write.parquet(f"{folder}/documents")
    return spark.read.parquet(f"{folder}/documents")


def test_one_row_of_each_group_of_near_duplicates_stays(spark, scratch):
    copied, unique = words(1), [words(i) for i in range(2, 6)]
    rows = [(5, copied), (5, copied), (3, copied), (None, copied), (5, unique[0]), (None, unique[1]), (None, unique[1])]
    rows += [(3, unique[2]), (7, unique[3]), (None, None), (None, "")]
    docs = stored(spark, [(i, t, "a") for i, t in rows], scratch)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()]
    expected = [(3, copied), (5, unique[0]), (None, unique[1]), (3, unique[2]), (7, unique[3]), (None, None), (None, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_mixed_rows_are_those_the_mix_took(spark, scratch):
    rows = [(None if i % 3 else i % 30, words(i, 5 + i % 50), "ab"[i % 2]) for i in range(200)]
    docs = stored(spark, rows, scratch)
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, scratch).collect())
    taken = corpus_pipeline.mix(docs.withColumn("key", docs.text), key_column="key").collect()
    assert mixed == Counter({r.key: r.copies for r in taken if r.copies})
    assert any(r.doc_id is None and r.copies for r in taken)


def test_stages_keep_all_columns(spark, scratch):
    """Columns that are called like the stages' own helpers stay as they are."""
    names = ["row_key", "toxicity_score", "copies", "copy", "row", "of", "size", "Component_id", "key", "path", "number"]
    rows = [(i, words(i, 30), "ab"[i % 2], *(f"{n} {i}" for n in names)) for i in range(40)]
    schema = f"doc_id bigint, text string, source string, {', '.join(f'{n} string' for n in names)}"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns, name
        assert {tuple(r) for r in found.collect()} <= set(rows), name


def test_from_documents_to_sequences(spark, scratch):
    """Toxic texts hold an invented insult; each clean text has a near copy."""
    clean = [words(i, 60) for i in range(150)]
    texts = clean + [f"{t} more" for t in clean] + [f"{words(i, 20)} schnorpf {words(-i, 20)}" for i in range(1000, 1060)] + [None, ""]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int("schnorpf" in (t or ""))) for i, t, _ in rows], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = {p.doc_id for p in pieces}
    assert kept <= set(range(150)) and len(kept) > 100
    assert all(p.offset + p.length <= 2048 for p in pieces)
    by_sequence = Counter()
    for p in pieces:
        by_sequence[p.sequence_id] += p.length
    assert max(by_sequence.values()) <= 2048
