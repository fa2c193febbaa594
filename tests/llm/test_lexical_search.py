"""Ranked lexical search against scores computed one by one. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from tailpipe.llm import lexical_search
from tailpipe.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, queries, k):
    documents = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    n, words = len(documents), sum(c.total() for _, c in documents)
    holding = Counter(t for _, c in documents for t in c)
    found = []
    for query, text in set(queries):
        scores = []
        for i, counts in documents:
            length = 75 + (25 * counts.total() * n) // words
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 12 * length))
                for t in terms(text) if t in counts
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "İ", "日本", "x_y"]
    chosen = [vocabulary[min(int(rng.expovariate(0.02)), len(vocabulary) - 1)] for _ in range(60_000)]
    rows, at = [], 0
    for i in range(700):
        size = rng.choice([1, 5, 40, 120])
        rows.append((i, " ".join(chosen[at : at + size])))
        at += size
    copies = [(1000 + i, "W1 w2-w3 w250") for i in range(300)]
    odd = [(2000, None), (2001, ""), (2002, " .,;"), (None, "w1 w2 w250"), (3, "w1 w2 w250"), (2003, "w299 " * 40_000)]
    return rows + copies + odd


@pytest.mark.parametrize("block", [2, 2000])
def test_equals_plain_scores(spark, documents, scratch, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 100)
    queries = [(1, "w1 w250 w250 W3"), (2, documents[5][1]), (3, "nowhere"), (4, None), (5, ""), (6, "w299 é É 日本"), (6, "w7"), (None, "w9 w200"), (1, "w1 w250 w250 W3")]
    df = spark.createDataFrame([(*d, 5) for d in documents], "doc_id bigint, text string, n int").repartition(5)
    asked = spark.createDataFrame([(*q, "clash") for q in queries], "item_id bigint, text string, score string")
    found = search(df, asked, f"{scratch}/work", k=20)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(documents, queries, 20)


def test_empty_tables(spark, documents, scratch):
    df = spark.createDataFrame(documents, "doc_id bigint, text string")
    asked = df.withColumnRenamed("doc_id", "item_id")
    assert search(df.limit(0), asked.limit(3), scratch + "/a").count() == 0
    assert search(df, asked.limit(0), scratch + "/b").count() == 0
