"""Memory that tasks in Python workers take and keep. All texts are made up for the tests."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tailpipe.llm import ngram_join
from tailpipe.llm.shingles import shingle_set
from tailpipe.llm.workers import tidy


def counted(texts):
    batches = [pa.record_batch([pa.array(texts)], ["text"])]
    return {t: n for b in ngram_join._count_frequent(2)(iter(batches)) for t, n in zip(*(c.to_pylist() for c in b.columns))}


def test_frequent_ngrams_are_those_of_three_texts():
    texts = ["a b c d", "b c d e", "x b c", "d e", "d e f", None, "", "a b c d"]
    counts = Counter(int(t) for text in texts for t in shingle_set(text, 2).view(np.int64))
    assert counted(texts) == {t: n for t, n in counts.items() if n >= 3} and 3 in counts.values()
    assert counted(["a b"]) == counted([None]) == {}


def test_counting_holds_ngrams_twice_at_most():
    texts = [" ".join(f"{i}-{j}" for j in range(300)) for i in range(2000)]
    size = sum(shingle_set(t, 2).nbytes for t in texts)
    counted(texts[:1])
    tracemalloc.start()
    try:
        counted(texts)
        assert tracemalloc.get_traced_memory()[1] < 2.5 * size
    finally:
        tracemalloc.stop()


def test_memory_is_given_back_after_a_task():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * 4096

    def run(batches):
        held = [pa.array(np.ones(4_000)).cast(pa.float32()) for _ in range(8_000)]
        yield from batches
        del held

    list(tidy(run)(iter([1])))
    before = resident()
    found = tidy(run)(iter([1]))
    next(found)
    assert resident() - before > 60_000_000
    assert list(found) == [] and resident() - before < 30_000_000
