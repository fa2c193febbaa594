"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other alphabets,
other forms of letters and digits or signs used as letters become the plain
letter, accents and invisible characters go. Entries are whole words and beginnings of words, each with a weight. A
longer entry with the weight 0 is an exception: it shields the words or phrases
it names ("clown fish") from shorter entries inside it. The weights found in a
text are summed, normalised by its length and turned into a probability.

The lexicon is learned from labelled documents: words that are found much more
often in toxic documents than chance allows, and beginnings that such words
share. Phrases in which an entry appears only in clean documents become
exceptions.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailpipe.llm.workers import tidy
from tailpipe.plans.materialize import materialize

#: Look-alikes and the plain letters that they stand for: Cyrillic, Greek, capitals of both, digits and signs.
LOOK_ALIKES = "аеорсухіјѕ" + "αορνι" + "МТКНВΜΤΚΗΒΝΖ" + "013457@$"
PLAIN_LETTERS = "aeopcyxijs" + "aopvi" + "mtkhbmtkhbnz" + "oieast" + "as"
INVISIBLE = "​‌‍⁠﻿­"
ACCENTS = "".join(map(chr, range(0x300, 0x370)))
FOLDING = str.maketrans(LOOK_ALIKES, PLAIN_LETTERS, INVISIBLE + ACCENTS)

WORD = re.compile(r"[^\W_]+")

#: Lengths of the beginnings of words that may become entries.
STEM_LENGTHS = range(4, 9)


def fold(text: str | None) -> str:
    """The folded words of a text with one space before, between and after them."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text).translate(FOLDING)
    return f" {' '.join(WORD.findall(text.lower().translate(FOLDING)))} "


@dataclass(frozen=True)
class Lexicon:
    """Entries and weights; entries begin with a space and end with one unless they are beginnings of words."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    intercept: float = field(default=-4.0)
    slope: float = field(default=4.0)

    def matcher(self):
        """A function from a text to the summed weight over the logarithm of its length."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for entry, weight in [*self.weights.items(), *((e, 0.0) for e in self.exceptions)]:
            automaton.add_word(entry, (len(entry), weight))
        if len(automaton):
            automaton.make_automaton()

        def strength(text: str | None) -> float:
            folded = fold(text)
            if not len(automaton) or len(folded) < 3:
                return 0.0
            total, kept = 0.0, []
            for end, (length, weight) in automaton.iter(folded):
                start = end - length + 1
                # A longer entry replaces those inside it; one inside the last kept entry is dropped.
                while kept and kept[-1][0] >= start:
                    total -= kept.pop()[2]
                if not kept or end - (folded[end] == " ") > kept[-1][1] or start > kept[-1][1]:
                    kept.append((start, end - (folded[end] == " "), weight))
                    total += weight
                if len(kept) > 8:
                    del kept[0]
            return total / math.log2(8 + folded.count(" "))

        return strength

    def probability(self, strength: float) -> float:
        """Between 0 and 1; grows with the strength."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * strength))))


@tidy
def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and beginnings of words of each labelled document, counted per batch."""
    from collections import Counter

    for batch in batches:
        found = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = set(fold(text.as_py()).split())
            found[toxic].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) > n})
        both = list(found[0].keys() | found[1].keys())
        yield pa.record_batch(
            [pa.array(both, pa.string()), *(pa.array([found[y][e] for e in both], pa.int64()) for y in (1, 0))],
            ["entry", "toxic", "clean"],
        )


def _phrases(entries: frozenset[str]):
    """Two-word phrases around entries, with their counts by label."""

    @tidy
    def run(batches):
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                words = fold(text.as_py()).split()
                hits = [i for i, w in enumerate(words) if f" {w} " in entries or any(f" {w[:n]}" in entries for n in STEM_LENGTHS)]
                pairs = {f" {' '.join(words[j : j + 2])} " for i in hits for j in (i - 1, i) if 0 <= j < len(words) - 1}
                rows.extend((p, toxic, 1 - toxic) for p in pairs)
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.record_batch(
                [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["entry", "toxic", "clean"],
            )

    return run


COUNTS = "entry string, toxic bigint, clean bigint"


def labelled_texts(
    documents: DataFrame, labels: DataFrame, most_documents: int = 50_000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``text`` and ``toxic`` of at most about ``most_documents`` distinct labelled texts, drawn by hash.

    Labels meet ids and hashes of texts only; then just the chosen texts are
    fetched. A text with several labels is toxic if any of them says so. Rows
    without an id or a label are ignored.
    """
    texts = documents.select(F.col(id_column).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    known = labels.filter(F.col("toxic").isin(0, 1)).select(F.col(id_column).alias("doc"), F.col("toxic").cast("int").alias("toxic"))
    keys = texts.select("doc", "key").join(known, "doc").groupBy("key").agg(F.min("doc").alias("doc"), F.max("toxic").alias("toxic"))
    keys = materialize(keys)
    n = keys.count()
    if n > most_documents:
        keys = keys.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(1_000_000 * most_documents / n))
    return texts.join(F.broadcast(keys), ["doc", "key"]).select("text", "toxic")


def learn(labelled: DataFrame, most_entries: int = 20_000) -> Lexicon:
    """Learn a lexicon from the rows of ``labelled`` (``text``, ``toxic`` 0 or 1), a sample of bounded size.

    Copies count once. More than ``most_entries`` telling words or exceptions,
    which the driver would have to hold, raise an error. Rows without a label
    are ignored. Without toxic or without clean documents nothing can be
    learned, and the lexicon is empty.
    """
    texts = (
        labelled.filter(F.col("toxic").isin(0, 1))
        .select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
        .withColumn("key", F.xxhash64("text"))
    )
    # Copies would make every word of a copied text look telling.
    texts = texts.groupBy("key").agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("key").persist()
    try:
        totals = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
        toxic, clean = totals[0] or 0, totals[1] or 0
        if not toxic or not clean:
            return Lexicon({})
        share = toxic / (toxic + clean)
        counts = texts.mapInArrow(_entries, COUNTS).groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        t, c = F.col("toxic") + 0.0, F.col("clean") + 0.0
        both = t + c
        # Likelihood-ratio statistic of "toxic as often as any document".
        telling = 2 * (t * F.log(t / (both * share)) + F.when(c > 0, c * F.log(c / (both * (1 - share)))).otherwise(0.0))
        found = _few(counts.filter((t >= 3) & (t / both > 0.5 + share / 2)).filter(telling > 24), most_entries)
        weights = _without_redundant({r.entry: (r.toxic, r.clean) for r in found}, toxic, clean)
        phrases = texts.mapInArrow(_phrases(frozenset(weights)), COUNTS).groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        harmless = phrases.filter((F.col("clean") >= 3) & (F.col("toxic") * clean <= F.col("clean") * toxic))
        exceptions = frozenset(r.entry for r in _few(harmless, most_entries))
        return _fit(texts, Lexicon(weights, exceptions))
    finally:
        texts.unpersist()


def _few(entries: DataFrame, most: int) -> list:
    """Collect entries; too many are an error, as leaving some out would change scores unnoticed."""
    rows = entries.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} entries: learn from more documents or allow more entries")
    return rows


def _without_redundant(found: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Log-odds of the entries; a longer entry stays only where it is clearly more telling than its beginning."""
    odds = {e: math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1)) for e, (t, c) in found.items()}
    kept: dict[str, float] = {}
    for entry in sorted(odds, key=lambda e: (len(e), e)):
        begins = [entry[:n] for n in range(5, len(entry)) if entry[:n] in kept]
        if not begins:
            kept[entry] = odds[entry]
    # A beginning whose documents are nearly all explained by one word gives way to the words found under it.
    for entry in [e for e in kept if not e.endswith(" ")]:
        words = [w for w in found if w.endswith(" ") and w.startswith(entry)]
        top = max(words, key=lambda w: found[w][0], default=None)
        if top and found[top][0] >= 0.8 * found[entry][0]:
            del kept[entry]
            kept.update((w, odds[w]) for w in words)
    return kept


#: Probability at which the training texts are told apart best.
DECIDED = 0.7


def _fit(texts: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the probability's two coefficients on the labelled texts, so that ``DECIDED`` tells them apart best."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    @tidy
    def strengths(batches):
        strength = lexicon.matcher()
        for batch in batches:
            yield pa.record_batch(
                [pa.array([strength(x.as_py()) for x in batch.column("text")], pa.float64()), batch.column("toxic")],
                ["strength", "toxic"],
            )

    # A pair of numbers for each text of the sample; fitting on them alone leaves nothing of the texts behind.
    pairs = sorted(map(tuple, texts.mapInArrow(strengths, "strength double, toxic int").collect()), reverse=True)
    rows = VectorAssembler(inputCols=["strength"], outputCol="features").transform(texts.sparkSession.createDataFrame(pairs, "strength double, toxic int"))
    model = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=30).fit(rows)
    slope = float(model.coefficients[0])
    if slope <= 0:
        return Lexicon(lexicon.weights, lexicon.exceptions)
    return Lexicon(lexicon.weights, lexicon.exceptions, math.log(DECIDED / (1 - DECIDED)) - slope * _best_cut(pairs), slope)


def _best_cut(pairs: list[tuple[float, int]]) -> float:
    """The strength from which texts count as toxic with the best F-measure, half-way to the next lower one; ``pairs`` fall."""
    toxic, caught, best, cut = sum(y for _, y in pairs), 0, -1.0, 0.0
    for i, (strength, y) in enumerate(pairs):
        caught += y
        following = pairs[i + 1][0] if i + 1 < len(pairs) else strength
        if following < strength and 2 * caught / (i + 1 + toxic) > best:
            best, cut = 2 * caught / (i + 1 + toxic), (strength + following) / 2
    return cut


def score(documents: DataFrame, lexicon: Lexicon, text_column: str = "text", output: str = "score") -> DataFrame:
    """Add the probability of being toxic to each row; null and empty texts score as texts without a hit.

    An existing column called ``output`` is replaced. Whole texts are scored.
    """
    others = [c for c in documents.columns if c != output]

    @tidy
    def run(batches):
        strength = lexicon.matcher()
        for batch in batches:
            found = [lexicon.probability(strength(x.as_py())) for x in batch.column(text_column)]
            yield pa.record_batch(
                [*(batch.column(c) for c in others), pa.array(found, pa.float64())], names=[*others, output]
            )

    schema = documents.select(*others).withColumn(output, F.lit(0.0)).schema
    return documents.select(*others).mapInArrow(run, schema)
