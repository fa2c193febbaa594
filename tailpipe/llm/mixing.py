"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words; the ratio of target to available
words is how often each of its documents is expected in the mix. Whole repeats
are taken outright. What remains is an inclusion probability, and the cube
method (Deville and Tille, 2004) turns those into decisions: it moves the
probabilities of a few documents at a time along the null space of the balance
constraints (total words and number of documents), until one of them reaches 0
or 1. Totals do not change on the way. Only a few documents per group stay
undecided; they are gathered and balanced again, until one small landing
problem per source is left, which is settled by the nearest total.

Documents are visited from the longest to the shortest, so those left undecided
are short and the last rounding costs few words.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailpipe.plans.materialize import materialize

#: Documents balanced together, on average.
GROUP_DOCUMENTS = 4_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order, null last, take the weights in turn; together they give
    ``share`` times all words. No source gives more than ``most_repeats`` times
    its own; what it cannot give is shared by the others by weight. The windows
    run over this table of one row per source, never over documents.
    """
    if share > most_repeats:
        raise ValueError("the mix would need more repeats than allowed")
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (order % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    # Sources reach their limit in this order; the level is the largest words per weight that any prefix leaves.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (
        table.withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("target", F.least(F.col("most"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def flight(sizes: list[int], chances: list[float], rng: Random) -> list[float]:
    """Move chances to 0 or 1 while sum(chance * size) and sum(chance) keep; at most three stay between."""
    chances, window, following = list(chances), [], 0
    while True:
        while len(window) < 3 and following < len(sizes):
            if 0 < chances[following] < 1:
                window.append(following)
            following += 1
        if len(window) < 2:
            return chances
        if len(window) == 3:
            a, b, c = (sizes[i] for i in window)
            step = (b - c, c - a, a - b) if (a, b) != (b, c) else (1, -1, 0)
        elif sizes[window[0]] == sizes[window[1]]:
            step = (1, -1)
        else:
            return chances
        up, down = float("inf"), float("inf")
        for i, u in zip(window, step):
            if u:
                room, back = (1 - chances[i], chances[i]) if u > 0 else (chances[i], 1 - chances[i])
                up, down = min(up, room / abs(u)), min(down, back / abs(u))
        move = up if rng.random() * (up + down) < down else -down
        for i, u in zip(window, step):
            moved = chances[i] + move * u
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        window = [i for i in window if 0 < chances[i] < 1]


def landing(sizes: list[int], chances: list[float]) -> list[float]:
    """Decide the last few chances by the nearest total; then let shorter documents make up the difference.

    ``sizes`` fall. A document changes sides only where that brings the total
    nearer to the expected one, so a few do.
    """
    open_ = [i for i, x in enumerate(chances) if 0 < x < 1]
    expected = sum(sizes[i] * chances[i] for i in open_)
    over, best = min(
        ((sum(sizes[i] * x for i, x in zip(open_, t)) - expected, t) for t in product((0.0, 1.0), repeat=len(open_))),
        key=lambda found: abs(found[0]),
    )
    chances = list(chances)
    for i, x in zip(open_, best):
        chances[i] = x
    for i, size in enumerate(sizes):
        change = size * (1 - 2 * chances[i])
        if abs(over + change) < abs(over):
            chances[i], over = 1 - chances[i], over + change
    return chances


def _balance(seed: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("tie", "ascending")])
        sizes, chances = group["size"].to_pylist(), group["chance"].to_pylist()
        chances = flight(sizes, chances, Random(f"{seed} {group['tie'][0]} {len(sizes)}"))
        if group["groups"][0].as_py() == 1:
            chances = landing(sizes, chances)
        return group.set_column(group.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))

    return run


def balanced_sample(units: DataFrame, seed: int) -> DataFrame:
    """Decide each unit of ``units`` (``stratum``, ``size``, ``tie``, ``chance`` and others) by the cube method.

    Returns the same rows with ``chance`` 0 or 1. A stratum is dealt to groups
    by hash; each round leaves at most three undecided units a group, so a
    round divides their number by a thousand, and a few rounds settle any
    number of rows. Units are decided alike in every run.
    """
    between = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided, columns = units.filter(~between), units.columns
    units = units.filter(between)
    while not units.isEmpty():
        counts = units.groupBy(F.col("stratum").alias("of")).agg(
            F.ceil(F.count(F.lit(1)) / GROUP_DOCUMENTS).alias("groups")
        )
        grouped = units.join(counts, F.col("stratum").eqNullSafe(F.col("of"))).drop("of")
        grouped = grouped.withColumn("group", F.pmod(F.xxhash64("tie"), F.col("groups")))
        moved = grouped.groupBy("stratum", "group").applyInArrow(_balance(seed), grouped.schema)
        moved = materialize(moved.select(*columns))
        decided, units = decided.unionByName(moved.filter(~between)), moved.filter(between)
        seed += 1
    return decided


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    key_column: str | None = None,
) -> DataFrame:
    """How often each document is taken so that every source gives its target of words.

    Returns one row per input row: ``id_column``, ``source``, ``size`` (words
    separated by ASCII white space), ``source_size``, ``target`` (see
    ``source_targets``), ``copies`` and ``taken`` (words, repeats counted).
    Documents of one source are taken ``floor(ratio)`` or ``floor(ratio) + 1``
    times. Null and empty texts have size 0 and are never taken. Null is a
    source of its own. Repeated rows are documents of their own. ``key_column``,
    if given, is returned too, to find rows again whose ids are shared or null;
    it has no part in what is taken. Other columns of the input are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = materialize(
        documents.select(
            F.col(id_column).alias("doc"),
            F.col(source_column).alias("source"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
            F.xxhash64(F.col(id_column), text).alias("tie"),
            *([F.col(key_column).alias("key")] if key_column else []),
        )
    )
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats
    )
    targets = materialize(targets)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("whole", F.floor(ratio + 1e-9))
        .withColumn("chance", F.greatest(F.lit(0.0), F.when(F.col("size") > 0, ratio - F.col("whole")).otherwise(0.0)))
        .withColumn("stratum", F.col("source"))
    )
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("chance").cast("long")).otherwise(0)
    return balanced_sample(planned, seed).select(
        F.col("doc").alias(id_column), "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"), *([F.col("key").alias(key_column)] if key_column else []),
    )
