"""Judging web pages by their addresses: listed rules first, learned rules for the rest.

A listed rule names a host and the beginning of a path and allows or blocks the
host, all its subdomains and every path that begins so; the longest rule that
fits decides. No list covers the web. The addresses that listed rules judge are
therefore examples: FP-growth finds combinations of address parts that go with a
verdict, and those with enough support and confidence judge the remaining
addresses. They are matched by an inverted index from address parts to rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.plans.materialize import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class ListedRule:
    """``host`` and the beginning of ``path`` (from its first slash), with the verdict for what fits."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for null and for text without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def listed_rule(rules: Sequence[ListedRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, written ``host/path``; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    return F.coalesce(*(F.when(r.fits(host, path), F.lit(r.host + r.path)) for r in ordered), F.lit(None).cast("string"))


def address_parts(host: Column, path: Column) -> Column:
    """Distinct parts of an address: labels of the host with their level, words of the path with theirs.

    Numbers name single pages and are left out.
    """
    labels = F.reverse(F.split(host, r"\."))
    levels = F.transform(labels, lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    words = F.transform(F.split(path, "/"), lambda x, i: F.concat(F.lit("path"), i.cast("string"), F.lit(":"), x))
    return F.array_distinct(F.filter(F.concat(levels, words), lambda x: ~x.rlike(r":$|:[0-9]+(\.\w+)?$")))


def mine_rules(
    examples: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8, most_rules: int = 10_000
) -> list[tuple[frozenset[str], str, float, float]]:
    """Rules (parts, verdict, confidence, support) mined from ``examples`` (``parts``, ``verdict``).

    A rule is pruned if fewer of its parts already decide as surely. What is left
    is sent to the tasks; more than ``most_rules`` are an error, not cut off.
    """
    marked = examples.select(F.array_append("parts", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    if marked.isEmpty():
        return []
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked).associationRules
    found = (
        mined.filter(F.col("consequent")[0].startswith("verdict=") & (F.col("lift") > 1))
        .select(F.array_sort("antecedent").alias("parts"), F.col("consequent")[0].alias("verdict"), "confidence", "support")
    )
    found = materialize(found)
    # Every proper selection of a rule's parts, numbered by the bits of a mask.
    fewer = F.expr("transform(sequence(1, greatest(1, shiftleft(1, size(parts)) - 2)), m -> filter(parts, (x, i) -> shiftright(m, i) % 2 = 1))")
    covered = (
        found.filter(F.size("parts") > 1).select("parts", "verdict", F.col("confidence").alias("own"), F.explode(fewer).alias("fewer")).alias("r")
        .join(found.alias("s"), (F.col("r.fewer") == F.col("s.parts")) & (F.col("r.verdict") == F.col("s.verdict")) & (F.col("s.confidence") >= F.col("r.own")))
        .select("r.parts", "r.verdict").distinct()
    )
    kept = found.join(covered, ["parts", "verdict"], "left_anti").limit(most_rules + 1).collect()
    if len(kept) > most_rules:
        raise ValueError(f"more than {most_rules} rules: raise the support or the confidence that they need")
    kept.sort(key=lambda r: (len(r.parts), -r.confidence, r.parts, r.verdict))
    return [(frozenset(r.parts), r.verdict.removeprefix("verdict="), r.confidence, r.support) for r in kept]


def _apply(rules: list[tuple[frozenset[str], str, float, float]], default: str):
    """The verdict of the surest rule whose parts an address has."""
    by_part = defaultdict(list)
    for i, (parts, *_) in enumerate(rules):
        for part in parts:
            by_part[part].append(i)
    by_part = dict(by_part)

    def judge(parts: list[str] | None) -> str:
        seen: dict[int, int] = {}
        for part in parts or ():
            for i in by_part.get(part, ()):
                seen[i] = seen.get(i, 0) + 1
        fitting = [i for i, n in seen.items() if n == len(rules[i][0])]
        best = max(fitting, key=lambda i: (rules[i][2], rules[i][3], -i), default=None)
        return default if best is None else rules[best][1]

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("parts")
            verdicts = [
                known or judge(parts)
                for known, parts in zip(batch.column("verdict").to_pylist(), batch.column("parts").to_pylist())
            ]
            kept = [i for i in range(batch.num_columns) if i != at and batch.schema.names[i] != "verdict"]
            yield pa.record_batch(
                [*(batch.column(i) for i in kept), pa.array(verdicts, pa.string())],
                names=[*(batch.schema.names[i] for i in kept), "verdict"],
            )

    return run


def judge_urls(
    pages: DataFrame,
    rules: Sequence[ListedRule],
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
    **mining,
) -> DataFrame:
    """Judge every address; returns ``id_column``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the listed rule that decided, or null where learned rules (or
    ``default``, if none fits) did. Null addresses and those without a host get
    the default unless rules fit. Repeated rows stay; other columns are ignored.
    ``mining`` goes to ``mine_rules``.
    """
    host, path = host_and_path(F.col(url_column))
    split = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    verdict_of = F.create_map(*(F.lit(x) for r in rules for x in (r.host + r.path, r.verdict)))
    judged = (
        split.withColumn("rule", listed_rule(rules, F.col("host"), F.col("path")))
        .withColumn("parts", address_parts(F.col("host"), F.col("path")))
        .withColumn("verdict", F.element_at(verdict_of, F.col("rule")))
    )
    learned = mine_rules(judged.filter(F.col("verdict").isNotNull()).select("parts", "verdict"), **mining)
    schema = T.StructType([*judged.drop("parts", "verdict").schema.fields, T.StructField("verdict", T.StringType())])
    return judged.mapInArrow(_apply(learned, default), schema)
