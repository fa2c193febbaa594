"""Exact and approximate quantiles per group, without gathering a group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a pooled percentile over billions of facts would run in
one task and outgrow its memory. ``exact_quantiles`` instead selects the order
statistics by histogram refinement:

1. One pass buckets every value on a logarithmic scale (a monotone map of all
   doubles onto a fixed range) and counts per (group, bucket) with partial
   aggregation. The counts give ``n`` per group and so the ranks wanted.
2. A cumulative count over each group's buckets (at most ``buckets`` rows per
   group) locates the bucket holding each wanted rank; its smallest and largest
   values become the new search range.
3. Further passes bucket linearly inside the active ranges until each range
   holds a single distinct value. Every pass removes at least one distinct
   value from a range, and in practice two or three passes suffice.

Only the per-(group, bucket) counts are shuffled, so skewed groups (a third of
all rows under one key) cost the same as any other. The search state (a few
rows per group) is carried between passes as a local relation when small and
checkpointed otherwise, so lineage never grows with the number of passes.

The p-quantile of n sorted values v1..vn is vk + (h - k)(vk+1 - vk) with
h = 1 + (n - 1)p and k = floor(h), linear interpolation between order
statistics (Hyndman and Fan type 7), the same definition as Spark's
``percentile`` and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.functions.columns import is_missing
from tailpipe.plans.materialize import LOCAL_ROW_LIMIT, materialize, settle

# Buckets per histogram pass; the shuffled state per group is at most this many rows.
DEFAULT_BUCKETS = 1 << 16

# Largest search state (rows) joined by broadcast; beyond it a shuffle join is used.
BROADCAST_ROW_LIMIT = 200_000

# The monotone key below maps every finite double into [-_LOG_SPAN, _LOG_SPAN]:
# log2 of a positive double lies in [-1074, 1024], shifted by 1075 to stay >= 1.
_LOG_SHIFT = 1075.0
_LOG_SPAN = 2100.0


def _log_key(v: Column) -> Column:
    """Order-preserving map of doubles onto a bounded range (0 maps to 0)."""
    return (
        F.when(v > 0, F.log2(v) + _LOG_SHIFT)
        .when(v < 0, -(F.log2(-v) + _LOG_SHIFT))
        .otherwise(F.lit(0.0))
    )


def _bucket(position: Column, buckets: int) -> Column:
    """Clamp a fractional bucket position into 0..buckets-1."""
    clamped = F.least(F.greatest(position, F.lit(0.0)), F.lit(float(buckets - 1)))
    return F.floor(clamped).cast("int")


def log_bucket(v: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """The range of values, on a logarithmic scale over all doubles, that holds ``v``."""
    return _bucket((_log_key(v) + _LOG_SPAN) / (2 * _LOG_SPAN) * buckets, buckets)


def _cumulate(hist: DataFrame, range_keys: Sequence[str]) -> DataFrame:
    """Add counts before and through each bucket, per search range.

    Runs over histogram rows, not facts: each window partition holds at most
    ``buckets`` rows (one range's non-empty buckets), also for pooled
    quantiles, whose single range makes the window unpartitioned.
    """
    w = Window.partitionBy(*range_keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("cum", F.sum("cnt").over(w)).withColumn("cum_before", F.col("cum") - F.col("cnt"))


def _rows(values: DataFrame) -> Column:
    """Counts rows, or adds up their weights where they have some."""
    return F.sum("_w") if "_w" in values.columns else F.count(F.lit(1))


def _keys_match(left: str, right: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(f"{left}.`{k}`").eqNullSafe(F.col(f"{right}.`{k}`")) for k in keys]


def _locate(
    targets: DataFrame, hist: DataFrame, keys: Sequence[str], range_keys: Sequence[str], broadcast: bool
) -> DataFrame:
    """For each target rank, the bucket of its range holding that rank.

    ``broadcast`` is set only when the number of targets is known to be small;
    otherwise adaptive execution picks the join from the measured sizes.
    """
    cond = _keys_match("t", "h", range_keys) + [
        F.col("h.cum_before") < F.col("t.r"),
        F.col("t.r") <= F.col("h.cum"),
    ]
    t = targets.alias("t")
    joined = hist.alias("h").join(F.broadcast(t) if broadcast else t, cond, "inner")
    return joined.select(
        *[F.col(f"t.`{k}`").alias(k) for k in keys],
        F.col("t.pi").alias("pi"),
        F.col("t.j").alias("j"),
        F.col("t.frac").alias("frac"),
        F.col("t.n").alias("n"),
        (F.col("t.r") - F.col("h.cum_before")).alias("r"),
        F.col("h.bmin").alias("lo"),
        F.col("h.bmax").alias("hi"),
        (F.col("h.bmin") == F.col("h.bmax")).alias("resolved"),
    )


def _first_pass(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float], buckets: int, nearest: bool = False
) -> DataFrame:
    """Log-scale histogram, group sizes and the located bucket of every target rank."""
    v = F.col("_v")
    hist = values.groupBy(*keys, log_bucket(v, buckets).alias("bucket")).agg(
        _rows(values).alias("cnt"), F.min(v).alias("bmin"), F.max(v).alias("bmax")
    )
    # Group size from the same window partitioning as the running count: one shuffle.
    hist = _cumulate(hist, keys).withColumn("n", F.sum("cnt").over(Window.partitionBy(*keys)))
    # Rank k0+1 always, and k0+2 when the quantile falls between two values;
    # with ``nearest`` only the order statistic closest to 1 + (n-1)p.
    wanted = []
    for pi, p in enumerate(probabilities):
        pos = (F.col("n") - 1) * F.lit(float(p))
        if nearest:
            pos = F.floor(pos + 0.5)
        k0 = F.floor(pos)
        frac = pos - k0
        for j in (0, 1):
            rank = k0 + 1 if j == 0 else F.when(frac > 0, k0 + 2)
            wanted.append(
                F.struct(F.lit(pi).alias("pi"), F.lit(j).alias("j"), frac.alias("frac"), rank.cast("long").alias("r"))
            )
    located = hist.select("*", F.inline(F.array(*wanted))).where(
        (F.col("cum_before") < F.col("r")) & (F.col("r") <= F.col("cum"))
    )
    return located.select(
        *keys,
        "pi",
        "j",
        "frac",
        "n",
        (F.col("r") - F.col("cum_before")).alias("r"),
        F.col("bmin").alias("lo"),
        F.col("bmax").alias("hi"),
        (F.col("bmin") == F.col("bmax")).alias("resolved"),
    )


def _refine(values: DataFrame, active: DataFrame, keys: Sequence[str], buckets: int, n_active: int) -> DataFrame:
    """One linear pass inside the active ranges; returns the located targets."""
    range_keys = list(keys) + ["lo", "hi"]
    ranges = active.select(*[F.col(f"`{k}`") for k in range_keys]).distinct()
    cond = _keys_match("v", "g", keys) + [F.col("v._v").between(F.col("g.lo"), F.col("g.hi"))]
    small = n_active <= BROADCAST_ROW_LIMIT
    joined = values.alias("v").join(F.broadcast(ranges.alias("g")) if small else ranges.alias("g"), cond, "inner")
    v, lo, hi = F.col("v._v"), F.col("g.lo"), F.col("g.hi")
    position = (
        F.when(v >= hi, F.lit(float(buckets - 1)))
        .when(v <= lo, F.lit(0.0))
        .otherwise((v - lo) / (hi - lo) * buckets)
    )
    hist = joined.groupBy(
        *[F.col(f"v.`{k}`").alias(k) for k in keys], lo.alias("lo"), hi.alias("hi"), _bucket(position, buckets).alias("bucket")
    ).agg(_rows(values).alias("cnt"), F.min(v).alias("bmin"), F.max(v).alias("bmax"))
    hist = _cumulate(hist, range_keys)
    return _locate(active, hist, keys, range_keys, broadcast=small)


def _settle(located: DataFrame) -> tuple[DataFrame, list | None]:
    """Compute the search state once; keep it local when small, else checkpoint it."""
    return settle(located, LOCAL_ROW_LIMIT)


# Most search ranges a pooled refinement pass picks by literal CASE instead of
# a join. Grouped states always join: measured, a CASE over group keys and
# ranges made box statistics per pollutant 2.7x slower than the hash join.
LITERAL_RANGE_LIMIT = 64


def _refine_literal(
    values: DataFrame, active_rows: list, active: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """A refinement pass for a known, small state, with no join.

    The active ranges of a group are pairwise disjoint (each is one bucket of
    the same histogram), so each value belongs to at most one; the range is
    picked by a CASE over literal group keys and bounds.
    """
    ranges = sorted({(tuple(r[k] for k in keys), r["lo"], r["hi"]) for r in active_rows}, key=repr)
    v = F.col("_v")
    types = {k: values.schema[k].dataType for k in keys}

    def in_range(key_values, lo, hi):
        cond = v.between(F.lit(lo), F.lit(hi))
        for k, kv in zip(keys, key_values):
            cond = cond & F.col(f"`{k}`").eqNullSafe(F.lit(kv).cast(types[k]))
        return cond

    rid = F.coalesce(*[F.when(in_range(kv, lo, hi), F.lit(i)) for i, (kv, lo, hi) in enumerate(ranges)])
    tagged = values.select(*[F.col(c) for c in ("_v", "_w") if c in values.columns], rid.alias("_rid")).where(F.col("_rid").isNotNull())

    def pick(fn, dtype=None):
        picked = F.coalesce(*[F.when(F.col("_rid") == i, F.lit(fn(r))) for i, r in enumerate(ranges)])
        return picked.cast(dtype) if dtype is not None else picked

    lo, hi = pick(lambda r: r[1]), pick(lambda r: r[2])
    position = F.when(v >= hi, F.lit(float(buckets - 1))).when(v <= lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo) * buckets)
    hist = tagged.groupBy("_rid", _bucket(position, buckets).alias("bucket")).agg(
        _rows(values).alias("cnt"), F.min(v).alias("bmin"), F.max(v).alias("bmax")
    )
    key_cols = [pick(lambda r, i=i: r[0][i], types[k]).alias(k) for i, k in enumerate(keys)]
    hist = hist.select(*key_cols, lo.alias("lo"), hi.alias("hi"), "bucket", "cnt", "bmin", "bmax")
    range_keys = list(keys) + ["lo", "hi"]
    return _locate(active, _cumulate(hist, range_keys), keys, range_keys, broadcast=True)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    interpolation: str = "linear",
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by``.

    NULL and NaN values are ignored. Returns one row per group that has values:
    the group keys, ``n`` and one double column per probability (named by
    ``names``, default ``q0``, ``q1``, ...). NULL group keys form their own group.
    ``interpolation='nearest'`` returns the order statistic nearest to rank
    1 + (n-1)p instead of interpolating. With ``weight``, a positive integer
    column, each row counts as so many equal ones. Runs one Spark job per
    refinement pass; the result is small.
    """
    if interpolation not in ("linear", "nearest"):
        raise ValueError("interpolation is 'linear' or 'nearest'")
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probabilities))]
    if len(names) != len(probabilities):
        raise ValueError("one name per probability")
    for p in probabilities:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} outside [0, 1]")
    keys = list(by)
    weights = [] if weight is None else [F.col(f"`{weight}`").cast("bigint").alias("_w")]
    values = df.select(*[F.col(f"`{k}`") for k in keys], F.col(f"`{value}`").cast("double").alias("_v"), *weights).where(
        ~is_missing("_v")
    )
    state, rows = _settle(_first_pass(values, keys, probabilities, buckets, interpolation == "nearest"))
    while True:
        if rows is not None:
            n_active = sum(1 for r in rows if not r["resolved"])
        else:
            n_active = state.where(~F.col("resolved")).count()
        if n_active == 0:
            break
        active = state.where(~F.col("resolved"))
        open_rows = [r for r in rows if not r["resolved"]] if rows is not None else None
        if not keys and open_rows is not None and len({r["lo"] for r in open_rows}) <= LITERAL_RANGE_LIMIT:
            located = _refine_literal(values, open_rows, active, keys, buckets)
        else:
            located = _refine(values, active, keys, buckets, n_active)
        state, rows = _settle(state.where(F.col("resolved")).unionByName(located))
    if rows is not None:
        return _assemble_local(state.sparkSession, rows, state.schema, keys, names)
    picked = state.groupBy(*keys, "pi").agg(
        F.first("n").alias("n"),
        F.first("frac").alias("frac"),
        F.max(F.when(F.col("j") == 0, F.col("lo"))).alias("v1"),
        F.max(F.when(F.col("j") == 1, F.col("lo"))).alias("v2"),
    )
    q = F.when(F.col("v2").isNull(), F.col("v1")).otherwise(F.col("v1") + F.col("frac") * (F.col("v2") - F.col("v1")))
    picked = picked.withColumn("q", q)
    return picked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("pi") == i, F.col("q"))).alias(name) for i, name in enumerate(names)],
    )


def _assemble_local(spark, rows: list, schema, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Interpolate the located order statistics of a small, local state."""
    groups: dict[tuple, dict] = {}
    for r in rows:
        g = groups.setdefault(tuple(r[k] for k in keys), {"n": r["n"], "v": {}, "frac": {}})
        g["v"][(r["pi"], r["j"])] = r["lo"]
        g["frac"][r["pi"]] = r["frac"]
    out = []
    for key, g in groups.items():
        qs = []
        for pi in range(len(names)):
            v1, v2 = g["v"].get((pi, 0)), g["v"].get((pi, 1))
            qs.append(v1 if v2 is None else v1 + g["frac"][pi] * (v2 - v1))
        out.append((*key, g["n"], *qs))
    fields = [schema[k] for k in keys] + [T.StructField("n", T.LongType())]
    fields += [T.StructField(name, T.DoubleType()) for name in names]
    return spark.createDataFrame(out, T.StructType(fields))


def approx_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    relative_error: float = 1e-4,
) -> DataFrame:
    """Quantiles per group whose rank is within ``relative_error * n`` of 1 + (n-1)p.

    Each result is a value of the group. Large groups use Spark's
    Greenwald-Khanna sketch in one partial aggregation (bounded memory per
    task for any group size), run at a quarter of the allowed error because
    the sketch aims at rank ceil(p n), up to one rank away. Groups too small
    for that margin (n < 4 / (3 relative_error)) are answered exactly with the
    nearest order statistic, which is the closest any value can be.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probabilities))]
    if not 0.0 < relative_error <= 1.0:
        raise ValueError("relative_error must be in (0, 1]")
    keys = list(by)
    accuracy = max(1, int(math.ceil(4.0 / relative_error)))
    small_n = int(math.ceil(4.0 / (3.0 * relative_error)))
    v = F.col(f"`{value}`").cast("double")
    values = df.select(*[F.col(f"`{k}`") for k in keys], v.alias("_v")).where(~is_missing("_v"))
    agg = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [float(p) for p in probabilities], accuracy).alias("_qs"),
    )
    sketched = agg.select(*keys, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])
    sketched, rows = _settle(sketched)
    n_small = sum(1 for r in rows if r["n"] < small_n) if rows is not None else sketched.where(
        F.col("n") < small_n).count()
    if n_small == 0:
        return sketched
    small = sketched.where(F.col("n") < small_n).select(*keys)
    if keys:
        cond = [F.col(f"d.`{k}`").eqNullSafe(F.col(f"s.`{k}`")) for k in keys]
        s_tab = F.broadcast(small.alias("s")) if n_small <= BROADCAST_ROW_LIMIT else small.alias("s")
        # The small groups hold fewer than n_small * small_n facts in all:
        # extract them in one pass and refine on that copy, not on the input.
        subset = materialize(values.alias("d").join(s_tab, cond, "left_semi"))
    else:
        subset = values
    exact = exact_quantiles(subset, "_v", probabilities, keys, names, interpolation="nearest")
    return sketched.where(F.col("n") >= small_n).unionByName(exact)


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    method: str = "exact",
    relative_error: float = 1e-4,
) -> DataFrame:
    """Quantiles by ``method``: 'exact' interpolates, 'nearest' gives a value of the group, 'approx' takes one sketch pass."""
    if method in ("exact", "nearest"):
        return exact_quantiles(df, value, probabilities, by, names, interpolation="linear" if method == "exact" else method)
    if method == "approx":
        return approx_quantiles(df, value, probabilities, by, names, relative_error)
    raise ValueError(f"unknown method {method!r}; use 'exact', 'nearest' or 'approx'")
