"""Distribution statistics per group: box-plot figures and kernel densities.

These give the data of a box plot (quartiles, whiskers, outliers) and of a
violin plot (a Gaussian kernel density on a grid) as tables, computed on the
executors instead of pulling every fact to one machine.

Box plots follow Tukey (1977): quartiles interpolate linearly between order
statistics, fences lie ``whis`` IQRs outside the quartiles (inclusive), each
whisker reaches the most extreme value inside its fence but never retracts
inside the box, and rows outside the fences are outliers.

Densities use Scott's rule for the bandwidth, ``h = s * n^(-1/5)`` with ``s``
the sample standard deviation, on ``points`` even grid points from
``min - cut*h`` to ``max + cut*h``. Groups with fewer than two facts or zero
spread have no density.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailpipe.functions.columns import is_missing
from tailpipe.operators.quantiles import BROADCAST_ROW_LIMIT, quantiles
from tailpipe.plans.materialize import settle

_SQRT_2PI = math.sqrt(2.0 * math.pi)

# Largest density table (groups x points) kept on the driver between steps.
LOCAL_GRID_ROWS = 100_000

# Share of the largest grid density that the binned density may be off by.
DEFAULT_DENSITY_TOLERANCE = 1e-3


def join_group_table(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], n_groups: int | None = None, how: str = "inner"
) -> DataFrame:
    """Join fact rows to a one-row-per-group table on NULL-safe keys.

    The group table is broadcast when its row count is under a fixed limit;
    otherwise both sides shuffle and adaptive execution splits skewed keys.
    """
    if n_groups is None:
        n_groups = table.count()
    t = table.alias("g")
    if n_groups <= BROADCAST_ROW_LIMIT:
        t = F.broadcast(t)
    cond = [F.col(f"f.`{k}`").eqNullSafe(F.col(f"g.`{k}`")) for k in keys]
    return facts.alias("f").join(t, cond, how)


def _quartiles(facts: DataFrame, by: Sequence[str], value: str, method: str, relative_error: float) -> DataFrame:
    return quantiles(facts, value, [0.25, 0.5, 0.75], by, ["q1", "median", "q3"], method, relative_error)


def fences(q: DataFrame, by: Sequence[str], whis: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *by,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - whis * iqr).alias("fence_lo"),
        (F.col("q3") + whis * iqr).alias("fence_hi"),
    )


def box_stats(
    facts: DataFrame,
    by: Sequence[str] | str,
    value: str = "emissions",
    whis: float = 1.5,
    method: str = "exact",
    relative_error: float = 1e-4,
) -> DataFrame:
    """One row per group: n, q1, median, q3, whisker_lo, whisker_hi, n_outliers.

    ``method='approx'`` takes quartiles from the sketch (rank error within
    ``relative_error * n``), ``method='nearest'`` takes the values nearest to
    them, by one search for groups of any size; whiskers and outlier counts then
    follow exactly from those quartiles. Missing values are ignored.
    """
    by = [by] if isinstance(by, str) else list(by)
    facts = facts.where(~is_missing(value))
    limits = fences(_quartiles(facts, by, value, method, relative_error), by, whis)
    joined = join_group_table(facts, limits, by)
    v = F.col(f"f.`{value}`")
    inside = v.between(F.col("g.fence_lo"), F.col("g.fence_hi"))
    per_group = joined.groupBy(*[F.col(f"g.`{k}`").alias(k) for k in by]).agg(*box_extremes(v, inside))
    return box_table(limits, per_group, by)


def box_extremes(v: Column, inside: Column, kept: Column | None = None) -> list[Column]:
    """Aggregates behind whiskers and outliers: the extreme values ``inside`` the fences, and how many are outside."""
    outside = ~inside if kept is None else kept & ~inside
    inside = inside if kept is None else kept & inside
    return [F.min(F.when(inside, v)).alias("_in_lo"), F.max(F.when(inside, v)).alias("_in_hi"), F.count_if(outside).alias("n_outliers")]


def box_table(limits: DataFrame, per_group: DataFrame, by: Sequence[str]) -> DataFrame:
    """Box-plot statistics from ``fences`` and the ``box_extremes`` of each group."""
    out = limits.alias("q").join(
        per_group.alias("p"), [F.col(f"q.`{k}`").eqNullSafe(F.col(f"p.`{k}`")) for k in by], "inner"
    )
    return out.select(
        *[F.col(f"q.`{k}`").alias(k) for k in by],
        F.col("q.n").alias("n"),
        F.col("q.q1").alias("q1"),
        F.col("q.median").alias("median"),
        F.col("q.q3").alias("q3"),
        F.least(F.col("q.q1"), F.col("p._in_lo")).alias("whisker_lo"),
        F.greatest(F.col("q.q3"), F.col("p._in_hi")).alias("whisker_hi"),
        F.col("p.n_outliers").alias("n_outliers"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in by])


def box_outliers(
    facts: DataFrame,
    by: Sequence[str] | str,
    value: str = "emissions",
    whis: float = 1.5,
    method: str = "exact",
    relative_error: float = 1e-4,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Every fact outside its group's box-plot fences (repeats stay)."""
    by = [by] if isinstance(by, str) else list(by)
    facts = facts.where(~is_missing(value))
    limits = fences(_quartiles(facts, by, value, method, relative_error), by, whis)
    joined = join_group_table(facts, limits, by)
    v = F.col(f"f.`{value}`")
    outside = (v < F.col("g.fence_lo")) | (v > F.col("g.fence_hi"))
    keep = list(columns) if columns is not None else facts.columns
    return joined.where(outside).select(*[F.col(f"f.`{c}`").alias(c) for c in keep])


def density_parameters(
    facts: DataFrame, by: Sequence[str], value: str = "emissions", points: int = 100, cut: float = 2.0
) -> DataFrame:
    """Per group with a density: n, bandwidth h, grid start a, end b and step."""
    v = F.col(f"`{value}`")
    moments = facts.where(~is_missing(value)).groupBy(*by).agg(
        F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("vmin"), F.max(v).alias("vmax")
    )
    return density_grid_parameters(moments, by, points, cut)


def density_grid_parameters(moments: DataFrame, by: Sequence[str], points: int = 100, cut: float = 2.0) -> DataFrame:
    """``density_parameters`` from the moments of each group: ``n``, ``s``, ``vmin`` and ``vmax``."""
    usable = moments.where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    with_h = usable.withColumn("h", h)
    return with_h.select(
        *by,
        "n",
        "h",
        "vmin",
        "vmax",
        (F.col("vmin") - cut * F.col("h")).alias("a"),
        (F.col("vmax") + cut * F.col("h")).alias("b"),
        F.lit(points).alias("points"),
    )


def _grid_x(a: Column, b: Column, i: Column, points: int) -> Column:
    return a + i * (b - a) / (points - 1)


# Beyond 38.6 bandwidths exp(-z^2/2) underflows to exactly 0.0 in doubles, so
# grid points farther than this from a value add nothing to its sums.
_KERNEL_REACH = 40.0


def _grid_indices(center: Column, a: Column, b: Column, h: Column, points: int) -> Column:
    """Grid indices within ``_KERNEL_REACH`` bandwidths of ``center``.

    Skipping the others leaves every sum bit-identical (they add exact zeros),
    while the work per value shrinks with the bandwidth: on large groups only a
    few grid points are near each value.
    """
    step = (b - a) / (points - 1)
    first = F.greatest(F.lit(0), F.ceil((center - _KERNEL_REACH * h - a) / step).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((center + _KERNEL_REACH * h - a) / step).cast("int"))
    return F.explode(F.sequence(first, F.greatest(first, last)))


def _on_grid(
    params: DataFrame, sums: DataFrame, by: Sequence[str], points: int, extra: Sequence[str] = ()
) -> DataFrame:
    """Every grid point of every group with its density (0 where no value reaches).

    Both inputs have at most groups x ``points`` rows.
    """
    grid = params.select(*by, "n", "h", "a", "b", *extra, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    cond = [F.col(f"g.`{k}`").eqNullSafe(F.col(f"s.`{k}`")) for k in by] + [F.col("g.i") == F.col("s.i")]
    joined = grid.alias("g").join(sums.alias("s"), cond, "left")
    x = _grid_x(F.col("g.a"), F.col("g.b"), F.col("g.i"), points)
    density = F.coalesce(F.col("s._k"), F.lit(0.0)) / (F.col("g.n") * F.col("g.h") * F.lit(_SQRT_2PI))
    return joined.select(
        *[F.col(f"g.`{k}`").alias(k) for k in by],
        F.col("g.i").cast("int").alias("i"),
        x.alias("x"),
        density.alias("density"),
        *[F.col(f"g.`{c}`").alias(c) for c in extra],
    )


def _kernel(x: Column, center: Column, h: Column) -> Column:
    z = (x - center) / h
    return F.exp(F.lit(-0.5) * z * z)


def density_grid(
    facts: DataFrame, by: Sequence[str] | str, value: str = "emissions", points: int = 100, cut: float = 2.0,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Exact Gaussian kernel density per group: (group, i, x, density).

    Every fact is evaluated at the grid points within reach of its kernel
    (all of them on small groups, a few on large ones); the sums combine
    partially per task before a shuffle of at most groups x ``points`` rows.
    ``moments`` (``n``, ``s``, ``vmin`` and ``vmax`` per group), if known, save a scan.
    """
    by = [by] if isinstance(by, str) else list(by)
    if points < 2:
        raise ValueError("need at least two grid points")
    params, rows = settle(
        density_parameters(facts, by, value, points, cut) if moments is None else density_grid_parameters(moments, by, points, cut)
    )
    narrow = facts.select(*by, value).where(~is_missing(value))
    joined = join_group_table(narrow, params, by, None if rows is None else len(rows))
    v = F.col(f"f.`{value}`")
    i = _grid_indices(v, F.col("g.a"), F.col("g.b"), F.col("g.h"), points).alias("i")
    expanded = joined.select(
        *[F.col(f"g.`{k}`").alias(k) for k in by],
        F.col(f"f.`{value}`").alias("_v"),
        F.col("g.n").alias("n"),
        F.col("g.h").alias("h"),
        F.col("g.a").alias("a"),
        F.col("g.b").alias("b"),
        i,
    )
    x = _grid_x(F.col("a"), F.col("b"), F.col("i"), points)
    sums = expanded.groupBy(*by, "i").agg(F.sum(_kernel(x, F.col("_v"), F.col("h"))).alias("_k"))
    out = _on_grid(params, sums, by, points)
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in by], "i")


def density_grid_binned(
    facts: DataFrame,
    by: Sequence[str] | str,
    value: str = "emissions",
    points: int = 100,
    cut: float = 2.0,
    tolerance: float = DEFAULT_DENSITY_TOLERANCE,
) -> DataFrame:
    """Kernel density per group from linearly binned facts (Wand, 1994).

    Each fact splits its weight between the two nearest bin centres, so the
    kernel work is bins times ``points`` instead of facts times ``points``. The
    bin width ``w`` bounds the error of every grid value by
    ``w^2 / (8 h^3 sqrt(2 pi))`` (linear interpolation of the kernel). ``w`` is
    chosen so that bound is ``tolerance`` times a lower bound of the largest
    density; groups whose computed densities do not confirm the bound are
    recomputed exactly, so every value is within ``tolerance`` times its
    group's largest density. Grid positions are exact.
    """
    by = [by] if isinstance(by, str) else list(by)
    if points < 2:
        raise ValueError("need at least two grid points")
    params = density_parameters(facts, by, value, points, cut)
    # The density integrates to at least 0.9545 over [a, b] (every kernel keeps
    # its central 2h on either side), so its peak is at least 0.9545/(b-a);
    # half of that leaves room for a grid that misses the peak.
    floor_peak = F.lit(0.9545 * 0.5) / (F.col("b") - F.col("a"))
    width = F.sqrt(F.lit(8.0 * _SQRT_2PI * tolerance) * F.pow(F.col("h"), 3) * floor_peak)
    params = params.withColumn("w", width).withColumn(
        "err", F.col("w") * F.col("w") / (F.lit(8.0 * _SQRT_2PI) * F.pow(F.col("h"), 3))
    )
    params, rows = settle(params)
    n_groups = None if rows is None else len(rows)
    joined = join_group_table(facts.where(~is_missing(value)), params, by, n_groups)
    v, vmin, w = F.col(f"f.`{value}`"), F.col("g.vmin"), F.col("g.w")
    pos = (v - vmin) / w
    j = F.floor(pos)
    t = pos - j
    split = joined.select(
        *[F.col(f"g.`{k}`").alias(k) for k in by],
        F.inline(
            F.array(
                F.struct(j.alias("j"), (F.lit(1.0) - t).alias("wt")),
                F.struct((j + 1).alias("j"), t.alias("wt")),
            )
        ),
    )
    bins = split.groupBy(*by, "j").agg(F.sum("wt").alias("wt"))
    binned = join_group_table(bins, params, by, n_groups)
    center = F.col("g.vmin") + F.col("f.j") * F.col("g.w")
    expanded = binned.select(
        *[F.col(f"g.`{k}`").alias(k) for k in by],
        F.col("f.wt").alias("wt"),
        center.alias("_c"),
        F.col("g.n").alias("n"),
        F.col("g.h").alias("h"),
        F.col("g.a").alias("a"),
        F.col("g.b").alias("b"),
        F.col("g.err").alias("err"),
        _grid_indices(center, F.col("g.a"), F.col("g.b"), F.col("g.h"), points).alias("i"),
    )
    x = _grid_x(F.col("a"), F.col("b"), F.col("i"), points)
    sums = expanded.groupBy(*by, "i").agg(F.sum(F.col("wt") * _kernel(x, F.col("_c"), F.col("h"))).alias("_k"))
    approx, _ = settle(_on_grid(params, sums, by, points, extra=("err",)), max(LOCAL_GRID_ROWS, points))
    # Confirm the bound with the computed peak: err <= tolerance * (peak - err).
    peaks = approx.groupBy(*by).agg(F.max("density").alias("peak"), F.first("err").alias("err"))
    unconfirmed = peaks.where(F.col("err") > F.lit(tolerance) * (F.col("peak") - F.col("err"))).select(*by)
    result = approx.drop("err")
    n_unconfirmed = unconfirmed.count()
    if n_unconfirmed > 0:
        redo = join_group_table(facts, unconfirmed, by, n_unconfirmed).select(
            *[F.col(f"f.`{c}`").alias(c) for c in facts.columns]
        )
        exact = density_grid(redo, by, value, points, cut)
        u = unconfirmed.alias("u")
        keep = result.alias("r").join(
            F.broadcast(u) if n_unconfirmed <= BROADCAST_ROW_LIMIT else u,
            [F.col(f"r.`{k}`").eqNullSafe(F.col(f"u.`{k}`")) for k in by],
            "left_anti",
        )
        result = keep.unionByName(exact)
    return result.orderBy(*[F.col(k).asc_nulls_first() for k in by], "i")
