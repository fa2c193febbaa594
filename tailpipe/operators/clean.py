"""Cleaning long facts: drop missing measures, trim to percentile bounds.

The trim keeps facts with ``lower <= value <= upper`` (both inclusive), the
bounds being the ``lower`` and ``upper`` quantiles of all non-missing values,
pooled or per group. Rows are removed, never clipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailpipe.functions.columns import is_missing
from tailpipe.operators.quantiles import BROADCAST_ROW_LIMIT, quantiles


def drop_missing(df: DataFrame, value: str = "emissions") -> DataFrame:
    """Drop rows whose ``value`` is NULL or NaN; zeros, negatives, infinities stay."""
    return df.where(~is_missing(value))


def quantile_bounds(
    df: DataFrame,
    value: str = "emissions",
    lower: float = 0.01,
    upper: float = 0.99,
    method: str = "exact",
    relative_error: float = 1e-4,
    by: Sequence[str] = (),
) -> DataFrame:
    """Trim bounds: one row per group with ``lower``, ``upper`` and ``n``.

    ``method='exact'`` interpolates between order statistics; ``'approx'``
    returns values whose rank is within ``relative_error * n`` of the target.
    Missing values are ignored. No values gives no rows.
    """
    if not 0.0 <= lower <= upper <= 1.0:
        raise ValueError("need 0 <= lower <= upper <= 1")
    q = quantiles(df, value, [lower, upper], by, ["lower", "upper"], method, relative_error)
    return q.select(*by, "lower", "upper", "n")


def _within(value: str, lo, hi):
    return F.col(f"`{value}`").between(lo, hi)


def trim_outliers(
    df: DataFrame,
    value: str = "emissions",
    lower: float = 0.01,
    upper: float = 0.99,
    method: str = "exact",
    relative_error: float = 1e-4,
    by: Sequence[str] = (),
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Keep rows with ``value`` inside its (pooled or per-group) quantile bounds.

    ``df`` should already be free of missing values. Pooled bounds are two
    numbers and enter the filter as literals. Per-group bounds (one small row
    per group) are broadcast when their row count is under a fixed limit and
    joined by shuffle otherwise; group keys match NULL to NULL.
    Pass ``bounds`` to reuse bounds computed earlier.
    """
    if bounds is None:
        bounds = quantile_bounds(df, value, lower, upper, method, relative_error, by)
    if not by:
        limits = pooled_bounds(bounds)
        if limits is None:
            return df.where(F.lit(False))
        return df.where(_within(value, F.lit(limits[0]), F.lit(limits[1])))
    n_groups = bounds.count()
    b = bounds.select(*by, F.col("lower").alias("_lo"), F.col("upper").alias("_hi")).alias("b")
    if n_groups <= BROADCAST_ROW_LIMIT:
        b = F.broadcast(b)
    d = df.alias("d")
    cond = [F.col(f"d.`{k}`").eqNullSafe(F.col(f"b.`{k}`")) for k in by]
    joined = d.join(b, cond, "inner")
    kept = joined.where(F.col(f"d.`{value}`").between(F.col("b._lo"), F.col("b._hi")))
    return kept.select(*[F.col(f"d.`{c}`").alias(c) for c in df.columns])


def pooled_bounds(bounds: DataFrame) -> tuple[float, float] | None:
    """The (lower, upper) pair of pooled bounds, or None when there were no values."""
    rows = bounds.select("lower", "upper").limit(2).collect()
    if len(rows) > 1:
        raise ValueError("pooled bounds must be a single row")
    return (rows[0]["lower"], rows[0]["upper"]) if rows else None


def stage_counts(long: DataFrame, value: str = "emissions", limits: tuple[float, float] | None = None) -> DataFrame:
    """Rows at each cleaning stage, from one aggregation over the long facts.

    Returns ``(stage, rows)`` for 'loaded', 'non_missing' and 'trimmed';
    ``limits`` are the pooled trim bounds (None: nothing survives the trim).
    """
    present = ~is_missing(value)
    if limits is None:
        kept = F.lit(False)
    else:
        kept = present & _within(value, F.lit(limits[0]), F.lit(limits[1]))
    counts = long.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(present).alias("non_missing"),
        F.count_if(kept).alias("trimmed"),
    )
    return counts.unpivot([], ["loaded", "non_missing", "trimmed"], "stage", "rows")
