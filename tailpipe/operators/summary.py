"""Grouped summaries of clean facts.

All four summaries (temporal, vehicle, pollutant, top contributors) are
roll-ups of one small table, the *cube*: per (year, pollutant, vehicle_type)
the fact count, sum and sum of squared deviations. Building it is one scan with
partial aggregation, so a skewed key never lands whole in one task, and the
summaries then read a table of a few hundred rows. Standard deviations of
roll-ups are merged exactly from the cells' counts, means and squared
deviations (Chan, Golub and LeVeque, 1979), which stays numerically stable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailpipe.functions.columns import round_half_up

CUBE_KEYS = ("year", "pollutant", "vehicle_type")
SUMMARY_NAMES = ("temporal", "vehicle", "pollutant", "top_contributors")

# Sort orders of the summaries; ascending keys put NULL first.
SUMMARY_ORDER = {
    "temporal": ("year", "pollutant"),
    "vehicle": ("vehicle_type", "year"),
    "pollutant": ("pollutant", "year"),
    "top_contributors": ("emissions desc", "vehicle_type", "pollutant"),
}


def summary_cube(
    facts: DataFrame, value: str = "emissions", keep=None, present=None, extra: Sequence[Column] = (), keys: Sequence[str] = CUBE_KEYS
) -> DataFrame:
    """Per (year, pollutant, vehicle_type): row counts, and n, total, m2 of kept facts.

    ``keep`` is an optional boolean column naming the facts the statistics
    use; ``present`` marks non-missing values. Every row still counts towards
    ``n_rows`` (and ``n_present`` when present), so one scan also reports how
    many rows each cleaning step removed. The roll-ups ignore cells with n = 0.
    ``extra`` are further aggregates, named by their aliases, from the same scan;
    more ``keys`` keep several cubes apart in one table.
    """
    v = F.col(f"`{value}`")
    kept_v = v if keep is None else F.when(keep, v)
    present_count = F.count(v) if present is None else F.count_if(present)
    cube = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        present_count.alias("n_present"),
        F.count(kept_v).alias("n"),
        F.sum(kept_v).alias("total"),
        F.var_samp(kept_v).alias("_var"),
        *extra,
    )
    m2 = F.when(F.col("n") > 1, F.col("_var") * (F.col("n") - 1)).otherwise(F.lit(0.0))
    named = ("n_rows", "n_present", "n", "total", "_var")
    others = [c for c in cube.columns if c not in keys and c not in named]
    return cube.select(*keys, "n_rows", "n_present", "n", "total", m2.alias("m2"), *others)


def cube_stage_counts(cube: DataFrame) -> DataFrame:
    """(stage, rows) for 'loaded', 'non_missing' and 'trimmed' from a cube."""
    counts = cube.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("loaded"),
        F.coalesce(F.sum("n_present"), F.lit(0)).cast("long").alias("non_missing"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("trimmed"),
    )
    return counts.unpivot([], ["loaded", "non_missing", "trimmed"], "stage", "rows")


def rollup(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge cube cells to ``keys``: n, total, mean and sample std (NULL for n=1)."""
    keys = list(keys)
    cube = cube.where(F.col("n") > 0)
    cell_mean = F.col("total") / F.col("n")
    group_mean = F.sum("total").over(Window.partitionBy(*keys)) / F.sum("n").over(Window.partitionBy(*keys))
    spread = cube.withColumn("_dev", F.col("n") * (cell_mean - group_mean) ** 2)
    merged = spread.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        (F.sum("m2") + F.sum("_dev")).alias("m2"),
    )
    std = F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1)))
    return merged.select(*keys, "n", "total", (F.col("total") / F.col("n")).alias("mean"), std.alias("std"))


def order_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys``; a key written ``"name desc"`` sorts descending.

    Ascending keys put NULL first, descending keys put it last.
    """
    cols = []
    for key in keys:
        if key.endswith(" desc"):
            cols.append(F.col(key[: -len(" desc")]).desc())
        else:
            cols.append(F.col(key).asc_nulls_first())
    return df.orderBy(*cols)


def _order(df: DataFrame, name: str) -> DataFrame:
    return order_summary(df, SUMMARY_ORDER[name])


def temporal_summary(cube: DataFrame, digits: int | None = 2) -> DataFrame:
    """(year, pollutant, sum, mean, std) ordered by year then pollutant."""
    r = rollup(cube, ["year", "pollutant"])
    out = r.select(
        "year",
        "pollutant",
        round_half_up("total", digits).alias("sum"),
        round_half_up("mean", digits).alias("mean"),
        round_half_up("std", digits).alias("std"),
    )
    return _order(out, "temporal")


def pollutant_summary(cube: DataFrame, digits: int | None = 2) -> DataFrame:
    """The temporal statistics keyed and ordered by pollutant then year."""
    out = temporal_summary(cube, digits).select("pollutant", "year", "sum", "mean", "std")
    return _order(out, "pollutant")


def vehicle_summary(cube: DataFrame, digits: int | None = 2) -> DataFrame:
    """(vehicle_type, year, sum, mean, count), pollutants pooled."""
    r = rollup(cube, ["vehicle_type", "year"])
    out = r.select(
        "vehicle_type",
        "year",
        round_half_up("total", digits).alias("sum"),
        round_half_up("mean", digits).alias("mean"),
        F.col("n").alias("count"),
    )
    return _order(out, "vehicle")


def top_contributors(cube: DataFrame, digits: int | None = 2) -> DataFrame:
    """(vehicle_type, pollutant, emissions): all-year sums, largest first, no limit.

    Ties are broken by vehicle_type then pollutant so the order is total.
    """
    r = cube.where(F.col("n") > 0).groupBy("vehicle_type", "pollutant").agg(F.sum("total").alias("total"))
    out = r.select("vehicle_type", "pollutant", round_half_up("total", digits).alias("emissions"))
    return _order(out, "top_contributors")


def summaries(cube: DataFrame, digits: int | None = 2) -> dict[str, DataFrame]:
    """The four summaries by name, in report order."""
    return {
        "temporal": temporal_summary(cube, digits),
        "vehicle": vehicle_summary(cube, digits),
        "pollutant": pollutant_summary(cube, digits),
        "top_contributors": top_contributors(cube, digits),
    }


def ordered_summary(summary: DataFrame, order: Sequence[str], position: str = "position") -> DataFrame:
    """Prefix a summary with its 1-based row position in ``order`` (NULLs first).

    Meant for summaries, whose size is bounded by the number of groups; the
    numbering is one window over the whole (small) table.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = summary.withColumn(position, F.row_number().over(w).cast("int"))
    return numbered.select(position, *summary.columns).orderBy(position)


def query_facts(facts: DataFrame, sql: str, view: str = "emissions_data", args: Mapping | None = None) -> DataFrame:
    """Register ``facts`` as a temporary view and run a SQL statement over it."""
    facts.createOrReplaceTempView(view)
    return facts.sparkSession.sql(sql, args=dict(args) if args else None)


def distinct_keys(facts: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` (NULL once), ascending with NULL first."""
    return facts.select(key).distinct().orderBy(F.col(key).asc_nulls_first())
