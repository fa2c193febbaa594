"""The whole emissions analysis as one Spark job.

``full_analysis`` runs the flow of the original batch analysis on a cluster:

    wide rows -> long facts -> drop missing -> trim to percentile bounds
      -> one summary cube -> four summaries -> CSV + Parquet -> report tables

The facts are scanned by the bound passes and once more by the cube; every
summary, report figure and stage count is then derived from the cube, a table
of a few hundred rows. Nothing the size of the facts reaches the driver.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tailpipe.functions.columns import is_missing
from tailpipe.operators.brackets import trimmed_quantiles
from tailpipe.operators.clean import pooled_bounds, quantile_bounds
from tailpipe.operators.distribution import box_extremes, box_table, fences, join_group_table
from tailpipe.operators.report import report_preview, report_totals
from tailpipe.operators.reshape import normalize_types, to_long
from tailpipe.operators.summary import cube_stage_counts, rollup, summaries, summary_cube
from tailpipe.plans.materialize import materialize
from tailpipe.sources.schema import DECLARED_VEHICLES, TOTAL_VEHICLE
from tailpipe.sources.sinks import csv_writers, parquet_writers, run_concurrently, table_writer

log = logging.getLogger("tailpipe")


@dataclass
class Cleaning:
    """Facts at each cleaning stage plus the trim bounds used."""

    facts: DataFrame
    present: DataFrame
    clean: DataFrame
    bounds: DataFrame | None
    limits: tuple[float, float] | None = None
    keep: Column | None = None
    by: Sequence[str] = ()

    def observed_clean(self) -> tuple[DataFrame, Observation]:
        """The clean facts with their row count observed while they are computed.

        ``Observation.get`` returns ``{'trimmed': rows}`` once an action over
        the returned DataFrame has run; counting costs no extra pass.
        """
        observation = Observation("cleaning")
        return self.clean.observe(observation, F.count(F.lit(1)).alias("trimmed")), observation

    def non_missing_count(self) -> int | None:
        """Facts left after dropping missing values, known from the bound passes."""
        if self.bounds is None or self.by:
            return None
        rows = self.bounds.select("n").collect()
        return rows[0]["n"] if rows else 0


def clean_facts(
    facts: DataFrame,
    value: str = "emissions",
    lower: float = 0.01,
    upper: float = 0.99,
    method: str = "exact",
    relative_error: float = 1e-4,
    by: Sequence[str] = (),
    trim: bool = True,
) -> Cleaning:
    """Drop missing values, then trim to the (pooled or per-group) bounds.

    The bounds are computed here (a few small jobs); the cleaned facts stay
    lazy. ``trim=False`` keeps every non-missing fact.
    """
    present_flag = ~is_missing(value)
    present = facts.where(present_flag)
    if not trim:
        return Cleaning(facts, present, present, None, keep=present_flag, by=by)
    bounds = quantile_bounds(present, value, lower, upper, method, relative_error, by)
    if by:
        # Facts keep their group's bounds beside them, so that one scan can count every stage.
        marked = join_group_table(facts, bounds.select(*by, F.col("lower").alias("_lo"), F.col("upper").alias("_hi")), by, how="left")
        marked = marked.select(*[F.col(f"f.`{c}`").alias(c) for c in facts.columns], "_lo", "_hi")
        keep = F.coalesce(present_flag & F.col(f"`{value}`").between(F.col("_lo"), F.col("_hi")), F.lit(False))
        return Cleaning(marked, present, marked.where(keep).drop("_lo", "_hi"), bounds, keep=keep, by=by)
    limits = pooled_bounds(bounds)
    if limits is None:
        keep = F.lit(False)
    else:
        keep = present_flag & F.col(f"`{value}`").between(F.lit(limits[0]), F.lit(limits[1]))
    return Cleaning(facts, present, facts.where(keep), bounds, limits, keep)


def wide_facts(
    wide: DataFrame, exclude: Sequence[str] = (TOTAL_VEHICLE,), include: Sequence[str] | None = None
) -> DataFrame:
    """Long facts of a wide inventory, leaving out ``exclude`` vehicle types."""
    return to_long(wide, exclude=exclude, include=include)


def clean_wide(
    wide: DataFrame,
    exclude: Sequence[str] = (TOTAL_VEHICLE,),
    include: Sequence[str] | None = None,
    **options,
) -> Cleaning:
    """``clean_facts`` of a wide inventory's long facts."""
    return clean_facts(wide_facts(wide, exclude, include), **options)


def analysis_cube(cleaning: Cleaning, value: str = "emissions") -> DataFrame:
    """The summary cube of a cleaning, with stage counts, checkpointed once.

    The cube is small (one row per year, pollutant and vehicle type) and feeds
    every summary, report figure and chart; a checkpoint keeps each of those
    plans short. (Measured: faster downstream than a local relation.)
    """
    if cleaning.keep is not None:
        cube = summary_cube(cleaning.facts, value, keep=cleaning.keep, present=~is_missing(value))
    else:
        cube = summary_cube(cleaning.clean, value)
    return materialize(cube)


@dataclass
class AnalysisResult:
    """Outputs of one analysis run; the DataFrames are small."""

    summaries: dict[str, DataFrame]
    stage_counts: DataFrame
    report_totals: DataFrame
    report_preview: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def analyze_facts(
    facts: DataFrame,
    out_dir: str | None = None,
    digits: int | None = 2,
    method: str = "exact",
    relative_error: float = 1e-4,
    lower: float = 0.01,
    upper: float = 0.99,
    trim: bool = True,
) -> AnalysisResult:
    """Clean long facts, summarise, and (with ``out_dir``) write every table.

    Writes ``<name>_analysis.csv`` and ``<name>_analysis.parquet`` per summary
    plus ``stage_counts``, ``report_totals`` and ``report_preview`` tables;
    reruns replace earlier outputs.
    """
    cleaning = clean_facts(
        facts, lower=lower, upper=upper, method=method, relative_error=relative_error, trim=trim
    )
    return report_cube(analysis_cube(cleaning), out_dir, digits)


def report_cube(
    cube: DataFrame, out_dir: str | None = None, digits: int | None = 2, charts: Mapping[str, DataFrame] | None = None
) -> AnalysisResult:
    """Summaries and report figures of a cube; with ``out_dir``, all written side by side, ``charts`` included."""
    stages = cube_stage_counts(cube)
    tables = summaries(cube, digits)
    totals = report_totals(tables)
    preview = report_preview(tables)
    for row in stages.collect():
        log.info("stage %s: %d rows", row["stage"], row["rows"])
    paths: dict[str, str] = {}
    if out_dir is not None:
        # Every output is small; write them side by side.
        writes = {f"{name}.csv": w for name, w in csv_writers(tables, out_dir).items()}
        writes.update({f"{name}.parquet": w for name, w in parquet_writers(tables, out_dir).items()})
        for name, df in (("stage_counts", stages), ("report_totals", totals), ("report_preview", preview)):
            writes[name] = table_writer(df, os.path.join(out_dir, f"{name}.csv"), "csv", single_file=True)
        for name, df in (charts or {}).items():
            writes[f"chart {name}"] = table_writer(df, os.path.join(out_dir, "charts", name), single_file=True)
        paths = run_concurrently(writes)
    return AnalysisResult(tables, stages, totals, preview, paths)


@dataclass
class Distributions:
    """A cube, the clean facts behind it, and distribution statistics that came from the same scans."""

    cube: DataFrame
    clean: DataFrame
    box_stats: DataFrame
    moments: DataFrame


def clean_with_distributions(facts: DataFrame, value: str = "emissions", lower: float = 0.01, upper: float = 0.99) -> Distributions:
    """Clean facts, their cube, box-plot statistics per pollutant and moments per year, in three scans.

    Two scans find the trim bounds and each pollutant's quartiles together; the
    third fills the cube and finds whiskers, outliers and ranges on the way.
    """
    by = ["pollutant"]
    limits, quartiles = trimmed_quantiles(facts, value, by, [0.25, 0.5, 0.75], ["q1", "median", "q3"], lower, upper)
    v, present = F.col(f"`{value}`"), ~is_missing(value)
    keep = F.lit(False) if limits is None else F.coalesce(present & v.between(*limits), F.lit(False))
    boxes = materialize(fences(quartiles, by, 1.5))
    marked = join_group_table(facts, boxes.select(*by, "fence_lo", "fence_hi"), by, how="left").select("f.*", "fence_lo", "fence_hi")
    inside = v.between(F.col("fence_lo"), F.col("fence_hi"))
    extra = [*box_extremes(v, inside, keep), F.min(F.when(keep, v)).alias("vmin"), F.max(F.when(keep, v)).alias("vmax")]
    cube = materialize(summary_cube(marked, value, keep, present, extra))
    kept = cube.where("n > 0")
    extremes = kept.groupBy(*by).agg(F.min("_in_lo").alias("_in_lo"), F.max("_in_hi").alias("_in_hi"), F.sum("n_outliers").alias("n_outliers"))
    ranges = kept.groupBy(F.col("year").alias("of")).agg(F.min("vmin").alias("vmin"), F.max("vmax").alias("vmax"))
    moments = rollup(cube, ["year"]).join(ranges, F.col("year").eqNullSafe(F.col("of"))).select("year", "n", F.col("std").alias("s"), "vmin", "vmax")
    return Distributions(cube, facts.where(keep), box_table(boxes, extremes, by), moments)


def full_analysis(
    wide: DataFrame,
    out_dir: str | None = None,
    exclude: Sequence[str] = (TOTAL_VEHICLE,),
    include: Sequence[str] | None = None,
    **options,
) -> AnalysisResult:
    """The whole analysis of a wide inventory (``Total`` left out by default)."""
    return analyze_facts(wide_facts(wide, exclude, include), out_dir, **options)


def declared_schema_analysis(wide: DataFrame, out_dir: str | None = None, **options) -> AnalysisResult:
    """The analysis restricted to the eleven declared vehicle types."""
    return full_analysis(wide, out_dir, exclude=(), include=DECLARED_VEHICLES, **options)


def long_table_analysis(
    long: DataFrame, out_dir: str | None = None, exclude: Sequence[str] = (TOTAL_VEHICLE,), **options
) -> AnalysisResult:
    """The analysis of an inventory delivered long, with the year still text.

    Types are normalised first; vehicle types equal to an ``exclude`` entry
    (exact text) are left out.
    """
    facts = normalize_types(long)
    if exclude:
        facts = facts.where(F.col("vehicle_type").isNull() | ~F.col("vehicle_type").isin(list(exclude)))
    return analyze_facts(facts, out_dir, **options)
