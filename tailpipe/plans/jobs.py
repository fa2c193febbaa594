"""Ready-to-run jobs over an inventory folder.

Each job takes a ``SparkSession`` and the folder holding the inventory tables
(``link_emissions``, ``emission_facts``, ``emission_workbooks`` as Parquet) and
returns a DataFrame. Jobs that write files take an optional ``out_dir``; without
one they write to a new folder under the session's checkpoint folder.

The defaults follow the analysis of a road-link inventory: the source's own
``Total`` column is left out, missing values are dropped, and facts are trimmed
to the exact pooled 1st..99th percentile range before summarising.
"""

from __future__ import annotations

import logging
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.operators import compare, distribution, links, summary
from tailpipe.operators.clean import drop_missing as drop_missing_rows
from tailpipe.operators.clean import quantile_bounds as bounds_of
from tailpipe.operators.clean import trim_outliers as trim_rows
from tailpipe.operators.reshape import decode_measure_names as decode_names
from tailpipe.operators.reshape import normalize_types as normalize
from tailpipe.operators.reshape import select_measures as select_prefixed
from tailpipe.operators.reshape import to_long
from tailpipe.operators.reshape import unpivot_long as unpivot
from tailpipe.plans import deliveries, standing
from tailpipe.plans.analysis import (
    analysis_cube,
    clean_facts as clean_facts_of,
    clean_wide,
    clean_with_distributions,
    declared_schema_analysis,
    full_analysis as run_full_analysis,
    long_table_analysis,
    report_cube,
    wide_facts,
)
from tailpipe.plans.materialize import run_output_dir
from tailpipe.sources import sinks
from tailpipe.sources.schema import DECLARED_YEARS
from tailpipe.sources.schema import conform_wide as conform
from tailpipe.sources.tables import read_table

log = logging.getLogger("tailpipe")

LINKS = "link_emissions"
LONG = "emission_facts"
WORKBOOKS = "emission_workbooks"

# Pollutant columns of the pollutant cross-tabs, matched exactly.
POLLUTANT_COLUMNS = ("co2", "nox", "pm10", "pm25")

# Year columns of the vehicle-by-year cross-tab: the inventory's years.
YEAR_COLUMNS = DECLARED_YEARS

# Default statement of ``facts_sql``: facts and zeros per pollutant, and the vehicle type of the largest.
FACTS_SQL = """
SELECT pollutant,
       count(*) AS facts,
       count_if(emissions = 0) AS zero_facts,
       max_by(vehicle_type, emissions) AS largest_fact_of
FROM emissions_data
GROUP BY pollutant
ORDER BY facts DESC, pollutant
"""

FACT_OUTPUT = ("TOID", "pollutant", "emissions_units", "year", "vehicle_type", "emissions")
SUMMARY_SCHEMAS = {
    "temporal": "year int, pollutant string, sum double, mean double, std double",
    "vehicle": "vehicle_type string, year int, sum double, mean double, count bigint",
    "pollutant": "pollutant string, year int, sum double, mean double, std double",
    "top_contributors": "vehicle_type string, pollutant string, emissions double",
}


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINKS)


def _cube(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return analysis_cube(clean_wide(_links(spark, data_dir), **options))


def _clean(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return clean_wide(_links(spark, data_dir), **options).clean


def _present(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing_rows(to_long(_links(spark, data_dir), exclude=("Total",)))


# Reshaping and loading


def select_measures(spark: SparkSession, data_dir: str, prefix: str = "Road_Car_") -> DataFrame:
    """Identifiers plus the measure columns starting with ``prefix``."""
    return select_prefixed(_links(spark, data_dir), prefix=prefix)


def unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure cell as its own row with its column name; NULLs kept."""
    return unpivot(_links(spark, data_dir))


def decode_measure_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle type and year decoded from each measure column name."""
    return decode_names(spark, _links(spark, data_dir).columns)


def load_long_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide row unpivoted into one long fact per measure, ``Total`` included.

    Reports the loaded row count: wide rows (the Parquet row count, read from
    file metadata) times measure columns, which the unpivot emits exactly.
    """
    links = _links(spark, data_dir)
    facts = to_long(links, exclude=())
    measures = len([c for c in links.columns if c.startswith("Road_")])
    log.info("loaded %d facts (%d measures per row)", links.count() * measures, measures)
    return facts


def conform_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link table bound by name to the declared 36-column schema."""
    return conform(_links(spark, data_dir))


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long facts with the year text parsed to int."""
    return normalize(read_table(spark, data_dir, LONG))


# Cleaning


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long facts of all 48 columns without NULL or NaN emissions."""
    return drop_missing_rows(to_long(_links(spark, data_dir), exclude=()))


def clean_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing facts trimmed to the exact pooled 1st..99th percentiles.

    Reports the rows loaded (wide rows times measures, from the Parquet row
    count), left after dropping missing values (known from the bound passes)
    and kept by the trim; the last are counted while the caller computes the
    facts, so no report costs a scan.
    """
    wide = _links(spark, data_dir)
    cleaning = clean_wide(wide)
    measures = len([c for c in wide.columns if c.startswith("Road_") and not c.startswith("Road_Total_")])
    log.info("stage loaded: %d rows", wide.count() * measures)
    log.info("stage non_missing: %d rows", cleaning.non_missing_count())
    clean, observation = cleaning.observed_clean()
    if log.isEnabledFor(logging.INFO):
        threading.Thread(target=lambda: log.info("stage trimmed: %d rows", observation.get["trimmed"]), daemon=True).start()
    return clean.select(*FACT_OUTPUT)


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pooled 1st and 99th percentiles of the non-missing facts."""
    return bounds_of(_present(spark, data_dir))


def quantile_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate pooled bounds at a relative rank error of 0.01."""
    return bounds_of(_present(spark, data_dir), method="approx", relative_error=0.01)


def quantile_bounds_by_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st and 99th percentiles per pollutant (exact text, NULL its own group)."""
    b = bounds_of(_present(spark, data_dir), by=["pollutant"])
    return b.orderBy(F.col("pollutant").asc_nulls_first())


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-delivered facts, normalised, without missing values, trimmed pooled."""
    facts = drop_missing_rows(normalize(read_table(spark, data_dir, LONG)))
    return trim_rows(facts)


def trim_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim with approximate bounds at relative rank error 0.01."""
    return trim_rows(_present(spark, data_dir), method="approx", relative_error=0.01).select(*FACT_OUTPUT)


def trim_outliers_by_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each fact to its own pollutant's exact 1st..99th percentile range."""
    return trim_rows(_present(spark, data_dir), by=["pollutant"]).select(*FACT_OUTPUT)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, non-missing and kept by the trim."""
    return summary.cube_stage_counts(_cube(spark, data_dir))


# Summaries


def temporal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly statistics per pollutant over the clean facts."""
    return summary.temporal_summary(_cube(spark, data_dir))


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sums, means and counts per vehicle type, pollutants pooled."""
    return summary.vehicle_summary(_cube(spark, data_dir))


def pollutant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per pollutant and year."""
    return summary.pollutant_summary(_cube(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-year totals per vehicle type and pollutant, largest first."""
    return summary.top_contributors(_cube(spark, data_dir))


def top_contributors_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-year totals per vehicle type and pollutant, unrounded."""
    return summary.top_contributors(_cube(spark, data_dir), digits=None)


def ordered_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temporal summary with its row position."""
    return summary.ordered_summary(summary.temporal_summary(_cube(spark, data_dir)), ["year", "pollutant"])


def facts_sql(spark: SparkSession, data_dir: str, sql: str = FACTS_SQL) -> DataFrame:
    """Run ``sql`` over the clean facts registered as ``emissions_data``."""
    return summary.query_facts(_clean(spark, data_dir), sql)


def distinct_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pollutant values of the clean facts."""
    return summary.distinct_keys(_clean(spark, data_dir), "pollutant")


def temporal_summary_per_pollutant_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal summary with each pollutant trimmed to its own range."""
    return summary.temporal_summary(_cube(spark, data_dir, by=["pollutant"]))


def temporal_summary_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal summary of every non-missing fact (no trim)."""
    return summary.temporal_summary(_cube(spark, data_dir, trim=False))


def vehicle_summary_including_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle summary that treats the source's Total as a vehicle type."""
    return summary.vehicle_summary(_cube(spark, data_dir, exclude=()))


# Comparisons and chart data


def _vehicle_totals(cube: DataFrame) -> DataFrame:
    return compare.group_totals(summary.vehicle_summary(cube), "vehicle_type")


def vehicle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per vehicle type, summed from the rounded yearly sums."""
    return _vehicle_totals(_cube(spark, data_dir)).orderBy(F.col("vehicle_type").asc_nulls_first())


def vehicle_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle type's percentage of all totals."""
    return compare.contribution_share(_vehicle_totals(_cube(spark, data_dir)), "vehicle_type")


def top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vehicle types with the largest totals."""
    return compare.top_k_groups(_vehicle_totals(_cube(spark, data_dir)), "vehicle_type", 5)


def _top_vehicle_trends(cube: DataFrame) -> DataFrame:
    vehicles = summary.vehicle_summary(cube)
    top = compare.top_k_groups(compare.group_totals(vehicles, "vehicle_type"), "vehicle_type", 5)
    return compare.top_k_trends(vehicles, top, "vehicle_type")


def top_vehicle_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sums of the five largest vehicle types, in rank order."""
    return _top_vehicle_trends(_cube(spark, data_dir))


def _pollutant_trends(cube: DataFrame) -> DataFrame:
    return compare.trend_series(summary.temporal_summary(cube), "pollutant")


def pollutant_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """One yearly series of sums per pollutant."""
    return _pollutant_trends(_cube(spark, data_dir))


def _pivot_vehicle_year(cube: DataFrame) -> DataFrame:
    return compare.crosstab(summary.vehicle_summary(cube), "vehicle_type", "year", "sum", YEAR_COLUMNS)


def _pivot_vehicle_pollutant(cube: DataFrame) -> DataFrame:
    return compare.crosstab(
        summary.top_contributors(cube), "vehicle_type", "pollutant", "emissions", POLLUTANT_COLUMNS
    )


def _pivot_year_pollutant(cube: DataFrame) -> DataFrame:
    return compare.crosstab(summary.pollutant_summary(cube), "year", "pollutant", "mean", POLLUTANT_COLUMNS)


def pivot_vehicle_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle type by year matrix of yearly sums."""
    return _pivot_vehicle_year(_cube(spark, data_dir))


def pivot_vehicle_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle type by pollutant matrix of all-year totals."""
    return _pivot_vehicle_pollutant(_cube(spark, data_dir))


def pivot_year_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by pollutant matrix of mean emissions."""
    return _pivot_year_pollutant(_cube(spark, data_dir))


# Distributions

OUTLIER_COLUMNS = ("TOID", "pollutant", "year", "vehicle_type", "emissions")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of clean facts per pollutant."""
    return distribution.box_stats(_clean(spark, data_dir), "pollutant")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean facts outside their pollutant's box-plot fences."""
    return distribution.box_outliers(_clean(spark, data_dir), "pollutant", columns=OUTLIER_COLUMNS)


def box_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of clean facts per year."""
    return distribution.box_stats(_clean(spark, data_dir), "year")


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per pollutant whose quartiles are values of the pollutant, each nearest to its rank."""
    return distribution.box_stats(_clean(spark, data_dir), "pollutant", method="nearest")


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact yearly kernel density on a 100-point grid."""
    return distribution.density_grid(_clean(spark, data_dir), "year")


def density_grid_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly kernel density from binned facts, within 0.1% of the peak."""
    return distribution.density_grid_binned(_clean(spark, data_dir), "year")


# Reports and outputs


def _summaries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return summary.summaries(_cube(spark, data_dir))


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each summary's rounded sums, as number and text."""
    from tailpipe.operators.report import report_totals as totals

    return totals(_summaries(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of each summary."""
    from tailpipe.operators.report import report_preview as previews

    return previews(_summaries(spark, data_dir))


def write_summaries_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four summaries as CSV; return the vehicle summary read back."""
    out_dir = out_dir or run_output_dir(spark, "summaries-csv")
    paths = sinks.write_csv(_summaries(spark, data_dir), out_dir)
    return sinks.read_csv(spark, paths["vehicle"], SUMMARY_SCHEMAS["vehicle"])


def write_summaries_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four summaries as Parquet; return the pollutant summary read back."""
    out_dir = out_dir or run_output_dir(spark, "summaries-parquet")
    paths = sinks.write_parquet(_summaries(spark, data_dir), out_dir)
    return sinks.read_parquet(spark, paths["pollutant"])


def full_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis of the link table; returns the contributor table read back."""
    out_dir = out_dir or run_output_dir(spark, "full-analysis")
    result = run_full_analysis(_links(spark, data_dir), out_dir)
    return sinks.read_parquet(spark, result.paths["top_contributors.parquet"])


def full_analysis_declared_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis over the eleven declared vehicle types; returns the temporal summary."""
    out_dir = out_dir or run_output_dir(spark, "declared-analysis")
    result = declared_schema_analysis(_links(spark, data_dir), out_dir)
    return sinks.read_parquet(spark, result.paths["temporal.parquet"])


def long_table_full_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis of the long-delivered facts; returns the vehicle summary."""
    out_dir = out_dir or run_output_dir(spark, "long-analysis")
    result = long_table_analysis(read_table(spark, data_dir, LONG), out_dir)
    return sinks.read_parquet(spark, result.paths["vehicle.parquet"])


CHARTS = (
    (1, "pollutant_trends"),
    (2, "pivot_vehicle_year"),
    (3, "box_stats"),
    (4, "pivot_vehicle_pollutant"),
    (5, "density_grid"),
    (6, "vehicle_share"),
    (7, "top_vehicle_trends"),
    (8, "pivot_year_pollutant"),
)


def chart_tables(
    clean: DataFrame, cube: DataFrame, box_stats: DataFrame | None = None, moments: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The data behind the eight charts of the analysis, by chart name.

    Box-plot statistics and the yearly moments save scans where they are known.
    """
    return {
        "pollutant_trends": _pollutant_trends(cube),
        "pivot_vehicle_year": _pivot_vehicle_year(cube),
        "box_stats": distribution.box_stats(clean, "pollutant") if box_stats is None else box_stats,
        "pivot_vehicle_pollutant": _pivot_vehicle_pollutant(cube),
        "density_grid": distribution.density_grid(clean, "year", moments=moments),
        "vehicle_share": compare.contribution_share(_vehicle_totals(cube), "vehicle_type"),
        "top_vehicle_trends": _top_vehicle_trends(cube),
        "pivot_year_pollutant": _pivot_year_pollutant(cube),
    }


def chart_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each chart's table as Parquet; return (chart, name, rows)."""
    out_dir = out_dir or run_output_dir(spark, "chart-data")
    cleaning = clean_wide(_links(spark, data_dir))
    cube = analysis_cube(cleaning)
    # The box and density charts re-read the clean facts per pass (pruned
    # columnar scans) instead of caching a fact-sized table on the executors.
    tables = chart_tables(cleaning.clean.select(*FACT_OUTPUT), cube)
    writes = {name: sinks.table_writer(tables[name], f"{out_dir}/{name}", "parquet", True) for _, name in CHARTS}
    paths = sinks.run_concurrently(writes)
    counts = [(chart, name, sinks.read_parquet(spark, paths[name]).count()) for chart, name in CHARTS]
    return spark.createDataFrame(counts, "chart int, name string, rows bigint").orderBy("chart")


# What each chart plots: its series, its horizontal axis and its values; a list names the columns that are values.
CHART_AXES = {
    "pollutant_trends": ("pollutant", "year", "sum"),
    "pivot_vehicle_year": ("column", "vehicle_type", [str(y) for y in YEAR_COLUMNS]),
    "box_stats": ("pollutant", "column", ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]),
    "pivot_vehicle_pollutant": ("column", "vehicle_type", list(POLLUTANT_COLUMNS)),
    "density_grid": ("year", "i", "density"),
    "vehicle_share": (None, "vehicle_type", "share_pct"),
    "top_vehicle_trends": ("vehicle_type", "year", "sum"),
    "pivot_year_pollutant": ("year", "column", list(POLLUTANT_COLUMNS)),
}


def charted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value of the charts as (chart, series, x, value); empty cells of cross-tabs give no row."""
    parts = []
    for chart, name in CHARTS:
        (series, x, value), table = CHART_AXES[name], tables[name]
        if isinstance(value, list):
            ids = [c for c in (series, x) if c != "column"]
            cells = [F.col(f"`{c}`").cast("double").alias(c) for c in value]
            table, value = table.unpivot(ids, cells, "column", "value"), "value"
            if name.startswith("pivot_"):
                table = table.where("value IS NOT NULL")
        parts.append(
            table.select(
                F.lit(chart).alias("chart"),
                (F.lit(None) if series is None else F.col(series)).cast("string").alias("series"),
                F.col(x).cast("string").alias("x"),
                F.col(value).cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def full_analysis_with_charts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis and the data of its eight charts from one cleaning; returns every charted value.

    Four scans of the links do what ``full_analysis`` and ``chart_data`` need
    more than ten for: two find the trim bounds and the quartiles together, one
    fills the cube and finds whiskers and ranges, one computes the densities.
    """
    out_dir = out_dir or run_output_dir(spark, "charted-analysis")
    found = clean_with_distributions(wide_facts(_links(spark, data_dir)))
    tables = chart_tables(found.clean, found.cube, found.box_stats, found.moments)
    result = report_cube(found.cube, out_dir, charts=tables)
    return charted_values({name: sinks.read_parquet(spark, result.paths[f"chart {name}"]) for name in tables})


# Questions about single links, projections and the source's own totals


def link_hotspots(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The road links that emit most, per pollutant and year; see ``operators.links``."""
    return links.link_hotspots(_links(spark, data_dir), top)


def projected_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each vehicle type's emissions from the base year to each projection, over the same links."""
    bounds = quantile_bounds(spark, data_dir).first()
    limits = (0.0, 0.0) if bounds is None else (bounds.lower, bounds.upper)
    found = links.projected_change(_links(spark, data_dir), *limits)
    return found.limit(0) if bounds is None else found


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the source's ``Total`` is the sum of the vehicle types, per pollutant and year."""
    return links.total_reconciliation(_links(spark, data_dir))


def restore_missing_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restore vehicle cells that follow from the source's ``Total``, write the repaired inventory and report what that recovers."""
    wide = _links(spark, data_dir)
    out_dir = out_dir or run_output_dir(spark, "restored-cells")
    sinks.write_table(links.restore_cells(wide), f"{out_dir}/link_emissions")
    return links.restoration_report(wide)


def double_counted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road links that several rows name for one pollutant, as copies, revisions or parts of merged links."""
    return links.double_counted_links(_links(spark, data_dir))


def emission_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each pollutant's yearly emissions that the top 1 to 100 percent of links emit."""
    return links.emission_concentration(_links(spark, data_dir))


# Spreadsheet deliveries


def _workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORKBOOKS)


def workbook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable files and sheets lacking declared columns, with the reason."""
    from tailpipe.sources.workbooks import workbook_quarantine as quarantine

    return quarantine(_workbook_files(spark, data_dir))


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every readable workbook with row count and conformance."""
    from tailpipe.sources.workbooks import sheet_inventory

    return sheet_inventory(_workbook_files(spark, data_dir))


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of the first sheet of each readable workbook that carries the declared columns."""
    from tailpipe.sources.workbooks import ingest_workbooks

    return ingest_workbooks(_workbook_files(spark, data_dir), sheet=0)


def workbook_full_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis from workbook files; returns the vehicle summary.

    Ingests the first sheet of each readable file when it carries the declared
    columns, writes the quarantine list next to the summaries, and analyses
    the eleven declared vehicle types.
    """
    from tailpipe.sources.schema import declared_columns
    from tailpipe.sources.workbooks import decode_workbooks, quarantine_of, rows_of

    out_dir = out_dir or run_output_dir(spark, "workbook-analysis")
    files = _workbook_files(spark, data_dir)
    # Decoding runs Python over every archive: decode once, land the result as
    # Parquet, and read rows and quarantine from it; the bound passes and the
    # summary scan then read columns instead of re-decoding.
    landed = sinks.write_table(decode_workbooks(files, sheet=0), f"{out_dir}/decoded", "parquet")
    decoded = sinks.read_parquet(spark, landed)
    sinks.write_table(quarantine_of(decoded), f"{out_dir}/quarantine", "parquet", single_file=True)
    wide = rows_of(decoded).select(*[F.col(f"`{c}`") for c in declared_columns()])
    result = run_full_analysis(wide, out_dir, exclude=())
    return sinks.read_parquet(spark, result.paths["vehicle.parquet"])


def _landed_sheets(files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows of all conforming sheets and the quarantine list, from workbooks decoded once into ``out_dir``."""
    from tailpipe.sources.workbooks import decode_workbooks, quarantine_of, rows_of

    landed = sinks.write_table(decode_workbooks(files, sheet=None), f"{out_dir}/decoded", "parquet")
    decoded = sinks.read_parquet(files.sparkSession, landed)
    return rows_of(decoded), quarantine_of(decoded)


def all_deliveries_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One temporal summary of wide rows, long rows and all workbook sheets together.

    Labels are made alike, the source's totals left out, and all facts trimmed
    to one exact pooled range. Writes the summary as CSV and Parquet and the
    quarantine list, and reports the rows loaded and left after cleaning.
    """
    out_dir = out_dir or run_output_dir(spark, "all-deliveries")
    rows, quarantine = _landed_sheets(_workbook_files(spark, data_dir), out_dir)
    sinks.write_table(quarantine, f"{out_dir}/quarantine", "parquet", single_file=True)
    facts = deliveries.delivered_facts([_links(spark, data_dir), rows], read_table(spark, data_dir, LONG))
    cube = analysis_cube(clean_facts_of(facts))
    for row in summary.cube_stage_counts(cube).collect():
        log.info("stage %s: %d rows", row["stage"], row["rows"])
    found = {"temporal": deliveries.counted_summary(cube)}
    sinks.write_csv(found, out_dir)
    return sinks.read_parquet(spark, sinks.write_parquet(found, out_dir)["temporal"])


def monthly_releases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The temporal summary as released each month, while workbook deliveries land, late ones included.

    The files are read as a stream and decoded once. Each release's four
    summaries are published together, next to the rows and the quarantine list.
    """
    from tailpipe.streaming.landing import file_table_stream, read_ingested, start_ingest

    out_dir = out_dir or run_output_dir(spark, "monthly-releases")
    files = _workbook_files(spark, data_dir)
    stream = file_table_stream(spark, data_dir, WORKBOOKS, files.schema)
    start_ingest(stream, out_dir, f"{out_dir}/_checkpoint", sheet=None, available_now=True).awaitTermination()
    months = files.select(F.col("path").alias("file"), F.trunc(F.to_utc_timestamp("modification_time", F.current_timezone()), "month").alias("landed"))
    rows = read_ingested(spark, out_dir).join(months, F.col("path") == F.col("file"))
    return deliveries.monthly_releases(rows, months, f"{out_dir}/releases")


def standing_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The temporal summary of all workbook deliveries, from states that are stored month by month.

    Each month in which files landed is one delivery. With the ``state_dir`` of
    an earlier run, only files of later months are decoded, and of the earlier
    facts only those near the trim bounds are read. Run it when a month is over.
    """
    from tailpipe.sources.workbooks import ingest_workbooks

    state_dir = state_dir or run_output_dir(spark, "standing-summary")
    landed = F.date_format(F.to_utc_timestamp("modification_time", F.current_timezone()), "yyyy-MM")
    files = _workbook_files(spark, data_dir).withColumn("month", landed)
    stored = standing.deliveries(spark, state_dir)
    for month in sorted({r.month for r in files.select("month").distinct().collect()} - stored.keys()):
        rows = ingest_workbooks(files.where(F.col("month") == month), sheet=None)
        standing.add_delivery(to_long(rows), state_dir, month)
    return deliveries.counted_summary(standing.standing_cube(spark, state_dir))


def workbook_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the workbook table as a stream; return the rows landed so far.

    Every conforming sheet of every readable file is decoded (one sheet per
    pollutant), micro-batch by micro-batch, with unreadable files and
    non-conforming sheets quarantined next to the rows.
    """
    from tailpipe.streaming.landing import file_table_stream, read_ingested, start_ingest

    out_dir = out_dir or run_output_dir(spark, "workbook-stream")
    schema = _workbook_files(spark, data_dir).schema
    stream = file_table_stream(spark, data_dir, WORKBOOKS, schema)
    start_ingest(stream, out_dir, f"{out_dir}/_checkpoint", sheet=None, available_now=True).awaitTermination()
    return read_ingested(spark, out_dir)


def pollutant_units_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit labels per pollutant with their row counts, before sums mix them.

    Summaries add emissions across rows, so every pollutant should carry one
    unit; a second label (a variant spelling or a note) shows up here as an
    extra row. One partial aggregation over the link rows.
    """
    links = _links(spark, data_dir).select("pollutant", "emissions_units")
    counts = links.groupBy("pollutant", "emissions_units").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("pollutant").asc_nulls_first(), F.col("rows").desc(), F.col("emissions_units").asc_nulls_first())
