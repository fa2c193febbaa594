"""Every job with a DuckDB statement returns the same rows and columns."""

import os

import pytest

from tailpipe.plans import duckdb_sql as sql
from tailpipe.plans import jobs
from tests.compare import duck, same_rows

CASES = [
    (jobs.select_measures, sql.SELECT_CAR_MEASURES_SQL),
    (jobs.unpivot_long, sql.UNPIVOT_LONG_SQL),
    (jobs.decode_measure_names, sql.DECODE_MEASURE_NAMES_SQL),
    (jobs.normalize_types, sql.NORMALIZE_TYPES_SQL),
    (jobs.drop_missing, sql.DROP_MISSING_SQL),
    (jobs.clean_facts, sql.CLEAN_FACTS_SQL),
    (jobs.quantile_bounds, sql.QUANTILE_BOUNDS_SQL),
    (jobs.trim_outliers, sql.TRIM_LONG_FACTS_SQL),
    (jobs.quantile_bounds_by_pollutant, sql.QUANTILE_BOUNDS_BY_POLLUTANT_SQL),
    (jobs.trim_outliers_by_pollutant, sql.TRIM_BY_POLLUTANT_SQL),
    (jobs.stage_counts, sql.STAGE_COUNTS_SQL),
    (jobs.vehicle_totals, sql.VEHICLE_TOTALS_SQL),
    (jobs.vehicle_share, sql.VEHICLE_SHARE_SQL),
    (jobs.top_vehicles, sql.TOP_VEHICLES_SQL),
    (jobs.top_vehicle_trends, sql.TOP_VEHICLE_TRENDS_SQL),
    (jobs.pollutant_trends, sql.POLLUTANT_TRENDS_SQL),
    (jobs.pivot_vehicle_year, sql.PIVOT_VEHICLE_YEAR_SQL),
    (jobs.pivot_vehicle_pollutant, sql.PIVOT_VEHICLE_POLLUTANT_SQL),
    (jobs.pivot_year_pollutant, sql.PIVOT_YEAR_POLLUTANT_SQL),
    (jobs.box_stats, sql.BOX_STATS_SQL),
    (jobs.box_outliers, sql.BOX_OUTLIERS_SQL),
    (jobs.box_stats_by_year, sql.BOX_STATS_BY_YEAR_SQL),
    (jobs.density_grid, sql.DENSITY_GRID_SQL),
    (jobs.full_analysis, sql.TOP_CONTRIBUTORS_SQL),
    (jobs.full_analysis_declared_schema, sql.DECLARED_SCHEMA_TEMPORAL_SQL),
    (jobs.long_table_full_analysis, sql.LONG_TABLE_VEHICLE_SUMMARY_SQL),
    (jobs.conform_wide, sql.CONFORM_WIDE_SQL),
    (jobs.load_long_facts, sql.LOAD_LONG_FACTS_SQL),
    (jobs.temporal_summary, sql.TEMPORAL_SUMMARY_SQL),
    (jobs.vehicle_summary, sql.VEHICLE_SUMMARY_SQL),
    (jobs.pollutant_summary, sql.POLLUTANT_SUMMARY_SQL),
    (jobs.top_contributors, sql.TOP_CONTRIBUTORS_SQL),
    (jobs.top_contributors_unrounded, sql.TOP_CONTRIBUTORS_UNROUNDED_SQL),
    (jobs.ordered_summary, sql.ORDERED_SUMMARY_SQL),
    (jobs.distinct_pollutants, sql.DISTINCT_POLLUTANTS_SQL),
    (jobs.report_totals, sql.REPORT_TOTALS_SQL),
    (jobs.report_preview, sql.REPORT_PREVIEW_SQL),
    (jobs.write_summaries_csv, sql.VEHICLE_SUMMARY_SQL),
    (jobs.write_summaries_parquet, sql.POLLUTANT_SUMMARY_SQL),
    (jobs.temporal_summary_per_pollutant_trim, sql.TEMPORAL_SUMMARY_PER_POLLUTANT_TRIM_SQL),
    (jobs.temporal_summary_untrimmed, sql.TEMPORAL_SUMMARY_UNTRIMMED_SQL),
    (jobs.vehicle_summary_including_total, sql.VEHICLE_SUMMARY_INCLUDING_TOTAL_SQL),
    (jobs.pollutant_units_check, sql.POLLUTANT_UNITS_CHECK_SQL),
    (jobs.restore_missing_cells, sql.RESTORE_MISSING_CELLS_SQL),
    (jobs.double_counted_links, sql.DOUBLE_COUNTED_LINKS_SQL),
    (jobs.emission_concentration, sql.EMISSION_CONCENTRATION_SQL),
]

# Fewer cases on the odd copy (nulls, repeated rows and keys), where the
# cleaning and grouping rules matter most.
ODD_CASES = {
    "clean_facts",
    "normalize_types",
    "trim_outliers",
    "quantile_bounds_by_pollutant",
    "temporal_summary",
    "vehicle_summary",
    "top_contributors",
    "box_stats",
    "density_grid",
    "long_table_full_analysis",
    "pivot_vehicle_pollutant",
    "stage_counts",
    "pollutant_units_check",
    "restore_missing_cells",
    "double_counted_links",
    "emission_concentration",
}


def _params():
    for job, statement in CASES:
        yield pytest.param("sf0.001", job, statement, id=f"sf0.001-{job.__name__}")
        if job.__name__ in ODD_CASES:
            yield pytest.param("odd", job, statement, id=f"odd-{job.__name__}")


@pytest.mark.parametrize("folder,job,statement", list(_params()))
def test_job_matches_statement(spark, data_root, folder, job, statement):
    data_dir = os.path.join(data_root, folder)
    df = job(spark, data_dir)
    rel = duck(data_dir).execute(statement)
    assert df.columns == [d[0] for d in rel.description]
    same_rows([tuple(r) for r in df.collect()], rel.fetchall())
