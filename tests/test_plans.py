"""Physical plans: pruned scans, no Python per row, no Cartesian products."""

import contextlib
import io
import os
import re

import pytest

from tailpipe.plans import jobs


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


FACT_JOBS = [
    jobs.clean_facts,
    jobs.temporal_summary,
    jobs.vehicle_summary,
    jobs.top_contributors,
    jobs.trim_outliers_by_pollutant,
    jobs.box_stats,
    jobs.box_outliers,
    jobs.density_grid,
    jobs.density_grid_binned,
    jobs.stage_counts,
    jobs.trim_outliers,
]


@pytest.mark.parametrize("job", FACT_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, data_root, job):
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "CartesianProduct"):
        assert node not in plan


def test_clean_facts_scan_is_pruned_and_trim_is_literal(spark, data_root):
    plan = plan_of(jobs.clean_facts(spark, os.path.join(data_root, "sf0.001")))
    read = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert "Road_Total_2019" not in read
    assert "Road_Car_Diesel_2019" in read
    assert "Join" not in plan
    assert re.search(r"emissions >= [-0-9.E]+\) AND \(\S*emissions <= [-0-9.E]+", plan)


def test_cube_reads_only_what_it_aggregates(spark, data_root):
    from tailpipe.functions.columns import is_missing
    from tailpipe.operators.summary import summary_cube
    from tailpipe.plans.analysis import clean_wide

    wide = spark.read.parquet(os.path.join(data_root, "sf0.001", "link_emissions.parquet"))
    cleaning = clean_wide(wide)
    plan = plan_of(summary_cube(cleaning.facts, keep=cleaning.keep, present=~is_missing("emissions")))
    read = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert "TOID" not in read and "emissions_units" not in read and "Road_Total" not in read
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 1 and "partial_sum" in plan


def test_workbook_decoding_is_the_only_python_step(spark, data_root):
    plan = plan_of(jobs.workbook_sheet_inventory(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan
