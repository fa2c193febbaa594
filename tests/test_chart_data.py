"""The chart tables equal the standalone jobs that define them."""

import os
import time

from tailpipe.operators.summary import cube_stage_counts
from tailpipe.plans import jobs
from tailpipe.plans.analysis import analysis_cube, clean_wide
from tests.compare import same_rows


def test_chart_rows_match_their_jobs(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    charts = {r.name: (r.chart, r.rows) for r in jobs.chart_data(spark, data_dir, scratch).collect()}
    assert [charts[name][0] for _, name in jobs.CHARTS] == list(range(1, 9))
    for _, name in jobs.CHARTS:
        assert charts[name][1] == getattr(jobs, name)(spark, data_dir).count(), name
    written = spark.read.parquet(os.path.join(scratch, "vehicle_share"))
    assert written.columns == ["vehicle_type", "total", "share_pct"]


def test_charted_values_from_shared_scans(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    found = jobs.full_analysis_with_charts(spark, data_dir, scratch)
    alone = jobs.charted_values({name: getattr(jobs, name)(spark, data_dir) for _, name in jobs.CHARTS})
    same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in alone.collect()])
    sums = spark.read.parquet(os.path.join(scratch, "temporal_analysis.parquet"))
    assert {(r.pollutant, str(r.year), r["sum"]) for r in sums.collect()} == {tuple(r)[1:] for r in found.where("chart = 1").collect()}


def test_analyses_of_an_empty_inventory(spark, data_root, scratch):
    links = spark.read.parquet(os.path.join(data_root, "odd", "link_emissions.parquet"))
    links.limit(0).write.parquet(os.path.join(scratch, "link_emissions.parquet"))
    for job in (jobs.projected_change, jobs.restore_missing_cells, jobs.double_counted_links, jobs.emission_concentration, jobs.full_analysis_with_charts):
        assert job(spark, scratch).count() == 0, job.__name__


def test_stage_counts_after_a_trim_by_pollutant(spark, data_root):
    wide = spark.read.parquet(os.path.join(data_root, "odd", "link_emissions.parquet"))
    pooled, own = clean_wide(wide), clean_wide(wide, by=["pollutant"])
    counts = [{r.stage: r["rows"] for r in cube_stage_counts(analysis_cube(c)).collect()} for c in (pooled, own)]
    assert counts[0]["loaded"] == counts[1]["loaded"] == wide.count() * 45
    assert counts[0]["non_missing"] == counts[1]["non_missing"] < counts[1]["loaded"]
    assert counts[1]["trimmed"] == own.clean.count() < counts[1]["non_missing"]


def test_clean_facts_report_their_counts(spark, data_root, caplog):
    caplog.set_level("INFO", logger="tailpipe")
    found = jobs.clean_facts(spark, os.path.join(data_root, "odd"))
    rows = len(found.collect())
    for _ in range(100):
        if any("trimmed" in m for m in caplog.messages):
            break
        time.sleep(0.1)
    assert f"stage trimmed: {rows} rows" in caplog.messages
