"""Small pieces the jobs rely on: output folders, ordering, settling."""

from tailpipe.operators.summary import order_summary
from tailpipe.plans.materialize import run_output_dir, settle


def test_default_outputs_live_under_the_checkpoint_folder(spark):
    base = spark.sparkContext.getCheckpointDir()
    first, second = run_output_dir(spark, "job"), run_output_dir(spark, "job")
    assert first.startswith(base) and second.startswith(base) and first != second


def test_order_summary_descending_and_nulls(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), (None, 2.0), ("c", None)], "k string, v double")
    rows = [tuple(r) for r in order_summary(df, ["v desc", "k"]).collect()]
    assert rows == [(None, 2.0), ("a", 2.0), ("b", 1.0), ("c", None)]


def test_settle_keeps_small_tables_local_and_checkpoints_large_ones(spark):
    small, rows = settle(spark.range(5), limit=10)
    assert rows is not None and small.count() == 5
    large, rows = settle(spark.range(50), limit=10)
    assert rows is None and large.count() == 50
