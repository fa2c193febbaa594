"""Summaries that a late delivery updates without another scan of earlier facts.

The trim bounds depend on all facts, so a summary cannot simply be added to.
Each delivery therefore leaves a state that merges with the others:

* *cells*: count, sum and squared deviations per group and narrow range of
  values, a few rows per group whatever the delivery's size;
* *values*: its facts sorted by value, so that Parquet's statistics lead to any
  range of them.

The merged cells tell which ranges hold the trim bounds. Only the facts of these
few ranges are read again; every other range lies wholly inside or outside.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.operators.clean import drop_missing, pooled_bounds
from tailpipe.operators.quantiles import exact_quantiles, log_bucket
from tailpipe.operators.summary import CUBE_KEYS, summary_cube
from tailpipe.plans.materialize import materialize

VALUES = "year int, pollutant string, vehicle_type string, emissions double"
CELLS = (
    "delivery string, load string, year int, pollutant string, vehicle_type string, bucket int, "
    "n bigint, total double, m2 double, low double, high double"
)
STATISTICS = ("n", "total", "m2")


def _cells(spark: SparkSession, state_dir: str) -> DataFrame:
    """Cells of all deliveries; none before the first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/cells")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CELLS)
    return spark.read.schema(CELLS).parquet(f"{state_dir}/cells")


def deliveries(spark: SparkSession, state_dir: str) -> dict[str, str]:
    """Names of the stored deliveries, each with the folder name of its values."""
    return {r.delivery: r.load for r in _cells(spark, state_dir).select("delivery", "load").distinct().collect()}


def add_delivery(facts: DataFrame, state_dir: str, delivery: str) -> None:
    """Store the state of one delivery of long facts; missing emissions are dropped.

    A delivery counts from the moment its cells are there. These are one file,
    written last, so an aborted attempt changes nothing and can be repeated. A
    name that is stored already is an error. A delivery without emissions leaves
    no state.
    """
    spark, load = facts.sparkSession, uuid.uuid4().hex
    if delivery in deliveries(spark, state_dir):
        raise ValueError(f"delivery {delivery!r} is stored already")
    values = f"{state_dir}/values/load={load}"
    present = drop_missing(facts.select(*CUBE_KEYS, F.col("emissions").cast("double").alias("emissions")))
    present.repartitionByRange("emissions").sortWithinPartitions("emissions").write.parquet(values)
    limits = [F.min("emissions").alias("low"), F.max("emissions").alias("high")]
    stored = spark.read.schema(VALUES).parquet(values).withColumn("bucket", log_bucket(F.col("emissions")))
    cells = summary_cube(stored, keys=(*CUBE_KEYS, "bucket"), extra=limits)
    named = cells.select(F.lit(delivery).alias("delivery"), F.lit(load).alias("load"), *CUBE_KEYS, "bucket", *STATISTICS, "low", "high")
    named.repartition(1).write.mode("append").parquet(f"{state_dir}/cells")


def _holding_bounds(ranges: DataFrame, probabilities: tuple[float, float]) -> list:
    """The ranges that hold the order statistics next to each probability; at most two for each."""
    n = ranges.agg(F.sum("n")).first()[0] or 0
    wanted = sorted({rank for p in probabilities for rank in (int((n - 1) * p) + 1, min(n, int((n - 1) * p) + 2))}) if n else []
    # Ranges are at most as many as the histogram has buckets, however many facts there are.
    rows, found, before = ranges.orderBy("bucket").collect(), [], 0
    for r in rows:
        if any(before < rank <= before + r.n for rank in wanted):
            found.append(r)
        before += r.n
    return found


def standing_cube(spark: SparkSession, state_dir: str, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """The summary cube of all stored deliveries, trimmed to their exact pooled quantiles.

    Equal to the cube of all their facts together, and read by the same
    summaries. Without facts it is empty.
    """
    cells, loads = _cells(spark, state_dir), deliveries(spark, state_dir)
    ranges = materialize(cells.groupBy("bucket").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")))
    opened = _holding_bounds(ranges, (lower, upper))
    if not opened:
        return cells.select(*CUBE_KEYS, *STATISTICS)
    inside: Column = reduce(Column.__or__, (F.col("emissions").between(r.low, r.high) for r in opened))
    paths = [f"{state_dir}/values/load={load}" for load in loads.values()]
    near = materialize(spark.read.schema(VALUES).parquet(*paths).where(inside))
    # Any value of a range that holds no bound stands for all of them.
    others = ~F.col("bucket").isin([r.bucket for r in opened])
    weighed = ranges.where(others).select(F.col("low").alias("emissions"), "n").unionByName(near.select("emissions", F.lit(1).cast("long").alias("n")))
    low, high = pooled_bounds(exact_quantiles(weighed, "emissions", [lower, upper], names=["lower", "upper"], weight="n"))
    whole = cells.where(others & (F.col("low") >= low) & (F.col("high") <= high)).select(*CUBE_KEYS, *STATISTICS)
    cut = summary_cube(near.where(F.col("emissions").between(low, high))).select(*CUBE_KEYS, *STATISTICS)
    return materialize(whole.unionByName(cut))
