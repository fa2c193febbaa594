"""tailpipe: Spark jobs for road-vehicle emissions inventories.

An inventory arrives wide (one row per road link and pollutant, one column per
vehicle type and year), long (one row per link, pollutant, vehicle and year) or
as spreadsheet deliveries. The package reshapes every form into long facts,
drops missing values, trims outliers to exact or approximate percentile bounds,
and produces grouped summaries, rankings, shares, cross-tabs, trend series and
distribution statistics, writing them as CSV or Parquet.

Every operator is a function from DataFrame to DataFrame: the work runs on the
executors, and only small, bounded tables (one row per group) ever reach the
driver.
"""

__version__ = "0.1.0"
