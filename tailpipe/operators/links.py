"""Questions answered from whole rows of the wide inventory, one row per road link and pollutant.

Cells of one row belong together (the same link in several years, vehicle types
and their total), so these operators compare them before anything is grouped.
Only a few structures per row are unfolded, and every grouping is aggregated in
the scanning task first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailpipe.functions.columns import is_missing, split_measure_name
from tailpipe.operators.quantiles import log_bucket
from tailpipe.operators.reshape import MEASURE_PREFIX, measure_columns
from tailpipe.plans.materialize import materialize

# Stands for links that the source could not match.
PLACEHOLDER_LINK = "osgb0000000000000000"
TOTAL = "Total"


def _cells(wide: DataFrame) -> dict[int, dict[str, Column]]:
    """Measure columns by year, then by vehicle type."""
    found: dict[int, dict[str, Column]] = {}
    for name in measure_columns(wide, MEASURE_PREFIX):
        vehicle, year = split_measure_name(name, MEASURE_PREFIX)
        found.setdefault(year, {})[vehicle] = F.col(f"`{name}`").cast("double")
    return found


def _sum(cells: list[Column]) -> Column:
    total = cells[0]
    for cell in cells[1:]:
        total = total + cell
    return total


def plain_pollutant() -> Column:
    """The pollutant without surrounding white space and in lower case."""
    return F.lower(F.regexp_replace("pollutant", r"^\s+|\s+$", ""))


def _finite(cell: Column) -> Column:
    return F.coalesce(~F.isnan(cell) & (F.abs(cell) < float("inf")), F.lit(False))


def _present(cell: Column) -> Column:
    return ~is_missing(cell)


def link_means(wide: DataFrame, counts: Callable[[Column], Column]) -> DataFrame:
    """Emissions of each named link per pollutant and year, and the number of ``rows`` behind them.

    A row's emissions are the sum of its cells without the total; those that
    ``counts`` rejects are skipped. Several rows of a link give their mean.
    """
    years = []
    for year, cells in sorted(_cells(wide).items()):
        parts = [c for v, c in cells.items() if v != TOTAL]
        known = _sum([F.when(counts(c), c).otherwise(0.0) for c in parts])
        years.append(F.struct(F.lit(year).alias("year"), F.when(reduce(or_, map(counts, parts)), known).alias("emissions")))
    values = (
        wide.filter(F.col("TOID") != PLACEHOLDER_LINK)
        .select(plain_pollutant().alias("pollutant"), "TOID", F.inline(F.array(*years)))
        .filter(F.col("emissions").isNotNull())
    )
    return values.groupBy("pollutant", "year", "TOID").agg(F.avg("emissions").alias("emissions"), F.count(F.lit(1)).alias("rows"))


def link_hotspots(wide: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` links with the largest emissions per pollutant and year.

    A row's emissions are the sum of its cells without the total; missing cells
    are skipped. A link delivered several times takes the mean of its rows.
    Links without a name or with the placeholder's are left out. Pollutants
    that differ in case or surrounding white space are one. Ties go to the
    smaller ``TOID``. Returns ``pollutant``, ``year``, ``rank``, ``TOID``,
    ``emissions`` and ``rows``.
    """
    means = link_means(wide, _present)
    order = Window.partitionBy("pollutant", "year").orderBy(F.desc("emissions"), "TOID")
    ranked = means.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("pollutant", "year", "rank", "TOID", "emissions", "rows")


def projected_change(wide: DataFrame, lower: float, upper: float) -> DataFrame:
    """Emissions of the first year and of each later one, over rows that have both within the bounds.

    Returns ``vehicle_type``, ``pollutant``, ``year`` (the later one), ``pairs``,
    ``base``, ``projected`` and ``change_pct`` (null if ``base`` is 0).
    """
    cells = _cells(wide)
    first, *later = sorted(cells)
    pairs = [
        F.struct(
            F.lit(vehicle).alias("vehicle_type"), F.lit(year).alias("year"),
            cells[first][vehicle].alias("from"), cells[year][vehicle].alias("to"),
        )
        for year in later
        for vehicle in cells[year]
        if vehicle != TOTAL and vehicle in cells[first]
    ]
    kept = wide.select("pollutant", F.inline(F.array(*pairs)))
    for c in ("from", "to"):
        kept = kept.filter(~is_missing(c) & F.col(c).between(lower, upper))
    sums = kept.groupBy("vehicle_type", "pollutant", "year").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("from").alias("base"), F.sum("to").alias("projected")
    )
    change = F.when(F.col("base") != 0, 100 * (F.col("projected") - F.col("base")) / F.col("base"))
    return sums.withColumn("change_pct", change)


def total_reconciliation(wide: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare each row's total with the sum of its vehicle types, per pollutant and year.

    Only rows whose cells are all finite are compared. Returns ``complete``,
    ``incomplete`` and ``mismatched`` (more than ``tolerance`` of the total
    apart), and the sums ``reported`` and ``parts`` over complete rows.
    """
    years = []
    for year, cells in sorted(_cells(wide).items()):
        finite = F.lit(True)
        for c in cells.values():
            finite = finite & F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
        parts = _sum([c for v, c in cells.items() if v != TOTAL])
        years.append(
            F.struct(
                F.lit(year).alias("year"), finite.alias("whole"),
                F.when(finite, cells[TOTAL]).alias("total"), F.when(finite, parts).alias("sum"),
            )
        )
    apart = F.abs(F.col("total") - F.col("sum")) > tolerance * F.abs("total")
    return (
        wide.select("pollutant", F.inline(F.array(*years)))
        .groupBy("pollutant", "year")
        .agg(
            F.count_if("whole").alias("complete"), F.count_if(~F.col("whole")).alias("incomplete"),
            F.count_if(apart).alias("mismatched"), F.sum("total").alias("reported"), F.sum("sum").alias("parts"),
        )
    )


def plain_pollutant() -> Column:
    """The pollutant without surrounding white space and in lower case."""
    return F.lower(F.regexp_replace("pollutant", r"^\s+|\s+$", ""))


def _finite(cell: Column) -> Column:
    return F.coalesce(~F.isnan(cell) & (F.abs(cell) < float("inf")), F.lit(False))


def _rests(wide: DataFrame, tolerance: float) -> tuple[DataFrame, dict[int, str]]:
    """``wide`` with a column per year for the one vehicle cell that follows from the total, and the columns' names."""
    rests = {}
    for year, cells in _cells(wide).items():
        total, parts = cells[TOTAL], [c for v, c in cells.items() if v != TOTAL]
        known = _sum([F.when(_finite(c), c).otherwise(0.0) for c in parts])
        gaps = _sum([(~_finite(c)).cast("int") for c in parts])
        rest = F.when(_finite(total) & (gaps == 1), total - known)
        rests[year] = F.when(F.abs(rest) <= tolerance * F.abs(total), 0.0).when(rest > 0, rest)
    names = {year: f"_rest_{year}" for year in rests}
    return wide.select("*", *(rest.alias(names[year]) for year, rest in rests.items())), names


def restore_cells(wide: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The wide inventory with the cells that follow from a year's total.

    Where the total and all vehicle types but one are finite numbers, the missing
    one is the rest of the total: 0 within ``tolerance`` of the total, and nothing
    is restored below that. All other cells stay as they are.
    """
    marked, names = _rests(wide, tolerance)
    columns = []
    for name in wide.columns:
        column = F.col(f"`{name}`")
        vehicle, year = split_measure_name(name, MEASURE_PREFIX) or (TOTAL, None)
        if vehicle != TOTAL:
            column = F.when(_finite(column.cast("double")), column).otherwise(F.coalesce(F.col(names[year]), column))
        columns.append(column.alias(name))
    return marked.select(*columns)


def restoration_report(wide: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """What ``restore_cells`` does to an inventory, per vehicle type, pollutant and year.

    Returns the numbers of cells ``delivered``, ``restored`` and still
    ``missing``, and the sums of the first two (null without cells). A cell is
    missing if it is not a finite number. Pollutants that differ in case or
    surrounding white space are one.
    """
    marked, names = _rests(wide, tolerance)
    cells = [
        F.struct(
            F.lit(vehicle).alias("vehicle_type"), F.lit(year).alias("year"),
            F.when(_finite(c), c).alias("own"), F.when(~_finite(c), F.col(names[year])).alias("rest"),
        )
        for year, by_vehicle in sorted(_cells(wide).items()) for vehicle, c in by_vehicle.items() if vehicle != TOTAL
    ]
    return (
        marked.select(plain_pollutant().alias("pollutant"), F.inline(F.array(*cells)))
        .groupBy("vehicle_type", "pollutant", "year")
        .agg(
            F.count("own").alias("delivered"), F.count("rest").alias("restored"),
            (F.count(F.lit(1)) - F.count("own") - F.count("rest")).alias("missing"),
            F.sum("own").alias("delivered_sum"), F.sum("rest").alias("restored_sum"),
        )
    )


def double_counted_links(wide: DataFrame) -> DataFrame:
    """Links that several rows name for one pollutant, so that sums would count them more than once.

    A ``TOID`` may join the names of several links by ``;``; each counts once a
    row. Returns ``pollutant``, ``link``, the number of ``rows`` that name it, how
    many of them are ``merged`` (name others too) and how many different
    ``versions`` of the measures they hold; rows with one version are copies.
    """
    cells = [F.col(f"`{c}`").cast("double") + 0.0 for c in measure_columns(wide, MEASURE_PREFIX)]
    # Hashes skip nulls, so where the nulls are is hashed too; two hashes tell sets of values apart at any size.
    nulls = F.concat(*(F.isnull(c).cast("int").cast("string") for c in cells))
    version = F.struct(*(F.xxhash64(F.lit(seed), *cells, nulls).alias(f"h{seed}") for seed in (1, 2)))
    names = F.transform(F.split("TOID", ";"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    names = F.array_distinct(F.filter(names, lambda x: ~x.isin("", PLACEHOLDER_LINK)))
    named = wide.select(plain_pollutant().alias("pollutant"), names.alias("links"), version.alias("version"))
    single = named.select("pollutant", F.explode("links").alias("link"), (F.size("links") > 1).alias("merged"), "version")
    versions = single.groupBy("pollutant", "link", "version").agg(F.count(F.lit(1)).alias("rows"), F.count_if("merged").alias("merged"))
    found = versions.groupBy("pollutant", "link").agg(
        F.sum("rows").alias("rows"), F.sum("merged").alias("merged"), F.count(F.lit(1)).alias("versions")
    )
    return found.where(F.col("rows") > 1)


def emission_concentration(wide: DataFrame) -> DataFrame:
    """The share of emissions that the links with the largest ones have, for each hundredth of the links.

    A link's emissions are those of ``link_hotspots``, without its limit. Returns
    per ``pollutant`` and ``year`` for ``top_pct`` 1 to 100: the number of
    ``links`` (rounded up), their ``emissions`` and ``share_pct`` of all (null if
    all together emit 0).

    No group is sorted in one task. Equal values are counted together first;
    running sums are taken within narrow ranges of values, and a table of at most
    65,536 ranges a group gives what lies above each range.
    """
    means = link_means(wide, _finite)
    keys = ["pollutant", "year"]
    values = means.groupBy(*keys, (F.col("emissions") + 0.0).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    values = materialize(values.withColumn("bucket", log_bucket(F.col("v"))))
    ranges = values.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("v")).alias("total"))
    group = Window.partitionBy(*keys)
    above = group.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = materialize(
        ranges.select(
            *(F.col(c).alias(f"of_{c}") for c in (*keys, "bucket")),
            F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"), F.coalesce(F.sum("total").over(above), F.lit(0.0)).alias("sum_above"),
            F.sum("n").over(group).alias("n_all"), F.sum("total").over(group).alias("sum_all"),
        )
    )
    within = Window.partitionBy(*keys, "bucket").orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, -1)
    placed = values.select(
        *keys, "bucket", "v", "n", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum(F.col("n") * F.col("v")).over(within), F.lit(0.0)).alias("sum_before"),
    ).join(ranges, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*keys, "bucket")])
    before = F.col("n_above") + F.col("n_before")
    first, last = F.floor(100 * before / F.col("n_all")) + 1, F.floor(100 * (before + F.col("n")) / F.col("n_all"))
    cuts = placed.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("top"))
    links = F.ceil(F.col("top") * F.col("n_all") / 100)
    emissions = F.col("sum_above") + F.col("sum_before") + (links - before) * F.col("v")
    return cuts.select(
        *keys, F.col("top").cast("int").alias("top_pct"), links.alias("links"), emissions.alias("emissions"),
        F.when(F.col("sum_all") != 0, 100 * emissions / F.col("sum_all")).alias("share_pct"),
    )
