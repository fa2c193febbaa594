"""DuckDB statements that state what the jobs return.

Each constant is an independent, plain-SQL definition of one job's result over
the inventory tables registered as views under their own names
(``link_emissions``, ``emission_facts``). The tests run them with DuckDB on
small data and compare with the Spark jobs. They are specifications, not the
implementation: the jobs never run them.
"""

from __future__ import annotations

from tailpipe.sources.schema import DECLARED_VEHICLES, declared_columns

# Shared building blocks --------------------------------------------------------

_MEASURE_RE = "^Road_(.+)_([0-9]{4})$"

_LONG = f"""long AS (
  SELECT TOID, pollutant, emissions_units,
         CAST(regexp_extract(measure, '{_MEASURE_RE}', 2) AS INTEGER) AS year,
         replace(regexp_extract(measure, '{_MEASURE_RE}', 1), '_', '-') AS vehicle_type,
         emissions
  FROM link_emissions UNPIVOT INCLUDE NULLS (emissions FOR measure IN (COLUMNS('^Road_')))
)"""


def _present(where: str = "vehicle_type <> 'Total'") -> str:
    return f"""present AS (
  SELECT * FROM long
  WHERE {where} AND emissions IS NOT NULL AND NOT isnan(emissions)
)"""


_BOUNDS = """bounds AS (
  SELECT quantile_cont(emissions, 0.01) AS lo, quantile_cont(emissions, 0.99) AS hi, count(*) AS n
  FROM present
)"""

_CLEAN = """clean AS (
  SELECT p.* FROM present p, bounds b WHERE p.emissions BETWEEN b.lo AND b.hi
)"""

_BOUNDS_BY_POLLUTANT = """bounds AS (
  SELECT pollutant, quantile_cont(emissions, 0.01) AS lo, quantile_cont(emissions, 0.99) AS hi, count(*) AS n
  FROM present GROUP BY pollutant
)"""

_CLEAN_BY_POLLUTANT = """clean AS (
  SELECT p.* FROM present p JOIN bounds b ON p.pollutant IS NOT DISTINCT FROM b.pollutant
  WHERE p.emissions BETWEEN b.lo AND b.hi
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_CLEAN_FACTS = _with(_LONG, _present(), _BOUNDS, _CLEAN)

_TEMPORAL = """temporal AS (
  SELECT year, pollutant, round(sum(emissions), 2) AS sum, round(avg(emissions), 2) AS mean,
         round(stddev_samp(emissions), 2) AS std
  FROM clean GROUP BY year, pollutant
)"""

_VEHICLE = """vehicle AS (
  SELECT vehicle_type, year, round(sum(emissions), 2) AS sum, round(avg(emissions), 2) AS mean,
         count(*) AS count
  FROM clean GROUP BY vehicle_type, year
)"""

_CONTRIBUTORS = """contributors AS (
  SELECT vehicle_type, pollutant, round(sum(emissions), 2) AS emissions
  FROM clean GROUP BY vehicle_type, pollutant
)"""

_VEHICLE_TOTALS = """totals AS (
  SELECT vehicle_type, round(sum(sum), 2) AS total FROM vehicle GROUP BY vehicle_type
)"""

_TOP5 = """top5 AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total DESC, vehicle_type NULLS FIRST) AS INTEGER) AS rank,
           vehicle_type, total
    FROM totals) WHERE rank <= 5
)"""

_STEPS = (_LONG, _present(), _BOUNDS, _CLEAN)


def _summaries(*extra: str) -> str:
    return _with(*_STEPS, *extra)


# Reshaping and loading ----------------------------------------------------------

SELECT_CAR_MEASURES_SQL = "SELECT TOID, pollutant, emissions_units, COLUMNS('^Road_Car_') FROM link_emissions"

UNPIVOT_LONG_SQL = """
SELECT TOID, pollutant, emissions_units, measure, emissions
FROM link_emissions UNPIVOT INCLUDE NULLS (emissions FOR measure IN (COLUMNS('^Road_')))
"""

DECODE_MEASURE_NAMES_SQL = f"""
SELECT column_name,
       replace(regexp_extract(column_name, '{_MEASURE_RE}', 1), '_', '-') AS vehicle_type,
       CAST(regexp_extract(column_name, '{_MEASURE_RE}', 2) AS INTEGER) AS year
FROM information_schema.columns
WHERE table_name = 'link_emissions' AND regexp_full_match(column_name, '{_MEASURE_RE}')
"""

LOAD_LONG_FACTS_SQL = _with(_LONG) + "SELECT * FROM long"

CONFORM_WIDE_SQL = "SELECT {} FROM link_emissions".format(
    ", ".join(c.replace("-", "_") for c in declared_columns())
)

_NORMALIZED = r"""normalized AS (
  SELECT TOID, pollutant, emissions_units,
         CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year,
         vehicle_type, emissions
  FROM emission_facts
)"""

NORMALIZE_TYPES_SQL = _with(_NORMALIZED) + "SELECT * FROM normalized"

# Cleaning ---------------------------------------------------------------------------

DROP_MISSING_SQL = _with(_LONG, _present("TRUE")) + "SELECT * FROM present"

CLEAN_FACTS_SQL = _CLEAN_FACTS + "SELECT * FROM clean"

QUANTILE_BOUNDS_SQL = _with(_LONG, _present(), _BOUNDS) + (
    "SELECT lo AS lower, hi AS upper, n FROM bounds WHERE n > 0"
)

QUANTILE_BOUNDS_BY_POLLUTANT_SQL = _with(_LONG, _present(), _BOUNDS_BY_POLLUTANT) + (
    "SELECT pollutant, lo AS lower, hi AS upper, n FROM bounds ORDER BY pollutant NULLS FIRST"
)

TRIM_LONG_FACTS_SQL = _with(
    _NORMALIZED,
    "present AS (SELECT * FROM normalized WHERE emissions IS NOT NULL AND NOT isnan(emissions))",
    _BOUNDS,
    _CLEAN,
) + "SELECT * FROM clean"

TRIM_BY_POLLUTANT_SQL = _with(_LONG, _present(), _BOUNDS_BY_POLLUTANT, _CLEAN_BY_POLLUTANT) + "SELECT * FROM clean"

STAGE_COUNTS_SQL = _CLEAN_FACTS + """
SELECT 'loaded' AS stage, (SELECT count(*) FROM long WHERE vehicle_type <> 'Total') AS rows
UNION ALL SELECT 'non_missing', (SELECT count(*) FROM present)
UNION ALL SELECT 'trimmed', (SELECT count(*) FROM clean)
"""

# Summaries ------------------------------------------------------------------------------

TEMPORAL_SUMMARY_SQL = _summaries(_TEMPORAL) + (
    "SELECT * FROM temporal ORDER BY year NULLS FIRST, pollutant NULLS FIRST"
)

VEHICLE_SUMMARY_SQL = _summaries(_VEHICLE) + (
    "SELECT * FROM vehicle ORDER BY vehicle_type NULLS FIRST, year NULLS FIRST"
)

POLLUTANT_SUMMARY_SQL = _summaries(_TEMPORAL) + (
    "SELECT pollutant, year, sum, mean, std FROM temporal ORDER BY pollutant NULLS FIRST, year NULLS FIRST"
)

TOP_CONTRIBUTORS_SQL = _summaries(_CONTRIBUTORS) + (
    "SELECT * FROM contributors ORDER BY emissions DESC, vehicle_type NULLS FIRST, pollutant NULLS FIRST"
)

TOP_CONTRIBUTORS_UNROUNDED_SQL = _CLEAN_FACTS + """
SELECT vehicle_type, pollutant, sum(emissions) AS emissions
FROM clean GROUP BY vehicle_type, pollutant
ORDER BY emissions DESC, vehicle_type NULLS FIRST, pollutant NULLS FIRST
"""

ORDERED_SUMMARY_SQL = _summaries(_TEMPORAL) + """
SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, pollutant NULLS FIRST) AS INTEGER) AS position,
       year, pollutant, sum, mean, std
FROM temporal ORDER BY position
"""

DISTINCT_POLLUTANTS_SQL = _CLEAN_FACTS + "SELECT DISTINCT pollutant FROM clean ORDER BY pollutant NULLS FIRST"

TEMPORAL_SUMMARY_PER_POLLUTANT_TRIM_SQL = _with(
    _LONG, _present(), _BOUNDS_BY_POLLUTANT, _CLEAN_BY_POLLUTANT, _TEMPORAL
) + "SELECT * FROM temporal ORDER BY year NULLS FIRST, pollutant NULLS FIRST"

TEMPORAL_SUMMARY_UNTRIMMED_SQL = _with(_LONG, _present(), "clean AS (SELECT * FROM present)", _TEMPORAL) + (
    "SELECT * FROM temporal ORDER BY year NULLS FIRST, pollutant NULLS FIRST"
)

VEHICLE_SUMMARY_INCLUDING_TOTAL_SQL = _with(_LONG, _present("TRUE"), _BOUNDS, _CLEAN, _VEHICLE) + (
    "SELECT * FROM vehicle ORDER BY vehicle_type NULLS FIRST, year NULLS FIRST"
)

_DECLARED = ", ".join(f"'{v}'" for v in DECLARED_VEHICLES)

DECLARED_SCHEMA_TEMPORAL_SQL = _with(_LONG, _present(f"vehicle_type IN ({_DECLARED})"), _BOUNDS, _CLEAN, _TEMPORAL) + (
    "SELECT * FROM temporal ORDER BY year NULLS FIRST, pollutant NULLS FIRST"
)

LONG_TABLE_VEHICLE_SUMMARY_SQL = _with(
    _NORMALIZED,
    """present AS (
  SELECT * FROM normalized
  WHERE vehicle_type IS DISTINCT FROM 'Total' AND emissions IS NOT NULL AND NOT isnan(emissions)
)""",
    _BOUNDS,
    _CLEAN,
    _VEHICLE,
) + "SELECT * FROM vehicle ORDER BY vehicle_type NULLS FIRST, year NULLS FIRST"

# Comparisons ----------------------------------------------------------------------------

VEHICLE_TOTALS_SQL = _summaries(_VEHICLE, _VEHICLE_TOTALS) + "SELECT * FROM totals ORDER BY vehicle_type NULLS FIRST"

VEHICLE_SHARE_SQL = _summaries(_VEHICLE, _VEHICLE_TOTALS) + """
SELECT vehicle_type, total,
       CASE WHEN sum(total) OVER () <> 0 THEN round(100.0 * total / sum(total) OVER (), 1) END AS share_pct
FROM totals ORDER BY vehicle_type NULLS FIRST
"""

TOP_VEHICLES_SQL = _summaries(_VEHICLE, _VEHICLE_TOTALS, _TOP5) + "SELECT * FROM top5 ORDER BY rank"

TOP_VEHICLE_TRENDS_SQL = _summaries(_VEHICLE, _VEHICLE_TOTALS, _TOP5) + """
SELECT t.rank, v.vehicle_type, v.year, v.sum
FROM vehicle v JOIN top5 t ON v.vehicle_type IS NOT DISTINCT FROM t.vehicle_type
ORDER BY t.rank, v.year NULLS FIRST
"""

POLLUTANT_TRENDS_SQL = _summaries(_TEMPORAL) + (
    "SELECT pollutant, year, sum FROM temporal ORDER BY pollutant NULLS FIRST, year NULLS FIRST"
)

PIVOT_VEHICLE_YEAR_SQL = _summaries(_VEHICLE) + """
SELECT vehicle_type,
       max(sum) FILTER (WHERE year = 2019) AS "2019",
       max(sum) FILTER (WHERE year = 2025) AS "2025",
       max(sum) FILTER (WHERE year = 2030) AS "2030"
FROM vehicle GROUP BY vehicle_type ORDER BY vehicle_type NULLS FIRST
"""

PIVOT_VEHICLE_POLLUTANT_SQL = _summaries(_CONTRIBUTORS) + """
SELECT vehicle_type,
       max(emissions) FILTER (WHERE pollutant = 'co2') AS co2,
       max(emissions) FILTER (WHERE pollutant = 'nox') AS nox,
       max(emissions) FILTER (WHERE pollutant = 'pm10') AS pm10,
       max(emissions) FILTER (WHERE pollutant = 'pm25') AS pm25
FROM contributors GROUP BY vehicle_type ORDER BY vehicle_type NULLS FIRST
"""

PIVOT_YEAR_POLLUTANT_SQL = _summaries(_TEMPORAL) + """
SELECT year,
       max(mean) FILTER (WHERE pollutant = 'co2') AS co2,
       max(mean) FILTER (WHERE pollutant = 'nox') AS nox,
       max(mean) FILTER (WHERE pollutant = 'pm10') AS pm10,
       max(mean) FILTER (WHERE pollutant = 'pm25') AS pm25
FROM temporal GROUP BY year ORDER BY year NULLS FIRST
"""

# Distributions --------------------------------------------------------------------------


def _box(key: str) -> str:
    return f"""q AS (
  SELECT {key}, count(*) AS n, quantile_cont(emissions, 0.25) AS q1,
         quantile_cont(emissions, 0.5) AS median, quantile_cont(emissions, 0.75) AS q3
  FROM clean GROUP BY {key}
),
fences AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q
)"""


def _box_stats(key: str) -> str:
    return _summaries(_box(key)) + f"""
SELECT f.{key}, f.n, f.q1, f.median, f.q3,
       least(f.q1, min(c.emissions) FILTER (WHERE c.emissions BETWEEN f.flo AND f.fhi)) AS whisker_lo,
       greatest(f.q3, max(c.emissions) FILTER (WHERE c.emissions BETWEEN f.flo AND f.fhi)) AS whisker_hi,
       count(*) FILTER (WHERE c.emissions < f.flo OR c.emissions > f.fhi) AS n_outliers
FROM fences f JOIN clean c ON c.{key} IS NOT DISTINCT FROM f.{key}
GROUP BY f.{key}, f.n, f.q1, f.median, f.q3
ORDER BY f.{key} NULLS FIRST
"""


BOX_STATS_SQL = _box_stats("pollutant")

BOX_STATS_BY_YEAR_SQL = _box_stats("year")

BOX_OUTLIERS_SQL = _summaries(_box("pollutant")) + """
SELECT c.TOID, c.pollutant, c.year, c.vehicle_type, c.emissions
FROM clean c JOIN fences f ON c.pollutant IS NOT DISTINCT FROM f.pollutant
WHERE c.emissions < f.flo OR c.emissions > f.fhi
"""

DENSITY_GRID_SQL = _summaries() + """,
moments AS (
  SELECT year, count(*) AS n, stddev_samp(emissions) AS s, min(emissions) AS vmin, max(emissions) AS vmax
  FROM clean GROUP BY year
  HAVING count(*) >= 2 AND stddev_samp(emissions) > 0
),
params AS (
  SELECT year, n, s * pow(n, -0.2) AS h, vmin, vmax FROM moments
),
grid AS (
  SELECT year, n, h, i, (vmin - 2 * h) + i * ((vmax + 2 * h) - (vmin - 2 * h)) / 99 AS x
  FROM params, range(100) t(i)
)
SELECT g.year, CAST(g.i AS INTEGER) AS i, g.x,
       avg(exp(-0.5 * pow((g.x - c.emissions) / g.h, 2))) / (g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN clean c ON c.year IS NOT DISTINCT FROM g.year
GROUP BY g.year, g.i, g.x, g.h
ORDER BY g.year NULLS FIRST, g.i
"""

# Reports ----------------------------------------------------------------------------------

REPORT_TOTALS_SQL = _summaries(_TEMPORAL, _VEHICLE) + """,
totals AS (
  SELECT 'temporal' AS analysis, round(sum(sum), 2) AS total FROM temporal
  UNION ALL SELECT 'vehicle', round(sum(sum), 2) FROM vehicle
  UNION ALL SELECT 'pollutant', round(sum(sum), 2) FROM temporal
)
SELECT analysis, total, format('{:,.2f}', total) AS total_text FROM totals
"""

REPORT_PREVIEW_SQL = _summaries(_TEMPORAL, _VEHICLE, _CONTRIBUTORS) + """
SELECT * FROM (
  SELECT 'temporal' AS analysis,
         CAST(row_number() OVER (ORDER BY year NULLS FIRST, pollutant NULLS FIRST) AS INTEGER) AS position,
         year, pollutant, NULL::VARCHAR AS vehicle_type, sum, mean, std, NULL::BIGINT AS count,
         NULL::DOUBLE AS emissions
  FROM temporal
  UNION ALL
  SELECT 'vehicle', CAST(row_number() OVER (ORDER BY vehicle_type NULLS FIRST, year NULLS FIRST) AS INTEGER),
         year, NULL, vehicle_type, sum, mean, NULL, count, NULL
  FROM vehicle
  UNION ALL
  SELECT 'pollutant', CAST(row_number() OVER (ORDER BY pollutant NULLS FIRST, year NULLS FIRST) AS INTEGER),
         year, pollutant, NULL, sum, mean, std, NULL, NULL
  FROM temporal
  UNION ALL
  SELECT 'top_contributors',
         CAST(row_number() OVER (ORDER BY emissions DESC, vehicle_type NULLS FIRST, pollutant NULLS FIRST) AS INTEGER),
         NULL, pollutant, vehicle_type, NULL, NULL, NULL, NULL, emissions
  FROM contributors
) WHERE position <= 5
ORDER BY analysis, position
"""

POLLUTANT_UNITS_CHECK_SQL = """
SELECT pollutant, emissions_units, count(*) AS rows
FROM link_emissions GROUP BY pollutant, emissions_units
ORDER BY pollutant NULLS FIRST, rows DESC, emissions_units NULLS FIRST
"""


# Questions about whole rows of the inventory ------------------------------------

_VEHICLE_CELLS = r"""cells AS (
  SELECT row_id, lower(regexp_replace(pollutant, '^\s+|\s+$', '', 'g')) AS pollutant, TOID,
         CAST(regexp_extract(measure, '^Road_(.+)_([0-9]{4})$', 2) AS INTEGER) AS year,
         replace(regexp_extract(measure, '^Road_(.+)_([0-9]{4})$', 1), '_', '-') AS vehicle_type,
         CASE WHEN isfinite(cell) THEN cell END AS cell
  FROM (SELECT *, row_number() OVER () AS row_id FROM link_emissions) UNPIVOT INCLUDE NULLS (cell FOR measure IN (COLUMNS('^Road_')))
)"""

RESTORE_MISSING_CELLS_SQL = _with(
    _VEHICLE_CELLS,
    """years AS (
  SELECT row_id, year, max(cell) FILTER (vehicle_type = 'Total') AS total,
         coalesce(sum(cell) FILTER (vehicle_type <> 'Total'), 0) AS known, count(cell) FILTER (vehicle_type <> 'Total') AS n
  FROM cells GROUP BY row_id, year
)""",
    """rests AS (
  SELECT row_id, year, CASE WHEN abs(total - known) <= 1e-9 * abs(total) THEN 0 WHEN total > known THEN total - known END AS rest
  FROM years WHERE n = 14 AND total IS NOT NULL
)""",
) + """SELECT vehicle_type, pollutant, year, count(cell) AS delivered,
       count(*) FILTER (cell IS NULL AND rest IS NOT NULL) AS restored, count(*) FILTER (cell IS NULL AND rest IS NULL) AS missing,
       sum(cell) AS delivered_sum, sum(rest) FILTER (cell IS NULL) AS restored_sum
FROM cells LEFT JOIN rests USING (row_id, year) WHERE vehicle_type <> 'Total' GROUP BY ALL
"""

DOUBLE_COUNTED_LINKS_SQL = r"""
WITH named AS (
  SELECT lower(regexp_replace(pollutant, '^\s+|\s+$', '', 'g')) AS pollutant,
         list_distinct(list_filter(list_transform(string_split(TOID, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                   lambda x: x NOT IN ('', 'osgb0000000000000000'))) AS links,
         [coalesce(CAST(CASE WHEN v = 0 THEN 0 ELSE v END AS VARCHAR), 'null') FOR v IN [*COLUMNS('^Road_')]] AS held
  FROM link_emissions
), single AS (SELECT pollutant, unnest(links) AS link, len(links) > 1 AS merged, held FROM named)
SELECT pollutant, link, count(*) AS rows, count(*) FILTER (merged) AS merged, count(DISTINCT held) AS versions
FROM single GROUP BY pollutant, link HAVING count(*) > 1
"""

EMISSION_CONCENTRATION_SQL = _with(
    _VEHICLE_CELLS,
    """means AS (
  SELECT pollutant, year, TOID, avg(emissions) AS emissions
  FROM (SELECT row_id, pollutant, year, TOID, sum(cell) AS emissions FROM cells
        WHERE vehicle_type <> 'Total' AND TOID <> 'osgb0000000000000000' GROUP BY ALL)
  WHERE emissions IS NOT NULL GROUP BY ALL
)""",
    """ranked AS (
  SELECT pollutant, year, emissions, row_number() OVER (PARTITION BY pollutant, year ORDER BY emissions DESC) AS place,
         count(*) OVER (PARTITION BY pollutant, year) AS n, sum(emissions) OVER (PARTITION BY pollutant, year) AS total
  FROM means
)""",
) + """SELECT pollutant, year, CAST(top_pct AS INTEGER) AS top_pct, CAST((any_value(n) * top_pct + 99) // 100 AS BIGINT) AS links,
       sum(emissions) AS emissions, CASE WHEN any_value(total) <> 0 THEN 100 * sum(emissions) / any_value(total) END AS share_pct
FROM ranked, range(1, 101) t(top_pct) WHERE place <= (n * top_pct + 99) // 100 GROUP BY pollutant, year, top_pct
"""
