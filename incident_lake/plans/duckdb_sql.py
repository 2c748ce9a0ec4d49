"""Plain SQL statements of what the jobs compute, for DuckDB over the raw tables.

The raw tables are visible under their own names: ``crash_reports``,
``holiday_responses`` and ``weather_daily``.  ``LAYERS`` rebuilds silver and
gold as common table expressions; each ``*_SQL`` constant selects one job's
result from them.  They are independent statements of the same rules, used
to test the Spark plans, and are not used by the jobs themselves.
"""

from __future__ import annotations

_METRICS = (
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
)


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _casualty(c: str) -> str:
    return f"COALESCE(TRY_CAST(TRUNC(TRY_CAST({_strip(c)} AS DOUBLE)) AS INTEGER), 0)"


_METRIC_COUNTS = ",\n    ".join(f"{_casualty(m)} AS {m}" for m in _METRICS)
_METRIC_SUMS = ",\n    ".join(f"CAST(COALESCE(SUM({m}), 0) AS BIGINT) AS {m}" for m in _METRICS)

_RECORD_JSON = (
    '[{"date":"VARCHAR","localName":"VARCHAR","name":"VARCHAR","countryCode":"VARCHAR",'
    '"fixed":"BOOLEAN","global":"BOOLEAN","counties":["VARCHAR"],"launchYear":"BIGINT","types":["VARCHAR"]}]'
)

LAYERS = f"""
usable_replies AS (
  SELECT request_id, country_code, CAST(request_year AS INTEGER) AS request_year, body
  FROM holiday_responses
  WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
),
reply_records AS (
  SELECT request_id, country_code AS reply_country, request_year,
         unnest(from_json(body, '{_RECORD_JSON}')) AS r
  FROM usable_replies
),
all_records AS (
  SELECT request_id, reply_country, request_year,
         r."date" AS "date", r.localName AS local_name, r.name AS name, r.countryCode AS country_code,
         r.fixed AS fixed, r."global" AS "global", r.counties AS counties, r.launchYear AS launch_year,
         r.types AS types
  FROM reply_records
),
holiday_records AS (
  SELECT request_year, "date", local_name, name, country_code, fixed, "global", counties, launch_year, types
  FROM all_records
  WHERE reply_country = 'US' AND request_year BETWEEN 2020 AND 2025
),
collisions_dated AS (
  SELECT crash_date, crash_time, COALESCE(borough, 'UNKNOWN') AS borough, zip_code,
    {_METRIC_COUNTS},
    contributing_factor_vehicle_1,
    CAST(strptime(crash_date, '%m/%d/%Y') AS DATE) AS d
  FROM crash_reports
  WHERE crash_date IS NOT NULL
),
silver_collisions AS (
  SELECT * EXCLUDE (d), d AS "date", isodow(d) >= 6 AS is_weekend,
         CAST(year(d) AS INTEGER) AS "year", CAST(month(d) AS INTEGER) AS "month"
  FROM collisions_dated
),
silver_holidays AS (
  SELECT DISTINCT d AS "date", holiday_name, types,
         CAST(year(d) AS INTEGER) AS "year", CAST(month(d) AS INTEGER) AS "month"
  FROM (SELECT CAST(strptime("date", '%Y-%m-%d') AS DATE) AS d, name AS holiday_name, types FROM holiday_records)
),
weather_cells AS (
  SELECT CAST(strptime("DATE", '%Y-%m-%d') AS DATE) AS d,
    CAST(NULLIF({_strip('TMAX')}, '') AS DOUBLE) AS tmax,
    CAST(NULLIF({_strip('TMIN')}, '') AS DOUBLE) AS tmin,
    CAST(NULLIF({_strip('PRCP')}, '') AS DOUBLE) AS prcp,
    CAST(NULLIF({_strip('SNOW')}, '') AS DOUBLE) AS snow,
    TRY_CAST(NULLIF({_strip('WT01')}, '') AS INTEGER) AS wt01,
    TRY_CAST(NULLIF({_strip('WT02')}, '') AS INTEGER) AS wt02
  FROM weather_daily
  WHERE "DATE" IS NOT NULL AND "DATE" >= '2020-01-01'
),
silver_weather AS (
  SELECT d AS "date", round(tmax / 10, 1) AS temp_max_c, round(tmin / 10, 1) AS temp_min_c,
    prcp / 10 AS precipitation_mm, snow AS snow_mm,
    COALESCE(wt01 = 1 OR wt02 = 1, false) AS is_foggy,
    COALESCE(prcp > 0, false) AS has_rain, COALESCE(snow > 0, false) AS has_snow,
    CAST(year(d) AS INTEGER) AS "year", CAST(month(d) AS INTEGER) AS "month"
  FROM weather_cells
),
recent_collisions AS (
  SELECT * FROM silver_collisions WHERE "date" >= DATE '2020-01-01'
),
enriched AS (
  SELECT c.*, COALESCE(h.holiday_name, 'Non-Holiday') AS holiday_name, h.types,
    w.temp_max_c, w.temp_min_c,
    COALESCE(w.has_rain, false) AS has_rain, COALESCE(w.has_snow, false) AS has_snow,
    COALESCE(w.is_foggy, false) AS is_foggy,
    COALESCE(list_has_any(h.types, ['Public', 'Bank']), false) AS high_impact_holiday,
    COALESCE(list_has_any(h.types, ['School', 'Authorities']), false) AS partial_impact_holiday,
    COALESCE(list_has_any(h.types, ['Optional', 'Observance']), false) AS low_impact_holiday,
    w.temp_max_c AS max_temp, w.temp_min_c AS min_temp
  FROM recent_collisions c
  LEFT JOIN silver_holidays h ON c."date" = h."date"
  LEFT JOIN silver_weather w ON c."date" = w."date"
),
gold AS (
  SELECT "date", borough, zip_code, is_weekend, holiday_name,
    high_impact_holiday, partial_impact_holiday, low_impact_holiday,
    has_rain, has_snow, is_foggy, max_temp, min_temp,
    CAST(COUNT(*) AS BIGINT) AS total_accidents,
    {_METRIC_SUMS}
  FROM enriched
  GROUP BY "date", borough, zip_code, is_weekend, holiday_name,
    high_impact_holiday, partial_impact_holiday, low_impact_holiday,
    has_rain, has_snow, is_foggy, max_temp, min_temp
)
"""

_W = "WITH " + LAYERS

# ------------------------------------------------------------ layer tables
HOLIDAY_RECORDS_SQL = _W + "SELECT * FROM holiday_records"
SILVER_COLLISIONS_SQL = _W + "SELECT * FROM silver_collisions"
SILVER_HOLIDAYS_SQL = _W + "SELECT * FROM silver_holidays"
SILVER_WEATHER_SQL = _W + "SELECT * FROM silver_weather"
ENRICHED_SQL = _W + "SELECT * FROM enriched"
GOLD_SQL = _W + "SELECT * FROM gold"
SILVER_COLLISIONS_2024_SQL = _W + 'SELECT * FROM silver_collisions WHERE "year" = 2024'

# ----------------------------------------------------------------- reports
HOLIDAY_VS_REGULAR_SQL = _W + """
SELECT CASE WHEN holiday_name != 'Non-Holiday' THEN 'Holiday' ELSE 'Regular Day' END AS day_type,
       AVG(total_accidents) AS avg_accidents, AVG(number_of_persons_injured) AS avg_injuries
FROM gold GROUP BY 1"""

BOROUGH_SEVERITY_SQL = _W + """
SELECT borough, CAST(SUM(total_accidents) AS BIGINT) AS total_crashes,
       (SUM(number_of_persons_injured) + SUM(number_of_persons_killed)) / CAST(SUM(total_accidents) AS DOUBLE)
         AS severity_rate
FROM gold WHERE borough != 'UNKNOWN' GROUP BY borough ORDER BY total_crashes DESC"""

MONTHLY_TREND_SQL = _W + """
SELECT CAST(date_trunc('month', "date") AS DATE) AS month_start,
       CAST(SUM(total_accidents) AS BIGINT) AS total_accidents,
       CAST(SUM(number_of_persons_injured) AS BIGINT) AS total_injured
FROM gold GROUP BY 1 ORDER BY 1"""

TOP_DANGEROUS_HOLIDAYS_SQL = _W + """
SELECT holiday_name, AVG(total_accidents) AS avg_accidents
FROM gold WHERE holiday_name != 'Non-Holiday'
GROUP BY holiday_name HAVING COUNT(*) > 1
ORDER BY avg_accidents DESC, holiday_name LIMIT 5"""

WEEKEND_VS_WEEKDAY_SQL = _W + """
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       AVG(total_accidents) AS avg_accidents, AVG(number_of_persons_injured) AS avg_injuries,
       SUM(number_of_persons_injured + number_of_persons_killed) / CAST(SUM(total_accidents) AS DOUBLE)
         AS severity_rate
FROM gold GROUP BY 1"""

WEATHER_IMPACT_SQL = _W + """
SELECT CASE WHEN has_snow THEN 'Snow' WHEN has_rain THEN 'Rain' WHEN is_foggy THEN 'Fog' ELSE 'Clear' END
         AS weather_condition,
       ROUND(AVG(total_accidents), 1) AS avg_accidents, ROUND(AVG(number_of_persons_injured), 1) AS avg_injuries,
       CAST(COUNT(*) AS BIGINT) AS days_observed
FROM gold GROUP BY 1 ORDER BY avg_accidents DESC"""

UNPIVOT_METRICS_SQL = _W + """
SELECT day_type, 'avg_accidents' AS "Metric", AVG(total_accidents) AS "Count" FROM
  (SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type, * FROM gold) GROUP BY 1
UNION ALL
SELECT day_type, 'avg_injuries', AVG(number_of_persons_injured) FROM
  (SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type, * FROM gold) GROUP BY 1"""

COUNT_ROWS_SQL = _W + "SELECT CAST(COUNT(*) AS BIGINT) AS total_rows FROM gold"

GROUP_AVG_SQL = _W + """
SELECT holiday_name, AVG(total_accidents) AS avg_accidents, AVG(number_of_persons_injured) AS avg_injuries
FROM gold GROUP BY holiday_name"""

GROUP_SUM_SQL = _W + """
SELECT borough, CAST(SUM(total_accidents) AS BIGINT) AS total_crashes,
       CAST(SUM(number_of_persons_injured + number_of_persons_killed) AS BIGINT) AS casualties
FROM gold GROUP BY borough"""

RATIO_OF_SUMS_SQL = _W + """
SELECT CAST(year("date") AS INTEGER) AS "year",
       (SUM(number_of_persons_injured) + SUM(number_of_persons_killed)) / CAST(SUM(total_accidents) AS DOUBLE)
         AS severity_rate
FROM gold GROUP BY 1"""

GROUP_BY_EXPRESSION_SQL = _W + """
SELECT CAST(isodow("date") AS INTEGER) AS day_of_week, CAST(COUNT(*) AS BIGINT) AS cells,
       CAST(SUM(total_accidents) AS BIGINT) AS total_accidents
FROM gold GROUP BY 1"""

SORT_BY_DATE_SQL = _W + """
SELECT "date", borough, zip_code, holiday_name, total_accidents FROM gold ORDER BY "date" """

FILTER_SENTINEL_SQL = _W + """
SELECT "date", borough, zip_code, total_accidents FROM gold WHERE borough != 'UNKNOWN'"""

HAVING_COUNT_SQL = _W + """
SELECT holiday_name, CAST(COUNT(*) AS BIGINT) AS n FROM gold
WHERE holiday_name != 'Non-Holiday' GROUP BY holiday_name HAVING COUNT(*) > 1"""

ROUND_1DP_SQL = _W + """
SELECT borough, ROUND(AVG(total_accidents), 1) AS avg_accidents FROM gold GROUP BY borough"""

BOROUGH_MONTH_SEVERITY_SQL = _W + """
SELECT borough, CAST(date_trunc('month', "date") AS DATE) AS month_start,
       CAST(SUM(total_accidents) AS BIGINT) AS total_crashes,
       (SUM(number_of_persons_injured) + SUM(number_of_persons_killed)) / CAST(SUM(total_accidents) AS DOUBLE)
         AS severity_rate
FROM gold WHERE borough != 'UNKNOWN' GROUP BY 1, 2"""

# ------------------------------------------------------ collision questions
GROUP_COUNT_SUM_SQL = _W + """
SELECT "date", borough, zip_code, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(SUM(number_of_persons_injured) AS BIGINT) AS persons_injured,
       CAST(SUM(number_of_persons_killed) AS BIGINT) AS persons_killed
FROM silver_collisions GROUP BY 1, 2, 3"""

YEAR_MONTH_KEYS_SQL = _W + """
SELECT "year", "month", CAST(COUNT(*) AS BIGINT) AS collisions FROM silver_collisions GROUP BY 1, 2"""

SORT_BY_AGGREGATE_SQL = _W + """
SELECT zip_code, CAST(COUNT(*) AS BIGINT) AS crashes FROM recent_collisions
GROUP BY zip_code ORDER BY crashes DESC, zip_code ASC NULLS LAST"""

TOP_K_SQL = _W + """
SELECT zip_code, CAST(COUNT(*) AS BIGINT) AS crashes FROM recent_collisions WHERE zip_code IS NOT NULL
GROUP BY zip_code ORDER BY crashes DESC, zip_code LIMIT 10"""

FACTOR_BREAKDOWN_SQL = _W + """
SELECT contributing_factor_vehicle_1, CAST(COUNT(*) AS BIGINT) AS crashes,
       CAST(SUM(number_of_persons_injured) AS BIGINT) AS persons_injured,
       CAST(SUM(number_of_persons_killed) AS BIGINT) AS persons_killed
FROM recent_collisions GROUP BY 1"""

DISTINCT_ZIPS_BY_BOROUGH_SQL = _W + """
SELECT borough, CAST(COUNT(DISTINCT zip_code) AS BIGINT) AS zip_codes FROM recent_collisions GROUP BY borough"""

FILTER_MIN_YEAR_SQL = _W + """
SELECT "date", borough, number_of_persons_injured FROM recent_collisions"""

LEFT_JOIN_HOLIDAYS_SQL = _W + """
SELECT c."date", c.borough, h.holiday_name, h.types
FROM recent_collisions c LEFT JOIN silver_holidays h ON c."date" = h."date" """

LEFT_JOIN_WEATHER_SQL = _W + """
SELECT c."date", c.borough, w.temp_max_c, w.temp_min_c, w.has_rain, w.has_snow, w.is_foggy
FROM recent_collisions c LEFT JOIN silver_weather w ON c."date" = w."date" """

# ------------------------------------------------------------------ audits
HOLIDAY_FANOUT_AUDIT_SQL = _W + """
SELECT h."date", h.holiday_rows, h.names, CAST(COALESCE(c.crashes, 0) AS BIGINT) AS crashes
FROM (SELECT "date", CAST(COUNT(*) AS BIGINT) AS holiday_rows,
             list_sort(list(DISTINCT holiday_name) FILTER (WHERE holiday_name IS NOT NULL)) AS names
      FROM silver_holidays WHERE "date" IS NOT NULL GROUP BY "date" HAVING COUNT(*) >= 2) h
LEFT JOIN (SELECT "date", COUNT(*) AS crashes FROM silver_collisions GROUP BY "date") c ON h."date" = c."date" """

WEATHER_COVERAGE_GAPS_SQL = _W + """
SELECT "date", CAST(COUNT(*) AS BIGINT) AS crashes FROM recent_collisions
WHERE "date" NOT IN (SELECT "date" FROM silver_weather) GROUP BY "date" """

COLLISION_DUPLICATE_AUDIT_SQL = """
SELECT collision_id, CAST(SUM(n) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS versions
FROM (SELECT *, COUNT(*) AS n FROM crash_reports GROUP BY ALL)
GROUP BY collision_id HAVING SUM(n) >= 2"""

MISSING_HOLIDAY_YEARS_SQL = _W + """
SELECT CAST(y AS INTEGER) AS "year" FROM range(2020, 2026) t(y)
WHERE y NOT IN (SELECT request_year FROM holiday_records)"""

UNION_PARTS_SQL = _W + 'SELECT request_year, "date", name FROM all_records'

JSON_ARRAY_SCAN_SQL = _W + 'SELECT request_id, "date", name, types FROM all_records'

DISTINCT_ROWS_SQL = _W + 'SELECT DISTINCT "date", name, types FROM holiday_records'

DQ_NON_EMPTY_SQL = _W + """
SELECT 'collisions' AS feed, CAST(COUNT(*) AS BIGINT) AS row_count, COUNT(*) > 0 AS passed FROM crash_reports
UNION ALL SELECT 'holidays', CAST(COUNT(*) AS BIGINT), COUNT(*) > 0 FROM holiday_records
UNION ALL SELECT 'weather', CAST(COUNT(*) AS BIGINT), COUNT(*) > 0 FROM weather_daily"""

DQ_NULL_PROFILE_SQL = _W + """
SELECT 'collisions' AS feed, 'crash_date' AS "column", true AS present,
       CAST(COUNT(*) FILTER (WHERE crash_date IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count
FROM crash_reports
UNION ALL SELECT 'holidays', 'date', true, CAST(COUNT(*) FILTER (WHERE "date" IS NULL) AS BIGINT),
       CAST(COUNT(*) AS BIGINT) FROM holiday_records
UNION ALL SELECT 'weather', 'DATE', true, CAST(COUNT(*) FILTER (WHERE "DATE" IS NULL) AS BIGINT),
       CAST(COUNT(*) AS BIGINT) FROM weather_daily"""

# ------------------------------------------------------ raw building blocks
FILTER_NOT_NULL_SQL = "SELECT collision_id, crash_date FROM crash_reports WHERE crash_date IS NOT NULL"

RENAME_BY_MAP_SQL = f"""
SELECT crash_date, crash_time, borough, zip_code, {", ".join(_METRICS)}, contributing_factor_vehicle_1
FROM crash_reports"""

SELECT_COLUMNS_SQL = 'SELECT "DATE", TMAX, TMIN, PRCP, SNOW, WT01, WT02 FROM weather_daily'

DERIVE_COLUMNS_SQL = """
SELECT collision_id, d AS "date", isodow(d) >= 6 AS is_weekend,
       CAST(year(d) AS INTEGER) AS "year", CAST(month(d) AS INTEGER) AS "month"
FROM (SELECT collision_id, CAST(strptime(crash_date, '%m/%d/%Y') AS DATE) AS d
      FROM crash_reports WHERE crash_date IS NOT NULL)"""

PARSE_DATE_US_SQL = """
SELECT collision_id, crash_date, CAST(strptime(crash_date, '%m/%d/%Y') AS DATE) AS "date"
FROM crash_reports WHERE crash_date IS NOT NULL"""

APPLY_TO_COLUMNS_SQL = f"""
SELECT collision_id, {_METRIC_COUNTS} FROM crash_reports"""

FILL_NULL_SQL = f"""
SELECT collision_id, COALESCE(borough, 'UNKNOWN') AS borough,
       {_casualty('number_of_persons_injured')} AS persons_injured
FROM crash_reports"""

PARSE_DATE_ISO_SQL = """
SELECT "DATE", CAST(strptime("DATE", '%Y-%m-%d') AS DATE) AS "date" FROM weather_daily WHERE "DATE" IS NOT NULL"""

IS_WEEKEND_SQL = """
SELECT d AS "date", isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(strptime("DATE", '%Y-%m-%d') AS DATE) AS d FROM weather_daily WHERE "DATE" IS NOT NULL)"""

MONTH_START_SQL = """
SELECT d AS "date", CAST(date_trunc('month', d) AS DATE) AS month_start
FROM (SELECT CAST(strptime("DATE", '%Y-%m-%d') AS DATE) AS d FROM weather_daily WHERE "DATE" IS NOT NULL)"""

FILTER_DATE_TEXT_SQL = """
SELECT "DATE", TMAX FROM weather_daily WHERE "DATE" IS NOT NULL AND "DATE" >= '2020-01-01'"""

STRIP_WHITESPACE_SQL = f"""SELECT "DATE", {_strip('TMAX')} AS tmax_text FROM weather_daily"""

CAST_STRICT_SQL = f"""
SELECT "DATE", CAST(NULLIF({_strip('TMAX')}, '') AS DOUBLE) AS tmax
FROM weather_daily WHERE "DATE" IS NOT NULL AND "DATE" >= '2020-01-01'"""

CAST_LENIENT_SQL = f"""
SELECT "DATE", TRY_CAST(NULLIF({_strip('WT01')}, '') AS INTEGER) AS wt01,
       TRY_CAST(NULLIF({_strip('WT02')}, '') AS INTEGER) AS wt02
FROM weather_daily"""

UNIT_ARITHMETIC_SQL = f"""
SELECT "DATE", CAST(NULLIF({_strip('TMAX')}, '') AS DOUBLE) / 10 AS tmax_c,
       CAST(NULLIF({_strip('PRCP')}, '') AS DOUBLE) / 10 AS prcp_mm,
       CAST(NULLIF({_strip('SNOW')}, '') AS DOUBLE) AS snow_mm
FROM weather_daily WHERE "DATE" IS NOT NULL AND "DATE" >= '2020-01-01'"""

THRESHOLD_FLAGS_SQL = f"""
SELECT "DATE", COALESCE(TRY_CAST(NULLIF({_strip('PRCP')}, '') AS DOUBLE) > 0, false) AS has_rain,
       COALESCE(TRY_CAST(NULLIF({_strip('SNOW')}, '') AS DOUBLE) > 0, false) AS has_snow
FROM weather_daily WHERE "DATE" IS NOT NULL AND "DATE" >= '2020-01-01'"""

ANY_FLAG_SQL = f"""
SELECT "DATE", COALESCE(TRY_CAST(NULLIF({_strip('WT01')}, '') AS INTEGER) = 1
                     OR TRY_CAST(NULLIF({_strip('WT02')}, '') AS INTEGER) = 1, false) AS is_foggy
FROM weather_daily WHERE "DATE" IS NOT NULL AND "DATE" >= '2020-01-01'"""

CASE_WHEN_SQL = _W + """
SELECT "date", CASE WHEN has_snow THEN 'Snow' WHEN has_rain THEN 'Rain' WHEN is_foggy THEN 'Fog' ELSE 'Clear' END
  AS weather_condition FROM silver_weather"""

ARRAY_CONTAINS_SQL = _W + """
SELECT "date", holiday_name, types, COALESCE(list_contains(types, 'Public'), false) AS has_public
FROM silver_holidays"""

HOLIDAY_IMPACT_FLAGS_SQL = _W + """
SELECT "date", holiday_name, types,
  COALESCE(list_has_any(types, ['Public', 'Bank']), false) AS high_impact_holiday,
  COALESCE(list_has_any(types, ['School', 'Authorities']), false) AS partial_impact_holiday,
  COALESCE(list_has_any(types, ['Optional', 'Observance']), false) AS low_impact_holiday
FROM silver_holidays"""

_WHOLE = "'^[+-]?[0-9]+$'"


def _lenient_int(c: str, t: str) -> str:
    s = _strip(c)
    return f"CASE WHEN regexp_matches({s}, {_WHOLE}) THEN TRY_CAST({s} AS {t}) END"


COLLISIONS_CSV_SQL = f"""
SELECT collision_id, crash_date, crash_time, borough, zip_code, latitude, longitude, location,
  on_street_name, cross_street_name, off_street_name,
  {", ".join(_lenient_int(m, "INTEGER") + " AS " + m for m in _METRICS)},
  contributing_factor_vehicle_1, contributing_factor_vehicle_2, vehicle_type_code_1, vehicle_type_code_2
FROM crash_reports"""

WEATHER_TEXT_SQL = "SELECT * FROM weather_daily"

# ------------------------------------------------------------ day-level views
DAILY_CITYWIDE_STATS_SQL = _W + """,
day_totals AS (
  SELECT "date", COUNT(*) AS crashes, SUM(number_of_persons_injured) AS persons_injured,
         SUM(number_of_persons_killed) AS persons_killed
  FROM recent_collisions GROUP BY "date"
),
day_holidays AS (
  SELECT "date", list_sort(list(DISTINCT holiday_name) FILTER (WHERE holiday_name IS NOT NULL)) AS holiday_names,
         bool_or(COALESCE(list_has_any(types, ['Public', 'Bank']), false)) AS high_impact_holiday
  FROM silver_holidays WHERE "date" IS NOT NULL GROUP BY "date"
),
day_weather AS (
  SELECT "date", bool_or(has_snow) AS has_snow, bool_or(has_rain) AS has_rain, bool_or(is_foggy) AS is_foggy,
         MAX(temp_max_c) AS max_temp, MIN(temp_min_c) AS min_temp
  FROM silver_weather GROUP BY "date"
)
SELECT d."date", isodow(d."date") >= 6 AS is_weekend, CAST(d.crashes AS BIGINT) AS crashes,
       CAST(d.persons_injured AS BIGINT) AS persons_injured, CAST(d.persons_killed AS BIGINT) AS persons_killed,
       COALESCE(h.holiday_names, []::VARCHAR[]) AS holiday_names,
       COALESCE(h.high_impact_holiday, false) AS high_impact_holiday,
       COALESCE(w.has_rain, false) AS has_rain, COALESCE(w.has_snow, false) AS has_snow,
       COALESCE(w.is_foggy, false) AS is_foggy, w.max_temp, w.min_temp,
       CASE WHEN COALESCE(w.has_snow, false) THEN 'Snow' WHEN COALESCE(w.has_rain, false) THEN 'Rain'
            WHEN COALESCE(w.is_foggy, false) THEN 'Fog' ELSE 'Clear' END AS weather_condition
FROM day_totals d LEFT JOIN day_holidays h ON d."date" = h."date" LEFT JOIN day_weather w ON d."date" = w."date" """

HOLIDAY_LIFT_SQL = _W + """,
days AS (SELECT "date", COUNT(*) AS crashes, isodow("date") AS dow FROM recent_collisions GROUP BY "date"),
names AS (SELECT DISTINCT "date", holiday_name FROM silver_holidays
          WHERE "date" IS NOT NULL AND holiday_name IS NOT NULL),
baseline AS (SELECT dow, AVG(crashes) AS expected FROM days
             WHERE "date" NOT IN (SELECT "date" FROM names) GROUP BY dow)
SELECT n.holiday_name, CAST(COUNT(*) AS BIGINT) AS days, AVG(d.crashes) AS avg_crashes,
       AVG(b.expected) AS expected_crashes, AVG(d.crashes) / AVG(b.expected) AS lift
FROM days d JOIN names n ON d."date" = n."date" LEFT JOIN baseline b ON d.dow = b.dow
GROUP BY n.holiday_name"""

HOURLY_PROFILE_SQL = _W + """,
timed AS (
  SELECT *, trim(crash_time) AS t,
         TRY_CAST(regexp_extract(trim(crash_time), '^([0-9]{1,2}):([0-9]{2})$', 1) AS INTEGER) AS h,
         TRY_CAST(regexp_extract(trim(crash_time), '^([0-9]{1,2}):([0-9]{2})$', 2) AS INTEGER) AS m
  FROM recent_collisions
)
SELECT CASE WHEN regexp_matches(t, '^[0-9]{1,2}:[0-9]{2}$') AND h BETWEEN 0 AND 23 AND m BETWEEN 0 AND 59
             AND t NOT IN ('0:00', '00:00') THEN h END AS hour,
       CAST(COUNT(*) AS BIGINT) AS crashes,
       CAST(SUM(number_of_persons_injured) AS BIGINT) AS persons_injured,
       CAST(SUM(number_of_persons_killed) AS BIGINT) AS persons_killed,
       (SUM(number_of_persons_injured) + SUM(number_of_persons_killed)) / CAST(COUNT(*) AS DOUBLE) AS severity_rate
FROM timed GROUP BY 1"""
