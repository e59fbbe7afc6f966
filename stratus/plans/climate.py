"""Climate and time-series jobs over the staging history (``weather_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import climate as C
from stratus.operators import series as S
from stratus.plans.sql import exact_mean_sql
from stratus.sources.tables import load_table


def _wr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "weather_readings")


_POINT_DAY = """
  SELECT latitude, longitude, CAST(date_time AS DATE) AS reading_date,
         min(temperature) AS min_temperature, max(temperature) AS max_temperature
  FROM weather_readings GROUP BY 1, 2, 3
"""

HOTTEST_POINTS_TOP_K_SQL = f"""
SELECT * FROM (
  SELECT reading_date, latitude, longitude, max_temperature,
         rank() OVER (PARTITION BY reading_date ORDER BY max_temperature DESC) AS rank
  FROM ({_POINT_DAY}) d WHERE max_temperature IS NOT NULL
) r WHERE rank <= 10
"""


def hottest_points_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the ten grid points with the highest daily maximum, ties kept."""
    return C.hottest_points_top_k(_wr(spark, tables_dir))


COLDEST_DAYS_PER_POINT_SQL = f"""
SELECT * FROM (
  SELECT latitude, longitude, reading_date, min_temperature,
         rank() OVER (PARTITION BY latitude, longitude ORDER BY min_temperature) AS rank
  FROM ({_POINT_DAY}) d WHERE min_temperature IS NOT NULL
) r WHERE rank <= 3
"""


def coldest_days_per_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid point, its three coldest UTC days by daily minimum, ties kept."""
    return C.coldest_days_per_point(_wr(spark, tables_dir))


HEAT_WAVE_RUNS_SQL = f"""
WITH hot AS (
  SELECT latitude, longitude, reading_date, max_temperature,
         reading_date - CAST(row_number() OVER (PARTITION BY latitude, longitude ORDER BY reading_date) AS INTEGER) AS grp
  FROM ({_POINT_DAY}) d WHERE max_temperature >= 303.15
)
SELECT latitude, longitude, min(reading_date) AS start_date, max(reading_date) AS end_date,
       CAST(count(*) AS INTEGER) AS days, max(max_temperature) AS peak_temperature
FROM hot GROUP BY latitude, longitude, grp HAVING count(*) >= 3
"""


def heat_wave_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive days whose maximum reached 30 degrees C."""
    return C.heat_wave_runs(_wr(spark, tables_dir))


FROST_DAYS_PER_MONTH_SQL = f"""
SELECT latitude, longitude, year(reading_date) AS year, month(reading_date) AS month,
       CAST(count(*) FILTER (WHERE min_temperature < 273.15) AS INTEGER) AS frost_days,
       CAST(count(*) AS INTEGER) AS observed_days
FROM ({_POINT_DAY}) d WHERE min_temperature IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def frost_days_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and frost days per grid point and calendar month."""
    return C.frost_days_per_month(_wr(spark, tables_dir))


POINT_DAY_COMPLETENESS_SQL = """
SELECT latitude, longitude, CAST(date_time AS DATE) AS reading_date,
       CAST(count(DISTINCT hour(date_time)) AS INTEGER) AS hours_covered,
       CAST(24 - count(DISTINCT hour(date_time)) AS INTEGER) AS missing_hours,
       count(*) AS row_count, count(*) - count(DISTINCT unixtimestamp) AS repeated_rows,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperatures
FROM weather_readings GROUP BY 1, 2, 3
"""


def point_day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covered and missing hours, repeated and NULL readings per grid point and day."""
    return C.point_day_completeness(_wr(spark, tables_dir))


CUMULATIVE_MONTHLY_PRECIPITATION_SQL = """
WITH d AS (
  SELECT latitude, longitude, CAST(date_time AS DATE) AS reading_date,
         CAST(coalesce(sum(rain_volume_mm), 0) AS DECIMAL(28,2)) AS rain_mm
  FROM weather_readings GROUP BY 1, 2, 3
)
SELECT latitude, longitude, reading_date, rain_mm,
       CAST(sum(rain_mm) OVER (PARTITION BY latitude, longitude, year(reading_date), month(reading_date)
                               ORDER BY reading_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
         AS month_to_date_mm
FROM d
"""


def cumulative_monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rain per grid point with its month-to-date total."""
    return C.cumulative_monthly_precipitation(_wr(spark, tables_dir))


_NORM_GROUP = "CASE WHEN lower(trim(weather_group)) IS NULL OR lower(trim(weather_group)) = '' THEN 'none' ELSE lower(trim(weather_group)) END"

CONDITION_FREQUENCY_MONTHLY_SQL = f"""
SELECT year(date_time) AS year, month(date_time) AS month, {_NORM_GROUP} AS weather_group,
       count(*) AS readings, count(DISTINCT (latitude, longitude)) AS points
FROM weather_readings GROUP BY 1, 2, 3
"""


def condition_frequency_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and points per calendar month and normalised condition group."""
    return C.condition_frequency_monthly(_wr(spark, tables_dir))


WIND_ROSE_SQL = """
WITH c AS (
  SELECT latitude, longitude,
         CAST(floor(((CAST(wind_deg AS DOUBLE) + 11.25) - 360.0 * floor((CAST(wind_deg AS DOUBLE) + 11.25) / 360.0)) / 22.5) AS INTEGER) AS sector,
         CASE WHEN wind_speed < 2 THEN 0 WHEN wind_speed < 5 THEN 1 WHEN wind_speed < 10 THEN 2 ELSE 3 END AS speed_band
  FROM weather_readings WHERE wind_deg IS NOT NULL AND wind_speed IS NOT NULL AND wind_speed >= 0
), g AS (SELECT latitude, longitude, sector, speed_band, count(*) AS readings FROM c GROUP BY 1, 2, 3, 4)
SELECT *, readings / sum(readings) OVER (PARTITION BY latitude, longitude) AS share FROM g
"""


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per compass sector and speed band for each grid point."""
    return C.wind_rose(_wr(spark, tables_dir))


POINT_MONTHLY_MEAN_RANK_SQL = f"""
WITH m AS (
  SELECT year(date_time) AS year, month(date_time) AS month, latitude, longitude,
         {exact_mean_sql('temperature')} AS mean_temperature
  FROM weather_readings GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY mean_temperature DESC) AS INTEGER) AS rank
FROM m WHERE mean_temperature IS NOT NULL
"""


def point_monthly_mean_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid points ranked by mean temperature within each calendar month."""
    return C.point_monthly_mean_rank(_wr(spark, tables_dir))


GRID_CELL_DAILY_MEAN_SQL = f"""
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       CAST(date_time AS DATE) AS reading_date, count(DISTINCT (latitude, longitude)) AS points,
       count(temperature) AS readings, {exact_mean_sql('temperature')} AS mean_temperature
FROM weather_readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
"""


def grid_cell_daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per one-degree cell and UTC day."""
    return C.grid_cell_daily_mean(_wr(spark, tables_dir))


PRECIPITATION_ROLLUP_SQL = """
SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, month,
       CAST(coalesce(sum(rain_volume_mm), 0) AS DECIMAL(28,2)) AS rain_mm,
       CAST(coalesce(sum(snow_volume_mm), 0) AS DECIMAL(28,2)) AS snow_mm,
       count(*) AS readings
FROM (SELECT year(date_time) AS year, month(date_time) AS month, rain_volume_mm, snow_volume_mm FROM weather_readings) r
GROUP BY ROLLUP (year, month)
"""


def precipitation_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain and snow totals by month, by year and overall."""
    return C.precipitation_rollup(_wr(spark, tables_dir))


HOUR_OF_DAY_TEMPERATURE_PROFILE_SQL = "SELECT latitude, longitude, " + ", ".join(
    f"CAST(sum(temperature) FILTER (WHERE hour(date_time) = {h}) AS DOUBLE) "
    f"/ count(temperature) FILTER (WHERE hour(date_time) = {h}) AS h{h:02d}"
    for h in range(24)
) + " FROM weather_readings GROUP BY 1, 2"


def hour_of_day_temperature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per grid point for each UTC hour, one column per hour."""
    return C.hour_of_day_temperature_profile(_wr(spark, tables_dir))


LOCAL_DATE_DAILY_STATS_SQL = f"""
SELECT latitude, longitude,
       CAST(TIMESTAMP '1970-01-01' + to_seconds(unixtimestamp + coalesce(timezone_offset, 0)) AS DATE) AS local_date,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       {exact_mean_sql('temperature')} AS avg_temperature, count(*) AS row_count
FROM weather_readings GROUP BY 1, 2, 3
"""


def local_date_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature statistics per grid point and local calendar day."""
    return C.local_date_daily_stats(_wr(spark, tables_dir))


STATION_DAILY_SUMMARY_SQL = f"""
SELECT latitude, longitude, CAST(date_time AS DATE) AS reading_date,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       {exact_mean_sql('temperature')} AS avg_temperature,
       CAST(max(temperature) - min(temperature) AS DECIMAL(18,2)) AS temperature_range,
       CAST(coalesce(sum(rain_volume_mm), 0) AS DECIMAL(28,2)) AS rain_mm,
       CAST(coalesce(sum(snow_volume_mm), 0) AS DECIMAL(28,2)) AS snow_mm,
       count(*) AS row_count
FROM weather_readings GROUP BY 1, 2, 3
"""


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid point and day: extremes, mean, range and precipitation."""
    return C.station_daily_summary(_wr(spark, tables_dir))


STATION_MONTHLY_CLIMATE_SQL = f"""
SELECT latitude, longitude, year(date_time) AS year, month(date_time) AS month,
       {exact_mean_sql('temperature')} AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       {exact_mean_sql('humidity_percent')} AS mean_humidity,
       CAST(coalesce(sum(rain_volume_mm), 0) AS DECIMAL(28,2)) AS rain_mm,
       CAST(coalesce(sum(snow_volume_mm), 0) AS DECIMAL(28,2)) AS snow_mm,
       count(*) AS row_count
FROM weather_readings GROUP BY 1, 2, 3, 4
"""


def station_monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly climate summary per grid point."""
    return C.station_monthly_climate(_wr(spark, tables_dir))


DAILY_PRECIPITATION_TOTALS_SQL = """
SELECT CAST(date_time AS DATE) AS reading_date,
       CAST(coalesce(sum(rain_volume_mm), 0) AS DECIMAL(28,2)) AS rain_mm,
       CAST(coalesce(sum(snow_volume_mm), 0) AS DECIMAL(28,2)) AS snow_mm,
       count(DISTINCT (latitude, longitude)) FILTER (WHERE rain_volume_mm > 0 OR snow_volume_mm > 0) AS wet_points,
       count(DISTINCT (latitude, longitude)) AS reporting_points
FROM weather_readings GROUP BY 1
"""


def daily_precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain and snow per day over all points, with wet and reporting points."""
    return C.daily_precipitation_totals(_wr(spark, tables_dir))


POINT_HISTORY_SPAN_SQL = """
SELECT latitude, longitude, min(date_time) AS first_reading, max(date_time) AS last_reading,
       count(DISTINCT CAST(date_time AS DATE)) AS days_covered, count(*) AS row_count,
       max(created_at) AS last_loaded,
       coalesce(list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))), []) AS location_names
FROM weather_readings GROUP BY 1, 2
"""


def point_history_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading, days, rows, last load and names per grid point."""
    return C.point_history_span(_wr(spark, tables_dir))


FOG_RISK_HOURS_SQL = """
SELECT latitude, longitude, CAST(date_time AS DATE) AS reading_date,
       count(*) FILTER (WHERE coalesce(temperature - dew_point <= 2.50 AND visibility_meters < 5000, false)) AS fog_readings,
       count(*) AS readings,
       min(visibility_meters) FILTER (WHERE coalesce(temperature - dew_point <= 2.50 AND visibility_meters < 5000, false)) AS min_visibility
FROM weather_readings GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE coalesce(temperature - dew_point <= 2.50 AND visibility_meters < 5000, false)) > 0
"""


def fog_risk_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fog-like readings per grid point and day."""
    return C.fog_risk_hours(_wr(spark, tables_dir))


LATE_LOAD_AUDIT_SQL = """
WITH l AS (
  SELECT latitude, longitude, year(date_time) AS year, month(date_time) AS month,
         CAST(floor((epoch_us(created_at) - epoch_us(date_time)) / 1000000.0) AS BIGINT) AS lag_seconds
  FROM weather_readings
)
SELECT latitude, longitude, year, month, count(*) AS row_count,
       count(*) FILTER (WHERE lag_seconds > 172800) AS late_rows, max(lag_seconds) AS max_lag_seconds
FROM l GROUP BY 1, 2, 3, 4
"""


def late_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings were loaded, per grid point and month."""
    return C.late_load_audit(_wr(spark, tables_dir))


def location_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid points stored under several names, with the count after normalising."""
    return C.location_name_conflicts(_wr(spark, tables_dir))


TEMPERATURE_ANOMALY_ZSCORE_SQL = """
WITH s AS (
  SELECT weather_dtl_id, temperature,
         avg(CAST(temperature AS DOUBLE)) OVER (PARTITION BY latitude, longitude, month(date_time)) AS m,
         stddev_pop(CAST(temperature AS DOUBLE)) OVER (PARTITION BY latitude, longitude, month(date_time)) AS sd
  FROM weather_readings
)
SELECT weather_dtl_id, CASE WHEN sd = 0 THEN NULL ELSE (CAST(temperature AS DOUBLE) - m) / sd END AS zscore
FROM s WHERE temperature IS NOT NULL
"""


def temperature_anomaly_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's z-score against its grid point and month of the year."""
    return C.temperature_anomaly_zscore(_wr(spark, tables_dir))


TEMPERATURE_CHANGE_BETWEEN_READINGS_SQL = """
SELECT weather_dtl_id,
       lag(weather_dtl_id) OVER w AS prev_weather_dtl_id,
       unixtimestamp - lag(unixtimestamp) OVER w AS seconds_since_prev,
       CAST(temperature - lag(temperature) OVER w AS DECIMAL(19,2)) AS temp_change
FROM weather_readings
WINDOW w AS (PARTITION BY latitude, longitude ORDER BY unixtimestamp, weather_dtl_id)
"""


def temperature_change_between_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous reading, elapsed time and temperature change for every reading."""
    return S.temperature_change_between_readings(_wr(spark, tables_dir))


MISSING_HOUR_GAPS_SQL = """
WITH t AS (SELECT DISTINCT latitude, longitude, unixtimestamp FROM weather_readings),
p AS (SELECT latitude, longitude, lag(unixtimestamp) OVER (PARTITION BY latitude, longitude ORDER BY unixtimestamp) AS a,
             unixtimestamp AS b FROM t)
SELECT latitude, longitude, a AS gap_start, b AS gap_end, b - a AS gap_seconds,
       CAST(ceil((b - a) / 3600.0) - 1 AS BIGINT) AS missing_hours
FROM p WHERE b - a > 3600
"""


def missing_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps longer than one hour between consecutive reading times of each grid point."""
    return S.missing_hour_gaps(_wr(spark, tables_dir))


MOVING_AVERAGE_24H_SQL = """
SELECT weather_dtl_id,
       CAST(sum(temperature) OVER w AS DOUBLE) / nullif(count(temperature) OVER w, 0) AS avg_temp_24h,
       count(temperature) OVER w AS readings_24h
FROM weather_readings
WINDOW w AS (PARTITION BY latitude, longitude ORDER BY unixtimestamp RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
"""


def moving_average_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour mean temperature at every reading."""
    return S.moving_average_24h(_wr(spark, tables_dir))


TEMPERATURE_GAP_FILL_SQL = """
WITH k AS (
  SELECT latitude, longitude, unixtimestamp AS t, CAST(sum(temperature) AS DOUBLE) / count(temperature) AS v
  FROM weather_readings WHERE unixtimestamp % 3600 = 0 AND temperature IS NOT NULL GROUP BY 1, 2, 3
), p AS (
  SELECT latitude, longitude, t AS a, v AS ta,
         lead(t) OVER (PARTITION BY latitude, longitude ORDER BY t) AS b,
         lead(v) OVER (PARTITION BY latitude, longitude ORDER BY t) AS tb
  FROM k
)
SELECT latitude, longitude, CAST(g.x AS BIGINT) AS unixtimestamp, ta + (tb - ta) * (g.x - a) / (b - a) AS temperature
FROM p, LATERAL (SELECT unnest(range(a + 3600, b, 3600)) AS x) g
WHERE b - a > 3600 AND b - a <= 21600
"""


def temperature_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated temperatures for missing whole hours in short gaps."""
    return S.temperature_gap_fill(_wr(spark, tables_dir))


CONDITION_TRANSITION_COUNTS_SQL = f"""
WITH g AS (
  SELECT lag({_NORM_GROUP}) OVER (PARTITION BY latitude, longitude ORDER BY unixtimestamp, weather_dtl_id) AS from_group,
         {_NORM_GROUP} AS to_group
  FROM weather_readings
)
SELECT from_group, to_group, count(*) AS transitions FROM g WHERE from_group IS NOT NULL GROUP BY 1, 2
"""


def condition_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive condition-group pairs per grid point, summed over points."""
    return S.condition_transition_counts(_wr(spark, tables_dir))
