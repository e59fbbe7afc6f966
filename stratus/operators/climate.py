"""Climate statistics over staged readings: per point, day, month, cell and condition.

All are grouped aggregations with map-side partial aggregation, so a hot grid
point is reduced inside each input partition before anything is shuffled.
Means that are reported as ``decimal(18,2)`` are exact and round half away
from zero (:func:`stratus.functions.numeric.exact_mean`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import exact_mean, exact_sum
from stratus.functions.text import normalize_group
from stratus.functions.unicode import folded_name
from stratus.functions.time import local_date, reading_date
from stratus.operators import series as S

POINT = ["latitude", "longitude"]
FREEZING_K = 273.15
HOT_DAY_K = 303.15


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("reading_date", reading_date("date_time"))


def point_daily_extremes(readings: DataFrame) -> DataFrame:
    """Per grid point and UTC day: smallest and largest non-null temperature."""
    return _day(readings).groupBy(*POINT, "reading_date").agg(
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature")
    )


def hottest_points_top_k(readings: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the grid points with the ``k`` highest daily maxima, ties kept."""
    daily = point_daily_extremes(readings).where(F.col("max_temperature").isNotNull())
    w = Window.partitionBy("reading_date").orderBy(F.col("max_temperature").desc())
    return daily.select("reading_date", *POINT, "max_temperature", F.rank().over(w).alias("rank")).where(
        F.col("rank") <= k
    )


def coldest_days_per_point(readings: DataFrame, k: int = 3) -> DataFrame:
    """Per grid point, its ``k`` coldest UTC days by daily minimum, ties kept."""
    daily = point_daily_extremes(readings).where(F.col("min_temperature").isNotNull())
    w = Window.partitionBy(*POINT).orderBy(F.col("min_temperature").asc())
    return daily.select(*POINT, "reading_date", "min_temperature", F.rank().over(w).alias("rank")).where(
        F.col("rank") <= k
    )


def heat_wave_runs(readings: DataFrame, threshold=HOT_DAY_K, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose maximum reached ``threshold``."""
    hot = point_daily_extremes(readings).where(F.col("max_temperature") >= F.lit(threshold))
    runs = S.islands(hot, "reading_date").groupBy(*POINT, "_island").agg(
        F.min("reading_date").alias("start_date"),
        F.max("reading_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("max_temperature").alias("peak_temperature"),
    )
    return runs.where(F.col("days") >= min_days).drop("_island")


def frost_days_per_month(readings: DataFrame, threshold=FREEZING_K) -> DataFrame:
    """Per grid point and calendar month: observed days and days whose minimum fell below freezing."""
    daily = point_daily_extremes(readings).where(F.col("min_temperature").isNotNull())
    return daily.groupBy(
        *POINT, F.year("reading_date").alias("year"), F.month("reading_date").alias("month")
    ).agg(
        F.count_if(F.col("min_temperature") < F.lit(threshold)).cast("int").alias("frost_days"),
        F.count(F.lit(1)).cast("int").alias("observed_days"),
    )


def point_day_completeness(readings: DataFrame) -> DataFrame:
    """Per grid point and UTC day: hours covered, hours missing, repeated and NULL readings."""
    return _day(readings).groupBy(*POINT, "reading_date").agg(
        F.count_distinct(F.hour("date_time")).cast("int").alias("hours_covered"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("unixtimestamp").alias("_distinct_ts"),
        F.count_if(F.col("temperature").isNull()).alias("null_temperatures"),
    ).select(
        *POINT, "reading_date", "hours_covered", (F.lit(24) - F.col("hours_covered")).cast("int").alias("missing_hours"),
        "row_count", (F.col("row_count") - F.col("_distinct_ts")).alias("repeated_rows"), "null_temperatures",
    )


def cumulative_monthly_precipitation(readings: DataFrame) -> DataFrame:
    """Daily rain per grid point with the running total since the start of its month."""
    daily = _day(readings).groupBy(*POINT, "reading_date").agg(exact_sum("rain_volume_mm").alias("rain_mm"))
    w = (Window.partitionBy(*POINT, F.year("reading_date"), F.month("reading_date"))
         .orderBy("reading_date").rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("month_to_date_mm", F.sum("rain_mm").over(w).cast("decimal(28,2)"))


def condition_frequency_monthly(readings: DataFrame) -> DataFrame:
    """Readings and distinct grid points per calendar month and normalised condition group."""
    return readings.groupBy(
        F.year("date_time").alias("year"), F.month("date_time").alias("month"),
        normalize_group("weather_group").alias("weather_group"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.count_distinct(F.struct(*POINT)).alias("points"))


def wind_rose(readings: DataFrame) -> DataFrame:
    """Readings per 16 compass sectors and four speed bands, with each cell's share of the point."""
    counted = readings.where(
        F.col("wind_deg").isNotNull() & F.col("wind_speed").isNotNull() & (F.col("wind_speed") >= 0)
    ).select(
        *POINT,
        F.floor(F.pmod(F.col("wind_deg").cast("double") + F.lit(11.25), F.lit(360.0)) / F.lit(22.5)).cast("int").alias("sector"),
        F.when(F.col("wind_speed") < 2, 0).when(F.col("wind_speed") < 5, 1)
        .when(F.col("wind_speed") < 10, 2).otherwise(3).alias("speed_band"),
    )
    cells = counted.groupBy(*POINT, "sector", "speed_band").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy(*POINT))
    return cells.withColumn("share", F.col("readings") / total)


def point_monthly_mean_rank(readings: DataFrame) -> DataFrame:
    """Grid points ranked by exact mean temperature within each calendar month (dense, 1 = warmest)."""
    means = readings.groupBy(
        F.year("date_time").alias("year"), F.month("date_time").alias("month"), *POINT
    ).agg(exact_mean("temperature").alias("mean_temperature")).where(F.col("mean_temperature").isNotNull())
    w = Window.partitionBy("year", "month").orderBy(F.col("mean_temperature").desc())
    return means.withColumn("rank", F.dense_rank().over(w))


def grid_cell_daily_mean(readings: DataFrame) -> DataFrame:
    """Mean temperature per one-degree cell and UTC day, with points and readings behind it."""
    return _day(readings).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon"),
        "reading_date",
    ).agg(
        F.count_distinct(*POINT).alias("points"),
        F.count("temperature").alias("readings"),
        exact_mean("temperature").alias("mean_temperature"),
    )


def precipitation_rollup(readings: DataFrame) -> DataFrame:
    """Rain and snow totals by month, by year and overall in one result (a ROLLUP)."""
    rolled = readings.select(
        F.year("date_time").alias("year"), F.month("date_time").alias("month"), "rain_volume_mm", "snow_volume_mm"
    ).rollup("year", "month").agg(
        exact_sum("rain_volume_mm").alias("rain_mm"),
        exact_sum("snow_volume_mm").alias("snow_mm"),
        F.count(F.lit(1)).alias("readings"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "year", "month", "rain_mm", "snow_mm", "readings")


def hour_of_day_temperature_profile(readings: DataFrame) -> DataFrame:
    """Mean temperature per grid point for each UTC hour of the day, one column per hour."""
    hours = list(range(24))
    base = readings.select(*POINT, F.hour("date_time").alias("_hour"), "temperature")
    pivoted = base.groupBy(*POINT).pivot("_hour", hours).agg(
        (F.sum("temperature").cast("double") / F.count("temperature")).alias("m")
    )
    return pivoted.select(*POINT, *[F.col(str(h)).cast("double").alias(f"h{h:02d}") for h in hours])


def local_date_daily_stats(readings: DataFrame) -> DataFrame:
    """Temperature statistics per grid point and local calendar day (stored UTC offset applied)."""
    return readings.groupBy(
        *POINT, local_date("unixtimestamp", "timezone_offset").alias("local_date")
    ).agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        exact_mean("temperature").alias("avg_temperature"),
        F.count(F.lit(1)).alias("row_count"),
    )


def station_daily_summary(readings: DataFrame) -> DataFrame:
    """Per grid point and UTC day: temperature extremes, mean, diurnal range and precipitation."""
    return _day(readings).groupBy(*POINT, "reading_date").agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        exact_mean("temperature").alias("avg_temperature"),
        (F.max("temperature") - F.min("temperature")).cast("decimal(18,2)").alias("temperature_range"),
        exact_sum("rain_volume_mm").alias("rain_mm"),
        exact_sum("snow_volume_mm").alias("snow_mm"),
        F.count(F.lit(1)).alias("row_count"),
    )


def station_monthly_climate(readings: DataFrame) -> DataFrame:
    """Monthly climate per grid point: temperature mean and extremes, mean humidity, precipitation."""
    return readings.groupBy(
        *POINT, F.year("date_time").alias("year"), F.month("date_time").alias("month")
    ).agg(
        exact_mean("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        exact_mean("humidity_percent").alias("mean_humidity"),
        exact_sum("rain_volume_mm").alias("rain_mm"),
        exact_sum("snow_volume_mm").alias("snow_mm"),
        F.count(F.lit(1)).alias("row_count"),
    )


def daily_precipitation_totals(readings: DataFrame) -> DataFrame:
    """Rain and snow per UTC day over all points, with wet and reporting point counts."""
    wet = (F.col("rain_volume_mm") > 0) | (F.col("snow_volume_mm") > 0)
    return _day(readings).groupBy("reading_date").agg(
        exact_sum("rain_volume_mm").alias("rain_mm"),
        exact_sum("snow_volume_mm").alias("snow_mm"),
        F.count_distinct(F.when(wet, F.struct(*POINT))).alias("wet_points"),
        F.count_distinct(F.struct(*POINT)).alias("reporting_points"),
    )


def point_history_span(readings: DataFrame) -> DataFrame:
    """Per grid point: first and last reading, days covered, rows, last load and stored names."""
    return readings.groupBy(*POINT).agg(
        F.min("date_time").alias("first_reading"),
        F.max("date_time").alias("last_reading"),
        F.count_distinct(reading_date("date_time")).alias("days_covered"),
        F.count(F.lit(1)).alias("row_count"),
        F.max("created_at").alias("last_loaded"),
        F.array_sort(F.collect_set("location")).alias("location_names"),
    )


def fog_risk_hours(readings: DataFrame) -> DataFrame:
    """Per grid point and UTC day with fog-like readings: their count, all readings and lowest visibility."""
    fog = ((F.col("temperature") - F.col("dew_point")) <= F.lit(2.5)) & (F.col("visibility_meters") < 5000)
    fog = F.coalesce(fog, F.lit(False))
    return _day(readings).groupBy(*POINT, "reading_date").agg(
        F.count_if(fog).alias("fog_readings"),
        F.count(F.lit(1)).alias("readings"),
        F.min(F.when(fog, F.col("visibility_meters"))).alias("min_visibility"),
    ).where(F.col("fog_readings") > 0)


def late_load_audit(readings: DataFrame, late_after_seconds: int = 172800) -> DataFrame:
    """How late readings reached staging, per grid point and month of observation."""
    micros = F.expr("timestampdiff(MICROSECOND, date_time, created_at)")
    lag = F.floor(micros / F.lit(1_000_000.0)).cast("bigint")
    return readings.select(
        *POINT, F.year("date_time").alias("year"), F.month("date_time").alias("month"), lag.alias("lag_seconds")
    ).groupBy(*POINT, "year", "month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("lag_seconds") > late_after_seconds).alias("late_rows"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def location_name_conflicts(readings: DataFrame) -> DataFrame:
    """Grid points stored under several names, with how many remain after normalising them.

    Only the distinct (point, name) pairs reach the Python normaliser.
    """
    names = readings.where(F.col("location").isNotNull()).select(*POINT, "location").distinct()
    names = names.withColumn("_norm", folded_name(F.col("location")))
    grouped = names.groupBy(*POINT).agg(
        F.array_sort(F.collect_list("location")).alias("names"),
        F.count_distinct(F.when(F.col("_norm") != "unknown", F.col("_norm"))).cast("int").alias("normalized_count"),
    )
    return grouped.where(F.size("names") > 1)


def temperature_anomaly_zscore(readings: DataFrame) -> DataFrame:
    """Each reading's z-score against its grid point and month of the year (all years).

    The per-group mean and deviation come from an aggregate (one row per point
    and month) joined back to the readings, not from a window over them.
    """
    month = F.month("date_time")
    stats = readings.groupBy(*POINT, month.alias("_m")).agg(
        F.avg(F.col("temperature").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("temperature").cast("double")).alias("_sd"),
    )
    base = readings.where(F.col("temperature").isNotNull()).select(
        "weather_dtl_id", *POINT, month.alias("_m"), "temperature"
    )
    joined = S._null_safe_join(base, stats, POINT + ["_m"], "inner")
    z = F.when(F.col("_sd") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("temperature").cast("double") - F.col("_mean")) / F.col("_sd")
    )
    return joined.select("weather_dtl_id", z.alias("zscore"))
