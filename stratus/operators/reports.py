"""The two published reports and the statistics they are built from.

Monthly peak report: for each grid point and month of the year (years pooled),
the days on which the point reached its highest temperature.  Daily summary:
for each UTC day, the mean and minimum temperature over all readings, paired
with the coordinates of every coldest and every hottest reading.

Plans are chosen for skewed data: top-1-with-ties uses ``rank() == 1`` so that
Spark inserts a map-side window group limit before the exchange, and the daily
extremes are found by joining the readings against the per-day statistics (a
small table, broadcast once its measured size allows) instead of joining the
statistics against all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import exact_mean
from stratus.functions.time import month_of_year, reading_date
from stratus.operators.keys import in_groups
from stratus.schemas import DAILY_SUMMARY_COLUMNS, MONTHLY_PEAK_COLUMNS

PERIODS = ("month_of_year", "year_month")


def _period_keys(period: str) -> list:
    if period == "month_of_year":
        return [month_of_year("date_time").alias("_month")]
    if period == "year_month":
        return [F.year("date_time").alias("_year"), F.month("date_time").alias("_month")]
    raise ValueError(f"period must be one of {PERIODS}")


def readings_at_peak(readings: DataFrame, period: str = "month_of_year",
                     keep: list[str] | None = None) -> DataFrame:
    """Readings whose temperature equals the highest of their grid point and period.

    NULL temperatures never qualify.  ``rank() == 1`` keeps every tie and lets
    Spark cut each partition to its local leaders before the shuffle, so a hot
    grid point costs no more to shuffle than a quiet one.
    """
    keep = keep or []
    base = readings.where(F.col("temperature").isNotNull()).select(
        "latitude", "longitude", "temperature", "date_time", *keep, *_period_keys(period)
    )
    part = ["latitude", "longitude"] + [c for c in ("_year", "_month") if c in base.columns]
    w = Window.partitionBy(*part).orderBy(F.col("temperature").desc())
    return base.withColumn("_rank", F.rank().over(w)).where("_rank = 1").drop("_rank")


def monthly_max_window(readings: DataFrame, period: str = "month_of_year") -> DataFrame:
    """Each reading with ``highest_temp``, the maximum of its grid point and period.

    Every row of a partition is a peer, so this is the partition maximum, not
    a running maximum.
    """
    df = readings.select("*", *_period_keys(period))
    part = ["latitude", "longitude"] + [c for c in ("_year", "_month") if c in df.columns]
    return df.withColumn("highest_temp", F.max("temperature").over(Window.partitionBy(*part))).drop("_year", "_month")


def filter_at_max(df: DataFrame, value: str = "temperature", max_col: str = "highest_temp") -> DataFrame:
    """Rows whose value equals the maximum column."""
    return df.where(F.col(value) == F.col(max_col))


def readings_at_monthly_max(readings: DataFrame, period: str = "month_of_year") -> DataFrame:
    """Every reading at its grid point's monthly maximum, with that maximum attached."""
    peaks = readings_at_peak(readings, period, keep=["weather_dtl_id", "location"])
    return peaks.select(
        "weather_dtl_id", "latitude", "longitude", "location", "date_time", "temperature",
        F.col("temperature").alias("highest_temp"),
    )


def distinct_peak_days(peaks: DataFrame) -> DataFrame:
    """Collapse peak readings to one row per coordinate, name, day and temperature."""
    return peaks.select(
        "latitude", "longitude", "location",
        reading_date("date_time").alias("date_of_reading"), "temperature",
    ).distinct()


def monthly_peak_report(readings: DataFrame, period: str = "month_of_year") -> DataFrame:
    """The hottest days of each grid point and month.

    Columns: latitude, longitude, location, date_of_reading, temperature.
    Ties on different days give several rows; ties on one day collapse unless
    the stored names differ.  ``period="year_month"`` keeps years apart.
    """
    return distinct_peak_days(readings_at_peak(readings, period, keep=["location"])).select(*MONTHLY_PEAK_COLUMNS)


def peak_group(time: str) -> list:
    """Columns of the groups of the monthly report: grid point and month of the year of ``time``."""
    return [F.col("latitude"), F.col("longitude"), month_of_year(time).alias("month")]


def peak_changes(staging: DataFrame, appended: DataFrame) -> DataFrame:
    """Grid points and months whose highest temperature is new, raised or reached on a further day.

    ``appended`` are the readings that ``staging`` gained.  Both are reduced to
    one row per grid point and day before the days of a group meet, and only
    groups with an appended reading are looked at.
    """
    groups = appended.select(*peak_group("date_time")).distinct()
    new = appended.select("weather_dtl_id", F.lit(True).alias("_new"))
    readings = in_groups(staging.select("weather_dtl_id", "temperature", "date_time", *peak_group("date_time")), groups)
    days = readings.join(new, "weather_dtl_id", "left").groupBy(
        "latitude", "longitude", "month", reading_date("date_time").alias("day")
    ).agg(F.max(F.when(F.col("_new").isNull(), F.col("temperature"))).alias("before"), F.max("temperature").alias("after"))
    months = days.groupBy("latitude", "longitude", "month").agg(
        F.max("before").alias("previous_temperature"), F.max("after").alias("temperature"),
        F.collect_list(F.struct("day", "before", "after")).alias("days"),  # at most one for each day of this month in any year
    )
    is_new = "d -> d.after = temperature AND NOT (d.before <=> temperature)"
    months = months.withColumn("new_dates", F.expr(f"array_sort(transform(filter(days, {is_new}), d -> d.day))"))
    change = F.when(F.col("previous_temperature").isNull(), "first").when(
        F.col("temperature") > F.col("previous_temperature"), "raised").otherwise("tied")
    return months.where(F.size("new_dates") > 0).select(
        "latitude", "longitude", "month", "previous_temperature", "temperature", change.alias("change"), "new_dates")


def daily_stats(readings: DataFrame) -> DataFrame:
    """Per UTC day: exact mean, minimum and maximum temperature, and the counts behind them."""
    return (
        readings.select(reading_date("date_time").alias("reading_date"), "temperature")
        .groupBy("reading_date")
        .agg(
            exact_mean("temperature").alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.count("temperature").alias("temperature_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def _day_extremes(readings: DataFrame, stats: DataFrame) -> DataFrame:
    """Readings at their day's minimum or maximum, flagged.

    The per-day statistics hold one row per day, so the join is broadcast once
    AQE has measured them; the readings are never shuffled for it.
    """
    day = readings.select(
        reading_date("date_time").alias("date_of_reading"), "latitude", "longitude", "temperature", "date_time"
    ).where(F.col("temperature").isNotNull())
    limits = stats.select(
        F.col("reading_date").alias("date_of_reading"),
        F.col("min_temperature").alias("_min"), F.col("max_temperature").alias("_max"),
    )
    return (
        day.join(limits, "date_of_reading")
        .where((F.col("temperature") == F.col("_min")) | (F.col("temperature") == F.col("_max")))
        .select(
            "date_of_reading", "latitude", "longitude", "date_time",
            (F.col("temperature") == F.col("_min")).alias("_is_min"),
            (F.col("temperature") == F.col("_max")).alias("_is_max"),
        )
    )


def join_min_location(stats: DataFrame, readings: DataFrame) -> DataFrame:
    """Each day's statistics left-joined to every reading at that day's minimum."""
    ext = _day_extremes(readings, stats).where("_is_min").select(
        "date_of_reading", F.col("latitude").alias("min_temp_latitude"), F.col("longitude").alias("min_temp_longitude")
    )
    return stats.withColumnRenamed("reading_date", "date_of_reading").join(ext, "date_of_reading", "left")


def join_max_location(stats: DataFrame, readings: DataFrame) -> DataFrame:
    """Each day's statistics left-joined to every reading at that day's maximum."""
    ext = _day_extremes(readings, stats).where("_is_max").select(
        "date_of_reading", F.col("latitude").alias("max_temp_latitude"), F.col("longitude").alias("max_temp_longitude")
    )
    return stats.withColumnRenamed("reading_date", "date_of_reading").join(ext, "date_of_reading", "left")


def daily_summary_report(readings: DataFrame, ties: str = "all", stage=None) -> DataFrame:
    """The daily summary.

    ``ties="all"`` pairs every coldest with every hottest reading of the day
    (m x n rows, exact duplicates kept); a day whose temperatures are all NULL
    gives one row holding only its date.  ``ties="first"`` keeps one row per
    day, choosing the earliest reading, then the smallest coordinates.

    ``stage``, if given, is called as ``stage(df, name)`` to materialise the two
    small intermediate tables (per-day statistics and the readings at a daily
    extreme).  Without it Catalyst plans each use separately and scans the
    readings once per use; with it the readings are scanned twice in all.
    """
    stats = daily_stats(readings)
    if stage is not None:
        stats = stage(stats, "daily-stats")
    ext = _day_extremes(readings, stats)
    if stage is not None:
        ext = stage(ext, "daily-extremes")
    head = stats.select(
        F.col("reading_date").alias("date_of_reading"), "avg_temperature", "min_temperature"
    )
    if ties == "all":
        mins = ext.where("_is_min").select(
            "date_of_reading", F.col("latitude").alias("min_temp_latitude"), F.col("longitude").alias("min_temp_longitude")
        )
        maxs = ext.where("_is_max").select(
            "date_of_reading", F.col("latitude").alias("max_temp_latitude"), F.col("longitude").alias("max_temp_longitude")
        )
        return head.join(mins, "date_of_reading", "left").join(maxs, "date_of_reading", "left").select(
            *DAILY_SUMMARY_COLUMNS
        )
    if ties == "first":
        pick = ext.groupBy("date_of_reading").agg(
            F.min(F.when(F.col("_is_min"), F.struct("date_time", "latitude", "longitude"))).alias("_lo"),
            F.min(F.when(F.col("_is_max"), F.struct("date_time", "latitude", "longitude"))).alias("_hi"),
        )
        return head.join(pick, "date_of_reading", "left").select(
            "date_of_reading", "avg_temperature", "min_temperature",
            F.col("_lo.latitude").alias("min_temp_latitude"), F.col("_lo.longitude").alias("min_temp_longitude"),
            F.col("_hi.latitude").alias("max_temp_latitude"), F.col("_hi.longitude").alias("max_temp_longitude"),
        )
    raise ValueError("ties must be 'all' or 'first'")
