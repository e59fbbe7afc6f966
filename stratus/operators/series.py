"""Per-grid-point time-series operators that stay balanced when one point is hot.

A plain ``Window.partitionBy(point)`` sends all of a point's readings to one
task; one busy station can hold a large share of the rows.  These operators
split each point's series into time buckets (a day) and work inside
``(point, bucket)`` partitions:

* "previous row" looks within the bucket; only a bucket's first row needs the
  last row of the point's preceding non-empty bucket, found among the first and
  last rows, at most two for each point and bucket however many readings it has;
* trailing totals copy each row into the following bucket, where it leaves the
  window, so a window of one bucket's length never crosses a partition edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

POINT = ["latitude", "longitude"]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    return joined.select(*[left[c] for c in left.columns],
                         *[right[c] for c in right.columns if c not in keys])


def previous_row(df: DataFrame, order: list[str], carry: list[str], bucket: Column,
                 partition: list[str] = POINT, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: its value on the row just before, per series.

    Rows are ordered by ``order`` within each ``partition`` series.  ``bucket``
    must be non-decreasing in that order (for example the day of the reading
    time), and should hold many rows: only the first and last row of each are
    shuffled a second time.  NULL partition values form their own series.
    """
    # Rows are sorted once for each half of the union; the other columns settle ties alike in both.
    order = order + [c for c in df.columns if c not in partition + order]
    within = Window.partitionBy(*partition, "_bucket").orderBy(*order)
    across = Window.partitionBy(*partition).orderBy(*order)

    def previous(w: WindowSpec) -> list[Column]:
        return [F.lag(c).over(w).alias(prefix + c) for c in carry]

    rows = df.withColumn("_bucket", bucket).select(
        *df.columns, *previous(within),
        (F.row_number().over(within) == 1).alias("_first"), F.lead(F.lit(True)).over(within).isNull().alias("_last"))
    ends = rows.where("_first OR _last").select(*df.columns, "_first", *previous(across))
    return rows.where("NOT _first").drop("_first", "_last").unionByName(ends.where("_first").drop("_first"))


def trailing_totals(df: DataFrame, time_col: str, length: int, value: str, partition: list[str] = POINT) -> DataFrame:
    """Add ``_sum`` and ``_count`` of ``value`` over the rows of each row's series with time in ``(t - length, t]``.

    Each row is also copied to ``length`` seconds later, where it leaves the
    window.  All rows of a window then lie inside one ``(series, bucket)``
    partition, and running totals give it, however many rows it has: what the
    bucket before holds, plus the rows come so far, less those gone.  Rows at
    the same time all count.  Sums are exact for decimals and integers.
    """
    amount, one = F.coalesce(value, F.lit(0)), F.col(value).isNotNull().cast("long")
    own = df.withColumns({"_gone": F.lit(False), "_amount": amount, "_one": one})
    gone = df.select(*partition, (F.col(time_col) + length).alias(time_col), F.lit(True).alias("_gone"), amount.alias("_amount"), one.alias("_one"))
    both = own.unionByName(gone, allowMissingColumns=True).withColumn("_bucket", F.floor(F.col(time_col) / length))
    whole = Window.partitionBy(*partition, "_bucket")
    so_far = whole.orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def total(column: str) -> Column:
        before = F.sum(F.when(F.col("_gone"), F.col(column)).otherwise(0)).over(whole)
        return before + F.sum(F.when(F.col("_gone"), -F.col(column)).otherwise(F.col(column))).over(so_far)

    totals = both.select("*", total("_amount").alias("_sum"), total("_one").alias("_count"))
    return totals.where(~F.col("_gone")).drop("_gone", "_amount", "_one", "_bucket")


def islands(df: DataFrame, day_col: str, partition: list[str] = POINT) -> DataFrame:
    """Label runs of consecutive dates: rows of one run share ``_island`` (gaps-and-islands)."""
    w = Window.partitionBy(*partition).orderBy(day_col)
    return df.withColumn("_island", F.date_sub(F.col(day_col), F.row_number().over(w).cast("int")))


def _day_bucket() -> Column:
    return F.floor(F.col("unixtimestamp") / 86400)


def temperature_change_between_readings(readings: DataFrame) -> DataFrame:
    """For each reading, the previous reading of its grid point, the time since it and the temperature change."""
    prev = previous_row(
        readings.select("weather_dtl_id", *POINT, "unixtimestamp", "temperature"),
        order=["unixtimestamp", "weather_dtl_id"],
        carry=["weather_dtl_id", "unixtimestamp", "temperature"],
        bucket=_day_bucket(),
    )
    return prev.select(
        "weather_dtl_id",
        F.col("prev_weather_dtl_id"),
        (F.col("unixtimestamp") - F.col("prev_unixtimestamp")).alias("seconds_since_prev"),
        (F.col("temperature") - F.col("prev_temperature")).cast("decimal(19,2)").alias("temp_change"),
    )


def missing_hour_gaps(readings: DataFrame) -> DataFrame:
    """Gaps longer than one hour between consecutive distinct reading times of each grid point.

    Repeated times need not be removed first, since between them there is no gap.
    """
    times = readings.select(*POINT, "unixtimestamp")
    prev = previous_row(times, order=["unixtimestamp"], carry=["unixtimestamp"], bucket=_day_bucket())
    gap = F.col("unixtimestamp") - F.col("prev_unixtimestamp")
    return prev.where(gap > 3600).select(
        *POINT,
        F.col("prev_unixtimestamp").alias("gap_start"),
        F.col("unixtimestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
        (F.ceil(gap / F.lit(3600)) - 1).cast("bigint").alias("missing_hours"),
    )


def moving_average_24h(readings: DataFrame) -> DataFrame:
    """Trailing 24-hour mean temperature at each reading over its grid point's readings."""
    base = readings.select("weather_dtl_id", *POINT, "unixtimestamp", "temperature")
    out = trailing_totals(base, "unixtimestamp", 86400, "temperature")
    return out.select(
        "weather_dtl_id",
        F.when(F.col("_count") > 0, F.col("_sum").cast("double") / F.col("_count")).alias("avg_temp_24h"),
        F.col("_count").alias("readings_24h"),
    )


def temperature_gap_fill(readings: DataFrame, max_gap_seconds: int = 21600) -> DataFrame:
    """Interpolated temperatures for the missing whole hours inside short gaps of each point's series.

    Known hours are whole-hour times with a non-null temperature (their mean);
    the work runs on that per-point hourly table, whose size is bounded by
    points x hours whatever the reading rate.
    """
    known = readings.where(
        (F.pmod(F.col("unixtimestamp"), F.lit(3600)) == 0) & F.col("temperature").isNotNull()
    ).groupBy(*POINT, "unixtimestamp").agg(
        (F.sum("temperature").cast("double") / F.count("temperature")).alias("_t")
    )
    w = Window.partitionBy(*POINT).orderBy("unixtimestamp")
    pairs = known.select(
        *POINT, F.col("unixtimestamp").alias("_a"), F.col("_t").alias("_ta"),
        F.lead("unixtimestamp").over(w).alias("_b"), F.lead("_t").over(w).alias("_tb"),
    ).where((F.col("_b") - F.col("_a") > 3600) & (F.col("_b") - F.col("_a") <= max_gap_seconds))
    filled = pairs.select(
        *POINT, "_a", "_b", "_ta", "_tb",
        F.explode(F.sequence(F.col("_a") + 3600, F.col("_b") - 3600, F.lit(3600).cast("bigint"))).alias("unixtimestamp"),
    )
    t = F.col("_ta") + (F.col("_tb") - F.col("_ta")) * (F.col("unixtimestamp") - F.col("_a")) / (F.col("_b") - F.col("_a"))
    return filled.select(*POINT, "unixtimestamp", t.cast("double").alias("temperature"))


def condition_transition_counts(readings: DataFrame) -> DataFrame:
    """How often one normalised condition group follows another between consecutive readings of a point."""
    from stratus.functions.text import normalize_group

    base = readings.select("weather_dtl_id", *POINT, "unixtimestamp", normalize_group("weather_group").alias("grp"))
    prev = previous_row(base, order=["unixtimestamp", "weather_dtl_id"], carry=["grp"], bucket=_day_bucket())
    return prev.where(F.col("prev_grp").isNotNull()).groupBy(
        F.col("prev_grp").alias("from_group"), F.col("grp").alias("to_group")
    ).agg(F.count(F.lit(1)).alias("transitions"))
