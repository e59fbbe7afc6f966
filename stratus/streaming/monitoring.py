"""Streaming monitors over staged readings: hourly counts, first-seen readings, heat alerts, daily means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import reading_date
from stratus.schemas import NATURAL_KEY
from stratus.streaming.common import read_batches, run_to_end, write_batch

POINT = ["latitude", "longitude"]
HEAT_ALERT_K = 308.15


def hourly_counts(stream: DataFrame, checkpoint: str, sink: str) -> None:
    """Running counts and temperature extremes per point and observation hour.

    A stateful streaming aggregation without a watermark, so late rows always
    update their hour.  Each trigger writes the groups it changed (update
    mode); :func:`latest_hourly_counts` reads the newest value of each group.
    """
    past_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute("date_time"), F.expr("extract(SECOND FROM date_time)"))
    agg = stream.groupBy(*POINT, (F.col("date_time") - past_hour).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )
    q = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: write_batch(df, sink, bid)).trigger(availableNow=True).start())
    run_to_end(q)


def latest_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest state of every (point, hour) group written by :func:`hourly_counts`."""
    updates = read_batches(spark, sink)
    keys = POINT + ["window_start"]
    return updates.groupBy(*keys).agg(
        F.max_by(F.struct("readings", "min_temperature", "max_temperature"), F.col("batch")).alias("_v")
    ).select(*keys, "_v.*")


def first_seen(stream: DataFrame, keys: list[str], order: list[str], columns: list[str], checkpoint: str,
               sink: str, condition=None) -> None:
    """Pass on, per key, only the first row in stream order, once.

    Stream order is ``order`` (the order rows are landed in), so the first row
    of a key is its row with the smallest ``order``: a stateful streaming
    aggregation (``min_by``, update mode, no watermark) keeps exactly that per
    key in the state store.  The time of a micro-batch is the same for all its
    rows, also when it is repeated, so a key whose first and last times agree is
    new and is emitted; later rows of the key emit nothing.  Keys with NULL parts group together.  Each trigger's emitted
    rows are written under its batch id, so a replay replaces them.
    """
    rows = stream if condition is None else stream.where(condition)
    agg = rows.withColumn("_at", F.current_timestamp()).groupBy(*keys).agg(
        F.min_by(F.struct(*columns), F.struct(*order)).alias("_r"), F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    q = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: write_batch(df.where("_first = _last").select("_r.*"), sink, bid))
         .trigger(availableNow=True).start())
    run_to_end(q)


def passed_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The rows that :func:`first_seen` emitted: the first one per key, each emitted once, so they are only read."""
    return read_batches(spark, sink).drop("batch")


DEDUP_COLUMNS = ["weather_dtl_id", "latitude", "longitude", "unixtimestamp", "temperature", "created_at"]
ALERT_COLUMNS = ["latitude", "longitude", "reading_date", "weather_dtl_id", "date_time", "temperature", "created_at"]
STREAM_ORDER = ["created_at", "weather_dtl_id"]


def dedup_readings(stream: DataFrame, checkpoint: str, sink: str) -> None:
    """Pass staged readings on while dropping any whose natural key has already passed."""
    first_seen(stream, NATURAL_KEY, STREAM_ORDER, DEDUP_COLUMNS, checkpoint, sink)


def heat_alerts(stream: DataFrame, checkpoint: str, sink: str, threshold=HEAT_ALERT_K) -> None:
    """One alert per point and UTC day, for the first streamed reading at or above ``threshold``."""
    with_day = stream.withColumn("reading_date", reading_date("date_time"))
    first_seen(with_day, POINT + ["reading_date"], STREAM_ORDER, ALERT_COLUMNS, checkpoint, sink,
               condition=F.col("temperature") >= F.lit(threshold))


def late_window_means(stream: DataFrame, checkpoint: str, sink: str, lateness: str = "2 days") -> None:
    """Daily mean temperature per point with an event-time watermark.

    Event time is the reading's instant (``timestamp_seconds`` of its epoch,
    independent of the session time zone).  Readings that arrive after the
    watermark has passed their day are dropped; each day's mean is emitted once,
    when the watermark closes it.
    """
    events = stream.withColumn("event_time", F.timestamp_seconds("unixtimestamp"))
    agg = events.withWatermark("event_time", lateness).groupBy(
        *POINT, F.window("event_time", "1 day").alias("day")
    ).agg(
        (F.sum("temperature").cast("double") / F.count("temperature")).alias("mean_temperature"),
        F.count(F.lit(1)).alias("readings"),
    ).select(*POINT, F.expr("date_from_unix_date(CAST(unix_seconds(day.start) DIV 86400 AS INT))").alias("reading_date"), "mean_temperature", "readings")
    q = (agg.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
         .option("path", sink).trigger(availableNow=True).start())
    run_to_end(q)
