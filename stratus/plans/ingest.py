"""Ingest jobs: landed responses into the staging history.

The staging table of a job is a :class:`~stratus.sinks.warehouse.Warehouse`
whose older history is the ``weather_readings`` table of the tables folder,
attached read-only; appended rows go to the warehouse's partitioned staging
folder in one write job.  Batches are written to the shared folder once
parsed, which cuts lineage (a lost executor recomputes from the checkpoint,
not from the raw bodies) and lets the batch's time range prune the history.
Materialising means writing a table under the shared folder and reading it
back, which also computes the plan only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import ingest as I
from stratus.operators import reports as R
from stratus.operators.keys import assign_ids, first_loaded_per_key, in_groups, next_id, next_id_after
from stratus.operators.keys import new_rows_anti_join as _keys_anti
from stratus.operators.payloads import checked_responses, flatten_hourly, valid_responses
from stratus.plans.reports import DEFAULT_LOADED_AT
from stratus.schemas import NATURAL_KEY, STAGING_COLUMNS
from stratus.session import ScratchTables, scratch_path, shared_dir
from stratus.sinks.warehouse import DAILY_SUMMARY_TABLE, MONTHLY_PEAK_TABLE, Warehouse
from stratus.sources.tables import load_table
from stratus.streaming.common import read_batches
from stratus.streaming.ingest import COMPLETED_RUNS

LEDGER = "_ingest_ledger"


def _tables(spark: SparkSession, tables_dir: str):
    return (
        load_table(spark, tables_dir, "raw_responses"),
        load_table(spark, tables_dir, "weather_readings"),
        load_table(spark, tables_dir, "places"),
    )


def _ledger(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    from stratus.session import path_exists

    path = f"{wh.root}/{LEDGER}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def committed_runs(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """Runs recorded as committed by earlier ingest jobs of this warehouse."""
    ledger = _ledger(spark, wh)
    return None if ledger is None else ledger.select("run_id")


def next_staging_id(spark: SparkSession, wh: Warehouse, existing: DataFrame) -> int:
    """The first id for new rows: one more than the largest stored id.

    The ledger and the stream's completed runs keep the largest id each batch
    appended (written after the append, so it never exceeds the true maximum).
    Only staging rows at or above that hint are examined; the predicate reaches
    the Parquet scan, whose row-group statistics skip every older file, so this
    does not scan the whole id column once either has loaded a batch.
    """
    records = [_ledger(spark, wh), read_batches(spark, f"{wh.root}/{COMPLETED_RUNS}")]
    largest = [r.agg(F.max("max_id")).first()[0] for r in records if r is not None]
    return next_id_after(existing, max((i for i in largest if i is not None), default=None))


def ingest_batch(spark: SparkSession, wh: Warehouse, raw: DataFrame, places: DataFrame, loaded_at,
                 runs: Column | None = None, one_per_key: bool = False) -> DataFrame:
    """Append the new readings of ``raw`` to the warehouse's staging table and return them.

    Runs already recorded in the warehouse's ledger are skipped; ``runs``
    optionally limits the batch to some runs; ``one_per_key`` also drops
    repeats of a key inside one run (by default each repeat loads).  The append is one write job,
    so a failure leaves staging unchanged; the ledger is written after it.  If
    a job stops between the two, a restart re-reads those runs but appends
    nothing for them, because their keys are staged by then.
    """
    shared_dir(spark)
    done = committed_runs(spark, wh)
    if done is not None:
        raw = raw.join(done, "run_id", "left_anti")
    if runs is not None:
        raw = raw.where(runs)
    scratch = ScratchTables(spark)
    rows = scratch(I.incoming_readings(raw, places), "ingest-batch")
    existing = wh.read_staging()
    start = next_staging_id(spark, wh, existing)
    if rows.isEmpty():
        appended = spark.createDataFrame([], existing.select(*STAGING_COLUMNS).schema)
    else:
        keys = I.staged_keys_for_batch(existing, rows)
        # The new rows are materialised inside; numbering them is a cheap,
        # deterministic step over that table, so it is not written separately.
        appended = I.new_staging_rows(rows, existing, start, loaded_at, existing_keys=keys, one_per_key=one_per_key)
        wh.append_staging(appended)
    max_id = appended.agg(F.max("weather_dtl_id")).first()[0]
    rows.select("run_id").distinct().withColumn(
        "max_id", F.lit(int(max_id if max_id is not None else start - 1)).cast("bigint")
    ).write.mode("append").parquet(f"{wh.root}/{LEDGER}")
    # The parsed batch is no longer needed once the ledger is written (the
    # returned rows are backed by the materialised new rows, which stay).
    scratch.cleanup()
    return appended


def incremental_ingest(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_LOADED_AT,
                       warehouse_root: str | None = None) -> DataFrame:
    """Validate landed runs, flatten them, name their place and append only new readings."""
    raw, history, places = _tables(spark, tables_dir)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"), history=history)
    wh.create_tables()
    return ingest_batch(spark, wh, raw, places, loaded_at)


def replay_raw_to_staging(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_LOADED_AT,
                          warehouse_root: str | None = None) -> DataFrame:
    """Rebuild staging from scratch by replaying every landed response, also those loaded before.

    The rebuilt table takes the place of the old one once it is complete.
    """
    raw, _, places = _tables(spark, tables_dir)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "replay"))
    wh.create_tables()
    scratch = ScratchTables(spark)
    rows = scratch(I.incoming_readings(raw, places), "replayed")
    nothing = wh.read_staging().limit(0)
    wh.replace_staging(I.new_staging_rows(rows, nothing, 1, loaded_at))
    scratch.cleanup()
    return wh.read_staging().select(*STAGING_COLUMNS)


def ingest_and_refresh_reports(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_LOADED_AT,
                               warehouse_root: str | None = None) -> DataFrame:
    """The scheduled run: ingest, then rebuild both reports from all of staging.

    If ingest fails nothing is appended and the reports are not touched; each
    report is replaced atomically, so a failed refresh keeps the old one.
    """
    raw, history, places = _tables(spark, tables_dir)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"), history=history)
    wh.create_tables()
    ingest_batch(spark, wh, raw, places, loaded_at)
    refresh_reports(wh, loaded_at)
    return wh.read_staging().select(
        "weather_dtl_id", "latitude", "longitude", "location", "unixtimestamp", "date_time", "temperature", "created_at"
    )


def refresh_reports(wh: Warehouse, loaded_at) -> None:
    """Rebuild both reports from all of staging and publish them."""
    staging, scratch = wh.read_staging(), ScratchTables(wh.spark)
    wh.publish_report(MONTHLY_PEAK_TABLE, R.monthly_peak_report(staging), loaded_at)
    wh.publish_report(DAILY_SUMMARY_TABLE, R.daily_summary_report(staging, stage=scratch), loaded_at)
    scratch.cleanup()


def refresh_changed_reports(wh: Warehouse, appended: DataFrame, loaded_at) -> None:
    """Bring both published reports up to date with ``appended`` readings, now in staging.

    Only grid points and months, and only days, that have an appended reading
    are computed again; staging is read for these months and days alone.  All
    other report rows keep their id and load time.  Without appended readings
    nothing is published.
    """
    if appended.isEmpty():
        return
    staging, scratch = wh.read_staging(), ScratchTables(wh.spark)
    months = scratch(appended.select(*R.peak_group("date_time")).distinct(), "changed-months")
    numbers = [r[0] for r in months.select("month").where("month IS NOT NULL").distinct().collect()]
    readings = staging.where(F.month("reading_date").isin(numbers) | F.col("reading_date").isNull())
    readings = in_groups(readings.select("*", R.peak_group("date_time")[-1]), months)
    wh.update_report(MONTHLY_PEAK_TABLE, R.monthly_peak_report(readings), months, R.peak_group("date_of_reading")[-1:], loaded_at)
    days = scratch(appended.select(F.to_date("date_time").alias("date_of_reading")).distinct(), "changed-days")
    readings = in_groups(I.on_dates_of(staging, days).withColumn("date_of_reading", F.to_date("date_time")), days)
    wh.update_report(DAILY_SUMMARY_TABLE, R.daily_summary_report(readings.drop("date_of_reading"), stage=scratch), days, [], loaded_at)
    scratch.cleanup()


def monthly_peak_changes(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_LOADED_AT,
                         warehouse_root: str | None = None) -> DataFrame:
    """Ingest landed responses and list the grid points and months whose highest temperature they changed."""
    raw, history, places = _tables(spark, tables_dir)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"), history=history)
    wh.create_tables()
    appended = ingest_batch(spark, wh, raw, places, loaded_at)
    return R.peak_changes(wh.read_staging(), appended)


def _flat_all_valid(raw: DataFrame) -> DataFrame:
    return flatten_hourly(valid_responses(raw), keep=["response_id", "run_id"])


def new_rows_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows of every valid response whose natural key is not yet staged."""
    raw, history, _ = _tables(spark, tables_dir)
    return _keys_anti(_flat_all_valid(raw), history).select("response_id", *NATURAL_KEY)


def assign_staging_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for the rows about to be appended, continuing after the largest stored id."""
    raw, history, _ = _tables(spark, tables_dir)
    fresh = _keys_anti(_flat_all_valid(raw), history)
    numbered = assign_ids(fresh, order=["response_id", "hourly_pos"], start=next_id(history))
    return numbered.select("weather_dtl_id", "response_id", "unixtimestamp")


def run_load_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: loadable or not, hourly rows carried and rows that would be new."""
    raw, history, _ = _tables(spark, tables_dir)
    checked = checked_responses(raw).drop("body")
    runs = checked.groupBy("run_id").agg(
        F.first("location_id").alias("location_id"),
        F.count(F.lit(1)).alias("responses"),
        F.bool_and("run_valid").alias("run_valid"),
        F.sum(F.when(F.col("run_valid"), F.size("doc.hourly")).otherwise(0)).cast("bigint").alias("hourly_rows"),
    )
    flat = flatten_hourly(checked.where("run_valid"), keep=["run_id"])
    new = _keys_anti(flat, history).groupBy("run_id").agg(F.count(F.lit(1)).alias("new_rows"))
    return (
        runs.join(new, "run_id", "left")
        .fillna(0, subset=["hourly_rows", "new_rows"])
        .select("run_id", "location_id", "responses", "run_valid", "hourly_rows", "new_rows")
    )


def upsert_revised_readings(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_LOADED_AT,
                            warehouse_root: str | None = None) -> DataFrame:
    """Merge landed readings into staging so that revised values replace stored ones.

    The merged table takes the place of the old one in one write job.
    """
    raw, history, places = _tables(spark, tables_dir)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"), history=history)
    scratch = ScratchTables(spark)
    incoming, existing = scratch(I.incoming_readings(raw, places), "revisions"), wh.read_staging()
    wh.replace_staging(I.merge_revisions(existing, incoming, next_id(existing), loaded_at), spread=True)
    scratch.cleanup()
    return wh.read_staging().select(
        "latitude", "longitude", "location", "unixtimestamp", "temperature", "wind_gust", "rain_volume_mm", "condition_id"
    )


def staging_dedup_compaction(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rewrite staging with one row per natural key, keeping the first-loaded reading.

    The new table takes the place of the old one; returns its rows.
    """
    history = load_table(spark, tables_dir, "weather_readings")
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"), history=history)
    wh.replace_staging(first_loaded_per_key(wh.read_staging().select(*STAGING_COLUMNS)), spread=True)
    return wh.read_staging().select(*STAGING_COLUMNS)
