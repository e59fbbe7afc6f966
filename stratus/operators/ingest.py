"""Incremental ingest: from landed responses to new staging rows.

Order of work for a batch of landed responses:

1. validate every response and drop runs with any invalid response;
2. name each response's place from its request coordinates (a join at response
   level, before the hourly explode, so it touches 24x fewer rows);
3. flatten to typed hourly rows;
4. drop rows whose natural key is already staged (anti join against staging,
   restricted to the batch's time range so that partition pruning and Parquet
   statistics skip the rest of the history);
5. let the earliest run own each new key: runs apply in ascending ``run_id``,
   and rows within one run are never compared with each other;
6. number the rows after the largest stored id and stamp the audit columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.time import epoch_to_utc
from stratus.operators.keys import SPREAD_KEY, assign_ids, new_rows_anti_join, spread_by_key
from stratus.operators.payloads import flatten_hourly, valid_responses
from stratus.operators.places import name_by_request
from stratus.schemas import NATURAL_KEY, READING_COLUMNS, STAGING_COLUMNS
from stratus.session import materialize
from stratus.sinks.warehouse import audit_columns

RESPONSE_COLUMNS = ["response_id", "run_id", "location_id", "request_latitude", "request_longitude", "fetched_at", "doc"]


def incoming_readings(raw: DataFrame, places: DataFrame | None, runs_must_be_valid: bool = True) -> DataFrame:
    """Typed hourly rows of the valid runs (or valid responses), named from the places cache.

    Carries ``response_id``, ``run_id``, ``fetched_at`` and ``hourly_pos``
    besides the 25 reading columns.
    """
    responses = valid_responses(raw, runs_must_be_valid=runs_must_be_valid).select(*RESPONSE_COLUMNS)
    if places is not None:
        responses = name_by_request(responses, places)
    else:
        responses = responses.withColumn("location", F.lit("unknown"))
    return flatten_hourly(responses, keep=["response_id", "run_id", "fetched_at", "location"])


def first_run_rows(rows: DataFrame, run_col: str = "run_id", one_per_key: bool = False) -> DataFrame:
    """Keep the rows of the earliest run that carries each natural key (all its repeats).

    With ``one_per_key``, repeats inside that run are dropped too, keeping the
    row of the smallest response id and hourly position.  Either way it is one
    window over the natural key.
    """
    w = Window.partitionBy(*NATURAL_KEY)
    if one_per_key:
        order = F.struct(run_col, "response_id", "hourly_pos")
        return rows.withColumn("_first", F.min(order).over(w)).where(order == F.col("_first")).drop("_first")
    return rows.withColumn("_first_run", F.min(run_col).over(w)).where(
        F.col(run_col) == F.col("_first_run")
    ).drop("_first_run")


def on_dates_of(existing: DataFrame, dates: DataFrame) -> DataFrame:
    """Staging rows whose ``reading_date`` is one of ``dates`` (a single column) or unknown.

    The dates are listed in the filter, so that other partitions are not
    opened; there is at most one for each day of the calendar.
    """
    days = [r[0] for r in dates.where(F.col(dates.columns[0]).isNotNull()).distinct().collect()]
    return existing.where(F.col("reading_date").isin(days) | F.col("reading_date").isNull())


def staged_keys_for_batch(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """The slice of staging that a batch can collide with: the dates it has readings of.

    The range of reading times reaches the Parquet scan of attached history,
    which has no partitions.
    """
    bounds = rows.agg(F.min("unixtimestamp").alias("lo"), F.max("unixtimestamp").alias("hi")).first()
    within = existing.where(F.col("unixtimestamp").between(bounds["lo"], bounds["hi"]))
    return on_dates_of(within, rows.select(F.to_date(epoch_to_utc("unixtimestamp")).alias("date")))


def new_staging_rows(rows: DataFrame, existing: DataFrame, start, loaded_at,
                     existing_keys: DataFrame | None = None, one_per_key: bool = False) -> DataFrame:
    """Number and stamp the rows that the batch appends.

    The new rows are materialised before numbering, since the numbering reads
    them twice.  ``one_per_key`` also drops repeats of a key inside its run
    (by default every repeat loads).

    ``rows`` are incoming readings (with ``response_id``, ``hourly_pos``,
    ``run_id``); ``existing_keys`` may be a pruned slice of staging that holds
    every key the batch could collide with.
    """
    keys = existing if existing_keys is None else existing_keys
    fresh = materialize(first_run_rows(new_rows_anti_join(rows, keys), one_per_key=one_per_key), "ingest-new-rows")
    numbered = assign_ids(fresh, order=["response_id", "hourly_pos"], start=start)
    return audit_columns(numbered, loaded_at).select(*STAGING_COLUMNS)


def merge_revisions(existing: DataFrame, incoming: DataFrame, start, loaded_at) -> DataFrame:
    """Staging after merging revised readings: the last-landed value of each key wins.

    ``incoming`` carries ``fetched_at``, ``response_id`` and ``hourly_pos``
    (repeated deliveries of a response are identical, so ``fetched_at`` is the
    time it landed).  Per key, the winner comes from the response that landed
    last, then the largest response id, then the later hourly position; it
    replaces every stored row of that key, under a new id after the largest
    stored one.  Staging rows of other keys are kept unchanged.  The winner is
    chosen with ``max_by``, whose partial aggregation runs before the shuffle;
    the winners are written once, since they are read three times.
    """
    order = F.struct("fetched_at", "response_id", "hourly_pos")
    payload = [c for c in READING_COLUMNS if c not in NATURAL_KEY]
    winners = incoming.groupBy(*NATURAL_KEY).agg(
        F.max_by(F.struct(*payload, "response_id", "hourly_pos"), order).alias("_w")
    ).select(*NATURAL_KEY, "_w.*")
    winners = materialize(winners, "revised-readings")
    inserted = audit_columns(assign_ids(winners, order=["response_id", "hourly_pos"], start=start), loaded_at)
    both = existing.select(*STAGING_COLUMNS, F.lit(False).alias("_new")).unionByName(inserted.select(*STAGING_COLUMNS, F.lit(True).alias("_new")))
    revised = F.max("_new").over(Window.partitionBy(*SPREAD_KEY))
    unmatched = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NATURAL_KEY])  # a missing key part matches nothing
    return spread_by_key(both).withColumn("_revised", revised).where(F.col("_new") | ~F.col("_revised") | unmatched).select(*STAGING_COLUMNS)
