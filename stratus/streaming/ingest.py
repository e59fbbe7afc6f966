"""Streaming ingest and routing of landed responses.

``route_payloads`` validates each response once, at its first delivery, and
sends it to the accepted or the rejected sink.  ``ingest_stream`` holds the
responses of each run until all five days have arrived, then loads complete
valid runs in order of completion, never appending a natural key twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.ingest import incoming_readings, staged_keys_for_batch
from stratus.operators.keys import assign_ids, new_rows_anti_join, next_id_after
from stratus.operators.payloads import with_payload_reasons
from stratus.schemas import NATURAL_KEY
from stratus.sinks.warehouse import audit_columns, Warehouse
from stratus.session import ScratchTables
from stratus.streaming.common import read_batches, run_to_end, write_batch

DAYS_PER_RUN = 5
COMPLETED_RUNS = "_stream_completed"


def route_payloads(stream: DataFrame, checkpoint: str, accepted: str, rejected: str) -> None:
    """Validate each response at its first delivery and route it to one of two sinks.

    Repeated deliveries of a response are identical copies, so Spark's
    streaming ``dropDuplicates`` on ``response_id`` (state-store backed, no
    watermark) passes exactly one delivery of each response across the whole
    stream.  Each micro-batch then validates its new responses and writes them
    to the two sinks under its batch id, so a replay replaces its own output.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = with_payload_reasons(batch).drop("doc").withColumn("valid", F.size("reasons") == 0).persist()
        write_batch(checked.where("valid").drop("reasons"), accepted, batch_id)
        write_batch(checked.where("NOT valid"), rejected, batch_id)
        checked.unpersist()

    q = (stream.dropDuplicates(["response_id"]).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(handle).trigger(availableNow=True).start())
    run_to_end(q)


def routed(spark: SparkSession, accepted: str, rejected: str) -> DataFrame:
    """Every routed response with its run, validity, reasons and sink."""
    parts = []
    a = read_batches(spark, accepted)
    if a is not None:
        parts.append(a.select("response_id", "run_id", "valid", F.array().cast("array<string>").alias("reasons"),
                              F.lit("accepted").alias("sink")))
    r = read_batches(spark, rejected)
    if r is not None:
        parts.append(r.select("response_id", "run_id", "valid", "reasons", F.lit("rejected").alias("sink")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_stream(stream: DataFrame, checkpoint: str, wh: Warehouse, places: DataFrame, loaded_at) -> None:
    """Load each run once it is complete, in order of completion, into the staging table of the batch jobs.

    Per micro-batch: new deliveries are added to the held responses of
    incomplete runs; a run completes at the earliest time by which every day
    offset has a response; responses arriving after that are ignored, as are
    deliveries for runs completed in earlier batches.  Complete runs whose
    responses are all valid are ingested, the earliest-completed run owning each
    new natural key.  The held responses and the completed runs are written
    under the batch id, so a replayed batch replaces them; its readings, if
    already appended, are found in staging and not appended again.  The largest
    staged id is looked up in the first micro-batch only, which may open every
    file of staging: nothing else appends to it while this job runs.
    """
    spark = stream.sparkSession
    held_root = f"{wh.root}/_stream_held"
    done_root = f"{wh.root}/{COMPLETED_RUNS}"
    top = None

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal top
        done = read_batches(spark, done_root, before=batch_id)
        held = read_batches(spark, held_root, before=batch_id)
        arrivals = batch
        if held is not None:
            latest = held.agg(F.max("batch")).first()[0]
            arrivals = arrivals.unionByName(held.where(F.col("batch") == latest).drop("batch"))
        if done is not None:
            arrivals = arrivals.join(done.select("run_id"), "run_id", "left_anti")
        # Responses are stored once per batch, since they are read several times: their bodies, which make up
        # nearly all of the bytes, then cross one exchange, and the state of the runs comes from small columns.
        scratch = ScratchTables(spark)
        first = scratch(arrivals.groupBy("response_id").agg(
            F.min_by(F.struct(*batch.columns), F.col("fetched_at")).alias("_r")
        ).select("_r.*"), "stream-responses")
        per_day = first.groupBy("run_id", "days_back").agg(F.min("fetched_at").alias("_arrived"))
        runs = scratch(per_day.where(F.col("days_back").between(1, DAYS_PER_RUN)).groupBy("run_id").agg(
            F.count_distinct("days_back").alias("_days"), F.max("_arrived").alias("completed_at")
        ).where(F.col("_days") == DAYS_PER_RUN).drop("_days"), "stream-complete-runs")
        members = first.join(runs, "run_id").where(F.col("fetched_at") <= F.col("completed_at"))
        still_held = first.join(runs.select("run_id"), "run_id", "left_anti")
        write_batch(still_held, held_root, batch_id)
        existing = wh.read_staging()
        rows = scratch(incoming_readings(members.drop("completed_at"), places).join(
            runs.select("run_id", "completed_at"), "run_id"
        ), "stream-batch")
        if top is None:
            # Ids continue after the largest id recorded by earlier batches; only newer row
            # groups of staging are examined (their statistics skip the rest).
            hint = None if done is None else done.agg(F.max("max_id")).first()[0]
            top = next_id_after(existing, hint) - 1
        if not rows.isEmpty():
            fresh = new_rows_anti_join(rows, staged_keys_for_batch(existing, rows))
            w = Window.partitionBy(*NATURAL_KEY)
            order = F.struct("completed_at", "run_id")
            fresh = scratch(fresh.withColumn("_o", order).withColumn("_first", F.min("_o").over(w)).where(
                F.col("_o") == F.col("_first")).drop("_o", "_first"), "stream-new-rows")
            wh.append_staging(audit_columns(assign_ids(fresh, ["response_id", "hourly_pos"], top + 1), loaded_at))
            top += fresh.count()
        write_batch(runs.select("run_id", "completed_at").withColumn("max_id", F.lit(top).cast("bigint")), done_root, batch_id)
        scratch.cleanup()

    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
         .trigger(availableNow=True).start())
    run_to_end(q)
