"""Upkeep of the warehouse: replaced staging, names, gaps, partitions and report versions."""

import pytest
from pyspark.sql import functions as F

from stratus.operators.upkeep import unify_names
from stratus.plans import ingest, upkeep
from stratus.schemas import STAGING_COLUMNS
from stratus.sinks.warehouse import Warehouse
from stratus.sources.tables import load_table
from tests.conftest import tables
from tests.oracle import compare


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gap_requests_match_sql(spark, scale):
    compare(upkeep.gap_backfill_requests(spark, tables(scale)), upkeep.GAP_BACKFILL_REQUESTS_SQL, scale)


def test_most_used_name_wins(spark):
    rows = [(1, 1, " Ulm"), (1, 1, "Ulm\t"), (1, 1, "ulm"), (1, 1, None), (2, 1, "b"), (2, 1, "B"), (3, 1, "Unknown"), (None, 1, " x ")]
    found = unify_names(spark.createDataFrame(rows, "latitude int, longitude int, location string"))
    assert sorted(found.collect(), key=str) == sorted(unify_names(found).collect(), key=str)
    assert {r["latitude"]: r["location"] for r in found.collect()} == {1: "Ulm", 2: "B", 3: "unknown", None: " x "}
    assert found.count() == len(rows)


def test_all_jobs_share_one_staging_table(spark, scratch):
    """Ingest, merge, compaction, renaming and replay in turn on one warehouse."""
    folder, name = tables("sf0.001"), "staging.stg_weather_detail_info"
    columns = upkeep.warehouse_setup(spark, folder, scratch)
    history = load_table(spark, folder, "weather_readings")
    warehouse = Warehouse(spark, scratch, history=history)
    assert columns.count() == 28 + 8 + 10
    assert spark.table(name).select(*STAGING_COLUMNS).exceptAll(history.select(*STAGING_COLUMNS)).count() == 0
    appended = ingest.incremental_ingest(spark, folder, warehouse_root=scratch).count()
    assert appended > 0 and spark.table(name).count() == history.count() + appended
    ingest.upsert_revised_readings(spark, folder, warehouse_root=scratch)
    ingest.staging_dedup_compaction(spark, folder, warehouse_root=scratch)
    keys = ["latitude", "longitude", "unixtimestamp"]
    kept = upkeep.unify_location_names(spark, folder, scratch)
    assert kept.count() == kept.select(*keys).distinct().count() == kept.select("weather_dtl_id").distinct().count()
    assert spark.table(name).count() == kept.count()
    assert ingest.incremental_ingest(spark, folder, warehouse_root=scratch).count() == 0
    health = warehouse.partition_health().agg(F.sum("row_count"), F.min("file_count"), F.min("total_bytes")).first()
    assert health[0] == kept.count() and health[1] >= 1 and health[2] > 0
    replayed = ingest.replay_raw_to_staging(spark, folder, warehouse_root=scratch)
    fresh = ingest.replay_raw_to_staging(spark, folder)
    assert replayed.exceptAll(fresh).count() == fresh.exceptAll(replayed).count() == 0
    assert ingest.next_staging_id(spark, warehouse, warehouse.read_staging()) == replayed.count() + 1
