"""From monitored locations to published reports: plan, send, land, name, load and report.

Replies are kept under the warehouse's root, so every job here can be run again
after a stop: it sends only requests without a landed reply and loads only
readings that are not staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.plans.ingest import ingest_batch, refresh_reports
from stratus.schemas import MONTHLY_PEAK_COLUMNS
from stratus.sinks.warehouse import MONTHLY_PEAK_TABLE, Warehouse
from stratus.sources.geocode import COORDINATE, geocode_requests, places_from_replies
from stratus.sources.replies import ReplyLog, Service
from stratus.sources.requests import complete_runs, lookback_requests, run_responses


def weather_log(spark: SparkSession, root: str) -> ReplyLog:
    """Requests to the weather service and their replies; one URL is one request."""
    return ReplyLog(spark, f"{root}/_weather_replies", ["url"])


def fetch_responses(spark: SparkSession, root: str, locations: DataFrame, weather: Service, as_of) -> DataFrame:
    """Send the requests of the run at ``as_of`` that have no reply yet; return the run's landed responses."""
    requests = lookback_requests(locations, as_of)
    return run_responses(requests, weather_log(spark, root).send_missing(requests.select("url"), weather), as_of)


def geocode_places(spark: SparkSession, root: str, locations: DataFrame, geocoder: Service) -> DataFrame:
    """Ask for the city of each requested coordinate that has no stored answer; return the places cache."""
    log = ReplyLog(spark, f"{root}/_geocoder_replies", COORDINATE)
    return places_from_replies(log.send_missing(geocode_requests(locations), geocoder))


def locations_to_reports(spark: SparkSession, root: str, locations: DataFrame, history: DataFrame | None,
                         weather: Service, geocoder: Service, as_of) -> DataFrame:
    """The whole scheduled run for all locations; returns the monthly peak report.

    A location's run loads only if each of its requests has a reply and every
    reply is valid.  A failure before the append leaves staging and both
    reports as they were, and each report is replaced as a whole.
    """
    warehouse = Warehouse(spark, root, history=history)
    warehouse.create_tables()
    responses = complete_runs(fetch_responses(spark, root, locations, weather, as_of))
    ingest_batch(spark, warehouse, responses, geocode_places(spark, root, locations, geocoder), as_of)
    refresh_reports(warehouse, as_of)
    return warehouse.read_report(MONTHLY_PEAK_TABLE).select(*MONTHLY_PEAK_COLUMNS)
