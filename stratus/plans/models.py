"""Model jobs: each trains on the staging history, saves the fitted model and its test metric, and returns scores.

Models and metrics are written to a new folder under the session's shared
folder, or under a given folder whose ``model`` and ``metrics`` entries must
not exist yet (nothing is overwritten); the metric is also logged.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import learn as L
from stratus.session import scratch_path
from stratus.sources.tables import load_table

log = logging.getLogger(__name__)


def _save(spark: SparkSession, model, name: str, metric: str, value: float, target: str | None) -> str:
    root = target or scratch_path(spark, f"model-{name}")
    model.save(f"{root}/model")
    spark.createDataFrame([(name, metric, float(value))], "model string, metric string, value double").write.mode(
        "errorifexists").json(f"{root}/metrics")
    log.info("%s: test %s = %s", name, metric, json.dumps(value))
    return root


def rain_occurrence_classifier(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rain probability for readings on days 25 to 31, from a classifier trained on days 1 to 24."""
    model, scores, auc = L.rain_classifier(load_table(spark, tables_dir, "weather_readings"))
    _save(spark, model, "rain_occurrence", "area_under_roc", auc, target)
    return scores


def next_hour_temperature_forecast(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Next-hour temperature forecasts for 2025 readings, from a model trained on 2024."""
    model, preds, mae = L.next_hour_forecast(load_table(spark, tables_dir, "weather_readings"))
    _save(spark, model, "next_hour_temperature", "mean_absolute_error", mae, target)
    return preds


def point_climate_clusters(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Climate type of each grid point from its seasonal temperature, humidity and rain profile."""
    model, clusters = L.climate_clusters(load_table(spark, tables_dir, "weather_readings"))
    root = target or scratch_path(spark, "model-climate_clusters")
    model.save(f"{root}/model")
    return clusters


def reading_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose measures are unusual for their grid point and month, scored and flagged."""
    return L.reading_anomalies(load_table(spark, tables_dir, "weather_readings"))
