"""Model jobs meet their quality bars on held-out data and are repeatable."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stratus.operators import learn as L
from stratus.plans import models as M
from stratus.sources.tables import load_table
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rain_classifier(spark, scale, scratch):
    scores = M.rain_occurrence_classifier(spark, tables(scale), target=scratch)
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="rain_probability").evaluate(
        scores.withColumn("y", F.col("label").cast("double")))
    assert auc >= 0.85
    assert scores.where("rain_probability < 0 OR rain_probability > 1").count() == 0
    again = M.rain_occurrence_classifier(spark, tables(scale), target=scratch + "/2")
    a = sorted(tuple(r) for r in scores.collect())
    b = sorted(tuple(r) for r in again.collect())
    assert [x[:2] for x in a] == [x[:2] for x in b]
    assert max(abs(x[2] - y[2]) for x, y in zip(a, b)) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_next_hour_forecast(spark, scale, scratch):
    preds = M.next_hour_temperature_forecast(spark, tables(scale), target=scratch)
    mae = preds.agg(F.avg(F.abs(F.col("predicted") - F.col("actual")))).first()[0]
    assert preds.count() > 0 and mae <= 3.0


def test_clusters_and_anomalies(spark, scratch):
    clusters = M.point_climate_clusters(spark, tables("sf0.01"), target=scratch)
    assert clusters.count() == clusters.select("latitude", "longitude").distinct().count()
    scored = M.reading_anomaly_detection(spark, tables("sf0.01"))
    n = scored.count()
    assert n == spark.read.parquet(f"{tables('sf0.01')}/weather_readings.parquet").count()
    assert scored.where("is_anomaly").count() < 0.05 * n


def test_forecast_computes_its_examples_once(spark):
    model, predictions, error = L.next_hour_forecast(load_table(spark, tables("sf0.001"), "weather_readings"))
    assert "Join" not in predictions._jdf.queryExecution().optimizedPlan().toString()
