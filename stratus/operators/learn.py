"""Models over staged readings, trained and scored with Spark MLlib.

Features are built with DataFrame expressions and joins (previous-hour and
next-hour values are equi-joins on ``(point, time +/- 3600)``, which spread a
hot point over many keys); the models are MLlib estimators, so training and
scoring run on the executors.  Every estimator is given a fixed seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import normalize_group
from stratus.session import materialize

POINT = ["latitude", "longitude"]
SEED = 7


def _num(c: str) -> F.Column:
    return F.col(c).cast("double")


def _filled(cols: list[str]) -> list[F.Column]:
    """Each numeric column with NULL as 0, plus a flag telling that it was NULL."""
    out = []
    for c in cols:
        out.append(F.coalesce(_num(c), F.lit(0.0)).alias(f"f_{c}"))
        out.append(F.col(c).isNull().cast("double").alias(f"n_{c}"))
    return out


RAIN_NUMERIC = ["temperature", "temp_feels_like", "atm_pressure_hpa", "humidity_percent", "dew_point",
                "uv_index", "clouds_percent", "visibility_meters", "wind_speed", "wind_deg", "wind_gust"]


def rain_features(readings: DataFrame) -> DataFrame:
    """Label (rain in the hour) and features from the reading's other measures."""
    base = readings.where(F.col("rain_volume_mm").isNotNull())
    cond = F.col("condition_id")
    return base.select(
        "weather_dtl_id",
        (F.col("rain_volume_mm") > 0).alias("label"),
        F.dayofmonth("date_time").alias("_day"),
        normalize_group("weather_group").alias("group"),
        *_filled(RAIN_NUMERIC),
        (_num("temperature") - _num("dew_point")).alias("_spread"),
        F.coalesce(((cond >= 200) & (cond < 600)).cast("double"), F.lit(0.0)).alias("f_wet_condition"),
        F.coalesce((F.floor(cond / 100)).cast("double"), F.lit(0.0)).alias("f_condition_class"),
    ).withColumn("f_spread", F.coalesce("_spread", F.lit(0.0))).drop("_spread")


def rain_classifier(readings: DataFrame) -> tuple[object, DataFrame, float]:
    """Train on days 1 to 24 of each month, score days 25 to 31; returns model, scores and test AUC."""
    data = rain_features(readings).withColumn("y", F.col("label").cast("double"))
    feats = [c for c in data.columns if c.startswith("f_") or c.startswith("n_")]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="group", outputCol="group_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["group_ix"], outputCols=["group_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=feats + ["group_oh"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.001),
    ])
    train = data.where(F.col("_day") <= 24)
    test = data.where(F.col("_day") >= 25)
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    out = scored.select("weather_dtl_id", "label", vector_to_array("probability")[1].alias("rain_probability"))
    return model, out, auc


def _hourly_means(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull()).groupBy(*POINT, "unixtimestamp").agg(
        (F.sum("temperature").cast("double") / F.count("temperature")).alias("_mean")
    )


def forecast_examples(readings: DataFrame) -> DataFrame:
    """Rows with a temperature whose point also has temperatures exactly one hour later, with features."""
    means = _hourly_means(readings)
    later = means.select(*POINT, (F.col("unixtimestamp") - 3600).alias("unixtimestamp"), F.col("_mean").alias("target"))
    earlier = means.select(*POINT, (F.col("unixtimestamp") + 3600).alias("unixtimestamp"), F.col("_mean").alias("_prev"))
    base = readings.where(F.col("temperature").isNotNull())
    ex = base.join(later, POINT + ["unixtimestamp"]).join(earlier, POINT + ["unixtimestamp"], "left")
    hour = F.hour("date_time").cast("double")
    month = F.month("date_time").cast("double")
    two_pi = 6.283185307179586
    return ex.select(
        "weather_dtl_id", F.year("date_time").alias("_year"), F.col("target").alias("actual"),
        _num("temperature").alias("f_temperature"),
        (_num("temperature") - F.coalesce("_prev", _num("temperature"))).alias("f_trend"),
        F.col("_prev").isNull().cast("double").alias("n_prev"),
        F.sin(hour * two_pi / 24).alias("f_hour_sin"), F.cos(hour * two_pi / 24).alias("f_hour_cos"),
        F.sin(month * two_pi / 12).alias("f_month_sin"), F.cos(month * two_pi / 12).alias("f_month_cos"),
        *_filled(["humidity_percent", "atm_pressure_hpa", "clouds_percent", "wind_speed", "dew_point"]),
    )


def next_hour_forecast(readings: DataFrame) -> tuple[object, DataFrame, float]:
    """Train on 2024 examples, score 2025 ones; returns model, predictions and test MAE.

    The examples are written once, since training, the metric and the
    predictions each read them and every reading goes through two joins.
    """
    ex = materialize(forecast_examples(readings), "forecast-examples")
    feats = [c for c in ex.columns if c.startswith("f_") or c.startswith("n_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="actual", regParam=0.0),
    ])
    model = pipeline.fit(ex.where(F.col("_year") == 2024))
    scored = model.transform(ex.where(F.col("_year") == 2025))
    mae = RegressionEvaluator(labelCol="actual", predictionCol="prediction", metricName="mae").evaluate(scored)
    out = scored.select("weather_dtl_id", "actual", F.col("prediction").alias("predicted"))
    return model, out, mae


def climate_profiles(readings: DataFrame) -> DataFrame:
    """Per grid point: mean temperature of each calendar month, mean humidity and mean daily rain."""
    base = readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn(
        "_m", F.month("date_time"))
    temps = base.groupBy(*POINT).pivot("_m", list(range(1, 13))).agg(F.avg(_num("temperature")))
    other = base.groupBy(*POINT).agg(
        F.avg(_num("temperature")).alias("mean_temperature"),
        F.avg(_num("humidity_percent")).alias("mean_humidity"),
        (F.sum(_num("rain_volume_mm")) / F.count_distinct(F.to_date("date_time"))).alias("mean_daily_rain_mm"),
    )
    prof = temps.join(other, POINT)
    for m in range(1, 13):
        prof = prof.withColumn(f"t{m:02d}", F.coalesce(F.col(str(m)), F.col("mean_temperature"))).drop(str(m))
    return prof.fillna(0.0, subset=["mean_humidity", "mean_daily_rain_mm"])


def climate_clusters(readings: DataFrame, k: int = 4) -> tuple[object, DataFrame]:
    """Group grid points into ``k`` climate types by their seasonal profile (KMeans on scaled features)."""
    prof = climate_profiles(readings).where(F.col("mean_temperature").isNotNull())
    feats = [f"t{m:02d}" for m in range(1, 13)] + ["mean_humidity", "mean_daily_rain_mm"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED),
    ])
    model = pipeline.fit(prof)
    out = model.transform(prof).select(
        *POINT, "cluster", F.round("mean_temperature", 2).alias("mean_temperature"),
        F.round("mean_humidity", 2).alias("mean_humidity"), F.round("mean_daily_rain_mm", 3).alias("mean_daily_rain_mm"),
    )
    return model, out


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which a missing key matches a missing key."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys]
    return left.join(renamed, same).drop(*[f"_right_{key}" for key in keys])


ANOMALY_MEASURES = ["temperature", "atm_pressure_hpa", "humidity_percent", "wind_speed", "dew_point"]


def reading_anomalies(readings: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score each reading by its largest robust z-score among its point's readings of the same month.

    Medians and median absolute deviations come from ``percentile_approx``
    sketches per (point, month of year) - a table bounded by points x 12 that
    joins back to the readings.  Impossible values (humidity outside 0-100,
    negative wind speed, dew point above temperature) are flagged regardless.
    """
    month = F.month("date_time").alias("_m")
    base = readings.select("weather_dtl_id", *POINT, "date_time", month, *ANOMALY_MEASURES)
    med = base.groupBy(*POINT, "_m").agg(*[
        F.percentile_approx(_num(c), 0.5, 1000).alias(f"_med_{c}") for c in ANOMALY_MEASURES
    ])
    with_med = _join_null_safe(base, med, POINT + ["_m"])
    dev = with_med.groupBy(*POINT, "_m").agg(*[
        F.percentile_approx(F.abs(_num(c) - F.col(f"_med_{c}")), 0.5, 1000).alias(f"_mad_{c}")
        for c in ANOMALY_MEASURES
    ])
    joined = _join_null_safe(with_med, dev, POINT + ["_m"])
    scores = []
    for c in ANOMALY_MEASURES:
        scale = F.greatest(F.col(f"_mad_{c}") * 1.4826, F.lit(1e-6))
        scores.append(F.coalesce(F.abs(_num(c) - F.col(f"_med_{c}")) / scale, F.lit(0.0)))
    score = F.greatest(*scores)
    impossible = (
        (F.col("humidity_percent") < 0) | (F.col("humidity_percent") > 100) | (F.col("wind_speed") < 0)
        | (F.col("dew_point") > F.col("temperature") + 0.5)
    )
    return joined.select(
        "weather_dtl_id", *POINT, "date_time",
        score.alias("anomaly_score"),
        ((score > threshold) | F.coalesce(impossible, F.lit(False))).alias("is_anomaly"),
    )
