"""Forecast rides per local hour from the calendar and the hour's weather.

Training rows are local clock hours: rides counted from trip facts, and the
hour's own complete reports summarised as wetness, heaviest precipitation
and mean temperature. The model is a linear regression on one-hot weekday
and hour of day plus the weather features, fitted with Spark ML (the normal
equations are summed across partitions, so no rows gather in one place).
The last ``holdout_days`` of the period are held out and forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.timeops import epoch_to_instant, instant_to_local, local_hour_start
from cabcast.plans.model import complete_report
from cabcast.plans.weather_audit import DEFAULT_PERIOD, hourly_rides_and_weather
from cabcast.sources.weather import staged_reports


def hourly_features(trips: DataFrame, payloads: DataFrame,
                    start: dt.datetime = DEFAULT_PERIOD[0],
                    end: dt.datetime = DEFAULT_PERIOD[1]) -> DataFrame:
    """One row per local hour: rides, calendar fields and the hour's weather."""
    hourly = hourly_rides_and_weather(trips, payloads, start, end)
    reports = staged_reports(payloads).where(complete_report())
    temps = (reports.select(local_hour_start(epoch_to_instant(F.col("valid_time_gmt")))
                            .alias("hour_start"), "temp")
             .groupBy("hour_start").agg(F.avg("temp").alias("mean_temp")))
    local = instant_to_local(F.col("hour_start"))
    out = hourly.join(temps, "hour_start", "left")
    return out.select(
        "hour_start", "rides",
        (F.dayofweek(local) - 1).alias("weekday"), F.hour(local).alias("hour"),
        F.coalesce(F.col("wet").cast("double"), F.lit(0.0)).alias("wet"),
        F.col("wet").isNull().cast("double").alias("no_report"),
        F.coalesce("max_precip", F.lit(0.0)).alias("max_precip"),
        F.coalesce("mean_temp", F.lit(0.0)).alias("mean_temp"))


def forecast(features: DataFrame, holdout_start: dt.datetime) -> DataFrame:
    """Fit on hours before ``holdout_start`` (local), forecast the hours from it on."""
    cut = F.convert_timezone(F.lit("America/New_York"), F.lit("UTC"),
                             F.lit(holdout_start).cast("timestamp_ntz")).cast("timestamp")
    rows = features.withColumn("label", F.col("rides").cast("double"))
    train = rows.where(F.col("hour_start") < cut)
    test = rows.where(F.col("hour_start") >= cut)
    encode = OneHotEncoder(inputCols=["weekday", "hour"], outputCols=["weekday_v", "hour_v"],
                           handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["weekday_v", "hour_v", "wet", "no_report", "max_precip", "mean_temp"],
        outputCol="features")
    model = Pipeline(stages=[encode, assemble, LinearRegression(
        featuresCol="features", labelCol="label", regParam=0.1, solver="normal")]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "hour_start", F.col("rides").cast("bigint").alias("rides"),
        F.col("prediction").alias("predicted_rides"),
        F.abs(F.col("prediction") - F.col("label")).alias("abs_error"))
