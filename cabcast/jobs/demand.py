"""Jobs on demand by hour and on the health of the trip feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabcast.jobs.common import Inputs
from cabcast.plans import demand, feed_watch, weather_audit
from cabcast.plans.records import dedup_records
from cabcast.plans.warehouse import Warehouse
from cabcast.session import run_dir

JANUARY = (dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1))


def taxis_under_way_by_hour(spark: SparkSession, data_dir: str, period: tuple[dt.datetime, dt.datetime] = JANUARY) -> DataFrame:
    """The largest and mean number of taxis carrying passengers in each hour, wet or dry."""
    inputs = Inputs(spark, data_dir)
    return demand.taxis_under_way(dedup_records(inputs.trip_facts()), weather_audit.hourly_weather(inputs.payloads, *period))


def zone_hour_features(spark: SparkSession, data_dir: str, period: tuple[dt.datetime, dt.datetime] = JANUARY) -> DataFrame:
    """Write the training table for demand forecasts of each zone and hour; return it."""
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, run_dir(spark, "zone_hour_features"))
    wh.replace("zone_hour_features", demand.zone_hour_features(
        dedup_records(inputs.trip_facts()), weather_audit.hourly_weather(inputs.payloads, *period), *period), sort_by=["hour_start", "location_id"])
    return wh.read("zone_hour_features")


def unusual_fares_by_route(spark: SparkSession, data_dir: str, min_trips: int = 10) -> DataFrame:
    """Trips whose fare is far from what their route usually costs."""
    return feed_watch.unusual_fares(dedup_records(Inputs(spark, data_dir).trip_facts()), min_trips)


def monthly_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly trip file compared with the month before, column by column."""
    return feed_watch.monthly_column_drift(Inputs(spark, data_dir).monthly_records)
