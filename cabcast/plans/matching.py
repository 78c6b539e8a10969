"""Trip-to-weather matching beyond the nearest report: as-of, band, trailing window,
unmatched trips, and per-trip amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.timeops import local_to_instant
from cabcast.operators import timejoin
from cabcast.plans import model
from cabcast.plans.model import MATCH_TOLERANCE_SECONDS, trip_weather
from cabcast.schema import TRIP_FACT_COLUMNS, WEATHER_FACT_COLUMNS, WEATHER_TIE_ORDER
from cabcast.sources.weather import flatten_reports

TRIP_KEYS = ["ride_id", "record_id", "pickup_timestamp"]


def trip_weather_left(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Every trip once, with its nearest report or nulls, and ``matched``."""
    return trip_weather(trips, weather, how="left", matched_col="matched")


def trip_weather_backward(trips: DataFrame, weather: DataFrame,
                          tolerance_seconds: int = MATCH_TOLERANCE_SECONDS) -> DataFrame:
    """Each trip with the latest report at or before pickup, at most an hour old."""
    return timejoin.pick(
        trips.select(*TRIP_KEYS), weather.select(*WEATHER_FACT_COLUMNS),
        left_time="pickup_timestamp", right_time="time_column",
        fields=["time_column", *WEATHER_TIE_ORDER], tolerance_seconds=tolerance_seconds,
        direction="backward")


def trip_observation_pairs(trips: DataFrame, weather: DataFrame,
                           tolerance_seconds: int = MATCH_TOLERANCE_SECONDS) -> DataFrame:
    """Every (trip, report) pair at most an hour apart, with the distance in seconds."""
    return timejoin.band(
        trips.select(*TRIP_KEYS), weather.select(*WEATHER_FACT_COLUMNS),
        left_time="pickup_timestamp", right_time="time_column",
        fields=WEATHER_FACT_COLUMNS, tolerance_seconds=tolerance_seconds)


def unmatched_trips(trips: DataFrame, weather: DataFrame,
                    tolerance_seconds: int = MATCH_TOLERANCE_SECONDS) -> DataFrame:
    """Trips without a report within the tolerance, with the gap to the nearest report.

    The complement of the trip-weather view: the left match marks trips,
    and only the unmatched ones search without bound for their nearest report.
    """
    marked = timejoin.pick(
        trips.select(*TRIP_KEYS), weather.select("time_column"),
        left_time="pickup_timestamp", right_time="time_column", fields=["time_column"],
        tolerance_seconds=tolerance_seconds, how="left", matched_col="_matched")
    lonely = marked.where(~F.col("_matched")).select(*TRIP_KEYS)
    return timejoin.nearest_gap(lonely, weather.select("time_column"),
                                left_time="pickup_timestamp", right_time="time_column")


def precipitation_last_3h(trips: DataFrame, weather: DataFrame,
                          window_seconds: int = 3 * 3600) -> DataFrame:
    """Heaviest hourly precipitation reported in the three hours up to pickup."""
    out = timejoin.trailing(
        trips.select(*TRIP_KEYS), weather.select("time_column", "precipitation"),
        left_time="pickup_timestamp", right_time="time_column", value="precipitation",
        window_seconds=window_seconds)
    return out.select(*TRIP_KEYS, F.col("max_value").alias("max_precip_3h"),
                      F.col("distinct_times").alias("reports_3h"),
                      (F.col("max_value") > 0).alias("wet_3h"))


def paid_minus_fare(trips: DataFrame) -> DataFrame:
    """Paid beyond the metered fare: surcharges, taxes, tolls and tip together, exactly."""
    return trips.select("ride_id", "record_id", "fare_amount", "paid_amount",
                        (F.col("paid_amount") - F.col("fare_amount")).alias("paid_minus_fare"))


def trip_weather_by_station(trips: DataFrame, payloads: DataFrame, zone_stations: DataFrame) -> DataFrame:
    """Each trip fact with the nearest report of the station that serves its pickup zone.

    Trips of zones without a station, or without one of its reports within
    an hour, are left out. There are as many zones as the city has, so their
    stations are sent to every task.
    """
    reports = flatten_reports(payloads, keep=["station"]).where(model.complete_report())
    served = zone_stations.where("station is not null").select(F.col("location_id").alias("pickup_location_id"), "station")
    return timejoin.pick(
        trips.join(F.broadcast(served), "pickup_location_id"), model.weather_fact_columns(reports, extra=["station"]),
        left_time="pickup_timestamp", right_time="time_column", fields=["time_column", *WEATHER_TIE_ORDER],
        tolerance_seconds=MATCH_TOLERANCE_SECONDS, keys=["station"])


def account_for_records(records: DataFrame, weather: DataFrame) -> DataFrame:
    """What became of the records of each monthly file: rows and their exact total amount for each outcome.

    The first that applies: a copy of another row, a missing or negative
    amount, no distance, no report within an hour of the pickup, or matched.
    Copies are counted by an aggregate, so a record delivered very often is no
    single task's work.
    """
    told_apart = ["file_month", "record_id", "fare_amount", "total_amount", "trip_distance", "tpep_pickup_datetime"]
    single = records.groupBy(*told_apart).agg(F.count("*").alias("rows")).withColumn(
        "pickup_timestamp", local_to_instant(F.col("tpep_pickup_datetime")))
    found = timejoin.pick(single, weather, left_time="pickup_timestamp", right_time="time_column", fields=["time_column"],
                          tolerance_seconds=MATCH_TOLERANCE_SECONDS, how="left")
    outcome = (F.when(F.col("fare_amount").isNull() | F.col("total_amount").isNull(), "missing_amount")
               .when(model.amounts_suspect(), "negative_amount").when(F.col("trip_distance").isNull(), "missing_required")
               .when(F.col("time_column").isNull(), "unmatched").otherwise("matched"))
    each = F.explode(F.array(F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("rows")),
                             F.struct(F.lit("copy").alias("outcome"), (F.col("rows") - 1).alias("rows"))))
    return (found.select("file_month", "total_amount", each.alias("part")).where("part.rows > 0")
            .groupBy("file_month", "part.outcome")
            .agg(F.sum("part.rows").alias("records"), F.sum(F.col("total_amount") * F.col("part.rows")).cast("decimal(22,2)").alias("paid")))
