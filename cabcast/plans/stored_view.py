"""The trip-weather view as a catalog view over stored tables.

Which report is nearest depends on the reports alone. So each report's
interval of pickup times is stored once, in a row for every hour that it
touches, and the view joins trips to it by hour and interval: an equality
join, with no ranking and no comparing of every trip with every report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.operators import timejoin
from cabcast.plans.model import MATCH_TOLERANCE_SECONDS
from cabcast.plans.warehouse import Warehouse
from cabcast.schema import TRIP_FACT_COLUMNS, WEATHER_FACT_COLUMNS, WEATHER_TIE_ORDER

INTERVALS = "weather_intervals"


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600).cast("long")


def store_trip_weather_view(wh: Warehouse) -> DataFrame:
    """Store the intervals of the warehouse's ``weather_facts`` and the view over them and ``taxi_facts``.

    The view has the columns of both facts and ``ranking``, always 1, and a
    row for each trip with a report within an hour of its pickup.
    """
    intervals = timejoin.winning_intervals(
        wh.read("weather_facts"), right_time="time_column", fields=["time_column", *WEATHER_TIE_ORDER],
        tolerance_seconds=MATCH_TOLERANCE_SECONDS)
    by_hour = intervals.withColumn("hour_no", F.explode(F.sequence(_hour(F.col("first_time")), _hour(F.col("last_time")))))
    wh.replace(INTERVALS, by_hour, files=1)
    trip = ", ".join(f"t.{c}" for c in TRIP_FACT_COLUMNS)
    weather = ", ".join(f"w.{c}" for c in WEATHER_FACT_COLUMNS)
    return wh.store_view(f"""
        SELECT {trip}, {weather}, 1 AS ranking
        FROM {wh.name("taxi_facts")} t JOIN {wh.name(INTERVALS)} w
          ON CAST(floor(unix_seconds(t.pickup_timestamp) / 3600) AS BIGINT) = w.hour_no
         AND t.pickup_timestamp BETWEEN w.first_time AND w.last_time""")


def stored_intervals(wh: Warehouse) -> DataFrame:
    """Each stored interval in whole seconds, with its report and the number of trips that it matches."""
    first = F.timestamp_seconds(F.ceil(F.unix_micros("first_time") / 1_000_000).cast("long"))
    last = F.timestamp_seconds(F.unix_seconds("last_time"))
    readings = [c for c in WEATHER_FACT_COLUMNS if c != "time_column"]
    each = wh.read(INTERVALS).drop("hour_no").distinct()
    trips = wh.spark.table(wh.name("taxi_weather_facts")).groupBy("time_column").agg(F.count("*").alias("trips"))
    return each.join(trips, "time_column", "left").select(
        "time_column", first.alias("valid_from"), last.alias("valid_to"), *readings,
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))
