"""Demand hour by hour: taxis under way at once, and features for forecasts of each zone.

Both take trip facts with one row for each ride and the hours of a period
with their weather. Trips are counted by hour before anything is put in
order, so a window holds one zone's hours or one hour's instants, never trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.timeops import instant_to_local, local_to_instant, weekday_sunday_first

#: Clock hours start on whole hours of UTC as well; repeated local hours stay apart.
HOUR = 3_600_000_000
#: Meters that ran for longer were left on by mistake.
LONGEST_TRIP_HOURS = 24


def taxis_under_way(trips: DataFrame, hours: DataFrame) -> DataFrame:
    """For each hour the largest and the mean number of trips under way, and whether it was wet.

    A trip is under way from its pickup up to, not including, its drop-off,
    and counts in every hour it touches. Trips that end before they start,
    or take a day or more, are left out. ``hours`` has ``hour_start`` and ``wet``.
    """
    timed = trips.select(F.unix_micros("pickup_timestamp").alias("p"), F.unix_micros("dropoff_timestamp").alias("d")).where(
        (F.col("d") > F.col("p")) & (F.col("d") - F.col("p") < LONGEST_TRIP_HOURS * HOUR))
    touched = timed.select("p", "d", F.explode(F.sequence(
        F.col("p") - F.pmod("p", F.lit(HOUR)), F.col("d") - 1, F.lit(HOUR))).alias("hour"))
    steps = touched.select("hour", F.explode(F.array(
        F.struct(F.greatest("p", "hour").alias("at"), F.lit(1).alias("step")),
        F.struct(F.least("d", F.col("hour") + HOUR).alias("at"), F.lit(-1).alias("step")))).alias("e")).select("hour", "e.*")
    # Starts and ends at one instant cancel out, so a trip that follows another never counts with it.
    changes = steps.groupBy("hour", "at").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy("hour").orderBy("at")
    busy = changes.withColumn("under_way", F.sum("step").over(so_far)).groupBy("hour").agg(
        F.max("under_way").alias("peak"), F.sum(-F.col("step") * (F.col("at") - F.col("hour"))).alias("micros"))
    busy = busy.select(F.timestamp_micros("hour").alias("hour_start"), "peak", "micros")
    return hours.select("hour_start", "wet").join(busy, "hour_start", "left").select(
        "hour_start", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak"),
        (F.coalesce("micros", F.lit(0)) / HOUR).alias("mean_under_way"), "wet")


def zone_hour_features(trips: DataFrame, hours: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """For each pickup zone and hour, its rides and what was known before the hour began.

    Zones are those with a pickup from ``start`` to before ``end``, New York
    whole hours; ``hours`` has the ``max_precip`` of each ``hour_start``.
    Features that reach before the period are null.
    """
    ends = F.array(F.struct(F.col("pickup_location_id").alias("location_id"), F.col("pickup_timestamp").alias("at"), F.lit(1).alias("ride")),
                   F.struct(F.col("drop_off_location_id").alias("location_id"), F.col("dropoff_timestamp").alias("at"), F.lit(0).alias("ride")))
    first, stop = (local_to_instant(F.lit(x).cast("timestamp_ntz")) for x in (start, end))
    counted = (trips.select(F.explode(ends).alias("e")).select("e.*").where((F.col("at") >= first) & (F.col("at") < stop))
               .groupBy("location_id", F.date_trunc("hour", "at").alias("hour_start"))
               .agg(F.sum("ride").alias("rides"), F.sum(1 - F.col("ride")).alias("arrivals")))
    hour = F.expr("INTERVAL 1 HOUR")
    grid = counted.where("rides > 0").select("location_id").distinct().select(
        "location_id", F.explode(F.sequence(first, stop - hour, hour)).alias("hour_start"))
    filled = (grid.join(counted, ["location_id", "hour_start"], "left").na.fill(0, ["rides", "arrivals"])
              .join(hours.select("hour_start", "max_precip"), "hour_start", "left"))
    zone = Window.partitionBy("location_id").orderBy("hour_start")
    local = instant_to_local(F.col("hour_start"))
    return filled.select(
        "location_id", "hour_start", F.hour(local).alias("hour"), weekday_sunday_first(local).alias("weekday"), "rides",
        F.lag("rides", 1).over(zone).alias("rides_1h_before"), F.lag("rides", 168).over(zone).alias("rides_168h_before"),
        F.when(F.row_number().over(zone) > 24, F.avg("rides").over(zone.rowsBetween(-24, -1))).alias("mean_rides_24h_before"),
        F.lag("arrivals", 1).over(zone).alias("arrivals_1h_before"), F.lag("max_precip", 1).over(zone).alias("max_precip_1h_before"))
