"""Trip summaries: per day, per zone, per weekday and hour, and sketches for scale.

Every summary aggregates with map-side partial aggregation before its
shuffle; the grouped results are one row per day, zone or cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.timeops import instant_to_local, is_rush_hour, local_to_instant, weekday_sunday_first
from cabcast.operators.regression import fixed_effects_slope

QUANTILE_LEVELS = [0.01, 0.25, 0.5, 0.75, 0.99]


def _local_pickup():
    return instant_to_local(local_to_instant(F.col("tpep_pickup_datetime")))


def daily_summary(trips: DataFrame) -> DataFrame:
    """Per local pickup date: trips, exact fare and paid sums, mean distance."""
    return (trips.select(F.to_date(_local_pickup()).alias("pickup_date"), "fare_amount",
                         "total_amount", "trip_distance")
            .groupBy("pickup_date").agg(
                F.count("*").alias("trips"),
                F.sum("fare_amount").cast("decimal(22,2)").alias("total_fare"),
                F.sum("total_amount").cast("decimal(22,2)").alias("total_paid"),
                F.avg("trip_distance").alias("mean_distance")))


def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with most trips, ties to the smaller id, with their share.

    The grouped table has one row per zone id; its top k is taken with a
    distributed top-k before ranking.
    """
    per_zone = trips.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count("*").alias("trips"))
    total = per_zone.agg(F.sum("trips")).scalar()
    top = per_zone.orderBy(F.desc("trips"), F.asc_nulls_last("pickup_location_id")).limit(k)
    rank = Window.orderBy(F.desc("trips"), F.asc_nulls_last("pickup_location_id"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "pickup_location_id",
                      F.col("trips").cast("bigint"),
                      (F.col("trips") / total).cast("double").alias("share"))


def rides_by_weekday_and_hour(trips: DataFrame, start: dt.date = dt.date(2021, 1, 1),
                              end: dt.date = dt.date(2021, 1, 31)) -> DataFrame:
    """Average pickups per weekday (0 Sunday) and hour over the dates of a range.

    All 168 cells appear; a weekday absent from the range has 0 dates and a
    null mean.
    """
    local = _local_pickup()
    in_range = trips.select(local.alias("_l")).where(
        F.to_date("_l").between(F.lit(start), F.lit(end)))
    rides = in_range.groupBy(weekday_sunday_first(F.col("_l")).alias("weekday"),
                             F.hour("_l").alias("hour")).agg(F.count("*").alias("rides"))
    spark = trips.sparkSession
    cells = spark.range(7).select(F.col("id").cast("int").alias("weekday")).select(
        "weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    if start <= end:
        dates = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    else:
        dates = spark.range(1).select(F.lit(None).cast("date").alias("d")).where(F.lit(False))
    per_weekday = dates.groupBy(weekday_sunday_first(F.col("d")).alias("weekday")).agg(
        F.count("*").alias("dates"))
    out = (cells.join(rides, ["weekday", "hour"], "left")
           .join(per_weekday, "weekday", "left"))
    n_dates = F.coalesce(F.col("dates"), F.lit(0)).cast("int")
    return out.select(
        F.col("weekday").cast("int"), F.col("hour").cast("int"),
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"), n_dates.alias("dates"),
        F.when(n_dates > 0, F.coalesce("rides", F.lit(0)) / n_dates).alias("mean_rides"))


def approx_distinct_records_per_zone(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact rows and a sketch estimate of distinct record ids per pickup zone.

    A mergeable HLL sketch per zone (2^lg_k buckets, about 0.8% standard
    error) replaces an exact distinct count, which would shuffle every
    (zone, record) pair. Small sets stay in the sketch's exact list mode.
    """
    agg = records.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("record_id", lg_k).alias("_s"))
    return agg.select("pickup_location_id", F.col("rows").cast("bigint"),
                      F.hll_sketch_estimate("_s").cast("bigint").alias("distinct_records"))


def approx_heavy_pickup_zones(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones with at least ``share`` of all trips.

    There are a few hundred zones, so counts are exact: they combine before
    the shuffle, and the total is a sum over one row per zone.
    """
    counts = trips.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count("*").alias("approx_trips"))
    total = F.sum("approx_trips").over(Window.partitionBy(F.lit(0)))
    return counts.where("pickup_location_id is not null").withColumn("_total", total).where(
        F.col("approx_trips") >= share * F.col("_total")).drop("_total")


def approx_trip_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of fare, distance and duration.

    ``percentile_approx`` keeps a bounded summary per measure and returns
    values taken from the data, within 1/accuracy of the target rank.
    """
    duration = (F.unix_seconds(local_to_instant(F.col("tpep_dropoff_datetime")))
                - F.unix_seconds(local_to_instant(F.col("tpep_pickup_datetime"))))
    measures = {"fare_amount": F.col("fare_amount").cast("double"),
                "trip_distance": F.col("trip_distance"),
                "duration_seconds": duration.cast("double")}
    long = trips.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()
    ])).alias("m")).select("m.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    agg = long.groupBy("measure").agg(
        F.count("*").alias("n"), F.percentile_approx("value", levels, accuracy).alias("vals"))
    names = trips.sparkSession.range(1).select(F.explode(F.array(*[
        F.lit(m) for m in measures])).alias("measure"))
    full = names.join(agg, "measure", "left")
    return full.select(
        "measure", F.posexplode(F.array(*[F.lit(q) for q in QUANTILE_LEVELS])).alias("i", "q"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "vals").select(
        "measure", "q", "n", F.col("vals")[F.col("i")].alias("value"))


def rain_effect(hourly: DataFrame) -> DataFrame:
    """Rides per hour explained by rain, with a constant per (weekday, hour of day).

    ``hourly`` has one row per local clock hour with ``rides`` and ``wet``.
    """
    return _rain_slope(hourly)


def rain_effect_by_rush_hour(hourly: DataFrame) -> DataFrame:
    """The same, fitted apart within and outside weekday rush hours; always two rows."""
    rush = is_rush_hour(F.col("hour_start"))
    fits = [_rain_slope(hourly.where(rush == F.lit(x))).select(F.lit(x).alias("rush_hour"), "*") for x in (False, True)]
    return fits[0].unionByName(fits[1])


def _rain_slope(hourly: DataFrame) -> DataFrame:
    local = instant_to_local(F.col("hour_start"))
    rows = hourly.where(F.col("wet").isNotNull()).select(
        "rides", F.col("wet").cast("int").alias("wet"),
        weekday_sunday_first(local).alias("weekday"), F.hour(local).alias("hour"))
    fit = fixed_effects_slope(rows, "rides", "wet", ["weekday", "hour"])
    return fit.select(F.col("coefficient").alias("rain_coefficient"),
                      F.col("rows").alias("hours_used"), F.col("x_positive").alias("wet_hours"),
                      "r_squared")
