"""Watching the trip feed: fares unlike their route's, and columns that change from month to month."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.stats import distribution_distance
from cabcast.schema import TRIP_NUMERIC_COLUMNS

ROUTE = ["pickup_location_id", "drop_off_location_id"]


def unusual_fares(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Trips whose fare lies more than three interquartile ranges outside their route's quartiles.

    ``trips`` has one row for each ride. Quartiles are interpolated and
    exact: they are kept as whole quarters of a cent. They come from the
    number of trips at each fare, so a busy route is a list of its distinct
    fares, not of its trips. Routes of fewer than ``min_trips`` are left out.
    """
    fares = trips.select("record_id", *ROUTE, "fare_amount", (F.col("fare_amount") * 100).cast("bigint").alias("cents"))
    route = Window.partitionBy(*ROUTE)
    ranked = fares.groupBy(*ROUTE, "cents").agg(F.count("*").alias("n")).select(
        *ROUTE, "cents", F.sum("n").over(route.orderBy("cents")).alias("up_to"), F.sum("n").over(route).alias("route_trips"))

    def quarters(k: int) -> Column:
        """The k-th quartile, in quarters of a cent."""
        position, part = F.expr(f"{k} * (route_trips - 1) div 4"), F.expr(f"{k} * (route_trips - 1) % 4")
        low = F.min(F.when(F.col("up_to") > position, F.col("cents")))
        high = F.min(F.when(F.col("up_to") > position + F.least(part, F.lit(1)), F.col("cents")))
        return 4 * low + F.first(part) * (high - low)

    limits = (ranked.where(F.col("route_trips") >= min_trips).groupBy(*ROUTE, "route_trips")
              .agg(quarters(1).alias("q1"), quarters(3).alias("q3"))
              .select(*ROUTE, "route_trips", (4 * F.col("q1") - 3 * F.col("q3")).alias("low"), (4 * F.col("q3") - 3 * F.col("q1")).alias("high")))
    dollars = [(F.col(x).cast("decimal(14,0)") * F.lit(Decimal("0.0025"))).cast("decimal(18,4)").alias(f"{x}_limit") for x in ("low", "high")]
    outside = (4 * F.col("cents") < F.col("low")) | (4 * F.col("cents") > F.col("high"))
    return fares.join(limits, ROUTE).where(outside).select("record_id", *ROUTE, "fare_amount", "route_trips", *dollars)


def monthly_column_drift(records: DataFrame) -> DataFrame:
    """For each numeric column, how a monthly file differs from that of the month before.

    ``records`` names its file in ``file_month``. Months whose previous month
    has no file are left out. Null and NaN are missing; ``distance`` is the
    largest difference between the two files' cumulative shares of the other
    values, from 0 to 1, and null if either file has none.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value"))
                      for c in TRIP_NUMERIC_COLUMNS])
    counts = records.select("file_month", F.explode(cells).alias("c")).groupBy("file_month", "c.column_name", "c.value").agg(F.count("*").alias("n"))
    # Each file is sample a of its own month's comparison and sample b of the next month's.
    sides = F.array(F.struct("file_month", F.col("n").alias("a"), F.lit(0).alias("b")),
                    F.struct(F.add_months("file_month", 1).alias("file_month"), F.lit(0).alias("a"), F.col("n").alias("b")))
    both = counts.select("column_name", "value", F.explode(sides).alias("s")).select("column_name", "value", "s.*")
    key = ["file_month", "column_name"]
    gone = {x: F.sum(F.when(F.col("value").isNull(), F.col(x)).otherwise(0)) for x in "ab"}
    shares = both.groupBy(*key).agg(F.sum("a").alias("rows"), F.sum("b").alias("previous_rows"), gone["a"].alias("gone"),
                                    gone["b"].alias("previous_gone")).where("rows > 0 and previous_rows > 0")
    return shares.join(distribution_distance(both.where("value is not null"), key), key, "left").select(
        *key, (F.col("gone") / F.col("rows")).alias("missing_share"),
        (F.col("previous_gone") / F.col("previous_rows")).alias("previous_missing_share"), "distance")
