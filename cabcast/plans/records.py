"""Landed trip records: re-deliveries, late arrivals, validation and listings.

A record re-delivered to the landing zone repeats with the same
``record_id`` and identical content, so one row per ``record_id`` is the
record itself. Deduplication aggregates partially on the map side (copies
meeting in one task collapse before the shuffle). Distinct records with the
same trip content are separate trips and always stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.timeops import local_to_instant, seconds_between
from cabcast.plans.model import amounts_suspect, required_present
from cabcast.schema import STAGING_TRIP_COLUMNS

RECORD_COLUMNS = ["record_id", *STAGING_TRIP_COLUMNS, "delivered_at"]


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``; copies are identical, so any one will do."""
    return records.dropDuplicates(["record_id"])


def redelivered(records: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return (records.groupBy("record_id").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def late_arrivals(records: DataFrame, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Records whose first delivery came more than ``lateness`` after pickup.

    The pickup instant is the wall clock read in New York time.
    """
    first = records.groupBy("record_id").agg(
        F.min("tpep_pickup_datetime").alias("pickup_wall"),
        F.min("delivered_at").alias("delivered_at"))
    pickup = local_to_instant(F.col("pickup_wall"))
    out = first.select("record_id", pickup.alias("pickup_timestamp"), "delivered_at",
                       seconds_between(F.col("delivered_at"), pickup).alias("delay_seconds"))
    return out.where(F.unix_micros("delivered_at") - F.unix_micros("pickup_timestamp")
                     > F.lit(int(lateness_seconds) * 1_000_000))


def negative_amount_trips(records: DataFrame) -> DataFrame:
    """Suspect trips: fare or total below zero (a null amount is not negative)."""
    return records.where(amounts_suspect())


def missing_passenger_trips(records: DataFrame) -> DataFrame:
    """Trips without a passenger count; a count of 0 is a value."""
    c = F.col("passenger_count")
    return records.where(c.isNull() | F.isnan(c))


def columns_renamed(records: DataFrame) -> DataFrame:
    """The ten analysis columns, renamed by position as exploration does."""
    kept = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
            "trip_distance", "PULocationID", "DOLocationID", "RatecodeID", "payment_type",
            "fare_amount", "total_amount"]
    names = ["pickup_timestamp", "dropoff_timestamp", "passenger_count", "trip_distance",
             "pickup_location_id", "drop_off_location_id", "rate_code", "payment_type",
             "fare_amount", "paid_amount"]
    return records.select(*kept).toDF(*names)


def preview(records: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``record_id``; a top-k, not a full sort."""
    return records.orderBy("record_id").limit(n)


def suspect_fraction(records: DataFrame) -> DataFrame:
    """Share of rows with a negative amount; below 1% justifies dropping them."""
    agg = records.agg(F.count_if(amounts_suspect()).alias("suspect_rows"),
                      F.count("*").alias("total_rows"))
    fraction = F.try_divide(F.col("suspect_rows").cast("double"), F.col("total_rows"))
    return agg.select("suspect_rows", "total_rows", fraction.alias("fraction"),
                      (fraction < 0.01).alias("below_one_percent"))


def quarantine_reasons(records: DataFrame, zones: DataFrame,
                       period_start: dt.datetime = dt.datetime(2021, 1, 1),
                       period_end: dt.datetime = dt.datetime(2021, 2, 1)) -> DataFrame:
    """Every rule each distinct record breaks, one row per (record_id, reason).

    Rules: missing_amount, negative_amount, missing_required, unknown_zone
    (an id absent from the lookup) and outside_period (local pickup outside
    the half-open period). Copies of a record are identical and break the
    same rules, so repeats are dropped from the few reasons, not the records.
    """
    ids = zones.select(F.col("location_id").alias("_zid")).distinct()
    pu = ids.select(F.col("_zid").alias("_pu"))
    do = ids.select(F.col("_zid").alias("_do"))
    marked = (records
              .join(pu, F.col("PULocationID") == F.col("_pu"), "left")
              .join(do, F.col("DOLocationID") == F.col("_do"), "left"))
    pickup = F.col("tpep_pickup_datetime")
    reasons = F.array(
        F.when(F.col("fare_amount").isNull() | F.col("total_amount").isNull(),
               F.lit("missing_amount")),
        F.when(amounts_suspect(), F.lit("negative_amount")),
        F.when(~required_present(), F.lit("missing_required")),
        F.when((F.col("PULocationID").isNotNull() & F.col("_pu").isNull())
               | (F.col("DOLocationID").isNotNull() & F.col("_do").isNull()),
               F.lit("unknown_zone")),
        F.when(pickup.isNotNull() & ~((pickup >= F.lit(period_start).cast("timestamp_ntz"))
                                      & (pickup < F.lit(period_end).cast("timestamp_ntz"))),
               F.lit("outside_period")),
    )
    return (marked.select("record_id", F.explode(F.array_compact(reasons)).alias("reason")).distinct())
