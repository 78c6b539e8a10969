"""The stored time dimension: kept current by adding instants, and joined without shuffling it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.timeops import calendar_fields
from cabcast.plans.warehouse import Warehouse

TABLE = "time_table"
FIELDS = ["hour", "day", "week", "month", "year", "weekday"]
#: Trips stored in each bucket, unless the session asks for more partitions.
ROWS_PER_BUCKET = 5_000_000


def extend(wh: Warehouse, instants: DataFrame) -> None:
    """Add the instants that ``time_table`` lacks, with their New York calendar fields.

    ``instants`` has ``time_column`` and may have further columns, of which
    each new instant keeps the smallest value. Nulls are left out. Stored rows
    stay as they are, so a load that is repeated, or was stopped midway, adds
    only what is missing.
    """
    more = [c for c in instants.columns if c != "time_column"]
    present = instants.where("time_column is not null")
    new = present.groupBy("time_column").agg(*[F.min(c).alias(c) for c in more]) if more else present.distinct()
    if wh.exists(TABLE):
        new = new.join(wh.read(TABLE).select("time_column"), "time_column", "left_anti")
    fields = [v.cast("int").alias(k) for k, v in calendar_fields(F.col("time_column")).items()]
    wh.append(TABLE, new.select("time_column", *fields, *more).sortWithinPartitions("time_column"))


def store_for_joins(wh: Warehouse, trips: DataFrame, times: DataFrame) -> None:
    """Store trips by pickup and the time dimension by instant, in equally many sorted buckets."""
    partitions = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, math.ceil(trips.count() / ROWS_PER_BUCKET))
    wh.replace_buckets("taxi_facts", trips, "pickup_timestamp", buckets)
    wh.replace_buckets(TABLE, times, "time_column", buckets)


def with_calendar(wh: Warehouse) -> DataFrame:
    """Every stored trip with the stored calendar fields of its pickup and drop-off.

    The pickup join reads matching buckets of both tables, so neither side
    is shuffled or sorted. Only the trips move for the drop-off join.
    """
    trips, times = wh.read("taxi_facts"), wh.read(TABLE)

    def at(end: str) -> DataFrame:
        return times.select(F.col("time_column").alias(f"{end}_timestamp"), *[F.col(c).alias(f"{end}_{c}") for c in FIELDS])

    return trips.join(at("pickup").hint("merge"), "pickup_timestamp").join(at("dropoff"), "dropoff_timestamp")
