"""Structured Streaming jobs over landing folders of trip records and weather payloads.

Every query keeps its progress in a checkpoint folder and writes through
sinks that tolerate a replayed micro-batch: ``foreachBatch`` handlers are
idempotent (anti-joins against what is stored, or partitions keyed by the
batch id replaced rather than appended). A stopped query restarted on the same
checkpoint therefore ends with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.timeops import local_to_instant, wall_hour_start
from cabcast.plans import model
from cabcast.operators import timejoin
from cabcast.plans.loading import frozen, merge_weather_batch
from cabcast.plans.warehouse import Warehouse, with_pickup_date, with_report_date
from cabcast.schema import TRIP_FACT_COLUMNS, WEATHER_FACT_COLUMNS, WEATHER_TIE_ORDER
from cabcast.sources.weather import staged_reports
from cabcast.streaming.sources import run_to_end


def ingest_trip_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Append each unseen passing record once; rejected records go to quarantine.

    Records already stored (an earlier batch, or this batch replayed) are
    removed by an anti join on ``record_id`` restricted to the pickup dates
    of the batch, so only those partitions are read.
    """
    facts = with_pickup_date(model.trip_fact_columns(
        batch.where(model.amounts_valid()), ride_id=F.lit(None).cast("bigint")))
    passing = facts.dropDuplicates(["record_id"])
    if wh.exists("taxi_facts"):
        dates = facts.select("pickup_date").distinct()
        stored = (wh.read("taxi_facts").join(F.broadcast(dates), "pickup_date", "left_semi")
                  .select("record_id"))
        passing = passing.join(stored, "record_id", "left_anti")
    base = wh.id_base()
    new = passing.withColumn("ride_id", F.lit(base + 1) + F.monotonically_increasing_id())
    new = frozen(wh, new.select(*TRIP_FACT_COLUMNS, "pickup_date"), "_ingest_batch")
    wh.mark_ids(f"batch={batch_id}", new)
    wh.append("taxi_facts", new, partition_by=["pickup_date"])
    rejected = (batch.where(~model.amounts_valid()).dropDuplicates(["record_id"])
                .withColumn("batch_id", F.lit(batch_id)))
    wh.replace_partitions("quarantine_taxi", rejected, ["batch_id"])


def stream_trip_ingest(spark: SparkSession, trips: DataFrame, wh: Warehouse,
                       checkpoint: str) -> DataFrame:
    """Ingest a trip stream into ``taxi_facts`` exactly once per record; run to the end."""
    query = (trips.writeStream.foreachBatch(lambda b, i: ingest_trip_batch(wh, b, i))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return wh.read("taxi_facts").select("record_id", *[c for c in TRIP_FACT_COLUMNS
                                                       if c != "record_id"])


def ingest_weather_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of payloads into ``weather_facts`` by report time; quarantine the rest."""
    merge_weather_batch(wh, batch, table="weather_facts")
    incomplete = staged_reports(batch).where(~model.complete_report())
    wh.replace_partitions("quarantine_weather",
                          incomplete.withColumn("batch_id", F.lit(batch_id)), ["batch_id"])


def stream_weather_ingest(spark: SparkSession, payloads: DataFrame, wh: Warehouse,
                          checkpoint: str) -> DataFrame:
    """Keep one current row per report time as payloads arrive; run to the end."""
    query = (payloads.writeStream.foreachBatch(lambda b, i: ingest_weather_batch(wh, b, i))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return wh.read("weather_facts").select(*WEATHER_FACT_COLUMNS)


HOURLY_SCHEMA = "hour_start timestamp, rides bigint"


def count_hours_batch(batch: DataFrame, batch_id: int, sink: str, held: str, late_s: int) -> None:
    """Emit the hours that close with a batch; hold the on-time records of hours still open.

    An hour's records are counted together when it closes, so only records of
    open hours are carried from batch to batch, however many have arrived.
    What a batch holds replaces what the batch before the last one held; a
    replayed batch finds its predecessor's records unchanged and writes its
    own outputs again.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    second = 1_000_000
    before, after = f"{held}/{(batch_id - 1) % 2}", f"{held}/{batch_id % 2}"
    closes = F.unix_micros("hour_start") + F.lit((3600 + late_s) * second)
    arrived = F.unix_micros("delivered_at")

    hours = (batch.groupBy("hour_start")
             .agg(F.count_if(arrived > closes).alias("too_late"), F.max(arrived).alias("newest"))
             .coalesce(1).persist())
    (hours.where(F.col("too_late") > 0).select("hour_start", "too_late")
     .write.mode("overwrite").parquet(f"{sink}_too_late/batch_id={batch_id}"))
    newest = hours.agg(F.max("newest")).first()[0]
    hours.unpersist()

    on_time = batch.where(arrived <= closes).select("record_id", "hour_start")
    clock = None
    if batch_id > 0:
        clock = spark.read.schema("clock bigint").parquet(f"{before}/clock").first()[0]
        if clock is not None:
            on_time = on_time.where(closes > clock)
        on_time = on_time.unionByName(spark.read.schema(on_time.schema).parquet(f"{before}/records"))
    if newest is not None:
        passed = newest - (3600 + late_s) * second
        clock = passed if clock is None else max(clock, passed)
    closed = closes <= F.lit(clock).cast("bigint")

    (on_time.where(closed).groupBy("record_id").agg(F.min("hour_start").alias("hour_start"))
     .groupBy("hour_start").agg(F.count("*").alias("rides")).coalesce(1)
     .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))
    on_time.where(~closed).write.mode("overwrite").parquet(f"{after}/records")
    (spark.range(1).select(F.lit(clock).cast("bigint").alias("clock")).coalesce(1)
     .write.mode("overwrite").parquet(f"{after}/clock"))
    batch.unpersist()


def stream_hourly_rides(spark: SparkSession, trips: DataFrame, sink: str, checkpoint: str,
                        lateness: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Pickups per local clock hour, each hour emitted once it closes.

    The arrival clock is ``delivered_at``. A record counts if its amounts
    are valid and it arrives by its hour's end plus ``lateness``; copies of
    a record count once. Records arriving later are counted per hour in a
    side output (``<sink>_too_late``). Closing trails the newest arrival with
    valid amounts by the lateness plus an hour, so files may land out of order
    by that much.
    """
    late_s = int(lateness.total_seconds())
    marked = (trips.where(model.amounts_valid())
              .select("record_id", "delivered_at",
                      wall_hour_start(F.col("tpep_pickup_datetime")).alias("hour_start")))
    query = (marked.writeStream
             .foreachBatch(lambda b, i: count_hours_batch(b, i, sink, f"{checkpoint}/held", late_s))
             .option("checkpointLocation", f"{checkpoint}/hourly")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema(HOURLY_SCHEMA).parquet(sink).select("hour_start", "rides")


def monitor_batch(wh: Warehouse, zones: DataFrame, batch: DataFrame, batch_id: int,
                  late_after: dt.timedelta = dt.timedelta(hours=24)) -> None:
    """Per UTC delivery hour of a batch: records, repeats, bad amounts, unknown zones, late.

    A row repeats if its record arrived in an earlier batch, or earlier in
    this one: the repeats of an hour are its rows less the records first
    delivered in it. First deliveries combine on the map side, so a record
    delivered very many times never gathers its copies in one task. They are
    stored per batch id, as are the results, so a replayed batch replaces its
    own rows.
    """
    ids = F.broadcast(zones.select(F.col("location_id").alias("_zid")).distinct())
    rows = batch.withColumn("delivery_hour", F.date_trunc("hour", "delivered_at"))
    rows = (rows.join(ids.withColumnRenamed("_zid", "_pu"), F.col("PULocationID") == F.col("_pu"),
                      "left")
            .join(ids.withColumnRenamed("_zid", "_do"), F.col("DOLocationID") == F.col("_do"),
                  "left"))
    late = (F.unix_micros("delivered_at") - F.unix_micros(local_to_instant(
        F.col("tpep_pickup_datetime")))) > F.lit(int(late_after.total_seconds()) * 1_000_000)
    hourly = rows.groupBy("delivery_hour").agg(
        F.count("*").alias("records"),
        F.count("record_id").alias("_identified"),
        F.count_if(model.amounts_suspect()).alias("negative_amount"),
        F.count_if(F.col("fare_amount").isNull() | F.col("total_amount").isNull())
        .alias("missing_amount"),
        F.count_if(F.col("_pu").isNull() | F.col("_do").isNull()).alias("unknown_zone"),
        F.count_if(late).alias("late"))

    # Copies of a record have the same pickup, so they meet within its date.
    seen = (batch.where(F.col("record_id").isNotNull())
            .groupBy("record_id", F.to_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(F.min("delivered_at").alias("first_delivery")).withColumn("batch_id", F.lit(batch_id)))
    wh.replace_partitions("monitor_seen", seen, ["batch_id", "pickup_date"])
    stored = wh.read("monitor_seen")
    own = stored.where(F.col("batch_id") == batch_id)
    before = (stored.where(F.col("batch_id") < batch_id)
              .join(F.broadcast(own.select("pickup_date").distinct()), "pickup_date", "left_semi"))
    firsts = (own.join(before.select("record_id"), "record_id", "left_anti")
              .groupBy(F.date_trunc("hour", "first_delivery").alias("delivery_hour"))
              .agg(F.count("*").alias("_firsts")))
    out = hourly.join(firsts, "delivery_hour", "left").select(
        "delivery_hour", "records",
        (F.col("_identified") - F.coalesce("_firsts", F.lit(0))).alias("repeats"),
        "negative_amount", "missing_amount", "unknown_zone", "late")
    wh.replace_partitions("monitor_hourly", out.withColumn("batch_id", F.lit(batch_id)),
                          ["batch_id"])


def stream_quality_monitor(spark: SparkSession, trips: DataFrame, zones: DataFrame,
                           wh: Warehouse, checkpoint: str) -> DataFrame:
    """Monitor arriving records per delivery hour; run to the end and sum the batches."""
    query = (trips.writeStream.foreachBatch(lambda b, i: monitor_batch(wh, zones, b, i))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    cols = ["records", "repeats", "negative_amount", "missing_amount", "unknown_zone", "late"]
    return (wh.read("monitor_hourly").groupBy("delivery_hour")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in cols]))


def match_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Fold a mixed batch of trips and payloads into the match table.

    New reports are stored under the batch id; new passing trips are
    stored once. Then the stored trips of each pickup date that a trip of the
    batch has, or that is next to the date of a new report, are matched
    against every report known so far, and their matches replaced by date. So
    a trip held for want of reports, or matched before a corrected report
    arrived, is matched again.
    """
    trips = batch.where(F.col("kind") == "trip").drop("kind")
    payloads = batch.where(F.col("kind") == "weather").select("fetched_at", "observations")
    reports = with_report_date(model.weather_facts(payloads)).withColumn(
        "batch_id", F.lit(batch_id))
    wh.replace_partitions("match_reports", reports, ["batch_id"])

    facts = with_pickup_date(model.trip_fact_columns(
        trips.where(model.amounts_valid()), ride_id=F.lit(None).cast("bigint")))
    facts = facts.select(*TRIP_FACT_COLUMNS, "pickup_date")
    fact_dates = facts.select("pickup_date").distinct()
    new = facts.dropDuplicates(["record_id"])
    if wh.exists("match_trips"):
        stored = wh.read("match_trips").join(F.broadcast(fact_dates), "pickup_date", "left_semi")
        new = new.join(stored.select("record_id"), "record_id", "left_anti")
    wh.append("match_trips", frozen(wh, new, "_match_new_trips"), partition_by=["pickup_date"])

    # A report can only move trips picked up within an hour of it.
    reports = wh.read("match_reports")
    near_dates = reports.where(F.col("batch_id") == batch_id).select(F.explode(F.array(
        F.date_sub("report_date", 1), F.col("report_date"), F.date_add("report_date", 1)))
        .alias("pickup_date"))
    dates = near_dates.unionByName(fact_dates).distinct()
    targets = wh.read("match_trips").join(F.broadcast(dates), "pickup_date", "left_semi")
    matched = timejoin.pick(targets.select("record_id", "pickup_timestamp", "pickup_date"),
                            reports.select(*WEATHER_FACT_COLUMNS), left_time="pickup_timestamp",
                            right_time="time_column",
                            fields=["time_column", *WEATHER_TIE_ORDER], tolerance_seconds=3600)
    matched = matched.select("record_id", "pickup_timestamp", "time_column",
                             "temperature", "precipitation", "classification", "pickup_date")
    wh.replace_partitions("trip_weather_matches", frozen(wh, matched, "_match_merge"), ["pickup_date"])


def stream_trip_weather_match(spark: SparkSession, trips: DataFrame, payloads: DataFrame,
                              wh: Warehouse, checkpoint: str) -> DataFrame:
    """Match streaming trips to streaming reports in one query over both arrivals."""
    both = (trips.withColumn("kind", F.lit("trip"))
            .unionByName(payloads.withColumn("kind", F.lit("weather")),
                         allowMissingColumns=True))
    query = (both.writeStream.foreachBatch(lambda b, i: match_batch(wh, b, i))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return wh.read("trip_weather_matches").select(
        "record_id", "pickup_timestamp", "time_column", "temperature", "precipitation",
        "classification")
