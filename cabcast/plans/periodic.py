"""Loads of many months or mornings of trips and reports, each of which can be repeated or resumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.timeops import instant_to_local, local_date, local_to_instant
from cabcast.plans import loading, model, time_table
from cabcast.plans.ledger import Ledger
from cabcast.plans.stored_view import store_trip_weather_view
from cabcast.plans.warehouse import Warehouse
from cabcast.schema import WEATHER_FACT_COLUMNS, WEATHER_TIE_ORDER
from cabcast.sources.weather import flatten_reports


def is_fact() -> Column:
    return model.amounts_valid() & model.required_present()


def _new_trip_facts(wh: Warehouse, records: DataFrame, extra: list[str], tag: str) -> DataFrame:
    """Trip facts with new ride ids, which are marked as issued before any stored fact carries them."""
    ids = F.lit(wh.id_base() + 1) + F.monotonically_increasing_id()
    facts = loading.frozen(wh, model.trip_fact_columns(records.where(is_fact()), ids, extra=extra), "_new_trips")
    wh.mark_ids(tag, facts)
    return facts


def backfill_months(wh: Warehouse, records: DataFrame, payloads: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Load the monthly trip files from ``first`` to ``last`` (first days of months), each if its own checks pass.

    ``records`` names its file in ``file_month``; ``payloads`` are one
    station's. All months are checked in one pass over each table: no report
    beyond 100 degrees (1), no trip with a negative distance (2), and a report
    for each hour on average (3). Facts of a month that passes replace that
    month's; one that fails keeps what it had. Returns one row for each month.
    """
    spark = wh.spark
    months = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(max(first, last)), F.expr("INTERVAL 1 MONTH"))).alias(
        "file_month")).where(F.col("file_month") <= F.lit(last))
    trips = records.where(F.col("file_month").between(F.lit(first), F.lit(last)))
    reports = flatten_reports(payloads.where(F.col("obs_date").between(F.lit(first), F.last_day(F.lit(last)))), keep=["obs_date"]).withColumn(
        "file_month", F.trunc("obs_date", "month")).drop("obs_date")
    of_trips = trips.groupBy("file_month").agg(
        F.count("*").alias("staged_trips"), F.count_if(F.col("trip_distance") < 0).alias("bad_trips"), F.count_if(is_fact()).alias("trip_facts"))
    of_reports = reports.groupBy("file_month").agg(
        F.count("*").alias("staged_reports"), F.count_if(~F.col("temp").between(-100, 100)).alias("bad_reports"),
        F.count_if(model.complete_report()).alias("weather_facts"))
    counted = months.join(of_trips, "file_month", "left").join(of_reports, "file_month", "left").na.fill(0)
    enough = 24 * F.dayofmonth(F.last_day("file_month"))
    failed = F.when(F.col("bad_reports") > 0, 1).when(F.col("bad_trips") > 0, 2).when(F.col("staged_reports") < enough, 3)
    written = [F.when(F.col("failed_check").isNull(), F.col(c)).otherwise(0).alias(c) for c in ("trip_facts", "weather_facts")]
    result = loading.frozen(wh, counted.withColumn("failed_check", failed).select(
        "file_month", "staged_trips", "staged_reports", "failed_check", *written), "backfill_report")

    passed = result.where("failed_check is null").select("file_month")
    good = [r[0] for r in passed.collect()]
    if good:
        trips, reports = (x.where(F.col("file_month").isin(good)) for x in (trips, reports))
        by_month = {"partition_by": ["file_month"], "also": passed}
        facts = _new_trip_facts(wh, trips, ["file_month"], f"months={min(good)}-{max(good)}")
        wh.replace_partitions("taxi_facts", facts, sort_by=["pickup_timestamp"], **by_month)
        complete = reports.where(model.complete_report())
        weather = model.weather_fact_columns(complete, extra=["file_month"])
        wh.replace_partitions("weather_facts", weather, sort_by=["time_column"], **by_month)
        wh.replace_partitions("quarantine_taxi", trips.where(~is_fact()), **by_month)
        wh.replace_partitions("quarantine_weather", reports.where(~model.complete_report()), **by_month)
        time_table.extend(wh, model.staged_instants(trips, reports))
        store_trip_weather_view(wh)
    return result


def load_date(arrived: Column) -> Column:
    """The New York date of the first 7 am at or after an arrival."""
    return F.to_date(instant_to_local(arrived) + F.expr("INTERVAL 17 HOURS") - F.expr("INTERVAL 0.000001 SECONDS"))


def morning_load(wh: Warehouse, records: DataFrame, payloads: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Load what arrived since the last finished run, up to 7 am New York time of ``until``.

    By default everything that has arrived is loaded. However many mornings
    are due, they are loaded in one pass, each row under the morning that
    would have loaded it. A late trip joins the day of its pickup
    (``fact_date``); a report that is fetched again replaces its reading but
    keeps its ``load_date``. A run is finished once the ledger says so: one
    that was stopped is repeated and replaces what it had written. Returns the
    new rows of each table, ``load_date`` and ``fact_date`` stored so far.
    """
    runs = Ledger(wh.spark, f"{wh.root}/_morning_runs")
    last = runs.last()
    trips, fetched = (x.withColumn("load_date", load_date(F.col(c))) for x, c in ((records, "delivered_at"), (payloads, "fetched_at")))
    if last:
        seven = local_to_instant(F.lit(dt.datetime.fromisoformat(last[0]) + dt.timedelta(hours=7)).cast("timestamp_ntz"))
        trips, fetched = trips.where(F.col("delivered_at") > seven), fetched.where(F.col("fetched_at") > seven)
    if until:
        trips, fetched = (x.where(F.col("load_date") <= F.lit(until)) for x in (trips, fetched))
    end = trips.select("load_date").unionByName(fetched.select("load_date")).agg(F.max("load_date")).first()[0]
    if end:
        _load_mornings(wh, trips, fetched, end)
        runs.finish(end.isoformat())
    counts = [wh.read(t).groupBy("load_date", "fact_date").agg(F.count("*").alias("new_rows")).select(F.lit(t).alias("table_name"), "*")
              for t in ("taxi_facts", "weather_facts") if wh.exists(t)]
    return counts[0].unionByName(counts[1]) if counts else wh.spark.createDataFrame(
        [], "table_name string, load_date date, fact_date date, new_rows long")


def _load_mornings(wh: Warehouse, trips: DataFrame, fetched: DataFrame, end: dt.date) -> None:
    dated = trips.dropDuplicates(["record_id"]).withColumn("fact_date", F.to_date("tpep_pickup_datetime"))
    facts = _new_trip_facts(wh, dated, ["fact_date", "load_date"], f"morning={end}")
    wh.replace_partitions("taxi_facts", facts, ["load_date"], sort_by=["fact_date", "pickup_timestamp"])
    wh.replace_partitions("quarantine_taxi", trips.where(~is_fact()), ["load_date"])

    reports = flatten_reports(fetched, keep=["load_date", "fetched_at"])
    new = model.weather_fact_columns(reports.where(model.complete_report()), extra=["fetched_at", "load_date"]).withColumn(
        "fact_date", local_date(F.col("time_column")))
    if wh.exists("weather_facts"):
        days = new.select("fact_date").distinct()
        new = new.unionByName(wh.read("weather_facts").join(F.broadcast(days), "fact_date", "left_semi"))
    newest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), *WEATHER_TIE_ORDER, "fetched_at")).alias("kept")
    merged = new.groupBy("time_column", "fact_date").agg(newest, F.min("load_date").alias("load_date"))
    readings = [F.col(f"kept.{c}") for c in WEATHER_FACT_COLUMNS if c != "time_column"]
    merged = loading.frozen(wh, merged.select("time_column", *readings, "kept.fetched_at", "load_date", "fact_date"), "_new_weather")
    wh.replace_partitions("weather_facts", merged, ["fact_date"], sort_by=["time_column"])
    time_table.extend(wh, model.staged_instants(trips, reports))
