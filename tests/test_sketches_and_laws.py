"""Approximate queries within their stated error, and the warehouse laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import payloads, report, trip, trips
from cabcast.jobs import loading as loading_jobs
from cabcast.plans import loading, model, quality
from cabcast.plans.warehouse import Warehouse
from cabcast.schema import TRIP_FACT_COLUMNS
from cabcast.session import prepare, run_dir
from cabcast.sources import tables


def test_failed_gate_leaves_earlier_tables(spark, sf0001):
    prepare(spark)
    records = tables.trip_records(spark, sf0001)
    pays = tables.weather_payloads(spark, sf0001)
    zones = tables.zone_lookup(spark, sf0001)
    root = run_dir(spark, "gate-test")
    wh = Warehouse(spark, f"{root}/warehouse")
    first = {r[0]: r[1] for r in loading.full_refresh(wh, records, pays, zones, f"{root}/raw",
                                                       min_rows=10).collect()}
    with pytest.raises(quality.QualityCheckFailed) as err:
        loading.full_refresh(wh, records, pays, zones, f"{root}/raw", min_rows=10 ** 9)
    assert err.value.check_no == 3
    after = {t: wh.read(t).count() for t in first}
    assert after == first


def test_daily_loads_in_any_order_equal_a_full_build(spark, sf0001):
    prepare(spark)
    records = tables.trip_records(spark, sf0001)
    pays = tables.weather_payloads(spark, sf0001)
    wh = Warehouse(spark, run_dir(spark, "daily-law"))
    days = [dt.date(2021, 1, 12), dt.date(2021, 1, 10), dt.date(2021, 1, 12), dt.date(2021, 1, 11)]
    for d in days:
        loading.load_day(wh, records, pays, d)
    loaded = wh.read("taxi_facts").select(*TRIP_FACT_COLUMNS).drop("ride_id")
    wall = F.to_date("tpep_pickup_datetime")
    expected = model.trip_facts(records.where(wall.isin(*set(days)))).drop("ride_id")
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, expected.collect()))
    ids = wh.read("taxi_facts").select("ride_id")
    assert ids.distinct().count() == ids.count()
    # Trip times of the loaded days' trips, and reports whose instant falls on a loaded day.
    day_set = sorted(set(days))
    no_reports = pays.where(F.lit(False))
    no_trips = records.where(F.lit(False))
    trip_times = model.time_dimension(records.where(wall.isin(*day_set)), no_reports)
    report_times = (model.time_dimension(no_trips, pays)
                    .where(F.to_date(F.from_utc_timestamp("time_column", "America/New_York"))
                           .isin(*day_set)))
    expected = trip_times.unionByName(report_times).distinct()
    got = wh.read("time_table")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_replaying_a_trip_batch_changes_nothing(spark):
    prepare(spark)
    wh = Warehouse(spark, run_dir(spark, "replay"))
    batch = trips(spark, [trip(1, "2021-01-15T08:00:00"), trip(1, "2021-01-15T08:00:00"),
                          trip(2, "2021-01-15T09:00:00", fare=-1)])
    loading.merge_trip_batch(wh, batch)
    first = sorted(map(tuple, wh.read("taxi_facts").collect()))
    loading.merge_trip_batch(wh, batch)
    assert sorted(map(tuple, wh.read("taxi_facts").collect())) == first
    assert len(first) == 1


def test_replaying_a_payload_changes_nothing(spark):
    prepare(spark)
    wh = Warehouse(spark, run_dir(spark, "replay-weather"))
    day = payloads(spark, [("2021-01-15", "2021-01-16T06:00:00", [report(1610715060, 0.1)])])
    fix = payloads(spark, [("2021-01-15", "2021-01-17T06:00:00", [report(1610715060, 0.3)])])
    loading.merge_weather_batch(wh, day)
    loading.merge_weather_batch(wh, fix)
    loading.merge_weather_batch(wh, day)
    rows = wh.read("weather_facts").collect()
    assert [(r["precipitation"]) for r in rows] == [0.3]


def test_landed_trip_csv_reads_back_exactly(spark, sf0001):
    back = loading_jobs.land_trip_month_csv(spark, sf0001)
    source = tables.trip_records(spark, sf0001).drop("record_id", "delivered_at")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    other = loading_jobs.land_trip_month_csv(spark, sf0001, 2021, 2)
    assert other.count() == 0


def test_rewriting_a_date_replaces_only_its_partition(spark, sf0001):
    prepare(spark)
    records = tables.trip_records(spark, sf0001)
    wh = Warehouse(spark, run_dir(spark, "by-day"))
    trips_all = loading.write_trip_facts(wh, records)
    weather = model.weather_facts(tables.weather_payloads(spark, sf0001))
    first = loading.trip_weather_by_day(wh, trips_all, weather)
    before = {r[0]: r[1] for r in first.groupBy("pickup_date").count().collect()}
    day = sorted(before)[len(before) // 2]
    one_day = trips_all.where(F.to_date(F.from_utc_timestamp("pickup_timestamp",
                                                             "America/New_York")) == F.lit(day))
    subset = one_day.where(F.col("ride_id") % 2 == 0)
    after = {r[0]: r[1] for r in loading.trip_weather_by_day(wh, subset, weather)
             .groupBy("pickup_date").count().collect()}
    assert {d: n for d, n in after.items() if d != day} == {d: n for d, n in before.items() if d != day}
    assert after[day] < before[day]
