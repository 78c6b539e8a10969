"""Hourly demand and feed checks on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import payloads, report, trip, trips
from cabcast.functions.stats import distribution_distance
from cabcast.plans import demand, feed_watch, model, weather_audit
from cabcast.plans.records import dedup_records
from cabcast.session import prepare

PERIOD = (dt.datetime(2021, 1, 15, 8), dt.datetime(2021, 1, 15, 11))


@pytest.fixture()
def hours(spark):
    prepare(spark)
    # A wet report at 08:51 New York time.
    return weather_audit.hourly_weather(payloads(spark, [("2021-01-15", "2021-01-16T06:00:00", [report(1610718660, 0.5)])]), *PERIOD)


def facts(spark, rows):
    return dedup_records(model.trip_facts(trips(spark, rows)))


def test_a_trip_that_follows_another_is_not_under_way_with_it(spark, hours):
    day = "2021-01-15T"
    rides = facts(spark, [
        trip(1, day + "08:00:00", dropoff=day + "08:30:00"), trip(2, day + "08:30:00", dropoff=day + "09:30:00"),
        trip(2, day + "08:30:00", dropoff=day + "09:30:00"), trip(3, day + "07:30:00", dropoff=day + "08:15:00"),
        trip(4, day + "08:40:00", dropoff=day + "08:40:00"), trip(5, day + "08:40:00", dropoff="2021-01-16T08:40:00")])
    rows = demand.taxis_under_way(rides, hours).orderBy("hour_start").collect()
    assert [(r.peak, r.mean_under_way, r.wet) for r in rows] == [(2, 1.25, True), (1, 0.5, None), (0, 0.0, None)]


def test_features_look_only_at_earlier_hours_of_the_period(spark, hours):
    day = "2021-01-15T"
    rides = facts(spark, [trip(1, day + "07:50:00", pu=2, do=1, dropoff=day + "08:10:00"), trip(2, day + "08:20:00"), trip(3, day + "10:20:00"),
                          trip(4, day + "11:00:00", pu=3)])
    rows = demand.zone_hour_features(rides, hours, *PERIOD).orderBy("hour_start").collect()
    assert [(r.location_id, r.hour, r.rides, r.rides_1h_before, r.arrivals_1h_before, r.max_precip_1h_before) for r in rows] == [
        (1, 8, 1, None, None, None), (1, 9, 0, 1, 1, 0.5), (1, 10, 1, 0, 0, None)]
    assert all(r.rides_168h_before is None and r.mean_rides_24h_before is None and r.weekday == 5 for r in rows)


def test_fares_at_the_limit_are_usual_and_copies_change_nothing(spark):
    prepare(spark)
    # Quartiles 10 and 12: usual fares lie from 4 to 18.
    fares = [4, 10, 10, 10, 11, 12, 12, 12, 18]
    rows = [trip(i, "2021-01-15T08:00:00", fare=f, total=50) for i, f in enumerate(fares)]
    few = [trip(100 + i, "2021-01-15T08:00:00", fare=f, total=50, pu=7) for i, f in enumerate([1, 1, 1, 90])]
    odd = feed_watch.unusual_fares(facts(spark, rows + few), min_trips=9)
    assert odd.count() == 0
    more = rows + [trip(50, "2021-01-15T08:00:00", fare=99.5, total=150)] * 3
    found = feed_watch.unusual_fares(facts(spark, more), min_trips=9).collect()
    assert [(r.record_id, r.route_trips, float(r.low_limit), float(r.high_limit)) for r in found] == [(50, 10, 4.0, 18.0)]


def test_all_other_fares_are_unusual_where_the_quartiles_meet(spark):
    prepare(spark)
    rows = [trip(i, "2021-01-15T08:00:00", fare=52, total=60) for i in range(11)] + [trip(11, "2021-01-15T08:00:00", fare=52.01, total=60)]
    assert [r.record_id for r in feed_watch.unusual_fares(facts(spark, rows)).collect()] == [11]


def test_distance_of_two_samples(spark):
    rows = [("apart", 1.0, 2, 0), ("apart", 5.0, 0, 3), ("equal", -1.0, 1, 2), ("equal", 1.0, 1, 2), ("empty", 1.0, 1, 0),
            ("near", 10.0, 1, 0), ("near", 10.001, 0, 1), ("near", 10.002, 1, 0), ("near", 10.003, 0, 1)]
    counts = spark.createDataFrame(rows, "name string, value double, a int, b int")
    got = {r.name: r.distance for r in distribution_distance(counts, ["name"]).collect()}
    assert got == {"apart": 1.0, "equal": 0.0, "empty": None, "near": 0.5}
    moved = counts.withColumn("value", F.col("value") + 1000)
    assert {r.name: r.distance for r in distribution_distance(moved, ["name"]).collect()} == got


def test_drift_compares_only_months_that_follow_each_other(spark):
    prepare(spark)
    files = [(dt.date(2021, 1, 1), 1, 10), (dt.date(2021, 2, 1), 2, 20), (dt.date(2021, 4, 1), 3, 20)]
    frames = [trips(spark, [trip(i, "2021-01-15T08:00:00", fare=fare, passengers=None if i == 2 else 1.0)]).withColumn("file_month", F.lit(month))
              for month, i, fare in files]
    rows = feed_watch.monthly_column_drift(frames[0].unionByName(frames[1]).unionByName(frames[2])).collect()
    assert len(rows) == 16 and {r.file_month for r in rows} == {dt.date(2021, 2, 1)}
    by_name = {r.column_name: (r.missing_share, r.previous_missing_share, r.distance) for r in rows}
    assert by_name["fare_amount"] == (0.0, 0.0, 1.0)
    assert by_name["passenger_count"] == (1.0, 0.0, None)
    assert by_name["airport_fee"] == (1.0, 1.0, None)
