"""Hand-made rows for ties, tolerance ends, nulls, repeats, daylight saving and parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import payloads, report, trip, trips, zones
from cabcast.functions.stats import describe
from cabcast.functions.timeops import (calendar_fields, local_hour_start, local_to_instant,
                                       wall_hour_start)
from cabcast.plans import matching, model, quality, weather_audit
from cabcast.plans.profile import weather_columns_without_nulls
from cabcast.session import prepare
from cabcast.sources.weather import observations_for_date_range, staged_reports

# Reports at 07:51, 08:51 (wet) and 09:51 New York time on 2021-01-15.
A, B, C = 1610715060, 1610718660, 1610722260


@pytest.fixture()
def weather(spark):
    prepare(spark)
    return payloads(spark, [("2021-01-15", "2021-01-16T06:00:00",
                             [report(A, 0.0), report(B, 0.5), report(C, 0.0)])])


@pytest.fixture()
def day_trips(spark):
    return trips(spark, [
        trip(1, "2021-01-15T08:00:00"), trip(2, "2021-01-15T08:21:00"),
        trip(3, "2021-01-15T08:22:00"), trip(4, "2021-01-15T08:30:00"),
        trip(5, "2021-01-15T08:51:00", fare=0, total=0), trip(6, "2021-01-15T09:05:00"),
        trip(7, "2021-01-15T10:51:00"), trip(8, "2021-01-15T10:51:01"),
        trip(9, "2021-01-15T08:10:00", fare=-5, total=1),
        trip(10, "2021-01-15T08:11:00", fare=5, total=-1),
        trip(11, "2021-01-15T08:12:00", fare=None, total=12),
    ])


def matched_by_record(df):
    return {r["record_id"]: r["time_column"] for r in df.collect()}


def test_nearest_report_ties_ends_and_rejections(day_trips, weather):
    facts = model.trip_facts(day_trips)
    got = matched_by_record(model.trip_weather(facts, model.weather_facts(weather)))
    at = {k: dt.datetime.fromtimestamp(v, dt.timezone.utc).replace(tzinfo=None)
          for k, v in {"A": A, "B": B, "C": C}.items()}
    assert got == {1: at["A"], 2: at["A"], 3: at["B"], 4: at["B"], 5: at["B"], 6: at["B"],
                   7: at["C"]}


def test_left_and_unmatched_cover_every_fact(day_trips, weather):
    facts = model.trip_facts(day_trips)
    w = model.weather_facts(weather)
    left = matching.trip_weather_left(facts, w).collect()
    assert len(left) == 8
    assert {r["record_id"] for r in left if not r["matched"]} == {8}
    lonely = matching.unmatched_trips(facts, w).collect()
    assert [(r["record_id"], r["nearest_gap_seconds"]) for r in lonely] == [(8, 3601)]


def test_backward_never_uses_a_later_report(spark, weather):
    facts = model.trip_facts(trips(spark, [trip(1, "2021-01-15T08:50:59"),
                                           trip(2, "2021-01-15T08:51:00"),
                                           trip(3, "2021-01-15T07:50:00")]))
    got = {r["record_id"]: r["time_column"] for r in
           matching.trip_weather_backward(facts, model.weather_facts(weather)).collect()}
    assert set(got) == {1, 2}
    assert got[1] < got[2]


def test_identical_trips_get_two_ids_and_two_rows(spark, weather):
    same = [trip(7, "2021-01-15T08:00:00"), trip(7, "2021-01-15T08:00:00")]
    facts = model.trip_facts(trips(spark, same))
    rows = model.trip_weather(facts, model.weather_facts(weather)).collect()
    assert len(rows) == 2 and len({r["ride_id"] for r in rows}) == 2


def test_repeated_report_pairs_twice_in_the_band(spark):
    prepare(spark)
    w = payloads(spark, [("2021-01-15", "2021-01-16T06:00:00", [report(A), report(A)])])
    facts = model.trip_facts(trips(spark, [trip(1, "2021-01-15T08:00:00")]))
    pairs = matching.trip_observation_pairs(facts, model.weather_facts(w)).collect()
    assert [r["distance_seconds"] for r in pairs] == [540, 540]


def test_same_instant_ties_go_to_smallest_fields(spark):
    prepare(spark)
    w = payloads(spark, [("2021-01-15", "2021-01-16T06:00:00",
                          [report(A, temp=5, phrase="Rain"), report(A, temp=3, phrase="Fair")])])
    facts = model.trip_facts(trips(spark, [trip(1, "2021-01-15T08:00:00")]))
    row = model.trip_weather(facts, model.weather_facts(w)).first()
    assert (row["temperature"], row["classification"]) == (3, "Fair")


def test_quality_checks_bounds_and_nulls(spark):
    prepare(spark)
    reps = [report(1, temp=t) for t in (-101, -100, 100, 101)] + [
        ("x", 2, None, 0, 0, 0.0, 0, 0.0, 0, "Fair")]
    w = staged_reports(payloads(spark, [("2021-01-01", "2021-01-02T00:00:00", reps)]))
    t = trips(spark, [trip(1, "2021-01-01T01:00:00", distance=d) for d in (-0.1, 0.0, None)])
    checks = {r["check_no"]: r["observed"] for r in quality.gate_checks(t, w, 5).collect()}
    assert checks == {1: 2, 2: 1, 3: 0}
    with pytest.raises(quality.QualityCheckFailed) as err:
        quality.enforce(quality.gate_checks(t, w, 6))
    assert err.value.check_no == 1 and err.value.observed == 2


def test_weather_volume_threshold(spark):
    prepare(spark)
    reps = [report(i) for i in range(744)]
    w = staged_reports(payloads(spark, [("2021-01-01", "2021-01-02T00:00:00", reps)]))
    t = trips(spark, [trip(1, "2021-01-01T01:00:00")])
    vol = {r["check_no"]: r["observed"] for r in quality.gate_checks(t, w, 744).collect()}[3]
    assert vol == 0
    fewer = w.limit(743)
    assert {r["check_no"]: r["observed"]
            for r in quality.gate_checks(t, fewer, 744).collect()}[3] == 1


def test_iso_week_53_and_sunday_first_weekday(spark):
    prepare(spark)
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 12),), (dt.datetime(2021, 1, 3, 12),)],
                               "w timestamp_ntz")
    f = calendar_fields(local_to_instant(F.col("w")))
    got = df.select(f["week"].alias("week"), f["weekday"].alias("weekday"),
                    f["year"].alias("year")).collect()
    assert [tuple(r) for r in got] == [(53, 5, 2021), (53, 0, 2021)]


def test_daylight_saving_uses_the_offset_before_the_change(spark):
    prepare(spark)
    df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 30),),
                                (dt.datetime(2021, 11, 7, 1, 30),)], "w timestamp_ntz")
    got = [r[0] for r in df.select(local_to_instant(F.col("w")).cast("timestamp_ntz")).collect()]
    assert got == [dt.datetime(2021, 3, 14, 7, 30), dt.datetime(2021, 11, 7, 5, 30)]


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "v double")
    row = describe(df, ["v"]).first()
    assert (row["count"], row["p25"], row["p50"], row["p75"]) == (4, 1.75, 2.5, 3.25)
    empty = describe(df.where("v > 10"), ["v"]).first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["p50"] is None


def test_columns_holding_a_null_are_dropped(spark):
    prepare(spark)
    reps = [("a", 1, 1, None, 1, 1.0, 1, float("nan"), None, "x"),
            ("b", 2, 2, 2, 2, 2.0, 2, 1.0, None, "y")]
    w = payloads(spark, [("2021-01-01", "2021-01-02T00:00:00", reps)])
    kept = [r["column_name"] for r in weather_columns_without_nulls(w).orderBy("position").collect()]
    assert kept == ["obs_id", "valid_time_gmt", "temp", "rh", "pressure", "wspd", "wx_phrase"]


def test_reversed_date_range_is_empty(spark, weather):
    assert observations_for_date_range(weather, dt.date(2021, 1, 16), dt.date(2021, 1, 15)).count() == 0
    assert observations_for_date_range(weather, dt.date(2021, 1, 15), dt.date(2021, 1, 15)).count() == 3


HEADER = ",".join(["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                   "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
                   "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
                   "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
                   "congestion_surcharge", "airport_fee"])
GOOD = "2,2021-01-22 19:08:15,2021-01-22 19:21:40,1.0,2.04,1.0,N,71,225,1,14.00,1.00,0.50,2.80,6.12,0.30,27.22,2.50,"


def test_spells_break_on_dry_reports_and_long_gaps(spark):
    prepare(spark)
    # 3600 to 10800 is exactly the longest gap a spell bridges; 3600 to 10801 is longer.
    bridged = [report(0, 0.1), report(3600, 0.2), report(10800, 0.3)]
    w = payloads(spark, [("2021-01-01", "2021-01-02T00:00:00", bridged)])
    assert [(r["reports"], r["max_precip"]) for r in weather_audit.spells(w).collect()] == [(3, 0.3)]
    reps = [report(0, 0.1), report(3600, 0.2), report(10801, 0.3), report(18000, 0.0),
            report(21600, 0.4), report(21600, 0.0)]
    w = payloads(spark, [("2021-01-01", "2021-01-02T00:00:00", reps)])
    got = sorted((r["reports"], r["max_precip"]) for r in weather_audit.spells(w).collect())
    assert got == [(1, 0.3), (1, 0.4), (2, 0.2)]



def test_trailing_window_ends_and_repeats(spark):
    prepare(spark)
    pickup = 1610726400  # 2021-01-15 11:00 New York
    reps = [report(pickup - 10800, 9.0), report(pickup - 10799, 0.2), report(pickup - 7200, 0.5),
            report(pickup - 7200, 0.5), report(pickup, 0.1), report(pickup + 1, 7.0)]
    w = payloads(spark, [("2021-01-15", "2021-01-16T06:00:00", reps)])
    facts = model.trip_facts(trips(spark, [trip(1, "2021-01-15T11:00:00"),
                                           trip(2, "2021-01-15T20:00:00")]))
    got = {r["record_id"]: (r["max_precip_3h"], r["reports_3h"], r["wet_3h"]) for r in
           matching.precipitation_last_3h(facts, model.weather_facts(w)).collect()}
    assert got == {1: (0.5, 3, True), 2: (None, 0, None)}


def test_wall_hour_starts_agree_across_clock_changes(spark):
    prepare(spark)
    wall = (spark.range(2 * 366 * 48).select((F.lit(1577836800 + 754) + F.col("id") * 1800).alias("s"))
            .select(F.timestamp_seconds("s").cast("timestamp_ntz").alias("wall")))
    differ = wall.where(~wall_hour_start(F.col("wall")).eqNullSafe(
        local_hour_start(local_to_instant(F.col("wall")))))
    assert differ.count() == 0
