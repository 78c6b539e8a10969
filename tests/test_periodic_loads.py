"""Loads by month and by morning, refreshes that stop, and the stored view and time dimension."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import payloads, report, trip, trips
from cabcast.plans import loading, model, periodic, stored_view, time_table
from cabcast.plans.warehouse import STAR_TABLES, Warehouse
from cabcast.schema import TRIP_FACT_COLUMNS, WEATHER_FACT_COLUMNS
from cabcast.session import prepare, run_dir
from cabcast.sources import tables
from cabcast.streaming import jobs

STATION = "ST-0042:9:ZZ"


@pytest.fixture()
def wh(spark):
    return Warehouse(prepare(spark), run_dir(spark, "periodic-test"))


@pytest.fixture(scope="module")
def months(spark, sf0001):
    prepare(spark)
    return (tables.read_table(spark, sf0001, tables.TRIP_MONTHS),
            tables.read_table(spark, sf0001, tables.STATION_PAYLOADS).where(F.col("station") == STATION))


def stopping(monkeypatch, at: int):
    """Let the write with this number fail after it is done."""
    done, calls = Warehouse.replace, []

    def replace(self, *args, **kwargs):
        done(self, *args, **kwargs)
        calls.append(args[0])
        if len(calls) == at:
            raise InterruptedError

    monkeypatch.setattr(Warehouse, "replace", replace)


@pytest.mark.parametrize("at", [1, 4, 6, 9, 10])
def test_a_stopped_refresh_changes_no_table(spark, wh, monkeypatch, at):
    prepare(spark)
    zones = spark.createDataFrame([(1, "Queens", "Park", "Outer Zone")], "location_id smallint, borough string, zone string, service_zone string")
    reports = payloads(spark, [("2021-01-15", "2021-01-16T06:00:00", [report(1610715060)])])
    loading.full_refresh(wh, trips(spark, [trip(1, "2021-01-15T08:00:00")]), reports, zones, f"{wh.root}/raw", min_rows=1)

    def stored():
        return {t: Counter(map(str, wh.read(t).collect())) for t in STAR_TABLES}

    before, more = stored(), trips(spark, [trip(i, "2021-01-15T08:00:00") for i in (2, 3)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stopping(patch, at)
        loading.full_refresh(wh, more, reports, zones, f"{wh.root}/raw", min_rows=1)
    assert stored() == before
    assert Warehouse(spark, wh.root).read("taxi_facts").count() == 1
    loading.full_refresh(wh, more, reports, zones, f"{wh.root}/raw", min_rows=1)
    assert {r[0] for r in wh.read("taxi_facts").select("record_id").collect()} == {2, 3}


def facts_by_month(wh: Warehouse):
    return Counter(tuple(r) for r in wh.read("taxi_facts").drop("ride_id").collect())


def test_months_in_any_order_leave_the_same_facts(spark, wh, months, monkeypatch):
    def load(warehouse, first, last):
        return {r["file_month"]: r for r in periodic.backfill_months(warehouse, *months, first, last).collect()}

    october, december, march = dt.date(2021, 10, 1), dt.date(2021, 12, 1), dt.date(2022, 3, 1)
    whole = load(wh, october, march)
    assert len(whole) == 6
    single = Warehouse(spark, run_dir(spark, "months"))
    for month in (dt.date(2022, m, 1) for m in (3, 1, 2)):
        load(single, month, month)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stopping(patch, 2)
        load(single, october, december)
    load(single, october, december)
    load(single, march, march)
    assert facts_by_month(single) == facts_by_month(wh)
    ids = single.read("taxi_facts").select("ride_id")
    assert ids.distinct().count() == ids.count() == sum(r["trip_facts"] for r in whole.values())
    times = [Counter(tuple(r) for r in w.read("time_table").collect()) for w in (wh, single)]
    assert times[0] == times[1] and max(times[0].values()) == 1
    assert load(wh, march, october) == {}


def test_a_failed_month_keeps_its_facts(spark, wh, months):
    records, reports = months
    march = dt.date(2022, 3, 1)
    first = periodic.backfill_months(wh, records, reports, march, march).first()
    assert first["failed_check"] is None
    bad = records.withColumn("trip_distance", F.lit(-1.0))
    again = periodic.backfill_months(wh, bad, reports, march, march).first()
    assert (again["failed_check"], again["trip_facts"]) == (2, 0)
    assert wh.read("taxi_facts").count() == first["trip_facts"]


def test_mornings_one_by_one_or_at_once(spark, wh, months, monkeypatch):
    records, reports = months
    whole = Counter(map(tuple, periodic.morning_load(wh, records, reports).collect()))
    assert Counter(map(tuple, periodic.morning_load(wh, records, reports).collect())) == whole

    parts = Warehouse(spark, run_dir(spark, "mornings"))
    periodic.morning_load(parts, records, reports, until=dt.date(2021, 11, 20))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stopping(patch, 2)
        periodic.morning_load(parts, records, reports, until=dt.date(2021, 11, 21))
    periodic.morning_load(parts, records, reports, until=dt.date(2021, 11, 21))
    assert Counter(map(tuple, periodic.morning_load(parts, records, reports).collect())) == whole
    for table in ("taxi_facts", "weather_facts", "time_table"):
        a, b = (Counter(map(str, w.read(table).drop("ride_id").collect())) for w in (wh, parts))
        assert a == b


def test_seven_o_clock_belongs_to_its_own_morning(spark):
    """New York is five hours behind in winter and four in summer."""
    prepare(spark)
    rows = spark.createDataFrame([("2022-01-05T12:00:00",), ("2022-01-05T12:00:01",), ("2021-10-05T11:00:00",), ("2021-10-05T11:00:01",)], "t string")
    got = [r[0].isoformat() for r in rows.select(periodic.load_date(F.col("t").cast("timestamp"))).collect()]
    assert got == ["2022-01-05", "2022-01-06", "2021-10-05", "2021-10-06"]


def test_the_stored_view_outlives_its_session(spark, wh, sf0001):
    records, reports = tables.trip_records(spark, sf0001), tables.weather_payloads(spark, sf0001)
    loading.write_trip_facts(wh, records)
    loading.write_weather_facts(wh, reports)
    stored_view.store_trip_weather_view(wh)
    view = prepare(spark.newSession()).table(wh.name("taxi_weather_facts"))
    want = model.trip_weather_view(wh.read("taxi_facts").select(*TRIP_FACT_COLUMNS), wh.read("weather_facts").select(*WEATHER_FACT_COLUMNS))
    assert view.columns == want.columns
    assert Counter(map(tuple, view.collect())) == Counter(map(tuple, want.collect()))
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_stored_calendar_joins_without_a_shuffle(spark, wh, sf0001):
    records, reports = tables.trip_records(spark, sf0001), tables.weather_payloads(spark, sf0001)
    time_table.store_for_joins(wh, model.trip_facts(records), model.time_dimension(records, reports))
    pickups = wh.read("taxi_facts").join(wh.read("time_table").hint("merge"), F.col("pickup_timestamp") == F.col("time_column"))
    assert "Exchange" not in pickups._jdf.queryExecution().executedPlan().toString()
    assert pickups.count() == model.trip_facts(records).count()


@pytest.mark.parametrize("table", ["match_reports", "_match_new_trips", "match_trips", "_match_merge", "trip_weather_matches"])
def test_a_stopped_match_finds_the_same_rows(spark, wh, monkeypatch, table):
    """A mixed batch is stopped after each of its writes and run again."""
    rows = trips(spark, [trip(1, "2021-01-15T08:00:00"), trip(2, "2021-01-15T20:00:00")]).withColumn("kind", F.lit("trip"))
    reports = payloads(spark, [("2021-01-15", "2021-01-16T06:00:00", [report(1610715060)])]).withColumn("kind", F.lit("weather"))
    batch = rows.unionByName(reports, allowMissingColumns=True)
    done = Warehouse.replace

    def replace(self, name, *args, **kwargs):
        done(self, name, *args, **kwargs)
        if name == table:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace", replace)
        jobs.match_batch(wh, batch, 0)
    jobs.match_batch(wh, batch, 0)
    jobs.match_batch(wh, batch, 0)
    assert [r["record_id"] for r in wh.read("trip_weather_matches").collect()] == [1]
    assert wh.read("match_trips").count() == 2


def test_deliveries_are_merged_from_the_last_batch_on(spark, wh, monkeypatch):
    def delivered(*rows):
        return trips(spark, [trip(i, "2021-01-15T08:00:00", delivered=at) for i, at in rows])

    rows = delivered((1, "2021-01-15T12:00:00"), (2, "2021-01-25T12:00:00"))
    loading.merge_trip_deliveries(wh, rows)
    ids = {r["record_id"]: r["ride_id"] for r in wh.read("taxi_facts").collect()}
    merged = []
    monkeypatch.setattr(loading, "merge_trip_batch", lambda _, batch: merged.append(batch.count()))
    loading.merge_trip_deliveries(wh, rows)
    loading.merge_trip_deliveries(wh, delivered((1, "2021-01-15T12:00:00"), (3, "2021-02-25T12:00:00")))
    assert set(ids) == {1, 2} and merged == [1]
