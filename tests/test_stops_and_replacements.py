"""Loads that stop between their steps, days that become empty, and hostile CSV lines."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import payloads, report, trip, trips
from cabcast.plans import loading, model
from cabcast.plans.warehouse import Warehouse
from cabcast.session import prepare, run_dir
from cabcast.streaming import jobs

DAY = dt.date(2021, 1, 15)


@pytest.mark.parametrize("step", ["mark_ids", "append", "replace_partitions"])
@pytest.mark.parametrize("load", ["stream", "day", "merge"])
def test_ride_ids_stay_unique_after_a_stop(spark, monkeypatch, load, step):
    prepare(spark)
    wh = Warehouse(spark, run_dir(spark, f"stop-{load}-{step}"))
    reports = payloads(spark, [("2021-01-15", "2021-01-16T06:00:00", [report(1610715060)])])

    def run(number: int, *ids: int) -> None:
        rows = trips(spark, [trip(i, f"2021-01-{14 + number}T08:00:00") for i in ids])
        if load == "stream":
            jobs.ingest_trip_batch(wh, rows, number)
        elif load == "day":
            loading.load_day(wh, rows, reports, dt.date(2021, 1, 14 + number))
        else:
            loading.merge_trip_batch(wh, rows)

    run(0, 1, 2)
    done = getattr(Warehouse, step)

    def stopped(self, table, *args, **kwargs):
        done(self, table, *args, **kwargs)
        if step == "mark_ids" or table == "taxi_facts":
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, step, stopped)
        try:
            run(1, 3, 4)
        except InterruptedError:
            pass
    run(2, 5, 6)
    ids = [r[0] for r in wh.read("taxi_facts").select("ride_id").collect()]
    assert len(ids) >= 4 and len(set(ids)) == len(ids)


def test_a_day_that_loses_its_trips_becomes_empty(spark):
    prepare(spark)
    wh = Warehouse(spark, run_dir(spark, "emptied"))
    reports = payloads(spark, [("2021-01-15", "2021-01-16T06:00:00", [report(1610715060)])])
    loading.load_day(wh, trips(spark, [trip(1, "2021-01-15T08:00:00"), trip(2, "2021-01-16T08:00:00")]), reports, DAY)
    loading.load_day(wh, trips(spark, [trip(2, "2021-01-16T08:00:00")]), reports, DAY + dt.timedelta(days=1))
    assert loading.load_day(wh, trips(spark, []), reports, DAY).count() == 0
    assert [r[0] for r in wh.read("taxi_facts").select("record_id").collect()] == [2]


def test_a_failing_redelivery_removes_the_last_trip_of_its_day(spark):
    prepare(spark)
    wh = Warehouse(spark, run_dir(spark, "removed"))
    loading.merge_trip_batch(wh, trips(spark, [trip(1, "2021-01-15T08:00:00"), trip(2, "2021-01-16T08:00:00")]))
    loading.merge_trip_batch(wh, trips(spark, [trip(1, "2021-01-15T08:00:00", fare=-1)]))
    assert [r[0] for r in wh.read("taxi_facts").select("record_id").collect()] == [2]


def test_only_dates_with_changed_trips_are_rewritten(spark):
    prepare(spark)
    wh = Warehouse(spark, run_dir(spark, "appended"))
    first = [trip(1, "2021-01-15T08:00:00"), trip(2, "2021-01-16T08:00:00")]
    loading.merge_trip_batch(wh, trips(spark, first))
    files = set(wh.read("taxi_facts").inputFiles())
    ids = {r["record_id"]: r["ride_id"] for r in wh.read("taxi_facts").collect()}
    loading.merge_trip_batch(wh, trips(spark, [*first, trip(3, "2021-01-15T09:00:00")]))
    assert files < set(wh.read("taxi_facts").inputFiles())
    loading.merge_trip_batch(wh, trips(spark, [trip(1, "2021-01-15T08:00:00", fare=77), trip(4, "2021-01-15T09:30:00")]))
    rows = {r["record_id"]: r for r in wh.read("taxi_facts").collect()}
    assert set(rows) == {1, 2, 3, 4} and rows[1]["fare_amount"] == 77
    assert all(rows[i]["ride_id"] == ids[i] for i in ids) and len({r["ride_id"] for r in rows.values()}) == 4


def test_a_rewritten_date_without_pairs_becomes_empty(spark):
    prepare(spark)
    wh = Warehouse(spark, run_dir(spark, "pairs"))
    facts = loading.write_trip_facts(wh, trips(spark, [trip(1, "2021-01-15T08:00:00"), trip(2, "2021-01-16T08:00:00")]))
    near = [(f"2021-01-{d}", "2021-01-17T06:00:00", [report(1610715060 + 86400 * (d - 15))]) for d in (15, 16)]
    assert loading.trip_weather_by_day(wh, facts, model.weather_facts(payloads(spark, near))).count() == 2
    left = loading.trip_weather_by_day(wh, facts, model.weather_facts(payloads(spark, near[1:])))
    assert [r["record_id"] for r in left.collect()] == [2]
