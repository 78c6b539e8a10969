"""The shuffled and chunked paths of the time joins give the broadcast path's rows."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

from cabcast.jobs.common import Inputs
from cabcast.operators import timejoin
from cabcast.schema import WEATHER_FACT_COLUMNS, WEATHER_TIE_ORDER


def bag(df):
    return Counter(map(tuple, df.collect()))


@contextmanager
def no_auto_broadcast(spark):
    """Keep Spark from broadcasting small sides on its own, so the shuffle path runs."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_pick_without_broadcast(spark, sf001):
    inputs = Inputs(spark, sf001)
    trips = inputs.trip_facts().select("record_id", "pickup_timestamp")
    weather = inputs.weather_facts().select(*WEATHER_FACT_COLUMNS)
    for direction in ("nearest", "backward"):
        args = dict(left_time="pickup_timestamp", right_time="time_column",
                    fields=["time_column", *WEATHER_TIE_ORDER], tolerance_seconds=3600,
                    direction=direction, how="left", matched_col="matched")
        wide = bag(timejoin.pick(trips, weather, **args))
        with no_auto_broadcast(spark):
            shuffled = timejoin.pick(trips, weather, broadcast_rows=0, **args)
            plan = shuffled._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" not in plan
            assert wide == bag(shuffled)


def test_band_chunked_and_salted(spark, sf001):
    inputs = Inputs(spark, sf001)
    trips = inputs.trip_facts().select("record_id", "pickup_timestamp")
    weather = inputs.weather_facts().select(*WEATHER_FACT_COLUMNS)
    args = dict(left_time="pickup_timestamp", right_time="time_column",
                fields=["time_column", "precipitation"], tolerance_seconds=3600)
    wide = bag(timejoin.band(trips, weather, **args))
    with no_auto_broadcast(spark):
        narrow = timejoin.band(trips, weather, chunk_rows=2, broadcast_elements=0, **args)
        assert wide == bag(narrow)


def test_trailing_without_broadcast(spark, sf001):
    inputs = Inputs(spark, sf001)
    trips = inputs.trip_facts().select("record_id", "pickup_timestamp")
    weather = inputs.weather_facts().select("time_column", "precipitation")
    args = dict(left_time="pickup_timestamp", right_time="time_column", value="precipitation",
                window_seconds=10800)
    wide = bag(timejoin.trailing(trips, weather, **args))
    with no_auto_broadcast(spark):
        assert wide == bag(timejoin.trailing(trips, weather, broadcast_rows=0, **args))
