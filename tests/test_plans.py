"""Physical plans of the hot queries: no nested loops, no Python, trips not shuffled."""

from __future__ import annotations

import pytest

from cabcast.jobs import matching

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    matching.trip_weather_view, matching.trip_weather_left,
    matching.trip_weather_backward, matching.trip_observation_pairs,
    matching.precipitation_last_3h_per_trip,
])
def test_no_nested_loops_or_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for bad in FORBIDDEN:
        assert bad not in plan, bad


@pytest.mark.parametrize("job", [matching.trip_weather_view, matching.trip_weather_backward,
                                 matching.precipitation_last_3h_per_trip])
def test_trips_are_matched_by_broadcast_without_a_shuffle(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    trip_side = plan.split("BroadcastHashJoin", 1)[1].split("BroadcastExchange", 1)[0]
    assert "trip_records.parquet" in trip_side
    assert "Exchange hashpartitioning" not in trip_side
