"""Quality jobs: the staging gate and audits of the declared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcast.jobs.common import Inputs
from cabcast.plans import model, quality
from cabcast.sources.weather import staged_reports


def quality_gate(spark: SparkSession, data_dir: str, min_rows: int = 744) -> DataFrame:
    """The three staging checks; raises on the first failure."""
    inputs = Inputs(spark, data_dir)
    checks = quality.gate_checks(inputs.records, staged_reports(inputs.payloads), min_rows)
    return quality.enforce(checks)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column the facts declare required."""
    inputs = Inputs(spark, data_dir)
    return quality.required_values(inputs.records, staged_reports(inputs.payloads))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and null values of the four declared primary keys."""
    inputs = Inputs(spark, data_dir)
    return (quality.key_audit(model.zone_dimension(inputs.zones), "taxi_locations", "location_id")
            .unionByName(quality.key_audit(
                model.time_dimension(inputs.records, inputs.payloads), "time_table", "time_column"))
            .unionByName(quality.key_audit(inputs.trip_facts(), "taxi_facts", "ride_id"))
            .unionByName(quality.key_audit(inputs.weather_facts(), "weather_facts", "time_column")))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the facts whose reference has no parent in the dimensions."""
    inputs = Inputs(spark, data_dir)
    time, zone = "time_table.time_column", "taxi_locations.location_id"
    trips = {"pickup_timestamp": time, "dropoff_timestamp": time, "pickup_location_id": zone, "drop_off_location_id": zone}
    children = [(inputs.trip_facts(), {c: (f"taxi_facts.{c}", parent) for c, parent in trips.items()}),
                (inputs.weather_facts(), {"time_column": ("weather_facts.time_column", time)})]
    return quality.reference_audit(children, {time: model.staged_instants(inputs.records, staged_reports(inputs.payloads)),
                                              zone: inputs.zones.select("location_id")})
