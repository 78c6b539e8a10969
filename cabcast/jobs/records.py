"""Jobs over the landed trip records: repeats, late arrivals, listings, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcast.jobs.common import Inputs
from cabcast.plans import records
from cabcast.plans.warehouse import Warehouse
from cabcast.session import run_dir


def dedup_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landing key: re-delivered copies dropped, nothing else."""
    return records.dedup_records(Inputs(spark, data_dir).records)


def redelivered_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return records.redelivered(Inputs(spark, data_dir).records)


def late_arriving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that reached the landing zone more than a day after pickup."""
    return records.late_arrivals(Inputs(spark, data_dir).records)


def trips_with_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect trips whose fare or total is negative."""
    return records.negative_amount_trips(Inputs(spark, data_dir).records)


def trips_missing_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips without a passenger count; they stay in the facts."""
    return records.missing_passenger_trips(Inputs(spark, data_dir).records)


def trip_columns_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten analysis columns renamed by position."""
    return records.columns_renamed(Inputs(spark, data_dir).records)


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five records by record id."""
    return records.preview(Inputs(spark, data_dir).records, 5)


def suspect_amount_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips with a negative fare or total."""
    return records.suspect_fraction(Inputs(spark, data_dir).records)


def quarantine_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rejected record with every rule it breaks, and the accepted records; return the rejected."""
    inputs = Inputs(spark, data_dir)
    wh = Warehouse(spark, run_dir(spark, "quarantine_trip_records"))
    wh.replace("quarantine_records", records.quarantine_reasons(inputs.records, inputs.zones))
    rejected = wh.read("quarantine_records")
    wh.replace("accepted_records", records.dedup_records(inputs.records).join(rejected, "record_id", "left_anti"))
    return rejected
