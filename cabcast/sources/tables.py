"""Readers for the landed tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_CSV_LINES = "trip_csv_lines"
WEATHER_PAYLOADS = "weather_payloads"
ZONE_LOOKUP = "zone_lookup"
TRIP_MONTHS = "trip_months"
STATION_PAYLOADS = "station_payloads"
ZONE_STATIONS = "zone_stations"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_RECORDS)


def trip_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_CSV_LINES)


def weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_PAYLOADS)


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONE_LOOKUP)
