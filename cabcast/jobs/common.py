"""Shared loading steps of the jobs: read the landed tables, build the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcast.plans import model
from cabcast.session import prepare
from cabcast.sources import tables

#: The station whose reports stand for the whole city.
CITY_STATION = "ST-0042:9:ZZ"


class Inputs:
    """The landed tables of one data folder, read lazily, with the derived facts."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir

    @property
    def records(self) -> DataFrame:
        return tables.trip_records(self.spark, self.data_dir)

    @property
    def payloads(self) -> DataFrame:
        return tables.weather_payloads(self.spark, self.data_dir)

    @property
    def zones(self) -> DataFrame:
        return tables.zone_lookup(self.spark, self.data_dir)

    @property
    def csv_lines(self) -> DataFrame:
        return tables.trip_csv_lines(self.spark, self.data_dir)

    @property
    def monthly_records(self) -> DataFrame:
        """Trip records of several monthly files, each naming its ``file_month``."""
        return tables.read_table(self.spark, self.data_dir, tables.TRIP_MONTHS)

    @property
    def station_payloads(self) -> DataFrame:
        """Daily payloads of every weather station."""
        return tables.read_table(self.spark, self.data_dir, tables.STATION_PAYLOADS)

    @property
    def zone_stations(self) -> DataFrame:
        """The weather station that serves each zone."""
        return tables.read_table(self.spark, self.data_dir, tables.ZONE_STATIONS)

    def trip_facts(self) -> DataFrame:
        return model.trip_facts(self.records)

    def weather_facts(self) -> DataFrame:
        return model.weather_facts(self.payloads)

    def matched(self) -> DataFrame:
        """The trip-weather view without ``ranking``."""
        return model.trip_weather(self.trip_facts(), self.weather_facts())
