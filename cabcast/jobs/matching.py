"""Jobs matching trips to weather reports and resolving zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.jobs.common import CITY_STATION, Inputs
from cabcast.plans import matching, model, zones
from cabcast.schema import WEATHER_FACT_COLUMNS


def trip_weather_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip fact with its nearest report within an hour, registered as a view.

    The view ``taxi_weather_facts`` is a lazy plan over both facts, not a
    stored table.
    """
    inputs = Inputs(spark, data_dir)
    view = model.trip_weather_view(inputs.trip_facts(), inputs.weather_facts())
    view.createOrReplaceTempView("taxi_weather_facts")
    return spark.table("taxi_weather_facts")


def trip_weather_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip fact once, with its nearest report or nulls."""
    inputs = Inputs(spark, data_dir)
    return matching.trip_weather_left(inputs.trip_facts(), inputs.weather_facts())


def trip_weather_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the latest report at or before its pickup, within an hour."""
    inputs = Inputs(spark, data_dir)
    return matching.trip_weather_backward(inputs.trip_facts(), inputs.weather_facts())


def trip_observation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with every report within an hour either side of pickup."""
    inputs = Inputs(spark, data_dir)
    return matching.trip_observation_pairs(inputs.trip_facts(), inputs.weather_facts())


def unmatched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips the nearest-report join drops, with the gap to the nearest report."""
    inputs = Inputs(spark, data_dir)
    return matching.unmatched_trips(inputs.trip_facts(), inputs.weather_facts())


def precipitation_last_3h_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heaviest precipitation in the three hours up to each pickup."""
    inputs = Inputs(spark, data_dir)
    return matching.precipitation_last_3h(inputs.trip_facts(), inputs.weather_facts())


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both location ids of each trip resolved to borough, zone and service zone."""
    inputs = Inputs(spark, data_dir)
    return zones.trips_with_zones(inputs.trip_facts(), inputs.zones)


def paid_minus_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount paid beyond the metered fare per trip fact."""
    return matching.paid_minus_fare(Inputs(spark, data_dir).trip_facts())


def trip_weather_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip of the monthly files with the nearest report of its pickup zone's own station."""
    inputs = Inputs(spark, data_dir)
    matched = matching.trip_weather_by_station(model.trip_facts(inputs.monthly_records), inputs.station_payloads, inputs.zone_stations)
    return matched.select("record_id", "pickup_timestamp", "pickup_location_id", "station", *WEATHER_FACT_COLUMNS)


def account_for_trip_records(spark: SparkSession, data_dir: str, station: str = CITY_STATION) -> DataFrame:
    """What became of every record of each monthly file: matched, unmatched, a copy or rejected."""
    inputs = Inputs(spark, data_dir)
    weather = model.weather_facts(inputs.station_payloads.where(F.col("station") == station))
    return matching.account_for_records(inputs.monthly_records, weather)
