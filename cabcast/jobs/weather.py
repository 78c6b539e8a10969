"""Jobs over the station's reports: repeats, volume, gaps, spells, flattening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabcast.jobs.common import Inputs
from cabcast.plans import weather_audit
from cabcast.sources import weather


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report times held by several reports, and whether their readings disagree."""
    return weather_audit.duplicate_observations(Inputs(spark, data_dir).payloads)


def weather_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day: reports, distinct times and clock hours covered."""
    return weather_audit.volume_by_day(Inputs(spark, data_dir).payloads)


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of local clock hours without any report."""
    return weather_audit.gaps(Inputs(spark, data_dir).payloads)


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of wet reports not broken by a dry report or a gap over two hours."""
    return weather_audit.spells(Inputs(spark, data_dir).payloads)


def weather_reports_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched version of each report, and which one the merge keeps."""
    return weather_audit.corrected_reports(Inputs(spark, data_dir).payloads)


def station_rain_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of stations agrees that an hour was wet."""
    return weather_audit.station_agreement(Inputs(spark, data_dir).station_payloads)


def observations_for_date_range(spark: SparkSession, data_dir: str,
                                start_date: dt.date = dt.date(2021, 1, 1),
                                end_date: dt.date = dt.date(2021, 1, 31)) -> DataFrame:
    """Reports of the payloads of an inclusive date range, day by day."""
    return weather.observations_for_date_range(Inputs(spark, data_dir).payloads,
                                               start_date, end_date)
