"""Exploration jobs: non-null counts, descriptions and the surviving weather fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcast.jobs.common import Inputs
from cabcast.plans import profile


def profile_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing values in every column of the trip file."""
    return profile.profile_non_null_counts(Inputs(spark, data_dir).records)


def profile_describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the 16 numeric trip columns."""
    return profile.describe_trips(Inputs(spark, data_dir).records)


def profile_describe_suspect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same description over the negative-amount trips only."""
    return profile.describe_suspect_trips(Inputs(spark, data_dir).records)


def profile_describe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description of the numeric weather readings over all reports."""
    return profile.describe_weather(Inputs(spark, data_dir).payloads)


def weather_columns_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that are never null, as exploration keeps them."""
    return profile.weather_columns_without_nulls(Inputs(spark, data_dir).payloads)


def explore_trip_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration notebook's trip profile as one long table."""
    inputs = Inputs(spark, data_dir)
    return profile.explore_trips(inputs.records, inputs.zones, inputs.payloads)
