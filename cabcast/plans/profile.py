"""Exploration of the raw inputs, as aggregates that return small DataFrames.

Each profile is one or two passes over the data; nothing is collected to
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.stats import describe, non_null_counts
from cabcast.plans.records import missing_passenger_trips, negative_amount_trips, suspect_fraction
from cabcast.schema import TRIP_NUMERIC_COLUMNS, WEATHER_NUMERIC_FIELDS
from cabcast.sources.weather import flatten_reports, observation_fields, staged_reports


def profile_non_null_counts(records: DataFrame) -> DataFrame:
    return non_null_counts(records)


def describe_trips(records: DataFrame) -> DataFrame:
    return describe(records, TRIP_NUMERIC_COLUMNS)


def describe_suspect_trips(records: DataFrame) -> DataFrame:
    return describe(negative_amount_trips(records), TRIP_NUMERIC_COLUMNS)


def describe_weather(payloads: DataFrame) -> DataFrame:
    return describe(staged_reports(payloads), WEATHER_NUMERIC_FIELDS)


def weather_columns_without_nulls(payloads: DataFrame) -> DataFrame:
    """Report fields present (and not NaN) in every report, with their position.

    Exploration drops every column holding a null; these are the survivors.
    With no reports every field survives.
    """
    fields = observation_fields(payloads)
    reports = flatten_reports(payloads, fields=fields)
    counts = non_null_counts(reports)
    return (counts.where(F.col("non_null") == F.col("total_rows"))
            .select("column_name", F.col("position").cast("int")))


def explore_trips(records: DataFrame, zones: DataFrame | None = None,
                  payloads: DataFrame | None = None) -> DataFrame:
    """The exploration notebook as one long table of (section, column_name, statistic, value).

    Sections: non-null counts of every column, the description of all trips
    and of the negative-amount trips, the number of trips without a
    passenger count, and the negative share; with the lookup, its row and
    distinct id counts; with the payloads, the report fields that are never
    null (their position as the value).
    """
    nn = profile_non_null_counts(records).select(
        F.lit("non_null").alias("section"), "column_name",
        F.lit("non_null").alias("statistic"), F.col("non_null").cast("double").alias("value"))

    def long(desc: DataFrame, section: str) -> DataFrame:
        stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
        return desc.select(F.lit(section).alias("section"), "column_name", F.explode(F.array(*[
            F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
            for s in stats])).alias("s")).select("section", "column_name", "s.*")

    missing = missing_passenger_trips(records).agg(F.count("*").cast("double").alias("value"))
    missing = missing.select(F.lit("missing_passengers").alias("section"),
                             F.lit("passenger_count").alias("column_name"),
                             F.lit("rows").alias("statistic"), "value")
    share = suspect_fraction(records).select(
        F.lit("suspect_amounts").alias("section"), F.lit("fare_amount|total_amount").alias("column_name"),
        F.lit("fraction").alias("statistic"), F.col("fraction").alias("value"))
    out = (nn.unionByName(long(describe_trips(records), "describe_all"))
           .unionByName(long(describe_suspect_trips(records), "describe_suspect"))
           .unionByName(missing).unionByName(share))
    if zones is not None:
        z = zones.agg(F.count("*").cast("double").alias("rows"),
                      F.count_distinct("location_id").cast("double").alias("ids"))
        out = out.unionByName(z.select(F.lit("zone_lookup").alias("section"),
                                       F.lit("location_id").alias("column_name"),
                                       F.explode(F.array(
                                           F.struct(F.lit("rows").alias("statistic"),
                                                    F.col("rows").alias("value")),
                                           F.struct(F.lit("distinct_ids").alias("statistic"),
                                                    F.col("ids").alias("value")))).alias("s"))
                              .select("section", "column_name", "s.statistic", "s.value"))
    if payloads is not None:
        kept = weather_columns_without_nulls(payloads)
        out = out.unionByName(kept.select(
            F.lit("weather_fields_without_nulls").alias("section"), "column_name",
            F.lit("position").alias("statistic"), F.col("position").cast("double").alias("value")))
    return out
