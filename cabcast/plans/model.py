"""The star schema: trip facts, weather facts, the time dimension and zones.

All builders are lazy DataFrame functions; writing them is done by
``cabcast.plans.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.timeops import calendar_fields, epoch_to_instant, local_to_instant
from cabcast.operators import timejoin
from cabcast.schema import (
    STAGING_WEATHER_FIELDS,
    TRIP_FACT_COLUMNS,
    WEATHER_FACT_COLUMNS,
    WEATHER_FACT_NAMES,
    WEATHER_TIE_ORDER,
    ZONE_COLUMNS,
)
from cabcast.sources.weather import staged_reports

MATCH_TOLERANCE_SECONDS = 3600

# Staging columns a trip fact must have.
TRIP_REQUIRED = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
                 "PULocationID", "DOLocationID"]


def amounts_valid() -> Column:
    """Fare and total both at least zero; a null amount fails."""
    return F.coalesce((F.col("fare_amount") >= 0) & (F.col("total_amount") >= 0), F.lit(False))


def amounts_suspect() -> Column:
    """Fare or total below zero; a null amount does not satisfy its comparison."""
    return F.coalesce(F.col("fare_amount") < 0, F.lit(False)) | \
        F.coalesce(F.col("total_amount") < 0, F.lit(False))


def required_present(columns: list[str] | None = None) -> Column:
    cond = F.lit(True)
    for c in columns or TRIP_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def passenger_count_whole(c: Column) -> Column:
    """Round half away from zero to a whole count; null and NaN give null."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(F.round(c, 0)).try_cast("smallint")


def trip_fact_columns(records: DataFrame, ride_id: Column | None = None,
                      extra: list[str] | None = None) -> DataFrame:
    """Project staged trip records to trip fact columns, without filtering.

    Both times become instants read as New York wall clock; ``ride_id`` is
    a per-write unique id unless the caller supplies one. ``extra`` columns
    are carried along.
    """
    rid = ride_id if ride_id is not None else F.monotonically_increasing_id()
    return records.select(
        rid.alias("ride_id"),
        F.col("record_id"),
        local_to_instant(F.col("tpep_pickup_datetime")).alias("pickup_timestamp"),
        local_to_instant(F.col("tpep_dropoff_datetime")).alias("dropoff_timestamp"),
        passenger_count_whole(F.col("passenger_count")).alias("passenger_count"),
        F.col("trip_distance"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("drop_off_location_id"),
        F.col("fare_amount"),
        F.col("total_amount").alias("paid_amount"),
        *(extra or []),
    )


def trip_facts(records: DataFrame, ride_id: Column | None = None) -> DataFrame:
    """Trip facts: records with valid amounts and every required column.

    Repeats stay (each copy is a trip here); out-of-month pickups stay.
    The filter runs before the projection, so it reaches the Parquet scan.
    """
    kept = records.where(amounts_valid() & required_present())
    return trip_fact_columns(kept, ride_id)


def trip_fact_rejects(records: DataFrame) -> DataFrame:
    """Records passing the amount rule but lacking a required column."""
    return records.where(amounts_valid() & ~required_present())


def valid_amount_trips(records: DataFrame) -> DataFrame:
    """Records with valid amounts, as most summaries count trips."""
    return records.where(amounts_valid())


def weather_fact_columns(reports: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rename staged reports to weather fact columns; the epoch becomes an instant. ``extra`` columns are carried along."""
    return reports.select(
        epoch_to_instant(F.col("valid_time_gmt")).alias("time_column"),
        *[F.col(src).alias(dst) for src, dst in WEATHER_FACT_NAMES.items()],
        *(extra or []))


def complete_report() -> Column:
    cond = F.lit(True)
    for f in STAGING_WEATHER_FIELDS:
        cond = cond & F.col(f).isNotNull()
    return cond


def weather_facts(payloads: DataFrame) -> DataFrame:
    """Weather facts: every complete report, repeats included, values unchanged."""
    return weather_fact_columns(staged_reports(payloads).where(complete_report()))


def weather_fact_rejects(payloads: DataFrame) -> DataFrame:
    """Staged reports lacking one of the nine fields."""
    return staged_reports(payloads).where(~complete_report())


def staged_instants(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Every staged timestamp as an instant: both trip times and report times.

    One scan of the trips yields both times through ``explode``.
    """
    trip_times = records.select(F.explode(F.array(
        local_to_instant(F.col("tpep_pickup_datetime")),
        local_to_instant(F.col("tpep_dropoff_datetime")))).alias("time_column"))
    report_times = reports.select(epoch_to_instant(F.col("valid_time_gmt")).alias("time_column"))
    return trip_times.unionByName(report_times).where(F.col("time_column").isNotNull())


def time_dimension(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per distinct staged instant with six New York calendar fields.

    Rejected trips contribute their times too. ``distinct`` aggregates
    partially on each map task before the shuffle.
    """
    instants = staged_instants(records, staged_reports(payloads)).distinct()
    fields = calendar_fields(F.col("time_column"))
    return instants.select("time_column", *[v.cast("int").alias(k) for k, v in fields.items()])


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup by column list, unchanged: repeated ids and nulls stay."""
    return zones.select(*ZONE_COLUMNS)


def trip_weather(trips: DataFrame, weather: DataFrame, how: str = "inner",
                 tolerance_seconds: int = MATCH_TOLERANCE_SECONDS,
                 matched_col: str | None = None) -> DataFrame:
    """Each trip fact with the weather fact nearest its pickup within the tolerance.

    Ties go to the earlier report, then the smallest weather columns in
    order. Inner by default: trips without a report in range drop.
    """
    return timejoin.pick(
        trips.select(*TRIP_FACT_COLUMNS), weather.select(*WEATHER_FACT_COLUMNS),
        left_time="pickup_timestamp", right_time="time_column",
        fields=["time_column", *WEATHER_TIE_ORDER], tolerance_seconds=tolerance_seconds,
        direction="nearest", how=how, matched_col=matched_col)


def trip_weather_view(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """The trip-weather view: both facts' columns and ``ranking``, always 1."""
    return trip_weather(trips, weather).withColumn("ranking", F.lit(1))
