"""Jobs that land, load, build and refresh the warehouse.

Each job writes into a new folder below the session's shared folder
(``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.jobs.common import CITY_STATION, Inputs
from cabcast.plans import loading, model, periodic, stored_view, time_table
from cabcast.plans.warehouse import Warehouse
from cabcast.schema import STAGING_WEATHER_FIELDS, TRIP_FACT_COLUMNS, WEATHER_FACT_COLUMNS
from cabcast.session import run_dir
from cabcast.sources import csv_text, landing
from cabcast.sources.weather import staged_reports

DEFAULT_PREFIX = "raw/trips/yellow/2021-01/"
DEFAULT_DAY = dt.date(2021, 1, 15)


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, run_dir(spark, job))


def build_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip facts (clustered by pickup) and their quarantine; return the facts."""
    inputs = Inputs(spark, data_dir)
    return loading.write_trip_facts(_warehouse(spark, "build_trip_facts"), inputs.records)


def build_weather_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather facts (clustered by time) and incomplete reports; return the facts."""
    inputs = Inputs(spark, data_dir)
    return loading.write_weather_facts(_warehouse(spark, "build_weather_facts"),
                                        inputs.payloads)


def build_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar dimension of every staged instant; return it."""
    inputs = Inputs(spark, data_dir)
    return loading.write_time_dimension(_warehouse(spark, "build_time_dimension"),
                                         inputs.records, inputs.payloads)


def load_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension straight from the lookup; return it."""
    return loading.write_zone_dimension(_warehouse(spark, "load_zone_dimension"),
                                         Inputs(spark, data_dir).zones)


def load_staging_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report of every payload to staging; return the staged rows."""
    wh = _warehouse(spark, "load_staging_weather")
    wh.replace("staging_weather", staged_reports(Inputs(spark, data_dir).payloads))
    return wh.read("staging_weather").select(*STAGING_WEATHER_FIELDS)


def load_staging_trips_csv(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX,
                           max_errors: int = 0) -> DataFrame:
    """Validate every landed line under ``prefix``; stage the good ones, or fail.

    With more bad lines than ``max_errors`` it raises ``CsvLoadError`` and
    stages nothing.
    """
    rows = csv_text.load_staging(Inputs(spark, data_dir).csv_lines, prefix, max_errors)
    wh = _warehouse(spark, "load_staging_trips_csv")
    wh.replace("staging_taxi", rows)
    return wh.read("staging_taxi")


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bad lines with reasons to quarantine and good lines to staging; return the bad."""
    wh = _warehouse(spark, "quarantine_csv_lines")
    # Parse once; both outputs are cheap reads of the parsed table.
    wh.replace("_parsed_csv", csv_text.parse_lines(Inputs(spark, data_dir).csv_lines))
    parsed = wh.read("_parsed_csv")
    wh.replace("quarantine_csv", parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_key", "line_no", "reason", "column_name"))
    wh.replace("staging_taxi", csv_text.good_rows(parsed))
    return wh.read("quarantine_csv")


def csv_lines_by_prefix(spark: SparkSession, data_dir: str,
                        prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every landed line whose object key starts with ``prefix``."""
    return csv_text.lines_by_prefix(Inputs(spark, data_dir).csv_lines, prefix)


def infer_trip_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landed CSV files and read them with header names and inferred types."""
    root = run_dir(spark, "infer_trip_csv_types")
    path = landing.restore_csv_files(Inputs(spark, data_dir).csv_lines, root)
    return landing.read_inferred(spark, path)


def land_trip_month_csv(spark: SparkSession, data_dir: str, year: int = 2021,
                        month: int = 1) -> DataFrame:
    """Land the month's trip file as headed CSV; return it read back with the staging schema."""
    root = run_dir(spark, "land_trip_month_csv")
    path = landing.land_trip_month(Inputs(spark, data_dir).records, root, year, month)
    return landing.read_trip_csv(spark, path)


def land_weather_daily_csv(spark: SparkSession, data_dir: str,
                           start_date: dt.date = dt.date(2021, 1, 1),
                           end_date: dt.date = dt.date(2021, 1, 31)) -> DataFrame:
    """Land one headed CSV per day of the range; return the files read back."""
    root = run_dir(spark, "land_weather_daily_csv")
    path = landing.land_weather_days(Inputs(spark, data_dir).payloads, root, start_date, end_date)
    return landing.read_weather_days(spark, path, start_date, end_date)


def land_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the lookup as headed CSV text; return it read back as text."""
    root = run_dir(spark, "land_zone_lookup")
    path = landing.land_zone_lookup(Inputs(spark, data_dir).zones, root)
    return landing.read_zone_text(spark, path)


def full_refresh(spark: SparkSession, data_dir: str, min_rows: int = 744) -> DataFrame:
    """Land, stage, gate and rebuild the star schema; one row count per table."""
    inputs = Inputs(spark, data_dir)
    root = run_dir(spark, "full_refresh")
    wh = Warehouse(spark, f"{root}/warehouse")
    return loading.full_refresh(wh, inputs.records, inputs.payloads, inputs.zones,
                                 f"{root}/raw", min_rows)


def incremental_daily_load(spark: SparkSession, data_dir: str,
                           day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Load one local day into the facts, replacing only that day; return its trip facts."""
    inputs = Inputs(spark, data_dir)
    wh = _warehouse(spark, "incremental_daily_load")
    return loading.load_day(wh, inputs.records, inputs.payloads, day)


def upsert_trip_facts(spark: SparkSession, data_dir: str, window: str = "7 days") -> DataFrame:
    """Merge trip records batch by batch of delivery time into the stored facts."""
    inputs = Inputs(spark, data_dir)
    wh = _warehouse(spark, "upsert_trip_facts")
    loading.merge_trip_deliveries(wh, inputs.records, window)
    return wh.read("taxi_facts").select("record_id", *[c for c in TRIP_FACT_COLUMNS
                                                       if c != "record_id"])


def upsert_weather_facts(spark: SparkSession, data_dir: str, window: str = "7 days") -> DataFrame:
    """Merge payloads batch by batch of fetch time into weather facts keyed by report time."""
    inputs = Inputs(spark, data_dir)
    wh = _warehouse(spark, "upsert_weather_facts")
    payloads = inputs.payloads
    windows = (payloads.select(F.window("fetched_at", window).alias("w")).distinct()
               .orderBy("w.start").collect())
    for w in windows:
        batch = loading.in_window(payloads, "fetched_at", w["w"]["start"], w["w"]["end"])
        loading.merge_weather_batch(wh, batch)
    return wh.read("weather_facts").select(*WEATHER_FACT_COLUMNS)


def write_trip_weather_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip-weather pairs partitioned by local pickup date; return them read back."""
    inputs = Inputs(spark, data_dir)
    wh = _warehouse(spark, "write_trip_weather_by_day")
    trips = loading.write_trip_facts(wh, inputs.records)
    out = loading.trip_weather_by_day(wh, trips, inputs.weather_facts())
    return out.select("pickup_date", "record_id", "ride_id",
                      *[c for c in TRIP_FACT_COLUMNS if c not in ("record_id", "ride_id")],
                      *WEATHER_FACT_COLUMNS)


def backfill_months(spark: SparkSession, data_dir: str, first_month: str = "2021-10", last_month: str = "2022-03",
                    station: str = CITY_STATION) -> DataFrame:
    """Load monthly trip files with a station's weather, each month gated on its own; one row for each month."""
    inputs = Inputs(spark, data_dir)
    first, last = (dt.date.fromisoformat(f"{m}-01") for m in (first_month, last_month))
    return periodic.backfill_months(_warehouse(spark, "backfill_months"), inputs.monthly_records,
                                    inputs.station_payloads.where(F.col("station") == station), first, last)


def morning_load(spark: SparkSession, data_dir: str, station: str = CITY_STATION) -> DataFrame:
    """Load all deliveries as the 7 am runs would have; new rows by run and by day of the fact."""
    inputs = Inputs(spark, data_dir)
    return periodic.morning_load(_warehouse(spark, "morning_load"), inputs.monthly_records,
                                 inputs.station_payloads.where(F.col("station") == station))


def extend_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the instants of each month in turn; the time dimension, with the month that added each instant."""
    inputs = Inputs(spark, data_dir)
    wh = _warehouse(spark, "extend_time_dimension")
    trips = inputs.monthly_records
    payloads = inputs.station_payloads.withColumn("file_month", F.trunc("obs_date", "month"))
    for (month,) in trips.select("file_month").distinct().orderBy("file_month").collect():
        instants = model.staged_instants(trips.where(F.col("file_month") == month),
                                         staged_reports(payloads.where(F.col("file_month") == month)))
        time_table.extend(wh, instants.withColumn("added_with", F.lit(month)))
    return wh.read("time_table")


def stored_trip_weather_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trip-weather view; the pickup times that each report matches, with their trips."""
    inputs = Inputs(spark, data_dir)
    wh = _warehouse(spark, "stored_trip_weather_view")
    loading.write_trip_facts(wh, inputs.records)
    loading.write_weather_facts(wh, inputs.payloads)
    stored_view.store_trip_weather_view(wh)
    return stored_view.stored_intervals(wh)


def trips_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the stored calendar fields of its pickup and drop-off."""
    inputs = Inputs(spark, data_dir)
    wh = _warehouse(spark, "trips_with_calendar")
    time_table.store_for_joins(wh, inputs.trip_facts(), model.time_dimension(inputs.records, inputs.payloads))
    fields = [f"{end}_{c}" for end in ("pickup", "dropoff") for c in ("timestamp", *time_table.FIELDS)]
    return time_table.with_calendar(wh).select("record_id", *fields)
