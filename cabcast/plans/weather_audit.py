"""Audits of the station's reports: repeats, daily volume, gaps and rain spells,
and the hour-by-hour view of rides against the hour's own reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.timeops import (
    epoch_to_instant,
    instant_to_local,
    local_date,
    local_hour_start,
    local_to_instant,
)
from cabcast.operators.runs import consecutive_runs, number_runs, previous
from cabcast.plans.model import complete_report, weather_fact_columns
from cabcast.schema import STAGING_WEATHER_FIELDS, WEATHER_TIE_ORDER
from cabcast.sources.weather import flatten_reports, staged_reports

DEFAULT_PERIOD = (dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1))
SPELL_GAP_SECONDS = 7200


def duplicate_observations(payloads: DataFrame) -> DataFrame:
    """Report times held by several reports: copies, distinct versions, payloads."""
    reports = flatten_reports(payloads, keep=["obs_date", "fetched_at"])
    reports = reports.where(F.col("valid_time_gmt").isNotNull())
    grouped = reports.groupBy("valid_time_gmt").agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct(*STAGING_WEATHER_FIELDS)).alias("versions"),
        F.count_distinct(F.struct("obs_date", "fetched_at")).alias("payloads"))
    return grouped.where(F.col("copies") > 1).select(
        "valid_time_gmt", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"),
        F.col("payloads").cast("bigint"))


def _date_spine(spark, start: dt.date, end: dt.date, name: str) -> DataFrame:
    """One row per date of the inclusive range; none for a reversed range."""
    one = spark.range(1)
    if start > end:
        return one.select(F.lit(None).cast("date").alias(name)).where(F.lit(False))
    return one.select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def _hour_spine(spark, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Instants starting each local clock hour of the half-open local period."""
    one = spark.range(1).select(
        local_to_instant(F.lit(start).cast("timestamp_ntz")).alias("s"),
        local_to_instant(F.lit(end).cast("timestamp_ntz")).alias("e"))
    one = one.where(F.col("s") < F.col("e"))
    return one.select(F.explode(F.sequence(
        "s", F.col("e") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))


def volume_by_day(payloads: DataFrame, start: dt.date = dt.date(2021, 1, 1),
                  end: dt.date = dt.date(2021, 1, 31)) -> DataFrame:
    """Per local date of the report instant: reports, distinct times and hours covered.

    Duplicates raise the report count without covering an hour, which is how
    a volume check counting rows can miss gaps.
    """
    reports = staged_reports(payloads).where(F.col("valid_time_gmt").isNotNull())
    t = epoch_to_instant(F.col("valid_time_gmt"))
    per_day = (reports.select(local_date(t).alias("local_date"),
                              F.col("valid_time_gmt"), local_hour_start(t).alias("h"))
               .groupBy("local_date").agg(
                   F.count("*").alias("reports"),
                   F.count_distinct("valid_time_gmt").alias("distinct_times"),
                   F.count_distinct("h").alias("hours_covered")))
    days = _date_spine(payloads.sparkSession, start, end, "local_date")
    out = days.join(per_day, "local_date", "left")
    covered = F.coalesce(F.col("hours_covered"), F.lit(0)).cast("int")
    return out.select(
        "local_date", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        F.coalesce("distinct_times", F.lit(0)).cast("bigint").alias("distinct_times"),
        covered.alias("hours_covered"), (F.lit(24) - covered).cast("int").alias("missing_hours"))


def gaps(payloads: DataFrame, start: dt.datetime = DEFAULT_PERIOD[0],
         end: dt.datetime = DEFAULT_PERIOD[1]) -> DataFrame:
    """Runs of local clock hours of the period without any report, complete or not."""
    reports = staged_reports(payloads).where(F.col("valid_time_gmt").isNotNull())
    covered = reports.select(
        local_hour_start(epoch_to_instant(F.col("valid_time_gmt"))).alias("hour_start")).distinct()
    hours = _hour_spine(payloads.sparkSession, start, end)
    empty = hours.join(covered, "hour_start", "left_anti")
    indexed = empty.withColumn("i", (F.unix_seconds("hour_start") / 3600).cast("bigint"))
    runs = consecutive_runs(indexed, "i")
    return runs.groupBy("run").agg(
        F.min("hour_start").alias("gap_start"),
        (F.max("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        F.count("*").cast("int").alias("missing_hours")).drop("run")


def spells(payloads: DataFrame, max_gap_seconds: int = SPELL_GAP_SECONDS) -> DataFrame:
    """Spells of rain: maximal runs of wet instants, each at most ``max_gap`` after the last.

    Complete reports are reduced to one row per (station, instant); an
    instant is wet if any of its reports measured precipitation.
    """
    reports = flatten_reports(payloads, keep=["station"]).where(complete_report())
    instants = reports.groupBy("station", "valid_time_gmt").agg(
        F.max("precip_hrly").alias("max_precip"))
    instants = instants.withColumn("wet", F.col("max_precip") > 0)
    prev_t = previous("valid_time_gmt", "valid_time_gmt", ["station"])
    prev_wet = previous("wet", "valid_time_gmt", ["station"])
    breaks = F.col("wet") & (prev_t.isNull() | ~prev_wet
                             | (F.col("valid_time_gmt") - prev_t > max_gap_seconds))
    numbered = number_runs(instants, "valid_time_gmt", breaks, ["station"], "spell")
    wet = numbered.where("wet")
    return wet.groupBy("station", "spell").agg(
        epoch_to_instant(F.min("valid_time_gmt")).alias("spell_start"),
        epoch_to_instant(F.max("valid_time_gmt")).alias("spell_end"),
        F.count("*").cast("int").alias("reports"),
        F.max("max_precip").alias("max_precip")).drop("station", "spell")


def hourly_weather(payloads: DataFrame, start: dt.datetime = DEFAULT_PERIOD[0], end: dt.datetime = DEFAULT_PERIOD[1]) -> DataFrame:
    """One row per local clock hour with its own complete reports; hours without any have none and no ``wet``."""
    reports = staged_reports(payloads).where(complete_report())
    t = epoch_to_instant(F.col("valid_time_gmt"))
    weather = (reports.select(local_hour_start(t).alias("hour_start"), "valid_time_gmt",
                              "precip_hrly")
               .groupBy("hour_start").agg(
                   F.count_distinct("valid_time_gmt").alias("reports"),
                   F.max("precip_hrly").alias("max_precip")))
    return _hour_spine(payloads.sparkSession, start, end).join(weather, "hour_start", "left").select(
        "hour_start", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        "max_precip", (F.col("max_precip") > 0).alias("wet"))


def hourly_rides_and_weather(trips: DataFrame, payloads: DataFrame,
                             start: dt.datetime = DEFAULT_PERIOD[0],
                             end: dt.datetime = DEFAULT_PERIOD[1]) -> DataFrame:
    """One row per local clock hour: its pickups and its own complete reports.

    ``trips`` are trip records with valid amounts. Rain is judged per hour
    from the hour's own reports, and hours without rides count with 0.
    Both sides are reduced to one row per hour before meeting the hour
    spine, so the trips are only aggregated, never joined row by row.
    """
    pickup = local_to_instant(F.col("tpep_pickup_datetime"))
    rides = (trips.select(local_hour_start(pickup).alias("hour_start"))
             .groupBy("hour_start").agg(F.count("*").alias("rides")))
    return hourly_weather(payloads, start, end).join(rides, "hour_start", "left").select(
        "hour_start", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"), "reports", "max_precip", "wet")


def corrected_reports(payloads: DataFrame) -> DataFrame:
    """Every fetched version of each report, with the one that a merge by report time keeps.

    A version is a fetch time with the nine staging fields. ``kept`` goes to
    the latest complete fetch, then to the smallest fields; ``readings``
    counts the distinct field values at the instant, so above 1 there was a
    correction.
    """
    renamed = weather_fact_columns(flatten_reports(payloads, keep=["fetched_at"]).where("valid_time_gmt is not null"), extra=["fetched_at"])
    versions = renamed.distinct()
    complete = F.lit(True)
    for c in WEATHER_TIE_ORDER:
        complete = complete & F.col(c).isNotNull()
    rank = F.struct((-F.unix_micros("fetched_at")).alias("age"), *WEATHER_TIE_ORDER)
    # Fields are compared as a struct, in which nulls are equal.
    at_instant = versions.groupBy(F.col("time_column").alias("instant")).agg(
        F.min(F.when(complete, rank)).alias("best"), F.size(F.collect_set(F.struct(*WEATHER_TIE_ORDER))).cast("long").alias("readings"))
    return versions.join(at_instant, F.col("time_column") == F.col("instant")).select(
        "time_column", "fetched_at", *WEATHER_TIE_ORDER, F.coalesce(complete & (rank == F.col("best")), F.lit(False)).alias("kept"), "readings")


def station_agreement(payloads: DataFrame) -> DataFrame:
    """For each pair of stations, how often both, one or none of them was wet in the hours that both report.

    Hours are those of the instants, so the hour that local clocks repeat is two.
    """
    wet = (flatten_reports(payloads, keep=["station"]).where(complete_report())
           .groupBy("station", F.floor(F.col("valid_time_gmt") / 3600).alias("hour_no"))
           .agg((F.max("precip_hrly") > 0).alias("wet")))
    a, b = (wet.select("hour_no", F.col("station").alias(f"station_{x}"), F.col("wet").alias(f"wet_{x}")) for x in "ab")
    parts = {"both_wet": F.col("wet_a") & F.col("wet_b"), "only_a_wet": F.col("wet_a") & ~F.col("wet_b"),
             "only_b_wet": ~F.col("wet_a") & F.col("wet_b"), "both_dry": ~F.col("wet_a") & ~F.col("wet_b")}
    counted = (a.join(b, "hour_no").where("station_a < station_b").groupBy("station_a", "station_b")
               .agg(F.count("*").alias("hours"), *[F.count_if(x).alias(name) for name, x in parts.items()]))
    # Stations are few: their codes fit in one array.
    codes = payloads.agg(F.array_sort(F.collect_set("station")).alias("codes"))
    pairs = (codes.select("codes", F.explode("codes").alias("station_a")).select("station_a", F.explode("codes").alias("station_b"))
             .where("station_a < station_b"))
    return pairs.join(counted, ["station_a", "station_b"], "left").na.fill(0, ["hours", *parts])


def rides_around_onset(hourly: DataFrame, before: int = 3, after: int = 6) -> DataFrame:
    """Mean rides in the hours around the start of rain, against the dry hours of the same weekday and time.

    ``hourly`` has a row for each clock hour with ``rides`` and ``wet``. Rain
    starts in a wet hour whose previous hour was dry. Every start counts each
    hour near it that the period and the comparison have.
    """
    local = instant_to_local(F.col("hour_start"))
    hours = hourly.select("hour_start", "rides", "wet", F.dayofweek(local).alias("weekday"), F.hour(local).alias("hour"))
    usual = hours.where("not wet").groupBy("weekday", "hour").agg(F.avg("rides").alias("usual"))
    known = hours.join(usual, ["weekday", "hour"]).select("hour_start", "rides", "usual")
    dry_before = hours.where("not wet").select((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"))
    onsets = hours.where("wet").join(dry_before, "hour_start", "left_semi").select("hour_start")
    offsets = hourly.sparkSession.range(-before, after + 1).select(F.col("id").cast("int").alias("hour_offset"))
    near = onsets.select("hour_start", F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("hour_offset")).select(
        "hour_offset", F.timestamp_seconds(F.unix_seconds("hour_start") + 3600 * F.col("hour_offset")).alias("hour_start"))
    means = near.join(known, "hour_start").groupBy("hour_offset").agg(
        F.count("*").alias("hours"), F.avg("rides").alias("mean_rides"), F.avg("usual").alias("mean_usual"))
    return offsets.join(means, "hour_offset", "left").na.fill(0, ["hours"])
