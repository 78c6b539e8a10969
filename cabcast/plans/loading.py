"""Pipelines over the warehouse: full refresh, daily loads and merges by key.

* ``full_refresh`` lands the raw inputs, stages them, runs the quality gate
  on the staged data, and writes the six tables and the trip-weather view as
  a new release. Readers keep the earlier tables until all are written.
* ``load_day`` replaces one local day's partitions of the facts (dynamic
  partition overwrite), giving new trips ids above every stored id, and
  adds the day's new instants to the time dimension. A rerun of a day
  replaces the same partitions, so nothing doubles.
* ``merge_trip_batch`` and ``merge_weather_batch`` fold a batch into the
  stored facts by key, rewriting only the day partitions the batch touches.
  Each merge is materialised as a table of its own before it overwrites
  the partitions it read.
* New ride ids start above the largest id ever issued, which a small table
  of id marks records per write, so no load scans the fact table for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.timeops import epoch_to_instant, local_date
from cabcast.plans import model, quality, time_table
from cabcast.plans.ledger import Ledger
from cabcast.plans.stored_view import store_trip_weather_view
from cabcast.plans.warehouse import STAR_TABLES, Warehouse, with_pickup_date, with_report_date
from cabcast.schema import (
    STAGING_WEATHER_FIELDS,
    TRIP_FACT_COLUMNS,
    WEATHER_FACT_COLUMNS,
    WEATHER_TIE_ORDER,
)
from cabcast.sources import landing
from cabcast.sources.weather import staged_reports

TRIP_FACT_LAYOUT = {"partition_by": ["pickup_date"], "sort_by": ["pickup_timestamp"]}
WEATHER_FACT_LAYOUT = {"partition_by": ["report_date"], "sort_by": ["time_column"]}


def _write_trip_facts(wh: Warehouse, facts: DataFrame) -> None:
    wh.replace("taxi_facts", with_pickup_date(facts), **TRIP_FACT_LAYOUT)


def _write_weather_facts(wh: Warehouse, facts: DataFrame) -> None:
    wh.replace("weather_facts", with_report_date(facts), **WEATHER_FACT_LAYOUT)


def write_trip_facts(wh: Warehouse, records: DataFrame) -> DataFrame:
    """Write ``taxi_facts`` and ``quarantine_taxi``; return the stored facts.

    ``ride_id`` comes from ``monotonically_increasing_id`` and is fixed by
    writing the rows once. As in every load, the ids are marked as issued
    before any fact carries them, so none is issued again after a stop.
    """
    base = wh.id_base()
    facts = frozen(wh, model.trip_facts(
        records, ride_id=F.lit(base + 1) + F.monotonically_increasing_id()), "_build_trips")
    wh.mark_ids("build", facts)
    _write_trip_facts(wh, facts)
    wh.replace("quarantine_taxi", model.trip_fact_rejects(records))
    return wh.read("taxi_facts").select(*TRIP_FACT_COLUMNS)


def write_weather_facts(wh: Warehouse, payloads: DataFrame) -> DataFrame:
    """Write ``weather_facts`` and ``quarantine_weather``; return the stored facts."""
    _write_weather_facts(wh, model.weather_facts(payloads))
    wh.replace("quarantine_weather", model.weather_fact_rejects(payloads))
    return wh.read("weather_facts").select(*WEATHER_FACT_COLUMNS)


def write_time_dimension(wh: Warehouse, records: DataFrame, payloads: DataFrame) -> DataFrame:
    wh.replace("time_table", model.time_dimension(records, payloads), sort_by=["time_column"])
    return wh.read("time_table")


def write_zone_dimension(wh: Warehouse, zones: DataFrame) -> DataFrame:
    wh.replace("taxi_locations", model.zone_dimension(zones), files=1)
    return wh.read("taxi_locations")


def full_refresh(wh: Warehouse, records: DataFrame, payloads: DataFrame, zones: DataFrame,
                 raw_root: str, min_rows: int = 744,
                 month: tuple[int, int] = (2021, 1)) -> DataFrame:
    """Land, stage, gate, then rebuild the star schema; report each table's rows.

    Raises ``quality.QualityCheckFailed`` (naming the check and its value)
    before any table is written. All new tables replace the earlier ones at
    once, so a refresh that fails or is stopped at any step changes nothing.
    """
    spark = wh.spark
    trips_path = landing.land_trip_month(records, raw_root, *month, file_month=month)
    obs_dates = payloads.agg(F.min("obs_date").alias("a"), F.max("obs_date").alias("b")).first()
    if obs_dates["a"] is not None:
        landing.land_weather_days(payloads, raw_root, obs_dates["a"], obs_dates["b"])
    zones_path = landing.land_zone_lookup(zones, raw_root)

    staged_trips = landing.read_trip_csv(spark, trips_path)
    staged_weather = staged_reports(payloads)
    quality.enforce(quality.gate_checks(staged_trips, staged_weather, min_rows))

    new = wh.new_release()
    new.replace("staging_taxi", staged_trips)
    new.replace("staging_weather", staged_weather)
    zone_text = landing.read_zone_text(spark, zones_path)
    new.replace("taxi_locations", zone_text.select(
        F.col("location_id").cast("smallint").alias("location_id"), "borough", "zone",
        "service_zone"), files=1)
    write_time_dimension(new, records, payloads)
    # Nobody reads a release before it is published, so its ids can be marked after they are written.
    _write_trip_facts(new, model.trip_facts(records))
    new.mark_ids("build", new.read("taxi_facts"))
    new.replace("quarantine_taxi", model.trip_fact_rejects(records))
    write_weather_facts(new, payloads)
    store_trip_weather_view(new)
    wh.publish(new)
    counts = None
    for t in STAR_TABLES:
        one = wh.read(t).agg(F.count("*").cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def frozen(wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as a table of its own so a later overwrite cannot read itself."""
    wh.replace(name, df)
    return wh.read(name)


def load_day(wh: Warehouse, records: DataFrame, payloads: DataFrame, day: dt.date,
             min_rows: int = 0) -> DataFrame:
    """Load local day ``day`` of trips and reports into the facts; return the day's facts.

    Trips are those whose wall-clock pickup falls on the day; reports those
    whose instant falls on it in New York. The day is checked with the
    staging gate first. ``ride_id`` values are new and above every stored id.
    """
    day_trips = records.where(F.to_date("tpep_pickup_datetime") == F.lit(day))
    reports = staged_reports(payloads)
    day_reports = reports.where(
        local_date(epoch_to_instant(F.col("valid_time_gmt"))) == F.lit(day))
    quality.enforce(quality.gate_checks(day_trips, day_reports, min_rows))

    loaded = wh.spark.range(1).select(*[F.lit(day).alias(c) for c in ("load_date", "pickup_date", "report_date")])
    wh.replace_partitions("staging_taxi_days", day_trips.withColumn("load_date", F.lit(day)),
                          ["load_date"], also=loaded)
    wh.replace_partitions("staging_weather_days", day_reports.withColumn("load_date", F.lit(day)),
                          ["load_date"], also=loaded)

    base = wh.id_base()
    facts = model.trip_facts(day_trips, ride_id=F.lit(base + 1) + F.monotonically_increasing_id())
    facts = frozen(wh, with_pickup_date(facts), "_load_day_trips")
    wh.mark_ids(f"day={day.isoformat()}", facts)
    wh.replace_partitions("taxi_facts", facts, **TRIP_FACT_LAYOUT, also=loaded)
    weather = with_report_date(model.weather_fact_columns(
        day_reports.where(model.complete_report())))
    wh.replace_partitions("weather_facts", weather, **WEATHER_FACT_LAYOUT, also=loaded)

    time_table.extend(wh, model.staged_instants(day_trips, day_reports))
    return (wh.read("taxi_facts").where(F.col("pickup_date") == F.lit(day))
            .select(*TRIP_FACT_COLUMNS))


def trip_batch(batch: DataFrame) -> DataFrame:
    """One row per record of a batch of deliveries, as trip fact columns, with ``_passes``."""
    one = batch.dropDuplicates(["record_id"]).withColumn("_passes", model.amounts_valid())
    return model.trip_fact_columns(one, ride_id=F.lit(None).cast("bigint"), extra=["_passes"])


def _fingerprint() -> Column:
    """A hash of all that a trip fact says but its ride id, by which copies are told from changed deliveries."""
    said = [c for c in TRIP_FACT_COLUMNS if c != "ride_id"]
    return F.xxhash64(*said, *[F.col(c).isNull() for c in said])


def merge_trip_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Merge a batch of trip records into ``taxi_facts`` by ``record_id``.

    An unseen passing record is inserted with a new id; a seen record is
    replaced by the later delivery and keeps its id; a later delivery that
    fails removes it. Only the pickup dates present in the batch are read.
    New trips are appended, and only dates with a trip that a delivery
    changes or removes are rewritten: copies of a record are usually equal.
    """
    incoming = with_pickup_date(trip_batch(batch))
    dates = with_pickup_date(model.trip_fact_columns(batch)).select("pickup_date").distinct()
    if not wh.exists("taxi_facts"):
        empty = with_pickup_date(model.trip_facts(batch.where(F.lit(False))))
        wh.replace("taxi_facts", empty, **TRIP_FACT_LAYOUT)
    stored = wh.read("taxi_facts")
    known = (stored.join(F.broadcast(dates), "pickup_date", "left_semi")
             .select("record_id", F.col("ride_id").alias("_stored_id"),
                     F.col("pickup_date").alias("_stored_date"), _fingerprint().alias("_stored_as")))
    base = wh.id_base()
    new_id = F.lit(base + 1) + F.monotonically_increasing_id()
    is_new = F.col("_stored_date").isNull()
    changed = ~is_new & (~F.col("_passes") | (F.col("_stored_as") != _fingerprint()))
    merged = (incoming.join(known, "record_id", "left").where((is_new & F.col("_passes")) | changed)
              .withColumn("ride_id", F.when(is_new, new_id).otherwise(F.col("_stored_id"))))
    merged = frozen(wh, merged.drop("_stored_id", "_stored_as"), "_merge_trips")
    new = merged.where(is_new)
    wh.mark_ids(f"merge={base}", new)

    changes = merged.where(~is_new)
    if not changes.isEmpty():
        rewritten = changes.select(F.explode(F.array("pickup_date", "_stored_date")).alias("pickup_date")).distinct()
        left = (stored.join(F.broadcast(rewritten), "pickup_date", "left_semi")
                .join(changes, "record_id", "left_anti"))
        after = left.unionByName(changes.where("_passes").select(*left.columns))
        wh.replace_partitions("taxi_facts", frozen(wh, after, "_merge_changes"), **TRIP_FACT_LAYOUT, also=rewritten)
    wh.append("taxi_facts", new.sortWithinPartitions("pickup_date", "pickup_timestamp"))


def merge_trip_deliveries(wh: Warehouse, records: DataFrame, window: str = "7 days") -> None:
    """Merge records batch by batch of delivery time, going on after the last batch that was merged.

    A batch that was stopped midway is merged again, which changes nothing
    that it had done.
    """
    merged = Ledger(wh.spark, f"{wh.root}/_merged_deliveries")
    last = merged.last()
    for start, end in delivery_windows(records, window):
        if last is None or start.isoformat() >= last[0]:
            merge_trip_batch(wh, in_window(records, "delivered_at", start, end))
            merged.finish(end.isoformat())


def _latest_then_smallest(facts: DataFrame) -> DataFrame:
    """Per instant: latest ``fetched_at`` wins, then the smallest fields in tie order.

    A per-key aggregate over (fetched_at, fields): ``max`` of fetched_at,
    then ``min`` of the fields among rows at that fetch. Done as one
    aggregate of a struct ordered so that ``min`` picks the winner.
    """
    keyed = facts.select(
        "time_column",
        F.struct((-F.unix_micros("fetched_at")).alias("_neg_fetch"),
                 *WEATHER_TIE_ORDER, "fetched_at").alias("_k"))
    best = keyed.groupBy("time_column").agg(F.min("_k").alias("_k"))
    return best.select("time_column", *[F.col("_k")[c].alias(c) for c in WEATHER_TIE_ORDER],
                       F.col("_k")["fetched_at"].alias("fetched_at"))


def weather_candidates(payloads: DataFrame) -> DataFrame:
    """Complete reports renamed to weather fact columns, with their payload's fetch time."""
    reports = (payloads.select("fetched_at", F.explode("observations").alias("o"))
               .select("fetched_at", *[F.col("o")[f].alias(f) for f in STAGING_WEATHER_FIELDS])
               .where(model.complete_report()))
    return reports.select(
        epoch_to_instant(F.col("valid_time_gmt")).alias("time_column"),
        *[F.col(src).alias(dst) for src, dst in model.WEATHER_FACT_NAMES.items()],
        "fetched_at")


def current_weather(payloads: DataFrame) -> DataFrame:
    """One row per report instant: the latest fetch's report, smallest fields on ties."""
    return _latest_then_smallest(weather_candidates(payloads))


def merge_weather_batch(wh: Warehouse, payloads: DataFrame, table: str = "weather_facts") -> None:
    """Merge a batch of payloads into ``table`` keyed by report instant.

    The stored row and the batch's candidates compete under the same rule
    (latest fetch, then smallest fields), so replaying a payload changes
    nothing. Only the local dates present in the batch are rewritten.
    """
    incoming = with_report_date(current_weather(payloads))
    if not wh.exists(table):
        wh.replace(table, incoming.where(F.lit(False)), **WEATHER_FACT_LAYOUT)
    stored = wh.read(table)
    dates = incoming.select("report_date").distinct()
    touched = stored.join(F.broadcast(dates), "report_date", "left_semi")
    both = touched.unionByName(incoming.select(*stored.columns))
    merged = with_report_date(_latest_then_smallest(both))
    merged = frozen(wh, merged, f"_merge_{table}")
    wh.replace_partitions(table, merged, **WEATHER_FACT_LAYOUT)


def trip_weather_by_day(wh: Warehouse, trips: DataFrame, weather: DataFrame,
                        table: str = "trip_weather_by_day") -> DataFrame:
    """Materialise the trip-weather pairs partitioned by local pickup date.

    Rewriting a set of dates replaces only their partitions.
    """
    matched = model.trip_weather(trips.select(*TRIP_FACT_COLUMNS), weather)
    rows = matched.select(local_date(F.col("pickup_timestamp")).alias("pickup_date"),
                          "record_id", "ride_id",
                          *[c for c in matched.columns if c not in ("record_id", "ride_id")])
    wh.replace_partitions(table, rows, ["pickup_date"], ["pickup_timestamp"],
                          also=with_pickup_date(trips.select("pickup_timestamp")).select("pickup_date"))
    return wh.read(table)


def delivery_windows(records: DataFrame, window: str = "7 days") -> list[tuple]:
    """The (start, end) delivery windows holding records, in time order.

    Collects one row per window, a count bounded by the time span.
    """
    w = records.select(F.window("delivered_at", window).alias("w")).distinct()
    return [(r["w"]["start"], r["w"]["end"]) for r in w.orderBy("w.start").collect()]


def in_window(df: DataFrame, col: str, start, end) -> DataFrame:
    return df.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))

