"""Data-quality checks: the staging gate and the declared-key audits.

A check is a query returning one number where 0 passes. The gate runs
three staging checks in order and raises on the first failure before any
table is replaced. The key audits verify what the star schema declares but
Parquet tables do not enforce: required columns, unique keys and
references to the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.plans.model import amounts_valid
from cabcast.schema import STAGING_WEATHER_FIELDS

TRIP_REQUIRED_SOURCE = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
                        "PULocationID", "DOLocationID"]

GATE_COLUMNS = "check_no int, check_name string, observed bigint, passed boolean"


class QualityCheckFailed(RuntimeError):
    def __init__(self, check_no: int, check_name: str, observed: int):
        super().__init__(f"quality check {check_no} ({check_name}) failed: observed {observed}")
        self.check_no = check_no
        self.check_name = check_name
        self.observed = observed


def gate_checks(staged_trips: DataFrame, staged_reports: DataFrame,
                min_rows: int = 744) -> DataFrame:
    """The three staging checks, one aggregate per table.

    1 temperature_range: reports above 100 or below -100 (bounds and nulls pass).
    2 trip_distance: trips with a negative distance (zero and null pass).
    3 weather_volume: 1 if fewer than ``min_rows`` reports, repeats counted.
    """
    temperature = staged_reports.agg(
        F.count_if((F.col("temp") > 100) | (F.col("temp") < -100)).alias("observed"))
    distance = staged_trips.agg(F.count_if(F.col("trip_distance") < 0).alias("observed"))
    volume = staged_reports.agg((F.count("*") < F.lit(min_rows)).alias("observed"))

    def row(df, no, name):
        return df.select(F.lit(no).alias("check_no"), F.lit(name).alias("check_name"),
                         F.col("observed").cast("bigint").alias("observed"))

    out = (row(temperature, 1, "temperature_range")
           .unionByName(row(distance, 2, "trip_distance"))
           .unionByName(row(volume, 3, "weather_volume")))
    return out.select("check_no", "check_name", "observed",
                      (F.col("observed") == 0).alias("passed"))


def enforce(checks: DataFrame) -> DataFrame:
    """Raise on the lowest-numbered failing check; return the checks otherwise.

    Collects three rows, one per check.
    """
    rows = sorted(checks.collect(), key=lambda r: r["check_no"])
    for r in rows:
        if not r["passed"]:
            raise QualityCheckFailed(r["check_no"], r["check_name"], r["observed"])
    return checks.sparkSession.createDataFrame([tuple(r) for r in rows], GATE_COLUMNS)


def required_values(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Missing values in every required column, over the rows that would become facts.

    A NaN or an empty string is a value.
    """
    trips = records.where(amounts_valid()).agg(*[
        F.count_if(F.col(c).isNull()).alias(c) for c in TRIP_REQUIRED_SOURCE])
    weather = reports.agg(*[
        F.count_if(F.col(c).isNull()).alias(c) for c in STAGING_WEATHER_FIELDS])

    def long(df, table, cols):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_count")) for c in cols])).alias("r")
        ).select("r.*")

    out = long(trips, "taxi_facts", TRIP_REQUIRED_SOURCE).unionByName(
        long(weather, "weather_facts", STAGING_WEATHER_FIELDS))
    return out.select("*", (F.col("null_count") == 0).alias("passed"))


def key_audit(df: DataFrame, table: str, key: str) -> DataFrame:
    """Repeated key values, the rows beyond the first, and null keys.

    Per-key counts combine on the map side; the second aggregate sees one
    row per distinct key.
    """
    per_key = df.groupBy(key).agg(F.count("*").alias("n"))
    agg = per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n") - 1)),
                   F.lit(0)).alias("extra_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"))
    return agg.select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.col("repeated_keys").cast("bigint"), F.col("extra_rows").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        ((F.col("repeated_keys") == 0) & (F.col("extra_rows") == 0)
         & (F.col("null_keys") == 0)).alias("passed"))


def reference_audit(children: list[tuple[DataFrame, dict[str, tuple[str, str]]]], parents: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct values of each reference that its parent lacks.

    ``children`` names the references of each child table, by column:
    ``(child, parent)``; ``parents`` has a table of one column for each
    parent. Times and whole numbers are compared as numbers. Each child is
    read once, whatever number of references it has, and is reduced to its
    distinct values before they are looked up. Nulls are not looked up.
    """
    def number(df: DataFrame, column: str) -> Column:
        is_time = df.schema[column].dataType.typeName() == "timestamp"
        return F.unix_micros(column) if is_time else F.col(column).cast("long")

    values, names = None, []
    for df, references in children:
        names += references.values()
        each = df.select(F.explode(F.array(*[
            F.struct(F.lit(child).alias("child"), F.lit(parent).alias("parent"), number(df, column).alias("value"))
            for column, (child, parent) in references.items()])).alias("r")).select("r.*").where("value is not null")
        values = each if values is None else values.unionByName(each)
    known = None
    for name, df in parents.items():
        some = df.select(F.lit(name).alias("parent"), number(df, df.columns[0]).alias("value")).distinct()
        known = some if known is None else known.unionByName(some)
    orphans = (values.groupBy("child", "parent", "value").agg(F.count("*").alias("rows")).join(known, ["parent", "value"], "left_anti")
               .groupBy("child", "parent").agg(F.sum("rows").alias("orphan_rows"), F.count("*").alias("orphan_values")))
    every = values.sparkSession.createDataFrame(names, "child string, parent string")
    return (every.join(orphans, ["child", "parent"], "left").na.fill(0, ["orphan_rows", "orphan_values"])
            .withColumn("passed", F.col("orphan_rows") == 0))
