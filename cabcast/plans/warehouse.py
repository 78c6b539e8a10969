"""The warehouse: staging and star-schema tables written as Parquet catalog tables.

Tables live in their own database whose data sits under a root folder that
every executor can reach. Layout follows how the tables are read:

* ``taxi_facts`` is partitioned by local pickup date and range-partitioned
  on (date, pickup) before writing, so a busy day is spread over several
  tasks and files, and each file is sorted by pickup time;
* ``weather_facts`` is partitioned by local date and sorted by time;
* ``time_table`` is range-partitioned and sorted by time;
* ``taxi_locations`` is small and written as one file.

Day-partitioned tables are replaced a day at a time with dynamic partition
overwrite, so reruns replace rather than add. A full refresh writes all its
tables as a release of their own, which one small write makes the current
one: until then, readers have the earlier tables, whole.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.timeops import local_date
from cabcast.plans.ledger import Ledger

STAR_TABLES = ["staging_taxi", "staging_weather", "taxi_locations", "time_table", "taxi_facts",
               "weather_facts"]
VIEW = "taxi_weather_facts"
ID_MARKS = "_ride_id_marks"


class Warehouse:
    """A database of Parquet tables rooted at ``root``, or its current release if there is one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = Ledger(spark, f"{self.root}/_releases")
        self.use_current()

    def use_current(self) -> None:
        """Turn to the release that was published last."""
        last = self._releases.last()
        self.home = last[0] if last else self.root
        self.database = f"cabcast_{hashlib.sha1(self.home.encode()).hexdigest()[:12]}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.home}/_database'")

    def new_release(self) -> Warehouse:
        """An empty warehouse, for tables that are to replace all of this one's at once."""
        return Warehouse(self.spark, f"{self.root}/release-{uuid.uuid4().hex}")

    def publish(self, release: Warehouse) -> None:
        """Make a release the current one, by a single small write."""
        self._releases.finish(release.root)
        self.use_current()

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.home}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        """The table as stored now.

        The file listing is refreshed first: streaming micro-batches write
        through a session of their own, whose writes the listing cached by
        this session would not see.
        """
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def drop(self, tables: list[str] | None = None) -> None:
        """Drop the view, then the tables, if present (their files are replaced on write)."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name(VIEW)}")
        for t in tables or STAR_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, files: int | None = None) -> None:
        """Replace a table's contents; ``sort_by`` range-partitions and sorts within files."""
        out = df
        if sort_by:
            keys = [*(partition_by or []), *sort_by]
            out = (out.repartitionByRange(files, *keys) if files
                   else out.repartitionByRange(*keys)).sortWithinPartitions(*keys)
        elif files:
            out = out.coalesce(files)
        writer = out.write.mode("overwrite").option("path", self.path(table)).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))

    def replace_partitions(self, table: str, df: DataFrame, partition_by: list[str],
                           sort_by: list[str] | None = None, also: DataFrame | None = None) -> None:
        """Replace only the partitions present in ``df``; create the table if absent.

        ``also`` names further partitions to replace, by their partition
        columns: those without rows in ``df`` become empty. It is small, one
        row for each partition of the write.
        """
        if not self.exists(table):
            self.replace(table, df, partition_by, sort_by)
            return
        columns = self.read(table).columns
        out = df.select(*columns)
        if sort_by:
            keys = [*partition_by, *sort_by]
            out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        # The writing session is the frame's own (a micro-batch has one of its own).
        session = out.sparkSession
        key = "spark.sql.sources.partitionOverwriteMode"
        before = session.conf.get(key)
        session.conf.set(key, "dynamic")
        try:
            out.write.mode("overwrite").insertInto(self.name(table))
        finally:
            session.conf.set(key, before)
        if also is not None:
            emptied = also.select(*partition_by).dropna().distinct().join(
                df.select(*partition_by).distinct(), partition_by, "left_anti")
            nothing = ", ".join(f"CAST(NULL AS {kind})" for c, kind in out.dtypes if c not in partition_by)
            for row in emptied.collect():
                values = ", ".join(f"`{c}` = '{row[c]}'" for c in partition_by)
                session.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({values}) "
                            f"SELECT {nothing} WHERE false")

    def replace_buckets(self, table: str, df: DataFrame, key: str, buckets: int) -> None:
        """Replace a table's contents by one sorted file for each bucket of ``key``.

        Tables with equally many buckets join on their keys without a shuffle.
        """
        (df.repartition(buckets, key).write.mode("overwrite").option("path", self.path(table)).format("parquet")
         .bucketBy(buckets, key).sortBy(key).saveAsTable(self.name(table)))

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Append rows; create the table on first use."""
        if not self.exists(table):
            self.replace(table, df, partition_by)
            return
        df.select(*self.read(table).columns).write.mode("append").insertInto(self.name(table))

    def id_base(self) -> int:
        """The largest ride id ever issued here, or -1; read from the id marks, not the facts.

        Every write that issues ride ids records its largest id under a tag
        (a build, a day, a batch) in a small table, so the next ids start
        above them without scanning the fact table.
        """
        if not self.exists(ID_MARKS):
            return -1
        top = self.read(ID_MARKS).agg(F.max("max_id")).first()[0]
        return -1 if top is None else int(top)

    def mark_ids(self, tag: str, issued: DataFrame) -> None:
        """Record the largest ``ride_id`` of ``issued`` under ``tag`` (replacing an earlier mark)."""
        mark = issued.agg(F.max("ride_id").alias("max_id")).where(F.col("max_id").isNotNull())
        self.replace_partitions(ID_MARKS, mark.withColumn("tag", F.lit(tag)), ["tag"])

    def store_view(self, sql: str) -> DataFrame:
        """Store the trip-weather view in the catalog, where other sessions find it, and return its rows."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(VIEW)} AS {sql}")
        return self.spark.table(self.name(VIEW))


def with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pickup_date", local_date(F.col("pickup_timestamp")))


def with_report_date(weather: DataFrame) -> DataFrame:
    return weather.withColumn("report_date", local_date(F.col("time_column")))
