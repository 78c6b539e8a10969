"""Steps that the text operators share: words, saved tables, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.session import prepare, run_dir

#: White space that ends a word: space and the controls from tab to carriage return.
BREAKS = " \t\n\x0b\x0c\r"
BREAK = r"[\x20\x09-\x0D]"
NOT_BREAK = r"[^\x20\x09-\x0D]"


def saved(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage, so later readers neither recompute the rows nor lose
    them with an executor.
    """
    spark = prepare(df.sparkSession)
    path = run_dir(spark, step)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(BREAKS))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, BREAK + "+"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def in_parts(batches: Iterator[pa.Array], rows: int) -> Iterator[pa.Array]:
    """Batches cut to at most so many rows, so that a task holds few results at a time."""
    for batch in batches:
        for i in range(0, max(1, len(batch)), rows):
            yield batch.slice(i, rows)


def same(left: Column, right: Column) -> Column:
    """Equality under which nulls are equal."""
    return left.eqNullSafe(right)


class Slices:
    """Running totals over groups of any size, without one task per group.

    Rows of a group are put in order of ``order``, a hash, and dealt into
    slices by its leading bits. A slice's start is the sum of the slices
    before it, so only the rows within a slice are sorted together.
    """

    BITS = 12

    def __init__(self, group: str, order: str, value: str):
        self.group, self.order, self.value = group, order, value

    @property
    def slice(self) -> Column:
        return F.shiftrightunsigned(F.col(self.order), 64 - self.BITS)

    def sums(self, rows: DataFrame) -> DataFrame:
        """One row for each group and slice: ``group``, ``slice``, ``total``."""
        return (rows.groupBy(F.col(self.group).alias("group"), self.slice.alias("slice"))
                .agg(F.sum(self.value).alias("total")))

    def before(self, rows: DataFrame, sums: DataFrame, ties: list[str]) -> DataFrame:
        """``rows`` with ``before``: the group's total over the rows that precede each."""
        # A key in a struct is equal to itself even if it is null, so join and window share one shuffle.
        key = F.struct(F.col("group").alias("value"))
        up_to = Window.partitionBy("group").orderBy("slice")
        starts = sums.select(key.alias("slice_group"), F.col("slice").alias("slice_at"),
                             (F.sum("total").over(up_to) - F.col("total")).alias("slice_start"))
        inside = Window.partitionBy("row_group", "row_slice").orderBy(self.order, *ties).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        cut = rows.withColumns({"row_group": F.struct(F.col(self.group).alias("value")), "row_slice": self.slice})
        return (cut.join(starts, (F.col("row_group") == F.col("slice_group")) & (F.col("row_slice") == F.col("slice_at")))
                .withColumn("before", F.col("slice_start") + F.sum(self.value).over(inside) - F.col(self.value))
                .drop("row_group", "row_slice", "slice_group", "slice_at", "slice_start"))
