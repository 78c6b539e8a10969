"""Gaps and islands: group consecutive rows into runs.

A row starts a new run when ``breaks`` is true for it; a running sum of
starts numbers the runs. The window is partitioned by ``keys`` (such as a
station), so only one key's ordered rows meet in a task, and the rows are
already reduced to one per instant or clock hour, a count bounded by the
time span rather than the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous(col: str, order: str, keys: list[str] | None = None) -> Column:
    return F.lag(col).over(Window.partitionBy(*(keys or [])).orderBy(order))


def number_runs(df: DataFrame, order: str, breaks: Column, keys: list[str] | None = None,
                run_col: str = "run") -> DataFrame:
    """Add ``run_col``: the number of run starts up to and including each row."""
    w = (Window.partitionBy(*(keys or [])).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    started = df.withColumn("_start", F.when(breaks, 1).otherwise(0))
    return started.withColumn(run_col, F.sum("_start").over(w)).drop("_start")


def consecutive_runs(df: DataFrame, index: str, keys: list[str] | None = None,
                     run_col: str = "run") -> DataFrame:
    """Group rows whose integer ``index`` values are consecutive.

    ``index - row_number`` is constant within a run of consecutive values.
    """
    w = Window.partitionBy(*(keys or [])).orderBy(index)
    return df.withColumn(run_col, F.col(index) - F.row_number().over(w))
