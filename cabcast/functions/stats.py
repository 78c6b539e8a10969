"""Descriptive statistics over many numeric columns at once.

``describe`` returns one row per column: count, mean, sample standard
deviation, min, the 0.25/0.5/0.75 quantiles by linear interpolation between
order statistics at positions q(count - 1), and max. Nulls and NaN are
ignored.

Exact quantiles are found from a value histogram rather than by holding a
column's values in one task: values are unpivoted and counted per (column,
value), which collapses repeats on the map side, and each quantile reads the
one or two values at its position, found through coarse bins of the values.
``approx_rel_error`` switches to Spark's ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every non-null, non-NaN value, as doubles."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("kv")).select("kv.*")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of every column in one wide aggregate.

    Working on the table as it is, not on the unpivoted values, keeps this
    pass at one row read per input row; the one result row is then turned
    into one row per column.
    """
    exprs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        exprs += [F.count(v).alias(f"_c{i}"), F.avg(v).alias(f"_a{i}"),
                  F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_n{i}"),
                  F.max(v).alias(f"_x{i}")]
    wide = df.agg(*exprs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("count"),
                 F.col(f"_a{i}").alias("mean"), F.col(f"_s{i}").alias("std"),
                 F.col(f"_n{i}").alias("min"), F.col(f"_x{i}").alias("max"))
        for i, c in enumerate(columns)])).alias("m")).select("m.*")


def coarse_bin(value: Column) -> Column:
    """A number that never falls as the value rises; values that share one differ by less than 0.3 %."""
    return (F.signum(value) * F.floor(F.least(F.log2(1 + F.abs(value)), F.lit(2000.0)) * 256)).cast("int")


def exact_quantiles(values: DataFrame, counts: DataFrame,
                    quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """Interpolated quantiles per column from a histogram of distinct values.

    Running totals over coarse bins tell in which bin each rank lies; only
    the distinct values of those bins are put in order. So no task holds or
    sorts all values of a column.
    """
    hist = values.groupBy("column_name", "value").agg(F.count("*").alias("n")).withColumn("bin", coarse_bin(F.col("value")))
    up_to = Window.partitionBy("column_name").orderBy("bin")
    bins = hist.groupBy("column_name", "bin").agg(F.sum("n").alias("total")).withColumn(
        "start", F.sum("total").over(up_to) - F.col("total"))
    position = F.array(*[F.struct(F.lit(k).alias("q_name"), (F.lit(q) * (F.col("count") - 1)).alias("pos")) for k, q in quantiles.items()])
    ranks = (counts.where(F.col("count") > 0).select("column_name", F.explode(position).alias("t")).select("column_name", "t.*")
             .select("*", F.explode(F.array(F.floor("pos"), F.ceil("pos"))).alias("rank")).distinct())
    wanted = ranks.join(bins, "column_name").where((F.col("start") <= F.col("rank")) & (F.col("rank") < F.col("start") + F.col("total")))
    wanted = wanted.select("column_name", "bin", "q_name", "pos", "rank", (F.col("rank") - F.col("start")).alias("inner_rank"))
    order = Window.partitionBy("column_name", "bin").orderBy("value")
    # A few ranks for each column: small enough to send to every task.
    near = hist.join(F.broadcast(wanted.select("column_name", "bin").distinct()), ["column_name", "bin"], "left_semi")
    ranked = near.withColumn("last", F.sum("n").over(order))
    found = ranked.join(F.broadcast(wanted), ["column_name", "bin"]).where(
        (F.col("last") - F.col("n") <= F.col("inner_rank")) & (F.col("inner_rank") < F.col("last")))
    low, high = F.min_by("value", "rank"), F.max_by("value", "rank")
    value = (low + (F.first("pos") - F.min("rank")) * (high - low)).alias("value")
    return found.groupBy("column_name", "q_name").agg(value).groupBy("column_name").pivot("q_name", list(quantiles)).agg(F.first("value"))


def describe(df: DataFrame, columns: list[str], approx_rel_error: float | None = None) -> DataFrame:
    """One row per column in ``columns``; statistics other than count are null for no values."""
    values = _values(df, columns)
    stats = moments(df, columns)
    if approx_rel_error is None:
        quants = exact_quantiles(values, stats)
    else:
        accuracy = int(1 / approx_rel_error)
        quants = values.groupBy("column_name").agg(*[
            F.percentile_approx("value", q, accuracy).alias(k) for k, q in QUANTILES.items()])
    names = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    out = (names.join(stats, "column_name", "left").join(quants, "column_name", "left")
           .orderBy("_pos"))
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", *QUANTILES.keys(), "max")


def non_null_counts(df: DataFrame) -> DataFrame:
    """Per column: its 1-based position and the number of values neither null nor NaN."""
    fields = df.schema.fields
    exprs = []
    for f in fields:
        c = F.col(f.name)
        present = c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            present = present & ~F.isnan(c)
        exprs.append(F.count_if(present).alias(f.name))
    counts = df.agg(F.count("*").alias("_total"), *exprs)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f.name).alias("non_null"), F.col("_total").alias("total_rows"))
        for i, f in enumerate(fields)])).alias("r")).select("r.*")


def distribution_distance(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The largest difference between the cumulative shares of two samples, for each of ``keys``.

    ``counts`` says how often each ``value`` occurs in the samples ``a`` and
    ``b``. The distance is null if either sample is empty. Running totals are
    taken over coarse bins first and then within each bin, so no task puts
    all values of a key in order.
    """
    hist = counts.groupBy(*keys, "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).withColumn("bin", coarse_bin(F.col("value")))
    key, inner = Window.partitionBy(*keys), Window.partitionBy(*keys, "bin").orderBy("value")
    bins = hist.groupBy(*keys, "bin").agg(*[F.sum(x).alias(f"in_{x}") for x in "ab"]).select(
        *keys, "bin", *[(F.sum(f"in_{x}").over(key.orderBy("bin")) - F.col(f"in_{x}")).alias(f"before_{x}") for x in "ab"],
        *[F.sum(f"in_{x}").over(key).alias(f"all_{x}") for x in "ab"])
    share = {x: F.try_divide(F.col(f"before_{x}") + F.sum(x).over(inner), F.col(f"all_{x}")) for x in "ab"}
    return (hist.join(bins, [*keys, "bin"]).select(*keys, F.abs(share["a"] - share["b"]).alias("gap"))
            .groupBy(*keys).agg(F.max("gap").alias("distance")))
