"""Least squares with one free constant per cell (fixed effects) and one regressor.

By the Frisch-Waugh-Lovell theorem the coefficient of ``x`` equals the
slope of ``y`` on ``x`` after both are centred within each cell:
beta = sum((x - mean_x_cell) * (y - mean_y_cell)) / sum((x - mean_x_cell)^2).
Everything is sums, so two aggregates and one join to the per-cell means
(one row per cell) solve it without moving rows to one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_effects_slope(df: DataFrame, y: str, x: str, cells: list[str]) -> DataFrame:
    """One row: ``coefficient``, ``rows``, ``x_positive`` and ``r_squared``.

    The coefficient is null when ``x`` does not vary within any cell; the
    fit then is the cell means alone.
    """
    data = df.select(*cells, F.col(y).cast("double").alias("_y"),
                     F.col(x).cast("double").alias("_x"))
    means = data.groupBy(*cells).agg(F.avg("_y").alias("_my"), F.avg("_x").alias("_mx"))
    centred = data.join(F.broadcast(means), on=cells, how="inner").select(
        "_y", "_x", (F.col("_x") - F.col("_mx")).alias("_dx"),
        (F.col("_y") - F.col("_my")).alias("_dy"))
    sums = centred.agg(
        F.sum(F.col("_dx") * F.col("_dy")).alias("sxy"),
        F.sum(F.col("_dx") * F.col("_dx")).alias("sxx"),
        F.sum(F.col("_dy") * F.col("_dy")).alias("syy"),
        F.count("*").alias("rows"),
        F.count_if(F.col("_x") > 0).alias("x_positive"),
        F.sum("_y").alias("sy"), F.sum(F.col("_y") * F.col("_y")).alias("syy_raw"))
    beta = F.when(F.col("sxx") > 1e-12, F.col("sxy") / F.col("sxx"))
    # Residual sum of squares within cells after removing the fitted slope.
    rss = F.col("syy") - F.coalesce(beta, F.lit(0.0)) * F.col("sxy")
    tss = F.col("syy_raw") - F.col("sy") * F.col("sy") / F.col("rows")
    return sums.select(
        beta.alias("coefficient"), F.col("rows").cast("bigint").alias("rows"),
        F.col("x_positive").cast("bigint").alias("x_positive"),
        F.when(tss > 0, F.lit(1.0) - rss / tss).alias("r_squared"))
