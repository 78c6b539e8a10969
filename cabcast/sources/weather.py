"""Weather payloads: one row per fetched day holding an array of reports.

Flattening uses ``explode``, a generator that stays in the JVM; it keeps
every element, so repeated payloads and reports stay once per occurrence,
and an empty array yields nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.schema import STAGING_WEATHER_FIELDS


def flatten_reports(payloads: DataFrame, keep: list[str] | None = None,
                    fields: list[str] | None = None) -> DataFrame:
    """One row per report element: the payload columns in ``keep``, then ``fields``.

    ``fields`` defaults to the nine staging fields; pass all struct fields
    by giving the element's declared field names.
    """
    keep = keep or []
    fields = fields or STAGING_WEATHER_FIELDS
    reports = payloads.select(*keep, F.explode("observations").alias("_obs"))
    return reports.select(*keep, *[F.col("_obs")[f].alias(f) for f in fields])


def observation_fields(payloads: DataFrame) -> list[str]:
    """The declared field names of a report, in order."""
    element = payloads.schema["observations"].dataType.elementType
    return [f.name for f in element.fields]


def staged_reports(payloads: DataFrame) -> DataFrame:
    """The staging view of the weather: nine fields per report, nothing else."""
    return flatten_reports(payloads)


def observations_for_date_range(payloads: DataFrame, start_date: dt.date,
                                end_date: dt.date) -> DataFrame:
    """Reports of every payload whose ``obs_date`` lies in the inclusive range.

    A reversed range is empty. The date filter reaches the Parquet scan, so
    only the payloads of the range are read.
    """
    in_range = payloads.where(
        F.col("obs_date").between(F.lit(start_date), F.lit(end_date)))
    return flatten_reports(in_range, keep=["obs_date", "fetched_at"])


def complete(reports: DataFrame, fields: list[str] | None = None) -> Column:
    """True where all nine staging fields of a report are present."""
    fields = fields or STAGING_WEATHER_FIELDS
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond

