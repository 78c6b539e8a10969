"""Time-zone, epoch and calendar expressions.

The session runs in UTC (see ``cabcast.session.prepare``); the
conversions below rely on it. A wall-clock
``TIMESTAMP_NTZ`` is read in a named zone to get an instant; an instant is
turned back into a zone's wall clock before calendar fields are taken, so
every field is New York local whatever the cluster's own zone is.

For a repeated local time (the autumn change) Spark takes the offset in
force before the change; a skipped local time (spring) is read with the
offset before the change too, so 02:30 on the spring day is 07:30 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcast.schema import NEW_YORK

MICROS_PER_SECOND = 1_000_000


def local_to_instant(wall_clock: Column, zone: str = NEW_YORK) -> Column:
    """Read a wall-clock timestamp as local time in ``zone``; returns an instant.

    In the UTC session the cast keeps the wall-clock digits, and
    ``to_utc_timestamp`` applies the zone's rules to move them to the
    instant; it is about three times cheaper than ``convert_timezone``.
    """
    return F.to_utc_timestamp(wall_clock.cast("timestamp"), zone)


def instant_to_local(instant: Column, zone: str = NEW_YORK) -> Column:
    """The wall clock of ``zone`` at an instant, as ``TIMESTAMP_NTZ`` (UTC session)."""
    return F.from_utc_timestamp(instant, zone).cast("timestamp_ntz")


def epoch_to_instant(seconds: Column) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(seconds)


def local_date(instant: Column, zone: str = NEW_YORK) -> Column:
    """The local calendar date of an instant."""
    return F.to_date(instant_to_local(instant, zone))


def local_hour_start(instant: Column, zone: str = NEW_YORK) -> Column:
    """The instant at which the local clock hour holding ``instant`` began."""
    return local_to_instant(F.date_trunc("hour", instant_to_local(instant, zone)), zone)


def wall_hour_start(wall_clock: Column, zone: str = NEW_YORK) -> Column:
    """``local_hour_start`` of a wall-clock time, converted once instead of three times.

    It relies on the zone's clock changes falling on whole hours.
    """
    return local_to_instant(F.date_trunc("hour", wall_clock), zone)


def weekday_sunday_first(ts: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return F.dayofweek(ts) - 1


def calendar_fields(instant: Column, zone: str = NEW_YORK) -> dict[str, Column]:
    """Local hour, day, ISO week, month, calendar year and weekday of an instant."""
    local = instant_to_local(instant, zone)
    return {
        "hour": F.hour(local),
        "day": F.dayofmonth(local),
        "week": F.weekofyear(local),
        "month": F.month(local),
        "year": F.year(local),
        "weekday": weekday_sunday_first(local),
    }


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return (micros / MICROS_PER_SECOND).cast("bigint")


def is_rush_hour(instant: Column, zone: str = NEW_YORK) -> Column:
    """Monday to Friday, local hours 7-9 and 16-18."""
    local = instant_to_local(instant, zone)
    weekday = weekday_sunday_first(local)
    return weekday.between(1, 5) & F.hour(local).isin(7, 8, 9, 16, 17, 18)
