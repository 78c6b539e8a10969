"""Time joins: nearest and as-of picks, band pairs and trailing windows.

Spark has no as-of or range join; written as a theta predicate it plans as a
nested-loop join that compares every left row with every right row. Both
mechanisms here turn it into an equi-join on a time bucket as wide as the
tolerance, so each left row (a trip, the large side) meets only the right
rows (reports) of its own bucket.

Picking one right row per left row (``pick``): the right side is turned
into non-overlapping intervals of left times, one per distinct right
instant (the instant that wins every left time in it), copied to the few
buckets they touch. A left row joins its bucket under ``lo <= t <= hi`` and
meets at most one interval, so the join needs no ranking, no arrays and no
aggregation, and runs in generated code.

All pairs and windows (``band``, ``trailing``): each right row is copied
into its own bucket and both neighbours and gathered per bucket into
candidate arrays of at most ``chunk_rows`` elements (a dense bucket gets
several chunks, so no array grows with the data); a left row filters its
bucket's array.

In all three, the right side is counted first (a bound on the table that
would be broadcast) and that table is broadcast only within budget, so the left side stays where it is; beyond the budget
both sides shuffle on the bucket (band and trailing also spread hot buckets
over ``salts`` tasks and replicate the right side to each salt), and
adaptive execution splits skewed partitions. Ties are broken by a full
order of the right fields, so results do not depend on partitioning or
input order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.timeops import MICROS_PER_SECOND

# Candidate elements that may be broadcast: about 100 bytes each.
DEFAULT_BROADCAST_ELEMENTS = 2_000_000
DEFAULT_CHUNK_ROWS = 4096
DEFAULT_SALTS = 16

_T = "_t"          # candidate time, epoch micros
_LT = "_lt"        # left time, epoch micros
_BUCKET = "_bucket"
_CHUNK = "_chunk"
_CANDS = "_cands"
_SALT = "_salt"


def _bucket_of(micros: Column, width: int) -> Column:
    """floor(micros / width) in exact integer arithmetic, also before 1970."""
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint")


@dataclass
class Candidates:
    """Right rows gathered per (keys, bucket, chunk) into arrays of structs."""

    frame: DataFrame
    fields: list[str]
    keys: list[str]
    width: int
    bound: int


def gather_candidates(right: DataFrame, time_col: str, fields: list[str], width_seconds: int,
                      keys: list[str] | None = None,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> Candidates:
    """Copy each right row to its bucket and both neighbours and gather arrays.

    ``fields`` are carried in each candidate struct after its time ``_t``.
    A bucket holding more than ``chunk_rows`` rows is split into several
    arrays. ``bound`` (three copies per right row) bounds the number of
    array elements; it costs one scan of the right side.
    """
    keys = keys or []
    width = int(width_seconds) * MICROS_PER_SECOND
    rows = (right
            .select(*keys, F.unix_micros(F.col(time_col)).alias(_T), *fields)
            .where(F.col(_T).isNotNull()))
    home = _bucket_of(F.col(_T), width)
    spread = rows.select(
        "*", F.explode(F.array(home - 1, home, home + 1)).alias(_BUCKET))
    order = Window.partitionBy(*keys, _BUCKET).orderBy(_T, *fields)
    chunked = spread.withColumn(
        _CHUNK, ((F.row_number().over(order) - 1) / F.lit(chunk_rows)).cast("int"))
    frame = (chunked
             .groupBy(*keys, _BUCKET, _CHUNK)
             .agg(F.collect_list(F.struct(_T, *fields)).alias(_CANDS)))
    bound = 3 * right.where(F.col(time_col).isNotNull()).count()
    return Candidates(frame=frame, fields=list(fields), keys=keys, width=width, bound=bound)


def attach(left: DataFrame, left_time: str, cands: Candidates, how: str = "inner",
           broadcast_elements: int = DEFAULT_BROADCAST_ELEMENTS,
           salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join each left row to the candidate arrays of its bucket (one row per chunk).

    Adds ``_lt`` (left time in micros) and ``_cands``.
    """
    l = left.withColumn(_LT, F.unix_micros(F.col(left_time)))
    l = l.withColumn(_BUCKET, _bucket_of(F.col(_LT), cands.width))
    on = [*cands.keys, _BUCKET]
    right = cands.frame.drop(_CHUNK)
    if cands.bound <= broadcast_elements:
        joined = l.join(F.broadcast(right), on=on, how=how)
    else:
        l = l.withColumn(_SALT, F.pmod(F.xxhash64(F.monotonically_increasing_id()),
                                       F.lit(salts)))
        right = right.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        joined = l.join(right, on=[*on, _SALT], how=how).drop(_SALT)
    return joined.drop(_BUCKET)


def _winning_intervals(right: DataFrame, time_col: str, fields: list[str],
                       tolerance_seconds: int, direction: str, keys: list[str]) -> DataFrame:
    """Per distinct right instant, the left times it wins: ``_lo`` to ``_hi`` micros.

    Rows at one instant are first reduced to the smallest ``fields`` (the
    tie rule among equal times). Each instant then needs only its nearest
    neighbours within twice the tolerance, found from arrays of the
    instants in its bucket and both neighbours (at most six hours of
    distinct instants, so the arrays are bounded). For ``nearest`` an
    instant wins from the midpoint after its predecessor to the midpoint
    before its successor, the earlier instant taking an exact midpoint;
    for ``backward`` it wins from itself until its successor. Either way
    the interval is clipped to the tolerance, and the intervals of one key
    never overlap.
    """
    tol = int(tolerance_seconds) * MICROS_PER_SECOND
    width = 2 * tol
    rows = (right.select(*keys, F.unix_micros(F.col(time_col)).alias(_T), *fields)
            .where(F.col(_T).isNotNull()))
    instants = rows.groupBy(*keys, _T).agg(F.min(F.struct(*fields)).alias("_w"))
    home = _bucket_of(F.col(_T), width)
    spread = instants.select(*keys, _T, F.explode(F.array(home - 1, home, home + 1)).alias(_BUCKET))
    near = spread.groupBy(*keys, _BUCKET).agg(F.collect_set(_T).alias("_near"))
    t = F.col(_T)
    with_near = (instants.withColumn(_BUCKET, home)
                 .join(near, on=[*keys, _BUCKET], how="inner"))
    prev = F.array_max(F.filter("_near", lambda x: x < t))
    nxt = F.array_min(F.filter("_near", lambda x: x > t))
    if direction == "nearest":
        lo = F.greatest(t - tol, F.floor((prev + t) / 2).cast("bigint") + 1)
        lo = F.coalesce(lo, t - tol)
        hi = F.coalesce(F.least(t + tol, F.floor((t + nxt) / 2).cast("bigint")), t + tol)
    else:
        lo = t
        hi = F.coalesce(F.least(t + tol, nxt - 1), t + tol)
    return with_near.select(*keys, _T, lo.alias("_lo"), hi.alias("_hi"), "_w")


def winning_intervals(right: DataFrame, *, right_time: str, fields: list[str], tolerance_seconds: int,
                      keys: list[str] | None = None) -> DataFrame:
    """For each distinct right time, the left times to which it is the nearest, to be stored and joined later.

    Returns ``keys``, ``fields``, ``first_time`` and ``last_time``, both
    included. Intervals of one key never overlap, and each is at most twice
    the tolerance long.
    """
    keys = keys or []
    found = _winning_intervals(right, right_time, fields, tolerance_seconds, "nearest", keys)
    return found.select(*keys, *[F.col("_w")[f].alias(f) for f in fields],
                        F.timestamp_micros("_lo").alias("first_time"), F.timestamp_micros("_hi").alias("last_time"))


def pick(left: DataFrame, right: DataFrame, *, left_time: str, right_time: str,
         fields: list[str], tolerance_seconds: int, direction: str = "nearest",
         how: str = "inner", keys: list[str] | None = None,
         broadcast_rows: int = DEFAULT_BROADCAST_ELEMENTS,
         matched_col: str | None = None) -> DataFrame:
    """Each left row with the one right row chosen for it.

    ``direction="nearest"``: the right row closest in time within the
    tolerance, both ends included; ``"backward"``: the latest right row at or
    before the left time and at most the tolerance older. Ties go to the
    earlier time, then to the smallest ``fields`` in their order. With
    ``how="left"`` unmatched left rows keep nulls and ``matched_col`` says
    which rows found one. Returns the left columns followed by ``fields``.

    The right side becomes non-overlapping winning intervals, copied to
    every tolerance-wide bucket they touch (at most three). A left row
    joins on its bucket with ``_lo <= time <= _hi``, so it meets at most one
    interval: no arrays, no ranking and no aggregation on the left side,
    whose rows stay where they are when the interval table is broadcast.
    """
    if direction not in ("nearest", "backward"):
        raise ValueError(f"unknown direction {direction!r}")
    keys = keys or []
    tol = int(tolerance_seconds) * MICROS_PER_SECOND
    intervals = _winning_intervals(right, right_time, fields, tolerance_seconds, direction, keys)
    table = (intervals
             .select(*keys, "_lo", "_hi", "_w", F.explode(F.sequence(
                 _bucket_of(F.col("_lo"), tol), _bucket_of(F.col("_hi"), tol))).alias(_BUCKET)))
    # Each distinct instant gives one interval touching at most three buckets,
    # so three times the right side's row count bounds the table: one scan, no shuffle.
    bound = 3 * right.where(F.col(right_time).isNotNull()).count()
    l = left.withColumn(_LT, F.unix_micros(F.col(left_time)))
    l = l.withColumn(_BUCKET, _bucket_of(F.col(_LT), tol))
    r = F.broadcast(table) if bound <= broadcast_rows else table
    cond = [l[_BUCKET] == r[_BUCKET], l[_LT] >= r["_lo"], l[_LT] <= r["_hi"]]
    cond += [l[k] == r[k] for k in keys]
    joined = l.join(r, on=cond, how=how)
    cols = [l[c] for c in left.columns] + [r["_w"][f].alias(f) for f in fields]
    if matched_col:
        cols.append(r["_w"].isNotNull().alias(matched_col))
    return joined.select(*cols)


def band(left: DataFrame, right: DataFrame, *, left_time: str, right_time: str,
         fields: list[str], tolerance_seconds: int, keys: list[str] | None = None,
         broadcast_elements: int = DEFAULT_BROADCAST_ELEMENTS,
         chunk_rows: int = DEFAULT_CHUNK_ROWS,
         distance_col: str = "distance_seconds") -> DataFrame:
    """Every pair of a left and a right row at most the tolerance apart, ends included.

    Repeated rows on either side pair separately. ``distance_col`` is the
    absolute difference in whole seconds.
    """
    tol = int(tolerance_seconds) * MICROS_PER_SECOND
    cands = gather_candidates(right, right_time, fields, tolerance_seconds, keys, chunk_rows)
    joined = attach(left, left_time, cands, how="inner", broadcast_elements=broadcast_elements)
    lt = F.col(_LT)
    near = F.filter(F.col(_CANDS), lambda c: F.abs(c[_T] - lt) <= tol)
    pairs = joined.select(*left.columns, _LT, F.explode(near).alias("_c"))
    return pairs.select(
        *left.columns, *[F.col("_c")[f].alias(f) for f in fields],
        ((F.abs(F.col("_c")[_T] - F.col(_LT))) / F.lit(MICROS_PER_SECOND))
        .cast("bigint").alias(distance_col))


def trailing(left: DataFrame, right: DataFrame, *, left_time: str, right_time: str,
             value: str, window_seconds: int, keys: list[str] | None = None,
             broadcast_rows: int = DEFAULT_BROADCAST_ELEMENTS) -> DataFrame:
    """Per left row, right rows with time in (left time - window, left time].

    Adds ``max_value`` (largest ``value``, null if none) and
    ``distinct_times`` (number of distinct right times). Every left row is
    kept.

    The window's contents change only at a right time ``w`` (it enters) and
    at ``w + window`` (it leaves). Between consecutive such breakpoints the
    aggregate is constant, so the right side is turned into one segment per
    breakpoint with its aggregate, computed on the small side; a left row
    then joins its bucket under a range condition and meets at most one
    segment, like ``pick``. A breakpoint with no successor within the window
    starts an empty stretch, which left rows meet as no segment at all.
    """
    keys = keys or []
    win = int(window_seconds) * MICROS_PER_SECOND
    r = (right.select(*keys, F.unix_micros(F.col(right_time)).alias(_T), F.col(value).alias("_v"))
         .where(F.col(_T).isNotNull()))
    points = (r.select(*keys, F.col(_T).alias("_p"))
              .unionByName(r.select(*keys, (F.col(_T) + win).alias("_p"))).distinct())
    home = _bucket_of(F.col("_p"), win)
    ahead = (points.select(*keys, "_p", F.explode(F.array(home - 1, home)).alias(_BUCKET))
             .groupBy(*keys, _BUCKET).agg(F.collect_set("_p").alias("_ahead")))
    p = F.col("_p")
    nxt = F.array_min(F.filter("_ahead", lambda x: (x > p) & (x <= p + win)))
    segments = (points.withColumn(_BUCKET, home).join(ahead, on=[*keys, _BUCKET])
                .select(*keys, "_p", F.coalesce(nxt, p + win).alias("_q")))
    spread = r.select(*keys, _T, "_v", F.explode(F.array(
        _bucket_of(F.col(_T), win), _bucket_of(F.col(_T), win) + 1)).alias(_BUCKET))
    seg = segments.withColumn(_BUCKET, _bucket_of(F.col("_p"), win)).alias("s")
    inside = seg.join(spread.alias("w"), on=[*keys, _BUCKET]).where(
        (F.col("w._t") <= F.col("s._p")) & (F.col("w._t") + win > F.col("s._p")))
    stats = inside.groupBy(*[F.col(f"s.{k}") for k in keys], F.col("s._p"), F.col("s._q")).agg(
        F.max("w._v").alias("_max"), F.count_distinct("w._t").alias("_n"))
    table = (stats.select(*keys, F.col("_p").alias("_lo"), (F.col("_q") - 1).alias("_hi"),
                          "_max", "_n", F.explode(F.sequence(
                              _bucket_of(F.col("_p"), win), _bucket_of(F.col("_q") - 1, win)))
                          .alias(_BUCKET)))
    # At most two breakpoints per right row, each segment touching at most two
    # buckets: four times the right side's row count bounds the table.
    bound = 4 * right.where(F.col(right_time).isNotNull()).count()
    l = left.withColumn(_LT, F.unix_micros(F.col(left_time)))
    l = l.withColumn(_BUCKET, _bucket_of(F.col(_LT), win))
    t = F.broadcast(table) if bound <= broadcast_rows else table
    cond = [l[_BUCKET] == t[_BUCKET], l[_LT] >= t["_lo"], l[_LT] <= t["_hi"]]
    cond += [l[k] == t[k] for k in keys]
    joined = l.join(t, on=cond, how="left")
    return joined.select(*[l[c] for c in left.columns], t["_max"].alias("max_value"),
                         F.coalesce(t["_n"], F.lit(0)).cast("bigint").alias("distinct_times"))


def nearest_gap(left: DataFrame, right: DataFrame, *, left_time: str, right_time: str,
                keys: list[str] | None = None) -> DataFrame:
    """Per left row, the smallest absolute distance in whole seconds to any right time.

    Unbounded search: right times are reduced to one sorted array of
    distinct instants per local day-sized bucket (at most 86,400 per
    bucket), and the last time before and first time after each bucket come
    from a running max/min over the per-bucket summary, whose size grows
    with the number of days, not the number of rows. Null when the right
    side is empty.
    """
    keys = keys or []
    day = 86_400 * MICROS_PER_SECOND
    r = (right.select(*keys, F.unix_micros(F.col(right_time)).alias(_T))
         .where(F.col(_T).isNotNull())
         .withColumn(_BUCKET, _bucket_of(F.col(_T), day)))
    per_day = r.groupBy(*keys, _BUCKET).agg(
        F.array_sort(F.collect_set(_T)).alias("_times"),
        F.min(_T).alias("_first"), F.max(_T).alias("_last"))
    l = (left.withColumn(_LT, F.unix_micros(F.col(left_time)))
         .withColumn(_BUCKET, _bucket_of(F.col(_LT), day)))
    left_days = l.select(*keys, _BUCKET).where(F.col(_BUCKET).isNotNull()).distinct()
    days = left_days.join(per_day.select(*keys, _BUCKET, "_first", "_last"),
                          on=[*keys, _BUCKET], how="full")
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        1, Window.unboundedFollowing)
    bounds = days.select(*keys, _BUCKET,
                         F.max("_last").over(before).alias("_prev"),
                         F.min("_first").over(after).alias("_next"))
    summary = bounds.join(per_day.select(*keys, _BUCKET, "_times"),
                          on=[*keys, _BUCKET], how="left")
    joined = l.join(summary, on=[*keys, _BUCKET], how="left")
    lt = F.col(_LT)
    same_prev = F.array_max(F.filter(F.col("_times"), lambda t: t <= lt))
    same_next = F.array_min(F.filter(F.col("_times"), lambda t: t >= lt))
    prev = F.coalesce(same_prev, F.col("_prev"))
    nxt = F.coalesce(same_next, F.col("_next"))
    gap = F.least(lt - prev, nxt - lt)
    return joined.select(*left.columns,
                         (gap / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("nearest_gap_seconds"))
