"""Skew-safe running aggregates over ordered rows.

Several steps need, for each row, an aggregate over the rows of the same key
that come before (or after) it in some order: the previous launch of a device,
the latest launch before a registration, the last click before an activation,
the first click after a lookback start, the stream watermark.  A window
partitioned by the key alone sends every row of a key to one task, and one
handset or one carrier IP can hold a large share of all rows.

``running_aggregate`` splits the rows of large keys into ordered buckets
(slices of time, or of arrival numbers):

1. a window partitioned by (key, bucket) aggregates the earlier rows of the
   same bucket;
2. a grouped aggregate reduces every (key, bucket) to one row (partial
   aggregation keeps this shuffle small), and a window over those bucket rows
   carries the aggregate of all earlier buckets;
3. a join on (key, bucket) combines the two.

No task sees more than one bucket of one key plus one row per bucket of a key,
and the result equals the single-window answer exactly.

With ``heavy_rows``, only keys with more rows than that are bucketed: a first
partially aggregated count finds them (the list has a fixed greatest length and
is broadcast), every other key stays
one window partition, and steps 2 and 3 only carry the large keys' buckets.
When no key is heavy the plain window is used.  The aggregate must be
``max``, ``min`` or ``sum``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
_INNER = "_inner"
_CARRY = "_carry"
_BUCKET_VALUE = "_bucket_value"
_HEAVY = "_heavy"
_BEFORE = (Window.unboundedPreceding, -1)

MOST_HEAVY_KEYS = 10_000
#: As ``heavy_rows``: no key can be large, so they are not counted.
NO_HEAVY_KEYS = float("inf")


def _agg(how: str):
    return {"max": F.max, "min": F.min, "sum": F.sum}[how]


def _combine(how: str, left: Column, right: Column) -> Column:
    if how == "max":
        return F.greatest(left, right)
    if how == "min":
        return F.least(left, right)
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def heavy_keys(df: DataFrame, keys: Sequence[str], heavy_rows: int) -> DataFrame:
    """Keys with more than ``heavy_rows`` rows, at most the ``MOST_HEAVY_KEYS`` largest.

    Any key beyond those holds less than a share of 1 / ``MOST_HEAVY_KEYS`` of all
    rows, which is no more than an ordinary partition of a table of that size.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > heavy_rows)
            .orderBy(F.desc("_rows")).limit(MOST_HEAVY_KEYS)
            .select(*keys, F.lit(True).alias(_HEAVY)))


def _single_window(rows: DataFrame, keys: list[str], order, how: str, out: str,
                   dedup_on: Sequence[str] | None) -> DataFrame:
    """The plain per-key window, used when no key is heavy."""
    if dedup_on is not None:
        rows = rows.repartition(*keys).dropDuplicates(keys + list(dedup_on))
    window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*_BEFORE)
    running = _agg(how)(_BUCKET_VALUE).over(window)
    return rows.withColumn(out, _combine(how, running, F.lit(None))).drop(_BUCKET_VALUE)


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      bucket: Column, value: Column, out: str, how: str = "max",
                      following: bool = False, dedup_on: Sequence[str] | None = None,
                      heavy_rows: float | None = None) -> DataFrame:
    """Add ``out``: ``how`` of ``value`` over the rows of the same ``keys`` strictly
    before each row in ``order`` (strictly after it when ``following``).

    ``bucket`` must be non-decreasing along ``order`` within a key.  Rows where
    ``value`` is null do not contribute.  With ``dedup_on``, rows equal in those
    columns (which must determine key and bucket) are first reduced to one, in
    the same shuffle.
    """
    keys = list(keys)
    part = keys + [_BUCKET]
    agg = _agg(how)
    # Spark adds up a frame of preceding rows as it goes, but starts anew at every
    # row for a frame of following rows; so those are read in reverse.
    columns = [F.col(c) if isinstance(c, str) else c for c in order]
    order = [c.desc() for c in columns] if following else columns

    rows = df.withColumn(_BUCKET_VALUE, value)
    if keys and heavy_rows == NO_HEAVY_KEYS:
        return _single_window(rows, keys, order, how, out, dedup_on)
    if keys and heavy_rows is not None:
        # At most MOST_HEAVY_KEYS rows reach the driver and are broadcast.
        heavy_query = heavy_keys(df, keys, heavy_rows)
        heavy = heavy_query.collect()
        if not heavy:
            return _single_window(rows, keys, order, how, out, dedup_on)
        heavy_df = df.sparkSession.createDataFrame(heavy, heavy_query.schema)
        rows = rows.join(F.broadcast(heavy_df), keys, "left")
        is_heavy = F.coalesce(F.col(_HEAVY), F.lit(False))
        rows = (rows.withColumn(_BUCKET, F.when(is_heavy, bucket).otherwise(F.lit(0)).cast("bigint"))
                .withColumn(_HEAVY, is_heavy))
    else:
        rows = rows.withColumn(_BUCKET, bucket.cast("bigint")).withColumn(_HEAVY, F.lit(True))
    # Bucket totals of the bucketed keys only.  Copies do not change a max or
    # a min, so those are partially aggregated straight from the rows; a sum
    # drops copies first.
    heavy_part = rows.filter(F.col(_HEAVY))
    if dedup_on is not None and how == "sum":
        heavy_part = heavy_part.dropDuplicates(part + list(dedup_on))
    per_bucket = heavy_part.groupBy(*part).agg(agg(_BUCKET_VALUE).alias(_BUCKET_VALUE))

    if dedup_on is not None:
        # Hash-partitioning on (key, bucket) satisfies both the dedup below and
        # the window, so copies are dropped without a shuffle of their own.
        rows = rows.repartition(*part).dropDuplicates(part + list(dedup_on))

    inner_window = Window.partitionBy(*part).orderBy(*order).rowsBetween(*_BEFORE)
    inner = rows.withColumn(_INNER, agg(_BUCKET_VALUE).over(inner_window))
    carry_window = (Window.partitionBy(*keys) if keys else Window).orderBy(
        F.desc(_BUCKET) if following else F.asc(_BUCKET))
    carry_window = carry_window.rowsBetween(*_BEFORE)
    carry = per_bucket.select(*part, agg(_BUCKET_VALUE).over(carry_window).alias(_CARRY))

    joined = inner.join(carry, part, "left")
    return (joined
            .withColumn(out, _combine(how, F.col(_INNER), F.col(_CARRY)))
            .drop(_BUCKET, _INNER, _CARRY, _BUCKET_VALUE, _HEAVY))
