"""The three reports, their merge into stored counters, and log-based checks.

Reports are keyed by app, plan and a day; the channel is never a key: each row
carries the channel of the earliest event counted in it.  Every report is one
``groupBy`` with partial aggregation, so hot keys are combined map-side before
the shuffle.  Days are UTC calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcohort.functions.times import day_index, day_of
from adcohort.operators.state import launch_rows

BASE_KEY = ["app_id", "plan_id", "stat_date"]
BASE_COUNTERS = ["launch_count", "active_count", "reg_count"]
RETENTION_KEY = ["app_id", "plan_id", "active_day", "retention_days"]
RETENTION_COUNTERS = ["retention_count"]
REVENUE_KEY = ["app_id", "plan_id", "active_date", "pay_days"]
REVENUE_COUNTERS = ["pay_amount", "pay_count"]

BASE_COLUMNS = BASE_KEY + ["channel_id"] + BASE_COUNTERS
RETENTION_COLUMNS = RETENTION_KEY + ["channel_id"] + RETENTION_COUNTERS
REVENUE_COLUMNS = REVENUE_KEY + ["channel_id"] + REVENUE_COUNTERS + ["pay_date"]


def _first_channel(order: Sequence[str | Column] = ("event_ts", "event_seq")) -> Column:
    return F.min_by("channel_id", F.struct(*order)).alias("channel_id")


def daily_base_stats(facts: DataFrame, order: Sequence[str] = ("event_ts", "event_seq")) -> DataFrame:
    """Launches, activations and registrations per app, plan and UTC day.

    ``facts`` are enriched messages (launches, and registrations that are not
    orphans).
    """
    is_launch = F.col("topic") == "launch"
    is_reg = (F.col("topic") == "reg") & F.col("exists")
    return (facts.filter(is_launch | is_reg)
            .withColumn("stat_date", day_of(F.col("event_ts")))
            .groupBy(*BASE_KEY)
            .agg(_first_channel(order),
                 F.count_if(is_launch).alias("launch_count"),
                 F.count_if(is_launch & F.col("is_new")).alias("active_count"),
                 F.count_if(is_reg).alias("reg_count"))
            .select(*BASE_COLUMNS))


def retention_stats(returning_launches: DataFrame, strictly_later: bool = False,
                    order: Sequence[str] = ("event_ts", "event_seq")) -> DataFrame:
    """Day-N retention: a returning launch counts on a day other than its device's
    activation day and previous launch day, so a device counts once a day.
    ``retention_days`` is the calendar day difference plus one (next day = 2).

    With ``strictly_later`` the launch day must come after both days instead.
    """
    launch_day = day_of(F.col("event_ts"))
    active_day = day_of(F.col("active_ts"))
    prev_day = day_of(F.col("prev_launch_ts"))
    if strictly_later:
        counts = (launch_day > active_day) & (launch_day > prev_day)
    else:
        counts = (launch_day != active_day) & (launch_day != prev_day)
    return (returning_launches
            .filter(counts)
            .withColumn("active_day", active_day)
            .withColumn("retention_days", day_index(launch_day, F.col("active_day")).cast("int"))
            .filter(F.col("retention_days") >= 2)
            .groupBy(*RETENTION_KEY)
            .agg(_first_channel(order), F.count(F.lit(1)).alias("retention_count"))
            .select(*RETENTION_COLUMNS))


def with_pay_days(payments: DataFrame) -> DataFrame:
    return (payments
            .withColumn("active_date", day_of(F.col("active_ts")))
            .withColumn("pay_days", day_index(day_of(F.col("event_ts")), F.col("active_date"))
                        .cast("int")))


def cohort_revenue_stats(payments: DataFrame, order: Sequence[str] = ("event_ts", "event_seq")
                         ) -> DataFrame:
    """Revenue and number of payments per cohort (app, plan, activation day) and
    day since activation (activation day = 1).  Per day, not cumulative."""
    return (with_pay_days(payments)
            .groupBy(*REVENUE_KEY)
            .agg(_first_channel(order),
                 F.sum("amount").cast("decimal(18,2)").alias("pay_amount"),
                 F.count(F.lit(1)).alias("pay_count"))
            .withColumn("pay_date", F.date_add(F.col("active_date"), F.col("pay_days") - 1))
            .select(*REVENUE_COLUMNS))


def merge_counters(stored: DataFrame, delta: DataFrame, key: Sequence[str],
                   counters: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``delta`` counters into ``stored`` ones, inserting new keys.

    Stored duplicates of a key are combined first (counters summed, least
    channel).  A stored key keeps its channel; a new key takes the delta's.
    """
    key = list(key)
    combined = (stored.groupBy(*key)
                .agg(F.min("channel_id").alias("channel_id"),
                     *[F.sum(c).alias(c) for c in counters])
                .withColumn("_stored", F.lit(True)))
    incoming = delta.select(*key, F.col("channel_id").alias("_new_channel"),
                            *[F.col(c).alias(f"_new_{c}") for c in counters])
    merged = combined.join(incoming, key, "full_outer")
    zero = {c: F.lit(0).cast(stored.schema[c].dataType) for c in counters}
    out = merged.select(
        *key,
        F.when(F.col("_stored"), F.col("channel_id")).otherwise(F.col("_new_channel"))
         .alias("channel_id"),
        *[(F.coalesce(F.col(c), zero[c]) + F.coalesce(F.col(f"_new_{c}"), zero[c]))
          .cast(stored.schema[c].dataType).alias(c) for c in counters],
    )
    extra = [c for c in columns if c not in out.columns]
    if "pay_date" in extra:
        out = out.withColumn("pay_date", F.date_add(F.col("active_date"), F.col("pay_days") - 1))
    return out.select(*columns)


def merge_base_report(stored: DataFrame, delta: DataFrame) -> DataFrame:
    return merge_counters(stored, delta, BASE_KEY, BASE_COUNTERS, BASE_COLUMNS)


def merge_retention_report(stored: DataFrame, delta: DataFrame) -> DataFrame:
    return merge_counters(stored, delta, RETENTION_KEY, RETENTION_COUNTERS, RETENTION_COLUMNS)


def merge_revenue_report(stored: DataFrame, delta: DataFrame) -> DataFrame:
    return merge_counters(stored, delta, REVENUE_KEY, REVENUE_COUNTERS, REVENUE_COLUMNS)


def report_day_backfill(stored: DataFrame, recomputed: DataFrame, day: Column) -> DataFrame:
    """The stored base report with one day's rows replaced by recomputed ones."""
    kept = stored.filter(F.col("stat_date") != day).select(*BASE_COLUMNS)
    return kept.unionByName(recomputed.filter(F.col("stat_date") == day).select(*BASE_COLUMNS))


def report_rebuild_from_logs(android_active_log: DataFrame, ios_active_log: DataFrame,
                             android_launch_log: DataFrame, ios_launch_log: DataFrame,
                             rebuilt_state: DataFrame) -> DataFrame:
    """Daily launches and activations recomputed from the stored logs.

    Launches are all launch-log rows; activations are one per device, on its
    earliest activation row.  No registration log is read, so ``reg_count`` is 0.
    """
    launches = launch_rows(android_launch_log, ios_launch_log).select(
        "app_id", "plan_id", "channel_id", "ts", F.lit(1).alias("_launch"), F.lit(0).alias("_active"))
    activations = rebuilt_state.select(
        "app_id", "plan_id", "channel_id", F.col("active_ts").alias("ts"),
        F.lit(0).alias("_launch"), F.lit(1).alias("_active"))
    return (launches.unionByName(activations)
            .withColumn("stat_date", day_of(F.col("ts")))
            .groupBy(*BASE_KEY)
            .agg(F.min_by("channel_id", F.struct("ts", "channel_id")).alias("channel_id"),
                 F.sum("_launch").cast("bigint").alias("launch_count"),
                 F.sum("_active").cast("bigint").alias("active_count"))
            .withColumn("reg_count", F.lit(0).cast("bigint"))
            .select(*BASE_COLUMNS))


def report_reconciliation(stored: DataFrame, rebuilt: DataFrame, latest_log_date: Column
                          ) -> DataFrame:
    """Report keys whose stored launch or activation counts differ from the logs."""
    s = stored.groupBy(*BASE_KEY).agg(F.sum("launch_count").alias("stored_launch"),
                                       F.sum("active_count").alias("stored_active"))
    r = rebuilt.select(*BASE_KEY, F.col("launch_count").alias("log_launch"),
                       F.col("active_count").alias("log_active"))
    both = s.join(r, BASE_KEY, "full_outer").filter(F.col("stat_date") <= latest_log_date)
    zero = F.lit(0).cast("bigint")
    out = both.select(*BASE_KEY,
                      F.coalesce("stored_launch", zero).cast("bigint").alias("stored_launch"),
                      F.coalesce("log_launch", zero).cast("bigint").alias("log_launch"),
                      F.coalesce("stored_active", zero).cast("bigint").alias("stored_active"),
                      F.coalesce("log_active", zero).cast("bigint").alias("log_active"))
    return out.filter((F.col("stored_launch") != F.col("log_launch"))
                      | (F.col("stored_active") != F.col("log_active")))
