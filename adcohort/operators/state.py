"""Stored device state: the key-value cache, the activation and launch logs.

Device state is keyed by ``(app_id, device_id)``; the device id is the OAID on
Android and the UUID on iOS.  The cache is the primary copy; the logs rebuild
any device the cache lost.  Every step is a grouped aggregate or an equi-join,
so it scales with the number of devices and never gathers one device's rows
into a single task except as partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcohort.functions.state_json import cache_key, decode_state, encode_state, split_cache_key
from adcohort.functions.times import utc_wall_to_instant
from adcohort.operators.decode import ANDROID, IOS

STATE_COLUMNS = ["app_id", "device_id", "active_ts", "last_launch_ts", "plan_id", "channel_id"]


def _log_rows(android: DataFrame, ios: DataFrame, time_column: str) -> DataFrame:
    """Both platforms' logs as (os, app_id, device_id, plan_id, channel_id, ts)."""
    def one(df: DataFrame, os_code: int, id_column: str) -> DataFrame:
        return df.select(
            F.lit(os_code).alias("os"),
            F.col("appid").alias("app_id"),
            F.col(id_column).alias("device_id"),
            "plan_id", "channel_id",
            utc_wall_to_instant(F.col(time_column)).alias("ts"),
        )
    return one(android, ANDROID, "oaid_md5").unionByName(one(ios, IOS, "uuid_md5"))


def activation_rows(android_active_log: DataFrame, ios_active_log: DataFrame) -> DataFrame:
    return _log_rows(android_active_log, ios_active_log, "active_time")


def launch_rows(android_launch_log: DataFrame, ios_launch_log: DataFrame) -> DataFrame:
    return _log_rows(android_launch_log, ios_launch_log, "launch_time")


def earliest_activation(android_active_log: DataFrame, ios_active_log: DataFrame) -> DataFrame:
    """Per logged device, its earliest activation row and how many rows it has."""
    first = F.min(F.struct("ts", "plan_id", "channel_id")).alias("first")
    return (activation_rows(android_active_log, ios_active_log)
            .groupBy("os", "app_id", "device_id")
            .agg(first, F.count(F.lit(1)).alias("active_count"))
            .select("os", "app_id", "device_id",
                    F.col("first.ts").alias("active_ts"),
                    F.col("first.plan_id").alias("plan_id"),
                    F.col("first.channel_id").alias("channel_id"),
                    "active_count"))


def latest_launch(android_launch_log: DataFrame, ios_launch_log: DataFrame) -> DataFrame:
    """Per logged device, its latest launch time and number of launch rows."""
    return (launch_rows(android_launch_log, ios_launch_log)
            .groupBy("os", "app_id", "device_id")
            .agg(F.max("ts").alias("last_launch_ts"), F.count(F.lit(1)).alias("launches")))


def activations_without_launch(android_active_log: DataFrame, ios_active_log: DataFrame,
                               android_launch_log: DataFrame, ios_launch_log: DataFrame) -> DataFrame:
    """Logged activations whose device has no launch-log row on the same platform."""
    active = (activation_rows(android_active_log, ios_active_log)
              .groupBy("os", "app_id", "device_id").agg(F.min("ts").alias("active_ts")))
    launched = launch_rows(android_launch_log, ios_launch_log).select("os", "app_id", "device_id")
    cond = [active[c].eqNullSafe(launched[c]) for c in ("os", "app_id", "device_id")]
    return active.join(launched, cond, "left_anti")


def _log_state_rows(android_active_log: DataFrame, ios_active_log: DataFrame,
                    android_launch_log: DataFrame, ios_launch_log: DataFrame) -> DataFrame:
    """Activation and launch rows of both platforms in one frame, tagged by kind."""
    active = activation_rows(android_active_log, ios_active_log).withColumn("kind", F.lit("a"))
    launch = launch_rows(android_launch_log, ios_launch_log).withColumn("kind", F.lit("l"))
    return active.unionByName(launch)


def _from_logs() -> list:
    """Aggregates of the log rows of one device key (see ``_log_state_rows``)."""
    is_active = (F.col("kind") == "a") & (F.col("device_id") != "")
    first = F.min(F.when(is_active, F.struct(
        F.col("ts").alias("active_ts"), "plan_id", "channel_id", "os"))).alias("_first")
    last_android = F.max(F.when((F.col("kind") == "l") & (F.col("os") == ANDROID), F.col("ts")))
    last_ios = F.max(F.when((F.col("kind") == "l") & (F.col("os") == IOS), F.col("ts")))
    return [first, last_android.alias("_last_android"), last_ios.alias("_last_ios")]


def _log_state_columns() -> list:
    last = F.when(F.col("_first.os") == ANDROID, F.col("_last_android")).otherwise(F.col("_last_ios"))
    return [F.col("_first.active_ts").alias("active_ts"),
            F.coalesce(last, F.col("_first.active_ts")).alias("last_launch_ts"),
            F.col("_first.plan_id").alias("plan_id"),
            F.col("_first.channel_id").alias("channel_id")]


def rebuild_device_state(android_active_log: DataFrame, ios_active_log: DataFrame,
                         android_launch_log: DataFrame, ios_launch_log: DataFrame) -> DataFrame:
    """Device state rebuilt from the logs: earliest activation row (ties by least
    plan, then channel) and the latest launch on the same platform.

    One grouped aggregate over both logs of both platforms.
    """
    rows = _log_state_rows(android_active_log, ios_active_log, android_launch_log, ios_launch_log)
    return (rows.filter(F.col("app_id").isNotNull() & F.col("device_id").isNotNull())
            .groupBy("app_id", "device_id").agg(*_from_logs())
            .filter(F.col("_first").isNotNull())
            .select("app_id", "device_id", *_log_state_columns()))


def parse_device_cache(device_cache: DataFrame) -> DataFrame:
    """Typed device state from the cache; ``valid`` flags values that can be used."""
    app_id, device_id = split_cache_key(F.col("key"))
    decoded = decode_state(F.col("value"))
    return device_cache.select(
        app_id.alias("app_id"), device_id.alias("device_id"), decoded.alias("s"),
    ).select("app_id", "device_id", "s.active_ts", "s.last_launch_ts", "s.plan_id",
             "s.channel_id", "s.valid")


def state_with_fallback(device_cache: DataFrame, android_active_log: DataFrame,
                        ios_active_log: DataFrame, android_launch_log: DataFrame,
                        ios_launch_log: DataFrame) -> DataFrame:
    """Stored state before the window: a valid cache entry wins, the logs fill misses.

    Cache rows and log rows are grouped together by device key in one
    aggregate, so the fallback costs a single shuffle.
    """
    cached = (parse_device_cache(device_cache).filter("valid")
              .select("app_id", "device_id",
                      F.struct(*STATE_COLUMNS[2:]).alias("cache"),
                      *[F.lit(None).cast(t).alias(c) for c, t in
                        (("os", "int"), ("plan_id", "string"), ("channel_id", "string"),
                         ("ts", "timestamp"), ("kind", "string"))]))
    logs = (_log_state_rows(android_active_log, ios_active_log, android_launch_log, ios_launch_log)
            .filter(F.col("app_id").isNotNull() & F.col("device_id").isNotNull())
            .withColumn("cache", F.lit(None).cast(cached.schema["cache"].dataType)))
    grouped = (cached.unionByName(logs)
               .groupBy("app_id", "device_id")
               .agg(F.max("cache").alias("_cache"), *_from_logs()))
    has_cache = F.col("_cache").isNotNull()
    from_logs = _log_state_columns()
    return (grouped.filter(has_cache | F.col("_first").isNotNull())
            .select("app_id", "device_id",
                    F.when(has_cache, F.col("_cache.active_ts")).otherwise(from_logs[0]).alias("active_ts"),
                    F.when(has_cache, F.col("_cache.last_launch_ts")).otherwise(from_logs[1])
                    .alias("last_launch_ts"),
                    F.when(has_cache, F.col("_cache.plan_id")).otherwise(from_logs[2]).alias("plan_id"),
                    F.when(has_cache, F.col("_cache.channel_id")).otherwise(from_logs[3])
                    .alias("channel_id"),
                    F.when(has_cache, F.lit("cache")).otherwise(F.lit("logs")).alias("source")))


def unrecoverable_cache_keys(device_cache: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Cache entries whose value cannot be parsed and that the logs cannot rebuild."""
    app_id, device_id = split_cache_key(F.col("key"))
    bad = (device_cache
           .select("key", "value", app_id.alias("app_id"), device_id.alias("device_id"),
                   decode_state(F.col("value"))["valid"].alias("valid"))
           .filter(~F.col("valid")))
    return (bad.join(rebuilt.select("app_id", "device_id"), ["app_id", "device_id"], "left_anti")
            .select("key", "value"))


def device_state_json(state: DataFrame) -> DataFrame:
    """State as the cache stores it: key ``app_id-device_id`` and JSON value."""
    return state.select(
        cache_key(F.col("app_id"), F.col("device_id")).alias("key"),
        encode_state(F.col("active_ts"), F.col("last_launch_ts"), F.col("plan_id"),
                     F.col("channel_id")).alias("value"),
    )
