"""Batch readers for the input tables.

Every reader selects the columns it needs so that Catalyst prunes the Parquet
scan, and leaves filters to the callers so they are pushed to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_COLUMNS = ["event_seq", "topic", "value", "event_ts"]
ANDROID_CLICK_COLUMNS = ["click_id", "click_ts", "imei_md5", "oaid_md5", "androidid_md5",
                         "mac_md5", "external_ip", "ip", "plan_id", "channel_id"]
IOS_CLICK_COLUMNS = ["click_id", "click_ts", "external_ip", "idfa_md5", "caid1", "caid2",
                     "plan_id", "channel_id"]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer splits than the session has cores.

    A table written as one large row group (or an unsplittable file) is read by
    a single task; every narrow step after it (JSON decoding above all) would
    then run on one core.  Well-split inputs are returned unchanged, so on a
    cluster reading many files this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one attribution window."""

    app_events: DataFrame
    android_clicks: DataFrame
    ios_clicks: DataFrame
    android_active_log: DataFrame
    ios_active_log: DataFrame
    android_launch_log: DataFrame
    ios_launch_log: DataFrame
    device_cache: DataFrame

    def replace(self, **changes: DataFrame) -> "Inputs":
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        values.update(changes)
        return Inputs(**values)


def load_clicks(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The Android and iOS clicks that the folder holds now."""
    return (read_table(spark, folder, "android_clicks").select(*ANDROID_CLICK_COLUMNS),
            read_table(spark, folder, "ios_clicks").select(*IOS_CLICK_COLUMNS))


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read the attribution inputs of one folder of Parquet tables."""

    def table(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    android_clicks, ios_clicks = load_clicks(spark, folder)
    return Inputs(
        app_events=spread(table("app_events").select(*ENVELOPE_COLUMNS)),
        android_clicks=android_clicks,
        ios_clicks=ios_clicks,
        android_active_log=table("android_active_log"),
        ios_active_log=table("ios_active_log"),
        android_launch_log=table("android_launch_log"),
        ios_launch_log=table("ios_launch_log"),
        device_cache=table("device_cache").select("key", "value"),
    )


def load_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored report: ``base_report``, ``retention_report`` or ``revenue_report``."""
    return read_table(spark, folder, name)
