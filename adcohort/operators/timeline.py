"""Per-device event order: activations, previous launches, orphans.

Every valid message gets ``prior_launch_ts``: the latest ``event_ts`` among the
launches of the same device key ``(app_id, os, device_id)`` ordered strictly
before it by ``(event_ts, event_seq)``.  Because launches are ordered by time,
that is the previous launch's time for a launch, and the as-of latest launch
for a registration or payment.  A launch with no prior launch is the device's
first; a reg or pay with none has no activation at or before it.

The order is computed with the skew-safe ``running_aggregate`` in time buckets,
so a handset that sends a large share of all messages is spread over many
tasks.  Replayed copies are dropped in the same shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcohort.functions.times import time_bucket
from adcohort.operators.ordered import running_aggregate

DEVICE_KEY = ["app_id", "os", "device_id"]


# A device with more messages than this is ordered in time slices.
HEAVY_DEVICE_ROWS = 1_000_000


def device_timeline(valid: DataFrame, bucket_seconds: int = 600,
                    heavy_rows: int | None = HEAVY_DEVICE_ROWS) -> DataFrame:
    """Valid messages, one per ``event_seq``, with ``prior_launch_ts``."""
    launch_ts = F.when(F.col("topic") == "launch", F.col("event_ts"))
    return running_aggregate(
        valid, keys=DEVICE_KEY, order=["event_ts", "event_seq"],
        bucket=time_bucket(F.col("event_ts"), bucket_seconds),
        value=launch_ts, out="prior_launch_ts", how="max", dedup_on=["event_seq"],
        heavy_rows=heavy_rows)


def first_launches(timeline: DataFrame) -> DataFrame:
    """Each device key's first launch in ``(event_ts, event_seq)`` order."""
    return timeline.filter((F.col("topic") == "launch") & F.col("prior_launch_ts").isNull())


def with_device_attribution(timeline: DataFrame, state: DataFrame,
                            attribution: DataFrame | None = None) -> DataFrame:
    """Join each message to its device's stored state or window activation.

    Adds ``known`` (stored state exists), ``active_ts``, ``plan_id``,
    ``channel_id``, ``stored_last_launch_ts``, ``is_new``, ``exists`` (an
    activation at or before the message) and ``prev_launch_ts`` /
    ``last_launch_ts``.  Without ``attribution`` the devices that activate in the
    window have no ``active_ts``, plan or channel; the rest is the same.
    """
    device = state.select(
        "app_id", "device_id", F.lit(None).cast("int").alias("_os"),
        F.lit(True).alias("known"), "active_ts", "plan_id", "channel_id",
        F.col("last_launch_ts").alias("stored_last_launch_ts"))
    if attribution is not None:
        device = device.unionByName(attribution.select(
            "app_id", "device_id", F.col("os").alias("_os"),
            F.lit(False).alias("known"), "active_ts", "plan_id", "channel_id",
            F.lit(None).cast("timestamp").alias("stored_last_launch_ts")))
    device = device.withColumnRenamed("app_id", "_app").withColumnRenamed("device_id", "_dev")
    cond = ((timeline["app_id"] == device["_app"]) & (timeline["device_id"] == device["_dev"])
            & (device["_os"].isNull() | (device["_os"] == timeline["os"])))
    joined = timeline.join(device, cond, "left").drop("_app", "_dev", "_os")
    known = F.coalesce(F.col("known"), F.lit(False))
    is_launch = F.col("topic") == "launch"
    prior = F.col("prior_launch_ts")
    return joined.select(
        *[c for c in timeline.columns],
        known.alias("known"),
        (is_launch & prior.isNull() & ~known).alias("is_new"),
        (known | prior.isNotNull()).alias("exists"),
        "active_ts", "plan_id", "channel_id", "stored_last_launch_ts",
        F.when(is_launch, F.coalesce(prior, F.when(known, F.col("stored_last_launch_ts")),
                                     F.col("event_ts"))).alias("prev_launch_ts"),
        F.when(~is_launch, F.coalesce(prior, F.col("stored_last_launch_ts"))).alias("last_launch_ts"),
    )
