"""One attribution window as a set of lazily built DataFrames.

``AttributionWindow`` wires the operators into the batch pipeline:

    messages -> decode, validate --> rejects
                   |
    stored state -> per-device order -> activations -> waterfall <- clicks
                   |                                      |
              enriched facts <-----------------------------+   -> orphans
                   |
              8 logs . 3 reports . next state

Properties are built on first use.  The results that feed many branches (the
decoded messages, the stored state, the per-device timeline, the attribution
and the enriched facts) are written once to the shared checkpoint folder and read back, so the
messages are decoded once per window and no branch recomputes a shared step;
everything else stays lazy.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcohort.operators import attribution as attr
from adcohort.operators import decode, reports, state, timeline
from adcohort.session import materialize
from adcohort.sources.tables import Inputs

FACT_COLUMNS = ["event_seq", "topic", "app_id", "os", "device_id", "event_ts", "is_new",
                "active_ts", "plan_id", "channel_id", "amount"]


@dataclass(frozen=True)
class WindowOptions:
    attribution: attr.AttributionOptions = field(default_factory=attr.AttributionOptions)
    # Width of the time slices that spread a heavy device's messages over tasks,
    # and the message count above which a device is heavy.
    device_bucket_seconds: int = 600
    heavy_device_rows: int | None = timeline.HEAVY_DEVICE_ROWS


class AttributionWindow:
    """The batch pipeline over one window of messages and the stored state."""

    def __init__(self, inputs: Inputs, options: WindowOptions = WindowOptions(),
                 stored_state: DataFrame | None = None, decoded: DataFrame | None = None,
                 earliest_clicks: DataFrame | None = None):
        """``stored_state``, if given, replaces the state held by the cache and the logs.

        ``decoded`` and ``earliest_clicks``, if given, replace the messages and the
        clicks of ``inputs``, for windows that share the work on them.
        """
        self.inputs = inputs
        self.options = options
        self.earliest_clicks = earliest_clicks
        if stored_state is not None:
            self.stored_state = stored_state
        if decoded is not None:
            self.decoded = decoded

    # -- messages -----------------------------------------------------------
    @cached_property
    def decoded(self) -> DataFrame:
        """Every message decoded once; the raw text is kept for rejects only."""
        return materialize(decode.with_raw_rejects(decode.decode_messages(self.inputs.app_events)))

    @cached_property
    def valid(self) -> DataFrame:
        """Valid messages, replayed copies still present."""
        return self.decoded.filter(F.col("reason").isNull()).select(*decode.EVENT_COLUMNS)

    @cached_property
    def valid_now(self) -> DataFrame:
        """The columns that order a device's valid messages, decoded for one use only."""
        valid = self.valid if "decoded" in self.__dict__ else decode.valid_messages(self.inputs.app_events)
        return valid.select("event_seq", "topic", "event_ts", *timeline.DEVICE_KEY)

    @cached_property
    def events(self) -> DataFrame:
        """Valid messages, one row per ``event_seq``."""
        return self.valid.dropDuplicates(["event_seq"])

    @cached_property
    def rejects(self) -> DataFrame:
        return (self.decoded.filter(F.col("reason").isNotNull())
                .select(*decode.REJECT_COLUMNS).dropDuplicates(["event_seq"]))

    # -- stored state -------------------------------------------------------
    @cached_property
    def rebuilt_state(self) -> DataFrame:
        i = self.inputs
        return state.rebuild_device_state(i.android_active_log, i.ios_active_log,
                                          i.android_launch_log, i.ios_launch_log)

    @cached_property
    def stored_state(self) -> DataFrame:
        i = self.inputs
        return materialize(state.state_with_fallback(
            i.device_cache, i.android_active_log, i.ios_active_log, i.android_launch_log,
            i.ios_launch_log))

    # -- per-device order and activations ------------------------------------
    @cached_property
    def timeline(self) -> DataFrame:
        return materialize(timeline.device_timeline(self.valid, self.options.device_bucket_seconds,
                                                    self.options.heavy_device_rows))

    @cached_property
    def activations(self) -> DataFrame:
        """First launch of every device key with no stored state."""
        firsts = timeline.first_launches(self.timeline)
        known = self.stored_state.select("app_id", "device_id")
        return (firsts.join(known, ["app_id", "device_id"], "left_anti")
                .withColumn("active_ts", F.col("event_ts")))

    def attribute(self, options: attr.AttributionOptions | None = None) -> DataFrame:
        i = self.inputs
        if options is None and self.earliest_clicks is not None:
            asked = attr.activation_tiers(self.activations, self.options.attribution)
            return attr.with_organic(self.activations, attr.match_earliest(asked, self.earliest_clicks))
        return attr.attribute(self.activations, i.android_clicks, i.ios_clicks,
                              options or self.options.attribution)

    @cached_property
    def attribution(self) -> DataFrame:
        return materialize(self.attribute())

    # -- enriched messages ---------------------------------------------------
    @cached_property
    def device_order(self) -> DataFrame:
        """Every valid message with its place in its device's history; reads no clicks."""
        ordered = timeline.device_timeline(self.valid_now, self.options.device_bucket_seconds,
                                           self.options.heavy_device_rows)
        return timeline.with_device_attribution(ordered, self.stored_state)

    @cached_property
    def facts(self) -> DataFrame:
        """Every valid message with its device's attribution and order columns."""
        return materialize(
            timeline.with_device_attribution(self.timeline, self.stored_state, self.attribution))

    @cached_property
    def launches(self) -> DataFrame:
        return self.facts.filter(F.col("topic") == "launch")

    @cached_property
    def returning_launches(self) -> DataFrame:
        return self.launches.filter(~F.col("is_new"))

    @cached_property
    def registrations(self) -> DataFrame:
        return self.facts.filter((F.col("topic") == "reg") & F.col("exists"))

    @cached_property
    def payments(self) -> DataFrame:
        return self.facts.filter((F.col("topic") == "pay") & F.col("exists"))

    @cached_property
    def orphans(self) -> DataFrame:
        return self.facts.filter(F.col("topic").isin("reg", "pay") & ~F.col("exists"))

    @cached_property
    def enriched(self) -> DataFrame:
        """One fact per valid message that is not an orphan."""
        return (self.facts.filter((F.col("topic") == "launch") | F.col("exists"))
                .select(*FACT_COLUMNS))

    # -- reports and next state -----------------------------------------------
    @cached_property
    def base_stats(self) -> DataFrame:
        return reports.daily_base_stats(self.facts)

    @cached_property
    def retention(self) -> DataFrame:
        return reports.retention_stats(self.returning_launches)

    @cached_property
    def revenue(self) -> DataFrame:
        return reports.cohort_revenue_stats(self.payments)

    @cached_property
    def next_state(self) -> DataFrame:
        """Stored devices plus window activations; the launch time only moves forward."""
        window_last = (self.launches.groupBy("app_id", "device_id")
                       .agg(F.max("event_ts").alias("_window_last")))
        stored = self.stored_state.select(*state.STATE_COLUMNS)
        activated = self.attribution.select(
            "app_id", "device_id", "active_ts", F.col("active_ts").alias("last_launch_ts"),
            "plan_id", "channel_id")
        devices = stored.unionByName(activated)
        return (devices.join(window_last, ["app_id", "device_id"], "left")
                .withColumn("last_launch_ts", F.greatest("last_launch_ts", "_window_last"))
                .select(*state.STATE_COLUMNS))
