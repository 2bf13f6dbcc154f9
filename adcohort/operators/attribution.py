"""Ad attribution: credit each new device to one ad click.

A device's identifiers are tried in a fixed tier order; the first tier with a
qualifying click wins and, within it, one click is chosen (the earliest by
default, the latest as an option).  With no qualifying click the device is
organic: tier 0, plan and channel ``"0"``.

Platform differences are data (a tier list), not code.  Both sides are
unpivoted to ``(os, tier, value)`` rows and matched by one equi-join, never by
an ``OR`` of identifiers.  A shared identifier (a carrier IP) can match many
devices and many clicks, so no step emits device x click pairs:

* first click without lookback: clicks are first reduced to the earliest per
  ``(os, tier, value)`` (a partially aggregated ``min``), leaving one row per
  key on the click side of the join;
* last click, or any lookback: an as-of lookup over clicks and activation
  probes merged in time order, via the skew-safe ``running_aggregate``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcohort.functions.identifiers import usable, usable_idfa
from adcohort.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, day_of, time_bucket
from adcohort.operators.decode import ANDROID, IOS
from adcohort.operators.ordered import running_aggregate


@dataclass(frozen=True)
class Tier:
    number: int
    name: str
    event_column: str
    click_column: str
    is_idfa: bool = False

    def normalize(self, value: Column) -> Column:
        return usable_idfa(value) if self.is_idfa else usable(value)


# Android waterfall: IMEI, OAID, Android ID, MAC, then the public IP.
ANDROID_TIERS = (
    Tier(1, "imei", "imei", "imei_md5"),
    Tier(2, "oaid", "oaid", "oaid_md5"),
    Tier(3, "androidid", "androidid", "androidid_md5"),
    Tier(4, "mac", "mac", "mac_md5"),
    Tier(5, "externalip", "external_ip", "external_ip"),
)
# Payments of never-activated Android devices also try the internal IP last.
ANDROID_TIERS_WITH_INTERNAL_IP = ANDROID_TIERS + (Tier(6, "ip", "ip", "ip"),)
# iOS waterfall: the public IP, then the IDFA.
IOS_TIERS = (
    Tier(1, "externalip", "external_ip", "external_ip"),
    Tier(2, "idfa", "idfa", "idfa_md5", is_idfa=True),
)
# Optional CAID tiers after the IDFA.
IOS_TIERS_WITH_CAID = IOS_TIERS + (
    Tier(3, "caid1", "caid1", "caid1"),
    Tier(4, "caid2", "caid2", "caid2"),
)

ORGANIC = "0"
_ORGANIC_RANK = 1 << 20
_CLICK, _PROBE = 0, 1
#: Activations of one identifier that one task pairs with the identifier's clicks.
SLICE_ACTIVATIONS = 1_000
CLICK_FIELDS = ["click_ts", "click_id", "plan_id", "channel_id"]
ATTRIBUTION_COLUMNS = ["os", "app_id", "device_id", "active_ts", "tier", "click_id", "click_ts",
                       "plan_id", "channel_id"]


@dataclass(frozen=True)
class AttributionOptions:
    """How to pick the click: ``choice`` is ``"first"`` or ``"last"``;
    ``lookback_days`` limits clicks to that many days before activation."""

    android_tiers: tuple[Tier, ...] = ANDROID_TIERS
    ios_tiers: tuple[Tier, ...] = IOS_TIERS
    choice: str = "first"
    lookback_days: int | None = None
    bucket_seconds: int = 3_600
    # An identifier with more click and activation rows than this (a carrier
    # IP) is scanned in time slices.
    heavy_rows: int | None = 1_000_000


def click_tiers(clicks: DataFrame, os_code: int, tiers: Sequence[Tier]) -> DataFrame:
    """Clicks unpivoted to one row per usable identifier:
    (os, tier, value, click_ts, click_id, plan_id, channel_id)."""
    pairs = F.array(*[
        F.struct(F.lit(t.number).alias("tier"), t.normalize(F.col(t.click_column)).alias("value"))
        for t in tiers
    ])
    return (clicks
            .select(F.lit(os_code).alias("os"), *CLICK_FIELDS, F.inline(pairs))
            .filter(F.col("value").isNotNull()))


def all_click_tiers(android_clicks: DataFrame, ios_clicks: DataFrame,
                    options: AttributionOptions) -> DataFrame:
    """Both platforms' clicks by identifier; a platform without tiers is not read."""
    sides = [click_tiers(clicks, os_code, tiers) for clicks, os_code, tiers in
             ((android_clicks, ANDROID, options.android_tiers), (ios_clicks, IOS, options.ios_tiers))
             if tiers]
    return reduce(DataFrame.unionByName, sides)


def activation_tiers(activations: DataFrame, options: AttributionOptions) -> DataFrame:
    """Activations unpivoted to (os, app_id, device_id, active_ts, tier, value).

    A column ``after_ts`` is kept: with a lookback, only clicks after it qualify.
    """
    keep = [c for c in ("after_ts",) if c in activations.columns]

    def field(name: str) -> Column:
        return F.col(name) if name in activations.columns else F.lit(None).cast("string")

    def one(os_code: int, tiers: Sequence[Tier]) -> DataFrame:
        pairs = F.array(*[
            F.struct(F.lit(t.number).alias("tier"),
                     t.normalize(field(t.event_column)).alias("value"))
            for t in tiers
        ])
        return (activations.filter(F.col("os") == os_code)
                .select("os", "app_id", "device_id", "active_ts", *keep, F.inline(pairs))
                .filter(F.col("value").isNotNull()))
    return reduce(DataFrame.unionByName, [
        one(os_code, tiers) for os_code, tiers in
        ((ANDROID, options.android_tiers), (IOS, options.ios_tiers)) if tiers])


def days_before(ts: Column, days: int) -> Column:
    """``ts`` minus whole days of 86,400 seconds, whatever the clock changes."""
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(days * SECONDS_PER_DAY * MICROS_PER_SECOND))


def earliest_clicks(clicks: DataFrame) -> DataFrame:
    """The earliest click ``c`` of each identifier."""
    return clicks.groupBy("os", "tier", "value").agg(F.min(F.struct(*CLICK_FIELDS)).alias("c"))


def earliest_clicks_by_day(launches: DataFrame, android_clicks: DataFrame, ios_clicks: DataFrame,
                           options: AttributionOptions) -> DataFrame:
    """``earliest_clicks`` of the identifiers that the ``launches`` of each UTC ``day`` carry.

    Any launch of a day can be matched with that day's rows alone.
    """
    asked = (activation_tiers(launches.withColumn("active_ts", F.col("event_ts")), options)
             .select("os", "tier", "value", day_of(F.col("active_ts")).alias("day")).distinct())
    clicks = earliest_clicks(all_click_tiers(android_clicks, ios_clicks, options))
    return asked.join(clicks, ["os", "tier", "value"])


def match_earliest(acts: DataFrame, earliest: DataFrame) -> DataFrame:
    """Per activation and tier, the identifier's earliest click if it qualifies."""
    return (acts.join(earliest, ["os", "tier", "value"])
            .filter(F.col("c.click_ts") <= F.col("active_ts"))
            .select("os", "app_id", "device_id", "active_ts", "tier", "c"))


def _as_of(acts: DataFrame, clicks: DataFrame, probe_ts: Column, following: bool,
           bucket_seconds: int, heavy_rows: int | None) -> DataFrame:
    """For each activation tier row, the nearest click before (or after) ``probe_ts``."""
    # At equal times a click counts as before an activation probe and as after a
    # lookback-start probe, so both ends of the time range are inclusive.
    click_kind, probe_kind = (_PROBE, _CLICK) if following else (_CLICK, _PROBE)
    click_rows = clicks.select(
        "os", "tier", "value",
        F.col("click_ts").alias("_t"), F.lit(click_kind).alias("_k"),
        F.col("click_id").alias("_i"), F.struct(*CLICK_FIELDS).alias("_c"),
        F.lit(None).cast("string").alias("app_id"), F.lit(None).cast("string").alias("device_id"),
        F.lit(None).cast("timestamp").alias("active_ts"))
    probe_rows = acts.select(
        "os", "tier", "value",
        probe_ts.alias("_t"), F.lit(probe_kind).alias("_k"),
        F.lit(None).cast("bigint").alias("_i"),
        F.lit(None).cast(click_rows.schema["_c"].dataType).alias("_c"),
        "app_id", "device_id", "active_ts")
    merged = click_rows.unionByName(probe_rows)
    found = running_aggregate(
        merged, keys=["os", "tier", "value"], order=["_t", "_k", "_i"],
        bucket=time_bucket(F.col("_t"), bucket_seconds), value=F.col("_c"), out="c",
        how="min" if following else "max", following=following, heavy_rows=heavy_rows)
    return (found.filter((F.col("_k") == probe_kind) & F.col("c").isNotNull())
            .select("os", "app_id", "device_id", "active_ts", "tier", "c"))


def tier_matches(activations: DataFrame, android_clicks: DataFrame, ios_clicks: DataFrame,
                 options: AttributionOptions) -> DataFrame:
    """Per activation and tier, the chosen qualifying click ``c`` (a struct)."""
    acts = activation_tiers(activations, options)
    clicks = all_click_tiers(android_clicks, ios_clicks, options)
    lookback = options.lookback_days
    if options.choice == "first" and lookback is None:
        return match_earliest(acts, earliest_clicks(clicks))
    if options.choice == "first":
        start = days_before(F.col("active_ts"), lookback)
        if "after_ts" in acts.columns:
            start = F.greatest(start, F.timestamp_micros(F.unix_micros("after_ts") + 1))
        found = _as_of(acts, clicks, start, following=True, bucket_seconds=options.bucket_seconds,
                       heavy_rows=options.heavy_rows)
        return found.filter(F.col("c.click_ts") <= F.col("active_ts"))
    if options.choice == "last":
        found = _as_of(acts, clicks, F.col("active_ts"), following=False,
                       bucket_seconds=options.bucket_seconds, heavy_rows=options.heavy_rows)
        if lookback is not None:
            start = days_before(F.col("active_ts"), lookback)
            found = found.filter(F.col("c.click_ts") >= start)
        return found
    raise ValueError(f"unknown click choice {options.choice!r}")


def attribute(activations: DataFrame, android_clicks: DataFrame, ios_clicks: DataFrame,
              options: AttributionOptions = AttributionOptions()) -> DataFrame:
    """One row per activation with the winning tier and click, or organic.

    ``activations`` has one row per (os, app_id, device_id) with ``active_ts`` and
    the message's identifier columns.  Output: ATTRIBUTION_COLUMNS.
    """
    return with_organic(activations, tier_matches(activations, android_clicks, ios_clicks, options))


def with_organic(activations: DataFrame, matches: DataFrame) -> DataFrame:
    """The best tier of each activation from its ``matches`` (see ``tier_matches``), or organic."""
    matched = matches.select(
        "os", "app_id", "device_id", "active_ts",
        F.struct(F.col("tier").alias("rank"), F.col("tier"), *[F.col(f"c.{f}") for f in CLICK_FIELDS]
                 ).alias("w"))
    organic = activations.select(
        "os", "app_id", "device_id", "active_ts",
        F.struct(F.lit(_ORGANIC_RANK).alias("rank"), F.lit(0).alias("tier"),
                 F.lit(None).cast("timestamp").alias("click_ts"),
                 F.lit(None).cast("bigint").alias("click_id"),
                 F.lit(ORGANIC).alias("plan_id"), F.lit(ORGANIC).alias("channel_id")).alias("w"))
    best = (matched.unionByName(organic)
            .groupBy("os", "app_id", "device_id", "active_ts")
            .agg(F.min("w").alias("w")))
    return best.select("os", "app_id", "device_id", "active_ts", "w.tier", "w.click_id",
                       "w.click_ts", "w.plan_id", "w.channel_id")


def select_click(activations: DataFrame, android_clicks: DataFrame, ios_clicks: DataFrame,
                 chosen_tiers: DataFrame, options: AttributionOptions = AttributionOptions()
                 ) -> DataFrame:
    """Every qualifying (activation, tier, click), ranked within the tier.

    A click's rank within an activation's tier equals its rank among all clicks
    of that identifier, because the qualifying clicks (``click_ts <= active_ts``)
    are a prefix of that order; the rank is therefore computed once per click
    with the skew-safe running count.  ``chosen_tiers`` gives each activation's
    winning tier (from ``attribute``).

    The pairs can be many more than clicks and activations together, so no step
    after the join moves them.  The activations of a shared identifier are dealt
    into slices, each of which meets the identifier's clicks in a task of its own.
    """
    identifier, device = ["os", "tier", "value"], ["os", "app_id", "device_id"]
    clicks = all_click_tiers(android_clicks, ios_clicks, options)
    ranked = running_aggregate(
        clicks, keys=identifier, order=["click_ts", "click_id"],
        bucket=time_bucket(F.col("click_ts"), options.bucket_seconds), value=F.lit(1),
        out="_before", how="sum", dedup_on=["click_id"], heavy_rows=options.heavy_rows)
    winners = chosen_tiers.select(*device, F.col("tier").alias("_win"))
    acts = activation_tiers(activations, options)
    slices = acts.groupBy(*identifier).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(SLICE_ACTIVATIONS)).alias("_slices"))
    acts = (acts.join(winners, device, "left").join(slices, identifier)
            .withColumn("_slice", F.pmod(F.xxhash64("app_id", "device_id"), F.col("_slices"))).drop("_slices"))
    ranked = ranked.join(slices, identifier).select(
        *identifier, "click_id", "click_ts", (F.col("_before") + 1).cast("int").alias("rank_in_tier"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_slices") - 1)).alias("_slice"))
    return (acts.join(ranked, [*identifier, "_slice"])
            .filter(F.col("click_ts") <= F.col("active_ts"))
            .select(*device, "tier", "click_id", "click_ts", "rank_in_tier",
                    ((F.col("tier") == F.col("_win")) & (F.col("rank_in_tier") == 1)).alias("chosen")))
