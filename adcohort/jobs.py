"""Named jobs: each takes a session and a folder of input tables and returns a
DataFrame.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs from ``folder`` (``<folder>/<table>.parquet``).  Steps that
several branches share are run at once and kept as tables in the shared work
folder; the result itself is lazy.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.functions.times import day_of
from adcohort.operators import analytics, approx, campaigns, decode, identity, logs, monitor, propensity
from adcohort.operators import attribution as attr
from adcohort.operators import reports, state
from adcohort.plans import batch
from adcohort.plans.model import AttributionWindow, WindowOptions
from adcohort.session import materialize, new_work_dir, work_root
from adcohort.sinks import files
from adcohort.sinks.key_value import FileStore, KeyValueClient, export_key_values
from adcohort.sources.tables import load_clicks, load_inputs, load_report, spread
from adcohort.streaming import attribution_stream as stream_job
from adcohort.streaming import counters, micro_batch
from adcohort.streaming import source as stream_source


#: Tasks that may store one day's rows.
DAY_PARTS = 32


def window(spark: SparkSession, folder: str, options: WindowOptions = WindowOptions()
           ) -> AttributionWindow:
    return AttributionWindow(load_inputs(spark, folder), options)


def _envelope(spark: SparkSession, folder: str) -> DataFrame:
    return load_inputs(spark, folder).app_events


def _events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages, decoded for one use; only the columns in use are shuffled."""
    return decode.decode_events(_envelope(spark, folder))


def _shared_events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Some columns of the valid messages, stored for a job that reads them twice."""
    return materialize(_events(spark, folder).select(*columns), "events")


# -- decoding and validation --------------------------------------------------

def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages decoded into typed fields, one row per ``event_seq``."""
    return decode.decode_events(_envelope(spark, folder))


def malformed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become a valid event, with the first failing check."""
    return decode.malformed_events(_envelope(spark, folder))


def dedup_replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message envelope with replayed copies removed."""
    return decode.dedup_replayed_messages(_envelope(spark, folder))


# -- stored state --------------------------------------------------------------

def parse_device_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The key-value device cache as typed state, flagging unusable values."""
    return state.parse_device_cache(load_inputs(spark, folder).device_cache)


def rebuild_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Device state rebuilt from the activation and launch logs."""
    return window(spark, folder).rebuilt_state


def state_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Stored device state: cache entries, with the logs filling cache misses."""
    return window(spark, folder).stored_state


def earliest_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged device's earliest activation row and its number of activation rows."""
    i = load_inputs(spark, folder)
    return state.earliest_activation(i.android_active_log, i.ios_active_log)


def latest_launch(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged device's latest launch time and number of launch rows."""
    i = load_inputs(spark, folder)
    return state.latest_launch(i.android_launch_log, i.ios_launch_log)


def activations_without_launch(spark: SparkSession, folder: str) -> DataFrame:
    """Logged activations with no launch-log row: an integrity error."""
    i = load_inputs(spark, folder)
    return state.activations_without_launch(i.android_active_log, i.ios_active_log,
                                            i.android_launch_log, i.ios_launch_log)


def device_state_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stored device state encoded as cache key and JSON value."""
    return state.device_state_json(window(spark, folder).stored_state)


# -- attribution ---------------------------------------------------------------

_ATTRIBUTION_OUT = ["app_id", "device_id", "active_ts", "tier", "click_id", "plan_id", "channel_id"]


def _attribute_platform(w: AttributionWindow, os_code: int, options: attr.AttributionOptions
                        ) -> DataFrame:
    """New devices of one platform, matched with its own clicks only."""
    i = w.inputs
    return attr.attribute(w.activations.filter(F.col("os") == os_code), i.android_clicks,
                          i.ios_clicks, options).select(*_ATTRIBUTION_OUT)


def attribute_android(spark: SparkSession, folder: str) -> DataFrame:
    """New Android devices credited through the IMEI, OAID, Android ID, MAC, IP waterfall."""
    return _attribute_platform(window(spark, folder), decode.ANDROID,
                               attr.AttributionOptions(ios_tiers=()))


def attribute_ios(spark: SparkSession, folder: str) -> DataFrame:
    """New iOS devices credited through the IP, IDFA waterfall."""
    return _attribute_platform(window(spark, folder), decode.IOS,
                               attr.AttributionOptions(android_tiers=()))


# -- enriched messages -----------------------------------------------------------

def launch_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid launch with its activation flag and previous launch time."""
    return window(spark, folder).device_order.filter(F.col("topic") == "launch").select(
        "event_seq", "app_id", "os", "device_id", "event_ts", "is_new", "prev_launch_ts")


def enrich_returning_launch(spark: SparkSession, folder: str) -> DataFrame:
    """Non-activating launches with inherited attribution and previous launch time."""
    return window(spark, folder).returning_launches.select(
        "event_seq", "app_id", "os", "device_id", "event_ts", "active_ts", "plan_id",
        "channel_id", "prev_launch_ts")


def enrich_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations of activated devices with attribution and latest launch time."""
    return window(spark, folder).registrations.select(
        "event_seq", "app_id", "os", "device_id", "event_ts", "active_ts", "plan_id",
        "channel_id", "last_launch_ts")


def enrich_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of activated devices with attribution, latest launch time and amount."""
    return window(spark, folder).payments.select(
        "event_seq", "app_id", "os", "device_id", "event_ts", "active_ts", "plan_id",
        "channel_id", "last_launch_ts", "amount")


# -- reports ---------------------------------------------------------------------

def daily_base_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily launches, activations and registrations per app and ad plan."""
    return window(spark, folder).base_stats


def retention_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Day-N retention counts per app, plan and activation day."""
    return window(spark, folder).retention


def cohort_revenue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and payment counts per cohort and day since activation."""
    return window(spark, folder).revenue


def next_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Device state after the window's launches."""
    return window(spark, folder).next_state


# -- more attribution variants ---------------------------------------------------

_OS_ATTRIBUTION_OUT = ["os"] + _ATTRIBUTION_OUT


def attribute_last_click(spark: SparkSession, folder: str) -> DataFrame:
    """New devices credited to the last qualifying click of the winning tier."""
    w = window(spark, folder)
    return w.attribute(attr.AttributionOptions(choice="last")).select(*_OS_ATTRIBUTION_OUT)


def attribute_with_lookback(spark: SparkSession, folder: str, lookback_days: int = 7) -> DataFrame:
    """New devices credited only to clicks from the days before activation."""
    w = window(spark, folder)
    options = attr.AttributionOptions(lookback_days=lookback_days)
    return w.attribute(options).select(*_OS_ATTRIBUTION_OUT)


def attribute_ios_caid(spark: SparkSession, folder: str) -> DataFrame:
    """New iOS devices credited with CAID1 and CAID2 tiers after the IDFA."""
    return _attribute_platform(window(spark, folder), decode.IOS, attr.AttributionOptions(
        android_tiers=(), ios_tiers=attr.IOS_TIERS_WITH_CAID))


def orphan_payment_attribution(w: AttributionWindow) -> DataFrame:
    """First orphan payment of each never-activated Android device, attributed."""
    firsts = (w.orphans.filter((F.col("topic") == "pay") & (F.col("os") == decode.ANDROID))
              .groupBy("os", "app_id", "device_id")
              .agg(F.min(F.struct("event_ts", "event_seq", "amount", "imei", "oaid", "androidid",
                                  "mac", "ip", "external_ip")).alias("p"))
              .select("os", "app_id", "device_id", F.col("p.event_ts").alias("active_ts"),
                      F.col("p.event_seq").alias("event_seq"), F.col("p.amount").alias("pay_amount"),
                      *[F.col(f"p.{c}").alias(c) for c in
                        ("imei", "oaid", "androidid", "mac", "ip", "external_ip")]))
    options = attr.AttributionOptions(android_tiers=attr.ANDROID_TIERS_WITH_INTERNAL_IP,
                                      ios_tiers=())
    i = w.inputs
    credited = attr.attribute(firsts, i.android_clicks, i.ios_clicks, options)
    return (credited.join(firsts.select("os", "app_id", "device_id", "pay_amount", "event_seq"),
                          ["os", "app_id", "device_id"])
            .select(*_ATTRIBUTION_OUT, "pay_amount", "event_seq"))


def attribute_orphan_payment(spark: SparkSession, folder: str, out_root: str | None = None,
                             batch_id: int = 0) -> DataFrame:
    """Opt-in: payments of never-activated Android devices credited to a click.

    The payments are appended to the pay log below ``out_root``, and to no other log.
    """
    w = window(spark, folder)
    credited = materialize(orphan_payment_attribution(w), "credited")
    batch.append_once(spark, batch.orphan_payment_log(w, credited),
                      out_root or new_work_dir(spark, "orphan-payments"), "logs", batch_id,
                      batch.LOG_PARTITIONS, writer="orphan-payments")
    return credited.drop("event_seq")


def select_click(spark: SparkSession, folder: str) -> DataFrame:
    """Every qualifying click per activation and tier, ranked, the chosen one marked."""
    w = window(spark, folder)
    i = w.inputs
    w.activations = materialize(w.activations, "activations")
    return attr.select_click(w.activations, i.android_clicks, i.ios_clicks, w.attribution,
                             w.options.attribution)


def tier_match_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """New devices per app, platform and winning tier, with shares."""
    return analytics.tier_match_breakdown(window(spark, folder).attribution)


def lookback_attribution_diff(spark: SparkSession, folder: str, lookback_days: int = 7
                              ) -> DataFrame:
    """Activations whose tier, plan or channel changes under a lookback window."""
    w = window(spark, folder)
    bounded = w.attribute(attr.AttributionOptions(lookback_days=lookback_days))
    return analytics.lookback_attribution_diff(w.attribution, bounded)


def last_click_attribution_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Activations whose chosen click changes under last-click choice."""
    w = window(spark, folder)
    return analytics.last_click_attribution_diff(
        w.attribution, w.attribute(attr.AttributionOptions(choice="last")))


def click_to_activation_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from the credited click to activation."""
    return analytics.click_to_activation_latency(window(spark, folder).attribution)


# -- device classification ----------------------------------------------------------

def classify_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message flagged by whether its device has stored state."""
    return window(spark, folder).device_order.select("event_seq", "app_id", "device_id", "known")


def known_device_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each reg or pay flagged by whether its device was activated at or before it."""
    return (window(spark, folder).device_order.filter(F.col("topic").isin("reg", "pay"))
            .select("event_seq", "topic", "app_id", "device_id", "exists"))


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations and payments from devices with no activation before them."""
    return window(spark, folder).orphans.select(
        "event_seq", "topic", "app_id", "os", "device_id", "event_ts", "amount")


# -- logs -----------------------------------------------------------------------------

def activation_log(spark: SparkSession, folder: str) -> DataFrame:
    """Activation-log rows of newly activated devices."""
    return logs.activation_log(window(spark, folder).launches)


def launch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Launch-log rows of every valid launch."""
    return logs.launch_log(window(spark, folder).launches)


def registration_log(spark: SparkSession, folder: str) -> DataFrame:
    """Reg-log rows of registrations of activated devices."""
    return logs.registration_log(window(spark, folder).registrations)


def payment_log(spark: SparkSession, folder: str) -> DataFrame:
    """Pay-log rows of payments of activated devices."""
    return logs.payment_log(window(spark, folder).payments)


def event_log_append(spark: SparkSession, folder: str, out_root: str | None = None,
                     batch_id: int = 0) -> DataFrame:
    """Append the window to the eight platform logs, once per batch id; returns its rows."""
    w = window(spark, folder)
    batch.append_once(spark, batch.platform_logs(w), out_root or new_work_dir(spark, "logs"), "logs",
                      batch_id, batch.LOG_PARTITIONS)
    return logs.event_log_append(w.launches, w.registrations, w.payments)


# -- message views ----------------------------------------------------------------------

def route_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages and devices per topic."""
    return monitor.route_by_topic(
        _shared_events(spark, folder, "topic", *monitor.DEVICE_KEY))


def route_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per platform and topic."""
    return monitor.route_by_platform(_events(spark, folder))


def device_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Each device key with its cache key, first and last message time and count."""
    return monitor.device_identity(_events(spark, folder))


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct active devices per app and day."""
    return monitor.daily_active_devices(_events(spark, folder))


def stamp_times(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Each valid message's report day and time text in the report zone."""
    return monitor.stamp_times(_events(spark, folder), zone)


def cohort_day_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message's day relative to its device's first launch."""
    return monitor.cohort_day_index(
        _shared_events(spark, folder, "event_seq", "topic", "event_ts", *monitor.DEVICE_KEY))


def hash_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Opt-in: MD5 of raw identifiers, for sources that send them unhashed."""
    return monitor.hash_identifiers(_events(spark, folder))


def normalize_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks with unusable identifiers (empty, blank, zero IDFA) blanked out."""
    i = load_inputs(spark, folder)
    return monitor.normalize_identifiers(i.android_clicks, i.ios_clicks)


def click_source_read(spark: SparkSession, folder: str) -> DataFrame:
    """Both click tables as one deduplicated click set."""
    i = load_inputs(spark, folder)
    return monitor.click_source_read(i.android_clicks, i.ios_clicks)


def ingest_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly received, replayed, rejected and valid messages per topic."""
    return monitor.ingest_volume_monitor(decode.decode_messages(_envelope(spark, folder)))


def late_events_stream(spark: SparkSession, folder: str, delay_seconds: int = 3_600) -> DataFrame:
    """Valid messages that arrive after the event-time watermark has passed them."""
    return monitor.late_events(decode.decode_messages(_envelope(spark, folder)), delay_seconds)


def shared_ip_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Devices and clicks sharing each external IP."""
    return monitor.shared_ip_fanout(_events(spark, folder), *load_clicks(spark, folder))


def ios_ip_model_identity(spark: SparkSession, folder: str) -> DataFrame:
    """iOS devices grouped by external IP and model."""
    return monitor.ios_ip_model_identity(_events(spark, folder))


def approx_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active devices per app and day."""
    return approx.approx_daily_active_devices(_events(spark, folder))


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile payment per app and platform."""
    return approx.approx_payment_quantiles(_events(spark, folder).filter(F.col("topic") == "pay"))


def approx_top_external_ips(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 external IPs with the most devices."""
    return approx.approx_top_external_ips(_events(spark, folder))


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """OAIDs grouped into handsets through shared IMEIs and Android IDs."""
    work_root(spark)
    return identity.identity_components(
        _shared_events(spark, folder, "os", "oaid", "imei", "androidid"))


def payer_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for new devices paying within 7 days, learned from earlier cohorts."""
    w = window(spark, folder)
    w.activations = materialize(w.activations, "activations")
    # A copy of a payment changes no label.
    pays = w.valid.filter(F.col("topic") == "pay")
    labelled = propensity.payer_labels(w.attribution, w.activations, pays)
    return propensity.payer_propensity(labelled)


# -- cohort analytics -------------------------------------------------------------------

def activation_to_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's new devices that registered."""
    w = window(spark, folder)
    return analytics.activation_to_registration(w.attribution, w.registrations)


def plan_performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Window totals per app and ad plan."""
    w = window(spark, folder)
    return analytics.plan_performance_summary(w.base_stats, w.revenue, w.payments)


def cohort_ltv_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative cohort revenue and revenue per device."""
    w = window(spark, folder)
    return analytics.cohort_ltv_cumulative(w.revenue, w.next_state)


def retention_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Day-N retention as a share of the cohort."""
    w = window(spark, folder)
    return analytics.retention_rate(w.retention, w.next_state)


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort size and retained devices on days 2-8, 15 and 31."""
    w = window(spark, folder)
    return analytics.retention_matrix(w.attribution, w.retention)


def cohort_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct paying devices per cohort and day since activation."""
    return analytics.cohort_payers(window(spark, folder).payments)


# -- campaigns ----------------------------------------------------------------------------

def click_conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's ad clicks brought per plan and channel."""
    w = window(spark, folder)
    clicks = monitor.click_source_read(w.inputs.android_clicks, w.inputs.ios_clicks)
    return campaigns.click_conversion_report(clicks, w.attribution, w.registrations, w.payments)


def click_fraud_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Signs of click fraud per plan and channel."""
    w = window(spark, folder)
    clicks = monitor.normalized_clicks(w.inputs.android_clicks, w.inputs.ios_clicks)
    return campaigns.click_fraud_screen(clicks, w.attribution)


def conversion_postbacks(spark: SparkSession, folder: str, out_root: str | None = None,
                         batch_id: int = 0) -> DataFrame:
    """What to report back to the ad networks; written to one outbox per channel, each event once."""
    w = window(spark, folder)
    rows = materialize(campaigns.conversion_postbacks(w.attribution, w.facts), "postbacks")
    batch.append_new(spark, rows.withColumn("channel", F.col("channel_id")),
                     out_root or new_work_dir(spark, "outbox"), "postbacks", batch_id, ["channel"], "event_seq")
    return rows


def lapsed_device_audience(spark: SparkSession, folder: str, lapse_days: int = 7) -> DataFrame:
    """Devices that stopped launching an app, with identifiers to reach them by."""
    w = window(spark, folder)
    return campaigns.lapsed_device_audience(w.next_state, w.valid, w.inputs.android_launch_log,
                                            w.inputs.ios_launch_log, lapse_days)


def reattribution_report(spark: SparkSession, folder: str, lookback_days: int = 7) -> DataFrame:
    """Devices activated long ago that launch again right after a new ad click."""
    w = window(spark, folder)
    return campaigns.reattribution_report(w.returning_launches, w.inputs.android_clicks,
                                          w.inputs.ios_clicks, lookback_days)


def cohort_revenue_forecast(spark: SparkSession, folder: str, cutoff: date | None = None) -> DataFrame:
    """Expected two-week revenue of the newest cohorts; ``cutoff`` is 17 days into the window by default."""
    w = window(spark, folder)
    if cutoff is None:
        first = w.attribution.agg(F.min(day_of(F.col("active_ts")))).first()[0]
        cutoff = (first or date(1970, 1, 1)) + timedelta(days=17)
    return campaigns.cohort_revenue_forecast(w.attribution, w.payments, cutoff)


# -- stored reports ---------------------------------------------------------------------

def report_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily report with this window's counts added."""
    stored = load_report(spark, folder, "base_report")
    return reports.merge_base_report(stored, window(spark, folder).base_stats)


def report_day_backfill(spark: SparkSession, folder: str, day: date | None = None,
                        out_root: str | None = None) -> DataFrame:
    """The stored daily report with one day recomputed from the messages.

    The report is kept below ``out_root`` by day, and only that day's rows are written.
    """
    w = window(spark, folder)
    if day is None:
        day = w.events.agg(F.min(day_of(F.col("event_ts")))).first()[0]
    return batch.replace_report_day(load_report(spark, folder, "base_report"), w.base_stats, day,
                                    f"{out_root or new_work_dir(spark, 'reports')}/base_report")


def report_rebuild_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Daily launches and activations recomputed from the stored logs."""
    w = window(spark, folder)
    i = w.inputs
    return reports.report_rebuild_from_logs(i.android_active_log, i.ios_active_log,
                                            i.android_launch_log, i.ios_launch_log,
                                            w.rebuilt_state)


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily report rows that disagree with the logs."""
    w = window(spark, folder)
    i = w.inputs
    rebuilt = reports.report_rebuild_from_logs(i.android_active_log, i.ios_active_log,
                                               i.android_launch_log, i.ios_launch_log,
                                               w.rebuilt_state)
    log_times = (state.activation_rows(i.android_active_log, i.ios_active_log).select("ts")
                 .unionByName(state.launch_rows(i.android_launch_log, i.ios_launch_log).select("ts")))
    latest = log_times.agg(F.max(day_of(F.col("ts")))).first()[0]
    stored = load_report(spark, folder, "base_report")
    return reports.report_reconciliation(stored, rebuilt, F.lit(latest).cast("date"))


# -- state recovery and export ----------------------------------------------------------

def device_state_recovery(spark: SparkSession, folder: str, out_root: str | None = None,
                          batch_id: int = 0) -> DataFrame:
    """Stored state with every cache miss rebuilt from the logs.

    Writes the state as cache entries, and the cache keys that are lost for good.
    """
    w = window(spark, folder)
    batch.run_device_state_recovery(spark, w, out_root or new_work_dir(spark, "recovery"), batch_id)
    return w.stored_state


def device_state_export(spark: SparkSession, folder: str,
                        make_client: Callable[[], KeyValueClient] | None = None) -> DataFrame:
    """The next device state as cache keys and JSON values, sent to the store of ``make_client``.

    Without a client the entries go to a store of files in the shared work folder.
    """
    entries = materialize(state.device_state_json(window(spark, folder).next_state), "cache")
    export_key_values(entries, make_client or partial(FileStore, new_work_dir(spark, "device-cache")))
    return entries


# -- the whole batch job ----------------------------------------------------------------

def _stored_reports(spark: SparkSession, folder: str) -> batch.StoredReports:
    return batch.StoredReports(**{name: load_report(spark, folder, f"{name}_report")
                                  for name in ("base", "retention", "revenue")})


def attribution_batch(spark: SparkSession, folder: str, out_root: str | None = None,
                      batch_id: int = 0) -> DataFrame:
    """Run the batch job into ``out_root`` and return the committed facts.

    A batch goes on from the state and reports of the batch before it in ``out_root``.
    """
    out_root = out_root or new_work_dir(spark, "attribution-batch")
    w, stored = batch.next_window(spark, load_inputs(spark, folder), _stored_reports(spark, folder), out_root, batch_id)
    batch.run_attribution_batch(spark, w, stored, out_root, batch_id)
    return files.read_batch(spark, f"{out_root}/facts", batch_id)


def _by_day(rows: DataFrame, key: str, purpose: str) -> DataFrame:
    """``rows`` stored in a folder for each ``day``; ``key`` deals a long day to several tasks."""
    path = new_work_dir(rows.sparkSession, purpose)
    (rows.repartition("day", F.pmod(F.xxhash64(key), F.lit(DAY_PARTS)))
     .write.partitionBy("day").parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def daily_incremental_run(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Run the batch job for one UTC day after the other; returns the retention report after the last.

    Days that are done in ``out_root`` are left as they are.  Messages are decoded and
    clicks looked through once for all other days, so that a day costs no more for either
    than its own messages and their clicks.
    """
    out_root = out_root or new_work_dir(spark, "daily")
    inputs, options = load_inputs(spark, folder), WindowOptions()
    stored = _stored_reports(spark, folder)
    utc_day = day_of(F.col("event_ts"))
    # One row for each day.
    days = {(day - date(1970, 1, 1)).days: day
            for (day,) in inputs.app_events.select(utc_day.alias("day")).distinct().orderBy("day").collect()}
    if not days:
        return reports.merge_retention_report(stored.retention, stored.retention.limit(0))
    done = files.committed_batches(spark, out_root)
    if ahead := {number: day for number, day in days.items() if number not in done}:
        envelope = inputs.app_events.filter(utc_day.isin(*ahead.values()))
        messages = _by_day(decode.with_raw_rejects(decode.decode_messages(envelope)).withColumn("day", utc_day),
                           "event_seq", "messages-by-day")
        launches = messages.filter(F.col("reason").isNull() & (F.col("topic") == "launch"))
        clicks = _by_day(attr.earliest_clicks_by_day(launches, inputs.android_clicks, inputs.ios_clicks,
                                                     options.attribution), "value", "clicks-by-day")
    for number, day in ahead.items():
        messages_now, clicks_now = (rows.filter(F.col("day") == F.lit(day)).drop("day") for rows in (messages, clicks))
        w, before = batch.next_window(spark, inputs, stored, out_root, number, options,
                                      decoded=spread(messages_now), earliest_clicks=clicks_now)
        batch.run_attribution_batch(spark, w, before, out_root, number)
    return files.read_batch(spark, f"{out_root}/reports/retention", max(days)).select(*reports.RETENTION_COLUMNS)


# -- streaming jobs ---------------------------------------------------------------------
# Each runs the stream over the folder's message table until it is drained
# (available-now trigger) and returns what the stream committed.  In
# production the same handlers run on a 5-second processing-time trigger.

def micro_batch_stream(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Which messages each micro-batch handled."""
    out_root = out_root or new_work_dir(spark, "micro-batch")
    query = micro_batch.start_micro_batches(
        stream_source.message_stream(spark, folder), micro_batch.batch_ledger_handler(spark, out_root),
        f"{out_root}/_checkpoint", available_now=True)
    micro_batch.run_until_done(query)
    return micro_batch.batch_ledger(spark, out_root)


def event_ingest(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Valid events landed from the message stream (rejects land beside them)."""
    out_root = out_root or new_work_dir(spark, "event-ingest")
    query = micro_batch.start_micro_batches(
        stream_source.message_stream(spark, folder), micro_batch.ingest_handler(spark, out_root),
        f"{out_root}/_checkpoint", available_now=True)
    micro_batch.run_until_done(query)
    return micro_batch.landed_events(spark, out_root).select(
        "event_seq", "topic", "event_ts", "os", "app_id", "device_id", "amount")


def running_counter(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Running message counts and payment totals per app and topic."""
    out_root = out_root or new_work_dir(spark, "running-counter")
    query = counters.start_running_counter(spark, stream_source.message_stream(spark, folder), out_root,
                                           f"{out_root}/_checkpoint", available_now=True)
    micro_batch.run_until_done(query)
    return counters.current_totals(spark, out_root)


def run_attribution_stream(spark: SparkSession, folder: str, out_root: str | None = None,
                           envelope: DataFrame | None = None) -> stream_job.AttributionStream:
    """Run the streaming attribution job until the click and message tables are drained."""
    out_root = out_root or new_work_dir(spark, "attribution-stream")
    job = stream_job.AttributionStream(spark, load_inputs(spark, folder), out_root)
    job.start(stream_source.message_stream(spark, folder) if envelope is None else envelope,
              stream_source.click_streams(spark, folder), available_now=True)
    return job


def attribution_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched facts of the streaming attribution job."""
    return run_attribution_stream(spark, folder).facts()


def streaming_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Device state kept by the streaming job."""
    return run_attribution_stream(spark, folder).final_state()


def streaming_daily_reports(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The daily report kept current by the streaming job; adds its counts to the three stored reports."""
    job = run_attribution_stream(spark, folder, out_root)
    for name in stream_job.REPORTS:
        stored = load_report(spark, folder, f"{name}_report")
        job.stored_report(name, stored).write.mode("overwrite").parquet(f"{job.root}/stored/{name}_report")
    return job.final_report("base")
