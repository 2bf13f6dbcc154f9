"""Decoding and validation of the message envelope.

A message is ``(event_seq, topic, value, event_ts)`` where ``value`` is the
UTF-8 JSON object an app SDK sent.  Replayed copies share ``event_seq`` and are
identical.  Decoding is a narrow projection (``from_json`` with an explicit
schema), so it runs inside whole-stage codegen with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcohort.functions.amounts import parse_amount
from adcohort.functions.json_text import parse_object

# Keys read from the payload; unknown keys (sdkver, ext, ...) are ignored.
PAYLOAD_FIELDS = (
    "os string, appid string, imei string, oaid string, androidid string, mac string, "
    "ip string, ipAddress string, externalip string, uuid string, idfa string, "
    "caid1 string, caid2 string, deviceModel string, amount string"
)

ANDROID, IOS = 1, 2
TOPICS = ("launch", "reg", "pay")

# Reasons a message is rejected, in the order they are checked.
REJECT_REASONS = ("not_json", "bad_os", "no_app", "no_device", "bad_amount")

EVENT_COLUMNS = ["event_seq", "topic", "event_ts", "os", "app_id", "device_id", "imei", "oaid",
                 "androidid", "mac", "ip", "external_ip", "uuid", "idfa", "caid1", "caid2",
                 "model", "amount"]
REJECT_COLUMNS = ["event_seq", "topic", "event_ts", "reason", "raw_value"]


def _present(value: Column) -> Column:
    return value.isNotNull() & (value != "")


def decode_messages(envelope: DataFrame, record: Sequence[str] = ("event_seq", "topic")) -> DataFrame:
    """Decode every row; ``reason`` is null for a valid message.

    Columns: EVENT_COLUMNS plus ``reason`` and ``raw_value``.  ``record`` names the
    columns that tell messages apart, ``topic`` among them.  Copies are not
    removed here.
    """
    text = F.col("value").cast("string")
    decoded = envelope.select(
        *record, "event_ts",
        text.alias("raw_value"),
        parse_object(text, PAYLOAD_FIELDS).alias("p"),
    )
    p = F.col("p")
    os_code = F.when(p["os"] == "1", F.lit(ANDROID)).when(p["os"] == "2", F.lit(IOS))
    is_android = os_code == ANDROID
    is_ios = os_code == IOS
    device_id = F.when(is_android, p["oaid"]).when(is_ios, p["uuid"])
    amount = parse_amount(p["amount"])
    is_pay = F.col("topic") == "pay"
    not_json = F.col("raw_value").isNull() | p.isNull() | ~F.is_valid_utf8(F.col("raw_value"))
    reason = (F.when(not_json, F.lit("not_json"))
              .when(os_code.isNull(), F.lit("bad_os"))
              .when(~_present(p["appid"]), F.lit("no_app"))
              .when(~_present(device_id), F.lit("no_device"))
              .when(is_pay & amount.isNull(), F.lit("bad_amount")))
    return decoded.select(
        *record, "event_ts",
        os_code.alias("os"),
        p["appid"].alias("app_id"),
        device_id.alias("device_id"),
        F.when(is_android, p["imei"]).alias("imei"),
        F.when(is_android, p["oaid"]).alias("oaid"),
        F.when(is_android, p["androidid"]).alias("androidid"),
        F.when(is_android, p["mac"]).alias("mac"),
        F.when(is_android, p["ip"]).when(is_ios, p["ipAddress"]).alias("ip"),
        p["externalip"].alias("external_ip"),
        F.when(is_ios, p["uuid"]).alias("uuid"),
        F.when(is_ios, p["idfa"]).alias("idfa"),
        F.when(is_ios, p["caid1"]).alias("caid1"),
        F.when(is_ios, p["caid2"]).alias("caid2"),
        F.when(is_ios, p["deviceModel"]).alias("model"),
        F.when(is_pay, amount).alias("amount"),
        reason.alias("reason"),
        "raw_value",
    )


def with_raw_rejects(decoded: DataFrame) -> DataFrame:
    """``decoded`` with the raw text of rejected messages only."""
    return decoded.withColumn("raw_value", F.when(F.col("reason").isNotNull(), F.col("raw_value")))


def valid_messages(envelope: DataFrame) -> DataFrame:
    """Valid messages with copies kept (callers dedup where their shuffle allows)."""
    return decode_messages(envelope).filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def decode_events(envelope: DataFrame) -> DataFrame:
    """One row per distinct ``event_seq`` whose message is valid."""
    return valid_messages(envelope).dropDuplicates(["event_seq"])


def malformed_events(envelope: DataFrame) -> DataFrame:
    """One row per distinct ``event_seq`` that is not valid, with the first failing check."""
    return (decode_messages(envelope)
            .filter(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS)
            .dropDuplicates(["event_seq"]))


def dedup_replayed_messages(envelope: DataFrame) -> DataFrame:
    """One row per distinct ``event_seq``, all four envelope columns as stored."""
    return envelope.select("event_seq", "topic", "value", "event_ts").dropDuplicates(["event_seq"])
