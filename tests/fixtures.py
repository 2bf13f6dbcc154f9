"""Small hand-made inputs for tests; every identifier below is made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from adcohort.sources.tables import Inputs

ENVELOPE = "event_seq bigint, topic string, value binary, event_ts timestamp"
ANDROID_CLICKS = ("click_id bigint, click_ts timestamp, imei_md5 string, oaid_md5 string, "
                  "androidid_md5 string, mac_md5 string, external_ip string, ip string, "
                  "plan_id string, channel_id string")
IOS_CLICKS = ("click_id bigint, click_ts timestamp, external_ip string, idfa_md5 string, "
              "caid1 string, caid2 string, plan_id string, channel_id string")
ANDROID_LOG = ("appid string, imei_md5 string, oaid_md5 string, androidid_md5 string, "
               "mac_md5 string, ip string, external_ip string, plan_id string, channel_id string")
IOS_LOG = ("appid string, uuid_md5 string, idfa_md5 string, model string, ip string, "
           "external_ip string, plan_id string, channel_id string")


def ts(text: str) -> datetime:
    """UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def wall(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt)


def android(app: str, imei: str, oaid: str, ip: str, **extra) -> dict:
    return {"os": 1, "appid": app, "imei": imei, "oaid": oaid, "androidid": "",
            "mac": "", "ip": "10.0.0.1", "externalip": ip, **extra}


def ios(app: str, uuid: str, idfa: str, ip: str, **extra) -> dict:
    return {"os": 2, "appid": app, "uuid": uuid, "idfa": idfa, "deviceModel": "phone",
            "ipAddress": "10.0.0.2", "externalip": ip, **extra}


def message(seq: int, topic: str, when: str, payload) -> tuple:
    if isinstance(payload, (dict, list)):
        body = json.dumps(payload).encode()
    elif isinstance(payload, str):
        body = payload.encode()
    else:
        body = payload
    return (seq, topic, body, ts(when))


def make_inputs(spark: SparkSession, messages, android_clicks=(), ios_clicks=(),
                cache=(), android_active=(), ios_active=(), android_launch=(), ios_launch=()
                ) -> Inputs:
    return Inputs(
        app_events=spark.createDataFrame(list(messages), ENVELOPE),
        android_clicks=spark.createDataFrame(list(android_clicks), ANDROID_CLICKS),
        ios_clicks=spark.createDataFrame(list(ios_clicks), IOS_CLICKS),
        android_active_log=spark.createDataFrame(list(android_active), ANDROID_LOG + ", active_time timestamp_ntz"),
        ios_active_log=spark.createDataFrame(list(ios_active), IOS_LOG + ", active_time timestamp_ntz"),
        android_launch_log=spark.createDataFrame(list(android_launch), ANDROID_LOG + ", launch_time timestamp_ntz"),
        ios_launch_log=spark.createDataFrame(list(ios_launch), IOS_LOG + ", launch_time timestamp_ntz"),
        device_cache=spark.createDataFrame(list(cache), "key string, value string"),
    )


def golden_inputs(spark: SparkSession) -> Inputs:
    """Three devices: A (Android), B (iOS), C (Android), two apps."""
    a1 = android("1", "iA", "oA", "x1")
    a2 = android("2", "iA", "oA", "x1")
    b = ios("1", "uB", "fB", "x2")
    c = android("1", "iC", "oC", "x3")
    messages = [
        message(1, "launch", "2024-01-01 10:00", a1),
        message(2, "launch", "2024-01-01 18:00", a1),
        message(3, "reg", "2024-01-01 18:05", a1),
        message(4, "pay", "2024-01-01 19:00", {**a1, "amount": "6.00"}),
        message(5, "launch", "2024-01-01 23:59:59", b),
        message(6, "launch", "2024-01-02 00:00:01", b),
        message(7, "pay", "2024-01-02 08:00", {**c, "amount": "30.00"}),
        message(8, "launch", "2024-01-02 09:00", c),
        message(9, "launch", "2024-01-03 09:00", a1),
        message(10, "launch", "2024-01-03 20:00", a1),
        message(11, "pay", "2024-01-03 21:00", {**a1, "amount": 12.5}),
        message(12, "pay", "2024-01-03 22:00", {**a1, "amount": "0.50"}),
        message(13, "reg", "2024-01-04 10:00", a1),
        message(14, "launch", "2024-01-04 11:00", a2),
    ]
    android_clicks = [
        (1, ts("2024-01-01 08:00"), None, "oA", None, None, None, None, "11", "1"),
        (2, ts("2024-01-01 09:00"), "iA", None, None, None, None, None, "12", "2"),
        (3, ts("2024-01-01 09:30"), "iA", None, None, None, None, None, "13", "2"),
        (6, ts("2024-01-02 12:00"), None, "oC", None, None, None, None, "14", "1"),
    ]
    ios_clicks = [
        (4, ts("2023-12-20 10:00"), "x2", None, None, None, "21", "3"),
        (5, ts("2024-01-01 07:00"), None, "fB", None, None, "22", "3"),
    ]
    return make_inputs(spark, messages, android_clicks, ios_clicks)


def as_rows(df, columns=None):
    """Collect a small test result as sorted tuples with plain Python values."""
    columns = columns or df.columns
    out = []
    for row in df.select(*columns).collect():
        values = []
        for v in row:
            if isinstance(v, Decimal):
                v = str(v)
            elif isinstance(v, datetime):
                v = v.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S") if v.tzinfo else v.strftime("%Y-%m-%d %H:%M:%S")
            elif hasattr(v, "isoformat"):
                v = v.isoformat()
            values.append(v)
        out.append(tuple(values))
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))
