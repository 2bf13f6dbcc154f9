"""Device state as the key-value cache stores it.

Key: ``<app_id>-<device_id>``.  Value: a JSON object with exactly four text
fields in this order: activetime, launchtime, planid, channelid; times are UTC
``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcohort.functions.json_text import parse_object, text_only
from adcohort.functions.times import parse_utc_text, time_text

# A number never reads as a time, so only the identifiers need their JSON type.
CACHE_VALUE_FIELDS = "activetime string, launchtime string, planid variant, channelid variant"


def cache_key(app_id: Column, device_id: Column) -> Column:
    return F.concat(app_id, F.lit("-"), device_id)


def split_cache_key(key: Column) -> tuple[Column, Column]:
    """(app_id, device_id): the text before the first '-' and the rest."""
    cut = F.instr(key, "-")
    app_id = F.when(cut > 0, F.substring_index(key, "-", 1))
    device_id = F.when(cut > 0, key.substr(cut + F.lit(1), F.length(key)))
    return app_id, device_id


def encode_state(active_ts: Column, last_launch_ts: Column, plan_id: Column,
                 channel_id: Column) -> Column:
    """JSON text of one device state, fields in cache order, no blanks."""
    return F.to_json(F.struct(
        time_text(active_ts).alias("activetime"),
        time_text(last_launch_ts).alias("launchtime"),
        plan_id.alias("planid"),
        channel_id.alias("channelid"),
    ), {"ignoreNullFields": "false"})


def decode_state(value: Column) -> Column:
    """Struct of (valid, active_ts, last_launch_ts, plan_id, channel_id) from cache JSON."""
    parsed = parse_object(value, CACHE_VALUE_FIELDS)
    active_ts = parse_utc_text(parsed["activetime"])
    last_launch_ts = parse_utc_text(parsed["launchtime"])
    plan_id, channel_id = text_only(parsed["planid"]), text_only(parsed["channelid"])
    valid = (plan_id.isNotNull() & channel_id.isNotNull()
             & active_ts.isNotNull() & last_launch_ts.isNotNull())
    return F.struct(
        valid.alias("valid"),
        F.when(valid, active_ts).alias("active_ts"),
        F.when(valid, last_launch_ts).alias("last_launch_ts"),
        F.when(valid, plan_id).alias("plan_id"),
        F.when(valid, channel_id).alias("channel_id"),
    )
