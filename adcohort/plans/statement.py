"""The DuckDB statement of the batch window as single queries.

``window_statement.sql`` defines one view per step and per job result;
``statement_query(name)`` turns the whole file into one ``WITH`` query that
selects that view, so it runs as a single statement over the input tables.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_VIEW = re.compile(r"CREATE OR REPLACE TEMP VIEW (\w+) AS\s+(.*)", re.S)


@lru_cache(maxsize=1)
def _views() -> tuple[tuple[str, str], ...]:
    text = resources.files("adcohort.plans").joinpath("window_statement.sql").read_text()
    views = []
    for statement in text.split(";"):
        body = "\n".join(line for line in statement.splitlines()
                         if not line.strip().startswith("--")).strip()
        match = _VIEW.match(body)
        if match:
            views.append((match.group(1), match.group(2)))
    return tuple(views)


def statement_views() -> list[str]:
    return [name for name, _ in _views()]


def statement_query(view: str) -> str:
    """One DuckDB query returning the rows of ``view``."""
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in _views())
    return f"WITH {ctes}\nSELECT * FROM {view}"


# Job results the statement covers.
STATEMENT_JOBS = (
    "decode_events", "state_with_fallback", "rebuild_device_state", "attribute_android",
    "attribute_ios", "launch_sequence", "enrich_returning_launch", "enrich_registration",
    "enrich_payment", "orphan_events", "known_device_check", "classify_devices",
    "daily_base_stats", "retention_stats", "cohort_revenue_stats", "route_by_topic",
    "device_identity", "earliest_activation", "latest_launch", "daily_active_devices",
    "malformed_events", "normalize_identifiers", "click_source_read", "activations_without_launch",
    "hash_identifiers", "stamp_times", "cohort_day_index", "route_by_platform", "next_device_state",
    "activation_log", "launch_log", "registration_log", "payment_log", "tier_match_breakdown",
    "click_to_activation_latency", "cohort_payers", "attribute_last_click",
    "attribute_with_lookback", "select_click", "lookback_attribution_diff",
    "last_click_attribution_diff", "retention_rate", "cohort_ltv_cumulative", "retention_matrix",
    "activation_to_registration", "plan_performance_summary", "shared_ip_fanout",
    "ios_ip_model_identity", "ingest_volume_monitor", "late_events_stream",
    "report_rebuild_from_logs", "report_merge", "device_state_recovery", "attribution_batch",
    "event_ingest", "running_counter", "attribute_ios_caid", "event_log_append",
    "report_reconciliation", "report_day_backfill", "device_state_export", "device_state_json",
    "streaming_device_state", "attribution_stream", "streaming_daily_reports",
    "parse_device_cache", "attribute_orphan_payment",
)
