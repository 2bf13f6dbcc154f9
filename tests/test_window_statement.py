"""The Spark plans against the set-based DuckDB statement of the same window."""

from importlib import resources

import duckdb
import pytest

from adcohort.plans.model import AttributionWindow, WindowOptions
from adcohort.sources.tables import load_inputs

from fixtures import as_rows

TABLES = ["app_events", "android_clicks", "ios_clicks", "android_active_log", "ios_active_log",
          "android_launch_log", "ios_launch_log", "device_cache", "base_report", "retention_report",
          "revenue_report"]


def statement(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    sql = resources.files("adcohort.plans").joinpath("window_statement.sql").read_text()
    for statement in sql.split(";"):
        body = "\n".join(line for line in statement.splitlines() if not line.strip().startswith("--"))
        if body.strip():
            con.execute(body)
    return con


def duck_rows(con, view, columns):
    quoted = ", ".join(f'"{c}"' for c in columns)
    rows = []
    for r in con.execute(f"SELECT {quoted} FROM {view}").fetchall():
        values = []
        for v in r:
            if hasattr(v, "astimezone") and getattr(v, "tzinfo", None) is not None:
                v = v.astimezone(__import__("datetime").timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            elif hasattr(v, "strftime") and hasattr(v, "hour"):
                v = v.strftime("%Y-%m-%d %H:%M:%S")
            elif hasattr(v, "isoformat"):
                v = v.isoformat()
            elif v.__class__.__name__ == "Decimal":
                v = str(v)
            values.append(v)
        rows.append(tuple(values))
    return sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


@pytest.mark.parametrize("scale,heavy_rows", [("sf0.001", None), ("odd", None), ("odd", 40)])
def test_window_matches_sql_statement(spark, data_dir, scale, heavy_rows):
    """With a low ``heavy_rows`` the busiest devices take the time-slice path."""
    folder = f"{data_dir}/{scale}"
    con = statement(folder)
    options = WindowOptions(heavy_device_rows=heavy_rows) if heavy_rows else WindowOptions()
    w = AttributionWindow(load_inputs(spark, folder), options)
    checks = {
        "stored_state": (w.stored_state, ["app_id", "device_id", "active_ts", "last_launch_ts",
                                          "plan_id", "channel_id", "source"]),
        "attribution": (w.attribution, ["os", "app_id", "device_id", "active_ts", "tier",
                                        "click_id", "plan_id", "channel_id"]),
        "base_stats": (w.base_stats, list(w.base_stats.columns)),
        "retention_stats": (w.retention, list(w.retention.columns)),
        "revenue_stats": (w.revenue, list(w.revenue.columns)),
        "facts": (w.facts, ["event_seq", "is_new", "exists", "active_ts", "plan_id",
                            "channel_id", "prev_launch_ts", "last_launch_ts"]),
    }
    for view, (df, columns) in checks.items():
        assert as_rows(df, columns) == duck_rows(con, view, columns), view
