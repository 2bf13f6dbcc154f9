"""The whole batch job writes every output once per batch id."""

import os
from datetime import date

import pytest

from adcohort.jobs import daily_incremental_run
from adcohort.operators import attribution, decode
from adcohort.plans.model import AttributionWindow
from adcohort.sinks.key_value import FileStore, export_key_values, read_file_store

from fixtures import as_rows, golden_inputs


def test_merge_adds_into_stored_counters(spark):
    from adcohort.operators.reports import merge_base_report
    stored = spark.createDataFrame(
        [("1", "12", "2024-01-01", "9", 5, 1, 0), ("1", "12", "2024-01-01", "8", 1, 0, 0),
         ("1", "99", "2024-01-01", "4", 1, 1, 1)],
        "app_id string, plan_id string, stat_date string, channel_id string, launch_count bigint, "
        "active_count bigint, reg_count bigint").selectExpr(
        "app_id", "plan_id", "cast(stat_date as date) stat_date", "channel_id", "launch_count",
        "active_count", "reg_count")
    w = AttributionWindow(golden_inputs(spark))
    merged = {(r[0], r[1], r[2]): r[3:] for r in as_rows(merge_base_report(stored, w.base_stats))}
    assert merged[("1", "12", "2024-01-01")] == ("8", 8, 2, 1)
    assert merged[("1", "99", "2024-01-01")] == ("4", 1, 1, 1)
    assert merged[("2", "12", "2024-01-04")] == ("2", 1, 1, 0)


def test_state_json_round_trip(spark):
    from adcohort.operators import state
    w = AttributionWindow(golden_inputs(spark))
    encoded = state.device_state_json(w.next_state)
    decoded = state.parse_device_cache(encoded)
    assert decoded.filter("not valid").count() == 0
    original = as_rows(w.next_state)
    assert as_rows(decoded.drop("valid")) == original


def test_state_is_exported_and_failed_exports_leave_nothing(spark, scratch):
    def export(rows, make_client=lambda: FileStore(f"{scratch}/store")):
        export_key_values(spark.createDataFrame(rows, "key string, value string"), make_client, batch_size=2)

    export([(f"k{i}", "old") for i in range(9)])
    export([("k1", "new"), ("k9", "new")])
    expected = sorted([(f"k{i}", "new" if i in (1, 9) else "old") for i in range(10)])
    assert as_rows(read_file_store(spark, f"{scratch}/store")) == expected

    class Failing(FileStore):
        def set_many(self, items):
            super().set_many(items)
            if ("k7", "bad") in items:
                raise OSError("made up for the test")

    with pytest.raises(Exception, match="made up for the test"):
        export([(f"k{i}", "bad") for i in range(9)], lambda: Failing(f"{scratch}/store"))
    assert as_rows(read_file_store(spark, f"{scratch}/store")) == expected
    assert os.listdir(f"{scratch}/store/_parts") == []
