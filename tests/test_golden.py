"""The hand-sized scenario: three devices, six clicks, fourteen messages."""

from adcohort.operators import attribution as attr
from adcohort.plans.model import AttributionWindow

from fixtures import as_rows, golden_inputs


def test_daily_base_stats(spark):
    w = AttributionWindow(golden_inputs(spark))
    assert as_rows(w.base_stats) == [
        ("1", "0", "2024-01-02", "0", 1, 1, 0),
        ("1", "12", "2024-01-01", "2", 2, 1, 1),
        ("1", "12", "2024-01-03", "2", 2, 0, 0),
        ("1", "12", "2024-01-04", "2", 0, 0, 1),
        ("1", "21", "2024-01-01", "3", 1, 1, 0),
        ("1", "21", "2024-01-02", "3", 1, 0, 0),
        ("2", "12", "2024-01-04", "2", 1, 1, 0),
    ]


def test_retention_stats(spark):
    w = AttributionWindow(golden_inputs(spark))
    assert as_rows(w.retention) == [
        ("1", "12", "2024-01-01", 3, "2", 1),
        ("1", "21", "2024-01-01", 2, "3", 1),
    ]


def test_cohort_revenue_stats(spark):
    w = AttributionWindow(golden_inputs(spark))
    assert as_rows(w.revenue) == [
        ("1", "12", "2024-01-01", 1, "2", "6.00", 1, "2024-01-01"),
        ("1", "12", "2024-01-01", 3, "2", "13.00", 2, "2024-01-03"),
    ]


def test_orphan_payment_is_set_aside(spark):
    w = AttributionWindow(golden_inputs(spark))
    assert as_rows(w.orphans, ["event_seq", "topic"]) == [(7, "pay")]


def test_tiers_and_organic(spark):
    w = AttributionWindow(golden_inputs(spark))
    got = as_rows(w.attribution, ["app_id", "device_id", "tier", "click_id", "plan_id"])
    assert got == [("1", "oA", 1, 2, "12"), ("1", "oC", 0, None, "0"),
                   ("1", "uB", 1, 4, "21"), ("2", "oA", 1, 2, "12")]


def test_lookback_moves_b_to_idfa(spark):
    w = AttributionWindow(golden_inputs(spark))
    got = w.attribute(attr.AttributionOptions(lookback_days=7))
    assert as_rows(got.filter("device_id = 'uB'"), ["tier", "plan_id"]) == [(2, "22")]


def test_last_click_moves_a_to_plan_13(spark):
    w = AttributionWindow(golden_inputs(spark))
    got = w.attribute(attr.AttributionOptions(choice="last"))
    assert as_rows(got.filter("device_id = 'oA'"), ["app_id", "plan_id"]) == [("1", "13"), ("2", "13")]
