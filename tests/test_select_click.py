"""Every qualifying click of each activation, also where many devices share an identifier."""

from datetime import datetime, timedelta

from adcohort.operators import attribution as attr

START = datetime(2024, 1, 1)
DEVICES, CLICKS = 23, 11


def _selected(spark):
    acts = spark.createDataFrame(
        [(1, "a", f"d{n}", START + timedelta(hours=n), "100.64.0.1") for n in range(DEVICES)],
        "os int, app_id string, device_id string, active_ts timestamp, external_ip string")
    android = spark.createDataFrame(
        [(n, START + timedelta(hours=2 * n), None, None, None, None, "100.64.0.1", None, "7", "2") for n in range(CLICKS)],
        "click_id long, click_ts timestamp, imei_md5 string, oaid_md5 string, androidid_md5 string, mac_md5 string, "
        "external_ip string, ip string, plan_id string, channel_id string")
    ios = spark.createDataFrame([], "click_id long, click_ts timestamp, external_ip string, idfa_md5 string, "
                                    "caid1 string, caid2 string, plan_id string, channel_id string")
    return attr.select_click(acts, android, ios, attr.attribute(acts, android, ios))


def test_slices_of_a_shared_identifier_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(attr, "SLICE_ACTIVATIONS", 4)
    found = [(r.device_id, r.click_id, r.rank_in_tier, r.chosen) for r in _selected(spark).collect()]
    assert sorted(found) == sorted((f"d{n}", c, c + 1, c == 0) for n in range(DEVICES) for c in range(CLICKS) if 2 * c <= n)


def test_pairs_are_not_moved_after_the_join_that_makes_them(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    own = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = _selected(spark)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, own)
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "click_id" not in last_join and "value" in last_join
