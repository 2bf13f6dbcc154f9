"""Plan shape: native expressions only, no cartesian products or nested-loop joins."""

import pytest

from adcohort import jobs
from adcohort.operators import attribution as attr

QUERIES = ["daily_base_stats", "retention_stats", "cohort_revenue_stats", "attribute_last_click",
           "attribute_with_lookback", "enrich_payment", "select_click", "late_events_stream"]


def plan_text(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_or_pairwise_operators(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name}: {banned}"


def test_click_scan_reads_only_needed_columns(spark, data_dir):
    w = jobs.window(spark, f"{data_dir}/sf0.001")
    text = plan_text(w.attribute(attr.AttributionOptions()))
    assert ("ReadSchema: struct<click_id:bigint,click_ts:timestamp,imei_md5:string,"
            "oaid_md5:string,androidid_md5:string,mac_md5:string,external_ip:string,"
            "plan_id:string,channel_id:string>") in text
