"""Times and cached state do not depend on the session's time zone."""

import pytest

from adcohort.functions.times import day_of, time_text, utc_wall_to_instant, wall_time
from adcohort.operators.state import parse_device_cache
from pyspark.sql import functions as F


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_that_clocks_repeat(new_york):
    # 05:30 and 06:30 UTC are both 01:30 in New York on that day.
    df = new_york.range(2).select(F.timestamp_seconds(F.lit(1730611800) + F.col("id") * 3600).alias("ts"))
    rows = df.select(time_text(F.col("ts")), day_of(F.col("ts")).cast("string"),
                     (utc_wall_to_instant(wall_time(F.col("ts"))) == F.col("ts")),
                     time_text(F.col("ts"), "Asia/Shanghai")).collect()
    assert [tuple(r) for r in rows] == [
        ("2024-11-03 05:30:00", "2024-11-03", True, "2024-11-03 13:30:00"),
        ("2024-11-03 06:30:00", "2024-11-03", True, "2024-11-03 14:30:00")]


def test_cache_values_are_objects_of_text(spark):
    times = '"activetime":"2024-01-01 00:00:00","launchtime":"2024-01-01 00:00:00"'
    values = [f'{{{times},"planid":"12","channelid":"3"}}', f'{{{times},"planid":12,"channelid":"3"}}',
              f'{{{times},"planid":"12","channelid":"3"}} x', f'{{{times},"planid":"12"}}', None]
    df = spark.createDataFrame([(f"1-d{i}", v) for i, v in enumerate(values)], "key string, value string")
    assert {r.device_id: (r.valid, r.plan_id) for r in parse_device_cache(df).collect()} == {
        "d0": (True, "12"), "d1": (False, None), "d2": (False, None), "d3": (False, None), "d4": (False, None)}
