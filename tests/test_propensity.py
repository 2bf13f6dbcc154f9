"""Held-out ranking quality of the payer propensity scores."""

import datetime

from pyspark.sql import functions as F

from adcohort import jobs
from adcohort.operators import propensity


def test_scores_rank_payers_above_non_payers(spark, data_dir):
    w = jobs.window(spark, f"{data_dir}/sf0.01")
    labelled = propensity.payer_labels(w.attribution, w.activations,
                                       w.events.filter(F.col("topic") == "pay"))
    scores = propensity.payer_propensity(labelled)
    last = w.events.agg(F.max("event_ts")).first()[0]
    rows = (scores.join(labelled.select("os", "app_id", "device_id", "label", "active_ts"),
                        ["os", "app_id", "device_id"])
            .filter(F.col("active_ts") <= F.lit(last - datetime.timedelta(days=7)))
            .select("score", "label").collect())
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    pos = [r["score"] for r in rows if r["label"] == 1.0]
    neg = [r["score"] for r in rows if r["label"] == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.55


def test_devices_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(tier):
        computed.add(1)
        return tier

    start = datetime.date(2024, 1, 1)
    rows = [(1, "a", f"d{n}", n % 3, "2", "m", float(n % 2), start + datetime.timedelta(days=n)) for n in range(30)]
    labelled = spark.createDataFrame(rows, "os int, app_id string, device_id string, tier int, channel_id string, "
                                           "model string, label double, active_date date")
    labelled = labelled.withColumn("tier", F.udf(count, "int")("tier"))
    assert propensity.payer_propensity(labelled).count() == 15
    assert computed.value == 30
