"""The skew-safe running aggregate against a direct computation."""

import random

from pyspark.sql import functions as F

from adcohort.operators.ordered import running_aggregate


def brute(rows, how, following):
    out = {}
    for rid, key, t, value in rows:
        others = [v for (_, k, tt, v) in rows
                  if k == key and v is not None and ((tt, _) > (t, rid) if following else (tt, _) < (t, rid))]
        if how == "sum":
            out[rid] = sum(others)
        elif others:
            out[rid] = max(others) if how == "max" else min(others)
        else:
            out[rid] = None
    return out


def test_matches_direct_computation_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for rid in range(400):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 20)}"
        value = rng.choice([None, rng.randint(0, 1000)])
        rows.append((rid, key, rng.randint(0, 50), value))
    df = spark.createDataFrame(rows, "rid long, key string, t long, value long")
    for how in ("max", "min", "sum"):
        for following in (False, True):
            for heavy_rows in (None, 30):
                got = running_aggregate(df, ["key"], ["t", "rid"], F.floor(F.col("t") / 7),
                                        F.col("value"), "out", how=how, following=following,
                                        heavy_rows=heavy_rows)
                result = {r["rid"]: r["out"] for r in got.collect()}
                assert result == brute(rows, how, following), (how, following, heavy_rows)


def test_global_order_without_keys(spark):
    rows = [(rid, "all", rid % 13, (rid * 37) % 101) for rid in range(200)]
    df = spark.createDataFrame(rows, "rid long, key string, t long, value long")
    got = running_aggregate(df, [], ["rid"], F.floor(F.col("rid") / 16), F.col("value"), "out")
    assert {r["rid"]: r["out"] for r in got.collect()} == brute(
        [(rid, "all", rid, v) for rid, _, _, v in rows], "max", False)


def test_dedup_in_the_same_shuffle(spark):
    rows = [(1, "a", 1, 5), (1, "a", 1, 5), (2, "a", 2, 7), (3, "a", 3, None)]
    df = spark.createDataFrame(rows, "rid long, key string, t long, value long")
    got = running_aggregate(df, ["key"], ["t", "rid"], F.col("t"), F.col("value"), "out",
                            dedup_on=["rid"])
    assert sorted((r["rid"], r["out"]) for r in got.collect()) == [(1, None), (2, 5), (3, 7)]


def test_running_count_ignores_copies_on_both_paths(spark):
    rows = [(rid, "hot" if rid % 3 else f"k{rid}", rid // 4, 1) for rid in range(60)]
    rows += rows[::5]
    df = spark.createDataFrame(rows, "rid long, key string, t long, value long")
    expected = brute(sorted(set(rows)), "sum", False)
    for heavy_rows in (None, 10):
        got = running_aggregate(df, ["key"], ["t", "rid"], F.col("t"), F.col("value"), "out",
                                how="sum", dedup_on=["rid"], heavy_rows=heavy_rows)
        assert {r["rid"]: r["out"] for r in got.collect()} == expected
