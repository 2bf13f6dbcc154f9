"""Streaming equals batch for in-order splits; restarts and replays change nothing."""

import os
import subprocess
import sys
import time
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from adcohort import jobs
from adcohort.plans.model import AttributionWindow

from fixtures import as_rows, golden_inputs

ARROW_SCHEMA = pa.schema([("event_seq", pa.int64()), ("topic", pa.string()),
                          ("value", pa.binary()), ("event_ts", pa.timestamp("us", tz="UTC"))])


def write_files(folder, rows, per_file, start=0):
    """Write rows in arrival order, one file per chunk, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for k in range(0, len(rows), per_file):
        chunk = rows[k:k + per_file]
        table = pa.table({name: [r[i] for r in chunk] for i, name in enumerate(ARROW_SCHEMA.names)},
                         schema=ARROW_SCHEMA)
        pq.write_table(table, f"{folder}/part-{start + k // per_file:05d}.parquet")
        time.sleep(0.05)


def golden_messages(spark):
    return sorted(golden_inputs(spark).app_events.collect(), key=lambda r: r["event_seq"])


def test_stream_over_tables_of_several_files_in_a_plain_session(spark, scratch):
    inputs = golden_inputs(spark)
    for name in inputs.__dataclass_fields__:
        getattr(inputs, name).repartition(2).write.parquet(f"{scratch}/in/{name}.parquet")
    setting = "spark.sql.streaming.stateStore.providerClass"
    own = spark.conf.get(setting)
    spark.conf.unset(setting)
    try:
        job = jobs.run_attribution_stream(spark, f"{scratch}/in", f"{scratch}/out")
        facts, state, report = map(as_rows, (job.facts(), job.final_state(), job.final_report("base")))
    finally:
        spark.conf.set(setting, own)
    w = AttributionWindow(inputs)
    assert facts == as_rows(w.enriched)
    assert state == as_rows(w.next_state)
    assert report == as_rows(w.base_stats)
