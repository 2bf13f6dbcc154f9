"""Landing the records of partitioned topics, each once and in one order.

A record is known by its topic, partition and offset; offsets repeat between
partitions and tell nothing of the order between them.  Messages are therefore
put in order by record time, then topic, partition and offset, which does not
depend on how the topics were read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.functions.times import day_of, time_bucket
from adcohort.operators import decode
from adcohort.operators.ordered import running_aggregate
from adcohort.operators.timeline import DEVICE_KEY, HEAVY_DEVICE_ROWS
from adcohort.session import new_work_dir
from adcohort.sinks import files
from adcohort.streaming import micro_batch
from adcohort.streaming.source import TOPICS, topic_rank

RECORD = ("topic", "partition", "offset")


def landing_handler(spark: SparkSession, out_root: str) -> micro_batch.BatchHandler:
    """Write a batch's valid messages by day, and its rejected records with the reason."""

    def land(batch: DataFrame, batch_id: int) -> None:
        if files.is_committed(spark, out_root, batch_id):
            return
        decoded = decode.decode_messages(batch.withColumnRenamed("timestamp", "event_ts"), RECORD).persist()
        try:
            events = decoded.filter(F.col("reason").isNull()).drop("reason", "raw_value")
            files.write_batch(events.withColumn("event_date", day_of(F.col("event_ts"))), f"{out_root}/events",
                              batch_id, ["event_date"])
            files.write_batch(decoded.filter(F.col("reason").isNotNull())
                              .select(*RECORD, "event_ts", "reason", "raw_value"), f"{out_root}/rejects", batch_id)
            files.mark_committed(spark, out_root, batch_id)
        finally:
            decoded.unpersist()

    return land


def start_topic_ingest(spark: SparkSession, records: DataFrame, out_root: str, available_now: bool = False):
    """Land a stream of broker records (topic, partition, offset, value, timestamp) below ``out_root``."""
    return micro_batch.start_micro_batches(
        records.select(*RECORD, "value", "timestamp"), landing_handler(spark, out_root), f"{out_root}/_checkpoint",
        available_now=available_now, log=RECORD[:2], offset=RECORD[2])


def ordered_messages(events: DataFrame, topics: Sequence[str] = TOPICS,
                     heavy_rows: int | None = HEAVY_DEVICE_ROWS) -> DataFrame:
    """Landed messages with ``device_order``, their number among the messages of their device."""
    before = running_aggregate(
        events, keys=DEVICE_KEY, order=["event_ts", topic_rank(topics), "partition", "offset"],
        bucket=time_bucket(F.col("event_ts"), 600), value=F.lit(1), out="_before", how="sum", heavy_rows=heavy_rows)
    return before.select(*RECORD, "event_ts", *DEVICE_KEY, (F.col("_before") + 1).alias("device_order"))


def ingest_topics(spark: SparkSession, records: DataFrame, out_root: str | None = None) -> DataFrame:
    """Land what the topics hold now, and return all landed messages in their devices' order."""
    out_root = out_root or new_work_dir(spark, "topics")
    micro_batch.run_until_done(start_topic_ingest(spark, records, out_root, available_now=True))
    return ordered_messages(files.read_committed(spark, out_root, f"{out_root}/events"))
