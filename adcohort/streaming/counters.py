"""Running totals per app and topic over the message stream.

A streaming aggregation in update mode: Spark keeps the totals in the state
store, and each batch emits only the keys it changed, as old total plus the
batch's values.  The handler puts them into the totals of the batch before, which
are one row for each key, and stores the totals as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adcohort.operators import decode
from adcohort.sinks import files


def running_totals(envelope: DataFrame) -> DataFrame:
    valid = decode.valid_messages(envelope.dropDuplicates(["event_seq"]))
    return (valid.groupBy("app_id", "topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum("amount").alias("_amount")))


def start_running_counter(spark: SparkSession, envelope: DataFrame, out_root: str,
                          checkpoint: str, available_now: bool = False,
                          trigger_seconds: int = 5) -> StreamingQuery:
    def handle(updates: DataFrame, batch_id: int) -> None:
        if files.is_committed(spark, out_root, batch_id):
            return
        last = files.latest_committed(spark, out_root, before=batch_id)
        totals = updates
        if last is not None:
            before = files.read_batch(spark, f"{out_root}/totals", last)
            totals = updates.unionByName(before.join(updates, ["app_id", "topic"], "left_anti"))
        files.write_batch(totals, f"{out_root}/totals", batch_id)
        files.mark_committed(spark, out_root, batch_id)

    writer = (running_totals(envelope).writeStream.outputMode("update")
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def current_totals(spark: SparkSession, out_root: str) -> DataFrame:
    totals = files.read_batch(spark, f"{out_root}/totals", files.latest_committed(spark, out_root))
    return totals.select("app_id", "topic", "messages",
                         F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(28,2)").alias("amount_total"))
