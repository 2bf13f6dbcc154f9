"""Reading click tables from an external SQL store.

The read is split on ``click_id`` ranges into ``num_partitions`` parallel
queries; the time filter is pushed into each query's WHERE clause and only
the needed columns are selected, so the store returns just the rows and
columns the window needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.sources.tables import ANDROID_CLICK_COLUMNS, IOS_CLICK_COLUMNS


def read_clicks_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                     lower_id: int, upper_id: int, num_partitions: int,
                     since=None, until=None, properties: dict[str, str] | None = None
                     ) -> DataFrame:
    """Parallel read of one click table, optionally limited to ``since <= click_ts <= until``."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", "click_id")
              .option("lowerBound", str(lower_id))
              .option("upperBound", str(upper_id))
              .option("numPartitions", str(num_partitions))
              .option("fetchsize", "10000"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load().select(*columns)
    if since is not None:
        df = df.filter(F.col("click_ts") >= F.lit(since))
    if until is not None:
        df = df.filter(F.col("click_ts") <= F.lit(until))
    return df


def read_android_clicks_jdbc(spark: SparkSession, url: str, lower_id: int, upper_id: int,
                             num_partitions: int, **kwargs) -> DataFrame:
    return read_clicks_jdbc(spark, url, "log_android_click_data", ANDROID_CLICK_COLUMNS,
                            lower_id, upper_id, num_partitions, **kwargs)


def read_ios_clicks_jdbc(spark: SparkSession, url: str, lower_id: int, upper_id: int,
                         num_partitions: int, **kwargs) -> DataFrame:
    return read_clicks_jdbc(spark, url, "log_ios_click_data", IOS_CLICK_COLUMNS,
                            lower_id, upper_id, num_partitions, **kwargs)
