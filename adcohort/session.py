"""Session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings that matter for these jobs at scale:
# - AQE re-plans joins at runtime (broadcast only when the measured side is small)
#   and splits skewed join partitions (one handset or one carrier IP can hold a
#   large share of all rows).
# - The RocksDB state store keeps streaming dedup state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    _STATE_STORE: _ROCKSDB,
    # Remove checkpoint files once the DataFrames that made them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "adcohort",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, whatever the session's own setting.

    Spark's default store cannot hold the state of ``transformWithState``.
    """
    own = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, own)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or land intermediate tables write below it.  On a
    cluster it must be storage every executor can reach, and it is required;
    only a local-mode session falls back to a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a private temporary folder.
        root = tempfile.mkdtemp(prefix="adcohort-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared work root for one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """The tables that ``materialize`` writes inside ``with`` blocks of this object.

    ``drop`` removes them, once what was computed from them is stored elsewhere.
    """

    _open: list["WorkTables"] = []

    def __init__(self):
        self.paths: list[str] = []

    def __enter__(self) -> "WorkTables":
        self._open.append(self)
        return self

    def __exit__(self, *error) -> None:
        self._open.pop()

    def drop(self, spark: SparkSession) -> None:
        while self.paths:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it from there.

    Used where one intermediate result feeds several branches of a plan.  Each
    branch reads only the columns it uses, the planner knows the table's real
    size, and a lost executor costs a re-read rather than a replay of the whole
    lineage.  The files stay until ``WorkTables`` drops them or the work folder is
    emptied between runs.
    """
    path = new_work_dir(df.sparkSession, purpose)
    for tables in WorkTables._open[-1:]:
        tables.paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
