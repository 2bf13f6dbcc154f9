"""Export of device state to an external key-value store.

The rows go through a Spark data source: every task opens a client on its
executor and hands it the rows in groups; when all tasks are done the writes are
published, and when one fails for good they are discarded.  Every key is an
overwrite, so exporting the same state twice leaves the same store.

A client for a cache that makes writes visible at once has nothing to publish.
``FileStore`` keeps the entries in a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


class KeyValueClient(Protocol):
    def set_many(self, items: Iterable[tuple[str, str]]) -> None: ...

    def close(self) -> Any:
        """End the writes of one task; the result is given to ``publish`` or ``discard``."""

    def publish(self, results: list[Any]) -> None: ...

    def discard(self, results: list[Any]) -> None: ...


@dataclass
class Written(WriterCommitMessage):
    result: Any


class KeyValueWriter(DataSourceWriter):
    def __init__(self, make_client: Callable[[], KeyValueClient], batch_size: int):
        self.make_client, self.batch_size = make_client, batch_size

    def write(self, rows: Iterator) -> Written:
        client = self.make_client()
        try:
            for group in batched(rows, self.batch_size):
                client.set_many([(row["key"], row["value"]) for row in group])
        except BaseException:
            client.discard([client.close()])
            raise
        return Written(client.close())

    def commit(self, messages: list[Written | None]) -> None:
        self.make_client().publish([m.result for m in messages if m])

    def abort(self, messages: list[Written | None]) -> None:
        self.make_client().discard([m.result for m in messages if m])


def export_key_values(state_json: DataFrame, make_client: Callable[[], KeyValueClient],
                      batch_size: int = 1_000) -> None:
    """Upsert every (key, value) row into the store that clients of ``make_client`` write to."""

    class KeyValueSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "adcohort_key_value"

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return KeyValueWriter(make_client, batch_size)

    state_json.sparkSession.dataSource.register(KeyValueSource)
    state_json.select("key", "value").write.format(KeyValueSource.name()).mode("append").save()


class FileStore:
    """A store in a folder that all executors reach; of a key's values the last export's counts."""

    def __init__(self, folder: str):
        from pyarrow.fs import FileSystem

        self.files, self.folder = FileSystem.from_uri(folder) if "://" in folder else FileSystem.from_uri(
            "file://" + folder.removeprefix("file:"))
        self.part = f"{self.folder}/_parts/{uuid.uuid4().hex}.json"
        self.out = None

    def set_many(self, items: Iterable[tuple[str, str]]) -> None:
        if self.out is None:
            self.files.create_dir(f"{self.folder}/_parts")
            self.out = self.files.open_output_stream(self.part)
        self.out.write("".join(json.dumps({"key": k, "value": v}) + "\n" for k, v in items).encode())

    def close(self) -> str | None:
        if self.out is None:
            return None
        self.out.close()
        return self.part

    def publish(self, results: list[str | None]) -> None:
        from pyarrow.fs import FileSelector

        self.files.create_dir(self.folder)
        exports = [f.base_name for f in self.files.get_file_info(FileSelector(self.folder))]
        last = max((int(name.split("=")[1]) for name in exports if name.startswith("export=")), default=0)
        # Hidden until all parts are in place.
        hidden, shown = (f"{self.folder}/{mark}export={last + 1}" for mark in ("_", ""))
        self.files.create_dir(hidden)
        for part in filter(None, results):
            self.files.move(part, f"{hidden}/{part.rsplit('/', 1)[1]}")
        self.files.move(hidden, shown)

    def discard(self, results: list[str | None]) -> None:
        for part in filter(None, results):
            self.files.delete_file(part)


def read_file_store(spark: SparkSession, folder: str) -> DataFrame:
    """The (key, value) entries of a ``FileStore``."""
    entries = spark.read.schema("key string, value string, export int").json(folder)
    return entries.groupBy("key").agg(F.max_by("value", "export").alias("value"))
