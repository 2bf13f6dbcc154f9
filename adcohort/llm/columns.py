"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def row_key(docs: DataFrame) -> Column:
    """A number for each row of the stored table ``docs``, by its file and its place there.

    It is the same in every scan, however the files are split among tasks.
    """
    place = docs.metadataColumn("_metadata")
    return F.xxhash64(place["file_path"]).bitwiseXOR(place["row_index"])
