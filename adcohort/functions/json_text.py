"""Strict reading of JSON objects."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARK = uuid.uuid4().hex


def parse_object(text: Column, fields: str) -> Column:
    """Struct of ``fields`` from a text that is one JSON object and nothing else.

    Spark's parser stops after the first value, so ``{...} junk`` would pass.
    Here the text is read as the first item of an array whose second item is an
    end mark: only a text that ends with its object leaves the mark in place.
    The mark is drawn anew in every session, so that no text can bring its own.
    Any other text gives null.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"_end":"{END_MARK}"}}]')),
                        f"array<struct<{fields}, _end string>>", {"allowSingleQuotes": "false"})
    return F.when((F.size(items) == 2) & (items[1]["_end"] == END_MARK), items[0])


def text_only(value: Column) -> Column:
    """The text in a variant; null where it holds a number, an object or anything else."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
