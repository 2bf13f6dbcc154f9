"""Cleans a table of documents for training, stage by stage.

Each stage takes the documents that the stage before it kept.  All but the last
return a table with the same columns; the last returns the encoded texts.

A stage's result has to be stored before the next stage begins, which drops the
tables that the one before it worked with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from adcohort.llm import decontamination, near_duplicates, quality_rules, repeated_passages, segmentations
from adcohort.session import WorkTables, materialize
from adcohort.sources.tables import read_table


#: Passages of some 50 words go, even of short ones; most are under 400 bytes.
PASSAGE_BYTES = 200

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_work_tables = WorkTables()


def _stage(function: Stage) -> Stage:
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        _work_tables.drop(spark)
        with _work_tables:
            return function(spark, docs, folder)

    return run_stage


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.keep_good(docs)


@_stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return near_duplicates.keep_one(docs)


@_stage
def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that stand more than once."""
    return repeated_passages.cut_repeats(docs, PASSAGE_BYTES)


@_stage
def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.keep_clean(docs, read_table(spark, folder, "benchmark"))


@_stage
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of the remaining texts."""
    return segmentations.sample_segmentations(docs, segmentations.default_model())


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("decontamination", keep_clean),
    ("segmentations", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
