"""License notices in texts, by votes on offset diagonals.

All rolling pairs of words of every text are hash-joined to the places where
the same pair stands in a notice.  A pair at word p of the text and word q of
the notice votes for the diagonal p - q: the place where the notice would
begin.  Votes on neighbouring diagonals, which dropped or added words cause,
are merged, and a span is accepted if enough of the notice stands in it.
Short phrases must match completely, on one diagonal.

Defined results for odd rows: a null or empty text has no words and no labels;
repeated rows are scanned as one and all get its result; extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcohort.llm.columns import bound
from adcohort.session import materialize
from adcohort.sources.tables import read_table

#: Phrases that must stand word for word.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Usual notices, of which a share of the words may differ.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this "
           "software and associated documentation files",
    "mit-reference": "released under the mit license",
}

#: Diagonals this close belong to one place; share of a notice's pairs that must be found.
NEIGHBOURS, LEAST_SHARE = 3, 0.75

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def notice_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every pair of neighbouring words of the notices, with its place: some hundred rows."""
    rows = [(label, exact, q, len(words) - 1, a, b)
            for exact, texts in ((True, phrases), (False, notices)) for label, notice in texts.items()
            for words in [notice.split()] for q, (a, b) in enumerate(zip(words, words[1:]))]
    return (spark.createDataFrame(rows, "label string, exact boolean, q int, pairs int, a string, b string")
            .withColumn("pair", F.xxhash64("a", "b")))


def license_places(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                   notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per place: _id, _text, label, exact, first word and share found.

    ``docs`` has _id, _text (a hash) and text.
    """
    pairs = bound(license_words(F.col("text")), lambda words: F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1))))
    votes = (docs.select("_id", "_text", F.posexplode(pairs).alias("p", "pair"))
             .join(F.broadcast(notice_pairs(docs.sparkSession, phrases, notices)), "pair")
             .withColumn("diagonal", F.col("p") - F.col("q"))
             .groupBy("_id", "_text", "label", "exact", "pairs", "diagonal")
             .agg(F.collect_set("q").alias("found")))
    along = Window.partitionBy("_id", "_text", "label").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along)) > F.when(F.col("exact"), 0).otherwise(NEIGHBOURS)
    return (votes.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("place", F.sum("_apart").over(along))
            .groupBy("_id", "_text", "label", "exact", "pairs", "place")
            .agg(F.min("diagonal").alias("first_word"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found"))
            .withColumn("share", F.col("n_found") / F.col("pairs"))
            .filter(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE)))


def scan_licenses(docs: DataFrame, **notices) -> DataFrame:
    """Labels and places of every document of ``docs`` (doc_id, text)."""
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"),
                         F.xxhash64("text").alias("_text"), "text")
    places = license_places(keyed, **notices)
    base = lambda column: F.when(F.col("exact"), F.col(column))
    listed = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = materialize(places.groupBy("_id", "_text").agg(
        F.count(base("label")).alias("n_base"), F.min(base("first_word")).alias("first_word"),
        F.max(base("first_word")).alias("last_word"), listed(base("label")).alias("base_labels"),
        listed(F.col("label")).alias("labels"), F.max("share").alias("score")), "places")
    return (keyed.select("doc_id", "_id", "_text", F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
            .join(found, ["_id", "_text"], "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License labels and places of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
