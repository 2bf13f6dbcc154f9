"""Near-duplicate documents by weighted MinHash over bags of word shingles.

A text is the bag of its 5-word shingles.  Its signature is drawn from Poisson
processes in the plane of time and weight, laid over dyadic weight intervals
(0, 1], (1, 2], (2, 4], ...: a shingle that occurs w times sees the points at
weights up to w, every point falls into a random slot, and each slot keeps its
earliest point.  Two signatures agree in a slot with a probability equal to the
weighted Jaccard similarity, and only as many points are drawn as fill the
slots, whatever the weights.

Texts that agree in a band of slots are candidates.  In each band's bucket they
are compared with the bucket's most central text, not with each other: first in a
few bands, which connects most copies, then in those buckets of all bands whose
texts are still unconnected.

What is left there is decided by shingles.  Put in one order for all texts, rare
ones first, two similar texts share a shingle among the first fifth of each.
Shingles that no unconnected text shares come before all others, so a text with
more than a fifth of its own has nothing to be compared with.  The others meet
under those few shingles, again with one text at first and with more in further steps,
until no pair is left that could be similar and is not connected already.  Links
are accepted by the exact overlap of the two bags.

Defined results for odd rows: equal texts are always one class, so null and
empty texts form one class each; a text of fewer than five words counts as one
shingle; rows with equal doc_id and text are copies; extra columns are ignored
by ``duplicate_classes`` and kept by ``keep_one``; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcohort.llm.arrow_text import mix, runs, slices, text_bytes, window_hashes, word_hashes
from adcohort.llm.columns import row_key
from adcohort.operators.components import connected_components
from adcohort.session import materialize
from adcohort.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: At a similarity of 0.8, a pair shares a band with probability 1 - 5e-5.
BANDS, BAND_SLOTS = 25, 5

#: Bands whose buckets are compared first.
FIRST_BANDS = 5

#: Texts under a shingle that all its others are compared with: one at first, then so
#: many times more in each further step, until nothing is left to compare.
MORE_CENTRES = 32

_UNIT = 2.0 ** -53


def shingle_bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, shingle and count of every distinct shingle, ordered by row and shingle."""
    words, rows = word_hashes(data, offsets)
    shingles, starts = window_hashes(words, rows, SHINGLE_WORDS)
    rows_of = rows[starts]
    per_row = np.bincount(rows, minlength=len(offsets) - 1)
    short = np.flatnonzero((per_row > 0) & (per_row < SHINGLE_WORDS))
    if len(short):
        first = np.searchsorted(rows, short)
        whole = np.zeros(len(short), np.uint64)
        for i in range(SHINGLE_WORDS - 1):
            more = i < per_row[short]
            whole[more] = mix(whole[more] + words[(first + i)[more]] + np.uint64(i))
        shingles, rows_of = np.concatenate((shingles, whole)), np.concatenate((rows_of, short))
    order = np.lexsort((shingles, rows_of))
    shingles, rows_of = shingles[order], rows_of[order]
    new = np.flatnonzero(np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (rows_of[1:] != rows_of[:-1])))
                         if len(shingles) else np.zeros(0, bool))
    return rows_of[new], shingles[new], np.diff(np.concatenate((new, [len(shingles)])))


def bag_signatures(rows: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n_rows: int,
                   size: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """The earliest point of every slot, for each row; zero where a row has no shingle."""
    # One process per shingle and dyadic weight interval that its count reaches.
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    source = np.repeat(np.arange(len(rows)), levels)
    level = np.arange(len(source)) - np.repeat(np.cumsum(levels) - levels, levels)
    low, width = np.where(level > 0, 2.0 ** (level - 1), 0.0), 2.0 ** np.maximum(level - 1, 0)
    seed, row, weight = mix(shingles[source] + level.astype(np.uint64)), rows[source], counts[source]
    total = np.maximum(np.bincount(rows, counts, n_rows), 1)
    earliest = np.full(n_rows * size, np.inf)
    points = np.zeros(n_rows * size, np.uint64)
    filled = np.zeros(n_rows, bool)
    filled[np.setdiff1d(np.arange(n_rows), rows)] = True
    horizon = (np.log(size) + 2) * size / total
    while not filled.all():
        live = np.flatnonzero(~filled[row])
        time = np.zeros(len(live))
        step = 0
        while len(live):
            step += 1
            point = mix(seed[live] ^ np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
            time -= np.log(((point >> np.uint64(11)).astype(np.float64) + 1) * _UNIT) / width[live]
            near = time <= horizon[row[live]]
            live, time, point = live[near], time[near], point[near]
            place = mix(point)
            at = low[live] + width[live] * ((place >> np.uint64(11)).astype(np.float64) + 1) * _UNIT
            seen = at <= weight[live]
            slot = row[live[seen]] * size + (mix(place[seen]) % np.uint64(size)).astype(np.int64)
            when, what = time[seen], point[seen]
            np.minimum.at(earliest, slot, when)
            best = when == earliest[slot]
            points[slot[best]] = what[best]
        done = np.isfinite(earliest.reshape(n_rows, size)).all(axis=1)
        filled |= done
        horizon[~filled] *= 2
    return points.reshape(n_rows, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in slices(batch):
            rows, shingles, counts = shingle_bags(data, offsets)
            signatures = bag_signatures(rows, shingles, counts, len(part))
            bands = np.zeros((len(part), BANDS), np.uint64)
            for i in range(BAND_SLOTS):
                bands = mix(bands + signatures[:, i::BAND_SLOTS] + np.arange(BANDS, dtype=np.uint64))
            has = np.bincount(rows, minlength=len(part)) > 0
            ends = np.concatenate(([0], np.cumsum(np.where(has, BANDS, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("doc_id"), part.column("digest"),
                 pa.array(np.bincount(rows, counts, len(part)).astype(np.int64)),
                 pa.ListArray.from_arrays(ends, bands[has].ravel().view(np.int64))],
                ["key", "doc_id", "digest", "weight", "bands"])


def _overlapping(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose bags share enough of their united occurrences."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch.column(c)).to_numpy(zero_copy_only=False).astype(np.int64)
                    for c in ("text_a", "text_b"))
        for begin, end in runs(sizes):
            part, n = batch.slice(begin, end - begin), end - begin
            both = pa.concat_arrays([part.column("text_a"), part.column("text_b")])
            rows, shingles, counts = shingle_bags(*text_bytes(both))
            pair = rows % n
            order = np.lexsort((shingles, pair))
            pair, shingles, counts = pair[order], shingles[order], counts[order]
            same = (pair[1:] == pair[:-1]) & (shingles[1:] == shingles[:-1])
            shared = np.bincount(pair[1:][same], np.minimum(counts[1:], counts[:-1])[same], n)
            united = np.bincount(pair, counts, n) - shared
            yield part.select(["a", "b"]).filter(pa.array(shared >= SIMILARITY * united - 1e-9))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in slices(batch):
            rows, shingles, counts = shingle_bags(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(pa.array(rows)) for c in ("digest", "class", "weight")),
                 pa.array(shingles.view(np.int64)), pa.array(counts.astype(np.int64))],
                ["digest", "class", "weight", "shingle", "n"])


def leading_shingles(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``digest`` and ``shingle``: two similar texts of different components have one in common.

    ``nodes`` has digest, weight and component.  An overlap of 0.8 of a text's weight leaves
    room for 0.2 of it before the first shingle that both texts hold.
    """
    bags = materialize(texts.join(nodes.withColumn("class", F.xxhash64("component")), "digest")
                       .select("digest", "class", "weight", "text")
                       .mapInArrow(_shingles, "digest binary, class long, weight long, shingle long, n long"), "bags")
    linking = (bags.groupBy("shingle").agg(F.count(F.lit(1)).alias("_texts"), F.min("class").alias("_low"),
                                           F.max("class").alias("_high"))
               .filter(F.col("_low") != F.col("_high")).select("shingle", "_texts"))
    text = Window.partitionBy("digest")
    before = (F.col("weight") - F.sum("n").over(text) - F.col("n")
              + F.sum("n").over(text.orderBy("_texts", "shingle").rowsBetween(Window.unboundedPreceding, 0)))
    return (bags.drop("class").join(linking, "shingle").withColumn("_before", before)
            .filter(F.col("_before") <= (1 - SIMILARITY) * F.col("weight") + 1e-6).select("digest", "shingle"))


def digest(text: str = "text") -> Column:
    """128 bits that stand for a text; null has a digest of its own."""
    return F.coalesce(F.unhex(F.md5(F.col(text))), F.lit(b""))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    side = lambda end: texts.select(F.col("digest").alias(end), F.col("text").alias(f"text_{end}"))
    return materialize(pairs.join(side("a"), "a").join(side("b"), "b")
                       .mapInArrow(_overlapping, "a binary, b binary"), "similar")


def _open_buckets(members: DataFrame, bucket: list[str], *more: Column) -> DataFrame:
    """Those buckets whose texts are not all connected."""
    return (members.groupBy(*bucket).agg(F.min("component").alias("_low"), F.max("component").alias("_high"), *more)
            .filter(F.col("_low") != F.col("_high")).drop("_low", "_high"))


def _connected(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """``nodes`` (by digest) with their present component."""
    return (nodes.drop("component").join(classes.withColumnRenamed("node", "digest"), "digest", "left")
            .withColumn("component", F.coalesce("component", "digest")))


def _may_be_similar(a: str, b: str) -> Column:
    return F.least(a, b) >= SIMILARITY * F.greatest(a, b) - 1e-6


def similar_classes(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``component`` digests of all texts that have a similar, different text."""
    nodes = materialize(signed.groupBy("digest").agg(F.first("bands").alias("bands"), F.first("weight").alias("weight"))
                        .filter("weight > 0"), "nodes")
    texts = materialize(docs.groupBy("digest").agg(F.first("text").alias("text")), "texts")
    entries = lambda table, bands: table.select(
        *(c for c in table.columns if c != "bands"), F.posexplode(F.slice("bands", 1, bands)).alias("band", "value"))
    bucket = ["band", "value"]
    # A text that others are copies of lies in the largest buckets.
    first = entries(nodes.select("digest", "bands"), FIRST_BANDS)
    central = (first.join(first.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), bucket)
               .groupBy("digest").agg(F.sum("n").alias("central")))
    nodes = materialize(nodes.join(central, "digest", "left").withColumn("component", F.col("digest")), "nodes")
    compared = classes = None

    def compare(pairs: DataFrame) -> None:
        nonlocal compared, classes
        pairs = pairs.select(F.least("digest", "centre").alias("a"), F.greatest("digest", "centre").alias("b")).distinct()
        pairs = materialize(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        compared = pairs if compared is None else compared.unionByName(pairs)
        found = _similar(pairs, texts)
        if classes is None:
            classes = connected_components(found, "a", "b")
        elif not found.isEmpty():
            known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
            classes = connected_components(known.unionByName(found), "a", "b")

    for bands in (FIRST_BANDS, BANDS):
        members = entries(nodes, bands)
        centres = _open_buckets(members, bucket, F.max(F.struct("central", "digest", "component", "weight")).alias("_centre"))
        compare(members.join(centres, bucket)
                .filter((F.col("component") != F.col("_centre.component")) & _may_be_similar("weight", "_centre.weight"))
                .select("digest", F.col("_centre.digest").alias("centre")))
        nodes = materialize(_connected(nodes, classes), "nodes")
    members = entries(nodes.drop("central"), BANDS)
    nodes = materialize(members.join(_open_buckets(members, bucket), bucket)
                        .select("digest", "weight", "component").distinct(), "nodes")
    if nodes.isEmpty():
        return classes
    members = leading_shingles(nodes, texts).join(nodes, "digest")
    members = materialize(members.join(_open_buckets(members, ["shingle"]), "shingle").withColumn(
        "rank", F.row_number().over(Window.partitionBy("shingle").orderBy("digest"))), "members")
    done, n_centres = 0, 1
    while not members.isEmpty():
        centres = members.filter(F.col("rank").between(done + 1, done + n_centres)).select(
            "shingle", F.col("digest").alias("centre"), F.col("component").alias("_component"), F.col("weight").alias("_weight"))
        compare(members.join(centres, "shingle").filter(
            (F.col("component") != F.col("_component")) & _may_be_similar("weight", "_weight")))
        done, n_centres = done + n_centres, n_centres * MORE_CENTRES
        members = _connected(members.filter(F.col("rank") > done), classes)
        members = materialize(members.join(_open_buckets(members, ["shingle"]), "shingle"), "members")
    return classes


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row of ``docs``.

    ``docs`` has key (a long, unique), doc_id and text.  A class is named by its
    least doc_id, and that document is the one to keep.
    """
    docs = docs.select("key", "doc_id", F.coalesce("text", F.lit("")).alias("text"), digest().alias("digest"))
    signed = materialize(docs.mapInArrow(
        _sign, "key long, doc_id long, digest binary, weight long, bands array<bigint>"), "signed")
    classes = similar_classes(signed, docs).select(F.col("node").alias("digest"), "component")
    labelled = materialize(signed.select("key", "doc_id", "digest").join(classes, "digest", "left").select(
        "key", "doc_id", F.coalesce("component", "digest").alias("component")), "labelled")
    heads = labelled.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("head"), F.count(F.lit(1)).alias("class_size"))
    return labelled.join(heads, "component").select(
        "key", "doc_id", F.col("head.doc_id").alias("class_id"), "class_size",
        (F.col("key") == F.col("head.key")).alias("kept"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The document to keep of every class, with the columns it came with.

    ``docs`` is a stored table: rows are numbered by their place in its files.
    """
    rows = docs.select(F.struct("*").alias("_row"), row_key(docs).alias("_key"))
    classes = duplicate_classes(rows.select(
        F.col("_key").alias("key"), F.col("_row.doc_id").cast("long").alias("doc_id"), F.col("_row.text").alias("text")))
    kept = classes.filter("kept").select(F.col("key").alias("_key"))
    return rows.join(kept, "_key", "left_semi").select("_row.*")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and the one to keep of each."""
    docs = read_table(spark, folder, "documents")
    return duplicate_classes(docs.select(row_key(docs).alias("key"), "doc_id", "text")).drop("key")
