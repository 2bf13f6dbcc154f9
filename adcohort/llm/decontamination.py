"""Benchmark questions in documents, also when their numbers or names were changed.

Every text is read as a template: numbers, names and units become typed
placeholders.  Windows of eight template words are hash-joined with those of
the benchmark, and hits on one offset add up to an aligned passage.  There the
original words are compared again.  Enough equal words make a leak by
themselves; changed slots count only if they are changed alike wherever the
question repeats them, so that a re-parameterised question is found and a chance
likeness of patterns is not.

The capital of a sentence's first word does not tell whether it is a name.  Such
words are read both ways: as they stand, and as names.

Defined results for odd rows: null and empty texts, and texts or items shorter
than a window, match nothing; repeated rows give the same matches, listed once
per doc_id; a null item_id is reported as null; extra columns are ignored by
``find_leaks`` and kept by ``keep_clean``; empty tables match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.llm.arrow_text import (LETTERS, runs, slices, span_hashes, text_bytes, window_hashes,
                                     word_spans)
from adcohort.llm.columns import row_key
from adcohort.session import materialize
from adcohort.sources.tables import read_table

WINDOW_WORDS = 8

#: Aligned words that make a leak; a shorter item must be there almost whole.
LEAST_WORDS = 13

#: Benchmark windows up to this number (some 40 MB) are sent to every executor;
#: a larger benchmark is joined by shuffling both sides.
BROADCAST_WINDOWS = 1_000_000

NUMBER_WORDS = ("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
                "fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy "
                "eighty ninety hundred thousand million billion").split()
UNITS = ("mm cm m km in ft yd mi miles mile inches feet metres meters kilometres kilometers g kg mg lb oz "
         "grams kilograms pounds tons l ml litres liters gallons s sec seconds min minutes h hours days "
         "weeks months years percent dollars cents euros usd eur degrees kmh mph").split()

_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_FOLDED = LETTERS.copy()
_FOLDED[65:91] = LETTERS[97:123]
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[[10, 33, 46, 58, 63]] = True
_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)


def _hashes_of(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return span_hashes(data, offsets[:-1], offsets[1:], _FOLDED)


_NUMBER_HASHES, _UNIT_HASHES = _hashes_of(NUMBER_WORDS), _hashes_of(UNITS)


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, its hash or placeholder in the template, and its row.

    The third array is the template in which first words of sentences are names too.
    """
    starts, ends = word_spans(data, offsets, _GAP)
    words = span_hashes(data, starts, ends, _FOLDED)
    rows = np.searchsorted(offsets, starts, "right") - 1
    if not len(words):
        return words, words, words, rows
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    number = (digits[ends] > digits[starts]) | np.isin(words, _NUMBER_HASHES)
    follows = np.concatenate(([False], rows[1:] == rows[:-1]))
    unit = follows & np.concatenate(([False], number[:-1])) & np.isin(words, _UNIT_HASHES)
    # A capital inside a sentence marks a name.
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    begins = ~follows | (stops[starts] > stops[np.concatenate(([0], ends[:-1]))])
    capital = (data[starts] >= 65) & (data[starts] <= 90)
    places = np.select([number, unit, capital & ~begins], [_NUMBER, _UNIT, _NAME], words)
    return words, places, np.where(capital & (places == words), _NAME, places), rows


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in slices(batch):
            _, places, named, rows = template(data, offsets)
            windows, starts = window_hashes(places, rows, WINDOW_WORDS)
            others, _ = window_hashes(named, rows, WINDOW_WORDS)
            new = others != windows
            windows, starts = np.concatenate((windows, others[new])), np.concatenate((starts, starts[new]))
            first = np.searchsorted(rows, np.arange(len(part)))
            keys = part.column("key").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[rows[starts]]), pa.array((starts - first[rows[starts]]).astype(np.int32)),
                 pa.array(windows.view(np.int64))], ["key", "word", "window"])


def template_windows(texts: DataFrame) -> DataFrame:
    """All windows of ``texts`` (key, text): key, first word and hash."""
    return texts.mapInArrow(_windows, "key long, word int, window long")


def _grown(equal: np.ndarray, begin: int, end: int) -> slice:
    """Words ``begin`` to ``end``, and those around them as far as more are equal than not."""
    score = np.where(equal, 1, -1)
    before = np.concatenate(([0], np.cumsum(score[:begin][::-1])))
    after = np.concatenate(([0], np.cumsum(score[end:])))
    return slice(begin - int(before.argmax()), end + int(after.argmax()))


def _slots(theirs: np.ndarray, own: np.ndarray, alike: np.ndarray, sure: np.ndarray) -> tuple[int, int] | None:
    """Matched and changed words, or None if slots are changed unlike.

    Where a slot is not ``sure`` to be one, an unlike change only is no match.
    """
    literal = theirs == own
    new = alike & ~literal
    kept = set(theirs[literal].tolist())
    became: dict[int, int] = {}
    for a, b in zip(theirs[new & sure].tolist(), own[new & sure].tolist()):
        if a in kept or became.setdefault(a, b) != b:
            return None
    n_changed = int((new & sure).sum())
    for a, b in zip(theirs[new & ~sure].tolist(), own[new & ~sure].tolist()):
        n_changed += a not in kept and became.setdefault(a, b) == b
    n_literal = int(literal.sum())
    return (n_literal + n_changed, n_changed) if n_literal >= n_changed else None


def _matched(theirs: np.ndarray, own: np.ndarray, alike: np.ndarray, sure: np.ndarray,
             begin: int, end: int) -> tuple[int, int]:
    """Matched and changed words of an item laid over a text; windows hit words ``begin`` to ``end``."""
    literal = theirs == own
    passage = _grown(literal, begin, end)
    n_literal = int(literal[passage].sum())
    found = [(n_literal, int((alike & ~literal)[begin:end].sum()))]
    # Beyond the hits the item may lie over other text, whose slots say nothing.
    if inside := _slots(*(x[begin:end] for x in (theirs, own, alike, sure))):
        found.append((inside[0] + n_literal - int(literal[begin:end].sum()), inside[1]))
    if whole := _slots(theirs, own, alike, sure):
        found.append(whole)
    return max(found, key=lambda x: x[0])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matched and changed words of every aligned passage."""
    for batch in batches:
        for begin, end in runs(np.array([len(x) for x in batch.column("text").to_pylist()], np.int64)):
            part = batch.slice(begin, end - begin)
            sides = [template(*text_bytes(part.column(c))) for c in ("text", "item_text")]
            edges = [np.searchsorted(rows, np.arange(len(part) + 1)) for *_, rows in sides]
            matched, changed = [], []
            places_of = zip(*(part.column(c).to_pylist() for c in ("shift", "first_hit", "last_hit")))
            for i, (shift, first, last) in enumerate(places_of):
                (doc, doc_places, doc_named), (item, item_places, item_named) = (
                    [x[e[i]:e[i + 1]] for x in side[:3]] for side, e in zip(sides, edges))
                low, high = max(0, -shift), min(len(item), len(doc) - shift)
                here, there = slice(low, high), slice(low + shift, high + shift)
                n_matched, n_changed = _matched(
                    item[here], doc[there], item_named[here] == doc_named[there],
                    item_places[here] == doc_places[there], first - low, last + WINDOW_WORDS - low)
                matched.append(n_matched)
                changed.append(n_changed)
            found = part.select(["doc_id", "item_id", "n_item_words"])
            yield pa.RecordBatch.from_arrays(
                [*found.columns, pa.array(matched, pa.int32()), pa.array(changed, pa.int32())],
                [*found.schema.names, "n_matched", "n_changed"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, matched and changed words of every leaked item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).filter("text is not null")
    items = benchmark.select("item_id", F.col("text").alias("item_text"),
                             F.xxhash64("item_id", "text").alias("item")).filter("item_text is not null").distinct()
    item_windows = materialize(
        template_windows(items.select(F.col("item").alias("key"), F.col("item_text").alias("text")))
        .select(F.col("key").alias("item"), F.col("word").alias("item_word"), "window"), "benchmark")
    n_windows = item_windows.count()
    if n_windows <= BROADCAST_WINDOWS:
        item_windows = F.broadcast(item_windows)
    # Hits on one offset are one passage; the verification below looks at its words.
    passages = materialize(
        template_windows(keyed.select("key", "text")).join(item_windows, "window")
        .groupBy("key", "item", (F.col("word") - F.col("item_word")).alias("shift"))
        .agg(F.min("item_word").alias("first_hit"), F.max("item_word").alias("last_hit"))
        .filter("first_hit < last_hit"), "passages")
    candidates = passages.join(items, "item").withColumn(
        "n_item_words", F.size(F.split("item_text", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+")))
    return (keyed.join(candidates, "key")
            .select("doc_id", "item_id", "text", "item_text", "shift", "first_hit", "last_hit", "n_item_words")
            .mapInArrow(_aligned, f"doc_id long, item_id {dict(benchmark.dtypes)['item_id']}, "
                                  "n_item_words int, n_matched int, n_changed int")
            .filter(F.col("n_matched") >= F.least(F.lit(LEAST_WORDS), F.col("n_item_words") - 2))
            .groupBy("doc_id", "item_id").agg(F.max("n_matched").alias("n_matched"),
                                              F.min("n_changed").alias("n_changed")))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a leaked item, with the columns they came with.

    ``docs`` is a stored table: rows are numbered by their place in its files.
    """
    rows = docs.select(F.struct("*").alias("_row"), row_key(docs).alias("_key"))
    leaks = find_leaks(rows.select(F.col("_key").alias("doc_id"), F.col("_row.text").alias("text")), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select("_row.*")


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, exactly or with changed values."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
