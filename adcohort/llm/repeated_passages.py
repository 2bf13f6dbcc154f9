"""Removal of long passages that stand more than once in a corpus, byte by byte.

A byte goes if it lies in a string of a given length, 400 bytes if nothing else
is asked for, that also starts elsewhere, in the same document or another.  Three
steps find those strings exactly:

1. Every window of that length is filed under a core inside it, its least hashed
   string of about a third of the length, so equal windows always meet.
   Neighbouring windows with one core travel as one span.  Cores that stand only
   once, nearly all of the corpus, are dropped.
2. Where all spans of a core are equal, every window repeats.  The others are
   filed again under longer cores, three quarters of a window.  Where spans of
   such a core still differ, they are laid end to end, the core as a single symbol,
   and their suffix array, built by linear grouping, shows which windows they share.
   A core with very many different spans is not collected: its windows are told
   apart by still longer cores, in the end by themselves.
3. The bytes of all repeated windows are cut from their documents.

Matches never cross documents.  Defined results for odd rows: null and empty
texts, and texts shorter than the length, lose nothing; longer equal rows lose
everything; extra columns are ignored by ``repeated_ranges`` and kept by
``without_repeats`` and ``cut_repeats``; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from adcohort.llm.arrow_text import LETTERS, mix, slices, span_hashes
from adcohort.llm.columns import row_key
from adcohort.llm.suffix_groups import common_prefixes, suffix_array
from adcohort.session import materialize
from adcohort.sources.tables import read_table

#: Length of a repeated string.
WINDOW = 400
#: Bytes whose strings are hashed at once; the hashes take about 90 times that.
_BLOCK = 1 << 19

#: Different spans of one core that a task lays end to end (about 200 kB).
LAID_SPANS = 500

_SPAN = "key long, first int, count int, lead int, core long, content long"
_Batches = Iterator[pa.RecordBatch]


def _core_size(length: int) -> int:
    """The power of two between a quarter and a half of ``length``."""
    return 1 << max(0, length.bit_length() - 2)


def _string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes, a power of two."""
    hashes, length = LETTERS[data], 1
    while length < size:
        hashes = mix(hashes[:-length] * np.uint64(3) + hashes[length:])
        length *= 2
    return hashes


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    blocks = np.full(-(-len(values) // width) * width, np.uint64(2 ** 64 - 1))
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, 1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(to_right[:len(values) - width + 1], from_left[width - 1:len(values)])


def window_spans(data: np.ndarray, offsets: np.ndarray, length: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows with one core: row, first window, windows, lead, core, content.

    ``lead`` is the distance from the first window to the core; ``core`` and
    ``content`` are hashes of the core and of all bytes the run covers.
    """
    found = []
    size = _core_size(length)
    # Runs end with the last whole window of a row.
    edges = np.concatenate((offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - length + 1)))
    for begin in range(0, max(0, len(data) - length + 1), _BLOCK):
        block = data[begin:begin + _BLOCK + length - 1]
        hashes = _string_hashes(block, size)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_least((hashes & np.uint64(2 ** 64 - 2 ** 23)) | places, length - size + 1)
        core = (least & np.uint64(2 ** 23 - 1)).astype(np.int64)
        new = np.diff(core, prepend=-1) != 0
        new[edges[(edges >= begin) & (edges < begin + len(core))] - begin] = True
        first = np.flatnonzero(new)
        count = np.diff(first, append=len(core))
        row = np.searchsorted(offsets, begin + first, "right") - 1
        whole = begin + first + length <= offsets[row + 1]
        first, count, row = first[whole], count[whole], row[whole]
        core = core[first]
        content = mix(span_hashes(block, first, first + count + length - 1) + (core - first).astype(np.uint64))
        found.append((row, begin + first - offsets[row], count, core - first, hashes[core], content))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2


def _spans(batches: _Batches, length: int = WINDOW) -> _Batches:
    for batch in batches:
        for part, data, offsets in slices(batch, limit=_BLOCK):
            row, first, count, lead, core, content = window_spans(data, offsets, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.column("key").to_numpy()[row]), pa.array(first.astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(lead.astype(np.int32)),
                 pa.array(core.view(np.int64)), pa.array(content.view(np.int64))],
                ["key", "first", "count", "lead", "core", "content"])


def _narrower(batches: _Batches, length: int, step: int) -> _Batches:
    """The windows of some spans (with their ``bytes``) under cores of all but ``step`` - 1 of their bytes."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            texts = part.column("bytes").to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            begins = np.cumsum([0, *map(len, texts)])[:-1]
            count, lead = (part.column(c).to_numpy().astype(np.int64) for c in ("count", "lead"))
            span = np.repeat(np.arange(len(part)), count)
            window = np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
            steps = (lead[span] - window) // step
            new = np.flatnonzero((np.diff(span, prepend=-1) != 0) | (np.diff(steps, prepend=-1) != 0))
            number = np.diff(new, append=len(span))
            span, window, steps = span[new], window[new], steps[new]
            core = lead[span] - step * steps
            start, size = begins[span], length - step + 1
            cores = mix(span_hashes(data, start + core, start + core + size) + steps.astype(np.uint64)
                        + np.uint64(5) * part.column("core").to_numpy()[span].view(np.uint64))
            content = mix(span_hashes(data, start + window, start + window + number + length - 1)
                          + (core - window).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.column("key").to_numpy()[span]),
                 pa.array((part.column("first").to_numpy()[span] + window).astype(np.int32)),
                 pa.array(number.astype(np.int32)), pa.array((core - window).astype(np.int32)),
                 pa.array(cores.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array([texts[i][a:b] for i, a, b in zip(
                     span.tolist(), window.tolist(), (window + number + length - 1).tolist())], pa.binary())],
                ["key", "first", "count", "lead", "core", "content", "bytes"])


def repeated_in(spans: list[tuple[bytes, int]], length: int, size: int) -> list[list[tuple[int, int]]]:
    """For spans (bytes, lead to the core of ``size`` bytes) of one core: runs of windows found in another span."""
    symbols: list[int] = []
    widths: list[int] = []
    begins, cores = [], {}
    for k, (data, lead) in enumerate(spans):
        begins.append(len(symbols))
        core = 256 + cores.setdefault(data[lead:lead + size], len(cores))
        symbols += [*data[:lead], core, *data[lead + size:], -1 - k]
        widths += [1] * lead + [size] + [1] * (len(data) - lead - size + 1)
    reach = np.concatenate(([0], np.cumsum(widths)))
    order = np.array(suffix_array(symbols))
    shared = np.array(common_prefixes(symbols, order.tolist()) + [0])
    most = np.empty(len(order), np.int64)
    most[order] = np.maximum(shared[:-1], shared[1:])
    repeated = reach[np.arange(len(order)) + most] - reach[:-1] >= length
    found = []
    for begin, (data, _) in zip(begins, spans):
        hit = np.concatenate(([0], repeated[begin:begin + len(data) - length + 1], [0]))
        edges = np.flatnonzero(np.diff(hit.astype(np.int8)))
        found.append([(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])])
    return found


def _compare(batches: _Batches, length: int, size: int) -> _Batches:
    """Repeated windows of the spans of each core; rows come ordered by core."""
    def solve(rows: list[dict]) -> list[tuple[int, int, int]]:
        found = repeated_in([(x["bytes"], x["lead"]) for x in rows], length, size)
        return [(x["key"], x["first"] + at, n) for x, runs in zip(rows, found) for at, n in runs]

    def emit(out: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*out)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                           pa.array(columns[2], pa.int32())], ["key", "first", "count"])

    group: list[dict] = []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if group and row["core"] != group[0]["core"]:
                out += solve(group)
                group = []
            group.append(row)
        yield emit(out)
    yield emit(solve(group) if group else [])


def _equal_spans(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The windows of all spans that have an equal, and one span of each kind where those of a core differ."""
    # Stored first: a join right after a grouping by the same key could not split a frequent core.
    shared = materialize(spans.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("_low"),
                                                   F.max("content").alias("_high")).filter("n > 1")
                         .select("core", (F.col("_low") != F.col("_high")).alias("mixed")), "cores")
    spans = materialize(spans.drop("bytes").join(shared, "core"), "shared")
    copies = spans.filter("mixed").groupBy("core", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first", "count", "lead")).alias("_one"))
    kinds = materialize(copies.select("core", "content", "copies", "_one.*"), "kinds")
    equal = spans.filter("mixed").join(kinds.filter("copies > 1").select("core", "content"), ["core", "content"], "left_semi")
    return (spans.filter("not mixed").select("key", "first", "count").unionByName(equal.select("key", "first", "count")),
            kinds.drop("content", "copies"))


def repeated_ranges(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """``key``, ``first``, ``count``: runs of windows (by first byte) that also start elsewhere.

    ``docs`` has key (a long, unique) and text; a window has ``length`` bytes.
    """
    docs = docs.select("key", F.coalesce("text", F.lit("")).alias("text"))
    found, kinds = _equal_spans(materialize(docs.mapInArrow(lambda x: _spans(x, length), _SPAN), "spans"))
    laid = materialize(kinds.join(docs, "key").select("core", "key", "first", "count", "lead", F.substring(
        F.col("text").cast("binary"), F.col("first") + 1, F.col("count") + length - 1).alias("bytes")), "laid")
    for part in (4, 32, length):
        step = max(1, length // part)
        spans = materialize(laid.mapInArrow(_cores(_narrower, length, step), _SPAN + ", bytes binary"), "spans")
        equal, kinds = _equal_spans(spans)
        found = found.unionByName(equal)
        crowded = kinds.groupBy("core").agg((F.count(F.lit(1)) > LAID_SPANS).alias("crowded"))
        laid = materialize(kinds.join(crowded, "core").join(spans.select("key", "first", "bytes"), ["key", "first"]), "laid")
        found = found.unionByName(
            laid.filter("not crowded").repartition("core").sortWithinPartitions("core")
            .mapInArrow(_cores(_compare, length, length - step + 1), "key long, first int, count int"))
        laid = laid.filter("crowded")
        if laid.isEmpty():
            break
    return found


def _cores(function: Callable[[_Batches, int, int], _Batches], length: int, size: int) -> Callable[[_Batches], _Batches]:
    return lambda batches: function(batches, length, size)


def _cut(batches: _Batches, length: int) -> _Batches:
    for batch in batches:
        for begin in range(0, len(batch), 500):
            part = batch.slice(begin, 500)
            out = []
            for text, runs in zip(part.column("text").to_pylist(), part.column("_runs").to_pylist()):
                data, kept, at, n_runs = (text or "").encode(), [], 0, 0
                end = -1
                for run in sorted((r["first"], r["first"] + r["count"] + length - 1) for r in runs or ()):
                    if run[0] > end:
                        kept.append(data[at:run[0]])
                        n_runs += 1
                    at = end = max(end, run[1])
                rest = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(rest), n_runs, hashlib.sha256(rest).hexdigest(),
                            None if text is None else rest.decode(errors="ignore")))
            kept = part.drop_columns(["text", "_runs"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())))],
                [*kept.schema.names, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def without_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Sizes, number of cuts, checksum and remaining text of every row, in place of its text.

    ``docs`` has key (a long, unique) and text.  Where a cut splits a character,
    ``kept_text`` leaves its remaining bytes out; the checksum covers them.
    """
    runs = materialize(repeated_ranges(docs, length), "repeats").groupBy("key").agg(
        F.collect_list(F.struct("first", "count")).alias("_runs"))
    schema = StructType(docs.drop("text").schema.fields)
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    schema = schema.add("kept_sha256", StringType()).add("kept_text", StringType())
    rows = docs.join(runs, "key", "left").select(*docs.columns, "_runs")
    return rows.mapInArrow(lambda batches: _cut(batches, length), schema)


def cut_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars`` brought up to date.

    ``docs`` is a stored table: rows are numbered by their place in its files.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    kept = without_repeats(docs.select(row_key(docs).alias("key"), F.struct(F.lit(0).alias("_"), *others).alias("row"), "text"),
                           length)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns])


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated 400-byte strings are cut."""
    docs = read_table(spark, folder, "documents")
    return without_repeats(docs.select(row_key(docs).alias("key"), "doc_id", "text")).drop(
        "key", "kept_text")
