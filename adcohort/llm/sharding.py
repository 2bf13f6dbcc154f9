"""Shards of near-equal bytes by histogram sort.

Documents are ordered by (hash of the text, doc_id), so copies lie side by
side.  The boundaries between shards are found before any row moves: a first
histogram counts the exact bytes below evenly spaced candidate keys; only the
intervals that hold a wanted boundary are probed again, ever finer, until each
boundary is within tolerance or falls between two single rows.  One exchange
then puts every row in its place.

A group of copies larger than a shard is cut by doc_id, so no key, however
frequent, unbalances the shards.  Each shard is exchanged in pieces of bounded
size; a row's slot is its rank in its piece plus the rows of earlier pieces.

Defined results for odd rows: a null text has no bytes and hash zero; a null
doc_id sorts first; fully equal rows take neighbouring slots in any order; an
empty table gives an empty result; extra columns are carried unchanged by
``assign_shards`` unless they are named like its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcohort.session import materialize
from adcohort.sources.tables import read_table

#: Each probe splits an interval of keys into this many parts (a power of two).
PROBE_BITS = 12

#: Keys have 128 bits: the text's hash, then the document's number.
HASH_LEVELS = ceil(64 / PROBE_BITS)

#: Bytes by which a boundary may miss its place, as a share of a shard.
TOLERANCE = 0.001

#: Rows exchanged to one task at most, about.
PIECE_ROWS = 4_000_000


@dataclass(frozen=True)
class Splitter:
    """A boundary between pieces: keys below (``high``, ``low``) lie before it."""

    high: int
    low: int


def _digits(level: int) -> Column:
    """The part of the key that one round of probes looks at, in key order."""
    word, depth = ("_high", level) if level < HASH_LEVELS else ("_low", level - HASH_LEVELS)
    width = min(PROBE_BITS, 64 - depth * PROBE_BITS)
    # Adding 2^63 (flipping the sign bit) makes unsigned digits follow signed order.
    ordered = F.col(word).bitwiseXOR(F.lit(-(1 << 63)))
    return F.shiftrightunsigned(ordered, 64 - depth * PROBE_BITS - width).bitwiseAND(
        F.lit((1 << width) - 1))


def _start(digits: tuple[int, ...]) -> Splitter:
    """The least key that begins with ``digits``."""
    words = [0, 0]
    for level, digit in enumerate(digits):
        word, depth = divmod(level, HASH_LEVELS)
        width = min(PROBE_BITS, 64 - depth * PROBE_BITS)
        words[word] |= digit << (64 - depth * PROBE_BITS - width)
    return Splitter(*(w - (1 << 63) for w in words))


def find_splitters(keys: DataFrame, total: int, shards: int, pieces: int,
                   tolerance: float = TOLERANCE) -> list[Splitter]:
    """The keys that part the bytes of ``keys`` into ``shards * pieces`` equal runs.

    The driver sees at most ``2 ** PROBE_BITS`` counts for each boundary still
    sought, never rows.
    """
    parts = shards * pieces
    allowed = tolerance * total / shards
    found: dict[int, Splitter] = {}
    # Interval of keys (by its leading digits) -> bytes below it, boundaries inside it.
    open_at: dict[tuple[int, ...], tuple[int, list[int]]] = {(): (0, list(range(1, parts)))}
    for level in range(2 * HASH_LEVELS):
        if not open_at:
            break
        prefix = [F.lit(0).cast("long").alias("_p")]
        inside = F.lit(True)
        if level:
            path = F.concat_ws(",", *[_digits(i) for i in range(level)])
            inside = path.isin([",".join(map(str, p)) for p in open_at])
            prefix = [path.alias("_p")]
        counts: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for path_text, digit, size in (keys.filter(inside).groupBy(*prefix, _digits(level).alias("_d"))
                                       .agg(F.sum("size")).collect()):
            path_key = tuple(map(int, path_text.split(","))) if level else ()
            counts.setdefault(path_key, []).append((digit, size))
        deeper: dict[tuple[int, ...], tuple[int, list[int]]] = {}
        for path_key, (below, wanted) in open_at.items():
            steps = sorted(counts.get(path_key, []))
            for boundary in wanted:
                goal, at = boundary * total / parts, below
                for digit, size in steps:
                    if at + size > goal:
                        break
                    at += size
                else:
                    found[boundary] = _start((*path_key[:-1], path_key[-1] + 1)) if path_key else _start(())
                    continue
                if goal - at <= allowed:
                    found[boundary] = _start((*path_key, digit))
                elif at + size - goal <= allowed and digit + 1 < 1 << PROBE_BITS:
                    found[boundary] = _start((*path_key, digit + 1))
                else:
                    deeper.setdefault((*path_key, digit), (at, []))[1].append(boundary)
        open_at = deeper
    for path_key, (_, wanted) in open_at.items():
        found |= dict.fromkeys(wanted, _start(path_key))
    return [found[i] for i in range(1, parts)]


def assign_shards(docs: DataFrame, shards: int = 40, tolerance: float = TOLERANCE,
                  piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and gapless ``slot``.

    ``docs`` needs doc_id and text; drop the text beforehand through
    ``size_and_hash`` when only the assignment is wanted.
    """
    return place(size_and_hash(docs, *[F.col(c) for c in docs.columns
                                       if c not in ("size", "text_crc32", "shard", "slot")]),
                 shards, tolerance, piece_rows)


def size_and_hash(docs: DataFrame, *carried: Column) -> DataFrame:
    """The ``carried`` columns with each document's size, checksum and sort key."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        *carried, (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.xxhash64(text)).cast("long").alias("_high"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_low"))


def place(sized: DataFrame, shards: int, tolerance: float = TOLERANCE,
          piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Find the boundaries, then exchange once and number the rows of each shard."""
    sized = materialize(sized, "sized")
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    pieces = max(1, ceil(rows / shards / piece_rows))
    splitters = find_splitters(sized, total, shards, pieces, tolerance) if rows else []
    # A binary search over the boundaries, unrolled into nested conditions.
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        s = splitters[middle]
        before = (F.col("_high") < s.high) | ((F.col("_high") == s.high) & (F.col("_low") < s.low))
        return F.when(before, search(low, middle)).otherwise(search(middle + 1, high))

    placed = sized.withColumn("_piece", search(0, len(splitters)))
    earlier = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("shard", F.floor(F.col("_piece") / pieces).cast("int"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .select("_piece", "shard", "_before"))
    rank = F.row_number().over(Window.partitionBy("_piece").orderBy("_high", "_low"))
    return (placed.withColumn("_rank", rank).join(F.broadcast(starts), "_piece")
            .withColumn("slot", (F.col("_before") + F.col("_rank") - 1).cast("long"))
            .drop("_piece", "_before", "_rank", "_high", "_low"))


def shard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of near-equal bytes."""
    sized = size_and_hash(read_table(spark, folder, "documents"), F.col("doc_id"))
    return place(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
