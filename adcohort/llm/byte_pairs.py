"""Byte-level byte-pair encoding of texts by a rank file, and decoding.

A text is first split by a pattern; each match is encoded by itself.  A task
numbers the different matches of its batch and encodes the new ones together:
an inverted index leads from each vocabulary entry to all places, in any word,
where two neighbours would join to it.  Entries are taken in rank order, all
their places are joined at once, and only the neighbours of joined places get
new index entries.  The work follows the different words, not the text.

``encode_texts`` gives each text's token ids as little-endian unsigned 32-bit
integers, and ``decode_tokens`` gives the bytes back.

Defined results for odd rows: a null text counts as empty and has no tokens;
null tokens decode to no bytes; repeated rows are encoded alike; extra columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.sources.tables import read_table

#: Letters, contractions, digits, other signs, and white space that leaves one blank to the next word.
SPLIT = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Different words whose tokens a worker keeps from batch to batch, and how many are encoded together.
KEPT_WORDS, WORDS_TOGETHER = 250_000, 1 << 16


def read_ranks(rank_file: str) -> dict[bytes, int]:
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """The merges of one rank file."""

    def __init__(self, rank_file: str, split: str = SPLIT):
        import regex

        self.split = regex.compile(split).findall
        self.ranks = read_ranks(rank_file)
        self.size = max(self.ranks.values()) + 1
        self.letters = np.array([self.ranks[bytes([x])] for x in range(256)], np.int64)
        # Every way to join two entries to a third, as left * (size + 1) + right.
        joins = np.fromiter((
            x for token, rank in self.ranks.items() for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
            for x in (left, right, rank)), np.int64).reshape(-1, 3)
        keys = self._key(joins[:, 0], joins[:, 1])
        order = np.argsort(keys)
        self.keys = np.append(keys[order], 1 << 62)
        self.joined = np.append(joins[order, 2], self.size).astype(np.int32)

    def _key(self, left, right):
        return np.int64(self.size + 1) * left + right

    def joins(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """The rank to which each two neighbours join; the vocabulary's size where they don't."""
        keys = self._key(left, right)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.joined[at], self.size)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word, all merges replayed in rank order over all words."""
        # An end mark, which joins to nothing, stands before, between and after the words.
        end = self.size
        sizes = np.array([len(w) for w in words], np.int64)
        marks = np.concatenate(([0], np.cumsum(sizes + 1)))
        symbols = np.full(marks[-1] + 1, end, np.int32)
        inside = np.ones(len(symbols), bool)
        inside[marks] = False
        symbols[inside] = self.letters[np.frombuffer(b"".join(words), np.uint8)]
        after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        pair = np.full(len(symbols), end, np.int32)
        pair[:-1] = self.joins(symbols[:-1], symbols[1:])

        # The index: for every rank, the places whose two symbols join to it.
        places = np.flatnonzero(pair < end)
        places = places[np.argsort(pair[places], kind="stable")]
        ranks, starts = np.unique(pair[places], return_index=True)
        index = defaultdict(list)
        for rank, found in zip(ranks.tolist(), np.split(places, starts[1:])):
            index[rank] = found.tolist()
        queue = ranks.tolist()
        unruly: set[int] = set()
        while queue:
            rank = heapq.heappop(queue)
            at = np.array(index.pop(rank))
            at = at[pair[at] == rank]
            if len(at) > 1:
                at.sort()
                at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            if not len(at):
                continue
            # Of places that overlap, every second one joins, from the left.
            apart = np.concatenate(([True], after[at[:-1]] != at[1:]))
            if not apart.all():
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(np.where(apart, order, 0))) % 2 == 0]
            gone = after[at]
            following = after[gone]
            # Between two places side by side, the first join may have allowed one of lower rank.
            close = at[1:][following[:-1] == at[1:]]
            early = close[self.joins(rank, symbols[close]) <= rank] if len(close) else close
            after[at], before[following] = following, at
            symbols[at], symbols[gone], pair[gone] = rank, -1, end
            previous = before[at]
            pair[at] = self.joins(symbols[at], symbols[following])
            pair[previous] = self.joins(symbols[previous], symbols[at])
            touched = np.concatenate((at, previous))
            touched = touched[pair[touched] < end]
            early = np.concatenate((early, touched[pair[touched] <= rank]))
            if len(early):
                unruly.update((np.searchsorted(marks, early) - 1).tolist())
            for new, place in zip(pair[touched].tolist(), touched.tolist()):
                if new not in index:
                    heapq.heappush(queue, new)
                index[new].append(place)
        left = inside & (symbols >= 0)
        ends = np.concatenate(([0], np.cumsum(left)))[marks]
        ids, ends = symbols[left].astype("<u4").tobytes(), (4 * ends).tolist()
        out = [ids[a:b] for a, b in zip(ends, ends[1:])]
        # A join that turned up after its turn may have lost a symbol to a later rank.
        for i in unruly:
            out[i] = np.array(self.encode_alone(words[i]), "<u4").tobytes()
        return out

    def encode_alone(self, word: bytes) -> list[int]:
        """The ids of one word: always the leftmost join of lowest rank comes next."""
        ranks = self.ranks
        symbols = [word[i:i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = [(ranks[pair], i, pair) for i in range(len(word) - 1)
                 if (pair := symbols[i] + symbols[i + 1]) in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if not symbols[i] or j >= len(word) or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, b""
            k = after[i] = after[j]
            if k < len(word):
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < len(word) and (new := symbols[a] + symbols[b]) in ranks:
                    heapq.heappush(queue, (ranks[new], a, new))
        return [ranks[x] for x in symbols if x]

    def encode(self, batches: Iterator[list[str]]) -> Iterator[list[bytes]]:
        """The ids of every text of every batch, as little-endian unsigned 32-bit integers."""
        numbers: defaultdict[str, int] = defaultdict()
        tokens: list[bytes] = []
        for texts in batches:
            if len(tokens) > KEPT_WORDS:
                numbers.clear()
                tokens.clear()
            numbers.default_factory = count(len(tokens)).__next__
            rows = [np.fromiter(map(numbers.__getitem__, self.split(text)), np.int32) for text in texts]
            words = [word.encode() for word in islice(numbers, len(tokens), None)]
            # A match that is an entry as a whole needs no merges.
            whole = [self.ranks.get(word) for word in words]
            rest = [word for word, rank in zip(words, whole) if rank is None]
            merged = chain.from_iterable(self.encode_words(rest[i:i + WORDS_TOGETHER])
                                         for i in range(0, len(rest), WORDS_TOGETHER))
            tokens += [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]
            yield [b"".join([tokens[i] for i in row.tolist()]) for row in rows]


@lru_cache(maxsize=2)
def load_pairs(rank_file: str) -> BytePairs:
    return BytePairs(rank_file)


@lru_cache(maxsize=2)
def load_tokens(rank_file: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def decode_ids(rows: Iterable[bytes], rank_file: str) -> list[bytes]:
    """The bytes that each row's token ids stand for."""
    tokens = load_tokens(rank_file)
    return [b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]) for ids in rows]


def encode_texts(text: Column, rank_file: str) -> Column:
    """The token ids of each text, as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from map(pd.Series, load_pairs(rank_file).encode(texts.tolist() for texts in batches))

    return encode.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode_tokens(tokens: Column, rank_file: str) -> Column:
    """The bytes of each text from its token ids."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from (pd.Series(decode_ids(ids, rank_file), dtype=object) for ids in batches)

    return decode(F.coalesce(tokens, F.lit(b"")))


def encode_and_decode(text: Column, rank_file: str) -> Column:
    """Struct of each text's token ids and the bytes they decode to, by one worker for both."""

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for ids in load_pairs(rank_file).encode(texts.tolist() for texts in batches):
            yield pd.DataFrame({"ids": ids, "decoded": decode_ids(ids, rank_file)}, dtype=object)

    return both.asNondeterministic()(F.coalesce(text, F.lit("")))


def encoding_report(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token numbers of every document with digests of its token ids and of their decoding.

    ``rank_file`` defaults to byte_bpe_multi_50k.tiktoken in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = read_table(spark, folder, "documents").select(
        "doc_id", encode_and_decode(F.col("text"), rank_file).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))
