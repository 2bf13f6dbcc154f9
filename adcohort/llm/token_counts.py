"""Token counts under a byte-pair vocabulary, without emitting tokens.

Starting from single characters, the adjacent pair of lowest rank is merged
until no pair is in the vocabulary.  A heap yields that pair and a linked list
joins its neighbours, so a run of n characters costs O(n log n) even when it
is one very long word.  The count is the number of initial symbols minus the
merges; characters the vocabulary lacks count as their UTF-8 bytes.

No piece of the vocabulary holds a word start after its first letter, so texts
are counted word by word and the counts of words are kept between rows.

Defined results for odd rows: a null text counts as empty; an empty text has
no tokens; repeated rows are counted alike; extra columns are ignored by the
job and kept by ``token_counts``; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.sources.tables import read_table

WORD_START = "▁"

#: Words whose counts a worker keeps, and the longest word kept.
KEPT_WORDS, KEPT_LENGTH = 400_000, 40


class PairMerger:
    """Counts the pieces that a vocabulary's merges leave of a text."""

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.letters = {x for piece in ranks for x in piece}
        inner_start = any(WORD_START in piece.lstrip(WORD_START) for piece in ranks)
        # Line feeds are in no piece, so they part words as well.
        stop = "" if "\n" in self.letters else "\n"
        self.words = None if inner_start else re.compile(
            f"{WORD_START}+[^{WORD_START}{stop}]*|[^{WORD_START}{stop}]+|\n")
        self.kept: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Initial symbols of one word minus its merges."""
        ranks = self.ranks
        symbols = list(word)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i in range(n - 1)
                if (pair := symbols[i] + symbols[i + 1]) in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue  # one of the two was merged meanwhile
            merges += 1
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in ranks:
                    heapq.heappush(heap, (ranks[new], i, new))
            h = before[i]
            if h >= 0 and (new := symbols[h] + pair) in ranks:
                heapq.heappush(heap, (ranks[new], h, new))
        spelled = sum(len(x.encode()) - 1 for x in symbols if len(x) == 1 and x not in ranks)
        return n + spelled - merges

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = WORD_START + text.replace(" ", WORD_START)
        if self.words is None:
            return self.count_word(text)
        kept, total = self.kept, 0
        for word in self.words.findall(text):
            n = kept.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) <= KEPT_LENGTH:
                    if len(kept) >= KEPT_WORDS:
                        kept.clear()
                    kept[word] = n
            total += n
        return total


@lru_cache(maxsize=2)
def load_merger(model_file: str) -> PairMerger:
    """The merger for a sentencepiece byte-pair model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = range(model.get_piece_size())
    return PairMerger({model.id_to_piece(i): -model.get_score(i) for i in pieces
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))})


def token_counts(text: Column, model_file: str) -> Column:
    """The number of tokens of each text."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = load_merger(model_file)
        for texts in batches:
            yield pd.Series([merger.count(x) for x in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def token_report(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context.

    ``model_file`` defaults to piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(F.col("text"), model_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > 4096)
