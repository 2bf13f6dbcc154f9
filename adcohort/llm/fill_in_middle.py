"""Fill-in-the-middle: texts cut into prefix, middle and suffix at line ends, and put together anew.

A learned index leads from a line's number to its end in the text.  Straight
segments are fitted to the ends of all lines of a batch, so that no line end is
farther than ``RankIndex.ERROR`` from its segment, and the differences are kept
as one byte each.  A cut is predicted by its segment and corrected by the
stored difference, which is exact; the index takes about an eighth of the space
of the line ends themselves.

The draws for a document come from a hash of its key, so a task that runs again
gives the same output.

Defined results for odd rows: a null text counts as empty; an empty text, and
one that holds a mark, stays plain; a null key counts as an empty one; repeated
rows are cut alike; extra columns are kept by ``rearrange`` (one named like a
new column is replaced); an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.llm.arrow_text import slices
from adcohort.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


class RankIndex:
    """Straight segments from ranks to ascending offsets, with the differences that make them exact."""

    ERROR = 127

    def __init__(self, offsets: np.ndarray):
        # Halve every segment that misses an offset by more than the error; all are tried at once.
        ends = np.array([0, max(1, len(offsets) - 1)])
        ranks = np.arange(len(offsets))
        while True:
            self.starts, self.origins, self.slopes = ends[:-1], offsets[ends[:-1]], self._slopes(offsets, ends)
            missed = offsets - self._line(ranks)
            bad = np.maximum.reduceat(np.abs(missed), self.starts) > self.ERROR
            if not bad.any():
                break
            ends = np.union1d(ends, ((ends[:-1] + ends[1:]) // 2)[bad])
        self.missed = missed.astype(np.int8)

    @staticmethod
    def _slopes(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
        last = np.minimum(ends[1:], len(offsets) - 1)
        return (offsets[last] - offsets[ends[:-1]]) / np.diff(ends)

    def _line(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.starts, ranks, "right") - 1
        return self.origins[at] + np.rint(self.slopes[at] * (ranks - self.starts[at])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset of every rank."""
        return self._line(ranks) + self.missed[ranks]


def line_cuts(data: np.ndarray, texts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For every text its number of lines n, and the code points before each of two cuts.

    ``data`` are the UTF-8 bytes of all texts, ``texts`` where each begins and
    ends, and ``draws`` two numbers for each text: a cut comes after as many
    lines as the number leaves modulo n + 1, the smaller one first.
    """
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    # Lines end after a line feed or with their text.
    ends = np.union1d(np.flatnonzero(data == 10) + 1, texts)
    index = RankIndex(letters[ends])
    first = np.searchsorted(ends, texts)
    lines = np.diff(first)
    cuts = np.sort(draws % (lines + 1)[:, None], axis=1)
    begin = letters[texts[:-1]]
    return np.column_stack((lines, index.offsets((first[:-1, None] + cuts).ravel()).reshape(-1, 2) - begin[:, None]))


CUTS = "n long, first_cut long, second_cut long"


def _cut(rows: pd.DataFrame) -> pd.DataFrame:
    batch = pa.RecordBatch.from_pandas(rows, preserve_index=False)
    found = [line_cuts(data, texts, np.column_stack([part.column(c).to_numpy() for c in ("one", "two")]))
             for part, data, texts in slices(batch)]
    return pd.DataFrame(np.concatenate(found or [np.zeros((0, 3), np.int64)]), columns=["n", "first_cut", "second_cut"])


def cut_lines(text: Column, one: Column, two: Column) -> Column:
    """Number of lines of each text and two cuts between lines, chosen by two draws (struct ``CUTS``)."""

    @F.pandas_udf(CUTS)
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(_cut, batches)

    return cut(F.struct(text.alias("text"), one.alias("one"), two.alias("two")))


def rearrange(docs: DataFrame, key: str = "doc_id", seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """``docs`` with n (lines), form, prefix_chars, middle_chars and the rearranged text as ``output``.

    ``rate`` per cent of the texts are rearranged, and ``spm_rate`` per cent of
    those have the suffix first.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark))
    form = (F.when((text == "") | marked | (draws[2] % 100 >= rate), PLAIN)
            .when(draws[3] % 100 < spm_rate, SPM).otherwise(PSM))
    cut = docs.withColumns({"_text": text, "form": form, "_cuts": cut_lines(text, draws[0], draws[1])})
    first, second = F.col("_cuts.first_cut"), F.col("_cuts.second_cut")
    prefix = F.concat(F.lit(PREFIX), F.left("_text", first.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("_text", (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("_text", (second + 1).cast("int"), F.length("_text")))
    moved = F.col("form") != PLAIN
    return cut.withColumns({
        "n": F.col("_cuts.n"),
        "prefix_chars": F.when(moved, first), "middle_chars": F.when(moved, second - first),
        "output": F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
                   .when(F.col("form") == SPM, F.concat(suffix, prefix, middle)).otherwise(F.col("_text")),
    }).drop("_text", "_cuts")


def restore(output: Column, form: Column) -> Column:
    """The text as it was before ``rearrange``."""
    def between(mark: str, next_mark: str | None) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        return F.split_part(rest, F.lit(next_mark), F.lit(1)) if next_mark else rest

    return (F.when(form == PSM, F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(form == SPM, F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(output))


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document, with digests of the rearranged and of the restored text."""
    moved = rearrange(read_table(spark, folder, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
