"""Language of web pages by weighing several kinds of evidence.

The visible text gives a likelihood per language, from byte pairs counted over
documents of known language.  What a page declares (``<html lang>``) and the
suffix of its address count as far as they agree with the texts of all pages,
and a host's other pages give a prior, smoothed towards its suffix and all
pages where the host has few.  All of these are grouped aggregates.

Defined results for odd rows: null or empty pages are judged by the other
evidence; a null address has an empty host and suffix; repeated rows are judged
alike; extra columns are ignored; without any known language, or without
pages, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.llm.arrow_text import slices
from adcohort.session import materialize
from adcohort.sources.tables import read_table

_PAIRS = 1 << 16

#: Byte pairs of a text are not independent: at most so many count as evidence.
EVIDENCE_PAIRS = 40

#: Pages that the next wider group is worth when a host or suffix has few.
SMOOTHING = 5.0


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of each pair of neighbouring bytes within a text."""
    if len(data) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[1:] == row[:-1]
    return row[1:][inside], (data[:-1].astype(np.int64) * 256 + data[1:])[inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte pairs of each language, summed up over the task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part, data, offsets in slices(batch):
            row, pair = _pairs(data, offsets)
            langs, code = np.unique(np.array(part.column("lang").to_pylist()), return_inverse=True)
            sums = np.bincount(code[row] * _PAIRS + pair, minlength=len(langs) * _PAIRS).reshape(-1, _PAIRS)
            for lang, new in zip(langs.tolist(), sums):
                counts[lang] = counts.get(lang, 0) + new
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen)), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
            ["lang", "pair", "n"])


def learn_pairs(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of every byte pair in each (65,536 values a language)."""
    counts = (docs.filter("text is not null and lang is not null").select("lang", "text")
              .mapInArrow(_count, "lang string, pair int, n long").groupBy("lang", "pair").agg(F.sum("n").alias("n"))
              .toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), _PAIRS), 0.5)
    table[np.searchsorted(langs, counts["lang"]), counts["pair"]] += counts["n"].to_numpy(float)
    return langs, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id``, ``language`` and ``probability`` for pages (page_id, url, html)."""
    langs, weights = learn_pairs(docs)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                row, pair = _pairs(data, offsets)
                n = np.bincount(row, minlength=len(part))
                logs = np.column_stack([np.bincount(row, w[pair], len(part)) for w in weights])
                logs *= (np.minimum(n, EVIDENCE_PAIRS) / np.maximum(n, 1))[:, None]
                ends = np.arange(len(part) + 1, dtype=np.int32) * len(langs)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("key", "page_id", "host", "suffix", "declared")]
                    + [pa.ListArray.from_arrays(ends, logs.ravel())],
                    ["key", "page_id", "host", "suffix", "declared", "logs"])

    kind = dict(pages.dtypes)["page_id"]
    if not langs:
        return pages.select("page_id", F.lit("").alias("language"), F.lit(0.0).alias("probability")).filter("false")
    html, host = F.coalesce("html", F.lit("")), F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/:?#]+)", 1)
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    evidence = pages.select(
        F.monotonically_increasing_id().alias("key"), "page_id", host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\blang=[\"']?([a-z]{2})", 1)).alias("declared"),
        text.alias("text")).mapInArrow(
            likelihoods, f"key long, page_id {kind}, host string, suffix string, declared string, logs array<double>")
    total = F.aggregate(F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))), F.lit(0.0), lambda a, x: a + x)
    single = materialize(
        evidence.select("*", F.array_max("logs").alias("_most"), total.alias("_sum"))
        .select("key", "page_id", "host", "suffix", "declared", "_most", "_sum",
                F.posexplode("logs").alias("lang", "log"))
        .withColumn("share", F.exp(F.col("log") - F.col("_most")) / F.col("_sum"))
        .drop("_most", "_sum"), "evidence")

    def pages_by(*keys: str) -> DataFrame:
        return single.groupBy(*keys, "lang").agg(F.sum("share").alias("_".join(("n", *keys))))

    n_pages = single.agg(F.coalesce(F.sum("share"), F.lit(0.0))).first()[0]
    everywhere = pages_by().withColumn("p_all", (F.col("n") + 1) / (n_pages + len(langs)))
    smooth = lambda own, whole, wider: (F.col(own) + SMOOTHING * F.col(wider)) / (F.col(whole) + SMOOTHING)
    sums = lambda key: single.groupBy(key).agg(F.sum("share").alias(f"all_{key}"))
    by_suffix = (pages_by("suffix").join(sums("suffix"), "suffix").join(F.broadcast(everywhere), "lang")
                 .withColumn("p_suffix", smooth("n_suffix", "all_suffix", "p_all")).select("suffix", "lang", "p_suffix"))
    by_host = (single.groupBy("host", "suffix", "lang").agg(F.sum("share").alias("n_host"))
               .join(sums("host"), "host").join(by_suffix, ["suffix", "lang"])
               .withColumn("p_host", smooth("n_host", "all_host", "p_suffix")).select("host", "lang", "p_host"))
    # How often pages of a language declare what this page declares.
    declared = (pages_by("declared").join(F.broadcast(everywhere), "lang")
                .withColumn("p_declared", (F.col("n_declared") + 0.5) / (F.col("n") + 1)).select("declared", "lang", "p_declared"))
    fused = (single.join(by_host, ["host", "lang"]).join(declared, ["declared", "lang"])
             .withColumn("log", F.col("log") + F.log("p_host") + F.log("p_declared")))
    best = fused.groupBy("key", "page_id").agg(F.max(F.struct("log", "lang")).alias("best"), F.collect_list("log").alias("logs"))
    names = F.array(*map(F.lit, langs))
    return best.select("page_id", F.element_at(names, F.col("best.lang") + 1).alias("language"), (1 / F.aggregate(
        "logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best.log")))).alias("probability"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    return identify(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))
