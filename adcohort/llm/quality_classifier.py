"""Document quality by co-training two classifiers.

One classifier sees only a text's content, the other only its metadata
(language, source, length).  Trained on the labelled documents, each marks the
unlabelled ones it is surest of, and the other learns from them in the next
round.  Both are calibrated on labelled documents held back from training, and
their calibrated log odds are added up, each by its own reliability.

Fitting uses a bounded sample (``labelled_rows`` and ``pool_rows``); every
document is scored.  Defined results for odd rows: null and empty texts get
features of zero, null metadata a group of its own; repeated rows score alike;
extra columns are ignored; empty tables, or labels of one kind only, give every
document the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcohort.llm.arrow_text import slices, word_hashes
from adcohort.sources.tables import read_table

WORD_BINS, SOURCE_BINS, LENGTH_BINS = 128, 64, 16


def content_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of bytes and hashed words, and how varied the words are."""
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    size = np.maximum(np.diff(offsets), 1)[:, None]
    letters = np.bincount(row * 256 + data, minlength=n * 256).reshape(n, 256) / size
    words, at = word_hashes(data, offsets)
    bins = (words % np.uint64(WORD_BINS)).astype(np.int64)
    total = np.maximum(np.bincount(at, minlength=n), 1)[:, None]
    shares = np.bincount(at * WORD_BINS + bins, minlength=n * WORD_BINS).reshape(n, WORD_BINS) / total
    order = np.lexsort((words, at))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (at[order][1:] != at[order][:-1])
    varied = np.bincount(at[order][new], minlength=n)[:, None] / total
    return np.hstack([np.sqrt(letters), np.sqrt(shares), varied]).astype(np.float32)


def metadata_features(groups: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Language and source as hashed groups, length as a power of two."""
    out = np.zeros((len(groups), SOURCE_BINS + LENGTH_BINS), np.float32)
    rows = np.arange(len(groups))
    out[rows, groups % SOURCE_BINS] = 1
    out[rows, SOURCE_BINS + np.minimum(np.log2(lengths + 1).astype(int), LENGTH_BINS - 1)] = 1
    return out


def _logit(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.clip(features @ weights[:-1] + weights[-1], -30, 30)


def fit_logistic(features: np.ndarray, good: np.ndarray, ridge: float = 1.0, steps: int = 8) -> np.ndarray:
    """Weights and intercept of a ridge logistic regression by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - penalty * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        weights += np.linalg.solve(curve, slope)
    return weights


@dataclass(frozen=True)
class Views:
    """Both classifiers and how their log odds combine."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        odds = np.column_stack([_logit(self.content, content), _logit(self.metadata, metadata)])
        return 1 / (1 + np.exp(-_logit(self.combined, odds)))


def co_train(views: list[np.ndarray], good: np.ndarray, pool: list[np.ndarray], rounds: int = 3,
             share: float = 0.1) -> Views:
    """Fit both views, each teaching the other the surest ``share`` of the pool per round."""
    # Every fourth document of either label is held back for calibration.
    held = np.zeros(len(good), bool)
    held[np.argsort(good, kind="stable")[::4]] = True
    taught: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, int), np.zeros(0))] * 2
    fitted = [np.zeros(v.shape[1] + 1) for v in views]
    for _ in range(rounds):
        fitted = [fit_logistic(np.vstack([v[~held], p[t[0]]]), np.concatenate([good[~held], t[1]]))
                  for v, p, t in zip(views, pool, taught)]
        marks = []
        for weights, p in zip(fitted, pool):
            odds = _logit(weights, p)
            surest = np.argsort(-np.abs(odds), kind="stable")[:int(len(odds) * share)]
            marks.append((surest, (odds[surest] > 0).astype(float)))
        taught = marks[::-1]
    odds = np.column_stack([_logit(w, v[held]) for w, v in zip(fitted, views)])
    return Views(*fitted, fit_logistic(odds, good[held]))


_FEATURES = "doc_id long, good double, content array<float>, metadata array<float>"


def _view_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part, data, offsets in slices(batch):
            yield part, content_features(data, offsets), metadata_features(
                part.column("group").to_numpy(), np.diff(offsets))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, *views in _view_batches(batches):
        lists = [pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * v.shape[1], v.ravel()) for v in views]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("good"), *lists],
                                         ["doc_id", "good", "content", "metadata"])


def _matrices(rows: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    table = rows.mapInArrow(_features, _FEATURES).toArrow()
    n = len(table)
    return ([np.asarray(table[c].combine_chunks().flatten()).reshape(n, -1) if n else np.zeros((0, 1), np.float32)
             for c in ("content", "metadata")], np.asarray(table["good"].to_pandas(), float))


def score_documents(docs: DataFrame, labels: DataFrame, labelled_rows: int = 6000,
                    pool_rows: int = 6000) -> DataFrame:
    """``doc_id``, ``score`` and ``kept`` of every document (doc_id, text, lang, source)."""
    prepared = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                           F.pmod(F.xxhash64("lang", "source"), F.lit(1 << 30)).alias("group"))
    # The rows of least hashed number are a random sample that does not change between runs.
    marks = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.max("quality").cast("double").alias("good")))
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    unmarked = (docs.select(F.col("doc_id").cast("long")).join(marks.select("doc_id"), "doc_id", "left_anti")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(pool_rows).withColumn("good", F.lit(0.0)))
    views, good = _matrices(prepared.join(F.broadcast(chosen), "doc_id"))
    share = float(good.mean()) if len(good) else 0.5
    model = None
    if 0 < share < 1 and len(good) >= 40:
        model = co_train(views, good, _matrices(prepared.join(F.broadcast(unmarked), "doc_id"))[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, content, metadata in _view_batches(batches):
            scores = model.score(content, metadata) if model else np.full(len(part), share)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return prepared.mapInArrow(score, "doc_id long, score double").withColumn("kept", F.col("score") >= 0.5)


def classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
