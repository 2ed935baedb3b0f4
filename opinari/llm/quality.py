"""Document quality by pairwise ranking.

A Bradley-Terry model: of two documents the one labelled good should score
higher, with a probability that is the logistic function of the difference of
their scores. Scores are linear in simple measures of the text, so the model is
a logistic regression on differences of these measures over preference pairs.
A second small fit turns scores into the probability of the good label. Filters
cut at a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import stored
from . import textarrays
from .columns import id_and_text
from .training import fit_logistic, labelled_sample, sigmoid

MAX_LABELLED = 20_000
PAIRS = 100_000
BAD_BELOW = 0.3

_CLASSES = [np.array([f(chr(i)) if i < 128 else f is None for i in range(256)]) for f in (
    str.isupper, str.islower, str.isdigit, lambda c: c in ".,;:'\"()-?", lambda c: c in "!", lambda c: c in "|",
    lambda c: c in "#$%&*+/<=>@[\\]^_`{}~", lambda c: c == "\n")]


def _ratios(column: pa.Array) -> np.ndarray:
    """One row of measures per text; all are 0 to 1 but the first two."""
    w = textarrays.words(column)
    data, bounds = textarrays.text_bytes(column)
    size, words = np.diff(bounds), w.counts
    per_byte, per_word = np.maximum(size, 1), np.maximum(words, 1)

    def total(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[edges[1:]] - sums[edges[:-1]]

    def repeated(length: int) -> np.ndarray:
        start, hashes = w.runs(length)
        owner = np.searchsorted(w.first, start, side="right") - 1
        order = np.lexsort((hashes, owner))
        again = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
        return np.bincount(owner[order][1:][again], minlength=len(column)) / np.maximum(words - length + 1, 1)

    last = data[w.end - 1] if len(w.end) else data
    symbol_end = ~(_CLASSES[0] | _CLASSES[1] | _CLASSES[2] | _CLASSES[3])[last] & (last < 128)
    capital = _CLASSES[0][data[w.begin]] if len(w.begin) else last.astype(bool)
    rows = [np.log1p(words), total(w.end - w.begin, w.first) / per_word]
    rows += [total(c[data], bounds) / per_byte for c in _CLASSES]
    rows += [total(symbol_end, w.first) / per_word, total(capital, w.first) / per_word, repeated(1), repeated(3)]
    return np.stack(rows, axis=1)


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textarrays.slices(batches, "text"):
        x = _ratios(batch.column("text"))
        x = np.concatenate([x, np.sqrt(x[:, 2:])], axis=1).astype(np.float32)
        at = pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(at, pa.array(x.reshape(-1)))],
                                         names=["doc_id", "measures"])


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the text measures of every document; null texts count as empty."""
    return id_and_text(docs).mapInArrow(_measures, "doc_id long, measures array<float>")


@dataclass
class QualityModel:
    """``weights`` and ``offset`` give the log-odds of the good label."""

    weights: list[float]
    offset: float

    def scored(self, measures: DataFrame) -> DataFrame:
        """doc_id, score from 0 to 1: how likely the document is a good one."""
        weights = F.array(*[F.lit(float(x)) for x in self.weights])
        odds = F.aggregate(F.zip_with("measures", weights, lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(self.offset), lambda s, x: s + x)
        return measures.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def fit_quality(measures: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from at most ``max_labelled`` labelled documents that are not held out.

    Without documents of both labels there is nothing to rank: every score is
    then the share of good labels, or 1 if there are none at all.
    """
    sample = measures.join(F.broadcast(labelled_sample(labels, "quality", max_labelled)), "doc_id").toPandas()
    y = sample["label"].to_numpy(dtype=float)
    if not len(y) or y.min() == y.max():
        share = y.mean() if len(y) else 1.0
        return QualityModel([], float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    x = np.stack(sample["measures"].to_numpy()).astype(float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / scale
    rng = np.random.default_rng(0)
    good, bad = (rng.choice(np.flatnonzero(y == k), PAIRS) for k in (1, 0))
    first = rng.random(PAIRS) < 0.5
    difference = np.where(first[:, None], x[good] - x[bad], x[bad] - x[good])
    w = fit_logistic(difference, first.astype(float), ridge=10.0)
    slope, offset = fit_logistic(np.stack([x @ w, np.ones(len(y))], axis=1), y, ridge=0.01)
    return QualityModel((slope * w / scale).tolist(), float(offset - slope * (w * mean / scale).sum()))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score: one row per document. Empty and null texts are scored like any other."""
    measures = stored(measured(docs), "measures")
    return fit_quality(measures, labels).scored(measures)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs`` whose score reaches the cut, with all their columns.

    Scores are probabilities of the good label, so their mean tells how many
    documents are bad. The cut is the score quantile at that share, over all
    documents, but never so high that a document which is more likely good than
    ``BAD_BELOW`` is rejected. Rows without an id cannot be scored and stay.
    """
    measures = stored(measured(docs), "measures")
    scores = stored(fit_quality(measures, labels).scored(measures), "scores")
    share = scores.agg(F.avg(1 - F.col("score"))).first()[0] or 0.0
    quantile = scores.agg(F.percentile_approx("score", F.lit(share), F.lit(10_000))).first()[0] or 0.0
    bad = stored(scores.where(F.col("score") < min(quantile, BAD_BELOW)).select(F.col("doc_id").alias("_bad")).distinct(), "rejected")
    return docs.join(bad, docs["doc_id"] == bad["_bad"], "left_anti")
