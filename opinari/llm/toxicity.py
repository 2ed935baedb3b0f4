"""Toxicity by weak supervision.

Many voters look for words and word beginnings. Their terms come from a fixed
list of insults and from terms that labelled documents show to be far more
common in toxic texts, dealt over a number of lexicons; pattern voters count
how many different terms a text holds. No single voter is trusted. A generative
model estimates, from the votes alone, how often each voter speaks up on toxic
and on other texts and how strongly voters repeat each other, and gives every
sampled document a probability of being toxic. A linear classifier trained on
these probabilities scores the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import stored
from . import textarrays
from .columns import id_and_text
from .training import labelled_sample, sigmoid

MAX_LABELLED = 20_000
MAX_TERMS = 2_000
LEXICONS = 16
PREFIXES = (4, 5, 6, 8)
BUCKETS = 1 << 22
INSULTS = ["idiot", "moron", "stupid", "scum", "trash", "loser", "clown", "worthless", "pathetic", "disgusting",
           "imbecile", "bastard", "retard", "vermin", "filth", "subhuman"]


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(document, term) of all words and word beginnings; terms are hash buckets."""
    w = textarrays.words(column, lower=True, letters=True)
    owner = np.repeat(np.arange(len(column)), w.counts)
    owners, terms = [owner], [w.hashes]
    for k in PREFIXES:
        longer = w.end - w.begin > k
        begin = w.begin[longer]
        owners.append(owner[longer])
        terms.append(textarrays.mix(textarrays.span_hashes(w.values, begin, begin + k)))
    return np.concatenate(owners), (np.concatenate(terms) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _distinct(owner: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(owner * BUCKETS + term)
    return pairs // BUCKETS, pairs % BUCKETS


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of this task hold each term."""
    counts = np.zeros((2, BUCKETS), dtype=np.int32)
    for batch in textarrays.slices(batches, "text"):
        owner, term = _distinct(*_terms(batch.column("text")))
        label = batch.column("label").to_numpy(zero_copy_only=False)[owner]
        for k in (0, 1):
            counts[k] += np.bincount(term[label == k], minlength=BUCKETS).astype(np.int32)
    found = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(found), 50_000):
        some = found[at:at + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(counts[k, some], pa.int64()) for k in (0, 1))],
                                         names=["term", "other", "toxic"])


def _present(chosen: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(BUCKETS, -1, dtype=np.int32)
        place[chosen] = np.arange(len(chosen))
        for batch in textarrays.slices(batches, "text"):
            owner, term = _terms(batch.column("text"))
            term = place[term]
            owner, term = _distinct(owner[term >= 0], term[term >= 0].astype(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32()),
                                             pa.array(term, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "terms"])
    return run


def votes_of(rows: np.ndarray, terms: np.ndarray, n: int, n_insults: int) -> np.ndarray:
    """Documents x voters: which voters speak up.

    The fixed list is one voter, the learned terms are dealt over the lexicons
    in order of strength, and two patterns fire on two and on four terms.
    """
    votes = np.zeros((n, LEXICONS + 3), dtype=bool)
    learned = terms >= n_insults
    votes[rows[~learned], LEXICONS] = True
    votes[rows[learned], (terms[learned] - n_insults) % LEXICONS] = True
    different = np.bincount(rows, minlength=n)
    votes[:, LEXICONS + 1], votes[:, LEXICONS + 2] = different >= 2, different >= 4
    return votes


def label_model(votes: np.ndarray, share: float, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic per document, from votes alone.

    Expectation maximisation over each voter's rates on toxic and other
    documents. Voters that agree more than the class explains count for less:
    a voter's evidence is divided by one plus its correlations with the others.
    ``share`` is the prior share of toxic documents.
    """
    posterior = np.where(votes.sum(axis=1) >= 2, 0.9, np.where(votes.any(axis=1), 0.5, 0.02))
    weight = np.full(votes.shape[1], 1 / max(1, votes.shape[1] // 4))
    v = votes.astype(float)
    for _ in range(rounds):
        rates = [((v * p[:, None]).sum(axis=0) + a) / (p.sum() + 1)
                 for p, a in ((posterior, 0.5), (1 - posterior, 0.01))]
        rates[0] = np.maximum(rates[0], rates[1])  # a voter never speaks for the opposite
        spread = v - posterior[:, None] * rates[0] - (1 - posterior)[:, None] * rates[1]
        deviation = np.sqrt((spread ** 2).mean(axis=0)) + 1e-9
        correlation = (spread.T @ spread) / len(v) / np.outer(deviation, deviation)
        weight = 1 / (1 + np.clip(correlation - np.eye(len(correlation)), 0, 1).sum(axis=0))
        fired, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0] + 1e-6) / (1 - rates[1] + 1e-6))
        update = sigmoid(np.log(share / (1 - share)) + (v * (fired * weight) + (1 - v) * (silent * weight)).sum(axis=1))
        if np.abs(update - posterior).max() < 1e-4:
            break
        posterior = update
    return posterior


def fit_linear(rows: np.ndarray, terms: np.ndarray, target: np.ndarray, n_terms: int,
               rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on present terms, by gradient steps with momentum."""
    w, offset = np.zeros(n_terms), float(np.log((target.mean() + 1e-4) / (1 - target.mean() + 1e-4)))
    speed, lift = np.zeros(n_terms), 0.0
    for _ in range(rounds):
        gap = target - sigmoid(offset + np.bincount(rows, weights=w[terms], minlength=len(target)))
        slope = np.bincount(terms, weights=gap[rows], minlength=n_terms) - 0.05 * w
        speed = 0.9 * speed + slope / (1 + np.bincount(terms, minlength=n_terms))
        lift = 0.9 * lift + gap.mean()
        w, offset = w + speed, offset + lift
    return w, offset


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """doc_id, score from 0 to 1: one row per document, whole texts, higher is more toxic.

    Terms are learned from at most ``max_labelled`` labelled documents that are
    not held out. Null, empty and blank texts get the score of a text without
    any term. With no labels only the fixed insults are known.
    """
    docs = id_and_text(docs)
    chosen_ids = labelled_sample(labels, "toxic", max_labelled)
    sample = stored(docs.join(F.broadcast(chosen_ids), "doc_id"), "labelled")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    share = min(0.5, (toxic + 1) / (toxic + other + 20))
    counted = sample.mapInArrow(_counts, "term long, other long, toxic long").groupBy("term").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    excess = (F.col("toxic") + 0.0) / max(1, toxic) / ((F.col("other") + 1.0) / max(1, other))
    found = (counted.where((F.col("toxic") >= 3) & (excess >= 8)).orderBy(F.desc(excess * F.sqrt("toxic")), "term")
             .limit(MAX_TERMS).select("term").toPandas()["term"].to_numpy(dtype=np.int64))
    fixed = _terms(pa.array(INSULTS))
    fixed = np.unique(fixed[1][:len(INSULTS)])
    terms = np.concatenate([fixed, found[~np.isin(found, fixed)]])
    held = stored(sample.mapInArrow(_present(terms), "doc_id long, terms array<int>"), "terms").toPandas()
    sizes = held["terms"].map(len).to_numpy(dtype=np.int64)
    rows = np.repeat(np.arange(len(held)), sizes)
    present = np.concatenate([np.zeros(0, dtype=np.int64), *held["terms"]]).astype(np.int64)
    if len(held):
        target = label_model(votes_of(rows, present, len(held), len(fixed)), share)
        weights, offset = fit_linear(rows, present, target, len(terms))
    else:
        weights, offset = np.full(len(terms), 4.0), -3.0
    return docs.mapInArrow(_scored(terms, weights, offset), "doc_id long, score double")


def _scored(terms: np.ndarray, weights: np.ndarray, offset: float) -> Callable:
    present = _present(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in present(batches):
            lists = batch.column("terms")
            rows = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            odds = offset + np.bincount(rows, weights=weights[lists.values.to_numpy()], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(odds))], names=["doc_id", "score"])
    return run
