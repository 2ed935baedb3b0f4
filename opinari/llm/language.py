"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per hash bucket and one
column per language. It is sent to the tasks once; a batch of texts is scored by
looking up the rows of all its n-grams and adding them up per text.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import textarrays
from .columns import id_and_text
from .training import held_out

MAX_DOCUMENTS = 20_000
SHARES = 64
BUCKETS = 1 << 16
GRAMS = (2, 3)
UNKNOWN = "und"

_LETTER = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams and the bounds of each text's share.

    Letters are folded to lower case; every other character counts as a gap.
    """
    folded = [f" {t.lower()} " if t else "  " for t in texts]
    points = np.frombuffer("".join(folded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where(_LETTER[points], points, np.uint32(32)).astype(np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in folded])])
    gap = points == 32
    buckets = []
    for n in GRAMS:
        h = np.full(len(points) - n + 1, n, dtype=np.uint32)
        for k in range(n):
            h = (h ^ points[k:len(points) - n + 1 + k]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        grams = (h & np.uint32(BUCKETS - 1)).astype(np.int32)
        grams[gap[:len(grams)] & gap[n - 1:]] = -1
        grams = np.append(grams, np.full(n - 1, -1, dtype=np.int32))
        for k in range(1, n):  # these would reach into the next text
            grams[bounds[1:] - k] = -1
        buckets.append(grams)
    return np.stack(buckets, axis=1), bounds


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in textarrays.slices(batches, "text"):
        grams, bounds = _grams(batch.column("text").to_pylist())
        for i, lang in enumerate(batch.column("lang").to_pylist()):
            own = grams[bounds[i]:bounds[i + 1]].reshape(-1)
            counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            counts[lang] += np.bincount(own[own >= 0], minlength=BUCKETS)
    for lang, table in counts.items():
        found = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(table[found])],
                                         names=["lang", "bucket", "n"])


def fit_languages(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Language names and the log-probability matrix (buckets x languages).

    Learns from at most ``max_documents`` documents that are not held out and
    have a language, taken evenly from all languages.
    """
    known = docs.where("lang is not null and doc_id is not null and text is not null").where(~held_out())
    # Each share of a language first drops what cannot be among its first documents, so one very common
    # language is not sorted in a single task.
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    shares = Window.partitionBy("lang", "share").orderBy(*order)
    chosen = (known.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SHARES)).alias("share"))
              .withColumn("turn", F.row_number().over(shares)).where(F.col("turn") <= max_documents)
              .withColumn("turn", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .where(F.col("turn") <= max_documents).orderBy("turn", "lang").limit(max_documents).select("doc_id").distinct())
    counts = (known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
              .mapInArrow(_counts, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"].to_numpy(dtype=np.int64), np.searchsorted(names, counts["lang"].to_numpy(dtype=str))] += counts["n"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _predict(names: list[str], model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.concatenate([model.value, np.zeros((1, len(names)), dtype=np.float32)])  # the last row is for gaps
        for batch in textarrays.slices(batches, "text", textarrays.SLICE_BYTES // 2):
            grams, bounds = _grams(batch.column("text").to_pylist())
            sums = np.zeros((batch.num_rows, len(names)))
            for k in range(grams.shape[1]):
                sums += np.add.reduceat(table[grams[:, k]], bounds[:-1], axis=0, dtype=np.float64)
            some = np.add.reduceat((grams >= 0).any(axis=1), bounds[:-1], dtype=np.int64) > 0
            if names:
                best = sums.argmax(axis=1)
                score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                found = np.where(some, np.array(names, dtype=object)[best], UNKNOWN)
            else:
                found, score = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.tolist(), pa.string()),
                                              pa.array(np.where(found == UNKNOWN, 0.0, score))],
                                             names=["doc_id", "lang_pred", "score"])
    return run


def predicted_languages(docs: DataFrame) -> DataFrame:
    """doc_id, lang_pred, score: one row per document.

    ``score`` is the probability of the predicted language among the learned
    ones. Null texts, texts without a letter and all texts of a corpus without
    any known language are ``und`` with score 0. Ties go to the first name.
    """
    spark = docs.sparkSession
    names, table = fit_languages(docs.select("doc_id", "text", "lang"))
    return id_and_text(docs).mapInArrow(_predict(names, spark.sparkContext.broadcast(table)),
                                        "doc_id long, lang_pred string, score double")
