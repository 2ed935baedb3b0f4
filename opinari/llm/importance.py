"""Draw documents whose words resemble a target text collection.

Features are single words and pairs of neighbouring words, hashed into a fixed
number of buckets. A bucket gains by how much more common it is in the target
than in the documents, a document weighs the mean gain of its features, and
documents are drawn without replacement by adding Gumbel noise to the weights
and taking the highest sums.

The hash is CRC-32, which is linear: a byte contributes a value that depends
only on the byte and on its distance from the end of the feature. A table holds
these contributions, so the hashes of all features of many texts come from one
lookup per byte and one ``bitwise_xor.reduceat``, plus a constant for each
length. Features longer than the table are folded one block after another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import dense_position
from ..sources.scratch import stored, temporary_tables
from . import textarrays
from .columns import id_and_text

BUCKETS = 10_000
BLOCK = 64  # bytes per table row set; longer features are folded
MIN_WORDS = 20
DRAW_PERCENT = 25
SEED = 7

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_IN_WORD = np.array([i >= 128 or chr(i).isascii() and chr(i).isalnum() for i in range(256)])


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contribution by (distance from the end, byte), CRC of n zero bytes, and a fold by (byte place, byte)."""
    plain = lambda data: zlib.crc32(data) ^ zlib.crc32(bytes(len(data)))
    position = np.zeros((BLOCK, 256), dtype=np.uint32)
    position[0] = [plain(bytes([b])) for b in range(256)]
    one_on = lambda x: (x >> np.uint32(8)) ^ position[0][x & np.uint32(255)]
    for distance in range(1, BLOCK):
        position[distance] = one_on(position[distance - 1])
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], dtype=np.uint32)
    fold = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])
    for _ in range(BLOCK):
        fold = one_on(fold)
    return position, zeros, fold


_POSITION, _ZEROS, _FOLD = _tables()


def _block_on(state: np.ndarray) -> np.ndarray:
    """What a CRC state contributes once ``BLOCK`` more bytes have passed."""
    out = np.zeros_like(state)
    for i in range(4):
        out ^= _FOLD[i][(state >> np.uint32(8 * i)) & np.uint32(255)]
    return out


def _short_spans(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XOR of the table entries of every span; spans hold 1 to ``BLOCK`` bytes."""
    if len(begin) == 0:
        return np.zeros(0, dtype=np.uint32)
    at = np.cumsum(length) - length
    step = np.arange(length.sum()) - np.repeat(at, length)
    values = _POSITION[np.repeat(length, length) - 1 - step, data[np.repeat(begin, length) + step]]
    return np.bitwise_xor.reduceat(values, at)


def span_crc32(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of ``data[begin:end]`` for every span; no span may be empty."""
    length = end - begin
    blocks = (length - 1) // BLOCK  # whole blocks after the first, shorter one
    head = length - blocks * BLOCK
    state = _short_spans(data, begin, head)
    constant = _ZEROS[head]
    for done in range(int(blocks.max(initial=0))):
        longer = np.flatnonzero(blocks > done)
        at = begin[longer] + head[longer] + done * BLOCK
        state[longer] = _block_on(state[longer]) ^ _short_spans(data, at, np.full(len(longer), BLOCK))
        # The start value and final inversion of CRC-32 pass through the block as well.
        constant[longer] = _block_on(constant[longer] ^ np.uint32(0xFFFFFFFF)) ^ np.uint32(0xFFFFFFFF)
    return state ^ constant


def feature_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, one text after another, with every text's features and words.

    Words are runs of letters, digits and characters beyond ASCII; only A-Z are folded.
    """
    data, bounds = textarrays.text_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[bounds[:-1]] = True
    begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | np.append(fresh[1:-1], True)[:len(data)])) + 1
    if len(begin) == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(len(column), dtype=np.int64), np.zeros(len(column), dtype=np.int64)
    # The words again, lower-cased and with one space after each, so that a pair is one span.
    length = end - begin
    first = np.cumsum(length + 1) - (length + 1)
    joined = np.full(int((length + 1).sum()), 32, dtype=np.uint8)
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    joined[np.repeat(first, length) + step] = _LETTERS[data[np.repeat(begin, length) + step]]
    owner = row[begin]
    pairs = np.flatnonzero(owner[:-1] == owner[1:])
    hashes = span_crc32(joined, np.append(first, first[pairs]), np.append(first + length, (first + length)[pairs + 1]))
    owners = np.append(owner, owner[pairs])
    order = np.argsort(owners, kind="stable")
    words = np.bincount(owner, minlength=len(column))
    return (hashes[order] % np.uint32(BUCKETS)).astype(np.int64), np.bincount(owners, minlength=len(column)), words


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in textarrays.slices(batches, "text"):
        total += np.bincount(feature_buckets(batch.column("text"))[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["bucket", "count"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts per bucket. Every task adds up its own, so at most ``BUCKETS`` rows a task are summed."""
    rows = texts.mapInArrow(_histogram, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("count").to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed shares of every bucket, rounded down."""
    ratio = (target + 1.0) * (documents.sum() + BUCKETS) / ((documents + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of a document's features rounded down."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.slices(batches, "text"):
            buckets, features, words = feature_buckets(batch.column("text"))
            sums = np.diff(np.concatenate([[0], np.cumsum(gains[buckets])])[np.concatenate([[0], np.cumsum(features)])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(features),
                                              pa.array(sums // np.maximum(features, 1))],
                                             names=["doc_id", "n_words", "n_features", "weight"])
    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed for every document and seed."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAW_PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score, rank for every document; the rank is null unless it is drawn.

    ``target`` needs a column ``text``. Of the documents with ``min_words``
    words, ``percent`` in a hundred are drawn by highest score, ties to the
    smaller id. Null and empty texts have no features and weigh 0. Rows without
    an id are left out; every row of a repeated id gets a result of its own. An
    empty target or document table is allowed.
    """
    docs = id_and_text(docs)
    with temporary_tables(docs.sparkSession) as keep:
        gains = bucket_gains(bucket_counts(docs), bucket_counts(target.select(target["text"].cast("string").alias("text"))))
        scored = stored(weighted(docs, gains).withColumn("score", F.col("weight") + _noise(seed)), "scores")
        placed = dense_position(scored.where(F.col("n_words") >= min_words), [F.col("score").desc(), "doc_id", "n_features", "weight"],
                                "rank")
        drawn = percent * scored.where(F.col("n_words") >= min_words).count() // 100
        rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
        return keep(placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)
                    .select("doc_id", "n_features", "weight", "score", "rank"), "resampled")
