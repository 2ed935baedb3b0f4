"""Document fingerprints that can be merged and compared at very unequal sizes.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range.
Its size therefore follows the number of different shingles, and whether a
shingle is kept depends on nothing but the shingle: the fingerprint of two texts
together is the union of theirs, and the share of a short text found in a very
long one can be estimated as well as the likeness of equals. If no hash of a
text falls below the limit, its smallest one is kept, so only texts without any
character have an empty fingerprint.

Shingles are runs of twelve bytes of the text as it is; a shorter text is one shingle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import textarrays
from .columns import id_and_text

SHINGLE_BYTES = 12
SCALE = 16
BLOCK_ROWS = 20_000

_LIMIT = np.uint64((1 << 64) // SCALE)
_EDITED = ("doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def sketch(column: pa.Array) -> list[np.ndarray]:
    """Sorted kept hashes of every text; a null text counts as empty."""
    data, bounds = textarrays.text_bytes(column)
    values = textarrays._BYTE_VALUES[data]
    sizes = np.diff(bounds)
    n = np.where(sizes == 0, 0, np.maximum(sizes - SHINGLE_BYTES + 1, 1))
    first = np.cumsum(n) - n
    begin = np.arange(n.sum()) + np.repeat(bounds[:-1] - first, n)
    hashes = textarrays.span_hashes(values, begin, np.minimum(begin + SHINGLE_BYTES, np.repeat(bounds[1:], n)))
    low = np.flatnonzero(hashes < _LIMIT)
    cuts = np.searchsorted(low, np.append(first, n.sum()))
    kept = hashes[low]
    return [np.unique(kept[a:b]) if b > a else hashes[f:f + k].min(keepdims=True) if k else hashes[:0]
            for a, b, f, k in zip(cuts[:-1], cuts[1:], first, n)]


def encoded(hashes: np.ndarray) -> str:
    """Hexadecimal text, 16 digits for each hash, smallest first."""
    return hashes.astype(">u8").tobytes().hex()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), dtype=">u8").astype(np.uint64)


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Fingerprint of two texts together."""
    both = np.union1d(one, other)
    low = both[both < _LIMIT]
    return low if len(low) else both[:1]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common shingles among all; 1 for two empty texts."""
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / (len(one) + len(other) - common) if len(one) + len(other) else 1.0


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the shingles of ``part`` that ``whole`` holds too; 1 for an empty part."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 1.0


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textarrays.slices(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([encoded(s) for s in sketch(batch.column("text"))], pa.string())],
            names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint: one row per document, made in one pass without a shuffle."""
    return id_and_text(docs).mapInArrow(_fingerprint, "doc_id long, fingerprint string")


def _neighbours(docs: DataFrame) -> DataFrame:
    """Documents laid out so that each one's successor follows it in the same partition.

    Ids are cut at quantiles that are ids themselves. The first document of
    each range is also given to the range before it, and the very first one to
    the last range, marked as ``guest``.
    """
    count, low = docs.agg(F.count(F.lit(1)), F.min("doc_id")).first()
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // BLOCK_ROWS))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares or [0.5], 100 * ranges)).first()[0] if count else []
    bounds = np.unique(np.array([low or 0, *(cuts or [])], dtype=np.int64))
    last = len(bounds) - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            own = np.searchsorted(bounds, ids, side="right") - 1
            first = np.flatnonzero(bounds[own] == ids)
            before = np.where(own[first] == 0, last, own[first] - 1)
            whole = batch.append_column("range", pa.array(own, pa.int32())).append_column(
                "guest", pa.array(np.zeros(len(ids), dtype=bool)))
            yield whole
            if len(first):
                guests = batch.take(pa.array(first))
                yield guests.append_column("range", pa.array(before, pa.int32())).append_column(
                    "guest", pa.array(np.ones(len(first), dtype=bool)))

    return (docs.mapInArrow(place, "doc_id long, text string, range int, guest boolean")
            .repartitionById(last + 1, "range").sortWithinPartitions("range", "guest", "doc_id", "text"))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with its second half replaced by the start of the next text."""
    previous = None
    for batch in textarrays.slices(batches, "text"):
        pairs = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest")), sketch(batch.column("text")))
        for doc, text, guest, hashes in rows:
            text = text or ""
            if previous is not None and (guest or doc != previous[0]):
                old, half = previous[1], len(previous[1]) // 2
                pairs.append((previous[0], len(old), old[:len(old) - half] + text[:half], previous[2], hashes))
            previous = None if guest else (doc, text, hashes)
        if pairs:
            ids, sizes, edited, own, following = zip(*pairs)
            edited = pa.array(edited, pa.string())
            changed = sketch(edited)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), edited,
                 pa.array([encoded(x) for x in own], pa.string()), pa.array([encoded(x) for x in changed], pa.string()),
                 pa.array([likeness(x, y) for x, y in zip(own, changed)], pa.float64()),
                 pa.array([likeness(x, y) for x, y in zip(own, following)], pa.float64())],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def half_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of a half-edited copy and of the next document.

    The copy replaces the last half of the characters (rounded down) by as many
    from the start of the document with the next larger id, or all if it has
    fewer; the last document is followed by the first. Columns: doc_id, n_chars,
    edited (the copy), fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the copy and to the next document). Null texts count as empty; of rows that repeat an id one is used; an empty table gives an
    empty result.
    """
    return _neighbours(id_and_text(docs)).mapInArrow(_edit, _EDITED)

