"""Repeated passages: seed on shared word runs, extend both ways, cut all but the first.

A passage is a repeat when ``length`` consecutive words also start earlier, in
a document with a smaller id or earlier in the same one.

Seeds: every window of ``length`` words picks the eight-word run with the
smallest hash in it (winnowing). Equal windows pick equal runs, so a window can
only repeat elsewhere if its run is shared by two documents, and most text is
set aside after this step at the cost of about one run in seven words.
Extension: each shared run is extended to both sides to all windows that picked
it, and the smallest document id of every such window is kept. Overlapping
repeated windows join into maximal repeats.

No step puts the occurrences of one passage together: counts and smallest ids
are combined before the shuffle, and answers return to documents by id. A line
found in a third of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import textarrays
from .columns import id_and_text

WINDOW_WORDS = 20
SEED_WORDS = 8

RESULT = ("doc_id long, n_words long, n_removed long, "
          "repeats array<struct<first_word:long,end_word:long>>, kept_text string")
_SPANS = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())]))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, from minima over powers of two."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def _windows(w: textarrays.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and seed of every window; seeds are hashes of eight-word runs."""
    start, hashes = w.runs(length)
    if not len(start):
        return start, hashes, hashes
    at = np.arange(len(w.hashes) - SEED_WORDS + 1)
    runs = textarrays.span_hashes(w.hashes, at, at + SEED_WORDS)
    return start, hashes, _sliding_min(runs, length - SEED_WORDS + 1)[start]


def _per_document(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (owner, value) pairs."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return owner[new], values[new]


def _rows(batch: pa.RecordBatch, owner: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(ids[owner])], names=["hash", "doc_id"])


def _seeds(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.slices(batches, "text"):
            w = textarrays.words(batch.column("text"))
            start, _, seeds = _windows(w, length)
            change = np.ones(len(start), dtype=bool)
            change[1:] = seeds[1:] != seeds[:-1]
            owner = np.searchsorted(w.first, start, side="right") - 1
            change[1:] |= owner[1:] != owner[:-1]
            yield _rows(batch, *_per_document(owner[change], seeds[change]))
    return run


def _listed(batch: pa.RecordBatch, column: str, owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which (owner, value) pairs stand in the owner's list in ``column``."""
    lists = batch.column(column)
    known = np.zeros(len(values), dtype=bool)
    bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
    for d in np.flatnonzero(np.diff(bounds)):
        if lists[d].is_valid:
            own = lists[d].values.to_numpy(zero_copy_only=False).view(np.uint64)
            known[bounds[d]:bounds[d + 1]] = np.isin(values[bounds[d]:bounds[d + 1]], own)
    return known


def _shared_windows(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.slices(batches, "text"):
            w = textarrays.words(batch.column("text"))
            start, hashes, seeds = _windows(w, length)
            owner = np.searchsorted(w.first, start, side="right") - 1
            shared = ~_listed(batch, "own_seeds", owner, seeds)
            yield _rows(batch, *_per_document(owner[shared], hashes[shared]))
    return run


def _cut(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.slices(batches, "text"):
            w = textarrays.words(batch.column("text"))
            start, hashes, seeds = _windows(w, length)
            owner = np.searchsorted(w.first, start, side="right") - 1
            repeated = ~_listed(batch, "own_seeds", owner, seeds)
            at = np.flatnonzero(repeated)
            repeated[at] = ~_listed(batch, "first_windows", owner[at], hashes[at])
            order = np.lexsort((start, hashes, owner))
            again = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
            repeated[order[1:][again]] = True
            yield _without(batch, w, start[repeated], length)
    return run


def _without(batch: pa.RecordBatch, w: textarrays.Words, start: np.ndarray, length: int) -> pa.RecordBatch:
    """Cut the windows at ``start`` out of the texts; kept words are joined by one space."""
    n = len(w.hashes)
    depth = np.zeros(n + 1, dtype=np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + length, -1)
    removed = np.cumsum(depth[:n]) > 0
    inner = w.first[1:-1][(w.first[1:-1] > 0) & (w.first[1:-1] < n)]
    spans_begin = removed & np.concatenate([[True], ~removed[:-1]]) if n else removed
    spans_end = removed & np.concatenate([~removed[1:], [True]]) if n else removed
    spans_begin[inner] = removed[inner]
    spans_end[inner - 1] = removed[inner - 1]
    first, end = np.flatnonzero(spans_begin), np.flatnonzero(spans_end) + 1
    owner = np.searchsorted(w.first, first, side="right") - 1
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(first - w.first[owner]), pa.array(end - w.first[owner])],
                                   names=["first_word", "end_word"]))
    totals = np.concatenate([[0], np.cumsum(removed)])
    kept = np.flatnonzero(~removed)
    sizes = w.end[kept] + 1 - w.begin[kept]
    position = np.concatenate([[0], np.cumsum(sizes)])
    texts = np.append(w.data, np.uint8(32))[np.repeat(w.begin[kept] - position[:-1], sizes) + np.arange(position[-1])]
    texts[position[1:] - 1] = 32
    bounds = position[np.searchsorted(kept, w.first)]
    whole = texts.tobytes()
    rows = [whole[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(w.counts), pa.array(np.diff(totals[w.first])), spans.cast(_SPANS),
         pa.array(rows, pa.string())], names=["doc_id", "n_words", "n_removed", "repeats", "kept_text"])


def cut_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed, repeats, kept_text: one row per document.

    ``repeats`` lists the maximal repeats as word positions (end exclusive) and
    ``kept_text`` holds the other words joined by one space. Words are compared
    unchanged. All windows are judged on the input, not on what is left of it.
    Null, empty and blank texts have no words and come back empty, as does an
    empty table. Ids must be unique; rows that repeat an id are not compared
    with each other. ``length`` must be at least 8.
    """
    if length < SEED_WORDS:
        raise ValueError(f"a repeat has at least {SEED_WORDS} words, not {length}")
    docs = id_and_text(docs)
    lists = lambda rows, name: rows.groupBy("doc_id").agg(F.collect_list("hash").alias(name)).hint("shuffle_hash")
    seeds = docs.mapInArrow(_seeds(length), "hash long, doc_id long").groupBy("hash").agg(
        F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("doc_id"))
    seeded = docs.join(lists(seeds.where("documents = 1"), "own_seeds"), "doc_id", "left")
    first = seeded.mapInArrow(_shared_windows(length), "hash long, doc_id long").groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"))
    return seeded.join(lists(first, "first_windows"), "doc_id", "left").mapInArrow(_cut(length), RESULT)
