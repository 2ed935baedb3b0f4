"""Words, word runs and their 64-bit hashes for whole columns of text at once.

Arrow hands a task its texts as one byte buffer plus offsets. Everything here
works on that buffer with numpy: a word or a run of words is hashed from prefix
sums, so the cost per text byte is a few vector operations and no Python loop
runs over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * SLICE_BYTES)
        for value, name in ((_BASE, "_powers"), (_INVERSE, "_inverses")):
            table = np.full(size, value, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[begin:end]`` for every span; equal sequences hash alike anywhere."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverses[begin] + (end - begin).astype(np.uint64))


def byte_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``data[begin:end]`` for every span."""
    return span_hashes(_BYTE_VALUES[data], begin, end)


def parity_bits(hashes: np.ndarray, sizes: np.ndarray, n_longs: int) -> np.ndarray:
    """One row of 64-bit integers per set: whether an odd number of its hashes has each residue.

    Two sets differ in at least as many hashes as their rows differ in bits.
    """
    n_bits = 64 * n_longs
    place = np.repeat(np.arange(len(sizes)) * n_bits, sizes) + (hashes % np.uint64(n_bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=len(sizes) * n_bits) & 1).astype(np.uint8).reshape(len(sizes), n_bits)
    return np.packbits(odd, axis=1, bitorder="little").view("<i8")


@dataclass
class Words:
    """The words of several documents in reading order.

    ``values`` are the numbers that stand for the bytes in hashes. ``hashes``
    has one entry per word, ``begin`` and ``end`` are byte positions
    in ``data``, and document ``d`` owns words ``first[d]`` to ``first[d + 1]``.
    """

    data: np.ndarray
    values: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``length`` words that lies in one document."""
        n = len(self.hashes)
        if n < length:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        owner_end = np.repeat(self.first[1:], self.counts)
        start = np.arange(n - length + 1)
        start = start[start + length <= owner_end[:n - length + 1]]
        return start, span_hashes(self.hashes, start, start + length)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows in them."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def words(column: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Split a string column into hashed words; ``lower`` folds A-Z first.

    With ``letters``, every ASCII character that is not a letter also ends a word.
    """
    data, bounds = text_bytes(column)
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none.view(np.uint64), none.view(np.uint64), none, none, np.zeros(len(column) + 1, dtype=np.int64))
    inside = ~(_NOT_LETTER if letters else _SPACE)[data]
    row_start = np.zeros(n + 1, dtype=bool)
    row_start[bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | row_start[1:n]
    closes[:-1] &= ~inside[1:] | row_start[1:n]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    return Words(data, values, span_hashes(values, begin, end), begin, end, np.searchsorted(begin, bounds))


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces with about ``max_bytes`` of text each.

    A single longer text still comes whole, so working memory follows the
    longest document and not the number of rows in a batch. After each piece,
    Arrow gives back the memory it no longer uses: Spark keeps Python workers
    for later stages, which need it too.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at)
            pa.default_memory_pool().release_unused()
            at = upto

