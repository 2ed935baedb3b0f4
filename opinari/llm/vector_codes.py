"""Compress vectors to one byte per part, with exact integer k-means codebooks.

A vector is cut into equal parts and every part is replaced by the number of
its nearest codebook entry. Assigning all parts again after each update of the
codebooks would compute every distance every time. Instead, each part carries
bounds from one pass to the next: its few closest entries with a lower bound of
the distance to each, in order, and one outer bound for all other entries. When
entries move, bounds shrink by as much. A part stays where it is if its exact
distance lies below all bounds, otherwise only entries whose bound is not above
the best distance so far are computed, in whole numbers, so that ties are exact.
The number of entries carried adapts to how many the last pass needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import stored, temporary_tables

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
CARRIED = 8
STEPS = 16  # bounds are kept in sixteenths, rounded down
LARGEST = float(1 << 20)  # squared distances of larger components would not fit 64 bits
_ROWS = 4096
_STATE = "vec_id long, label string, parts array<int>, codes binary, near binary, bounds binary, outer binary, error long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label (as text) and the integer parts of every vector without null or non-finite components."""
    x = F.col("embedding")
    usable = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("string").alias("label"),
                            vectors["embedding"].cast("array<double>").alias("embedding")).where(
        (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.col("vec_id").isNotNull())
    checked = F.when(F.exists(x, lambda v: F.abs(v) > LARGEST),
                     F.raise_error(F.lit(f"vector components must not exceed {LARGEST:.0f}"))).otherwise(x)
    return usable.select("vec_id", "label", F.transform(checked, lambda v: F.floor(v * SCALE).cast("int")).alias("parts"))


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """(part, entry, place): the parts of the vectors with the ``ENTRIES`` smallest ids."""
    rows = vectors.orderBy("vec_id", "parts").limit(ENTRIES).select("parts").toArrow().column("parts").to_pylist()
    if not rows:
        return np.zeros((PARTS, 0, 0), dtype=np.int64)
    if len({len(r) for r in rows}) > 1 or len(rows[0]) % PARTS or not rows[0]:
        raise ValueError(f"vectors need one common length that is a multiple of {PARTS}")
    return np.array(rows, dtype=np.int64).reshape(len(rows), PARTS, -1).transpose(1, 0, 2)


def _squared(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every entry, in whole numbers."""
    out = np.zeros((len(points), len(book)), dtype=np.int64)
    for i in range(points.shape[1]):
        out += (points[:, i, None] - book[None, :, i]) ** 2
    return out


def _bounds_of(squares: np.ndarray, carried: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries next to the best one in order of distance, their bounds, and the outer bound."""
    order = np.argsort(squares, axis=1, kind="stable")[:, 1:carried + 2]
    steps = np.minimum(np.floor(np.sqrt(np.take_along_axis(squares, order, axis=1)) * STEPS * (1 - 1e-12)), 65535).astype(np.uint16)
    outer = steps[:, -1] if order.shape[1] > carried else np.full(len(squares), 65535, dtype=np.uint16)
    return order[:, :carried].astype(np.uint8), steps[:, :carried], outer


class _Part:
    """Nearest entries of many vectors in one part, from the bounds of the pass before."""

    def __init__(self, points, book, moved, carried):
        self.points, self.book, self.carried = points, book, carried
        self.moved = np.ceil(moved * STEPS * (1 + 1e-12)).astype(np.int64)

    def fresh(self):
        squares = _squared(self.points, self.book)
        near, bounds, outer = _bounds_of(squares, self.carried)
        return squares.argmin(axis=1), squares.min(axis=1), near, bounds, outer, np.full(len(squares), len(self.book))

    def update(self, codes, near, bounds, outer):
        """New codes and bounds; also how many carried entries each part had to look at."""
        codes = codes.astype(np.int64)
        best = ((self.points - self.book[codes]) ** 2).sum(axis=1)
        bounds = np.maximum(bounds.astype(np.int64) - self.moved[near], 0)
        outer = np.maximum(outer.astype(np.int64) - self.moved.max(initial=0), 0)
        # An entry can be as near as the best one only if its bound does not exceed the best distance.
        reached = lambda limit: limit * limit <= best * STEPS * STEPS
        looked = np.zeros(len(codes), dtype=np.int64)
        exact = np.full(bounds.shape, -1, dtype=np.int64)
        for j in range(near.shape[1]):
            rows = np.flatnonzero(reached(bounds[:, j]))
            entry = near[rows, j].astype(np.int64)
            squares = ((self.points[rows] - self.book[entry]) ** 2).sum(axis=1)
            exact[rows, j] = squares
            better = (squares < best[rows]) | (squares == best[rows]) & (entry < codes[rows])
            changed = rows[better]
            # The entry left behind takes the place of the new one, with its exact distance as bound.
            old, old_best = codes[changed].copy(), best[changed].copy()
            codes[changed], best[changed] = entry[better], squares[better]
            near[changed, j], exact[changed, j] = old, old_best
            looked[rows] = j + 1
        rows = np.flatnonzero(reached(outer))
        known = exact >= 0
        bounds[known] = np.floor(np.sqrt(exact[known]) * STEPS * (1 - 1e-12)).astype(np.int64)
        order = np.argsort(bounds, axis=1, kind="stable")
        near, bounds = np.take_along_axis(near, order, axis=1), np.take_along_axis(bounds, order, axis=1)
        if near.shape[1] > self.carried:  # entries no longer carried fall under the outer bound
            outer = np.minimum(outer, bounds[:, self.carried])
            near, bounds = near[:, :self.carried], bounds[:, :self.carried]
        near, bounds, outer = near.copy(), np.minimum(bounds, 65535).astype(np.uint16), np.minimum(outer, 65535).astype(np.uint16)
        if len(rows):
            again = _Part(self.points[rows], self.book, np.zeros(len(self.book)), near.shape[1]).fresh()
            codes[rows], best[rows], near[rows], bounds[rows], outer[rows], looked[rows] = again
        return codes, best, near, bounds, outer, looked


def _packed(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def _unpacked(column: pa.Array, dtype: type, shape: tuple) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), *shape).copy()


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray | None, carried: int) -> DataFrame:
    """``state`` with every part at its nearest entry; without ``moved`` from all distances, else from the bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                lengths = np.diff(rows.column("parts").offsets.to_numpy())
                if (lengths != books.shape[0] * books.shape[2]).any():
                    raise ValueError("vectors need one common length")
                points = rows.column("parts").flatten().to_numpy().astype(np.int64).reshape(len(lengths), PARTS, -1)
                if moved is not None:
                    codes = _unpacked(rows.column("codes"), np.uint8, (PARTS,))
                    near = _unpacked(rows.column("near"), np.uint8, (PARTS, -1)) if len(rows.column("near")[0].as_py()) else \
                        np.zeros((len(lengths), PARTS, 0), dtype=np.uint8)
                    bounds = _unpacked(rows.column("bounds"), np.uint16, near.shape[1:])
                    outer = _unpacked(rows.column("outer"), np.uint16, (PARTS,))
                found = []
                for p in range(PARTS):
                    part = _Part(points[:, p], books[p], np.zeros(books.shape[1]) if moved is None else moved[p], carried)
                    found.append(part.fresh() if moved is None else part.update(codes[:, p], near[:, p], bounds[:, p], outer[:, p]))
                codes, best, near, bounds, outer, looked = (np.stack(x, axis=1) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), rows.column("parts"), _packed(codes.astype(np.uint8)), _packed(near),
                     _packed(bounds), _packed(outer), pa.array(best.sum(axis=1)), pa.array((looked <= carried // 2).sum(axis=1))],
                    names=["vec_id", "label", "parts", "codes", "near", "bounds", "outer", "error", "easy"])
    return state.mapInArrow(run, _STATE + ", easy long")


def _sums(state: DataFrame, shape: tuple) -> tuple[np.ndarray, np.ndarray, float]:
    """Component sums and counts of every entry's parts, and the share of parts that half the carried entries served.

    Each task adds up its own rows, so it passes on at most one row per entry.
    """
    parts, entries, width = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 2), dtype=np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            points = batch.column("parts").flatten().to_numpy().astype(np.int64).reshape(-1, width)
            at = (_unpacked(batch.column("codes"), np.uint8, (parts,)) + np.arange(parts) * entries).reshape(-1)
            np.add.at(total[:, :width], at, points)
            total[:, width] += np.bincount(at, minlength=len(total))
            total[0, width + 1] += batch.column("easy").to_numpy().sum()
        used = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["entry", "total"])

    places = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width + 2)]
    rows = (state.select("parts", "codes", "easy").mapInArrow(run, "entry long, total array<long>").groupBy("entry").agg(*places).toArrow())
    total = np.zeros((parts * entries, width + 2), dtype=np.int64)
    total[rows.column("entry").to_numpy()] = np.stack([rows.column(f"s{i}").to_numpy() for i in range(width + 2)], axis=1)
    counts = total[:, width]
    return (total[:, :width].reshape(shape), counts.reshape(parts, entries), total[:, width + 1].sum() / max(counts.sum(), 1))


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, codes, error) of every usable vector, and the codebooks as (part, entry, place).

    ``vectors`` has columns vec_id, label and embedding. Rows without an id,
    with no vector or an empty one, or with a null or non-finite component are left out;
    vectors of different lengths are an error. Codebooks start as the vectors
    with the smallest ids and are refined ``ROUNDS`` times, each entry becoming
    the rounded-down mean of its parts; unused entries stay. With fewer vectors
    than entries the codebooks are shorter. An empty table gives empty results.
    """
    spark: SparkSession = vectors.sparkSession
    with temporary_tables(spark) as keep:
        state = stored(whole_vectors(vectors), "vectors")
        books = first_codebooks(state)
        if not books.size:
            return spark.createDataFrame([], "vec_id long, label string, codes binary, error long"), books
        carried, moved = min(CARRIED, books.shape[1] - 1), None
        for _ in range(ROUNDS):
            with temporary_tables(spark) as keep_state:
                state = keep_state(_assign(state, books, moved, carried), "assigned")
            sums, counts, easy = _sums(state, books.shape)
            new = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
            moved, books = np.sqrt(((new - books) ** 2).sum(axis=2)), new
            carried = max(1, carried // 2) if easy > 0.95 and carried > 1 else carried
        return keep(_assign(state, books, moved, carried).select("vec_id", "label", "codes", "error"), "codes"), books


def codes_with_errors(vectors: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error, codebooks_sha256 of every usable vector.

    ``code`` has two hexadecimal digits per part. ``label_error`` adds up the
    errors of all vectors with the same label, those without one together. The
    digest covers all final codebook entries in order.
    """
    codes, books = compress(vectors)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return (codes.join(labels, codes["label"].eqNullSafe(labels["of_label"]))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
