"""Pack texts into as few fixed-size training sequences as possible.

Best-fit packing by a grouping genetic algorithm: a solution is a list of bins,
not a list of item positions. Crossover injects whole well-filled bins of one
parent into the other, removes the bins that now hold an item twice, and puts
the displaced items back by best fit, largest first.

The items are dealt into blocks of bounded size, and every block lives on
several islands with a population each. Between epochs the best solution of
each island migrates to the next one. A block that has reached the lower bound
(total length over capacity, rounded up) is finished at once. Bins that are
still loosely filled at the end are opened again and their items packed
together with those of other blocks, until one block holds all that is left.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import stored
from . import textarrays
from .columns import id_and_text
from .tokens import encoder

CAPACITY = 4096
BLOCK_ITEMS = 4096
ISLANDS = 3
ISLANDS_PER_TASK = 8
EPOCHS = 2
POPULATION = 10
OFFSPRING = 60
LOOSE_SHARE = 0.002

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(tokenizer: str, capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textarrays.slices(batches, "text", 2 * textarrays.SLICE_BYTES):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"))
            raw = memoryview(ids.astype("<u4").tobytes())
            sizes = np.diff(bounds)
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(batch.num_rows), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            at = 4 * (bounds[row] + start)
            checks = [zlib.crc32(raw[a:b]) for a, b in zip(at, at + 4 * length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(checks, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of every text's ids with the end id 1.

    Only documents longer than ``capacity`` are cut. A null or empty text is
    one piece that holds the end id.
    """
    return id_and_text(docs).mapInArrow(_pieces(tokenizer, capacity), _PIECES)


class Packing:
    """Solutions for one block of item lengths (longest first): lists of bins of item numbers."""

    def __init__(self, lengths: list[int], capacity: int, rng: random.Random):
        self.lengths, self.capacity, self.rng = lengths, capacity, rng
        self.least = -(-sum(lengths) // capacity)

    def place(self, bins: list[list[int]], items: list[int]) -> list[list[int]]:
        """Put ``items`` into the fullest bins that have room, in the given order."""
        room = sorted((self.capacity - sum(self.lengths[i] for i in b), k) for k, b in enumerate(bins))
        for item in items:
            size = self.lengths[item]
            at = bisect_left(room, (size, -1))
            if at < len(room):
                left, k = room.pop(at)
                bins[k].append(item)
            else:
                left, k = self.capacity, len(bins)
                bins.append([item])
            if left > size:
                insort(room, (left - size, k))
        return bins

    def fitness(self, bins: list[list[int]]) -> tuple[int, float]:
        """Fewer bins first, then the more uneven filling, which leaves more room in few bins."""
        return len(bins), -sum(sum(self.lengths[i] for i in b) ** 2 for b in bins)

    def first(self) -> list[list[list[int]]]:
        """A best-fit-decreasing solution, and others from partly shuffled orders."""
        found = [self.place([], list(range(len(self.lengths))))]
        while len(found) < POPULATION and len(found[0]) > self.least:
            order = sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i] * self.rng.uniform(0.7, 1.0))
            found.append(self.place([], order))
        return found

    def cross(self, one: list[list[int]], other: list[list[int]]) -> list[list[int]]:
        """A child of ``one`` with half of the better filled half of the bins of ``other``."""
        full = sorted(other, key=lambda b: -sum(self.lengths[i] for i in b))[:-(-len(other) // 2)]
        injected = self.rng.sample(full, -(-len(full) // 2))
        taken = {i for b in injected for i in b}
        kept, displaced = [list(b) for b in injected], []
        for b in one:
            if taken.isdisjoint(b):
                kept.append(list(b))
            else:
                displaced += [i for i in b if i not in taken]
        return self.place(kept, sorted(displaced))

    def evolve(self, population: list[list[list[int]]]) -> list[list[int]]:
        population = sorted(population, key=self.fitness)
        for _ in range(OFFSPRING):
            if len(population) < 2 or len(population[0]) <= self.least:
                break
            one, other = self.rng.sample(population, 2)
            population = sorted([*population, self.cross(one, other)], key=self.fitness)[:POPULATION]
        return population[0]


def _bins(numbers: list[int]) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(max(numbers, default=-1) + 1)]
    for item, k in enumerate(numbers):
        bins[k].append(item)
    return bins


def _evolve(capacity: int, epoch: int) -> Callable:
    """One epoch on every island: start from the solutions that came in, return the best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                one = batch.slice(r, 1)
                block, island, lengths, guests = (one.column(c)[0].as_py() for c in ("block", "island", "lengths", "guests"))
                work = Packing(lengths, capacity, random.Random(f"{block} {island} {epoch}"))
                population = [_bins(g) for g in guests or []]
                if not population or len(min(population, key=len)) > work.least:
                    population += work.first()
                best = work.evolve(population)
                numbers = [0] * len(lengths)
                for k, b in enumerate(best):
                    for i in b:
                        numbers[i] = k
                yield pa.RecordBatch.from_arrays(
                    [one.column("block"), one.column("island"), one.column("lengths"), pa.array([len(best)], pa.int32()),
                     pa.array([numbers], pa.list_(pa.int32()))], names=["block", "island", "lengths", "bins", "numbers"])
    return run


def _packed_blocks(items: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """item, block, number: the bin each item has in its block's best solution."""
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    grouped = stored(items.groupBy(block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("length", "item")), asc=False).alias("items")), "blocks")
    state = "block long, island int, lengths array<int>, bins int, numbers array<int>"
    islands = (grouped.select("block", F.col("items.length").cast("array<int>").alias("lengths"))
               .withColumn("guests", F.lit(None).cast("array<array<int>>"))
               .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))))
    islands = islands.repartition(-(-blocks * ISLANDS // ISLANDS_PER_TASK), "block", "island")
    for epoch in range(EPOCHS):
        islands = stored(islands.mapInArrow(_evolve(capacity, epoch), state), "islands")
        if epoch < EPOCHS - 1:
            moved = islands.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                                   F.col("numbers").alias("guest"))
            islands = islands.join(moved, ["block", "island"]).withColumn("guests", F.array("numbers", "guest"))
    best = islands.groupBy("block").agg(F.min_by("numbers", F.struct("bins", "island")).alias("number"))
    columns = grouped.join(best, "block").select("block", F.col("items.item").alias("item"),
                                                 F.col("items.length").alias("length"), "number")
    return columns.select("block", F.inline(F.arrays_zip("item", "length", "number")))


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """item, length, sequence_id, offset for items with a unique ``item`` and a ``length``.

    ``item`` may be of any type. Lengths are 1 to ``capacity``; anything else
    raises an error when the job runs. Places in a sequence run from 0 without
    gaps. An empty table gives an empty result.
    """
    wrong = F.raise_error(F.concat(F.lit("length outside 1 to capacity: "), F.col("length").cast("string")))
    rest = stored(items.select("item", F.when(F.col("length").between(1, capacity), F.col("length"))
                               .otherwise(wrong).cast("int").alias("length")), "items")
    done, level, count = None, 0, rest.count()
    most = max(1, -(-count // BLOCK_ITEMS))
    while True:
        blocks = max(1, min(most, -(-count // BLOCK_ITEMS)))
        packed = stored(_packed_blocks(rest, blocks, capacity).withColumn("level", F.lit(level)), "packed")
        if blocks == 1:
            break
        fill = packed.groupBy("block", "number").agg(F.sum("length").alias("filled"))
        loose = stored(fill.where(F.col("filled") < capacity * (1 - LOOSE_SHARE)).select("block", "number", "filled"), "loose")
        opened = stored(packed.join(loose, ["block", "number"], "left_semi").select("item", "length"), "opened")
        left = opened.count()
        if left > count // 2:  # lengths that rarely fill a bin: only the emptiest one of every block is packed again
            loose = stored(loose.groupBy("block").agg(F.min_by("number", F.struct("filled", "number")).alias("number")), "emptiest")
            opened = stored(packed.join(loose, ["block", "number"], "left_semi").select("item", "length"), "opened")
            left = opened.count()
        settled = packed.join(loose, ["block", "number"], "left_anti")
        done = settled if done is None else done.unionByName(settled)
        rest, level, count, most = opened, level + 1, left, blocks // 2
    done = packed if done is None else done.unionByName(packed)
    number = (F.col("level").cast("long") * F.lit(1 << 56) + F.col("block") * F.lit(1 << 13) + F.col("number"))
    before = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return done.select("item", "length", number.alias("sequence_id")).withColumn(
        "offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document with the sequence and the offset they are packed at.

    See ``token_pieces`` for the pieces. Every row of a repeated id is packed.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity).withColumn("item", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("item", "length"), capacity).drop("length"), "item").drop("item")
