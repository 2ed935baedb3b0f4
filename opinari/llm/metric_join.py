"""Exact n-gram Jaccard join of documents in metric space.

Similarity is the Jaccard index of the sets of four-word shingles; one minus it
is a metric, so distances to a few pivots tell which documents can be close.
No link is lost on the way:

1. Documents with equal sets form a class; one of them goes on.
2. A document with a link shares at least 85% of its shingles with another one.
   A quarter of all shingles, chosen by hash, already shows for most documents
   that too many shingles are theirs alone. The others are candidates.
3. Two linked candidates share one of the rarest 15% of each other's shingles.
   The candidates that share such a shingle form a region.
4. The first document of a region is its pivot, and whatever lies within the
   distance limit of it is linked. That connects most groups of copies.
5. Regions that still hold several components are split: documents go to the
   nearest of a few new pivots. By the triangle inequality, the partner of a
   document can only lie in another pivot's cell if the document is at most two
   limits farther from that pivot than from its own, and so it is copied there.
   Cells are split again while that makes them smaller.
6. In the last cells, documents of different components are joined, unless
   their sizes, the shingles that only they have, or 512 parity bits of their
   sets rule a link out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.scratch import stored, temporary_tables
from . import textarrays
from .columns import id_and_text
from .near_duplicates import shingle_sets

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 85
REACH = 1 - SIMILARITY_PERCENT / 100
PIVOTS = 4
SMALL_REGION = 64
CHUNK = 32
PARITY = [f"bits{i}" for i in range(8)]
_FEW = np.uint64(1 << 62)  # a quarter of all hashes lie below


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two sums that equal sets share, and the shingles below the sampling limit."""
    for batch in textarrays.slices(batches, "text"):
        hashes, sizes = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        total = lambda x: np.diff(np.cumsum(np.append(np.zeros(1, x.dtype), x), dtype=x.dtype)[ends])
        few = hashes < _FEW
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(total(textarrays.mix(hashes + np.uint64(1))).view(np.int64)),
             pa.array(total(textarrays.mix(hashes ^ np.uint64(0x5851F42D4C957F2D))).view(np.int64)),
             _lists(hashes[few], total(few.astype(np.int64)))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "few"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textarrays.slices(batches, "text"):
        hashes, sizes = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        bits = textarrays.parity_bits(hashes, sizes, len(PARITY))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), _lists(hashes, sizes),
                                          *(pa.array(np.ascontiguousarray(x)) for x in bits.T)],
                                         names=["doc_id", "n_shingles", "shingles", *PARITY])


def _candidates(representatives: DataFrame) -> DataFrame:
    """doc_id of every document whose sampled shingles do not rule out a link."""
    alone = (representatives.select("doc_id", F.explode("few").alias("shingle"))
             .groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("doc_id"))
             .where("documents = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("own")))
    return (representatives.select("doc_id", "n_shingles").join(alone, "doc_id", "left")
            .where(100 * F.coalesce("own", F.lit(0)) <= (100 - SIMILARITY_PERCENT) * F.col("n_shingles")).select("doc_id"))


def _distinct_regions(members: DataFrame) -> DataFrame:
    """``members`` without regions of one component, and with one of all regions that hold the same documents."""
    regions = (members.groupBy("region")
               .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"),
                    F.bit_xor(F.xxhash64("doc_id")).alias("a"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("b"))
               .where("low <> high").groupBy("size", "a", "b").agg(F.min("region").alias("region")))
    return stored(members.drop("size").join(stored(regions.select("region", "size"), "regions"), "region"), "members")


def _regions(sets: DataFrame) -> DataFrame:
    """(region, doc_id, n_shingles, own, component) for the rarest shingles that documents share.

    ``own`` is the number of shingles that no other candidate has.
    """
    rows = sets.select("doc_id", "n_shingles", F.explode("shingles").alias("region"))
    shared = stored(rows.groupBy("region").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1"), "shared-shingles")
    of_document = Window.partitionBy("doc_id")
    ranked = (rows.join(shared, "region")
              .withColumn("place", F.row_number().over(of_document.orderBy("documents", "region")))
              .withColumn("own", F.col("n_shingles") - F.count(F.lit(1)).over(of_document)))
    needed = F.ceil(SIMILARITY_PERCENT * F.col("n_shingles") / 100)
    return (ranked.where(F.col("own") + F.col("place") <= F.col("n_shingles") - needed + 1)
            .select("region", "doc_id", "n_shingles", "own", F.col("doc_id").alias("component")))


def _may_link() -> Column:
    """Whether two lower bounds of the shingles that a document and a pivot do not share allow a link."""
    own = F.col("own") + F.col("pivot_own")
    unlike = F.greatest(own + F.abs(F.col("n_shingles") - F.col("own") - F.col("pivot_size") + F.col("pivot_own")),
                        sum((F.bit_count(F.col(x).bitwiseXOR(F.col(f"pivot_{x}"))) for x in PARITY), F.lit(0)))
    return (100 + SIMILARITY_PERCENT) * unlike <= (100 - SIMILARITY_PERCENT) * (F.col("n_shingles") + F.col("pivot_size"))


def _pivot() -> list[Column]:
    return [F.col("doc_id").alias("pivot"), F.col("n_shingles").alias("pivot_size"), F.col("own").alias("pivot_own"),
            F.col("component").alias("pivot_component"), *(F.col(x).alias(f"pivot_{x}") for x in PARITY)]


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by (pivot, chunk, role); the pivot's own set opens each chunk."""
    base = None
    for batch in batches:
        found = []
        for pivot, doc, shingles in zip(batch.column("pivot").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("shingles")):
            own = shingles.values.to_numpy()
            if pivot == doc:
                base = own
            else:
                common = len(np.intersect1d(base, own, assume_unique=True))
                found.append((pivot, doc, common, 1 - common / (len(base) + len(own) - common),
                              100 * common >= SIMILARITY_PERCENT * (len(base) + len(own) - common)))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("pivot", "doc_id", "common", "distance", "linked"), x)) for x in found],
            schema=pa.schema([("pivot", pa.int64()), ("doc_id", pa.int64()), ("common", pa.int64()), ("distance", pa.float64()),
                              ("linked", pa.bool_())]))


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(pivot, doc_id, common, distance, linked) of distinct pairs, from their full sets.

    A pivot with many partners is spread over chunks, each with its own copy of
    the pivot's set.
    """
    pairs = stored(pairs.select("pivot", "doc_id").distinct(), "pairs")
    partners = stored(pairs.groupBy("pivot").count(), "partners")
    chunked = stored(pairs.join(partners, "pivot")
                     .select("pivot", "doc_id", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("count") / CHUNK)).alias("chunk")), "chunks")
    wanted = chunked.unionByName(chunked.select("pivot", F.col("pivot").alias("doc_id"), "chunk").distinct())
    rows = (wanted.join(sets.select("doc_id", "shingles"), "doc_id").withColumn("follows", F.col("pivot") != F.col("doc_id"))
            .repartition("pivot", "chunk").sortWithinPartitions("pivot", "chunk", "follows"))
    return stored(rows.select("pivot", "doc_id", "shingles").mapInArrow(
        _overlaps, "pivot long, doc_id long, common long, distance double, linked boolean"), "distances")


def _connected(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the smallest document that ``links`` connect each one to as its component."""
    groups = connected_components(links).toDF("doc_id", "joined")
    return (members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("joined", "doc_id")).drop("joined"))


def _split(large: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of the regions in ``large`` around new pivots, and all distances to the pivots.

    ``split`` stays true for cells that hold at most two thirds of their region.
    """
    order = Window.partitionBy("region").orderBy("doc_id")
    pivots = stored(large.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS)
                    .select("region", F.col("doc_id").alias("pivot")), "pivots")
    held = large.join(pivots, "region").where("doc_id <> pivot")
    distances = _distances(held, sets)
    near = (held.join(distances, ["pivot", "doc_id"]).groupBy("region", "doc_id")
            .agg(F.any_value("n_shingles").alias("n_shingles"), F.any_value("own").alias("own"), F.any_value("size").alias("size"),
                 F.any_value("component").alias("component"),
                 F.min("distance").alias("nearest"), F.collect_list(F.struct("pivot", "distance")).alias("cells"))
            .join(pivots.select("region", F.col("pivot").alias("doc_id")), ["region", "doc_id"], "left_anti"))
    cells = stored(near.withColumn("cell", F.explode("cells")).where(F.col("cell.distance") <= F.col("nearest") + 2 * REACH + 1e-9)
                   .select(F.xxhash64("region", "cell.pivot").alias("region"), "doc_id", "n_shingles", "own", "component",
                           F.col("size").alias("region_size")), "cells")
    sizes = stored(cells.groupBy("region").agg((3 * F.count(F.lit(1)) <= 2 * F.max("region_size")).alias("split")), "cell-sizes")
    return cells.join(sizes, "region").drop("region_size"), distances


def _links(sets: DataFrame) -> DataFrame:
    """(pivot, doc_id) for enough links between candidates to connect every component."""
    parity = stored(sets.select("doc_id", *PARITY), "parity")
    members = _distinct_regions(_regions(sets)).join(parity, "doc_id")
    first = stored(members.groupBy("region").agg(F.min_by(F.struct(*_pivot()), "doc_id").alias("p")).select("region", "p.*"), "pivots")
    found = _distances(members.join(first, "region").where("doc_id <> pivot").where(_may_link()), sets)
    links = found.where("linked").select("pivot", "doc_id")
    members = _distinct_regions(_connected(members.drop(*PARITY), links)).withColumn("split", F.lit(True))
    while not (large := members.where((F.col("size") > SMALL_REGION) & F.col("split"))).isEmpty():
        cells, distances = _split(large, sets)
        links = links.unionByName(distances.where("linked").select("pivot", "doc_id"))
        rest = members.where((F.col("size") <= SMALL_REGION) | ~F.col("split")).drop("size")
        members = _distinct_regions(_connected(rest.unionByName(cells), links))
    members = members.join(parity, "doc_id")
    shares = stored(members.groupBy("region", "component").count(), "shares")
    main = stored(shares.groupBy("region").agg(F.max_by("component", F.struct("count", "component")).alias("main")), "main")
    others = stored(members.join(main, "region").where("component <> main").select("region", "main", *_pivot()), "others")
    pairs = (members.join(others, "region").where("component <> pivot_component").where("component = main or doc_id > pivot")
             .where(_may_link()))
    return links.unionByName(_distances(pairs, sets).where("linked").select("pivot", "doc_id"))


def jaccard_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id: one row per document.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at least 85% similarity. Letters A-Z are folded. Null, empty and blank
    texts have no shingles and stay on their own; a document with fewer than
    four words is one shingle. Rows without an id are left out. Rows that repeat
    an id are one document with the greatest of their texts. An empty table
    gives an empty result.
    """
    with temporary_tables(docs.sparkSession) as keep:
        return keep(_groups(id_and_text(docs)), "jaccard-groups")


def _groups(docs: DataFrame) -> DataFrame:
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = stored(docs.groupBy("doc_id").agg(F.max("text").alias("text")), "single-rows")
    sketches = stored(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_a long, set_b long, few array<long>"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("representative")), "classes")
    first = sketches.join(classes.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi")
    candidates = stored(_candidates(first), "candidates")
    sets = stored(docs.join(candidates, "doc_id", "left_semi")
                  .mapInArrow(_sets, "doc_id long, n_shingles long, shingles array<long>, " + ", ".join(f"{x} long" for x in PARITY)), "sets")
    groups = stored(connected_components(_links(sets)), "groups").toDF("representative", "component")
    return (sketches.select("doc_id", *same).join(classes, same, "left").join(groups, "representative", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "representative", "doc_id").alias("component_id")))
