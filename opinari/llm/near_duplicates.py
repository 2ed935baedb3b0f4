"""Near-duplicate documents by MinHash with tensored banding.

Similarity is the Jaccard index of the sets of five-word shingles. A document
gets two collections of short minhash bands, ``LEFT`` and ``RIGHT``; a table
key is one band of each, so ``a + b`` bands serve ``a * b`` tables and only
``3 * (a + b)`` minhashes are computed where independent tables would need
``6 * a * b``. At similarity 0.75 a pair shares no key with probability 0.003.

Keys only propose candidates. Links are confirmed on the full shingle sets:

1. Documents with equal sets form a class; one representative goes on.
2. Shingles that no other candidate has bound every similarity from above, and
   documents with too many of them can have no link. The other shingles of a
   document are summed up in 512 parity bits. Two documents differ in at least
   as many shingles as bits, so pairs whose bits differ too much are set aside
   where buckets are joined. No link is lost by either bound, and families of
   heavily edited copies need few comparisons.
3. One table for every left band comes first. In each of its buckets the
   smallest document is compared with the others, which connects nearly all
   copies at one comparison each. Of all tables together, only buckets that
   still hold two components are written, and only members of different
   components are compared.
4. Components of the confirmed links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.scratch import stored, temporary_tables
from . import textarrays
from .columns import id_and_text

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 12
BAND_WIDTH = 3
CHUNK = 32
SENT_IDS = 2_000_000  # most ids that are sent to all tasks; 100 MB there
PARITY = [f"bits{i}" for i in range(8)]

_seeds = np.random.default_rng(7)
_FLIPS = _seeds.integers(0, 1 << 32, 2 * BANDS * BAND_WIDTH, dtype=np.uint32)
_FACTORS = _seeds.integers(0, 1 << 31, 2 * BANDS * BAND_WIDTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("left_bands", pa.list_(pa.int64())), ("right_bands", pa.list_(pa.int64()))])
_SIGNATURE_DDL = "doc_id long, n_shingles long, set_a long, set_b long, left_bands array<long>, right_bands array<long>"


def shingle_sets(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, one after another, and each text's count.

    A text with fewer words than a shingle counts as one shingle; a text
    without words has none.
    """
    w = textarrays.words(column, lower=True)
    counts = w.counts
    n_runs = np.where(counts == 0, 0, np.maximum(counts - shingle_words + 1, 1))
    begin = np.repeat(w.first[:-1], n_runs) + np.arange(n_runs.sum()) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    end = np.minimum(begin + shingle_words, np.repeat(w.first[1:], n_runs))
    hashes = textarrays.span_hashes(w.hashes, begin, end)
    edges = np.concatenate([[0], np.cumsum(n_runs)])
    sets = [np.unique(hashes[edges[i]:edges[i + 1]]) for i in range(len(column))]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return (np.concatenate(sets) if sets else hashes), sizes


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textarrays.slices(batches, "text"):
        hashes, sizes = shingle_sets(batch.column("text"))
        full = np.flatnonzero(sizes)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        a, b = np.zeros(len(sizes), dtype=np.uint64), np.zeros(len(sizes), dtype=np.uint64)
        bands = np.zeros((len(full), 2 * BANDS), dtype=np.uint64)
        if len(full):
            at = (np.cumsum(sizes) - sizes)[full]
            a[full] = np.add.reduceat(textarrays.mix(hashes + np.uint64(1)), at)
            b[full] = np.add.reduceat(textarrays.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), at)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for k in range(2 * BANDS):
                band = np.full(len(full), k, dtype=np.uint64)
                for j in range(k * BAND_WIDTH, (k + 1) * BAND_WIDTH):
                    low = np.minimum.reduceat((short ^ _FLIPS[j]) * _FACTORS[j], at)
                    band = textarrays.mix(band + (low.astype(np.uint64) << np.uint64(16)))
                bands[:, k] = band
        present = np.zeros(len(sizes), dtype=np.int64)
        present[full] = BANDS
        offsets = np.concatenate([[0], np.cumsum(present)]).astype(np.int32)
        side = lambda x: pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(x).reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
             side(bands[:, :BANDS]), side(bands[:, BANDS:])], schema=_SIGNATURE)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textarrays.slices(batches, "text"):
        hashes, sizes = shingle_sets(batch.column("text"))
        ends = np.cumsum(sizes)
        parity = textarrays.parity_bits(hashes, sizes, len(PARITY))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes),
             pa.array([hashes[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
             *(pa.array(np.ascontiguousarray(x)) for x in parity.T)],
            names=["doc_id", "n_shingles", "shingles", *PARITY])


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            some = batch.slice(at, 200)
            sizes = some.column("n_shingles").to_numpy()
            hashes = np.frombuffer(b"".join(some.column("shingles").to_pylist()), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.repeat(some.column("doc_id").to_numpy(), sizes))],
                                             names=["shingle", "doc_id"])


def _profiles(sets: DataFrame) -> DataFrame:
    """doc_id, own, common and parity bits of every document that may have a link.

    ``own`` shingles are in no other document, ``common`` ones may be. The bits
    tell for every residue of the hash whether an odd number of common shingles has it.
    """
    bit = "shiftleft(1L, cast(shingle & 63 as int))"
    alone = (sets.select("doc_id", "n_shingles", "shingles").mapInArrow(_single_shingles, "shingle long, doc_id long")
             .groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("doc_id"))
             .where("documents = 1").groupBy("doc_id")
             .agg(F.count(F.lit(1)).alias("own"),
                  *(F.expr(f"bit_xor(if((shiftright(shingle, 6) & 7) = {i}, {bit}, 0L))").alias(f"own_{name}")
                    for i, name in enumerate(PARITY))))
    counted = (sets.select("doc_id", "n_shingles", *PARITY).join(alone, "doc_id", "left")
               .withColumn("own", F.coalesce("own", F.lit(0))))
    return (counted.where(100 * F.col("own") <= (100 - SIMILARITY_PERCENT) * F.col("n_shingles"))
            .select("doc_id", "own", (F.col("n_shingles") - F.col("own")).alias("common"),
                    *(F.col(x).bitwiseXOR(F.coalesce(f"own_{x}", F.lit(0))).alias(x) for x in PARITY)))


def _may_link() -> Column:
    """Whether a member and a leader can be similar enough, by a lower bound of the shingles they do not share."""
    unlike_bits = sum((F.bit_count(F.col(x).bitwiseXOR(F.col(f"lead_{x}"))) for x in PARITY), F.lit(0))
    own = F.col("own") + F.col("lead_own")
    unlike = own + F.greatest(F.abs(F.col("common") - F.col("lead_common")), unlike_bits)
    both = own + F.col("common") + F.col("lead_common")
    return (100 + SIMILARITY_PERCENT) * unlike <= (100 - SIMILARITY_PERCENT) * both


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by (leader, chunk, role); the leader's own set opens each chunk."""
    leader, base = None, None
    for batch in batches:
        links: tuple[list, list] = ([], [])
        rows = zip(*(batch.column(c).to_pylist() for c in ("leader", "doc_id")), batch.column("shingles"))
        for lead, doc, shingles in rows:
            own = np.frombuffer(shingles.as_buffer(), dtype=np.uint64)
            if lead == doc:
                leader, base = lead, own
                continue
            assert lead == leader
            common = len(np.intersect1d(base, own, assume_unique=True))
            if 100 * common >= SIMILARITY_PERCENT * (len(base) + len(own) - common):
                links[0].append(lead)
                links[1].append(doc)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links], names=["leader", "doc_id"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (leader, doc_id) pairs similar enough on their full sets.

    A leader with many partners is spread over chunks, each with its own copy
    of the leader's set.
    """
    partners = stored(pairs.groupBy("leader").agg(F.count(F.lit(1)).alias("partners")), "partners")
    pairs = pairs.join(partners, "leader")
    spread = F.greatest(F.lit(1), F.ceil(F.col("partners") / CHUNK))
    chunked = stored(pairs.select("leader", "doc_id", F.pmod(F.xxhash64("doc_id"), spread).alias("chunk")),
                     "comparisons")
    wanted = chunked.unionByName(chunked.select("leader", F.col("leader").alias("doc_id"), "chunk").distinct())
    rows = (wanted.join(sets.select("doc_id", "shingles"), "doc_id").withColumn("follows", F.col("leader") != F.col("doc_id"))
            .repartition("leader", "chunk").sortWithinPartitions("leader", "chunk", "follows"))
    return rows.select("leader", "doc_id", "shingles").mapInArrow(_compare, "leader long, doc_id long")


def _banded(representatives: DataFrame) -> DataFrame:
    """doc_id with its left and right bands that other documents have too, as (place, band).

    A table key can only be shared if both of its bands are, so other bands and
    documents with shared bands on one side only are left out.
    """
    place = lambda side: F.transform(F.col(side), lambda x, i: F.struct(F.lit(side).alias("side"), i.alias("place"), x.alias("band")))
    bands = representatives.select("doc_id", F.explode(F.concat(place("left_bands"), place("right_bands"))).alias("b"))
    bands = bands.select("doc_id", "b.side", "b.place", "b.band")
    shared = stored(bands.groupBy("band").count().where("count > 1").select("band"), "shared-bands")
    of_side = lambda side: F.collect_list(F.when(F.col("side") == side, F.struct("place", "band"))).alias(side)
    return (bands.join(shared, "band", "left_semi").groupBy("doc_id").agg(of_side("left_bands"), of_side("right_bands"))
            .where((F.size("left_bands") > 0) & (F.size("right_bands") > 0)))


def _buckets(banded: DataFrame, all_tables: bool) -> DataFrame:
    """(bucket, doc_id, component, profile) for every table key with documents of two components or more.

    Without ``all_tables`` only the keys made of bands in the same place are
    taken, one for every left band. Of keys with the same documents one is kept.
    """
    rights = F.col("right_bands") if all_tables else F.expr("filter(right_bands, y -> y.place = x.place)")
    keys = (banded.withColumn("x", F.explode("left_bands")).withColumn("y", F.explode(rights))
            .withColumn("bucket", F.xxhash64("x.band", "y.band")).drop("left_bands", "right_bands", "x", "y"))
    open_keys = stored(keys.groupBy("bucket")
                       .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"),
                            F.bit_xor(F.xxhash64("doc_id")).alias("a"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("b"))
                       .where("low <> high").groupBy("size", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket"),
                       "open-keys")
    return stored(keys.join(open_keys, "bucket", "left_semi"), "buckets")


def _lead() -> list[Column]:
    """A member's columns under the names they have as the first document of a pair."""
    return [F.col("doc_id").alias("leader"), *(F.col(x).alias(f"lead_{x}") for x in ("component", "own", "common", *PARITY))]


def _with_smallest(members: DataFrame) -> DataFrame:
    """(leader, doc_id, components) for every member that may link with the smallest document of a bucket."""
    first = stored(members.groupBy("bucket").agg(F.min_by(F.struct(*_lead()), "doc_id").alias("lead")).select("bucket", "lead.*"),
                   "leaders")
    return members.join(first, "bucket").where("doc_id > leader").where(_may_link())


def _across_components(members: DataFrame) -> DataFrame:
    """(leader, doc_id, components) for all members of a bucket that may link and lie in different components.

    Most members of a large bucket lie in its main component. Only the others
    are held against all members, so a large group of copies is not compared
    with itself.
    """
    sizes = stored(members.groupBy("bucket", "component").count(), "shares")
    main = stored(sizes.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main")), "main")
    others = stored(members.join(main, "bucket").where("component <> main").select("bucket", "main", *_lead()), "others")
    return (members.join(others, "bucket").where("component <> lead_component")
            .where("component = main or doc_id > leader").where(_may_link()))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame | None:
    """component, joined: the new name of every component that a confirmed pair joins to another; None without one."""
    pairs = stored(pairs.groupBy("leader", "doc_id").agg(F.first("lead_component").alias("lead_component"),
                                                         F.first("component").alias("component")), "pairs")
    found = _confirmed(pairs.select("leader", "doc_id"), sets).join(pairs, ["leader", "doc_id"])
    found = stored(found.select("lead_component", "component"), "links")
    return None if found.isEmpty() else stored(connected_components(found), "merged").toDF("component", "joined")


def _sendable(ids: DataFrame) -> DataFrame:
    """``ids``, a written table, marked to be sent to all tasks if it is small enough.

    The documents it is joined with then stay where they are: their texts would
    make up most of what the whole search shuffles.
    """
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def _components(representatives: DataFrame, docs: DataFrame) -> DataFrame | None:
    """doc_id, component for every representative with a confirmed link; None without links."""
    banded = stored(_banded(representatives), "banded")
    with temporary_tables(docs.sparkSession) as keep:
        sets = stored(docs.join(_sendable(stored(banded.select("doc_id"), "banded-ids")), "doc_id", "left_semi")
                      .mapInArrow(_sets, "doc_id long, n_shingles long, shingles binary, " + ", ".join(f"{x} long" for x in PARITY)),
                      "sets")
        profiles = keep(_profiles(sets), "profiles")
        sets = keep(sets.join(profiles, "doc_id", "left_semi").select("doc_id", "shingles"), "linkable-sets")
    banded = stored(banded.join(profiles, "doc_id").withColumn("component", F.col("doc_id")), "linkable")
    families = _linked(_with_smallest(_buckets(banded, all_tables=False)), sets)
    rest = _linked(_across_components(_buckets(_renamed(banded, families), all_tables=True)), sets)
    components = None
    for merged in (families, rest):
        if merged is not None:
            components = stored(_merged(components, merged), "components")
    return components


def _renamed(rows: DataFrame, merged: DataFrame | None) -> DataFrame:
    """``rows`` with the components that ``merged`` joined under their new names."""
    if merged is None:
        return rows
    return rows.join(merged, "component", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")


def _merged(components: DataFrame | None, merged: DataFrame) -> DataFrame:
    """doc_id, component after the components of ``merged`` joined into larger ones.

    A component is named by its smallest document, so one that was a single
    document until now enters under its own id.
    """
    new = merged.select(F.col("component").alias("doc_id"), F.col("joined").alias("component"))
    if components is None:
        return new
    moved = _renamed(components, merged).select("doc_id", "component")
    return moved.unionByName(new.join(components, "doc_id", "left_anti"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept: one row per document.

    ``component_id`` is the smallest doc_id that can be reached over links and
    ``kept`` marks that document. Letters A-Z are folded. Null, empty and
    blank texts have no shingles and stay on their own; a document with fewer
    than five words is one shingle. Every row of a repeated id gets a result
    row, and the id counts as one document. An empty table gives an empty result.
    """
    with temporary_tables(docs.sparkSession) as keep:
        return keep(_groups(id_and_text(docs)), "near-duplicate-groups")


def _groups(docs: DataFrame) -> DataFrame:
    signatures = stored(docs.mapInArrow(_signatures, _SIGNATURE_DDL), "signatures")
    classes = stored(signatures.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
                     .agg(F.min("doc_id").alias("representative")), "classes")
    full = signatures.where("n_shingles > 0").join(classes, ["n_shingles", "set_a", "set_b"])
    representatives = signatures.join(classes.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi")
    if signatures.groupBy("doc_id").count().where("count > 1").agg(F.count(F.lit(1))).first()[0]:
        representatives, docs = (stored(x.dropDuplicates(["doc_id"]), "single-rows") for x in (representatives, docs))
    components = _components(representatives, docs)
    grouped = full
    if components is not None:
        grouped = full.join(components.withColumnRenamed("doc_id", "representative"), "representative", "left")
    else:
        grouped = full.withColumn("component", F.lit(None).cast("long"))
    grouped = grouped.select("doc_id", "n_shingles", F.coalesce("component", "representative").alias("component_id"))
    alone = signatures.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (grouped.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` that stand for their group, with all their columns.

    Rows without an id stay. Of rows that repeat an id, one stays.
    """
    groups = near_duplicate_groups(docs)
    dropped = _sendable(stored(groups.where("not kept").select(F.col("doc_id").alias("_other")).distinct(), "dropped-ids"))
    left = docs.join(dropped, docs["doc_id"] == dropped["_other"], "left_anti")
    repeated = stored(groups.where("kept").groupBy("doc_id").count().where("count > 1")
                      .select(F.col("doc_id").alias("_other")), "repeated-ids")
    if repeated.isEmpty():
        return left
    same = left["doc_id"] == repeated["_other"]
    return left.join(repeated, same, "left_anti").unionByName(
        left.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))
