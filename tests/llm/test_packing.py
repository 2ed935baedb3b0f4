"""Packed sequences: nothing lost, nothing too long, close to the lower bound."""

import os
import random
from collections import defaultdict

import pytest

from opinari.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, lengths, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert lengths[r.item] == r.length
    assert sorted(r.item for r in rows) == sorted(lengths)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("block", [4096, 150])
def test_all_items_packed_tightly(spark, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_ITEMS", block)
    rng = random.Random(4)
    lengths = {i: min(1000, int(rng.lognormvariate(5, 1)) + 1) for i in range(1200)}
    rows = packing.pack(spark.createDataFrame(list(lengths.items()), "item long, length long"), 1000).collect()
    assert check(rows, lengths, 1000) <= -(-sum(lengths.values()) // 1000) * 1.005 + 1


def test_items_that_cannot_share(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ITEMS", 20)
    lengths = {i: 60 for i in range(100)}
    rows = packing.pack(spark.createDataFrame(list(lengths.items()), "item long, length long"), 100).collect()
    assert check(rows, lengths, 100) == 100
    with pytest.raises(Exception, match="length outside"):
        packing.pack(spark.createDataFrame([(1, 101)], "item long, length long"), 100).collect()


def test_crossover_keeps_every_item_once():
    rng = random.Random(2)
    work = packing.Packing(sorted((rng.randint(1, 70) for _ in range(300)), reverse=True), 100, rng)
    one, other = work.first()[0], work.place([], rng.sample(range(300), 300))
    child = work.cross(one, other)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert all(sum(work.lengths[i] for i in b) <= 100 for b in child)


def test_documents(corpus, prose):
    texts = [None, "", " ".join(prose(700)), "one"] + [" ".join(prose(5 * n)) for n in range(30)]
    docs = corpus(texts)
    rows = packing.pack_documents(docs.unionByName(docs.where("doc_id = 3")), PATH, 256).collect()
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    assert sorted(by_doc) == list(range(len(texts))) and len(by_doc[3]) == 2
    for r in by_doc[2]:
        assert r.start == 256 * r.piece and (r.length == 256 or r.piece == len(by_doc[2]) - 1)
    assert packing.pack_documents(corpus([]), PATH).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_search_beats_best_fit(seed):
    rng = random.Random(seed)  # lengths that best fit combines badly
    work = packing.Packing(sorted((rng.randint(1100, 1900) for _ in range(1000)), reverse=True), 4096, rng)
    first = work.first()
    assert len(work.evolve(first)) <= len(first[0]) - 4


def test_half_empty_blocks_are_packed_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ITEMS", 30)
    lengths = {i: 1 for i in range(100)}  # every block leaves one bin that is less than half full
    rows = packing.pack(spark.createDataFrame(list(lengths.items()), "item long, length long"), 100).collect()
    assert check(rows, lengths, 100) == 1
