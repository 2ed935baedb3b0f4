"""Fingerprints against shingle sets, and half-edited copies against plain slicing."""

import random

import pyarrow as pa

from opinari.llm import fingerprints as fp


def exact(a, b, part=False):
    s, t = ({x[i:i + 12] for i in range(max(1, len(x) - 11))} for x in (a.encode(), b.encode()))
    return len(s & t) / len(s if part else s | t)


def test_estimates_and_merging(prose):
    long, other = " ".join(prose(20000)), " ".join(prose(3000))
    short = long[5000:9000]
    half = short[:2000] + other[:2000]
    a, b, c, d = fp.sketch(pa.array([long, short, other, half]))
    assert abs(fp.containment(b, a) - 1) < 0.1 and fp.containment(b, c) < 0.2
    assert abs(fp.likeness(b, d) - exact(short, half)) < 0.15
    both = set(fp.merged(a, c).tolist())
    assert both == set(a.tolist()) | set(c.tolist())
    tiny, empty = fp.sketch(pa.array(["ab", None]))
    assert len(tiny) == 1 and len(empty) == 0 and fp.likeness(empty, empty) == 1
    assert fp.decoded(fp.encoded(a)).tolist() == a.tolist()


def test_half_edited_copies(corpus, prose):
    rng = random.Random(9)
    texts = [None, "", "é", "日本語の文", "x" * 30000] + [" ".join(prose(rng.randint(0, 80))) for _ in range(120)]
    texts[50] = texts[51]
    ids = sorted(rng.sample(range(10 ** 12), len(texts)))
    rows = {r.doc_id: r for r in fp.half_edited(corpus(texts, ids).repartition(7)).collect()}
    assert len(rows) == len(texts)
    for k, i in enumerate(ids):
        own, following = texts[k] or "", texts[(k + 1) % len(texts)] or ""
        half = len(own) // 2
        assert rows[i].edited == own[:len(own) - half] + following[:half]
        following = rows[ids[(k + 1) % len(ids)]].fingerprint
        assert rows[i].near_next == fp.likeness(fp.decoded(rows[i].fingerprint), fp.decoded(following))
    assert rows[ids[50]].fingerprint == rows[ids[51]].fingerprint


def test_single_repeated_and_no_rows(corpus):
    one = corpus(["abcd"])
    assert [r.edited for r in fp.half_edited(one).collect()] == ["abab"]
    assert [r.edited for r in fp.half_edited(one.unionByName(one)).collect()] == ["abab"]
    assert fp.half_edited(corpus([])).count() == 0
