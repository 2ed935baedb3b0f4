"""Vector codes against plain k-means that computes every distance in whole numbers."""

import hashlib
import math
import random

import pytest

from opinari.llm.vector_codes import codes_with_errors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows):
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    parts = [[v[p * width:(p + 1) * width] for p in range(16)] for _, v, _ in kept]
    books = [[list(x[p]) for x in parts[:64]] for p in range(16)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(2):
        for p, book in enumerate(books):
            members = {}
            for x in parts:
                members.setdefault(nearest(x[p], book)[1], []).append(x[p])
            for k, xs in members.items():
                book[k] = [sum(c) // len(xs) for c in zip(*xs)]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    found = [[nearest(x[p], books[p]) for p in range(16)] for x in parts]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, _, label), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + e
    return [(i, "".join(f"{k:02x}" for _, k in f), e, by_label[label], digest) for (i, _, label), f, e in zip(kept, found, errors)]


@pytest.mark.parametrize("spread,n", [(1.0, 700), (0.02, 300), (0.5, 20), (0.0, 90)])
def test_codes_equal_plain_kmeans(spark, spread, n):
    rng = random.Random(n)
    centres = [[rng.uniform(-spread, spread) for _ in range(32)] for _ in range(12)]
    rows = [(i * 3, [round((c + rng.gauss(0, spread / 5)) * 64) / 64 for c in rng.choice(centres)], rng.choice([None, 1, 2]))
            for i in range(n)]
    rows += [(5000, None, 1), (5001, [float("nan")] + [0.0] * 31, 1), (5002, [None] + [0.0] * 31, 2), (5003, [float("inf")] * 32, 2)]
    rng.shuffle(rows)
    got = codes_with_errors(spark.createDataFrame(rows, SCHEMA).repartition(5)).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == expected(rows)


def test_empty_table(spark):
    assert codes_with_errors(spark.createDataFrame([(1, None, None)], SCHEMA)).count() == 0
