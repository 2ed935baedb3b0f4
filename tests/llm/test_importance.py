"""Importance resampling against plain Python on the same texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa

from opinari.llm.importance import BLOCK, feature_buckets, resample, span_crc32

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [" ".join(x) for x in zip(words, words[1:])]


def test_span_hashes_equal_crc32():
    rng = random.Random(2)
    data = np.array([rng.randrange(256) for _ in range(5000)], dtype=np.uint8)
    lengths = [1, 2, 3, BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 2 * BLOCK + 1, 1000, 4000]
    begin = np.array([rng.randrange(5000 - n) for n in lengths])
    end = begin + np.array(lengths)
    assert span_crc32(data, begin, end).tolist() == [zlib.crc32(data[b:e].tobytes()) for b, e in zip(begin, end)]


def test_buckets_of_odd_texts():
    texts = ["", None, "A", "One two", "ende", "x" * 700 + " Straße_über-42", " é É  \tzwei", "...", "a\x00b", "last", "日本 語"]
    buckets, n, words = feature_buckets(pa.array(texts))
    want = [features(t) for t in texts]
    assert words.tolist() == [len(w) for w, _ in want] and n.tolist() == [len(f) for _, f in want]
    assert buckets.tolist() == [zlib.crc32(f.encode()) % 10000 for _, fs in want for f in fs]


def test_draw_equals_plain_python(spark, corpus, prose):
    rng = random.Random(4)
    target = [" ".join(prose(40)) for _ in range(5)] + [None]
    texts = [None, "", "short text"] + [" ".join(prose(rng.randint(15, 60)) + rng.choice(target[:5]).split()[:rng.randint(0, 30)])
                                        for _ in range(60)]
    s, t = [0] * 10000, [0] * 10000
    for counts, group in ((s, texts), (t, target)):
        for text in group:
            for f in features(text)[1]:
                counts[zlib.crc32(f.encode()) % 10000] += 1
    rows = []
    for i, text in enumerate(texts):
        words, fs = features(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000))))
                for b in (zlib.crc32(f.encode()) % 10000 for f in fs)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words) >= 20))
    ranked = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(ranked[:25 * len(ranked) // 100], 1)}
    got = resample(corpus(texts), spark.createDataFrame([(x,) for x in target], "text string")).orderBy("doc_id")
    assert list(map(tuple, got.collect())) == [(*r[:4], rank.get(r[0])) for r in rows]


def test_empty_tables(corpus):
    docs = corpus(["some words", None])
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).count() == 2
