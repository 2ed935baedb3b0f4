"""The metric-space join against a comparison of all pairs."""

import random
import re

from opinari.llm.metric_join import SMALL_REGION, jaccard_groups


def expected(texts):
    sets = []
    for text in texts:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def edited(rng, words, changes):
    copy = list(words)
    for _ in range(changes):
        copy[rng.randrange(len(copy))] = f"changed{rng.randrange(60)}"
    return copy


def test_groups_equal_all_pairs(corpus, prose):
    rng = random.Random(5)
    line = prose(14)
    texts = [None, "", " \n", "Short text", "short\tTEXT", "other text", "A b c", "x" * 40000]
    for n in (9, 40, 160, 700):
        base = prose(n)
        family = [base]
        for _ in range(16):  # copies of copies, many near the limit
            family.append(edited(rng, rng.choice(family), rng.randint(0, max(1, n // 50))))
        texts += [" ".join(x) for x in family] + [" ".join(base).upper()]
        texts += [" ".join(prose(n) + line) for _ in range(6)]
    rng.shuffle(texts)
    assert [tuple(r) for r in jaccard_groups(corpus(texts)).orderBy("doc_id").collect()] == expected(texts)


def test_large_region_is_split(corpus, prose):
    rng = random.Random(8)
    base = prose(120)
    families = [edited(rng, base, 9) for _ in range(8)]  # too far from each other for links
    texts = [" ".join(edited(rng, rng.choice(families), rng.randint(0, 4))) for _ in range(3 * SMALL_REGION)]
    assert [tuple(r) for r in jaccard_groups(corpus(texts)).orderBy("doc_id").collect()] == expected(texts)


def test_odd_rows(corpus):
    docs = corpus(["a b c d e", None, "x", "a b c d e"], [4, 4, None, 2])
    assert sorted(map(tuple, jaccard_groups(docs.selectExpr("*", "1 as region", "'x' as component")).collect())) == [(2, 2, 2), (4, 2, 2)]
    assert jaccard_groups(docs.limit(0)).count() == 0
