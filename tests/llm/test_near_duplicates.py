"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from opinari.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def shingles(text):
    w = re.findall("[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)]


def test_groups_equal_all_pairs(corpus, prose):
    rng = random.Random(3)
    texts = [None, "", " \n", "Short text", "short\tTEXT", "other text", "A b c d", "x" * 40000]
    for n in (12, 60, 200, 900):
        base = prose(n)
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(14):  # copies of copies, with changes at a few places
            copy = list(rng.choice([base, texts[-1].lower().split()]))
            for _ in range(rng.randint(0, max(1, n // 60))):
                copy[rng.randrange(len(copy))] = "changed%d" % rng.randrange(10 ** 6)
            texts.append(" ".join(copy))
        texts += [" ".join(prose(n)) for _ in range(4)]
    rng.shuffle(texts)
    got = [tuple(r) for r in near_duplicate_groups(corpus(texts)).orderBy("doc_id").collect()]
    assert got == expected(texts)


def test_large_group_with_common_hub(corpus, prose):
    base = prose(150)
    texts = []
    for i in range(120):
        copy = list(base)
        for j in range(3):
            copy[(i * 37 + j * 50) % 150] = f"own{i}x{j}"
        texts.append(" ".join(copy))
    texts.append(" ".join(base))  # the only text similar to all others comes last
    got = [tuple(r) for r in near_duplicate_groups(corpus(texts)).orderBy("doc_id").collect()]
    assert got == expected(texts)


def test_filter_keeps_columns_and_odd_rows(spark, corpus, prose):
    text = " ".join(prose(30))
    docs = corpus([text, text, None, None, ""], [5, 3, 8, None, 9])
    docs = docs.unionByName(docs.where("doc_id = 3"))
    out = without_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in out.collect()) == [(False, 3), (False, 8), (False, 9), (True, None)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_are_not_shuffled_to_drop_a_few(spark, capsys):
    docs = spark.createDataFrame([(i, f"the same seven words in text {i // 2}") for i in range(8)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = without_near_duplicates(docs)
        left.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(r.doc_id for r in left.collect()) == [0, 2, 4, 6]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
