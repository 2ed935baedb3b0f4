"""Repeated passages against a plain search over all windows."""

import random
import re

import pytest

from opinari.llm.repeats import cut_repeats


def expected(texts, length=20):
    seen, rows = set(), []
    for i, text in enumerate(texts):
        w = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for p in range(len(w) - length + 1):
            key = tuple(w[p:p + length])
            if key in seen:
                gone.update(range(p, p + length))
            seen.add(key)
        spans = []
        for p in sorted(gone):
            if spans and spans[-1][1] == p:
                spans[-1][1] = p + 1
            else:
                spans.append([p, p + 1])
        rows.append((i, len(w), len(gone), spans, " ".join(x for p, x in enumerate(w) if p not in gone)))
    return rows


def texts_of(prose):
    rng = random.Random(8)
    shared = [prose(n) for n in (19, 20, 21, 45, 300)]
    texts = [None, "", "  \n", "one", " ".join(["same"] * 90), " ".join(["same"] * 50), "ü b " * 40]
    for _ in range(70):
        parts = [prose(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), prose(rng.randint(0, 30))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(x for p in parts for x in p))
    texts += [texts[20], texts[20], " ".join(prose(9000))]
    return texts


@pytest.mark.parametrize("length", [20, 8, 33])
def test_equals_search_over_all_windows(corpus, prose, length):
    texts = texts_of(prose)
    got = [(r.doc_id, r.n_words, r.n_removed, [[a, b] for a, b in r.repeats], r.kept_text)
           for r in cut_repeats(corpus(texts), length).orderBy("doc_id").collect()]
    assert got == expected(texts, length)


def test_empty_table_and_short_length(corpus):
    assert cut_repeats(corpus([]), 20).count() == 0
    with pytest.raises(ValueError):
        cut_repeats(corpus(["a"]), 5)
