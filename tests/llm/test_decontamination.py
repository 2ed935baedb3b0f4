"""Benchmark items planted in made-up documents, literally and with other values."""

import random

import pytest

from opinari.llm.decontamination import contaminated, without_benchmark

QUESTION = ("Yesterday the farmer Anna sold 12 apples to Boris for 30 dollars and then gave 12 more apples to the school, "
            "how many apples did Anna sell in total before she went home?")


@pytest.fixture
def benchmark(spark, prose):
    items = [(0, QUESTION)] + [(i, " ".join(prose(25 + i)).capitalize() + ".") for i in range(1, 20)]
    items += [(20, "Too short"), (21, None), (22, "one small item that only has exactly nine words"), (None, "x")]
    return spark.createDataFrame(items, "item_id long, text string")


def test_planted_items_are_found(corpus, prose, benchmark):
    rng = random.Random(5)
    items = {r.item_id: r.text for r in benchmark.collect()}
    texts, planted = [None, "", "short"], {}
    for i in range(3, 120):
        words = prose(rng.randint(0, 200))
        if i % 3 == 0:
            k = rng.choice([*range(20), 22])
            words.insert(rng.randint(0, len(words)), "x. " + items[k] if k else items[k])
            planted[i] = k
        texts.append(" ".join(words))
    hits = {(r.doc_id, r.item_id): r for r in contaminated(corpus(texts), benchmark).collect()}
    assert set(hits) == set(planted.items())
    assert all(r.same_values for r in hits.values())
    kept = without_benchmark(corpus(texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(120)) - set(planted)
    assert contaminated(corpus([]), benchmark).count() == 0
    assert contaminated(corpus(texts), benchmark.limit(0)).count() == 0


def test_other_values_must_be_consistent(corpus, benchmark):
    other = QUESTION.replace("Anna", "Clara").replace("Boris", "Dmitri").replace("12", "7").replace("30 dollars", "95 euros")
    wrong = other.replace("7 more", "8 more")
    hits = {r.doc_id: r for r in contaminated(corpus([other, wrong, QUESTION]), benchmark).collect()}
    assert set(hits) == {0, 2}
    assert not hits[0].same_values and hits[2].same_values


def test_letter_case_does_not_matter(corpus, benchmark):
    items = {r.item_id: r.text for r in benchmark.where("item_id < 20").collect()}
    forms = [(i, form(text)) for i, text in items.items() for form in (str.upper, str.title, str.lower)]
    hits = {(r.doc_id, r.item_id): r for r in contaminated(corpus([f"so it went {text}" for _, text in forms]), benchmark).collect()}
    assert set(hits) == {(n, i) for n, (i, _) in enumerate(forms)}
    assert all(r.same_values for r in hits.values())


def test_changed_copies_are_found(corpus, benchmark):
    items = {r.item_id: r.text.split() for r in benchmark.where("item_id < 20").collect()}
    forms = []
    for i, words in items.items():
        half = len(words) // 2
        forms += [(i, words[:half] + ["really"] + words[half:]), (i, words[:half] + words[half + 1:]),
                  (i, words[:half] + ["really"] + words[half + 1:]), (i, words[:half + 1])]
    hits = {(r.doc_id, r.item_id) for r in contaminated(corpus([" ".join(words) for _, words in forms]), benchmark).collect()}
    assert hits == {(n, i) for n, (i, _) in enumerate(forms)}


def test_longer_names_and_other_numbers(spark, corpus):
    item = "In the shop Anna bought 12 red pens for her class and gave Anna's friend half of them today"
    text = item.replace("Anna", "Mary Ann").replace("12", "15")
    hit, = contaminated(corpus([text]), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert (hit.share, hit.same_values, hit.first_word, hit.end_word) == (1.0, False, 0, len(text.split()) + 1)
