"""Quality, toxicity and language models on held-out documents that the tests make up."""

import random
import zlib

import numpy as np
import pytest

from opinari.llm import language, quality, toxicity
from opinari.llm.training import held_out


def is_held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


@pytest.fixture
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_held_out_rule(spark):
    rows = spark.range(200).select("id", held_out("id").alias("out")).collect()
    assert all(r.out == is_held_out(r.id) for r in rows)


def test_quality_ranks_held_out_documents(corpus, prose, labels):
    rng = random.Random(1)
    texts, marks = [], []
    for i in range(600):
        words = prose(rng.randint(5, 200))
        good = rng.random() < 0.8
        if not good:
            words = rng.choice([lambda w: [x.upper() + "!!" for x in w], lambda w: [x + "***" for x in w],
                                lambda w: [w[0]] * len(w)])(words)
        texts.append(" ".join(words).capitalize())
        marks.append(good if rng.random() > 0.03 else not good)
    texts += [None, "", "?", "x" * 50000]
    docs, known = corpus(texts), labels([(i, int(m), None) for i, m in enumerate(marks)])
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, known).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(600) if is_held_out(i)]
    assert np.mean([(scores[i] >= 0.3) == marks[i] for i in held]) > 0.9
    kept = quality.good_documents(docs, known)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert np.mean([i in ids for i in range(600) if marks[i]]) > 0.93
    assert np.mean([i in ids for i in range(600) if not marks[i]]) < 0.25


def test_quality_without_labels_keeps_all(corpus, labels):
    docs = corpus(["one text", None])
    assert quality.good_documents(docs, labels([])).count() == 2
    assert quality.good_documents(docs, labels([(0, 1, 0), (1, None, 0)])).count() == 2
    assert quality.quality_scores(docs.limit(0), labels([])).count() == 0


def test_toxic_words_are_learned(corpus, prose, labels):
    rng = random.Random(2)
    insults = ["idiot", "scum", "worthless", "zorgface", "zorgling", "zorghead"]  # half of them made up
    texts, marks = [], []
    for i in range(900):
        words = prose(rng.randint(5, 120))
        toxic = rng.random() < 0.15
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        texts.append(" ".join(words))
        marks.append(toxic)
    texts += [None, "", "\n"]
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(
        corpus(texts), labels([(i, None, int(m)) for i, m in enumerate(marks)])).collect()}
    held = [i for i in range(900) if is_held_out(i)]
    assert np.mean([scores[i] >= 0.5 for i in held if marks[i]]) > 0.95
    assert np.mean([scores[i] >= 0.5 for i in held if not marks[i]]) < 0.02
    assert scores[900] == scores[901] == scores[902] < 0.5


def test_toxicity_without_labels(corpus, labels):
    scores = [r.score for r in toxicity.toxicity_scores(corpus(["you IDIOT", "fine words"]), labels([])).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1]
    assert toxicity.toxicity_scores(corpus([]), labels([])).count() == 0


def test_languages(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["sch", "ung", "keit", "lo"], "cc": ["é", "que", "oi", "mi"]}
    rows = []
    for i in range(400):
        lang = rng.choice(list(syllables))
        text = " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(rng.randint(2, 60)))
        rows.append((i, text.title(), lang))
    rows += [(1000, None, "aa"), (1001, "12 !?", "bb"), (1002, "", None), (1003, "Kalomi", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predicted_languages(docs).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[:400] if is_held_out(i)]) > 0.98
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    no_letters = spark.createDataFrame([(2000, "😀🚀 😀", None), (2001, "。、「」", None), (2002, "１２３", None)], docs.schema)
    got = language.predicted_languages(docs.unionByName(no_letters)).where("doc_id >= 2000").collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * 3
    assert [r.lang_pred for r in language.predicted_languages(docs.where("doc_id = 1003")).collect()] == ["und"]
