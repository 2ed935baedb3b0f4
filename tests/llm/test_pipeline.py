"""The corpus pipeline: order of its stages, what each keeps, and empty tables. All texts are made up for the test."""

import pytest

import corpus_pipeline
from opinari.sources.tables import read_table


@pytest.fixture
def folder(spark, corpus, prose, tmp_path):
    good = [" ".join(prose(60)).capitalize() + "." for _ in range(40)]
    junk = ["%% $$ ## 00 " * 30 + str(i) for i in range(40)]
    question = " ".join(prose(25))
    texts = good + junk + [good[0], good[1] + " token=abcdef123456", question + " " + good[2]]
    corpus(texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_in_order(spark, folder):
    docs = read_table(spark, folder, "documents")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    quality, unique, clean, masked = kept
    assert set(quality) == {*range(40), 80, 81, 82}
    assert set(unique) == set(quality) - {80, 81}
    assert set(clean) == set(unique) - {82}
    assert set(masked) == set(clean) and not any("abcdef123456" in t for t in masked.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == set(masked)


def test_empty_documents(spark, folder, tmp_path):
    read_table(spark, folder, "documents").limit(0).write.mode("overwrite").parquet(f"{tmp_path}/empty/documents.parquet")
    for table in ("labels", "benchmark"):
        read_table(spark, folder, table).write.parquet(f"{tmp_path}/empty/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
