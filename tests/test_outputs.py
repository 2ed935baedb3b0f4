"""Batches, row order and dates that only go wrong with more than one input or time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opinari.operators import reviews, risk
from opinari.operators.ranking import dense_position
from opinari.plans import jobs
from opinari.sources import sinks
from opinari.sources.tables import read_dump


def test_two_feeds_merge_into_the_whole(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/review_feed.parquet")
    for k in (0, 1):
        feed.where(F.pmod(F.xxhash64("review_text"), F.lit(2)) == k).write.parquet(f"{tmp_path}/{k}/review_feed.parquet")
    table = f"{tmp_path}/merged"
    jobs.review_upsert(spark, f"{tmp_path}/0", table)
    merged = jobs.review_upsert(spark, f"{tmp_path}/1", table)
    whole = jobs.review_upsert(spark, small_dir, f"{tmp_path}/whole")
    keys = lambda df: {(r.review_id, r.received_at) for r in df.select("review_id", "received_at").collect()}
    assert keys(merged) == keys(whole)


def test_deliveries_into_one_folder_add_up(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/review_feed.parquet")
    folder, table = f"{tmp_path}/inbox", f"{tmp_path}/merged"
    for k in (0, 1):  # the second delivery replaces the files of the first one
        feed.where(F.pmod(F.xxhash64("review_text"), F.lit(2)) == k).write.mode("overwrite").parquet(f"{folder}/review_feed.parquet")
        merged = jobs.review_upsert(spark, folder, table)
    whole = jobs.review_upsert(spark, small_dir, f"{tmp_path}/whole")
    rows = lambda df: sorted(map(str, df.drop("created_at").collect()))
    assert rows(merged) == rows(whole)
    versions = spark.read.parquet(f"{table}/log").count()
    assert rows(jobs.review_upsert(spark, folder, table)) == rows(whole)
    assert spark.read.parquet(f"{table}/log").count() == versions


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000])
def test_risk_thresholds_are_exact_percentiles(spark, n):
    scores = spark.range(n).select((F.pmod(F.xxhash64("id"), F.lit(300)) / 7).alias("risk_score"))
    want = scores.agg(F.percentile("risk_score", 0.75), F.percentile("risk_score", 0.4)).first()
    assert tuple(risk.risk_thresholds(scores).first()) == tuple(want)


def test_question_batches_stay_side_by_side(spark, small_dir, tmp_path):
    questions = spark.read.parquet(f"{small_dir}/questions.parquet").orderBy("qid")
    for name, part in (("a", questions.limit(3)), ("b", questions.orderBy(F.desc("qid")).limit(2))):
        spark.read.parquet(f"{small_dir}/review_feed.parquet").limit(60).write.parquet(f"{tmp_path}/{name}/review_feed.parquet")
        part.write.parquet(f"{tmp_path}/{name}/questions.parquet")
        assert jobs.answer_questions(spark, f"{tmp_path}/{name}", f"{tmp_path}/insights").count() == part.count()
    insights = spark.read.parquet(f"{tmp_path}/insights")
    assert insights.count() == 5 == insights.select("insight_id").distinct().count()


def test_positions_of_two_million_rows(spark):
    rows = spark.range(2_000_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v"), "id", F.sha2(
        F.col("id").cast("string"), 256).alias("more"))
    out = dense_position(rows.repartition(23), [F.desc("v"), F.col("id")]).agg(
        F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(out) == (1, 2_000_000, 2_000_000)


def test_first_copy_over_several_files(spark, tmp_path):
    row = lambda i, rating: (f"L{i}", "Kettle", rating, "the same text in both of the files")
    columns = "id string, name string, rating string, review_text string"
    spark.createDataFrame([row(1, "2")], columns).coalesce(1).write.parquet(f"{tmp_path}/a")
    spark.createDataFrame([row(2, "5")] + [row(i, "x" * 50) for i in range(3, 900)], columns).coalesce(1).write.parquet(f"{tmp_path}/b")
    folder = tmp_path / "review_dump.parquet"
    folder.mkdir()
    for name in ("a", "b"):
        next((tmp_path / name).glob("part-*.parquet")).rename(folder / f"{name}.parquet")
    from opinari.operators.prep import normalise
    assert [r.review_id for r in normalise(read_dump(spark, str(tmp_path))).collect()] == ["L1"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_late_report_counts_utc_days(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("select timestamp'2024-02-01 03:00:00Z' received_at, date'2024-01-01' review_date")
        out = reviews.late_review_report(rows).first()
        assert (out.received_month, out.max_lag_days, out.late_rows) == (dt.date(2024, 2, 1), 31, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_exports_are_cut_into_files_of_limited_size(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('two\\nlines ', id) as text")
    sinks.write_csv(rows, f"{tmp_path}/export", file_rows=300)
    assert len(list((tmp_path / "export").glob("*.csv"))) == 4
    back = sinks.read_csv_back(spark, f"{tmp_path}/export")
    assert sorted((int(r.id), r.text) for r in back.collect()) == [(i, f"two\nlines {i}") for i in range(1000)]
