"""Laws that hold for any input: counts add up, shares stay in range, layout does not matter."""

from pyspark.sql import functions as F

from opinari.operators import ingest, reviews, risk
from opinari.plans import jobs


def test_theme_counts_sum_to_tag_count(spark, small_dir):
    d = jobs.filtered_reviews(spark, small_dir)
    total_tags = d.agg(F.sum(F.size("feature_tags"))).first()[0]
    counted = reviews.theme_sentiment_counts(d).agg(F.sum("review_count")).first()[0]
    assert counted == total_tags
    assert d.where(F.size("feature_tags") == 0).count() == 0


def test_shares_are_fractions(spark, small_dir):
    d = jobs.filtered_reviews(spark, small_dir)
    for df, col in [(risk.product_risk(d), "negative_mixed_share"), (reviews.brand_comparison(d),
                                                                     "negative_or_mixed_share"),
                    (reviews.brand_theme_share(d), "share"), (reviews.brand_theme_share(d), "negative_share")]:
        lo, hi = df.agg(F.min(col), F.max(col)).first()
        assert 0.0 <= lo <= hi <= 1.0


def test_similarities_are_between_zero_and_one(spark, small_dir):
    top = jobs.question_topk_reviews(spark, small_dir)
    lo, hi = top.agg(F.min("similarity"), F.max("similarity")).first()
    assert 0.0 <= lo <= hi <= 1.0 + 1e-12
    assert top.groupBy("qid").count().where("count > 8").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/review_feed.parquet")
    a = reviews.pain_points(ingest.facet_filter(ingest.clean_reviews(raw)), 10).collect()
    b = reviews.pain_points(ingest.facet_filter(ingest.clean_reviews(raw.repartition(13))), 10).collect()
    assert a == b


def test_pain_points_are_a_prefix_of_the_longer_list(spark, small_dir):
    d = jobs.filtered_reviews(spark, small_dir)
    short = reviews.pain_points(d, 5).collect()
    long = reviews.pain_points(d, 15).collect()
    assert short == long[:5]
