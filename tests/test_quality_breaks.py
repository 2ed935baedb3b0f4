"""Breaks in a product's share of complaints, on reviews made up for the test."""

import datetime as dt

import pytest

from opinari.operators import risk


def reviews(spark, labels, product="p"):
    day = dt.date(2024, 1, 1)
    rows = [("b", product, "c", day + dt.timedelta(days=i), s) for i, s in enumerate(labels)]
    return spark.createDataFrame(rows, "brand string, product_name string, category string, review_date date, "
                                       "sentiment_label string")


def test_a_bad_batch_is_dated_to_its_first_day(spark):
    d = reviews(spark, ["positive"] * 15 + ["negative", "mixed"] * 10)
    steady = reviews(spark, ["positive"] * 40, "steady")
    few = reviews(spark, ["positive"] * 9 + ["negative"] * 9, "few")
    undated = reviews(spark, ["negative"] * 3).selectExpr("brand", "product_name", "category", "null as review_date",
                                                         "sentiment_label")
    found = risk.quality_breaks(d.union(steady).union(few).union(undated)).collect()
    assert [(r.product_name, r.break_date, r.reviews_before, r.reviews_after, r.share_before, r.share_after)
            for r in found] == [("p", dt.date(2024, 1, 16), 15, 20, 0.0, 1.0)]
    assert found[0].gain == pytest.approx(23.9, abs=0.1)


def test_no_reviews_give_no_breaks(spark):
    assert risk.quality_breaks(reviews(spark, ["mixed"]).limit(0)).count() == 0
