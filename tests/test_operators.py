"""Operators on small hand-made rows, including nulls, ties and repeated rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from opinari.operators import graph, ingest, market, prep
from opinari.operators.ranking import dense_position
from opinari.plans import jobs
from opinari.sources import sinks

D = dt.date
TS = dt.datetime

MARKET_SCHEMA = ("snapshot_date date, asin string, brand string, product_name string, category string, "
                 "current_price double, list_price double, current_rating double, review_count bigint, "
                 "sales_rank bigint, source_note string, fetch_id bigint, fetched_at timestamp")


def snap(date, asin, price, rating, count, rank, fetch, fetched, brand="B", category="C"):
    return (date, asin, brand, f"P{asin}", category, price, 100.0, rating, count, rank, "note", fetch, fetched)


def test_collapse_keeps_latest_fetch_and_larger_fetch_id_on_ties(spark):
    rows = [snap(D(2025, 1, 6), "A", 90.0, 4.0, 10, 5, 1, TS(2025, 1, 7)),
            snap(D(2025, 1, 6), "A", 80.0, 4.0, 10, 5, 2, TS(2025, 1, 7)),   # same time, larger fetch id
            snap(D(2025, 1, 6), "A", 70.0, 4.0, 10, 5, 0, TS(2025, 1, 6))]
    out = market.collapse(spark.createDataFrame(rows, MARKET_SCHEMA)).collect()
    assert len(out) == 1 and out[0].current_price == 80.0


def test_monitor_uses_global_latest_date_and_changes(spark):
    rows = [snap(D(2025, 1, 6), "A", 90.0, 4.0, 10, 5, 1, TS(2025, 1, 7)),
            snap(D(2025, 1, 13), "A", 95.0, 4.5, 30, 4, 2, TS(2025, 1, 14)),
            snap(D(2025, 1, 6), "B", 50.0, 3.0, 100, 9, 1, TS(2025, 1, 7)),   # absent on the latest date
            snap(D(2025, 1, 13), "C", None, None, 7, None, 2, TS(2025, 1, 14))]
    mon = {r.asin: r for r in market.monitor(spark.createDataFrame(rows, MARKET_SCHEMA)).collect()}
    assert set(mon) == {"A", "C"}
    assert mon["A"].review_count_change_30d == 20 and mon["A"].price_change_30d == -5.0
    assert mon["A"].market_strength_score == round(4.5 * 20 + 20 / 100 - 4 / 5, 2)
    assert mon["C"].market_strength_score is None and mon["C"].price_change_30d is None


def test_takeaways_ignore_nulls_and_break_ties_by_asin(spark):
    rows = [("B", "x", "p", 1.0, 5, -3.0), ("A", "y", "q", 1.0, 5, -3.0), ("C", "z", "r", None, None, None)]
    mon = spark.createDataFrame(rows, "asin string, brand string, product_name string, "
                                      "market_strength_score double, review_count_change_30d bigint, "
                                      "price_change_30d double")
    got = {r.kind: (r.asin, r.label, r.value) for r in market.takeaways(mon).collect()}
    assert got == {"strongest": ("A", "y q", 1.0), "fastest_growth": ("A", "y q", 5.0),
                   "largest_price_drop": ("A", "y q", -3.0)}


def test_asof_changes_use_last_snapshot_at_least_30_days_earlier(spark):
    rows = [snap(D(2025, 1, 6), "A", 100.0, 4.0, 10, 50, 1, TS(2025, 1, 7)),
            snap(D(2025, 1, 13), "A", 90.0, 4.1, 20, 40, 1, TS(2025, 1, 14)),
            snap(D(2025, 2, 10), "A", 80.0, 4.2, 40, 30, 1, TS(2025, 2, 11))]
    out = {r.snapshot_date: r for r in market.asof_changes(spark.createDataFrame(rows, MARKET_SCHEMA)).collect()}
    assert out[D(2025, 1, 13)].base_date is None
    late = out[D(2025, 2, 10)]
    assert late.base_date == D(2025, 1, 6) and late.price_change == -20.0 and late.rank_change == 20


def test_dense_position_is_global_and_gapless(spark):
    df = spark.range(0, 1000).withColumn("v", F.col("id") % 7).repartition(9)
    out = dense_position(df, [F.col("v").desc(), F.col("id")], "pos").orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, 1001))
    assert [(r.v, r.id) for r in out] == sorted(((r.v, r.id) for r in out), key=lambda x: (-x[0], x[1]))


def test_quarantine_reasons_and_repeated_copies(spark):
    cols = "review_id string, product_name string, brand string, category string, rating string, price string, " \
           "review_title string, review_text string, review_date string, received_at timestamp"
    row = ("R1", "p", "b", "c", "five", "$9", "t", "  ", "2024-02-30", TS(2024, 1, 1))
    rows = [row, row, row, (None, "p", "b", "c", "4", "9", "t", None, "2024-01-01", TS(2024, 1, 2))]
    got = [(r.review_id, r.reason, r.raw_value) for r in ingest.quarantine(spark.createDataFrame(rows, cols))
           .collect()]
    assert got.count(("R1", "repeated_row", None)) == 2
    assert got.count(("R1", "bad_rating", "five")) == 3 and got.count(("R1", "bad_price", "$9")) == 3
    assert got.count(("R1", "bad_date", "2024-02-30")) == 3 and got.count(("R1", "blank_text", "  ")) == 3
    assert (None, "missing_id", None) in got and (None, "missing_text", None) in got


def test_dump_normalise_resolves_headers_defaults_and_first_copy(spark):
    # Made-up dump rows; header names carry a byte-order mark, spaces and dots.
    cols = ["﻿ name ", "reviews.rating", "reviews.text", "reviews.date"]
    text = "A long enough review text about the kindle"
    rows = [("Kindle Paper", "5.0", text, "2024-03-04T10:11:12.000Z"),
            ("Kindle Paper", "1", text, "n/a"),                 # later copy of the same text: dropped
            (None, "NaN", "Another long enough review text here", None),   # no rating: dropped
            ("Echo Dot", "3", "short", None)]                   # text too short: dropped
    raw = spark.createDataFrame(rows, "a string, b string, c string, d string").toDF(*cols)
    out = prep.normalise(raw).drop("_order").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.product_name, r.brand, r.category, r.rating, r.review_date, r.review_id) == \
        ("Kindle Paper", "Unknown", "Tablet / E-reader", 5.0, "2024-03-04", "KAG00001")
    assert r.sentiment_label == "positive" and r.feature_tags == ["general"] and r.price == 0.0


def test_dump_sample_caps_and_is_repeatable(spark, small_dir):
    norm = prep.normalise(jobs.read_dump(spark, small_dir))
    a = prep.balanced_sample(norm, low_cap=10, high_cap=5)
    b = prep.balanced_sample(norm.repartition(7), low_cap=10, high_cap=5)
    rows_a, rows_b = a.collect(), b.collect()
    assert [tuple(r) for r in rows_a] == [tuple(r) for r in rows_b]
    low = sum(1 for r in rows_a if r.rating <= 3)
    assert low == min(10, norm.where("rating <= 3").count()) and len(rows_a) - low == 5


def test_taxonomy_table_equals_builtin_dictionary(spark, small_dir):
    tagged = jobs.taxonomy_table_tagging(spark, small_dir)
    builtin = jobs.clean_reviews(spark, small_dir).select("review_id", "combined_text", "feature_tags")
    assert sorted(map(str, tagged.collect())) == sorted(map(str, builtin.collect()))


def test_csv_export_round_trip(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "export")
    back = jobs.enriched_csv_export(spark, small_dir, out)
    clean = jobs.clean_reviews(spark, small_dir)
    restored = back.select(
        "review_id", F.col("rating").cast("double").alias("rating"),
        F.when(F.col("feature_tags").isNull(), F.array()).otherwise(F.split("feature_tags", r"\|"))
        .alias("feature_tags"), F.col("review_text"))
    want = clean.select("review_id", "rating", "feature_tags",
                        F.when(F.col("review_text") == "", None).otherwise(F.col("review_text")).alias("review_text"))
    assert sorted(map(str, restored.collect())) == sorted(map(str, want.collect()))


def test_components_match_union_find(spark):
    edges = [("u1", "L3"), ("u2", "L3"), ("u2", "L1"), ("u3", "L9"), ("u4", "L8"), ("u4", "L9"), ("u5", "L2")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in edges:
        parent[find(u)] = find(v)
    groups = {}
    for u, v in edges:
        groups.setdefault(find(u), set()).update({u, v})
    expected = {}
    for members in groups.values():
        users = sorted(m for m in members if m.startswith("u"))
        listings = sorted(m for m in members if m.startswith("L"))
        for u in users:
            expected[u] = (listings[0], len(users), len(listings))
    got = graph.reviewer_components(spark.createDataFrame(edges, "username string, listing string")).collect()
    assert {r.username: (r.component, r.component_users, r.component_listings) for r in got} == expected


def test_keyed_store_replay_is_idempotent(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="store-test-"), "t")
    v1 = spark.createDataFrame([("R1", TS(2024, 1, 1), "old"), ("R2", TS(2024, 1, 1), "x")],
                               "review_id string, received_at timestamp, v string")
    v2 = spark.createDataFrame([("R1", TS(2024, 2, 1), "new")], "review_id string, received_at timestamp, v string")
    sinks.append_batch(v2, table, 2)
    sinks.append_batch(v1, table, 1)
    sinks.append_batch(v1, table, 1)   # replay of batch 1
    cur = {r.review_id: r.v for r in sinks.current_versions(spark, table, "review_id", ["received_at"]).collect()}
    assert cur == {"R1": "new", "R2": "x"}
