"""Review traction of brands and the lead of complaints over sales ranks, from hand-made rows."""

import datetime as dt
import math

import pytest

from opinari.operators.market_reviews import brand_traction, complaint_rank_lead

DAY = dt.date(2025, 3, 3)
MARKET = ("snapshot_date date, asin string, brand string, product_name string, category string, current_price double, list_price double,"
          " current_rating double, review_count long, sales_rank long, fetch_id long, fetched_at timestamp")


def snapshot(weeks, asin, brand, reviews, rank, category="Kettle", product="One", fetch=1):
    return (DAY + dt.timedelta(weeks=weeks), asin, brand, product, category, 10.0, 12.0, 4.0, reviews, rank, fetch,
            dt.datetime(2025, 1, fetch))


def test_brand_traction(spark):
    rows = [snapshot(0, "A", "Vanta", 100, 5), snapshot(5, "A", "Vanta", 130, 5), snapshot(10, "A", "VANTA ", 190, 5),
            snapshot(10, "A", "VANTA ", 999, 5, fetch=0 + 1)[:8] + (170, 5, 0, dt.datetime(2024, 12, 1)),  # an older delivery
            snapshot(0, "B", "Nuvo", 50, 5), snapshot(5, "B", "Nuvo", 40, 5), snapshot(10, "B", "Nuvo", 60, 5),
            snapshot(10, "C", "Solo", 7, 5, category="Mixer"), snapshot(9, "D", "Gone", 7, 5)]
    got = {(r.category, r.brand): tuple(r)[2:] for r in brand_traction(spark.createDataFrame(rows, MARKET)).collect()}
    assert got == {("Kettle", "vanta"): (1, 60, 30, 0.75, 1.5, -0.75), ("Kettle", "nuvo"): (1, 20, -10, 0.25, -0.5, 0.75),
                   ("Mixer", "solo"): (1, 0, 0, None, None, None)}


def test_complaints_against_later_ranks(spark):
    ranks = {"A": [10, 20, 40, 40], "B": [10, 10, 5, 5], "C": [8, 8, None, 8]}
    market = [snapshot(w, a, f" {a}x", 1, r, product=f"p{a}") for a, rs in ranks.items() for w, r in enumerate(rs)]
    complaints = {"A": ["negative", "mixed", "positive"], "B": ["positive"], "C": ["negative", "positive"]}
    reviews = [(f"{a}X", f"P{a} ", DAY - dt.timedelta(days=back), s) for a, ss in complaints.items() for back, s in enumerate(ss)]
    reviews += [("AX", "PA", DAY - dt.timedelta(days=28), "negative"), ("AX", None, DAY, "negative"), ("AX", "PA", None, "negative")]
    got = {r.lag_weeks: (r.pairs, r.correlation) for r in complaint_rank_lead(
        spark.createDataFrame(reviews, "brand string, product_name string, review_date date, sentiment_label string"),
        spark.createDataFrame(market, MARKET)).collect()}

    def share(asin, week):
        days = [(7 * week + back, s) for back, s in enumerate(complaints[asin])] + ([(28 + 7 * week, "negative")] if asin == "A" else [])
        inside = [s != "positive" for d, s in days if d <= 27]
        return sum(inside) / len(inside) if inside else None

    for lag in (1, 2, 3):
        xy = [(share(a, w), math.log(rs[w + lag] / rs[w])) for a, rs in ranks.items() for w in range(4 - lag)
              if rs[w] and rs[w + lag] and share(a, w) is not None]
        mx, my = (sum(v) / len(xy) for v in zip(*xy))
        r = sum((x - mx) * (y - my) for x, y in xy) / math.sqrt(sum((x - mx) ** 2 for x, _ in xy) * sum((y - my) ** 2 for _, y in xy))
        assert got[lag] == (len(xy), pytest.approx(r))
    assert set(got) == {1, 2, 3}


def test_constant_sides_have_no_correlation(spark):
    market = [snapshot(w, a, "x", 1, 7, product=a) for a in "AB" for w in range(3)]
    reviews = [("x", "A", DAY, "negative"), ("x", "B", DAY, "positive")]
    got = complaint_rank_lead(spark.createDataFrame(reviews, "brand string, product_name string, review_date date, sentiment_label string"),
                              spark.createDataFrame(market, MARKET)).collect()
    assert sorted(tuple(r) for r in got) == [("Kettle", 1, 4, None), ("Kettle", 2, 2, None)]


def test_brand_traction_needs_no_prices_or_ranks(spark):
    rows = spark.createDataFrame([snapshot(w, "A", "Vanta", 100 + w * w, 5) for w in range(12)], MARKET)
    few = brand_traction(rows.select("snapshot_date", "asin", "brand", "category", "review_count", "fetch_id", "fetched_at"))
    assert [tuple(r) for r in few.collect()] == [("Kettle", "vanta", 1, 85, 35, 1.0, 1.0, 0.0)]
