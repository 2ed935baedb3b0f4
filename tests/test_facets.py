"""Figures of filter selections from the written summary, against plain Python over the rows. All rows are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from opinari.operators.facets import facet_summary, selection_figures

SCHEMA = ("review_id string, brand string, product_name string, category string, rating double, review_date date,"
          " sentiment_label string")


def test_every_selection(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "r1", "r2", "r3"]), rng.choice(["Vanta", "vanta", "Nuvo"]), rng.choice([None, "One", "Two", "Three"]),
             rng.choice(["Kettle", "Mixer"]), rng.choice([1.0, 2.0, 3.0, 4.5, 5.0]),
             rng.choice([None, dt.date(2024, 1, 31), dt.date(2024, 2, 1)]), rng.choice([None, "negative", "mixed", "positive"]))
            for _ in range(150)]
    rows += rows[:20]
    chosen = defaultdict(list)
    for r in rows:
        for category in (r[3], None):
            for brand in (r[1], None):
                for month in {r[5] and r[5].replace(day=1), None}:
                    for top in (3, 5):
                        if r[4] <= top:
                            chosen[category, brand, month, top].append(r)
    got = selection_figures(facet_summary(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(got) == len(chosen)
    for g in got:
        some = chosen[tuple(g)[:4]]
        assert g.review_count == len(some)
        assert g.avg_rating == pytest.approx(sum(r[4] for r in some) / len(some))
        assert g.brand_count == len({r[1] for r in some})
        assert g.product_count == len({r[2] for r in some} - {None})
        products = defaultdict(list)
        for r in some:
            if r[2] is not None:
                products[r[1:4]].append(r)
        risks = sorted(sum(r[0] is not None for r in p) * sum(r[6] in ("negative", "mixed") for r in p) / len(p)
                       * (5 - sum(r[4] for r in p) / len(p)) for p in products.values())
        if not risks:
            assert g.high_risk_score is None
            continue
        places = [i + 1 for i, risk in enumerate(risks) if risk == pytest.approx(g.high_risk_score)]
        assert places and min(abs(i - 0.75 * len(risks)) for i in places) <= 1


def test_no_reviews(spark):
    assert selection_figures(facet_summary(spark.createDataFrame([], SCHEMA))).count() == 0
