"""One run writes all dashboard tables; readers only see finished runs."""

import pytest

from opinari.plans import dashboard, jobs


def test_refresh_replaces_all_tables_together(spark, small_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "dashboard")
    rows = {r.table_name: r.row_count for r in dashboard.refresh(spark, small_dir, out).collect()}
    read = lambda name: dashboard.read_dashboard_table(spark, out, name)
    assert len(rows) == 20 and all(read(name).count() == n for name, n in rows.items())
    assert rows["facet_filter"] == read("review_kpis").first()["review_count"]
    assert rows["facet_filter"] == read("brand_ratings").agg({"review_count": "sum"}).first()[0]
    for name in ("facet_values", "review_kpis", "product_risk_priority", "market_monitor", "action_cards", "market_takeaways"):
        single = getattr(jobs, name)(spark, small_dir)
        assert read(name).columns == single.columns
        assert sorted(map(str, read(name).collect())) == sorted(map(str, single.collect()))

    monkeypatch.setattr(dashboard.market, "kpis", lambda _: 1 / 0)  # a run that fails near its end
    with pytest.raises(ZeroDivisionError):
        dashboard.refresh(spark, small_dir, out, brands=["Vantrix"])
    monkeypatch.undo()
    assert read("facet_filter").count() == rows["facet_filter"]
    one = {r.table_name: r.row_count for r in dashboard.refresh(spark, small_dir, out, brands=["Vantrix"]).collect()}
    assert read("facet_filter").count() == one["facet_filter"] < rows["facet_filter"]
    assert one["facet_values"] == rows["facet_values"] and one["market_monitor"] == rows["market_monitor"]


def test_no_review_passes(spark, small_dir, tmp_path):
    with pytest.warns(UserWarning, match="no review passes"):
        assert dashboard.refresh(spark, small_dir, str(tmp_path / "d"), brands=["no such brand"]).count() == 0
    assert not (tmp_path / "d").exists()


def test_missing_column_is_named(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/review_feed.parquet").drop("price").write.parquet(f"{tmp_path}/in/review_feed.parquet")
    with pytest.raises(ValueError, match="price"):
        dashboard.refresh(spark, f"{tmp_path}/in", str(tmp_path / "d"))
