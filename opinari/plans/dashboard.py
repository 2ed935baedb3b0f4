"""All tables behind the dashboard, rebuilt in one run from one load.

Every run writes into a folder of its own and is published by one small commit
at the end. Readers therefore always see the tables of one finished run, and a
run that fails leaves the ones before it as they were. Folders of older runs
stay until someone who knows that nobody reads them any more removes them.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, market, reviews, risk, summary
from ..session import table_path
from ..sources.scratch import stored, temporary_tables
from ..sources.tables import read_market, read_review_feed


def _published(dashboard_dir: str) -> str:
    return f"{dashboard_dir}/published"


def read_dashboard_table(spark: SparkSession, dashboard_dir: str, name: str) -> DataFrame:
    """A table of the run that was published last."""
    run = spark.read.parquet(_published(dashboard_dir)).orderBy(F.col("published_at").desc(), "run").first()["run"]
    return spark.read.parquet(f"{dashboard_dir}/runs/{run}/{name}")


def refresh(spark: SparkSession, data_dir: str, dashboard_dir: str | None = None, categories: list[str] | None = None,
            brands: list[str] | None = None, rating_min: float = 1.0, rating_max: float = 5.0) -> DataFrame:
    """Write and publish all twenty tables; table_name, row_count of each.

    The filters apply to all review tables except the filter values themselves.
    If no review passes them, nothing is written and the result is empty.
    """
    out = dashboard_dir or table_path(spark, "dashboard")
    run = uuid.uuid4().hex
    counts: list[tuple[str, int]] = []

    def write(name: str, table: DataFrame) -> DataFrame:
        path = f"{out}/runs/{run}/{name}"
        table.write.parquet(path)
        written = spark.read.schema(table.schema).parquet(path)
        counts.append((name, written.count()))
        return written

    with temporary_tables(spark):
        clean = stored(ingest.clean_reviews(read_review_feed(spark, data_dir)), "reviews")
        chosen = ingest.facet_filter(clean, categories, brands, rating_min, rating_max)
        if chosen.isEmpty():
            warnings.warn("no review passes the filters; the dashboard tables stay as they are", stacklevel=2)
            return spark.createDataFrame([], "table_name string, row_count bigint")
        write("facet_values", reviews.facet_values(clean))
        d = write("facet_filter", chosen)
        write("review_kpis", reviews.review_kpis(d))
        write("brand_ratings", reviews.brand_ratings(d))
        write("theme_sentiment_counts", reviews.theme_sentiment_counts(d))
        write("pain_points", reviews.pain_points(d, 15))
        write("action_cards", summary.action_cards(d))
        write("summary_totals", summary.summary_totals(d))
        write("summary_risks", summary.summary_risks(d))
        write("summary_actions", summary.summary_actions(d))
        write("monthly_volume", reviews.monthly_volume(d))
        write("monthly_rating", reviews.monthly_rating(d))
        write("product_risk_dated", risk.product_risk(reviews.dated(d), "negative_or_mixed_share"))
        write("monthly_theme_trend", reviews.monthly_theme_trend(d, 6))
        write("top_risk_product", risk.top_risk_product(write("product_risk_priority", risk.product_risk_priority(d))))
        snapshots = stored(read_market(spark, data_dir), "snapshots")
        write("market_facet_values", market.facet_values(snapshots))
        monitored = write("market_monitor", market.monitor(snapshots))
        write("market_kpis", market.kpis(monitored))
        write("market_takeaways", market.takeaways(monitored))
    (spark.createDataFrame([(run,)], "run string").withColumn("published_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(_published(out)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
