"""Streaming jobs end equal to their batch counterparts, and a restart changes nothing."""

import datetime as dt
import os
import tempfile

import pytest

from opinari.plans import jobs
from opinari.streaming import jobs as stream_jobs


def rows(df, cols=None):
    return sorted(map(str, (df.select(*cols) if cols else df).collect()))


@pytest.mark.parametrize("stream_name,batch_name,table", [
    ("review_stream_monthly_volume", "monthly_volume", "review_feed"),
    ("review_stream_pain_points", "pain_points", "review_feed"),
    ("market_stream_monitor", "market_monitor", "market_snapshots"),
    ("review_stream_ingest", "review_upsert", "review_feed"),
    ("market_price_alert_stream", "market_price_alerts", "market_snapshots"),
])
def test_stream_equals_batch_and_restart_is_idempotent(spark, small_dir, stream_name, batch_name, table):
    work = tempfile.mkdtemp(prefix="stream-test-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    source = os.path.join(small_dir, f"{table}.parquet")
    first = getattr(stream_jobs, stream_name)(spark, source, out, ckpt)
    cols = first.columns
    expected = rows(getattr(jobs, batch_name)(spark, small_dir), cols)
    assert rows(first) == expected
    again = getattr(stream_jobs, stream_name)(spark, source, out, ckpt)
    assert rows(again) == expected


def test_price_alerts_follow_restated_prices_across_batches(spark):
    schema = ("snapshot_date date, asin string, brand string, product_name string, category string, "
              "current_price double, list_price double, current_rating double, review_count bigint, "
              "sales_rank bigint, source_note string, fetch_id bigint, fetched_at timestamp")

    def row(day, price, fetch, fetched_day):
        return (dt.date(2025, 1, day), "A1", "b", "p", "c", price, 100.0, 4.0, 10, 5, "n", fetch,
                dt.datetime(2025, 1, fetched_day))

    work = tempfile.mkdtemp(prefix="alert-test-")
    src = os.path.join(work, "src")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    spark.createDataFrame([row(6, 100.0, 1, 7), row(13, 80.0, 2, 14)], schema).write.mode("append").parquet(src)
    first = stream_jobs.market_price_alert_stream(spark, src, out, ckpt)
    assert [(r.snapshot_date.day, r.current_price) for r in first.collect()] == [(13, 80.0)]
    # A retry run restates the price of the 13th: the drop is gone and its alert is withdrawn.
    spark.createDataFrame([row(13, 99.0, 3, 20)], schema).write.mode("append").parquet(src)
    second = stream_jobs.market_price_alert_stream(spark, src, out, ckpt)
    assert second.count() == 0


def test_market_streams_equal_the_table_after_every_delivery(spark):
    import random
    from opinari.operators import market
    rng = random.Random(3)
    schema = ("snapshot_date date, asin string, brand string, product_name string, category string, "
              "current_price double, list_price double, current_rating double, review_count bigint, "
              "sales_rank bigint, source_note string, fetch_id bigint, fetched_at timestamp")
    work = tempfile.mkdtemp(prefix="market-stream-test-")
    src = os.path.join(work, "src")
    for delivery in range(4):
        made = [(dt.date(2025, 1, rng.randrange(1, 5 + delivery)), rng.choice("ABCDE"), "b", "p", "c",
                 rng.choice([None, 50.0, 80.0, 89.0, 100.0]), 100.0, 4.0, rng.randrange(50), 5, None, 100 * delivery + i,
                 dt.datetime(2025, 2, rng.randrange(1, 9))) for i in range(15)]
        table = spark.createDataFrame(made, schema)
        table.coalesce(1).write.mode("append").parquet(src)
        raw = spark.read.parquet(src)
        for stream, expected in ((stream_jobs.market_price_alert_stream, market.price_alerts(market.collapse(raw))),
                                 (stream_jobs.market_stream_monitor, market.monitor(raw))):
            name = stream.__name__
            got = stream(spark, src, os.path.join(work, name), os.path.join(work, name + "-progress"))
            assert rows(got, expected.columns) == rows(expected), (delivery, name)


def test_stream_fails_on_file_missing_required_column(spark):
    from pyspark.errors import StreamingQueryException
    cols = ["review_id", "product_name", "brand", "category", "rating", "price", "review_title",
            "review_text", "review_date"]
    work = tempfile.mkdtemp(prefix="stream-missing-")
    src = os.path.join(work, "src")
    good = [("R1", "p", "b", "Vacuum", "4", "9", "t", "fine product here", "2024-01-01", dt.datetime(2024, 1, 2))]
    schema = ", ".join(f"{c} string" for c in cols) + ", received_at timestamp"
    spark.createDataFrame(good, schema).write.mode("append").parquet(src)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    assert stream_jobs.review_stream_ingest(spark, src, out, ckpt).count() == 1
    # A later delivery without the brand column must stop the job, not be skipped.
    spark.createDataFrame(good, schema).drop("brand").write.mode("append").parquet(src)
    with pytest.raises((StreamingQueryException, ValueError)):
        stream_jobs.review_stream_ingest(spark, src, out, ckpt)
