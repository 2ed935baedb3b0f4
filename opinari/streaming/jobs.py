"""Structured Streaming jobs: reviews and snapshots processed as they arrive.

Each job reads a folder (or file) of Parquet as a stream, keeps its progress in
a checkpoint location and writes results with ``foreachBatch`` in an
idempotent way (a batch writes its own partition, so a batch replayed after a
failure overwrites itself). ``Trigger.availableNow`` processes what is there
and stops; without it the same job runs continuously.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import ingest, market, reviews
from ..sources import sinks
from ..sources.tables import REVIEW_REQUIRED_COLUMNS, require_columns

UPSERT_COLUMNS = ["review_id", "product_name", "brand", "category", "rating", "price", "review_title",
                  "review_text", "review_date", "received_at", "source_channel", "feature_tags",
                  "sentiment_label"]


def _stream(spark: SparkSession, source: str, required: list[str] | None = None,
            files_per_batch: int | None = None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    if required:
        missing = [c for c in required if c not in schema.fieldNames()]
        if missing:
            raise ValueError(f"Missing required columns in stream source: {missing}")
    reader = spark.readStream.schema(schema)
    path = source.rstrip("/")
    if os.path.isfile(path):
        # The file source watches folders: watch the file's folder for that name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def upsert_rows(clean: DataFrame) -> DataFrame:
    """The keyed-store columns; an absent optional source_channel becomes null."""
    cols = [F.col(c) if c in clean.columns else F.lit(None).cast("string").alias(c) for c in UPSERT_COLUMNS]
    return clean.select(*cols)


def check_files(batch: DataFrame, required: list[str]) -> None:
    """Fail the batch if any file it read lacks a required column.

    The stream reads with one fixed schema, which would silently fill a
    missing column with nulls; each new file's own footer schema is checked
    instead (metadata only, one small read per file of the batch).
    """
    spark = batch.sparkSession
    files = [r[0] for r in batch.select(F.input_file_name()).distinct().collect() if r[0]]
    for f in files:
        names = spark.read.parquet(f).schema.fieldNames()
        missing = [c for c in required if c not in names]
        if missing:
            raise ValueError(f"Missing required columns {missing} in {f}")


def _run(df: DataFrame, fn, checkpoint: str, mode: str = "append", available_now: bool = True,
         outputs: tuple[str, ...] = ()) -> None:
    for path in outputs:
        sinks.claim_output(df.sparkSession, path)
        sinks.mark_output(df.sparkSession, path)
    w = df.writeStream.foreachBatch(fn).outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if available_now:
        q.awaitTermination()


def review_stream_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                         available_now: bool = True) -> DataFrame:
    """Clean, enrich and upsert arriving reviews into the keyed store; returns the current table."""
    stream = _stream(spark, source, REVIEW_REQUIRED_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        check_files(batch, REVIEW_REQUIRED_COLUMNS)
        rows = upsert_rows(ingest.clean_reviews(require_columns(batch, REVIEW_REQUIRED_COLUMNS)))
        sinks.append_batch(rows, table_dir, batch_id)

    _run(stream, upsert, checkpoint, "append", available_now, (table_dir,))
    return sinks.current_versions(spark, table_dir, "review_id", ["received_at"]).select(*UPSERT_COLUMNS)


def review_stream_monthly_volume(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                                 lateness_days: int = 550, available_now: bool = True) -> DataFrame:
    """Monthly counts per category; rows up to ``lateness_days`` behind the newest review date count.

    State is kept by month start, which lies up to 30 days before a review's
    date, so a month stays open that much longer.

    The aggregation state is kept per (month, category) and dropped once the
    watermark passes; each batch writes the counts it updated, and the table
    is the last written count per key.
    """
    stream = _stream(spark, source, REVIEW_REQUIRED_COLUMNS)
    d = reviews.dated(ingest.facet_filter(ingest.typed_rows(stream)))
    counts = (d.where(F.col("category").isNotNull())
              .withColumn("event_time", F.col("review_month").cast("timestamp"))
              .withWatermark("event_time", f"{lateness_days + 31} days")
              .groupBy("event_time", "category").agg(F.count(F.lit(1)).alias("review_count")))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch.withColumn("_batch", F.lit(batch_id)), table_dir, batch_id)

    _run(counts, write, checkpoint, "update", available_now, (table_dir,))
    log = spark.read.parquet(f"{table_dir}/{sinks.LOG_DIR}")
    return (log.groupBy("event_time", "category").agg(F.max_by("review_count", "_batch").alias("review_count"))
            .select(F.to_date("event_time").alias("review_month"), "category", "review_count"))


def review_stream_pain_points(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                              top_n: int = 10, available_now: bool = True) -> DataFrame:
    """Pain-point groups kept in streaming state; the top-N ranking is rewritten after each batch."""
    stream = _stream(spark, source, REVIEW_REQUIRED_COLUMNS)
    groups = reviews.pain_point_groups(ingest.facet_filter(ingest.clean_reviews(stream)))

    def rank(batch: DataFrame, batch_id: int) -> None:
        order = [F.col("review_count").desc(), F.col("avg_rating").asc_nulls_last(),
                 F.col("category"), F.col("brand"), F.col("feature_tags")]
        ranked = reviews.top_n_ranked(batch, order, top_n).select(
            "rank", "category", "brand", "feature_tags", "review_count", "avg_rating")
        ranked.write.mode("overwrite").parquet(f"{table_dir}/ranking")

    _run(groups, rank, checkpoint, "complete", available_now, (table_dir,))
    return spark.read.parquet(f"{table_dir}/ranking")


def market_stream_monitor(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                          available_now: bool = True) -> DataFrame:
    """The latest snapshot with market strength, kept up to date as deliveries arrive.

    Streaming state holds two things per listing: its newest snapshot and the
    review count of its first one, each as last delivered. Every batch merges
    the listings it brings into a table of one row per listing and rewrites
    the latest-snapshot table from it; older deliveries are never read again.
    The merged table alternates between two folders, so a batch replayed after
    a failure starts from the same rows.
    """
    stream = _stream(spark, source, ["asin", "snapshot_date", "fetched_at", "fetch_id"])
    date = F.col("snapshot_date")
    listings = stream.groupBy("asin").agg(
        F.max_by(F.struct(*[c for c in stream.columns if c != "asin"]), F.struct(date, "fetched_at", "fetch_id")).alias("newest"),
        F.max_by("review_count", F.struct(date.isNull(), -F.unix_date(date), "fetched_at", "fetch_id")).alias("first_count"))

    schema = listings.withColumn("_batch", F.lit(0)).schema
    latest_dir = f"{table_dir}/latest"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        before, after = f"{table_dir}/listings-{(batch_id + 1) % 2}", f"{table_dir}/listings-{batch_id % 2}"
        rows = batch.withColumn("_batch", F.lit(batch_id))
        if batch_id > 0:
            rows = rows.unionByName(spark.read.schema(schema).parquet(before))
        last = F.max_by(F.struct("newest", "first_count", "_batch"), "_batch").alias("last")
        rows.groupBy("asin").agg(last).select("asin", "last.*").write.mode("overwrite").parquet(after)
        current = spark.read.schema(schema).parquet(after).select("asin", "newest.*", "first_count").withColumns({
            "price_change_30d": F.col("current_price") - F.col("list_price"),
            "review_count_change_30d": F.col("review_count") - F.col("first_count")})
        market.scored(market.latest_date_rows(current)).write.mode("overwrite").parquet(latest_dir)

    _run(listings, refresh, checkpoint, "update", available_now, (table_dir,))
    return spark.read.parquet(latest_dir).orderBy(F.col("market_strength_score").desc_nulls_last(), "asin")


NEVER = -(1 << 62)  # before any real fetch
_PRICE_STATE = "day array<int>, fetched_at array<long>, fetch_id array<long>, price array<double>"
_ALERTS = "asin string, day array<int>, previous_day array<int>, previous_price array<double>, current_price array<double>"


def _alerts_of_listing(drop: float) -> Callable:
    """Keep one listing's newest price per day as state; return all alerts that hold now."""
    columns = ["day", "fetched_at", "fetch_id", "price"]

    def update(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = pd.DataFrame(dict(zip(columns, state.get))) if state.exists else pd.DataFrame(columns=columns)
        rows = pd.concat([f for f in (known, *(a[columns] for a in arrived)) if len(f)])
        rows = rows.sort_values(columns[:3], na_position="first").drop_duplicates("day", keep="last")
        rows["price"] = rows["price"].astype(float)
        state.update(tuple([None if pd.isna(v) else v for v in rows[c].tolist()] for c in columns))
        before = rows.shift(1)
        fell = rows["price"] <= (1 - drop) * before["price"]
        now, before = rows[fell], before[fell]
        yield pd.DataFrame({"asin": [key[0]], "day": [now["day"].astype(int).tolist()],
                            "previous_day": [before["day"].astype(int).tolist()],
                            "previous_price": [before["price"].tolist()], "current_price": [now["price"].tolist()]})
    return update


def market_price_alert_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                              drop: float = 0.10, available_now: bool = True) -> DataFrame:
    """Price-drop alerts maintained incrementally as snapshot deliveries arrive.

    Spark keeps the newest price per day of every listing as keyed state, so a
    batch costs by the listings in it and not by what was delivered before.
    For each of them the batch writes the alerts that hold now: a restated
    price withdraws or replaces its alert, and a replayed batch writes the
    same rows again. Rows without a snapshot date are left out.
    """
    stream = _stream(spark, source, ["asin", "snapshot_date", "fetched_at", "fetch_id"])
    prices = stream.where("snapshot_date is not null").select(
        "asin", F.unix_date("snapshot_date").alias("day"),
        F.coalesce(F.unix_micros("fetched_at"), F.lit(NEVER)).alias("fetched_at"),
        F.coalesce(F.col("fetch_id").cast("long"), F.lit(NEVER)).alias("fetch_id"),
        F.col("current_price").cast("double").alias("price"))
    alerts = prices.groupBy("asin").applyInPandasWithState(
        _alerts_of_listing(drop), _ALERTS, _PRICE_STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch.withColumn("_batch", F.lit(batch_id)), table_dir, batch_id)

    _run(alerts, write, checkpoint, "update", available_now, (table_dir,))
    log = spark.read.schema(_ALERTS + ", _batch int").parquet(f"{table_dir}/{sinks.LOG_DIR}")
    held = F.arrays_zip("day", "previous_day", "previous_price", "current_price")
    return (log.groupBy("asin").agg(F.max_by(held, "_batch").alias("held")).select("asin", F.inline("held"))
            .select("asin", F.date_from_unix_date("day").alias("snapshot_date"),
                    F.date_from_unix_date("previous_day").alias("previous_date"), "previous_price", "current_price",
                    (1 - F.col("current_price") / F.col("previous_price")).alias("drop_pct")))
