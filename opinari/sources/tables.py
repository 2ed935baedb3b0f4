"""Input tables: Parquet folders of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEW_REQUIRED_COLUMNS = [
    "review_id", "product_name", "brand", "category", "rating", "price",
    "review_title", "review_text", "review_date",
]

MARKET_COLUMNS = [
    "snapshot_date", "asin", "brand", "product_name", "category", "current_price",
    "list_price", "current_rating", "review_count", "sales_rank", "source_note",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``review_feed`` or ``market_snapshots``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> DataFrame:
    """Fail at plan time, naming the absent columns, before any row is read."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns in {what}: {missing}")
    return df


def clean_header(df: DataFrame) -> DataFrame:
    """Drop a byte-order mark and outer spaces from every column name."""
    names = [c.replace("﻿", "").strip() for c in df.columns]
    return df.toDF(*names)


def read_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_feed")


def read_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_snapshots")


def read_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump with clean column names and ``_order``, the place of each row in file order."""
    dump = read_table(spark, data_dir, "review_dump")
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    return clean_header(dump.select("*", place.alias("_order")))


def quoted(name: str):
    """Column reference that survives dots in the name."""
    return F.col(f"`{name}`")
