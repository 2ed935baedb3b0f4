"""CSV folders whose files may order their columns differently.

Every file starts with a header line; columns are taken by name, so a folder
can mix files of several exports. Fields may hold commas, line breaks and
doubled quotes inside double quotes. A backslash is an ordinary character and
an empty field is null.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import stored
from .tables import MARKET_COLUMNS, REVIEW_REQUIRED_COLUMNS

_MARKET_TYPES = {"current_price": "double", "list_price": "double", "current_rating": "double",
                 "review_count": "long", "sales_rank": "long", "fetch_id": "long", "fetched_at": "timestamp"}


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a file, null if it is empty; nothing after it is fetched."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    try:
        plain = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        stream.close()


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """file, names: the column names of every file, from its first line.

    Files are opened side by side and only for that line, so large files are not read twice.
    """
    files = [r.file_path for r in spark.read.format("binaryFile").load(path).select("_metadata.file_path").collect()]
    with ThreadPoolExecutor(16) as pool:
        lines = list(pool.map(lambda file: _first_line(spark, file), files))
    first = spark.createDataFrame(pa.table({"file": pa.array(files, pa.string()), "line": pa.array(lines, pa.string())}))
    return first.where(F.col("line").isNotNull()).select("file", F.transform(F.split("line", ","), lambda x: F.regexp_replace(
        x, r'^[﻿"\s]+|["\s]+$', "")).alias("names"))


def _named_values(spark: SparkSession, path: str, headers: DataFrame) -> DataFrame:
    """file, names, values of every data row under ``path``, in file order within a file."""
    width = max((len(r.names) for r in headers.collect()), default=1)
    fields = [f"_c{i}" for i in range(width)]
    rows = (spark.read.schema(", ".join(f"{f} string" for f in fields))
            .options(header=True, multiLine=True, escape='"', enforceSchema=True).csv(path)
            .select(F.array(*fields).alias("values"), F.col("_metadata.file_path").alias("file"),
                    F.monotonically_increasing_id().alias("place")))
    return rows.join(headers, "file")


def _field(name: F.Column) -> F.Column:
    """The value under a column name; null if the field is empty or its file has no such column."""
    return F.nullif(F.get("values", F.array_position("names", name).cast("int") - 1), F.lit(""))


def read_csv_folder(spark: SparkSession, path: str, required: list[str], optional: tuple[str, ...] = ()) -> DataFrame:
    """The required and optional columns of all CSV files under ``path``, as strings.

    Fails and names the columns if any file lacks a required one; an optional
    column is null where a file does not have it. Other columns are left out.
    """
    headers = _headers(spark, path)
    absent = F.array_except(F.array(*map(F.lit, required)), "names")
    bad = headers.select("file", absent.alias("absent")).where(F.size("absent") > 0).first()
    if bad:
        raise ValueError(f"Missing required columns in {bad['file']}: {bad['absent']}")
    return _named_values(spark, path, headers).select(*(_field(F.lit(c)).alias(c) for c in [*required, *optional]))


def read_dump_csv(spark: SparkSession, path: str, candidates: dict[str, list[str]], required: list[str]) -> DataFrame:
    """Review dumps with header names of their own, one per CSV file, under common field names.

    Each field takes the first of its candidate names that a file has. Fails
    and lists the columns found if a file has none for a required field.
    ``_source`` is the file, ``_order`` the place of a row in it, and
    ``_number`` the same counted from 1, but only for files without an id column.
    """
    headers = _headers(spark, path)
    found = {f: F.get(F.array_intersect(F.array(*map(F.lit, names)), "names"), F.lit(0)) for f, names in candidates.items()}
    headers = headers.select("file", "names", *(c.alias(f) for f, c in found.items()))
    bad = headers.where(" or ".join(f"`{f}` is null" for f in required)).first()
    if bad:
        raise ValueError(f"Missing required columns {[f for f in required if bad[f] is None]} in {bad['file']}. Columns found: {bad['names']}")
    # A file with line breaks in its fields is read by one task from start to end, so places are gapless.
    rows = stored(_named_values(spark, path, headers), "csv-rows")
    start = rows.groupBy("file").agg(F.min("place").alias("start"))
    number = F.col("place") - F.col("start") + 1
    return rows.join(start, "file").select(
        F.col("file").alias("_source"), number.alias("_order"), F.when(F.col("id").isNull(), number).alias("_number"),
        *(_field(F.col(f)).alias(f) for f in candidates))


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Review files in the form of the review feed, ready for the review load."""
    reviews = read_csv_folder(spark, path, REVIEW_REQUIRED_COLUMNS, ("received_at", "source_channel"))
    return reviews.withColumn("received_at", F.col("received_at").cast("timestamp"))


def read_market_csv(spark: SparkSession, path: str) -> DataFrame:
    """Marketplace snapshot files as a typed table.

    Reading its rows fails if a ``snapshot_date`` is not a real date in the
    form yyyy-MM-dd; such a date never becomes null or another date.
    """
    raw = read_csv_folder(spark, path, MARKET_COLUMNS, ("fetch_id", "fetched_at"))
    text = F.col("snapshot_date")
    day = F.when(text.isNotNull(), F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"),
        F.raise_error(F.concat(F.lit("Invalid snapshot_date: "), text)).cast("date")))
    return raw.select(day.alias("snapshot_date"),
                      *(F.col(c).cast(_MARKET_TYPES.get(c, "string")).alias(c) for c in raw.columns[1:]))
