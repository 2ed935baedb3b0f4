"""Writers: Parquet tables, CSV exports and the keyed review store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MARKER = "_opinari_output"
CSV_FILE_ROWS = 50_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def claim_output(spark: SparkSession, path: str) -> None:
    """Refuse to replace a folder this library did not write.

    Outputs carry a marker file; an existing folder without it (someone
    else's data) is never overwritten.
    """
    fs, p, jvm = _fs(spark, path)
    if fs.exists(p) and not fs.exists(jvm.org.apache.hadoop.fs.Path(p, MARKER)):
        raise ValueError(f"{path} exists and was not written by this library; choose another output path")


def mark_output(spark: SparkSession, path: str) -> None:
    fs, p, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), True).close()


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` and return it read back (cuts the lineage)."""
    spark = df.sparkSession
    claim_output(spark, path)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    mark_output(spark, path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """CSV folder with one header line; fields with separators, quotes or breaks quoted.

    A file with line breaks inside fields is read by a single task, so no file
    gets more than ``file_rows`` rows.
    """
    claim_output(df.sparkSession, path)
    _write_csv(df, path, file_rows)
    mark_output(df.sparkSession, path)


def _write_csv(df: DataFrame, path: str, file_rows: int) -> None:
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("maxRecordsPerFile", file_rows)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("quoteAll", False).option("emptyValue", "")
     .option("nullValue", "").option("lineSep", "\n")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_csv_back(spark: SparkSession, path: str) -> DataFrame:
    """A CSV folder written by ``write_csv`` read back with all-string columns."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).csv(path))


# The keyed review store is an append-only log of batches, each batch in its
# own partition folder, and a read that keeps the newest version per key.
# Re-writing a batch replaces only its own folder (dynamic partition
# overwrite), so replaying a batch after a failure changes nothing.

LOG_DIR = "log"


def append_batch(df: DataFrame, table_dir: str, batch_id: int | str) -> None:
    """Write one batch of versions into the store, replacing an earlier write of it."""
    out = (df.withColumn("created_at", F.current_timestamp())
           .withColumn("batch_id", F.lit(str(batch_id))))
    claim_output(df.sparkSession, table_dir)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{table_dir}/{LOG_DIR}"))
    mark_output(df.sparkSession, table_dir)


def current_versions(spark: SparkSession, table_dir: str, key: str, order_by: list[str],
                     columns: list[str] | None = None) -> DataFrame:
    """One row per key: the version with the greatest ``order_by`` values, with all or the given ``columns``.

    Implemented as a grouped ``max_by`` on a struct so each key is resolved with
    partial aggregation and no per-key sort.
    """
    log = spark.read.parquet(f"{table_dir}/{LOG_DIR}").drop("batch_id")
    cols = columns or [c for c in log.columns if c != key]
    order = F.struct(*[F.col(c) for c in order_by])
    win = (log.groupBy(key)
           .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_v")))
    return win.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
