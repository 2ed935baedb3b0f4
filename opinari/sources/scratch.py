"""Intermediate tables in the folder that the driver and all executors share.

A written table cuts the lineage: if an executor is lost later, tasks read the
table again and nothing before it runs twice. A table read back also gives a
join plain inputs on both sides, so Spark can split a skewed key at run time
(it cannot when one side comes straight out of an aggregate).

A job that needs its tables only on the way to a result opens ``temporary_tables``:
the result is kept, everything else written inside is deleted at the end, so
long chains of jobs do not fill the shared disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder; no two calls return the same one."""
    path = f"{shared_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"
    if _written.get() is not None:
        _written.get().append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return it read back."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch folders made inside the block when it ends.

    The block gets a function like ``stored`` for what must outlive it. Data
    frames that read other tables of the block cannot be used afterwards.
    """
    outer, made = _written.get(), []
    token = _written.set(made)

    def keep(df: DataFrame, name: str) -> DataFrame:
        _written.set(outer)
        try:
            return stored(df, name)
        finally:
            _written.set(made)

    try:
        yield keep
    finally:
        _written.reset(token)
        _delete(spark, made)
