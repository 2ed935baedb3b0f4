"""The two columns every corpus operator reads, under fixed names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id (long) and the text, whatever other columns the table holds.

    Rows without an id cannot be reported and are left out.
    """
    return docs.select(docs[id_column].cast("long").alias("doc_id"),
                       docs[text_column].cast("string").alias("text")).where("doc_id is not null")
