"""Review load: check, type, clean and enrich a raw review feed.

The raw feed is all text. The load keeps rows with a review id and a text,
types rating, price and date (bad values become null, never NaN), and adds the
combined text, the complaint themes and a sentiment label. Every step is a
column expression, so the load is a single map-only stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tf
from ..sources.tables import REVIEW_REQUIRED_COLUMNS, require_columns

ENRICHED_COLUMNS = ["combined_text", "feature_tags", "sentiment_label"]


def type_reviews(raw: DataFrame) -> DataFrame:
    """Typed review rows: rating/price as double, review_date as date; text unchanged."""
    require_columns(raw, REVIEW_REQUIRED_COLUMNS, "review feed")
    typed = {
        "rating": tf.parse_decimal(F.col("rating").cast("string")),
        "price": tf.parse_decimal(F.col("price").cast("string")),
        "review_date": tf.parse_review_date(F.col("review_date").cast("string")),
    }
    return raw.withColumns(typed)


def enrich(df: DataFrame, keywords: dict[str, list[str]] | None = None) -> DataFrame:
    """Add combined_text, feature_tags and sentiment_label, replacing earlier ones."""
    base = df.drop(*[c for c in ENRICHED_COLUMNS if c in df.columns])
    out = base.withColumn("combined_text", tf.combined_text("review_title", "review_text"))
    # Intermediate columns are separate projections: Catalyst keeps a projection
    # whose expensive output is used several times, so the normalised text and
    # the theme hits are computed once per row instead of once per reference.
    out = out.withColumn("_norm", tf.normalize_text(F.col("combined_text")))
    out = out.withColumn("_themes", tf.theme_hits(F.col("_norm"), keywords))
    # The labels come out of a one-row generator: a later filter on a label
    # (e.g. negative-or-mixed) then stays above it instead of being pushed
    # down with the whole tagging expression inlined into the filter.
    labels = F.struct(tf.or_general(F.col("_themes")).alias("feature_tags"),
                      tf.sentiment_label(F.col("_norm"), "rating").alias("sentiment_label"))
    return out.select(*base.columns, "combined_text", F.inline_outer(F.array(labels)))


def typed_rows(raw: DataFrame) -> DataFrame:
    """Required-column check, typing and the row filter, without the text labels."""
    typed = type_reviews(raw)
    return typed.where(F.col("review_id").isNotNull() & F.col("review_text").isNotNull())


def clean_reviews(raw: DataFrame) -> DataFrame:
    """The review load: required-column check, typing, row filter, enrichment."""
    return enrich(typed_rows(raw))


def facet_filter(clean: DataFrame, categories: list[str] | None = None, brands: list[str] | None = None,
                 rating_min: float = 1.0, rating_max: float = 5.0) -> DataFrame:
    """Dashboard filter: category in C, brand in B, lo <= rating <= hi.

    With no list given every non-null value is allowed, so null category,
    brand or rating rows never pass. Values are compared exactly.
    """
    cond = F.col("rating").between(F.lit(rating_min), F.lit(rating_max))
    cond = cond & (F.col("category").isin(*categories) if categories is not None
                   else F.col("category").isNotNull())
    cond = cond & (F.col("brand").isin(*brands) if brands is not None else F.col("brand").isNotNull())
    return clean.where(cond)


def quarantine(raw: DataFrame) -> DataFrame:
    """One row per (input row, reason) for rows the load drops or repairs.

    Reasons: missing_id, missing_text, blank_text, bad_rating, bad_price,
    bad_date and repeated_row (each exact copy after the first). The copy
    count uses one grouped aggregate over all columns, so k identical rows
    give k-1 reason rows without numbering rows inside a group.
    """
    require_columns(raw, REVIEW_REQUIRED_COLUMNS, "review feed")

    def bad_value(c: str, parsed):
        s = F.col(c).cast("string")
        return s.isNotNull() & ~tf.is_blank(s) & parsed.isNull()

    checks = [
        ("missing_id", F.col("review_id").isNull(), F.lit(None).cast("string")),
        ("missing_text", F.col("review_text").isNull(), F.lit(None).cast("string")),
        ("blank_text", tf.is_blank("review_text"), F.col("review_text")),
        ("bad_rating", bad_value("rating", tf.parse_decimal(F.col("rating").cast("string"))),
         F.col("rating").cast("string")),
        ("bad_price", bad_value("price", tf.parse_decimal(F.col("price").cast("string"))),
         F.col("price").cast("string")),
        ("bad_date", bad_value("review_date", tf.parse_review_date(F.col("review_date").cast("string"))),
         F.col("review_date").cast("string")),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(name).alias("reason"), raw_value.alias("raw_value")))
                  for name, cond, raw_value in checks]),
        lambda x: x.isNotNull())
    per_row = (raw.select("review_id", "received_at", F.explode(reasons).alias("r"))
               .select("review_id", "received_at", "r.reason", "r.raw_value"))

    copies = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .select("review_id", "received_at",
                      F.explode(F.sequence(F.lit(2), F.col("n"))).alias("_k"))
              .select("review_id", "received_at", F.lit("repeated_row").alias("reason"),
                      F.lit(None).cast("string").alias("raw_value")))
    return per_row.unionByName(copies)


PROFILE_COLUMNS = ["review_id", "product_name", "brand", "category", "rating", "price",
                   "review_title", "review_text", "review_date", "source_channel"]


def data_quality(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per-column profile of the raw feed in one aggregation pass.

    Distinct counts use exact ``count(distinct)``, which Spark plans as one
    Expand + two-level aggregate for all columns together.
    """
    columns = [c for c in (columns or PROFILE_COLUMNS) if c in raw.columns]
    parsers = {
        "rating": lambda s: tf.parse_decimal(s),
        "price": lambda s: tf.parse_decimal(s),
        "review_date": lambda s: tf.parse_review_date(s),
    }
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in columns:
        s = F.col(c).cast("string")
        aggs += [
            F.sum(s.isNull().cast("long")).alias(f"{c}__nulls"),
            F.sum(tf.is_blank(s).cast("long")).alias(f"{c}__blanks"),
            (F.sum((s.isNotNull() & ~tf.is_blank(s) & parsers[c](s).isNull()).cast("long"))
             if c in parsers else F.lit(None).cast("long")).alias(f"{c}__unparseable"),
            F.count_distinct(s).alias(f"{c}__distinct"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__blanks").alias("blanks"),
                 F.col(f"{c}__unparseable").alias("unparseable"),
                 F.col(f"{c}__distinct").alias("distinct_values"))
        for c in columns])
    return (wide.select(F.col("total"), F.explode(rows).alias("p"))
            .select(F.col("p.column_name"), F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
                    F.coalesce("p.nulls", F.lit(0)).cast("long").alias("nulls"),
                    F.coalesce("p.blanks", F.lit(0)).cast("long").alias("blanks"),
                    F.col("p.unparseable").cast("long").alias("unparseable"),
                    F.col("p.distinct_values").cast("long").alias("distinct_values")))
