"""Aggregates over clean reviews: KPIs, theme counts, pain points and trends.

Inputs are clean reviews (``ingest.clean_reviews``), usually after the default
facet filter. Each function is one declarative plan; grouping keys that may be
null are filtered first, so a missing key never forms a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tf



def neg_mixed() -> F.Column:
    """True when the sentiment label is negative or mixed (null counts as false)."""
    return tf.is_negative_or_mixed("sentiment_label")


def top_n_ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition keeps
    its own n best rows and only those reach the final merge, so the global
    ranking never gathers the whole input in one task.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def facet_values(clean: DataFrame) -> DataFrame:
    """Distinct non-null category and brand values offered by the filters."""
    vals = clean.select(F.explode(F.array(
        F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
        F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("value")))).alias("f"))
    return (vals.select("f.facet", "f.value").where(F.col("value").isNotNull())
            .distinct().orderBy("facet", "value"))


def review_kpis(d: DataFrame) -> DataFrame:
    """Rows, mean rating, distinct brands and distinct product names."""
    return d.agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"),
                 F.count_distinct("brand").alias("brand_count"),
                 F.count_distinct("product_name").alias("product_count"))


def approx_review_kpis(d: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``review_kpis`` with HyperLogLog++ distinct counts (one pass, no Expand)."""
    return d.agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"),
                 F.approx_count_distinct("brand", rsd).alias("brand_count"),
                 F.approx_count_distinct("product_name", rsd).alias("product_count"))


def brand_ratings(d: DataFrame) -> DataFrame:
    return (d.where(F.col("brand").isNotNull()).groupBy("brand")
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count")))


def explode_themes(d: DataFrame) -> DataFrame:
    """One row per (review, theme); the theme replaces feature_tags."""
    return (d.withColumn("feature_tags", tf.explode_items("feature_tags"))
            .where(F.col("feature_tags").isNotNull()))


def theme_sentiment_counts(d: DataFrame) -> DataFrame:
    return (explode_themes(d)
            .where(F.col("category").isNotNull() & F.col("brand").isNotNull()
                   & F.col("sentiment_label").isNotNull())
            .groupBy("category", "brand", "feature_tags", "sentiment_label")
            .agg(F.count(F.lit(1)).alias("review_count")))


def pain_point_groups(d: DataFrame) -> DataFrame:
    """Negative-or-mixed (category, brand, theme) groups with count and mean rating."""
    return (explode_themes(d.where(neg_mixed()))
            .where(F.col("category").isNotNull() & F.col("brand").isNotNull())
            .groupBy("category", "brand", "feature_tags")
            .agg(F.count("review_id").alias("review_count"), F.avg("rating").alias("avg_rating")))


def pain_points(d: DataFrame, top_n: int = 10) -> DataFrame:
    """Top-N pain points by count desc, mean rating asc, then the group keys.

    The groups are pre-aggregated (partial then final hash aggregate) and the
    ranking is a partial top-N per partition followed by a final merge.
    """
    order = [F.col("review_count").desc(), F.col("avg_rating").asc_nulls_last(),
             F.col("category"), F.col("brand"), F.col("feature_tags")]
    return (top_n_ranked(pain_point_groups(d), order, top_n)
            .select("rank", "category", "brand", "feature_tags", "review_count", "avg_rating"))


def dated(d: DataFrame) -> DataFrame:
    """Rows with a review date and their month (first day)."""
    return (d.where(F.col("review_date").isNotNull())
            .withColumn("review_month", F.trunc("review_date", "month")))


def theme_totals(dd: DataFrame) -> DataFrame:
    return explode_themes(dd).groupBy("feature_tags").agg(F.count(F.lit(1)).alias("mentions"))


def theme_totals_top(d: DataFrame, k: int = 6) -> DataFrame:
    order = [F.col("mentions").desc(), F.col("feature_tags")]
    return top_n_ranked(theme_totals(dated(d)), order, k).select("rank", "feature_tags", "mentions")


def monthly_theme_trend(d: DataFrame, k: int = 6) -> DataFrame:
    """Monthly mentions restricted to the top-k themes.

    One pass over the reviews: the (month, theme) counts are aggregated first,
    the theme totals come from that small aggregate, and the top-k themes
    (k rows, broadcast) restrict it with a left semi join.
    """
    monthly = (explode_themes(dated(d)).groupBy("review_month", "feature_tags")
               .agg(F.count(F.lit(1)).alias("mentions")))
    totals = monthly.groupBy("feature_tags").agg(F.sum("mentions").alias("mentions"))
    top = top_n_ranked(totals, [F.col("mentions").desc(), F.col("feature_tags")], k).select("feature_tags")
    return monthly.join(F.broadcast(top), "feature_tags", "left_semi").select(
        "review_month", "feature_tags", "mentions")


def monthly_volume(d: DataFrame) -> DataFrame:
    return (dated(d).where(F.col("category").isNotNull()).groupBy("review_month", "category")
            .agg(F.count(F.lit(1)).alias("review_count")))


def monthly_rating(d: DataFrame) -> DataFrame:
    return (dated(d).where(F.col("category").isNotNull()).groupBy("review_month", "category")
            .agg(F.avg("rating").alias("avg_rating")))


def brand_comparison(d: DataFrame) -> DataFrame:
    g = (d.where(F.col("category").isNotNull() & F.col("brand").isNotNull())
         .groupBy("category", "brand")
         .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"),
              F.avg(neg_mixed().cast("double")).alias("negative_or_mixed_share")))
    w = Window.partitionBy("category").orderBy(F.col("avg_rating").desc_nulls_last(),
                                               F.col("review_count").desc(), F.col("brand"))
    return g.withColumn("rank_in_category", F.row_number().over(w))


def theme_cooccurrence(d: DataFrame) -> DataFrame:
    """Unordered pairs of distinct themes on the same review (general never pairs)."""
    sorted_tags = F.array_sort(F.array_distinct(F.filter("feature_tags", lambda t: t != "general")))
    tags = F.col("_tags")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(tags) - 1, F.lit(1))),
        lambda i: F.transform(
            F.slice(tags, i + 1, F.greatest(F.size(tags) - i, F.lit(1))),
            lambda b: F.struct(F.element_at(tags, i).alias("a"), b.alias("b")))))
    return (d.select(sorted_tags.alias("_tags"), neg_mixed().alias("nm"))
            .select(F.when(F.size(tags) > 1, pairs).alias("p"), "nm")
            .select(tf.explode_items("p").alias("p"), "nm")
            .where(F.col("p").isNotNull() & F.col("p.b").isNotNull())
            .groupBy(F.col("p.a").alias("theme_a"), F.col("p.b").alias("theme_b"))
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.sum(F.col("nm").cast("long")).alias("negative_or_mixed_count")))


def brand_theme_share(d: DataFrame) -> DataFrame:
    """Per (brand, theme): mentioning rows, brand rows, share and negative share.

    Brand totals come from the same exploded rows' group sizes via a join of
    two aggregates keyed by brand, both small after partial aggregation.
    """
    b = d.where(F.col("brand").isNotNull())
    per_theme = (b.select("brand", tf.explode_items(F.array_distinct("feature_tags")).alias("feature_tags"),
                          neg_mixed().alias("nm"))
                 .where(F.col("feature_tags").isNotNull())
                 .groupBy("brand", "feature_tags")
                 .agg(F.count(F.lit(1)).alias("mentions"), F.avg(F.col("nm").cast("double")).alias("negative_share")))
    totals = b.groupBy("brand").agg(F.count(F.lit(1)).alias("brand_reviews"))
    return (per_theme.join(totals, "brand")
            .select("brand", "feature_tags", "mentions", "brand_reviews",
                    (F.col("mentions") / F.col("brand_reviews")).alias("share"), "negative_share"))


def week_start(c) -> F.Column:
    """Monday on or before the date."""
    return F.date_trunc("week", c).cast("date")


def late_review_report(clean: DataFrame, late_days: int = 30) -> DataFrame:
    rows = (clean.where(F.col("review_date").isNotNull())
            .withColumn("lag_days", F.datediff(tf.utc_date("received_at"), F.col("review_date")))
            .withColumn("received_month", F.trunc(tf.utc_date("received_at"), "month")))
    return (rows.groupBy("received_month")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum((F.col("lag_days") > late_days).cast("long")).alias("late_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.avg("lag_days").alias("avg_lag_days")))


def theme_spike_weeks(d: DataFrame, min_mentions: int = 20, factor: float = 2.0,
                      lookback_weeks: int = 4) -> DataFrame:
    """Weeks where a theme's negative/mixed mentions reach ``factor`` x its trailing mean.

    The trailing mean counts weeks without mentions as 0: it is the sum over a
    date range window (the preceding 28 days of week starts) divided by the
    fixed number of weeks, so missing weeks need no generated calendar rows.
    """
    weekly = (explode_themes(d.where(F.col("review_date").isNotNull() & neg_mixed()))
              .withColumn("week", week_start(F.col("review_date")))
              .groupBy("feature_tags", "week").agg(F.count(F.lit(1)).alias("mentions")))
    day = F.unix_date(F.col("week"))
    w = (Window.partitionBy("feature_tags").orderBy(day)
         .rangeBetween(-7 * lookback_weeks, -1))
    out = weekly.withColumn("baseline", F.coalesce(F.sum("mentions").over(w), F.lit(0)) / float(lookback_weeks))
    return (out.where((F.col("mentions") >= min_mentions) & (F.col("mentions") >= factor * F.col("baseline")))
            .select("feature_tags", "week", "mentions", F.col("baseline").cast("double")))


def rolling_review_velocity(d: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly reviews per product and the trailing total of this and the previous weeks."""
    weekly = (d.where(F.col("review_date").isNotNull() & F.col("product_name").isNotNull()
                      & F.col("brand").isNotNull())
              .withColumn("week", week_start(F.col("review_date")))
              .groupBy("brand", "product_name", "week").agg(F.count(F.lit(1)).alias("reviews")))
    w = (Window.partitionBy("brand", "product_name").orderBy(F.unix_date(F.col("week")))
         .rangeBetween(-7 * (weeks - 1), 0))
    return weekly.withColumn("trailing_4w", F.sum("reviews").over(w))


def syndicated_review_groups(clean: DataFrame) -> DataFrame:
    """(product, text) groups posted under two or more review ids."""
    return (clean.where(F.col("product_name").isNotNull())
            .groupBy("product_name", "review_text")
            .agg(F.count_distinct("review_id").alias("copies"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"), F.min("received_at").alias("first_received"))
            .where(F.col("copies") >= 2))


def review_context_lines(d: DataFrame, max_reviews: int = 20) -> DataFrame:
    """The first reviews by review_id as one formatted context line each."""
    top = top_n_ranked(d, [F.col("review_id"), F.col("received_at")] if "received_at" in d.columns
                       else [F.col("review_id")], max_reviews)
    line = F.concat(
        F.lit("Review ID: "), F.col("review_id"), F.lit(" | Brand: "), F.coalesce("brand", F.lit("nan")),
        F.lit(" | Product: "), F.coalesce("product_name", F.lit("nan")),
        F.lit(" | Rating: "), tf.format_double("rating"),
        F.lit(" | Text: "), F.coalesce("review_text", F.lit("nan")))
    return top.select("rank", "review_id", line.alias("line"))
