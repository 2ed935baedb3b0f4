"""Headline figures for any filter selection, from a summary written once.

The summary holds counts per product, month and rating, so it grows with the
products on sale and not with their reviews. All figures are sums over it:
selections combine without reading a review again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tf
from .risk import GROUP

HIGH_RISK = 0.75
ACCURACY = 10_000


def facet_summary(d: DataFrame) -> DataFrame:
    """Counts per product, month of the review date (null: undated) and rating."""
    return (d.groupBy(*GROUP, F.trunc("review_date", "month").alias("review_month"), "rating")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("review_id").alias("named_reviews"),
                 F.count_if(tf.is_negative_or_mixed("sentiment_label")).alias("complaints")))


def selection_figures(summary: DataFrame, max_ratings: tuple[int, ...] = (3, 5)) -> DataFrame:
    """Figures of every selection of one or all categories, brands and months, per highest rating.

    A null category, brand or month stands for all. ``high_risk_score`` is the
    score at the 0.75 quantile of the selection's product risks, within one part
    in ``ACCURACY`` of its rank; null where no review names a product.

    Counts are first added up per product, once with and once without its
    months. Only these sums are then repeated for the four ways to name or not
    name a product's category and brand.
    """
    def one_or_all(column: str) -> F.Column:
        return F.explode(F.array(F.col(column), F.lit(None)))

    limits = F.filter(F.array(*map(F.lit, max_ratings)), lambda top: F.col("rating") <= top)
    # An undated review counts under all months only.
    months = F.when(F.col("review_month").isNull(), F.array(F.col("review_month"))).otherwise(
        F.array(F.col("review_month"), F.lit(None)))
    products = (summary.withColumn("max_rating", F.explode(limits)).withColumn("review_month", F.explode(months))
                .groupBy(*GROUP, "review_month", "max_rating")
                .agg(F.sum("reviews").alias("reviews"), F.sum("named_reviews").alias("named"),
                     F.sum("complaints").alias("complaints"), F.sum(F.col("rating") * F.col("reviews")).alias("stars")))
    risk = F.col("named") * (F.col("complaints") / F.col("reviews")) * (5 - F.col("stars") / F.col("reviews"))
    rows = (products.withColumn("risk", F.when(F.col("product_name").isNotNull(), risk))
            .withColumnsRenamed({"category": "_category", "brand": "_brand"})
            .withColumn("category", one_or_all("_category")).withColumn("brand", one_or_all("_brand")))
    keys = ["category", "brand", "review_month", "max_rating"]
    # One row per name and selection first, so that no task holds the set of all names.
    names = (rows.where("product_name is not null").select(*keys, "product_name").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("product_count")))
    brands = rows.select(*keys, "_brand").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("brand_count"))
    figures = rows.groupBy(*keys).agg(
        F.sum("reviews").alias("review_count"), (F.sum("stars") / F.sum("reviews")).alias("avg_rating"),
        F.percentile_approx("risk", F.lit(HIGH_RISK), F.lit(ACCURACY)).alias("high_risk_score"))
    for other in (brands, names):
        same = [figures[k].eqNullSafe(other[k]) for k in keys]
        cond = same[0] & same[1] & same[2] & same[3]
        extra = other.columns[-1]
        figures = figures.join(other, cond, "left").select(*[figures[c] for c in figures.columns], other[extra])
    return figures.select(*keys, "review_count", "avg_rating", "brand_count",
                          F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"), "high_risk_score")
