"""Product risk: volume x negative share x rating gap, with quantile priorities."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tf
from ..sources.scratch import stored
from .ranking import dense_position

GROUP = ["brand", "product_name", "category"]


def product_risk(rows: DataFrame, share_name: str = "negative_mixed_share",
                 extra_keys: list[str] | None = None) -> DataFrame:
    """risk_score = review_count * negative-or-mixed share * (5 - mean rating) per product."""
    keys = GROUP + (extra_keys or [])
    g = (rows.where(F.col("product_name").isNotNull() & F.col("brand").isNotNull()
                    & F.col("category").isNotNull())
         .groupBy(*keys)
         .agg(F.count("review_id").alias("review_count"), F.avg("rating").alias("avg_rating"),
              F.avg(tf.is_negative_or_mixed("sentiment_label").cast("double")).alias(share_name)))
    return g.withColumn("risk_score", F.col("review_count") * F.col(share_name) * (5 - F.col("avg_rating")))


def risk_thresholds(risk: DataFrame, high: float = 0.75, medium: float = 0.40) -> DataFrame:
    """Exact linear-interpolation quantiles of risk_score, one row (q_high, q_medium).

    Scores are numbered in order over range-partitioned tasks, and only the two
    scores next to each quantile's place are looked up, so no task holds them all.
    """
    placed = dense_position(risk.select("risk_score").where("risk_score is not null"), [F.col("risk_score")], "_rank")
    n = placed.count()

    def quantile(p: float) -> Column:
        place = p * (n - 1)
        low, high_place = math.floor(place), math.ceil(place)
        at = lambda i: F.max(F.when(F.col("_rank") == i + 1, F.col("risk_score")))
        return at(low) if low == high_place else (high_place - place) * at(low) + (place - low) * at(high_place)

    wanted = {f(p * (n - 1)) + 1 for p in (high, medium) for f in (math.floor, math.ceil)}
    return placed.where(F.col("_rank").isin(*wanted)).agg(quantile(high).alias("q_high"), quantile(medium).alias("q_medium"))


def product_risk_priority(d: DataFrame, high: float = 0.75, medium: float = 0.40) -> DataFrame:
    """Risk per product with High / Medium / Monitor from the score quantiles.

    The one-row threshold table is attached by a broadcast equi-join on a
    constant key (a scalar attach; no row pairs are formed).
    """
    risk = stored(product_risk(d), "product-risk")
    th = F.broadcast(risk_thresholds(risk, high, medium))
    prio = (F.when(F.col("risk_score") >= F.col("q_high"), F.lit("High"))
            .when(F.col("risk_score") >= F.col("q_medium"), F.lit("Medium"))
            .otherwise(F.lit("Monitor")))
    attached = risk.withColumn("_one", F.lit(1)).join(th.withColumn("_one", F.lit(1)), "_one", "left")
    return attached.withColumn("priority", prio).drop("q_high", "q_medium", "_one")


def approx_risk_quantiles(d: DataFrame, accuracy: int = 10000) -> DataFrame:
    """n and approximate 0.40 / 0.75 quantiles (Greenwald-Khanna, bounded memory)."""
    risk = product_risk(d)
    return risk.agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("risk_score", F.lit(0.40), F.lit(accuracy)).alias("q40"),
                    F.percentile_approx("risk_score", F.lit(0.75), F.lit(accuracy)).alias("q75"))


def top_risk_product(priority: DataFrame) -> DataFrame:
    """The product with the greatest risk score; ties to the smallest keys."""
    return priority.orderBy(F.col("risk_score").desc_nulls_last(), *[F.col(c) for c in GROUP]).limit(1)


def monthly_product_risk(d: DataFrame) -> DataFrame:
    rows = (d.where(F.col("review_date").isNotNull())
            .withColumn("review_month", F.trunc("review_date", "month")))
    return product_risk(rows, "negative_or_mixed_share", ["review_month"])


def quality_breaks(rows: DataFrame, min_side: int = 10) -> DataFrame:
    """The date at which each product's share of complaints changed most, if it changed.

    Every review date with at least ``min_side`` reviews before it and from it
    on splits a product's reviews in two. ``gain`` is how much likelier the
    complaints become with a share of their own on either side (log-likelihood
    ratio). The greatest gain wins, and the earliest date among equal ones.
    Reviews are counted per day first, so a product costs by its days.
    """
    days = (rows.where(F.col("product_name").isNotNull() & F.col("review_date").isNotNull())
            .groupBy(*GROUP, "review_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(tf.is_negative_or_mixed("sentiment_label").cast("long")).alias("c")))
    whole = Window.partitionBy(*GROUP)
    earlier = whole.orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    sides = days.select(*GROUP, F.col("review_date").alias("break_date"),
                        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("reviews_before"),
                        F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("c_before"),
                        F.sum("n").over(whole).alias("n_all"), F.sum("c").over(whole).alias("c_all"))
    sides = (sides.withColumns({"reviews_after": F.col("n_all") - F.col("reviews_before"),
                                "c_after": F.col("c_all") - F.col("c_before")})
             .where((F.col("reviews_before") >= min_side) & (F.col("reviews_after") >= min_side)))

    def likelihood(c: str, n: str) -> Column:
        part = lambda x: F.when(x > 0, x * F.log(x / F.col(n))).otherwise(0.0)
        return part(F.col(c)) + part(F.col(n) - F.col(c))

    gains = sides.withColumn("gain", likelihood("c_before", "reviews_before") + likelihood("c_after", "reviews_after")
                             - likelihood("c_all", "n_all"))
    found = (gains.withColumn("_most", F.max("gain").over(whole))
             .where((F.col("_most") > 1e-6) & (F.col("gain") >= F.col("_most") - 1e-9)))
    values = ["break_date", "reviews_before", "reviews_after", (F.col("c_before") / F.col("reviews_before")).alias("share_before"),
              (F.col("c_after") / F.col("reviews_after")).alias("share_after"), "gain"]
    return found.groupBy(*GROUP).agg(F.min_by(F.struct(*values), "break_date").alias("_b")).select(*GROUP, "_b.*")
