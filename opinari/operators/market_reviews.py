"""Reviews and marketplace snapshots read together: who gains reviews, and whether complaints foretell worse ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tf
from ..sources.scratch import stored
from . import market

WINDOW_DAYS = 28
LAG_WEEKS = 8


def _plain(column: str) -> Column:
    return F.lower(F.trim(column))


def brand_traction(raw: DataFrame) -> DataFrame:
    """Each brand's share of its category's new marketplace reviews, now and one period earlier.

    New reviews are counted against the last snapshot at least thirty days
    older; the period before ends at that snapshot. Shares are null where a
    category gained no reviews. Each listing's snapshots are sorted once, with
    no other columns than these figures need.
    """
    slim = raw.select(*market.KEY, "category", _plain("brand").alias("brand"), "review_count", "fetched_at", "fetch_id")
    month_ago = market.days_earlier(30)
    base = lambda name: F.when(F.col("asin").isNotNull(), F.last(name).over(month_ago))
    changes = (market.collapse(slim).withColumn("review_count_change", F.col("review_count") - base("review_count"))
               .withColumn("previous", base("review_count_change")))
    latest = F.broadcast(raw.agg(F.max("snapshot_date").alias("snapshot_date")))
    listings = changes.join(latest, "snapshot_date", "left_semi")
    total = lambda name: F.sum(F.coalesce(name, F.lit(0)))
    brands = listings.groupBy("category", "brand").agg(
        F.count(F.lit(1)).alias("listings"), total("review_count_change").alias("new_reviews"), total("previous").alias("previous_reviews"))
    of_category = Window.partitionBy("category")
    share = lambda name: F.when(F.sum(name).over(of_category) > 0, F.col(name) / F.sum(name).over(of_category))
    shares = brands.withColumns({"share": share("new_reviews"), "previous_share": share("previous_reviews")})
    return shares.withColumn("share_change", F.col("share") - F.col("previous_share"))


def complaint_shares(reviews: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Ranked snapshots with the share of complaints among the product's reviews of the last four weeks.

    Reviews are first counted per product and day. Days and snapshots of a
    product then pass through one sliding window, so no pairs are formed.
    """
    daily = (reviews.where("review_date is not null and product_name is not null")
             .groupBy(_plain("brand").alias("_brand"), _plain("product_name").alias("_product"), F.col("review_date").alias("snapshot_date"))
             .agg(F.count(F.lit(1)).alias("_reviews"), F.count_if(tf.is_negative_or_mixed("sentiment_label")).alias("_complaints")))
    ranked = snapshots.where("sales_rank > 0").select(
        "asin", "category", "sales_rank", "snapshot_date", _plain("brand").alias("_brand"), _plain("product_name").alias("_product"))
    recent = (Window.partitionBy("_brand", "_product").orderBy(F.unix_date("snapshot_date")).rangeBetween(1 - WINDOW_DAYS, 0))
    both = ranked.unionByName(daily, allowMissingColumns=True).withColumns(
        {"reviews": F.sum("_reviews").over(recent), "complaints": F.sum("_complaints").over(recent)})
    return (both.where("asin is not null and reviews > 0")
            .select("asin", "category", "snapshot_date", "sales_rank", (F.col("complaints") / F.col("reviews")).alias("complaint_share")))


def complaint_rank_lead(reviews: DataFrame, raw: DataFrame, weeks: int = LAG_WEEKS) -> DataFrame:
    """Per category and lag in weeks, how complaint shares go with later changes of the sales rank.

    ``rank_change`` is the log ratio of the ranks; a positive correlation means
    that complaints come before worse ranks. It is null if either side never varies.
    """
    snapshots = stored(market.collapse(raw).select("asin", "snapshot_date", "category", "brand", "product_name", "sales_rank")
                       .where("sales_rank > 0"), "ranked")
    shares = complaint_shares(reviews, snapshots).withColumn("lag_weeks", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    later = snapshots.select("asin", F.col("snapshot_date").alias("_later"), F.col("sales_rank").alias("_later_rank"))
    pairs = (shares.withColumn("_later", F.expr("date_add(snapshot_date, 7 * lag_weeks)")).join(later, ["asin", "_later"])
             .withColumn("rank_change", F.log(F.col("_later_rank") / F.col("sales_rank"))))
    varies = (F.min("complaint_share") < F.max("complaint_share")) & (F.min("rank_change") < F.max("rank_change"))
    return (pairs.groupBy("category", "lag_weeks")
            .agg(F.count(F.lit(1)).alias("pairs"), varies.alias("_varies"), F.covar_pop("complaint_share", "rank_change").alias("_together"),
                 F.stddev_pop("complaint_share").alias("_x"), F.stddev_pop("rank_change").alias("_y"))
            .select("category", "lag_weeks", "pairs",
                    F.when(F.col("_varies"), F.try_divide("_together", F.col("_x") * F.col("_y"))).alias("correlation")))
