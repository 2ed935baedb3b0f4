"""Action cards and the rule-based written business summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import taxonomy as tx
from ..functions import text as tf
from . import reviews


def issue_priority(avg_rating, count) -> F.Column:
    return (F.when((avg_rating <= 2.0) & (count >= 8), F.lit("High Priority"))
            .when((avg_rating <= 2.7) & (count >= 5), F.lit("Medium Priority"))
            .otherwise(F.lit("Monitor")))


def action_cards(d: DataFrame, pool: int = 15, cards: int = 7) -> DataFrame:
    """Leading pain points with priority, owning team and recommended action."""
    pain = reviews.pain_points(d, pool).where(F.col("rank") <= cards)
    theme = F.lower(F.col("feature_tags"))
    team_rules = [(w, team) for w, team, _ in tx.DASHBOARD_ACTION_RULES]
    action_rules = [(w, action) for w, _, action in tx.DASHBOARD_ACTION_RULES]
    return pain.select(
        "rank", "category", "brand", "feature_tags",
        tf.display_theme("feature_tags").alias("display_theme"),
        "review_count", "avg_rating",
        issue_priority(F.col("avg_rating"), F.col("review_count")).alias("priority"),
        tf.first_rule(theme, team_rules).alias("team"),
        tf.first_rule(theme, action_rules).alias("action"))


def summary_totals(d: DataFrame) -> DataFrame:
    return d.agg(F.count(F.lit(1)).alias("total_reviews"), F.avg("rating").alias("avg_rating"),
                 F.count_distinct("brand").alias("brand_count"),
                 F.count_distinct("product_name").alias("product_count"),
                 F.avg(tf.is_negative_or_mixed("sentiment_label").cast("double")).alias("negative_or_mixed_share"))


def summary_risks(d: DataFrame, pool: int = 8, top: int = 5) -> DataFrame:
    pain = reviews.pain_points(d, pool).where(F.col("rank") <= top)
    theme = F.lower(F.col("feature_tags"))
    prio = F.when((F.col("avg_rating") <= 2.0) & (F.col("review_count") >= 8), F.lit("High")).otherwise(F.lit("Medium"))
    return pain.select(
        "rank", "brand", "category", "feature_tags",
        tf.display_theme("feature_tags").alias("display_theme"),
        "review_count", "avg_rating", prio.alias("priority"),
        tf.first_rule(theme, tx.SUMMARY_OWNER_RULES).alias("owner"))


def summary_actions(d: DataFrame, pool: int = 8, top: int = 5) -> DataFrame:
    risks = summary_risks(d, pool, top)
    theme = F.lower(F.col("feature_tags"))
    return risks.select("rank", "owner", "display_theme",
                        tf.first_rule(theme, tx.SUMMARY_ACTION_RULES).alias("action"))
