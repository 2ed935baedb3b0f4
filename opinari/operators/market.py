"""Marketplace snapshots: collapse re-deliveries, derive changes, score the latest date.

A snapshot feed delivers one row per (asin, snapshot_date) per fetch run, with
retries and late rows. ``collapse`` keeps the newest delivery per key with a
grouped ``max_by`` (partial aggregation, no per-key sort). Per-product windows
are bounded by the number of weeks a product is listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions import text as tf
from .ranking import dense_position

KEY = ["asin", "snapshot_date"]
VALUE_COLUMNS = ["current_price", "list_price", "current_rating", "review_count", "sales_rank"]


def collapse(raw: DataFrame) -> DataFrame:
    """One row per (asin, snapshot_date): latest fetched_at, ties to the larger fetch_id."""
    cols = [c for c in raw.columns if c not in KEY]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("fetched_at", "fetch_id"))
    return (raw.groupBy(*KEY).agg(newest.alias("_r"))
            .select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def with_changes(m: DataFrame) -> DataFrame:
    """Add price change versus list price and review growth since the first snapshot."""
    first = Window.partitionBy("asin").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumns({
        "price_change_30d": F.col("current_price") - F.col("list_price"),
        "review_count_change_30d": F.col("review_count") - F.first("review_count").over(first),
    })


def latest_date_rows(m: DataFrame) -> DataFrame:
    """Rows on the greatest snapshot_date of the whole table (scalar broadcast attach)."""
    latest = F.broadcast(m.agg(F.max("snapshot_date").alias("snapshot_date")))
    return m.join(latest, "snapshot_date", "left_semi")


def strength_score() -> F.Column:
    return F.round(F.col("current_rating") * 20 + F.col("review_count_change_30d") / 100
                   - F.col("sales_rank") / 5, 2)


MONITOR_COLUMNS = ["asin", "brand", "product_name", "category", "current_price", "list_price",
                   "current_rating", "review_count", "sales_rank", "price_change_30d",
                   "review_count_change_30d", "market_strength_score"]


def monitor(raw: DataFrame, categories: list[str] | None = None, brands: list[str] | None = None) -> DataFrame:
    """Latest snapshot with facets and market strength, ordered by score desc then asin."""
    return scored(latest_date_rows(with_changes(collapse(raw))), categories, brands)


def scored(latest: DataFrame, categories: list[str] | None = None, brands: list[str] | None = None) -> DataFrame:
    """Market strength of the listings of one snapshot, restricted to the facets, best first."""
    cond = (F.col("category").isin(*categories) if categories is not None else F.col("category").isNotNull())
    cond = cond & (F.col("brand").isin(*brands) if brands is not None else F.col("brand").isNotNull())
    return (latest.where(cond).withColumn("market_strength_score", strength_score()).select(*MONITOR_COLUMNS)
            .orderBy(F.col("market_strength_score").desc_nulls_last(), F.col("asin")))


def kpis(mon: DataFrame) -> DataFrame:
    return mon.agg(F.count(F.lit(1)).alias("monitored_products"),
                   F.avg("current_rating").alias("avg_rating"),
                   F.sum("review_count").alias("total_reviews"),
                   F.avg("price_change_30d").alias("avg_price_change"))


def takeaways(mon: DataFrame) -> DataFrame:
    """Strongest product, fastest review growth, largest price drop (ties to smallest asin)."""
    label = F.concat(F.col("brand"), F.lit(" "), F.col("product_name"))
    kinds = [("strongest", "market_strength_score", True),
             ("fastest_growth", "review_count_change_30d", True),
             ("largest_price_drop", "price_change_30d", False)]
    aggs = []
    for kind, measure, largest in kinds:
        # min_by over (signed measure, asin): the best measure wins and, among
        # equal measures, the smallest asin; a null measure gives a null
        # ordering, which min_by skips.
        rec = F.struct(F.lit(kind).alias("kind"), F.col("asin"), label.alias("label"),
                       F.col(measure).cast("double").alias("value"))
        signed = -F.col(measure) if largest else F.col(measure)
        order = F.when(F.col(measure).isNotNull(), F.struct(signed.alias("m"), F.col("asin")))
        aggs.append(F.min_by(rec, order).alias(kind))
    rows = mon.agg(*aggs)
    return (rows.select(F.explode(F.array(*[F.col(k) for k, _, _ in kinds])).alias("r"))
            .where(F.col("r").isNotNull()).select("r.kind", "r.asin", "r.label", "r.value"))


def days_earlier(days: int) -> WindowSpec:
    """All snapshots of a listing that are at least ``days`` older than the row."""
    return (Window.partitionBy("asin").orderBy(F.unix_date(F.col("snapshot_date")))
            .rangeBetween(Window.unboundedPreceding, -days))


def asof_changes(raw: DataFrame, days: int = 30) -> DataFrame:
    """Changes against the last snapshot at least ``days`` earlier (range-frame as-of lookup)."""
    m = collapse(raw)
    base = F.last(F.struct("snapshot_date", *VALUE_COLUMNS)).over(days_earlier(days))
    b = m.withColumn("_b", base)
    return b.select(
        "asin", "snapshot_date", F.col("_b.snapshot_date").alias("base_date"),
        (F.col("current_price") - F.col("_b.current_price")).alias("price_change"),
        (F.col("current_rating") - F.col("_b.current_rating")).alias("rating_change"),
        (F.col("review_count") - F.col("_b.review_count")).alias("review_count_change"),
        (F.col("_b.sales_rank") - F.col("sales_rank")).alias("rank_change"))


def rank_movers(raw: DataFrame) -> DataFrame:
    """Sales-rank improvement between the two latest snapshot dates."""
    m = collapse(raw)
    dates = m.select("snapshot_date").distinct()
    top2 = F.broadcast(dates.orderBy(F.col("snapshot_date").desc()).limit(2)
                       .agg(F.max("snapshot_date").alias("d1"), F.min("snapshot_date").alias("d0"),
                            F.count(F.lit(1)).alias("nd")).where(F.col("nd") == 2))
    on_dates = m.where(F.col("sales_rank").isNotNull()).join(
        top2, (F.col("snapshot_date") == F.col("d0")) | (F.col("snapshot_date") == F.col("d1")))
    pairs = (on_dates.groupBy("asin")
             .agg(F.max(F.when(F.col("snapshot_date") == F.col("d0"), F.col("sales_rank"))).alias("rank_d0"),
                  F.max(F.when(F.col("snapshot_date") == F.col("d1"), F.col("sales_rank"))).alias("rank_d1"))
             .where(F.col("rank_d0").isNotNull() & F.col("rank_d1").isNotNull())
             .withColumn("improvement", F.col("rank_d0") - F.col("rank_d1")))
    placed = dense_position(pairs, [F.col("improvement").desc(), F.col("asin").asc()], "position")
    return placed.withColumn("position", F.col("position").cast("int"))


def redeliveries(raw: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "fetch_id")
    g = raw.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("fetch_id").alias("distinct_fetches"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("_versions"),
        F.min_by("current_price", order).alias("first_price"),
        F.max_by("current_price", order).alias("last_price"),
        F.min("fetched_at").alias("_first_fetch"))
    return (g.where(F.col("deliveries") > 1)
            .select(*KEY, "deliveries", "distinct_fetches", (F.col("_versions") > 1).alias("restated"),
                    "first_price", "last_price",
                    F.datediff(tf.utc_date("_first_fetch"), F.col("snapshot_date")).cast("int").alias("lag_days")))


def price_rank_sensitivity(raw: DataFrame) -> DataFrame:
    """Per category OLS of ln(sales_rank) on relative discount (built-in regr_* aggregates)."""
    m = collapse(raw).where((F.col("current_price") > 0) & (F.col("list_price") > 0) & (F.col("sales_rank") > 0)
                            & F.col("category").isNotNull())
    x = F.col("current_price") / F.col("list_price") - 1
    y = F.log(F.col("sales_rank").cast("double"))
    return (m.select("category", x.alias("x"), y.alias("y")).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
                 F.regr_intercept("y", "x").alias("intercept")))


def facet_values(raw: DataFrame) -> DataFrame:
    latest = latest_date_rows(collapse(raw))
    vals = latest.select(F.explode(F.array(
        F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
        F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("value")))).alias("f"))
    return vals.select("f.facet", "f.value").where(F.col("value").isNotNull()).distinct()


def price_alerts(m: DataFrame, drop: float = 0.10) -> DataFrame:
    """Rows whose price is at most (1 - drop) x the previous snapshot's price of the asin."""
    w = Window.partitionBy("asin").orderBy("snapshot_date")
    prev = m.withColumns({"previous_date": F.lag("snapshot_date").over(w),
                          "previous_price": F.lag("current_price").over(w)})
    return (prev.where(F.col("current_price").isNotNull() & F.col("previous_price").isNotNull()
                       & (F.col("current_price") <= (1 - drop) * F.col("previous_price")))
            .select("asin", "snapshot_date", "previous_date", "previous_price", "current_price",
                    (1 - F.col("current_price") / F.col("previous_price")).alias("drop_pct")))


def risk_vs_market(risk: DataFrame, mon: DataFrame) -> DataFrame:
    """Join product risk to latest listings on lower-cased, trimmed brand and product name."""
    def key(df: DataFrame) -> DataFrame:
        return df.withColumns({"_kb": F.lower(F.trim("brand")), "_kp": F.lower(F.trim("product_name"))})
    r = key(risk).select("_kb", "_kp", "brand", "product_name", "category", "risk_score", "priority")
    m = key(mon).select("_kb", "_kp", "asin", "market_strength_score", "current_rating", "sales_rank",
                        "price_change_30d")
    return (r.join(m, ["_kb", "_kp"])
            .select("brand", "product_name", "category", "asin", "risk_score", "priority",
                    "market_strength_score", "current_rating", "sales_rank", "price_change_30d"))
