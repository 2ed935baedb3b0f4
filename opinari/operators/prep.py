"""Third-party review dumps: map unknown headers onto the review schema and sample.

The dump's header names vary between sources; each field takes the first
candidate name present. Input order matters for de-duplication (the first row
wins). ``read_dump`` notes the file and the row number in it as ``_order``; a
table without that column is taken in the order in which Spark holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import taxonomy as tx
from ..functions import text as tf
from ..sources.tables import clean_header, quoted
from .ranking import dense_position

DEFAULT_DATE = "2023-01-01"
DUMP_REQUIRED_FIELDS = ["product", "rating", "text"]
NORMALISED_COLUMNS = ["review_id", "product_name", "brand", "category", "rating", "price",
                      "review_title", "review_text", "review_date", "sentiment_label", "feature_tags"]


def first_existing(df: DataFrame, candidates: list[str]) -> str | None:
    return next((c for c in candidates if c in df.columns), None)


def infer_category(text: F.Column) -> F.Column:
    """First matching class of the lower-cased product + category text."""
    low = F.lower(text)
    return tf.first_rule(low, [(words, cat) for cat, words in tx.DUMP_CATEGORY_RULES]
                         + [([], tx.DUMP_DEFAULT_CATEGORY)])


def normalise(raw: DataFrame) -> DataFrame:
    """Resolve columns, fill defaults, infer category, filter, keep the first copy, label.

    Without an id column, a review is named by the number of its row in the
    dump, so its name does not depend on which other rows are dropped.
    """
    df = clean_header(raw)
    cols = {field: first_existing(df, names) for field, names in tx.DUMP_COLUMN_CANDIDATES.items()}
    missing = [f for f in DUMP_REQUIRED_FIELDS if cols[f] is None]
    if missing:
        raise ValueError(f"Missing required columns {missing}. Columns found: {df.columns}")
    if "_order" not in df.columns:
        df = df.withColumn("_order", F.monotonically_increasing_id())
    fields = df.select("_order", *((quoted(c) if c else F.lit(None)).cast("string").alias(f) for f, c in cols.items()))
    if cols["id"] is None:
        fields = dense_position(fields, [F.col("_order")], "_number")
    else:
        fields = fields.withColumn("_number", F.lit(None).cast("long"))
    return normalise_fields(fields.withColumn("_source", F.lit("")))


def normalise_fields(fields: DataFrame) -> DataFrame:
    """Normalised reviews of one or more dumps whose columns were already resolved.

    ``fields`` has the text columns product, brand, category, rating, title,
    text, date and id, null where a dump lacks them; ``_source`` names the dump,
    ``_order`` sorts its rows and ``_number`` numbers them if it has no id column. Copies
    are looked for within each dump.
    """
    product = F.coalesce("product", F.lit("Unknown Product"))
    out = fields.select(
        "_source", "_order",
        F.when(F.col("_number").isNull(), F.col("id")).otherwise(F.format_string("KAG%05d", F.col("_number"))).alias("review_id"),
        product.alias("product_name"), F.coalesce("brand", F.lit("Unknown")).alias("brand"),
        infer_category(F.concat(product, F.lit(" "), F.coalesce("category", F.lit("")))).alias("category"),
        tf.parse_decimal(F.col("rating")).alias("rating"), F.lit(0.0).alias("price"),
        F.coalesce("title", F.lit("")).alias("review_title"), F.coalesce("text", F.lit("")).alias("review_text"),
        F.coalesce(F.date_format(tf.parse_review_date(F.col("date")), "yyyy-MM-dd"), F.lit(DEFAULT_DATE)).alias("review_date"))
    kept = out.where(F.col("rating").isNotNull() & (F.length("review_text") > 20))
    # First row in file order per (product_name, review_text): a grouped min_by
    # keeps partial aggregation, so a heavily copied text costs no large group.
    copy = ["_source", "product_name", "review_text"]
    other = [c for c in kept.columns if c not in copy]
    first = (kept.groupBy(*copy).agg(F.min_by(F.struct(*other), F.col("_order")).alias("_r"))
             .select("product_name", "review_text", *[F.col(f"_r.{c}").alias(c) for c in other]))
    labelled = first.withColumns({
        "sentiment_label": tf.sentiment_from_rating("rating"),
        "feature_tags": F.array(F.lit(tx.GENERAL_TAG)),
    })
    return labelled.select(*NORMALISED_COLUMNS, "_order")


def _row_hash(seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in NORMALISED_COLUMNS if c != "feature_tags"])


def balanced_sample(norm: DataFrame, low_cap: int = 1200, high_cap: int = 800, seed: int = 7) -> DataFrame:
    """Up to ``low_cap`` rows rated <= 3 and ``high_cap`` rated > 3, seeded, in seeded shuffled order.

    Each bucket keeps the rows with the smallest seeded content hash (a
    partial top-N per partition, then a final merge), so the draw depends only
    on the seed and the rows, never on partitioning; the final order is a
    second seeded hash.
    """
    keyed = norm.drop("_order").withColumn("_h", _row_hash(seed))
    order = [F.col("_h")] + [F.col(c) for c in NORMALISED_COLUMNS if c != "feature_tags"]
    low = keyed.where(F.col("rating") <= 3).orderBy(*order).limit(low_cap)
    high = keyed.where(F.col("rating") > 3).orderBy(*order).limit(high_cap)
    both = low.unionByName(high).withColumn("_s", _row_hash(seed + 1))
    return both.orderBy("_s", *order[1:]).drop("_h", "_s")


def sample_for_csv(sample: DataFrame) -> DataFrame:
    """The sample with its theme list written as a list literal, e.g. ['general']."""
    lit_list = F.concat(F.lit("["), F.array_join(F.transform("feature_tags", lambda t: F.concat(
        F.lit("'"), t, F.lit("'"))), ", "), F.lit("]"))
    return sample.withColumn("feature_tags", lit_list)


def category_counts(sample: DataFrame) -> DataFrame:
    return (sample.groupBy("category").agg(F.count(F.lit(1)).alias("review_count"))
            .orderBy(F.col("review_count").desc(), F.col("category")))
