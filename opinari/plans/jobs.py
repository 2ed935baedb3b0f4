"""Runnable jobs over a data folder of Parquet tables.

Every job takes ``(spark, data_dir)``, reads the raw tables it needs from the
folder and returns a DataFrame; jobs that maintain tables also write them under
the session's shared folder (``session.table_path``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ..functions import taxonomy
from ..operators import copies, facets, graph, ingest, market, market_reviews, mining, prep, retrieval, reviews, risk, summary
from ..session import shared_dir, table_path
from ..sources import sinks
from ..sources.csv_files import read_dump_csv, read_market_csv, read_review_csv
from ..sources.deliveries import delivery_id
from ..sources.scratch import stored
from ..sources.tables import read_dump, read_market, read_review_feed, read_table


def _input_tag(data_dir: str) -> str:
    """A short name for an input folder; the same folder always gets the same one."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _own_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job writes unless told otherwise: one place for each input folder."""
    return table_path(spark, f"{name}-{_input_tag(data_dir)}")


# ---------------------------------------------------------------- review load

def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enriched review rows of the folder's review feed (not written)."""
    return ingest.clean_reviews(read_review_feed(spark, data_dir))


def filtered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews under the default dashboard filter (all categories, brands, 1..5).

    The filter uses typed columns only, so it runs before the text labels are
    computed and rows it drops are never tagged.
    """
    return ingest.enrich(filtered_rows(spark, data_dir))


def typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and typed review rows without text labels (for jobs that need none)."""
    return ingest.typed_rows(read_review_feed(spark, data_dir))


def filtered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows under the default dashboard filter, without text labels."""
    return ingest.facet_filter(typed_reviews(spark, data_dir))


def review_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the review feed and write the clean table as Parquet (replacing it)."""
    out = out_path or _own_path(spark, "reviews_clean", data_dir)
    return sinks.write_parquet(clean_reviews(spark, data_dir), out)


def review_csv_ingest(spark: SparkSession, csv_dir: str, out_path: str | None = None) -> DataFrame:
    """Load a folder of review CSV files and write the clean table as Parquet (replacing it)."""
    out = out_path or _own_path(spark, "reviews_clean", csv_dir)
    return sinks.write_parquet(ingest.clean_reviews(read_review_csv(spark, csv_dir)), out)


def review_quarantine(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rows the load drops or repairs, with reasons, written beside the clean load."""
    out = out_path or _own_path(spark, "reviews_quarantine", data_dir)
    return sinks.write_parquet(ingest.quarantine(read_review_feed(spark, data_dir)), out)


def review_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.data_quality(read_review_feed(spark, data_dir))


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_reviews(spark, data_dir)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.facet_values(typed_reviews(spark, data_dir))


# ------------------------------------------------------------- aggregates

def review_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_kpis(filtered_rows(spark, data_dir))


def approx_review_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.approx_review_kpis(filtered_rows(spark, data_dir))


def facet_summary(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the summary of the filtered reviews; return the figures of every filter selection, read from it alone."""
    out = out_path or _own_path(spark, "facet_summary", data_dir)
    return facets.selection_figures(sinks.write_parquet(facets.facet_summary(filtered_reviews(spark, data_dir)), out))


def brand_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.brand_ratings(filtered_rows(spark, data_dir))


def theme_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.theme_sentiment_counts(filtered_reviews(spark, data_dir))


def pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.pain_points(filtered_reviews(spark, data_dir), 10)


def action_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.action_cards(filtered_reviews(spark, data_dir))


def theme_totals_top6(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.theme_totals_top(filtered_reviews(spark, data_dir), 6)


def monthly_theme_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.monthly_theme_trend(filtered_reviews(spark, data_dir), 6)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.monthly_volume(filtered_rows(spark, data_dir))


def monthly_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.monthly_rating(filtered_rows(spark, data_dir))


def product_risk_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    d = reviews.dated(filtered_reviews(spark, data_dir))
    return risk.product_risk(d, "negative_or_mixed_share")


def product_quality_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product's share of complaints changed most, to trace a bad batch or a fix."""
    return risk.quality_breaks(filtered_reviews(spark, data_dir))


def product_risk_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.product_risk_priority(filtered_reviews(spark, data_dir))


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.approx_risk_quantiles(filtered_reviews(spark, data_dir))


def top_risk_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.top_risk_product(product_risk_priority(spark, data_dir))


def monthly_product_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.monthly_product_risk(filtered_reviews(spark, data_dir))


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_totals(filtered_reviews(spark, data_dir))


def summary_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_risks(filtered_reviews(spark, data_dir))


def summary_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_actions(filtered_reviews(spark, data_dir))


def brand_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.brand_comparison(filtered_reviews(spark, data_dir))


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.theme_cooccurrence(filtered_reviews(spark, data_dir))


def brand_theme_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.brand_theme_share(filtered_reviews(spark, data_dir))


def late_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.late_review_report(typed_reviews(spark, data_dir))


def theme_spike_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.theme_spike_weeks(filtered_reviews(spark, data_dir))


def rolling_review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.rolling_review_velocity(filtered_rows(spark, data_dir))


def syndicated_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.syndicated_review_groups(typed_reviews(spark, data_dir))


def review_context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_context_lines(filtered_rows(spark, data_dir))


# ------------------------------------------------------------------ market

def market_csv_load(spark: SparkSession, csv_dir: str, out_path: str | None = None) -> DataFrame:
    """Load a folder of snapshot CSV files and write the typed table as Parquet (replacing it).

    All rows are read into a scratch table first, so a wrong date fails the
    load before an earlier table is replaced.
    """
    snapshots = stored(read_market_csv(spark, csv_dir), "snapshots")
    return sinks.write_parquet(snapshots, out_path or _own_path(spark, "market_snapshots", csv_dir))


def market_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = market.with_changes(market.collapse(read_market(spark, data_dir)))
    return m.select("asin", "snapshot_date", "current_price", "list_price", "review_count",
                    "price_change_30d", "review_count_change_30d")


def market_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.monitor(read_market(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.kpis(market_monitor(spark, data_dir))


def market_takeaways(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.takeaways(market_monitor(spark, data_dir))


def market_asof_30d_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.asof_changes(read_market(spark, data_dir), 30)


def market_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.rank_movers(read_market(spark, data_dir))


def market_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.redeliveries(read_market(spark, data_dir))


def price_rank_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_rank_sensitivity(read_market(spark, data_dir))


def market_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.facet_values(read_market(spark, data_dir))


def market_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_alerts(market.collapse(read_market(spark, data_dir)))


def brand_review_traction(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_reviews.brand_traction(read_market(spark, data_dir))


def complaint_rank_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_reviews.complaint_rank_lead(filtered_reviews(spark, data_dir), read_market(spark, data_dir))


def product_risk_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.risk_vs_market(product_risk_priority(spark, data_dir), market_monitor(spark, data_dir))


# --------------------------------------------------------------- questions

def _question_inputs(spark: SparkSession, data_dir: str):
    """Filtered reviews, classified questions and the scored documents.

    The documents (one row per distinct review row) feed the candidate
    filter, the term statistics and the summaries, so they are written once
    to the shared folder instead of being re-derived from the feed.
    """
    shared_dir(spark)
    d = filtered_rows(spark, data_dir)
    docs = stored(retrieval.documents(ingest.enrich(retrieval.merge_copies(d))), "documents")
    cls = stored(retrieval.classify(read_table(spark, data_dir, "questions"), docs), "questions")
    return d, cls, docs


def question_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cls, _ = _question_inputs(spark, data_dir)
    return cls.select("qid", "norm_question", "category", "brand", "is_complaint", "is_product_question")


def question_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cls, docs = _question_inputs(spark, data_dir)
    return retrieval.candidates(cls, docs)


def question_topk_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cls, docs = _question_inputs(spark, data_dir)
    return retrieval.top_reviews(cls, docs).drop("doc")


def _hits(spark: SparkSession, data_dir: str):
    d, cls, docs = _question_inputs(spark, data_dir)
    top = retrieval.top_reviews(cls, docs)
    return d, cls, docs, top, stored(retrieval.hits_with_docs(top, docs), "hits")


def theme_summary_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.theme_summary(_hits(spark, data_dir)[4])


def product_summary_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.product_summary(_hits(spark, data_dir)[4])


def evidence_context(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cls, _, top, hits = _hits(spark, data_dir)
    return retrieval.evidence_context(cls, top, hits)


def answer_questions(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                     batch: str | None = None) -> DataFrame:
    """Answer the folder's question batch and write it into the ai_insights table.

    The table is partitioned by batch name with dynamic overwrite, so running a
    batch again replaces its rows instead of adding copies, and other batches
    stay. Unless named, a batch is known by the files of its questions.
    """
    batch = batch or delivery_id(read_table(spark, data_dir, "questions"))
    d, cls, docs, top, hits = _hits(spark, data_dir)
    n = d.agg(F.count(F.lit(1)).alias("_n"))
    out = retrieval.answers(cls, docs, top, hits, n, batch)
    target = table_dir or _own_path(spark, "ai_insights", data_dir)
    sinks.claim_output(spark, target)
    (out.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target))
    sinks.mark_output(spark, target)
    return spark.read.parquet(target).where(F.col("batch") == batch).drop("batch")


# ------------------------------------------------------------ keyed store

UPSERT_COLUMNS = ["review_id", "product_name", "brand", "category", "rating", "price", "review_title",
                  "review_text", "review_date", "received_at", "source_channel", "feature_tags",
                  "sentiment_label"]


def review_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                  batch_id: str | None = None) -> DataFrame:
    """Merge the review feed into product_reviews: one row per review_id, newest delivery wins.

    A batch replaces only an earlier write of itself. Unless named, it is known
    by the files of the feed, so a new delivery into the same folder adds to the
    table and reading the same files again changes nothing.
    """
    target = table_dir or _own_path(spark, "product_reviews", data_dir)
    _merge_feed(spark, data_dir, target, batch_id)
    return sinks.current_versions(spark, target, "review_id", ["received_at"]).select(
        *UPSERT_COLUMNS, "created_at")


def _merge_feed(spark: SparkSession, data_dir: str, target: str, batch_id: str | None = None) -> None:
    rows = clean_reviews(spark, data_dir).select(*UPSERT_COLUMNS)
    sinks.append_batch(rows, target, batch_id or delivery_id(read_review_feed(spark, data_dir)))


def _merged_reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """review_id and ``columns`` of the keyed review table after merging the feed; other columns are never shuffled."""
    target = _own_path(spark, "product_reviews", data_dir)
    _merge_feed(spark, data_dir, target)
    return sinks.current_versions(spark, target, "review_id", ["received_at"], list(columns))


# ------------------------------------------------------------------- export

def enriched_csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write clean reviews as CSV (themes joined by '|') and return the file read back as strings."""
    out = out_path or _own_path(spark, "enriched_reviews_csv", data_dir)
    rows = clean_reviews(spark, data_dir).withColumn("feature_tags", F.array_join("feature_tags", "|"))
    sinks.write_csv(rows, out)
    return sinks.read_csv_back(spark, out)


def tag_string_reread(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..functions import text as tf
    t = read_table(spark, data_dir, "tag_exports")
    return t.select("review_id", tf.parse_tag_string("feature_tags").alias("feature_tags"),
                    "sentiment_label", "rating")


def taxonomy_table_tagging(spark: SparkSession, data_dir: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Tag clean reviews with a dictionary table (default: the built-in dictionary as a table)."""
    if dictionary is None:
        dictionary = spark.createDataFrame(mining.default_dictionary_rows(),
                                           "theme string, keyword string, theme_order int")
    return mining.tag_with_table(clean_reviews(spark, data_dir), dictionary)


# ---------------------------------------------------------------- dump prep

def dump_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.normalise(read_dump(spark, data_dir)).drop("_order")


def dump_csv_load(spark: SparkSession, csv_dir: str, out_path: str | None = None) -> DataFrame:
    """Load a folder of dumps in CSV form, each file by its own header, and write the normalised reviews as CSV."""
    fields = read_dump_csv(spark, csv_dir, taxonomy.DUMP_COLUMN_CANDIDATES, prep.DUMP_REQUIRED_FIELDS)
    norm = stored(prep.normalise_fields(fields).drop("_order"), "dump-reviews")
    sinks.write_csv(prep.sample_for_csv(norm), out_path or _own_path(spark, "dump_reviews_csv", csv_dir))
    return norm


def dump_balanced_sample(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Seeded capped sample of the normalised dump, written as a CSV folder with a header."""
    out = out_path or _own_path(spark, "dump_sample_csv", data_dir)
    sample = prep.balanced_sample(prep.normalise(read_dump(spark, data_dir)))
    sinks.write_csv(prep.sample_for_csv(sample), out)
    return sample


def dump_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.category_counts(prep.balanced_sample(prep.normalise(read_dump(spark, data_dir))))


def dump_enrich_chain(spark: SparkSession, data_dir: str, sample_path: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Read the written dump sample back and run it through the review load."""
    src = sample_path or _own_path(spark, "dump_sample_csv", data_dir)
    dump_balanced_sample(spark, data_dir, src)
    rows = ingest.clean_reviews(sinks.read_csv_back(spark, src))
    cols = ["review_id", "product_name", "brand", "category", "rating", "price", "review_title",
            "review_text", "review_date", "combined_text", "feature_tags", "sentiment_label"]
    out = out_path or _own_path(spark, "dump_enriched", data_dir)
    return sinks.write_parquet(rows.select(*cols), out)


def reviewer_listing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    dump = read_dump(spark, data_dir)
    edges = (dump.select("username", F.col("id").alias("listing"))
             .where(F.col("username").isNotNull() & F.col("listing").isNotNull()))
    return graph.reviewer_components(edges)


# ------------------------------------------------------------------ mining

def review_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.term_index(ingest.enrich(retrieval.merge_copies(filtered_rows(spark, data_dir))))


def top_negative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.top_negative_terms(filtered_reviews(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.approx_top_terms(filtered_reviews(spark, data_dir))


# ---------------------------------------------------------------- streaming

def _stream_paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    return _own_path(spark, name, data_dir), f"{shared_dir(spark)}/streams/{name}-{_input_tag(data_dir)}"


def review_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs as stream_jobs
    table, ckpt = _stream_paths(spark, "product_reviews_stream", data_dir)
    return stream_jobs.review_stream_ingest(spark, f"{data_dir}/review_feed.parquet", table, ckpt)


def review_stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs as stream_jobs
    table, ckpt = _stream_paths(spark, "monthly_volume_stream", data_dir)
    return stream_jobs.review_stream_monthly_volume(spark, f"{data_dir}/review_feed.parquet", table, ckpt)


def review_stream_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs as stream_jobs
    table, ckpt = _stream_paths(spark, "pain_points_stream", data_dir)
    return stream_jobs.review_stream_pain_points(spark, f"{data_dir}/review_feed.parquet", table, ckpt)


def market_price_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs as stream_jobs
    table, ckpt = _stream_paths(spark, "price_alerts_stream", data_dir)
    return stream_jobs.market_price_alert_stream(spark, f"{data_dir}/market_snapshots.parquet", table, ckpt)


def market_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs as stream_jobs
    table, ckpt = _stream_paths(spark, "market_monitor_stream", data_dir)
    return stream_jobs.market_stream_monitor(spark, f"{data_dir}/market_snapshots.parquet", table, ckpt)


# ------------------------------------------------------------------ models

def sentiment_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on title + text of the keyed review table and score the held-out 20%.

    The model is saved under the shared folder; test accuracy and the
    majority-class baseline are written beside it as a one-row table.
    """
    from ..operators import models
    rows = stored(models.classifier_rows(_merged_reviews(spark, data_dir, "rating", "review_title", "review_text")), "labelled")
    path = model_path or _own_path(spark, "sentiment_model", data_dir)
    model = models.train_sentiment(rows, path)
    pred = stored(models.score_sentiment(model, rows), "predicted")
    majority = (rows.where(~F.col("is_test")).groupBy("label").count()
                .orderBy(F.col("count").desc(), "label").limit(1).select(F.col("label").alias("_major")))
    report = models.accuracy(pred).join(
        pred.join(F.broadcast(majority), how="left")
        .agg(F.avg((F.col("label") == F.col("_major")).cast("double")).alias("baseline_accuracy")))
    sinks.write_parquet(report, path + "_metrics")
    return pred


def product_theme_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import models
    return models.theme_clusters(filtered_reviews(spark, data_dir))


def sales_rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import models
    return models.rank_forecast(read_market(spark, data_dir))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return copies.near_duplicate_pairs(stored(_merged_reviews(spark, data_dir, "review_text"), "reviews"))


def near_duplicate_review_groups(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Groups of near-duplicate reviews; a report with one row per group is written beside the tables."""
    rows = stored(_merged_reviews(spark, data_dir, "product_name", "review_text"), "reviews")
    groups = copies.near_duplicate_groups(rows)
    sinks.write_parquet(copies.group_report(groups, rows), report_path or _own_path(spark, "copied_review_report", data_dir))
    return groups
