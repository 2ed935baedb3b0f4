"""Corpus jobs over a folder of Parquet tables: ``job(spark, data_dir)``.

Each job applies one operator of this package to the whole ``documents`` table
and returns one row per document (or per hit), with digests in place of long
outputs so that results can be compared. The tokenizer file is the one named
``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import new_folder
from ..sources.tables import read_table
from . import (decontamination, fingerprints, importance, language, metric_join, near_duplicates, packing, quality, repeats,
               secrets, token_files, toxicity, vector_codes)
from .training import held_out


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts as token files, read them back: doc_id, start, n_tokens, ids_crc32."""
    folder = new_folder(spark, "tokens")
    index = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file())
    return token_files.read_documents(index, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 20 words that occur earlier: doc_id, n_words, n_removed, kept_sha256."""
    cut = repeats.cut_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _classified(scores: DataFrame, cut: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    return _classified(quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")), 0.3)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out, score, predicted."""
    return _classified(toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")), 0.5)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, share, same_values, first_word, end_word."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts in sequences of 4096 tokens: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: doc_id, a count per base rule, base_sha256 (digest of their spans), spans."""
    found = secrets.with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in base],
                        F.sha2(_listed(F.filter("secrets", lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    found = language.predicted_languages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of a half-edited copy, with their likeness."""
    found = fingerprints.half_edited(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark texts: doc_id, n_features, weight, score, rank."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85% common four-word runs: doc_id, n_shingles, component_id."""
    return metric_join.jaccard_groups(read_table(spark, data_dir, "documents"))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One byte per part of every embedding: vec_id, code, error, label_error, codebooks_sha256."""
    return vector_codes.codes_with_errors(read_table(spark, data_dir, "embeddings"))
