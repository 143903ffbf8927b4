"""Corpus jobs over a folder of Parquet tables: ``job(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<table>.parquet``. Every job reads its whole table and returns one row per input row (packing: one
per piece).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.llm import (
    decontamination, html_text, infilling, jaccard_join, language_model, license_scan, packing, personal_data, quality, resampling,
    url_filter, vector_dedup, warc,
)
from lakebatch.session import checkpoint_dir
from lakebatch.tables import read_table


def tokenizer_file() -> str:
    """The packing tokenizer in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of plain identifiers per document, a digest of where they stand, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    return found.withColumn("plain", plain).select(
        F.col("id").alias("doc_id"), *counts,
        F.sha2(personal_data.spans_text(F.col("plain")), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file()).withColumnRenamed("id", "doc_id")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_copy_groups(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id"
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document from a model trained on two thirds of the labels."""
    docs = read_table(spark, root, "documents")
    model = quality.quality_model(docs, read_table(spark, root, "labels"))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document belong to leaked benchmark passages, and of which items."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_table(spark, root, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names, with counts and places of the basic phrases."""
    return license_scan.scan_licenses(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def near_equal_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of almost equal embeddings within a label, and which one of each to keep."""
    return vector_dedup.near_equal_vectors(read_table(spark, root, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow each page's URL, and the rule that says so."""
    return url_filter.judge_urls(read_table(spark, root, "pages")).withColumnRenamed("id", "page_id")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder, read the archives back and list their records."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """A fill-in-the-middle example of every document, as digests of the example and of the text it restores."""
    made = infilling.infilling_examples(read_table(spark, root, "documents"))
    return made.select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents weighed by how their words resemble the benchmark's, and a tenth of them drawn."""
    drawn = resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), longest=1)
    return drawn.withColumnRenamed("id", "doc_id")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document by a language model trained on four fifths of them."""
    docs = read_table(spark, root, "documents")
    held_out = language_model.is_held_out(F.col("doc_id"))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        F.col("id").alias("doc_id"), language_model.is_held_out(F.col("id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(int(model.n_tokens.sum())).cast("long").alias("train_tokens"), F.col("share_score").alias("base_score"), "score",
    )
