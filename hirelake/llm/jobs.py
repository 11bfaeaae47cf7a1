"""Entry points ``fn(spark, data_dir)``: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (
    contamination,
    language,
    learning,
    mixture,
    near_duplicates,
    near_vectors,
    quality,
    repeats,
    secrets,
    token_files,
    toxicity,
    web_archive,
)
from hirelake.session import run_dir
from hirelake.sources.tables import read_table


def _scored(documents: DataFrame, out, score) -> DataFrame:
    return documents.select("doc_id", out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out quarter.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 on).
    """
    documents = read_table(spark, data_dir, "documents")
    out = learning.held_out(F.col("doc_id"), 4, 2)
    labels = read_table(spark, data_dir, "labels").where(~out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(documents, labels)
    return _scored(documents, out, toxicity.toxicity(model, F.col("text")))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out fifth.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 on).
    """
    documents = read_table(spark, data_dir, "documents")
    out = learning.held_out(F.col("doc_id"), 5, 0)
    labels = read_table(spark, data_dir, "labels").where(~out).select("doc_id", F.col("quality").alias("label"))
    model = quality.train(documents, labels)
    return _scored(documents, out, quality.quality(model, F.col("text")))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out fifth.

    Returns doc_id, held_out, lang_pred (``und`` without a letter), score (0 to 1) and ambiguous.
    """
    documents = read_table(spark, data_dir, "documents")
    out = learning.held_out(F.col("doc_id"), 5, 0)
    model = language.train(documents, documents.where(~out).select("doc_id", F.col("lang").alias("label")))
    found = documents.select("doc_id", out.alias("held_out"), language.language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base rules, a digest of their spans, and all spans.

    A null text has none. ``base_sha256`` is the digest of the base spans written as
    kind:start:end in order of start; ``spans`` also lists those of the further rules.
    """
    found = read_table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*secrets.BASE))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in secrets.BASE),
        F.sha2(secrets.span_text(base).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("found")).alias("spans"),
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, word windows of ten at a time.

    Returns doc_id, n_words, n_hit (words inside an occurring window), n_items, a digest of
    the item ids, contaminated, and n_near (windows that occur with moved words).
    """
    documents = read_table(spark, data_dir, "documents")
    found = contamination.find_passages(documents, read_table(spark, data_dir, "benchmark")).withColumnRenamed("doc_id", "_doc")
    none = F.array().cast("array<string>")
    items = F.coalesce(F.array_sort(F.array_distinct(F.col("phrases.item_id").cast("array<string>"))), none)
    counted = documents.select("doc_id", contamination.count_words(F.col("text")).alias("n_words"))
    return counted.join(found, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce(contamination.hit_words(F.col("phrases")), F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.coalesce(F.size("phrases"), F.lit(0)) > 0).alias("contaminated"),
        F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document.

    Returns doc_id, size, source_size and target of its source, and taken, repeats counted.
    """
    pieces, _ = mixture.plan_mixture(read_table(spark, data_dir, "documents"))
    return pieces.groupBy("doc_id", "_tie", "size", "source_size", "target").agg(F.sum("words").alias("taken")).drop("_tie")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document: doc_id, class_id (its smallest doc_id) and kept."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of cosine 0.98 or more within each label: vec_id, n_links, component_id and kept."""
    found = near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and a digest of the rest.
    """
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def derive_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records of every page, linked to the page's response record."""
    return web_archive.derive_records(web_archive.responses(read_table(spark, data_dir, "pages")))


def write_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the token ids of every document, id 1 after each, to binary files and read them back.

    Returns doc_id, start (tokens of all documents before), n_tokens and ids_crc32 as found in
    the files. ``tokenizer`` defaults to the word-level vocabulary in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, data_dir, "documents")
    index = token_files.write_tokens(documents, folder or run_dir(spark, "tokens"), tokenizer)
    return token_files.checksums(index, "string" if documents.schema["doc_id"].dataType.simpleString() == "string" else "long")
