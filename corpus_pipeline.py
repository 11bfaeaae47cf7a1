"""From raw documents to a training mix, in five stages.

Each stage takes (spark, documents, folder with the tables) and returns a DataFrame; all but
the last return documents. ``run`` applies them in order and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import contamination, language, mixture, near_duplicates, secrets
from hirelake.session import run_dir
from hirelake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or with two languages equally likely.

    If no document has a ``lang``, there is nothing to learn and only those without a letter go.
    """
    model = language.train(documents, documents.select("doc_id", F.col("lang").alias("label")))
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    told = documents.select(F.struct("*").alias("document"), language.language(model, F.col("text")).alias("found"))
    return told.where((F.col("found.lang") != language.UNKNOWN) & ~F.col("found.ambiguous")).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(documents).where("doc_id <> class_id").select("doc_id")
    return documents.join(groups, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    found = contamination.find_passages(documents, read_table(spark, data_dir, "benchmark"))
    return documents.join(found.where(F.size("phrases") > 0).select("doc_id"), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return documents.withColumn("text", secrets.redact(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights: the pieces of text of the training stream."""
    return mixture.mixture_texts(documents)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; results are stored in the shared folder."""
    folder = run_dir(spark, "corpus")
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, documents, data_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
