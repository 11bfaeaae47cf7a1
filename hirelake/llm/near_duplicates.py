"""Groups of near-duplicate documents: weighted MinHash bands propose pairs, shingles decide.

Copies with the same words are one class and take part once. In each bucket of equal bands
all classes are first compared with one leader, which joins large groups of near-copies with
few comparisons. Only where a bucket then still holds several groups are
classes of different groups compared with each other, so no link between groups is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.dart_minhash import signed, units
from hirelake.operators.components import connected_components
from hirelake.operators.overlap import links_between_groups, undecided
from hirelake.session import materialize

SIMILARITY = 0.8


def similar_pairs(documents: DataFrame, pairs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (a, b) whose documents have at least ``threshold`` weighted Jaccard similarity."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct()
    cut = documents.join(ids, F.col("doc_id") == F.col("_id")).select("_id", units(F.col("text")).alias("_units"))
    cut = materialize(cut)
    both = pairs.join(cut.select(F.col("_id").alias("a"), F.col("_units").alias("_a")), "a").join(
        cut.select(F.col("_id").alias("b"), F.col("_units").alias("_b")), "b"
    )
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.where(shared >= threshold * (F.size("_a") + F.size("_b") - shared)).select("a", "b")


def _links_between_groups(documents: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """(a, b) that join groups of ``members`` (bucket, rep, component) holding similar documents of one bucket."""
    ids = members.select(F.col("rep").alias("_id")).distinct()
    cut = documents.join(ids, F.col("doc_id") == F.col("_id")).select(F.col("_id").alias("rep"), units(F.col("text")).alias("units"))
    return links_between_groups(members, materialize(cut), threshold)


def near_duplicates(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) of every document: the smallest doc_id of its group of near-duplicates.

    Groups join documents linked by a chain of pairs with at least ``threshold`` similarity.
    Null, empty and wordless texts are alone. Rows with the same doc_id count as one document.
    """
    texts = documents.select("doc_id", "text")
    told = materialize(texts.select("doc_id", signed(F.col("text")).alias("_s")).select("doc_id", "_s.key", "_s.bands"))
    classes = materialize(told.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("rep")))
    banded = told.join(classes.select(F.col("rep").alias("doc_id"), F.col("key").alias("_key")), "doc_id").where(F.col("key") == F.col("_key"))
    banded = banded.select("doc_id", "key", "bands").distinct()  # a document may be stored more than once
    buckets = banded.select(F.col("doc_id").alias("rep"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("rep").alias("lead"), F.max("rep").alias("_last")).where("lead <> _last").drop("_last")
    members = materialize(buckets.join(shared, "bucket"))

    led = materialize(members.where("rep <> lead").select(F.col("lead").alias("a"), F.col("rep").alias("b")).distinct())
    links = materialize(similar_pairs(texts, led, threshold))
    groups = connected_components(links)

    placed = members.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        "bucket", "rep", F.coalesce("component", "rep").alias("component")
    )
    groups = connected_components(links.unionByName(_links_between_groups(texts, materialize(undecided(placed)), threshold)))

    resolved = classes.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(F.col("key").alias("_key"), F.coalesce("component", "rep").alias("class_id"))
    return told.join(resolved, F.col("key") == F.col("_key"), "left").groupBy("doc_id").agg(F.coalesce(F.min("class_id"), F.col("doc_id")).alias("class_id"))
