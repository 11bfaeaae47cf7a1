"""Entity resolution over the snapshot: re-posted adverts and company spelling variants.

MinHash bands bring adverts of one company together, the shared parts of their descriptions
and titles decide, and clusters are the connected components of the links. One comparison for each
advert of a band joins large clusters. Only bands that then still hold several clusters
(boilerplate text of one agency) are compared in full, so that no link between them is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.text import normalized_name
from hirelake.operators.components import connected_components
from hirelake.operators.dedup import first_per_key
from hirelake.operators.overlap import links_between_groups, undecided
from hirelake.session import materialize

# Legal-form words dropped when comparing company names.
LEGAL_SUFFIXES = ("ltd", "limited", "plc", "inc", "llc", "llp", "gmbh", "ag", "sa", "sas", "bv", "co", "corp", "company")


SHINGLE = 5
SIMILARITY = 0.8
TITLE_SIMILARITY = 0.6  # one word more or less in a title of three, but no other job or rank
BANDS = 16
ROWS = 4  # two descriptions at the threshold miss each other in all bands once in 4,600 pairs


def _shingles(adverts: DataFrame) -> DataFrame:
    """(id, company, shingles, title) of adverts with a company and a description.

    Shingles are distinct hashes of five-word runs. The title is the set of its words of more
    than one letter, which leaves out marks such as m/w/d.
    """
    title = F.filter(F.split(F.lower(F.coalesce("title", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 1)
    words = F.filter(F.split(F.lower(F.col("description")), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    runs = F.expr(f"transform(sequence(0, greatest(size(_w) - {SHINGLE}, 0)), i -> xxhash64(slice(_w, i + 1, {SHINGLE})))")
    return (
        adverts.where(F.col("description").isNotNull() & F.col("company_name").isNotNull())
        .select("id", normalized_name("company_name").alias("company"), words.alias("_w"), F.array_distinct(title).alias("title"))
        .where(F.size("_w") > 0)
        .select("id", "company", F.array_distinct(runs).alias("shingles"), "title")
    )


@F.pandas_udf(T.ArrayType(T.LongType()))
def _least(shingles: pd.Series) -> pd.Series:
    """For each of BANDS * ROWS hash functions the least hash of each advert's shingles."""
    factors = np.random.default_rng(7).integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    if not len(shingles):
        return pd.Series([], dtype=object)
    values = np.concatenate(shingles.to_list()).astype(np.int64).view(np.uint64)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in shingles])[:-1]])
    # Shingles are hashes already, so an odd factor is enough to put them into another order.
    least = np.stack([np.minimum.reduceat(values * f, starts) for f in factors], axis=1)
    return pd.Series(list(least.view(np.int64)), index=shingles.index)


def near_duplicate_adverts(raw: DataFrame) -> DataFrame:
    """Clusters of distinct ids re-posting one advert: (cluster_id, id, n_ids, company_name, title).

    Two adverts of one company are linked if their descriptions share at least 0.8 of their
    five-word shingles and their titles at least 0.6 of their words, so that different jobs with
    one boilerplate stay apart; a cluster is everything reachable by links. Adverts without a
    title only link with each other. Of an id stored more than once, the latest load counts.
    """
    order = [F.col("load_date").desc_nulls_last()] if "load_date" in raw.columns else []
    order += [F.col(c).asc_nulls_last() for c in ("title", "company_name", "description")]
    adverts = first_per_key(raw, ["id"], order).select("id", "company_name", "title", "description")
    cut = materialize(_shingles(adverts))
    bands = F.expr(f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(company, b, slice(_least, b * {ROWS} + 1, {ROWS})))")
    keyed = materialize(cut.select("id", "company", _least("shingles").alias("_least")).select("id", F.explode(bands).alias("band")))

    # Each advert is compared with the smallest id of each of its bands.
    lead = keyed.groupBy("band").agg(F.min("id").alias("lead"), F.max("id").alias("_last")).where("lead <> _last").drop("_last")
    members = materialize(keyed.join(lead, "band"))
    pairs = members.where("id <> lead").select("id", "lead").distinct()
    side = cut.select(F.col("id").alias("lead"), F.col("shingles").alias("_shingles"), F.col("title").alias("_title"))

    def similar(column: str, least: float) -> F.Column:
        shared = F.size(F.array_intersect(column, f"_{column}"))
        return shared >= least * (F.size(column) + F.size(f"_{column}") - shared)

    alike = similar("shingles", SIMILARITY) & similar("title", TITLE_SIMILARITY)
    links = materialize(pairs.join(cut, "id").join(side, "lead").where(alike).select("id", "lead"))

    # Adverts of different clusters that share a band are compared with each other.
    groups = connected_components(links).withColumnRenamed("id", "rep")
    placed = members.withColumnsRenamed({"band": "bucket", "id": "rep"}).join(groups, "rep", "left").select(
        "bucket", "rep", F.coalesce("component", "rep").alias("component")
    )
    sets = cut.select(F.col("id").alias("rep"), F.col("shingles").alias("units"), "title")
    more = links_between_groups(materialize(undecided(placed)), sets, SIMILARITY, title=TITLE_SIMILARITY)
    groups = materialize(connected_components(links.unionByName(more.toDF("id", "lead"))))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n_ids"))
    return groups.join(sizes, "component").join(adverts, "id").select(
        F.col("component").alias("cluster_id"), "id", "n_ids", "company_name", "title"
    )


def company_key(name) -> F.Column:
    """Comparison key of a company name: lower case, punctuation and legal-form words removed."""
    words = F.split(F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]+", " ")), " ")
    kept = F.filter(words, lambda w: (F.length(w) > 0) & ~w.isin(*LEGAL_SUFFIXES))
    return F.array_join(kept, " ")


def company_name_clusters(raw: DataFrame) -> DataFrame:
    """Each exact company name with its canonical spelling: the most used name sharing its key.

    Ties go to the byte-smallest name. Names whose key is empty stay their own company.
    """
    names = (
        raw.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("company_key", company_key(F.col("company_name")))
        .withColumn("company_key", F.when(F.col("company_key") == "", F.col("company_name")).otherwise(F.col("company_key")))
    )
    best = Window.partitionBy("company_key").orderBy(F.col("n_rows").desc(), F.col("company_name"))
    whole = Window.partitionBy("company_key")
    return names.select(
        "company_name",
        F.first("company_name").over(best).alias("canonical_company"),
        "company_key",
        "n_rows",
        F.count(F.lit(1)).over(whole).alias("n_variants"),
        F.sum("n_rows").over(whole).alias("cluster_rows"),
    )
