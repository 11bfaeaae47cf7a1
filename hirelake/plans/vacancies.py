"""Vacancies followed through their re-posts: adverts that replaced one another under new ids.

Descriptions are compared as sets of words, once for each different text of a company and
label. A text can only be like another if they share one of its rarest words, so only such
texts meet. Links between ids are then built from the texts' extremes in time, a few for each
id and pair of texts, so that many ids with one text never meet in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import normalized_name
from hirelake.operators.components import connected_components
from hirelake.session import broadcast_if_small, materialize

_PLACE = ["job_title_short", "company"]


def _similar_texts(texts: DataFrame) -> DataFrame:
    """(x, y) of every two of ``texts`` (text, place, words) of one place that share at least 4 of 5 of their words; in both directions."""
    places = materialize(texts.groupBy("place").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("place"))
    met = texts.join(broadcast_if_small(places), "place")
    each = met.select("text", "place", F.size("words").alias("n"), F.explode("words").alias("word"))
    each = each.withColumn("used", F.count(F.lit(1)).over(Window.partitionBy("place", "word")))
    rarest = F.row_number().over(Window.partitionBy("text").orderBy("used", "word"))
    # Similar texts share all but a fifth of the words of either, hence one of these.
    first = materialize(each.withColumn("_at", rarest).where("_at <= n - (4 * n + 4) div 5 + 1 AND used > 1").select("place", "word", "text", "n"))
    x = first.select("place", "word", F.col("text").alias("x"), F.col("n").alias("_x"))
    y = first.select("place", "word", F.col("text").alias("y"), F.col("n").alias("_y"))
    met = x.join(y, ["place", "word"]).where("x < y AND 5 * _x >= 4 * _y AND 5 * _y >= 4 * _x").select("x", "y").distinct()
    held = lambda name: texts.select(F.col("text").alias(name), F.col("words").alias(f"_{name}"))
    shared = F.size(F.array_intersect("_x", "_y"))
    alike = 5 * shared >= 4 * (F.size("_x") + F.size("_y") - shared)
    pairs = materialize(met.join(held("x"), "x").join(held("y"), "y").where(alike).select("x", "y"))
    return pairs.unionByName(pairs.select(F.col("y").alias("x"), F.col("x").alias("y")))


def repost_links(adverts: DataFrame, times: DataFrame) -> DataFrame:
    """(a, b): links that connect the same ids as all links between re-posts do.

    ``adverts`` has id, job_title_short, company_name and description, ``times`` has id, first
    and last. Two ids are re-posts if one ends before the other begins and they have similar
    texts. Each link returned is one of these.
    """
    words = F.filter(F.split(F.lower("description"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rows = adverts.select("id", "job_title_short", normalized_name("company_name").alias("company"), F.array_sort(F.array_distinct(words)).alias("words"))
    rows = rows.dropna().where(F.size("words") > 0)
    # Digests stand for texts and places, and hashes of 64 bits for words: they are a fraction as long.
    digest = lambda *columns: F.unhex(F.sha2(F.to_json(F.struct(*columns)).cast("binary"), 256))
    rows = rows.select("id", digest(*_PLACE, "words").alias("text"), F.xxhash64(*_PLACE).alias("place"), F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    members = materialize(rows.select("text", "id").distinct().join(times, "id"))
    texts = rows.groupBy("text").agg(F.first("place").alias("place"), F.first("words").alias("words"))

    # The id of each text that ends first and the one that begins last.
    ends = materialize(members.groupBy("text").agg(F.min(F.struct("last", "id")).alias("low"), F.max(F.struct("first", "id")).alias("high")))
    pairs = _similar_texts(materialize(texts)).unionByName(ends.select(F.col("text").alias("x"), F.col("text").alias("y")))
    met = materialize(
        pairs.join(ends.select(F.col("text").alias("x"), F.col("low").alias("own")), "x")
        .join(ends.withColumnRenamed("text", "y"), "y")
    )
    # An id that ends before any id of a similar text begins also ends before the last one of
    # all these begins, and likewise for the first to end; the two extremes of each pair of
    # texts then connect what such ids of both are linked to.
    best = met.groupBy(F.col("x").alias("text")).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    near = materialize(members.join(best, "text"))
    return (
        near.where("last < high.first").select(F.col("id").alias("a"), F.col("high.id").alias("b"))
        .unionByName(near.where("first > low.last").select(F.col("id").alias("a"), F.col("low.id").alias("b")))
        .unionByName(met.where("own.last < high.first").select(F.col("own.id").alias("a"), F.col("high.id").alias("b")))
        .distinct()
    )


def reposted_vacancies(archive: DataFrame) -> DataFrame:
    """(vacancy_id, n_ids, first_load, last_load, open_days) of every vacancy in the archived loads.

    An advert re-posts another if it first appears after the other's last load, under the same
    label and company, with at least 80% of the words of both descriptions in common. A vacancy
    is everything connected by re-posts, named by its smallest id; other adverts are vacancies
    of their own. Null labels, companies and descriptions match nothing; repeated rows change nothing.
    """
    times = materialize(archive.groupBy("id").agg(F.min("load_date").alias("first"), F.max("load_date").alias("last")))
    groups = connected_components(repost_links(archive, times))
    return (
        times.join(groups, "id", "left").groupBy(F.coalesce("component", "id").alias("vacancy_id"))
        .agg(F.count(F.lit(1)).alias("n_ids"), F.min("first").alias("first_load"), F.max("last").alias("last_load"))
        .withColumn("open_days", F.date_diff("last_load", "first_load"))
    )
