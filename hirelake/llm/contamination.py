"""Benchmark passages in training text, found through a positional inverted index.

Every window of ten consecutive words of a test item is looked up by its two rarest words:
the postings of both, moved back by the word's offset in the window, meet at the place where
the window may start. The words there are then compared with the window. Only DataFrame
operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import materialize

WINDOW = 10
#: Words that a near match may have moved by.
SLOP = 2
#: Terms are broadcast up to this size together and joined by a shuffle beyond it.
BROADCAST_BYTES = 32 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _raw_words(text: Column) -> Column:
    """Words in their own case; the first and the last may be empty."""
    return F.split(F.coalesce(text, F.lit("")), _BREAK)


def _folded(word: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def _bounded(terms: DataFrame) -> DataFrame:
    """Broadcast a list of terms if its measured size allows."""
    size = terms.agg(F.sum(F.octet_length("term") + 64)).first()[0] or 0
    return F.broadcast(terms) if size <= BROADCAST_BYTES else terms


def item_windows(items: DataFrame, length: int = WINDOW) -> DataFrame:
    """(item_id, window) of each item: arrays of ``length`` words, or all words of a shorter item."""
    words = F.filter(F.transform(_raw_words(F.col("text")), _folded), lambda w: w != "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - length, F.lit(0)))
    return (
        items.select("item_id", words.alias("_words")).where(F.size("_words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("_words", i + 1, F.lit(length)))).alias("window"))
        .distinct()
    )


def postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc_id, pos) of every occurrence of ``terms`` in the whole texts."""
    words = documents.select("doc_id", F.posexplode(_raw_words(F.col("text"))).alias("pos", "_word"))
    return words.select(_folded(F.col("_word")).alias("term"), "doc_id", "pos").join(_bounded(terms), "term")


def find_passages(documents: DataFrame, items: DataFrame, length: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """One row for each document with matches: doc_id, phrases and near.

    ``phrases`` lists (item_id, start, words) of each exact occurrence of a window; ``near``
    the windows of which all words occur at most ``slop`` words from such a place. Null and
    empty texts match nothing, and repeated rows of a document count once.
    """
    windows = materialize(item_windows(items, length))
    counts = postings(documents, windows.select(F.explode("window").alias("term")).distinct()).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    # A window with a word that no document has can't occur.
    ranked = (
        windows.select("item_id", "window", F.posexplode("window").alias("offset", "term"))
        .join(materialize(counts), "term")
        .groupBy("item_id", "window").agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("_by"))
    )
    exact = F.size("_by") == F.size("window")
    anchors = materialize(ranked.where(exact).select("item_id", "window", F.col("_by")[0].alias("a"), F.get("_by", F.lit(1)).alias("b")))
    terms = anchors.select(F.explode(F.array("a.term", "b.term")).alias("term")).where("term IS NOT NULL").distinct()
    index = materialize(postings(documents, terms))

    first = index.join(anchors.withColumn("term", F.col("a.term")), "term").select(
        "doc_id", (F.col("pos") - F.col("a.offset")).alias("start"), "item_id", "window", "b"
    ).where(F.col("start") >= -slop)  # with moved words, a passage may seem to start before the text
    second = index.select(F.col("doc_id").alias("_doc"), F.col("term").alias("_term"), F.col("pos").alias("_pos"))
    meets = (F.col("doc_id") == F.col("_doc")) & (F.col("b.term") == F.col("_term")) & (
        F.abs(F.col("_pos") - F.col("b.offset") - F.col("start")) <= slop
    )
    places = first.where("b IS NOT NULL").join(second, meets, "left_semi").unionByName(first.where("b IS NULL"))
    places = places.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "start", "window")).alias("_places"))

    texts = documents.select(F.col("doc_id").alias("_doc"), "text").join(places, F.col("_doc") == F.col("doc_id"))
    told = texts.select("doc_id", "_places", F.transform(_raw_words(F.col("text")), _folded).alias("_words"))
    first_of = lambda p, more: F.greatest(p["start"] - more, F.lit(0))
    part = lambda p, more: F.slice("_words", first_of(p, more) + 1, F.greatest(p["start"] + F.size(p["window"]) + more - first_of(p, more), F.lit(0)))
    exactly = lambda p: (p["start"] >= 0) & (part(p, 0) == p["window"])
    spans = lambda column: F.transform(column, lambda p: F.struct(p["item_id"].alias("item_id"), p["start"].alias("start"), F.size(p["window"]).alias("words")))
    found = told.select(
        "doc_id",
        F.filter("_places", lambda p: exactly(p)).alias("_exact"),
        F.filter("_places", lambda p: ~exactly(p) & (F.size(F.array_except(p["window"], part(p, slop))) == 0)).alias("_near"),
    )
    return found.groupBy("doc_id").agg(F.first(spans(F.col("_exact"))).alias("phrases"), F.first(spans(F.col("_near"))).alias("near"))


def count_words(text: Column) -> Column:
    """Number of words of the whole text; 0 for null."""
    words = _raw_words(text)
    return F.greatest(F.size(words) - (F.element_at(words, 1) == "").cast("int") - (F.element_at(words, -1) == "").cast("int"), F.lit(0)).cast("long")


def hit_words(phrases: Column) -> Column:
    """Number of words of a document that lie in any of its ``phrases``."""
    inside = F.flatten(F.transform(phrases, lambda p: F.sequence(p["start"], p["start"] + p["words"] - 1)))
    return F.size(F.array_distinct(inside)).cast("long")
