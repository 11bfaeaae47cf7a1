"""Full-text search of the stored snapshot for the phrases of the search grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import broadcast_if_small, materialize

_DOC = ["id", "title", "digest"]
#: Pairs of a document's word and a phrase with it that a task scores and sorts, on average.
PART_SCORES = 100_000


def words(text: Column) -> Column:
    """Runs of letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def search_adverts(searches: DataFrame, raw: DataFrame, k: int = 20, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` best adverts for each phrase of ``searches`` by BM25 over title and description.

    A document is a different (id, title, description). Texts are read once and never shuffled:
    only the words of the phrases leave the scan, counted by document. All words of a document
    then meet in one task, which scores it for every phrase and sends on its ``k`` best at most.
    Ties go by id and title.
    """
    phrases = searches.select(F.array_join(words(F.col("job_title")), " ").alias("phrase")).where("phrase <> ''").distinct()
    terms = materialize(phrases.select("phrase", F.explode(F.array_distinct(F.split("phrase", " "))).alias("word")))
    wanted = terms.select("word").distinct()

    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    digest = F.coalesce(F.sha2(F.col("description").cast("binary"), 256), F.lit("")).alias("digest")
    read = raw.select("id", "title", digest, words(text).alias("words"))
    # Repeated rows are one document: its words are counted in all of them and shared out again.
    documents = materialize(read.groupBy(*_DOC).agg(F.first(F.size("words")).alias("length"), F.count(F.lit(1)).alias("copies")))
    counted = read.select(*_DOC, F.explode("words").alias("word")).join(broadcast_if_small(wanted), "word").groupBy(*_DOC, "word").agg(F.count(F.lit(1)).alias("n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _DOC]
    renamed = documents.select(*(F.col(c).alias(f"_{c}") for c in _DOC), "length", "copies")
    held = materialize(counted.join(renamed, same).select(*_DOC, "word", "length", (F.col("n") / F.col("copies")).alias("f")))

    total, mean = documents.agg(F.count(F.lit(1)), F.avg("length")).first()
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = spread.select("word", "n", F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    weight = F.col("rarity") * (k1 + 1) * F.col("f") / (F.col("f") + k1 * (1 - b + b * F.col("length") / F.lit(mean or 1.0)))
    asked = materialize(terms.join(rarity, "word"))
    parts = (asked.agg(F.sum("n")).first()[0] or 0) // PART_SCORES + 1
    scored = held.repartition(parts, *_DOC).join(broadcast_if_small(asked.drop("n")), "word").groupBy("phrase", *_DOC).agg(F.round(F.sum(weight), 9).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), F.asc_nulls_last("id"), F.asc_nulls_last("title"), "digest")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("phrase", "rank", "id", "title", "score")


# Reference SQL (DuckDB) over ``job_searches`` and ``raw_job_postings`` views.
SEARCH_STORED_ADVERTS_SQL = r"""WITH phrases AS (
    SELECT DISTINCT array_to_string(regexp_extract_all(lower(job_title), '[\p{L}\p{Nd}]+'), ' ') AS phrase FROM job_searches
), docs AS (
    SELECT id, title, description, regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '[\p{L}\p{Nd}]+') AS words
    FROM (SELECT DISTINCT id, title, description FROM raw_job_postings)
), numbered AS (SELECT *, row_number() OVER () AS doc, len(words) AS length FROM docs
), terms AS (SELECT DISTINCT phrase, unnest(string_split(phrase, ' ')) AS word FROM phrases WHERE phrase <> ''
), held AS (
    SELECT doc, word, count(*) AS f FROM (SELECT doc, unnest(words) AS word FROM numbered) WHERE word IN (SELECT word FROM terms) GROUP BY ALL
), spread AS (SELECT word, count(*) AS n FROM held GROUP BY word
), totals AS (SELECT count(*) AS total, avg(length) AS mean FROM numbered
), scored AS (
    SELECT phrase, doc, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 9) AS score
    FROM terms JOIN held USING (word) JOIN spread USING (word) JOIN numbered USING (doc), totals GROUP BY phrase, doc
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, id, title NULLS LAST, description NULLS LAST) AS INTEGER) AS rank,
       id, title, score
FROM scored JOIN numbered USING (doc) QUALIFY rank <= 20"""
