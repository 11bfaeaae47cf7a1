"""Words that set the adverts of one role apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.plans.staging import STAGED_POSTINGS_CTE


def distinctive_terms(stg: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms of each role with the largest excess over what their overall frequency predicts.

    A term is a run of letters and digits of the lower-cased description and counts once per
    posting. Counts are aggregated per role and term before anything else is shuffled, so a
    common word costs a row per role and task.
    """
    described = stg.where("role IS NOT NULL AND description IS NOT NULL")
    roles = described.groupBy("role").agg(F.count(F.lit(1)).alias("n_role"))
    total = roles.agg(F.sum("n_role")).first()[0] or 1
    words = F.array_distinct(F.split(F.lower("description"), r"[^\p{L}\p{Nd}]+"))
    both = described.select("role", F.explode(words).alias("term")).where("term <> ''").groupBy("role", "term").agg(F.count(F.lit(1)).alias("n_postings"))
    counted = both.withColumn("n_term", F.sum("n_postings").over(Window.partitionBy("term"))).join(roles, "role")
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    # The excess times the number of postings is a whole number, so that equal ones tie.
    scaled = exact("n_postings") * F.lit(total).cast("decimal(18,0)") - exact("n_role") * exact("n_term")
    best = Window.partitionBy("role").orderBy(F.desc("_scaled"), "term")
    return (
        counted.withColumn("_scaled", scaled).where("_scaled > 0")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("role", "rank", "term", "n_postings", (F.col("_scaled").cast("double") / total).alias("excess"))
    )


# Reference SQL (DuckDB) over a ``raw_job_postings`` view.
DISTINCTIVE_TERMS_SQL = rf"""WITH {STAGED_POSTINGS_CTE.strip()},
described AS (SELECT role, list_distinct(regexp_extract_all(lower(description), '[\p{{L}}\p{{Nd}}]+')) AS terms
              FROM staged WHERE role IS NOT NULL AND description IS NOT NULL),
pairs AS (SELECT role, unnest(terms) AS term FROM described),
roles AS (SELECT role, count(*) AS n_role FROM described GROUP BY role),
terms AS (SELECT term, count(*) AS n_term FROM pairs GROUP BY term),
scored AS (
    SELECT role, term, count(*) AS n_postings,
           count(*) * (SELECT count(*) FROM described) - any_value(n_role) * any_value(n_term) AS scaled
    FROM pairs JOIN roles USING (role) JOIN terms USING (term) GROUP BY role, term)
SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY scaled DESC, term) AS INTEGER) AS rank, term, n_postings,
       scaled / (SELECT count(*) FROM described) AS excess
FROM scored WHERE scaled > 0 QUALIFY rank <= 20"""
