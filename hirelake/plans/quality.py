"""Data-quality reports over the raw snapshot and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import normalized_name
from hirelake.plans.facts import FACT_CITY_CTES
from hirelake.session import DEFAULT_BROADCAST_BYTES, broadcast_if_small


def salary_anomalies(raw: DataFrame) -> DataFrame:
    """Raw rows whose salary bounds are swapped, hourly-sized, outsized or one-sided (first issue)."""
    lo, hi = F.col("salary_min"), F.col("salary_max")
    both = lo.isNotNull() & hi.isNotNull()
    issue = (
        F.when(both & (lo > hi), F.lit("swapped"))
        .when((lo < 1000) | (hi < 1000), F.lit("below_1000"))
        .when(both & (lo > 0) & (hi > 0) & (hi > lo * 3), F.lit("ratio_over_3"))
        .when(lo.isNull() != hi.isNull(), F.lit("one_sided"))
    )
    return raw.select("id", "salary_min", "salary_max", issue.alias("issue")).where(F.col("issue").isNotNull())


def ambiguous_cities(stg: DataFrame, locations: DataFrame) -> DataFrame:
    """Cities with several regions and the extra fact rows the city-only join gives them."""
    regions = (
        locations.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_regions"))
        .where(F.col("n_regions") >= 2)
    )
    postings = stg.groupBy("city").agg(F.count(F.lit(1)).alias("_n_rows"))
    return regions.join(postings, "city", "left").select(
        "city",
        "n_regions",
        (F.coalesce(F.col("_n_rows"), F.lit(0)) * (F.col("n_regions") - 1)).cast("bigint").alias("fanout_rows"),
    )


def unresolved_fact_keys(
    fact: DataFrame,
    roles: DataFrame,
    locations: DataFrame,
    days: DataFrame,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Fact rows per (key, reason) whose key is NULL or missing from its dimension."""
    keyed = fact.select("role_id", "location_id", "date_id")
    checks = []
    for key, dim in (("role_id", roles), ("location_id", locations), ("date_id", days)):
        known = broadcast_if_small(dim.select(F.col(key).alias(f"_k_{key}")).distinct(), max_broadcast_bytes)
        keyed = keyed.join(known, F.col(key) == F.col(f"_k_{key}"), "left")
        checks.append((key, "null", F.col(key).isNull()))
        checks.append((key, "dangling", F.col(key).isNotNull() & F.col(f"_k_{key}").isNull()))
    counts = keyed.agg(*[F.count(F.when(cond, 1)).alias(f"{k}|{r}") for k, r, cond in checks])
    pairs = F.array(
        *[F.struct(F.lit(k).alias("key_name"), F.lit(r).alias("reason"), F.col(f"`{k}|{r}`").alias("n_rows")) for k, r, _ in checks]
    )
    return counts.select(F.inline(pairs)).where(F.col("n_rows") > 0)


def company_name_variants(raw: DataFrame) -> DataFrame:
    """Normalized company names (trimmed, lower-cased) that several exact spellings share."""
    named = raw.where(F.col("company_name").isNotNull())
    return (
        named.groupBy(normalized_name("company_name").alias("norm"))
        .agg(F.countDistinct("company_name").alias("n_variants"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_variants") >= 2)
    )


# Reference SQL (DuckDB) over a ``raw_job_postings`` view.
SALARY_ANOMALIES_SQL = """SELECT id, salary_min, salary_max, issue FROM (
    SELECT id, salary_min, salary_max,
           CASE WHEN salary_min > salary_max THEN 'swapped'
                WHEN salary_min < 1000 OR salary_max < 1000 THEN 'below_1000'
                WHEN salary_min > 0 AND salary_max > 0 AND salary_max > 3 * salary_min THEN 'ratio_over_3'
                WHEN (salary_min IS NULL) <> (salary_max IS NULL) THEN 'one_sided' END AS issue
    FROM raw_job_postings
) WHERE issue IS NOT NULL"""

AMBIGUOUS_CITIES_SQL = f"""{FACT_CITY_CTES}
SELECT l.city, l.n_regions, CAST(coalesce(s.n, 0) * (l.n_regions - 1) AS BIGINT) AS fanout_rows
FROM (SELECT city, count(*) AS n_regions FROM dim_location WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 2) l
LEFT JOIN (SELECT city, count(*) AS n FROM staged GROUP BY city) s ON s.city = l.city"""

UNRESOLVED_FACT_KEYS_SQL = f"""{FACT_CITY_CTES},
checks AS (
    SELECT 'role_id' AS key_name, CASE WHEN role_id IS NULL THEN 'null'
           WHEN role_id NOT IN (SELECT role_id FROM dim_role) THEN 'dangling' END AS reason FROM fact
    UNION ALL
    SELECT 'location_id', CASE WHEN location_id IS NULL THEN 'null'
           WHEN location_id NOT IN (SELECT location_id FROM dim_location) THEN 'dangling' END FROM fact
    UNION ALL
    SELECT 'date_id', CASE WHEN date_id IS NULL THEN 'null'
           WHEN date_id NOT IN (SELECT date_id FROM dim_date) THEN 'dangling' END FROM fact
)
SELECT key_name, reason, count(*) AS n_rows FROM checks WHERE reason IS NOT NULL GROUP BY key_name, reason"""

COMPANY_NAME_VARIANTS_SQL = """SELECT lower(regexp_replace(company_name, '^\\s+|\\s+$', '', 'g')) AS norm,
       count(DISTINCT company_name) AS n_variants, count(*) AS n_rows
FROM raw_job_postings WHERE company_name IS NOT NULL
GROUP BY norm HAVING count(DISTINCT company_name) >= 2"""
