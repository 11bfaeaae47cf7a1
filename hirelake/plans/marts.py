"""Reports over the star schema and staged postings.

All are grouped aggregations: Spark aggregates partially on the map side, so a hot group
(one agency or one search holding a large share of the rows) costs one partial row per
task, not a skewed shuffle. Averages are of whole-number midpoints, so sums are exact and
results do not depend on partitioning. Report order is applied last, on the small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import dates, keywords, salary
from hirelake.plans.facts import FACT_CITY_CTES, FACT_CITY_REGION_CTES
from hirelake.plans.staging import STAGED_POSTINGS_CTE


def _avg_salary(name: str = "average_salary"):
    return salary.round_half_away(F.avg("salary_avg_year")).alias(name)


def salary_by_role(fact: DataFrame, roles: DataFrame) -> DataFrame:
    """Average midpoint per role over the fact rows, best paid first; a NULL role is its own group."""
    return (
        fact.groupBy("role_id").agg(_avg_salary())
        .join(roles.select("role_id", "role"), "role_id", "left")
        .select(F.col("role").alias("roles"), "average_salary")
        .orderBy(F.col("average_salary").desc_nulls_first(), F.col("roles").asc_nulls_last())
    )


def salary_sums(stg: DataFrame) -> DataFrame:
    """(role, region, located, total, n): sums of salary midpoints and how many they are.

    A city with several regions counts in each of them, as in the city-matched fact. Rows
    without a city have no location.
    """
    cells = stg.groupBy("role", "city").agg(F.sum("salary_avg_year").alias("total"), F.count("salary_avg_year").alias("n"))
    regions = stg.where("city IS NOT NULL").select("city", "region", F.lit(True).alias("located")).distinct()
    met = cells.join(regions, "city", "left").withColumn("located", F.coalesce("located", F.lit(False)))
    return met.groupBy("role", "region", "located").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


# Spark SQL bodies of the report views over the stored sums.
SALARY_BY_ROLE_VIEW = """SELECT role AS roles, round(try_divide(sum(total), sum(n)), 0) AS average_salary
FROM {sums} GROUP BY role ORDER BY average_salary DESC NULLS FIRST, roles ASC NULLS LAST"""

SALARY_BY_LOCATION_VIEW = """SELECT role, coalesce(region, 'n/a') AS region, average_salary_by_location FROM (
    SELECT role, region, round(try_divide(sum(total), sum(n)), 0) AS average_salary_by_location
    FROM {sums} WHERE located AND role IS NOT NULL GROUP BY role, region
)
ORDER BY role ASC NULLS LAST, average_salary_by_location DESC NULLS FIRST, region ASC NULLS LAST"""


def salary_range_by_role(stg: DataFrame) -> DataFrame:
    """``salary_by_role`` of the city-matched fact plus the lowest minimum and highest maximum salary.

    Postings are summed up by role and location first. A city with several regions then
    counts once for each, as in the fact, by weighting the sums instead of repeating postings.
    """
    cells = stg.groupBy("role", "city", "region").agg(
        F.sum("salary_avg_year").alias("_sum"), F.count("salary_avg_year").alias("_n"),
        F.min("minimum_salary").alias("_low"), F.max("maximum_salary").alias("_high"),
    )
    regions = stg.select("city", "region").distinct().groupBy("city").agg(F.count(F.lit(1)).alias("_regions"))
    times = F.coalesce("_regions", F.lit(1))
    average = F.try_divide(F.sum(F.col("_sum") * times), F.sum(F.col("_n") * times))
    return (
        cells.join(regions, "city", "left")
        .groupBy(F.col("role").alias("roles"))
        .agg(salary.round_half_away(average).alias("average_salary"), F.min("_low").alias("min_salary"), F.max("_high").alias("max_salary"))
        .orderBy(F.col("average_salary").desc_nulls_first(), F.col("roles").asc_nulls_last())
    )


def _by_role_and_region(averages: DataFrame) -> DataFrame:
    return averages.select("role", F.coalesce(F.col("region"), F.lit("n/a")).alias("region"), "average_salary_by_location").orderBy(
        F.col("role").asc_nulls_last(),
        F.col("average_salary_by_location").desc_nulls_first(),
        F.col("region").asc_nulls_last(),
    )


def salary_by_location(fact: DataFrame, roles: DataFrame, locations: DataFrame) -> DataFrame:
    """Average midpoint per (role, region); rows without a location or role are dropped.

    A NULL region is labelled ``n/a`` after grouping. Order: role, then best-paid region.
    """
    average = F.try_divide(F.sum("_sum"), F.sum("_n"))
    return _by_role_and_region(
        fact.groupBy("role_id", "location_id")
        .agg(F.sum("salary_avg_year").alias("_sum"), F.count("salary_avg_year").alias("_n"))
        .join(locations.select("location_id", "region"), "location_id")
        .join(roles.select("role_id", "role"), "role_id")
        .groupBy("role", "region")
        .agg(salary.round_half_away(average).alias("average_salary_by_location"))
    )


def salary_by_role_and_region(stg: DataFrame) -> DataFrame:
    """``salary_by_location`` with every posting counted once, in its own region."""
    known = stg.where(F.col("role").isNotNull())
    return _by_role_and_region(known.groupBy("role", "region").agg(_avg_salary("average_salary_by_location")))


def remote_distribution(stg: DataFrame) -> DataFrame:
    """Postings per (role, city, region, work mode) and each mode's share of its location."""
    counts = stg.groupBy("role", "city", "region", keywords.work_mode("description").alias("work_mode")).agg(
        F.count(F.lit(1)).alias("n_postings")
    )
    loc = Window.partitionBy("role", "city", "region")
    return counts.withColumn("share", F.col("n_postings") / F.sum("n_postings").over(loc))


def hiring_trends(stg: DataFrame, grain: str = "week") -> DataFrame:
    """Postings per role and week (Monday start) or calendar month; NULL dates are left out."""
    if grain == "week":
        bucket = dates.week_start("job_posted_date").alias("week_start")
    elif grain == "month":
        bucket = dates.month_start("job_posted_date").alias("month_start")
    else:
        raise ValueError(f"grain must be 'week' or 'month', got {grain!r}")
    return (
        stg.where(F.col("job_posted_date").isNotNull())
        .groupBy("role", bucket)
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def hiring_week_over_week(weekly: DataFrame) -> DataFrame:
    """Weekly postings per role beside the same role's count 7 days earlier (0 when absent)."""
    cur = weekly.where(F.col("role").isNotNull())
    prev = cur.select(
        F.col("role").alias("_p_role"),
        F.date_add(F.col("week_start"), 7).alias("_p_week"),
        F.col("n_postings").alias("_p_n"),
    )
    joined = cur.join(prev, (F.col("role") == F.col("_p_role")) & (F.col("week_start") == F.col("_p_week")), "left")
    prev_n = F.coalesce(F.col("_p_n"), F.lit(0)).cast("bigint")
    return joined.select(
        "role", "week_start", "n_postings", prev_n.alias("prev_n_postings"), (F.col("n_postings") - prev_n).alias("change")
    )


def salary_by_contract_type(stg: DataFrame) -> DataFrame:
    """Postings and average midpoint per (role, contract type)."""
    return stg.groupBy("role", "contract_type").agg(F.count(F.lit(1)).alias("n_postings"), _avg_salary())


def top_hiring_companies(stg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with the most distinct postings per role (ties by name)."""
    counts = (
        stg.where(F.col("role").isNotNull() & F.col("company_name").isNotNull())
        .groupBy("role", "company_name")
        .agg(F.countDistinct("id").alias("n_postings"))
    )
    w = Window.partitionBy("role").orderBy(F.col("n_postings").desc(), F.col("company_name").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("role", "rank", "company_name", "n_postings")


_AGE_BANDS = [(7, "0-7"), (30, "8-30"), (90, "31-90"), (365, "91-365")]


def posting_freshness(stg: DataFrame) -> DataFrame:
    """Postings per role and age band (days from posting day to load day)."""
    age = F.datediff(F.to_date("load_date"), F.to_date("job_posted_date"))
    band = F.when(age <= 7, F.lit("0-7"))
    for limit, label in _AGE_BANDS[1:]:
        band = band.when(age <= limit, F.lit(label))
    band = band.otherwise(F.lit("over_365"))
    return (
        stg.where(F.col("job_posted_date").isNotNull())
        .groupBy("role", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def remote_share_trend(stg: DataFrame) -> DataFrame:
    """Share of remote-flagged postings per role and calendar month."""
    remote = keywords.remote_flag("description").cast("long")
    return (
        stg.where(F.col("job_posted_date").isNotNull() & F.col("description").isNotNull())
        .groupBy("role", dates.month_start("job_posted_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n_postings"), F.sum(remote).alias("n_remote"))
        .withColumn("remote_share", F.col("n_remote") / F.col("n_postings"))
    )


def salary_histogram(stg: DataFrame, width: float = 5000.0) -> DataFrame:
    """Postings per role in fixed-width midpoint bands."""
    return (
        stg.where(F.col("salary_avg_year").isNotNull())
        .groupBy("role", salary.salary_band_low("salary_avg_year", width).alias("band_low"))
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def salary_rollup_region_city(stg: DataFrame) -> DataFrame:
    """Average midpoint per (role, region, city) with subtotals per (role, region), role and overall."""
    level = F.lit(3) - (F.grouping("role") + F.grouping("region") + F.grouping("city"))
    return stg.rollup("role", "region", "city").agg(
        level.cast("int").alias("level"), F.count(F.lit(1)).alias("n_postings"), _avg_salary()
    ).select("role", "region", "city", "level", "n_postings", "average_salary")


def skill_mentions_by_role(stg: DataFrame, skills: Sequence[str] = keywords.DEFAULT_SKILLS) -> DataFrame:
    """Per role and keyword: postings with a description, those mentioning the keyword, and the share.

    One aggregation computes every keyword's count in the same pass; the per-keyword rows
    are unfolded from the small per-role result.
    """
    skills = list(dict.fromkeys(skills))
    aggs = [F.count(F.lit(1)).alias("n_postings")] + [
        F.sum(keywords.mentions("description", s).cast("long")).alias(f"_k{i}") for i, s in enumerate(skills)
    ]
    per_role = stg.where(F.col("description").isNotNull()).groupBy("role").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(s).alias("keyword"), F.col(f"_k{i}").alias("n_mentions")) for i, s in enumerate(skills)])
    return per_role.select("role", "n_postings", F.inline(pairs)).select(
        "role", "keyword", "n_postings", "n_mentions", (F.col("n_mentions") / F.col("n_postings")).alias("share")
    )


# Reference SQL (DuckDB) over a ``raw_job_postings`` view.
_STAGED = f"WITH {STAGED_POSTINGS_CTE.strip()}"
_REMOTE = "(contains(lower(description), 'remote') OR contains(lower(description), 'hybrid') OR contains(lower(description), 'work from home'))"

SALARY_BY_ROLE_SQL = f"""{FACT_CITY_CTES}
SELECT r.role AS roles, round(avg(f.salary_avg_year), 0) AS average_salary
FROM fact f LEFT JOIN dim_role r ON f.role_id = r.role_id
GROUP BY r.role
ORDER BY average_salary DESC NULLS FIRST, roles ASC NULLS LAST"""

SALARY_RANGE_BY_ROLE_SQL = f"""{FACT_CITY_CTES}
SELECT r.role AS roles, round(avg(f.salary_avg_year), 0) AS average_salary,
       min(f.minimum_salary) AS min_salary, max(f.maximum_salary) AS max_salary
FROM fact f LEFT JOIN dim_role r ON f.role_id = r.role_id
GROUP BY r.role
ORDER BY average_salary DESC NULLS FIRST, roles ASC NULLS LAST"""


def _salary_by_location_sql(ctes: str) -> str:
    return f"""{ctes}
SELECT role, coalesce(region, 'n/a') AS region, average_salary_by_location FROM (
    SELECT r.role, l.region, round(avg(f.salary_avg_year), 0) AS average_salary_by_location
    FROM fact f
    JOIN dim_location l ON f.location_id = l.location_id
    JOIN dim_role r ON f.role_id = r.role_id
    GROUP BY r.role, l.region
)
ORDER BY role, average_salary_by_location DESC NULLS FIRST, coalesce(region, 'n/a')"""


SALARY_BY_LOCATION_SQL = _salary_by_location_sql(FACT_CITY_CTES)
SALARY_BY_LOCATION_CITY_REGION_SQL = _salary_by_location_sql(FACT_CITY_REGION_CTES)

REMOTE_DISTRIBUTION_SQL = f"""{_STAGED},
modes AS (
    SELECT role, city, region,
           CASE WHEN description IS NULL THEN 'unknown' WHEN {_REMOTE} THEN 'remote' ELSE 'on_site' END AS work_mode
    FROM staged
)
SELECT role, city, region, work_mode, count(*) AS n_postings,
       count(*) / sum(count(*)) OVER (PARTITION BY role, city, region) AS share
FROM modes GROUP BY role, city, region, work_mode"""

HIRING_TRENDS_WEEKLY_SQL = f"""{_STAGED}
SELECT role, CAST(date_trunc('week', job_posted_date) AS DATE) AS week_start, count(*) AS n_postings
FROM staged WHERE job_posted_date IS NOT NULL GROUP BY ALL"""

HIRING_TRENDS_MONTHLY_SQL = f"""{_STAGED}
SELECT role, CAST(date_trunc('month', job_posted_date) AS DATE) AS month_start, count(*) AS n_postings
FROM staged WHERE job_posted_date IS NOT NULL GROUP BY ALL"""

HIRING_WEEK_OVER_WEEK_SQL = f"""{_STAGED},
weekly AS (
    SELECT role, CAST(date_trunc('week', job_posted_date) AS DATE) AS week_start, count(*) AS n_postings
    FROM staged WHERE job_posted_date IS NOT NULL AND role IS NOT NULL GROUP BY ALL
)
SELECT c.role, c.week_start, c.n_postings, coalesce(p.n_postings, 0) AS prev_n_postings,
       c.n_postings - coalesce(p.n_postings, 0) AS change
FROM weekly c LEFT JOIN weekly p ON c.role = p.role AND p.week_start = c.week_start - INTERVAL 7 DAY"""

SALARY_BY_CONTRACT_TYPE_SQL = f"""{_STAGED}
SELECT role, contract_type, count(*) AS n_postings, round(avg(salary_avg_year), 0) AS average_salary
FROM staged GROUP BY role, contract_type"""

TOP_HIRING_COMPANIES_SQL = f"""{_STAGED},
counts AS (
    SELECT role, company_name, count(DISTINCT id) AS n_postings
    FROM staged WHERE role IS NOT NULL AND company_name IS NOT NULL GROUP BY role, company_name
)
SELECT role, CAST(rank AS INTEGER) AS rank, company_name, n_postings FROM (
    SELECT *, row_number() OVER (PARTITION BY role ORDER BY n_postings DESC, company_name) AS rank FROM counts
) WHERE rank <= 10"""

POSTING_FRESHNESS_SQL = f"""{_STAGED},
ages AS (
    SELECT role, CAST(load_date AS DATE) - CAST(job_posted_date AS DATE) AS age_days
    FROM staged WHERE job_posted_date IS NOT NULL
)
SELECT role,
       CASE WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 30 THEN '8-30' WHEN age_days <= 90 THEN '31-90'
            WHEN age_days <= 365 THEN '91-365' ELSE 'over_365' END AS age_band,
       count(*) AS n_postings
FROM ages GROUP BY ALL"""

REMOTE_SHARE_TREND_SQL = f"""{_STAGED}
SELECT role, CAST(date_trunc('month', job_posted_date) AS DATE) AS month_start, count(*) AS n_postings,
       CAST(sum(CASE WHEN {_REMOTE} THEN 1 ELSE 0 END) AS BIGINT) AS n_remote,
       sum(CASE WHEN {_REMOTE} THEN 1 ELSE 0 END) / count(*) AS remote_share
FROM staged WHERE job_posted_date IS NOT NULL AND description IS NOT NULL GROUP BY role, month_start"""

SALARY_HISTOGRAM_SQL = f"""{_STAGED}
SELECT role, CAST(floor(salary_avg_year / 5000) * 5000 AS DOUBLE) AS band_low, count(*) AS n_postings
FROM staged WHERE salary_avg_year IS NOT NULL GROUP BY ALL"""

SALARY_ROLLUP_REGION_CITY_SQL = f"""{_STAGED}
SELECT role, region, city,
       CAST(3 - (grouping(role) + grouping(region) + grouping(city)) AS INTEGER) AS level,
       count(*) AS n_postings, round(avg(salary_avg_year), 0) AS average_salary
FROM staged GROUP BY ROLLUP (role, region, city)"""


def skill_mentions_sql(skills: Sequence[str] = keywords.DEFAULT_SKILLS) -> str:
    """Reference SQL (DuckDB) for ``skill_mentions_by_role`` with the given keywords."""
    values = ", ".join("('" + s.replace("'", "''") + "')" for s in dict.fromkeys(skills))
    return f"""{_STAGED},
kw(keyword) AS (VALUES {values}),
described AS (SELECT role, lower(description) AS d FROM staged WHERE description IS NOT NULL)
SELECT x.role, kw.keyword, count(*) AS n_postings,
       count(*) FILTER (WHERE contains(x.d, lower(kw.keyword))) AS n_mentions,
       n_mentions / n_postings AS share
FROM described x CROSS JOIN kw
GROUP BY x.role, kw.keyword"""


SKILL_MENTIONS_BY_ROLE_SQL = skill_mentions_sql()
