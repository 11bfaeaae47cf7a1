"""Role, location, date and company dimensions derived from staged postings.

Each dimension is the set of distinct members with a gap-free key in member order
(``R1``, ``R2``, ... unpadded, so ``R10`` sorts before ``R2`` as text). Keys are positional:
a new member renumbers later ones, so the fact is always rebuilt with its dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import dates
from hirelake.operators.surrogate import number_in_order
from hirelake.plans.staging import STAGED_POSTINGS_CTE


def dim_role(stg: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL roles, keyed ``R<n>`` in byte order of the role."""
    members = stg.select("role").where(F.col("role").isNotNull()).distinct()
    return number_in_order(members, [F.col("role").asc()], "role_id", "R", partitions)


def dim_location(stg: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct (city, region) pairs, the (NULL, NULL) pair included, keyed ``L<n>``.

    Ordered by city then region with NULL after every value.
    """
    members = stg.select("city", "region").distinct()
    order = [F.col("city").asc_nulls_last(), F.col("region").asc_nulls_last()]
    return number_in_order(members, order, "location_id", "L", partitions)


def dim_date(stg: DataFrame) -> DataFrame:
    """One row per calendar day with postings, with calendar attributes, in day order."""
    days = (
        stg.select(dates.posting_day("job_posted_date").alias("date_day"))
        .where(F.col("date_day").isNotNull())
        .distinct()
    )
    d = F.col("date_day")
    return days.select(
        dates.date_key(d).alias("date_id"),
        d,
        dates.day_name(d).alias("day_name"),
        dates.month_name(d).alias("month_name"),
        F.month(d).alias("month_number"),
        F.year(d).alias("year"),
        dates.iso_week(d).alias("week_number"),
    ).orderBy("date_day")


def dim_company(stg: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL company names, keyed ``C<n>`` in byte order; exact names, no folding."""
    members = stg.select("company_name").where(F.col("company_name").isNotNull()).distinct()
    return number_in_order(members, [F.col("company_name").asc()], "company_id", "C", partitions)


# Reference SQL (DuckDB) for the dimensions, as CTEs over the ``staged`` CTE. DuckDB
# compares VARCHAR by bytes and its ``ORDER BY`` puts NULL last, matching the member order.
DIM_ROLE_CTE = """dim_role AS (
    SELECT 'R' || CAST(row_number() OVER (ORDER BY role) AS VARCHAR) AS role_id, role
    FROM (SELECT DISTINCT role FROM staged WHERE role IS NOT NULL)
)"""

DIM_LOCATION_CTE = """dim_location AS (
    SELECT 'L' || CAST(row_number() OVER (ORDER BY city ASC NULLS LAST, region ASC NULLS LAST) AS VARCHAR)
               AS location_id,
           city, region
    FROM (SELECT DISTINCT city, region FROM staged)
)"""

DIM_DATE_CTE = """dim_date AS (
    SELECT strftime(date_day, '%Y%m%d') AS date_id, date_day,
           strftime(date_day, '%a') AS day_name, strftime(date_day, '%B') AS month_name,
           CAST(month(date_day) AS INTEGER) AS month_number, CAST(year(date_day) AS INTEGER) AS year,
           CAST(weekofyear(date_day) AS INTEGER) AS week_number
    FROM (SELECT DISTINCT CAST(job_posted_date AS DATE) AS date_day FROM staged WHERE job_posted_date IS NOT NULL)
)"""

DIM_COMPANY_CTE = """dim_company AS (
    SELECT 'C' || CAST(row_number() OVER (ORDER BY company_name) AS VARCHAR) AS company_id, company_name
    FROM (SELECT DISTINCT company_name FROM staged WHERE company_name IS NOT NULL)
)"""

_WITH = f"WITH {STAGED_POSTINGS_CTE.strip()}"
DIM_ROLE_SQL = f"{_WITH},\n{DIM_ROLE_CTE}\nSELECT * FROM dim_role"
DIM_LOCATION_SQL = f"{_WITH},\n{DIM_LOCATION_CTE}\nSELECT * FROM dim_location"
DIM_DATE_SQL = f"{_WITH},\n{DIM_DATE_CTE}\nSELECT * FROM dim_date ORDER BY date_day"
DIM_COMPANY_SQL = f"{_WITH},\n{DIM_COMPANY_CTE}\nSELECT * FROM dim_company"
