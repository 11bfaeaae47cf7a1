"""Staging model: the raw snapshot cleaned into one staged row per raw row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import dates, salary, text

# The staging model as DuckDB SQL over a ``raw_job_postings`` view; also the CTE the other
# reference queries build on. ``trim(x, ' ')`` strips U+0020 only, as Spark's ``trim`` does.
STAGED_POSTINGS_CTE = """
staged AS (
    SELECT
        id,
        job_title_short AS role,
        title,
        company_name,
        job_posted_date,
        trim(split_part(location, ',', 1), ' ') AS city,
        trim(split_part(location, ',', 2), ' ') AS region,
        salary_min AS minimum_salary,
        salary_max AS maximum_salary,
        round((salary_min + salary_max) / 2, 0) AS salary_avg_year,
        coalesce(contract_type, 'n/a') AS contract_type,
        description,
        load_date
    FROM raw_job_postings
)"""

STAGED_POSTINGS_SQL = f"WITH {STAGED_POSTINGS_CTE.strip()}\nSELECT * FROM staged"


def stage_postings(raw: DataFrame) -> DataFrame:
    """Rename raw columns, split the location, add the strict midpoint, default the contract type.

    One staged row per raw row: repeated ids and rows are kept and nothing is filtered.
    """
    loc = F.col("location")
    return raw.select(
        "id",
        F.col("job_title_short").alias("role"),
        "title",
        "company_name",
        "job_posted_date",
        text.city(loc).alias("city"),
        text.region(loc).alias("region"),
        F.col("salary_min").alias("minimum_salary"),
        F.col("salary_max").alias("maximum_salary"),
        salary.strict_midpoint("salary_min", "salary_max").alias("salary_avg_year"),
        F.coalesce(F.col("contract_type"), F.lit("n/a")).alias("contract_type"),
        "description",
        "load_date",
    )


def with_date_parts(stg: DataFrame) -> DataFrame:
    """Week (ISO) and month of posting per staged row; NULL for a NULL date."""
    day = dates.posting_day("job_posted_date")
    return stg.select(
        "id",
        "job_posted_date",
        dates.iso_week(day).alias("week_posted"),
        F.month(day).alias("month_posted"),
    )


def with_salary_flags(stg: DataFrame) -> DataFrame:
    """Missing-salary and fixed-salary flags per staged row."""
    return stg.select(
        "id",
        "minimum_salary",
        "maximum_salary",
        salary.salary_missing("minimum_salary", "maximum_salary").alias("is_salary_missing"),
        salary.salary_fixed("minimum_salary", "maximum_salary").alias("is_fixed_salary"),
    )


DATE_PARTS_SQL = f"""WITH {STAGED_POSTINGS_CTE.strip()}
SELECT id, job_posted_date,
       CAST(weekofyear(CAST(job_posted_date AS DATE)) AS INTEGER) AS week_posted,
       CAST(month(CAST(job_posted_date AS DATE)) AS INTEGER) AS month_posted
FROM staged"""

SALARY_FLAGS_SQL = f"""WITH {STAGED_POSTINGS_CTE.strip()}
SELECT id, minimum_salary, maximum_salary,
       (minimum_salary IS NULL OR maximum_salary IS NULL) AS is_salary_missing,
       coalesce(minimum_salary = maximum_salary, false) AS is_fixed_salary
FROM staged"""
