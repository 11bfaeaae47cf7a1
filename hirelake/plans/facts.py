"""The postings fact: staged postings with role, location and date keys.

Two location matches exist. ``city`` joins on the city alone (the default, kept for
compatibility with existing reports): a city that occurs with several regions matches each
of them, so its postings fan out and count once per region in every report. ``city_region`` matches city and region
null-safely and gives exactly one fact row per staged row.

Dimensions are small, so each is broadcast after its row count is checked; the fact side
is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import dates
from hirelake.plans.dimensions import DIM_COMPANY_CTE, DIM_DATE_CTE, DIM_LOCATION_CTE, DIM_ROLE_CTE
from hirelake.plans.staging import STAGED_POSTINGS_CTE
from hirelake.schemas import FACT_COLUMNS
from hirelake.session import DEFAULT_BROADCAST_BYTES, broadcast_if_small

LOCATION_MATCHES = ("city", "city_region")


def fact_postings(
    stg: DataFrame,
    roles: DataFrame,
    locations: DataFrame,
    days: DataFrame,
    location_match: str = "city",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Attach ``role_id``, ``location_id`` and ``date_id`` to every staged row.

    All three joins are left joins with NULL never equal to NULL, except that the
    ``city_region`` match treats NULL as equal to NULL so the (NULL, NULL) location matches.
    Pass materialized or stored dimensions: their row counts decide the broadcast.
    """
    if location_match not in LOCATION_MATCHES:
        raise ValueError(f"location_match must be one of {LOCATION_MATCHES}, got {location_match!r}")
    r = broadcast_if_small(roles.select("role_id", F.col("role").alias("_d_role")), max_broadcast_bytes)
    d = broadcast_if_small(days.select("date_id", F.col("date_day").alias("_d_day")), max_broadcast_bytes)
    loc = broadcast_if_small(
        locations.select("location_id", F.col("city").alias("_d_city"), F.col("region").alias("_d_region")),
        max_broadcast_bytes,
    )
    s = stg.withColumn("_day", dates.posting_day("job_posted_date"))
    if location_match == "city":
        cond = s["city"] == loc["_d_city"]
    else:
        cond = s["city"].eqNullSafe(loc["_d_city"]) & s["region"].eqNullSafe(loc["_d_region"])
    joined = (
        s.join(loc, cond, "left")
        .join(r, F.col("role") == F.col("_d_role"), "left")
        .join(d, F.col("_day") == F.col("_d_day"), "left")
    )
    return joined.select(
        F.col("id").alias("job_id"),
        "role_id",
        "location_id",
        "date_id",
        "title",
        "company_name",
        "minimum_salary",
        "maximum_salary",
        "salary_avg_year",
        F.col("description").alias("job_description"),
        "load_date",
    )


def with_company_key(fact: DataFrame, companies: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Add ``company_id`` by exact company name; NULL for a NULL name.

    The company dimension grows with the data, so it is broadcast only under the row
    bound and otherwise joined by a shuffle on the name.
    """
    c = broadcast_if_small(companies.select("company_id", F.col("company_name").alias("_d_company")), max_broadcast_bytes)
    joined = fact.join(c, F.col("company_name") == F.col("_d_company"), "left")
    cols = FACT_COLUMNS[:4] + ["company_id"] + FACT_COLUMNS[4:]
    return joined.select(*cols)


def fact_ctes(location_cond: str) -> str:
    """Reference SQL (DuckDB): staging, the dimensions and the ``fact`` CTE over ``raw_job_postings``.

    The ``fact`` CTE keeps ``role``, ``city`` and ``region`` beside the fact columns so
    report SQL can reuse it; the final SELECTs drop them.
    """
    return f"""WITH {STAGED_POSTINGS_CTE.strip()},
{DIM_ROLE_CTE},
{DIM_LOCATION_CTE},
{DIM_DATE_CTE},
fact AS (
    SELECT s.id AS job_id, r.role_id, l.location_id, d.date_id, s.title, s.company_name,
           s.minimum_salary, s.maximum_salary, s.salary_avg_year, s.description AS job_description, s.load_date,
           s.role, s.city, s.region
    FROM staged s
    LEFT JOIN dim_location l ON {location_cond}
    LEFT JOIN dim_role r ON s.role = r.role
    LEFT JOIN dim_date d ON CAST(s.job_posted_date AS DATE) = d.date_day
)"""


FACT_CITY_CTES = fact_ctes("s.city = l.city")
FACT_CITY_REGION_CTES = fact_ctes("s.city IS NOT DISTINCT FROM l.city AND s.region IS NOT DISTINCT FROM l.region")

_FACT_SELECT = ", ".join(FACT_COLUMNS)
FACT_POSTINGS_SQL = f"{FACT_CITY_CTES}\nSELECT {_FACT_SELECT} FROM fact"
FACT_POSTINGS_CITY_REGION_SQL = f"{FACT_CITY_REGION_CTES}\nSELECT {_FACT_SELECT} FROM fact"
FACT_POSTINGS_WITH_COMPANY_SQL = f"""{FACT_CITY_REGION_CTES},
{DIM_COMPANY_CTE}
SELECT f.job_id, f.role_id, f.location_id, f.date_id, c.company_id, f.title, f.company_name,
       f.minimum_salary, f.maximum_salary, f.salary_avg_year, f.job_description, f.load_date
FROM fact f LEFT JOIN dim_company c ON f.company_name = c.company_name"""
