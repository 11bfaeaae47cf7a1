"""Approximate reports: quantiles, distinct counts and heavy hitters with stated error bounds.

All three aggregate partially on the map side into small fixed-size summaries (quantile
summaries, HyperLogLog registers, Misra-Gries counters), so their cost does not depend
on how many distinct values or how skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import dates
from hirelake.operators.sketches import heavy_hitters

# Quantile summary accuracy: rank error at most n / accuracy (0.01% of the group).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count estimate.
DISTINCT_RSD = 0.01


def salary_quantiles_by_role(stg: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quartiles of the salary midpoint per role.

    Each returned quartile is a value of the group whose rank is within n / accuracy of
    the exact rank.
    """
    q = F.percentile_approx("salary_avg_year", [0.25, 0.5, 0.75], accuracy)
    return (
        stg.where(F.col("salary_avg_year").isNotNull())
        .groupBy("role")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("role", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def distinct_companies_by_role_week(stg: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct companies (HyperLogLog++) and exact postings per role and week."""
    return (
        stg.where(F.col("job_posted_date").isNotNull() & F.col("company_name").isNotNull())
        .groupBy("role", dates.week_start("job_posted_date").alias("week_start"))
        .agg(
            F.approx_count_distinct("company_name", rsd).alias("n_companies"),
            F.count(F.lit(1)).alias("n_postings"),
        )
    )


def top_companies(raw: DataFrame, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Companies holding at least ``support`` of the non-NULL company rows, with estimated counts."""
    return heavy_hitters(raw, "company_name", support, error)
