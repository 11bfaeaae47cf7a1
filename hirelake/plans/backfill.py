"""The role salary report of every archived load, kept in one stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.salary import round_half_away
from hirelake.plans.staging import stage_postings
from hirelake.session import materialize
from hirelake.sinks.commits import TableSet

REPORTS = "salary_by_role_and_load"


def salary_by_load(archive: DataFrame) -> DataFrame:
    """(load_date, roles, average_salary, n_facts): the report that each load in ``archive`` gives on its own.

    Postings are summed up by city first and then weighted by the regions that the load itself
    has for the city, which is how often the city-matched fact repeats them.
    """
    stg = stage_postings(archive)
    cells = stg.groupBy("load_date", "role", "city").agg(
        F.sum("salary_avg_year").alias("_sum"), F.count("salary_avg_year").alias("_n"), F.count(F.lit(1)).alias("_rows")
    )
    regions = stg.select("load_date", "city", "region").distinct().groupBy("load_date", "city").agg(F.count(F.lit(1)).alias("_regions"))
    times = F.coalesce("_regions", F.lit(1))  # a posting without a city counts once
    average = F.try_divide(F.sum(F.col("_sum") * times), F.sum(F.col("_n") * times))
    return (
        cells.join(regions, ["load_date", "city"], "left").groupBy("load_date", F.col("role").alias("roles"))
        .agg(round_half_away(average).alias("average_salary"), F.sum(F.col("_rows") * times).alias("n_facts"))
    )


def backfill_reports(tables: TableSet, archive: DataFrame) -> DataFrame:
    """Store the report of each load in ``archive``, in place of an earlier one of that load; returns all reports.

    Reports of other loads stay, so one load can be run again from its rows alone.
    """
    before, new = tables.snapshot(), materialize(salary_by_load(archive))
    changed = tables.replace_keys(REPORTS, before, new, "load_date") if REPORTS in before else tables.write(REPORTS, new)
    return with_change(tables.commit(before, {REPORTS: changed}).read(REPORTS))


def with_change(reports: DataFrame) -> DataFrame:
    """Add ``change``: the average less that of the role's last report before; null if either is missing.

    It is derived on reading, so it is right again as soon as an earlier load has been replaced.
    """
    earlier = F.lag("average_salary").over(Window.partitionBy("roles").orderBy("load_date"))
    return reports.withColumn("change", F.col("average_salary") - earlier)


# Reference SQL (DuckDB) over a ``snapshot_archive`` view.
BACKFILL_SALARY_BY_ROLE_SQL = """WITH staged AS (
    SELECT load_date, job_title_short AS role, trim(split_part(location, ',', 1), ' ') AS city,
           trim(split_part(location, ',', 2), ' ') AS region, round((salary_min + salary_max) / 2, 0) AS middle
    FROM snapshot_archive
), places AS (SELECT DISTINCT load_date, city, region FROM staged),
reports AS (
    SELECT s.load_date, s.role AS roles, round(avg(s.middle), 0) AS average_salary, count(*) AS n_facts
    FROM staged s LEFT JOIN places p ON s.load_date = p.load_date AND s.city = p.city
    GROUP BY s.load_date, s.role
)
SELECT *, average_salary - lag(average_salary) OVER (PARTITION BY roles ORDER BY load_date) AS change FROM reports"""
