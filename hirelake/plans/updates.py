"""Carry a batch of snapshot rows into a stored star schema without renumbering it.

The stored dimensions are the registry of keys: a member keeps its key for good, used or not,
and members that only a batch has are numbered on from the highest number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.surrogate import number_in_order
from hirelake.plans import dimensions, facts
from hirelake.plans.facts import FACT_CITY_REGION_CTES
from hirelake.plans.loading import NEW_SNAPSHOT_CTES
from hirelake.plans.staging import STAGED_POSTINGS_CTE, stage_postings
from hirelake.schemas import FACT_COLUMNS
from hirelake.session import broadcast_if_small, materialize
from hirelake.sinks.commits import Snapshot, TableSet

#: Rows of the fact in each of its parts, on average, when it is first stored.
PART_ROWS = 1_000_000
ROLES, LOCATIONS, DATES, FACT = "dim_role", "dim_location", "dim_date", "job_postings_fact"


def extend_dimension(stored: DataFrame, members: DataFrame, key: str, prefix: str, order: Sequence[Column]) -> DataFrame:
    """``stored`` and, after it, the distinct ``members`` it lacks, numbered on in ``order``. Nulls are equal."""
    names = members.columns
    known = broadcast_if_small(stored.select(*(F.col(c).alias(f"_{c}") for c in names)))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]
    new = members.distinct().join(known, same, "left_anti")
    highest = stored.agg(F.max(F.substring(key, len(prefix) + 1, 20).cast("long"))).first()[0] or 0
    numbered = number_in_order(new, order, "_n", "").withColumn(key, F.concat(F.lit(prefix), (F.col("_n").cast("long") + highest).cast("string")))
    return stored.unionByName(numbered.select(*stored.columns))


def store_star(tables: TableSet, raw: DataFrame, part_rows: int = PART_ROWS) -> Snapshot:
    """Store the star schema of ``raw``, one fact row for each of its rows, as one commit."""
    stg = stage_postings(raw)
    written = {
        ROLES: tables.write(ROLES, dimensions.dim_role(stg)),
        LOCATIONS: tables.write(LOCATIONS, dimensions.dim_location(stg)),
        DATES: tables.write(DATES, dimensions.dim_date(stg)),
    }
    members = Snapshot(raw.sparkSession, 0, written)
    fact = facts.fact_postings(stg, *(members.read(n) for n in (ROLES, LOCATIONS, DATES)), "city_region")
    return tables.commit(tables.snapshot(), written | {FACT: tables.write(FACT, fact, "job_id", raw.count() // part_rows + 1)})


def update_star(tables: TableSet, batch: DataFrame) -> Snapshot:
    """Carry ``batch``, snapshot rows with one row for each id, into the stored star as one commit.

    Fact rows of the batch's ids are replaced and all others stay, repeats included. Applying a
    batch again changes nothing.
    """
    before = tables.snapshot()
    stg = materialize(stage_postings(batch))
    roles, locations, days = (before.read(n) for n in (ROLES, LOCATIONS, DATES))
    role, place = stg.select("role").where(F.col("role").isNotNull()), stg.select("city", "region")
    new_days = dimensions.dim_date(stg).join(days.select("date_id"), "date_id", "left_anti")
    written = {
        ROLES: tables.write(ROLES, extend_dimension(roles, role, "role_id", "R", [F.col("role").asc()])),
        LOCATIONS: tables.write(
            LOCATIONS, extend_dimension(locations, place, "location_id", "L", [F.col("city").asc_nulls_last(), F.col("region").asc_nulls_last()])
        ),
        DATES: tables.write(DATES, days.unionByName(new_days)),
    }
    members = Snapshot(batch.sparkSession, 0, written)
    new = materialize(facts.fact_postings(stg, *(members.read(n) for n in (ROLES, LOCATIONS, DATES)), "city_region"))
    return tables.commit(before, written | {FACT: tables.replace_keys(FACT, before, new, "job_id")})


# Reference SQL (DuckDB) over ``raw_job_postings`` and ``landed_files`` views.
_BATCH = STAGED_POSTINGS_CTE.strip().replace("staged AS", "batch AS").replace("raw_job_postings", "new_rows")
_COLUMNS = ", ".join(FACT_COLUMNS)
UPDATE_STAR_SQL = f"""{NEW_SNAPSHOT_CTES},
{FACT_CITY_REGION_CTES.removeprefix("WITH ")},
{_BATCH},
all_roles AS (
    SELECT role_id, role FROM dim_role UNION ALL
    SELECT 'R' || CAST(row_number() OVER (ORDER BY role) + (SELECT count(*) FROM dim_role) AS VARCHAR), role
    FROM (SELECT role FROM batch WHERE role IS NOT NULL EXCEPT SELECT role FROM dim_role)
),
all_locations AS (
    SELECT location_id, city, region FROM dim_location UNION ALL
    SELECT 'L' || CAST(row_number() OVER (ORDER BY city ASC NULLS LAST, region ASC NULLS LAST) + (SELECT count(*) FROM dim_location) AS VARCHAR), city, region
    FROM (SELECT city, region FROM batch EXCEPT SELECT city, region FROM dim_location)
)
SELECT {_COLUMNS} FROM fact WHERE job_id NOT IN (SELECT id FROM new_rows)
UNION ALL
SELECT b.id, r.role_id, l.location_id, strftime(CAST(b.job_posted_date AS DATE), '%Y%m%d'), b.title, b.company_name,
       b.minimum_salary, b.maximum_salary, b.salary_avg_year, b.description, b.load_date
FROM batch b LEFT JOIN all_roles r ON b.role = r.role
LEFT JOIN all_locations l ON b.city IS NOT DISTINCT FROM l.city AND b.region IS NOT DISTINCT FROM l.region"""
