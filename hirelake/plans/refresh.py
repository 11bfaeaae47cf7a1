"""Rebuild the stored star schema from a raw snapshot, in layer order.

Every layer is written as a new table version and read back before the next layer is
built from it: staging is computed from the raw scan once and every later layer reads
the stored staging columns it needs. All versions are written and checked before any
table is swapped, so a failure in any layer leaves every stored table as it was. The two
reports are stored views over the stored fact and dimensions, computed on read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans import dimensions, facts, staging
from hirelake.sinks.tables import CheckFailed, TableStore

# Spark SQL bodies of the two published report views, over the stored fact and dimensions.
SALARY_BY_ROLE_VIEW = """SELECT r.role AS roles, f.average_salary
FROM (SELECT role_id, round(avg(salary_avg_year), 0) AS average_salary FROM {fact} GROUP BY role_id) f
LEFT JOIN {roles} r ON f.role_id = r.role_id
ORDER BY average_salary DESC NULLS FIRST, roles ASC NULLS LAST"""

SALARY_BY_LOCATION_VIEW = """SELECT role, coalesce(region, 'n/a') AS region, average_salary_by_location FROM (
    SELECT r.role, l.region, round(try_divide(sum(f.total), sum(f.n)), 0) AS average_salary_by_location
    FROM (
        SELECT role_id, location_id, sum(salary_avg_year) AS total, count(salary_avg_year) AS n
        FROM {fact} GROUP BY role_id, location_id
    ) f
    JOIN {locations} l ON f.location_id = l.location_id
    JOIN {roles} r ON f.role_id = r.role_id
    GROUP BY r.role, l.region
)
ORDER BY role ASC NULLS LAST, average_salary_by_location DESC NULLS FIRST, region ASC NULLS LAST"""

LAYERS = [
    ("staging", "stg_postings"),
    ("dimensions", "dim_role"),
    ("dimensions", "dim_location"),
    ("dimensions", "dim_date"),
    ("facts", "job_postings_fact"),
]
LAYER_ORDER = ("staging", "dimensions", "facts", "marts")


def _unique_key(columns: list[str]):
    def check(stored: DataFrame) -> None:
        dup = stored.groupBy(*columns).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise CheckFailed(f"key {columns} is not unique")

    return check


def refresh_star(spark: SparkSession, raw: DataFrame, store: TableStore, location_match: str = "city") -> DataFrame:
    """Write staging, dimensions and fact, publish the two reports; one (object, row_count) row each."""
    return rebuild_star(spark, raw, store, "staging", location_match).drop("rebuilt")


def rebuild_star(
    spark: SparkSession, raw: DataFrame, store: TableStore, start: str = "dimensions", location_match: str = "city"
) -> DataFrame:
    """Rebuild layer ``start`` (staging, dimensions, facts or marts) and all later ones.

    Earlier layers are read as stored and left alone; only staging reads ``raw``. Returns
    (object, rebuilt, row_count) of all tables and reports. An unknown layer or a missing
    earlier table fails before anything is written.
    """
    if start not in LAYER_ORDER:
        raise ValueError(f"start is {start!r}; layers are {', '.join(LAYER_ORDER)}")
    kept = LAYER_ORDER[: LAYER_ORDER.index(start)]
    missing = [f"{schema}.{name}" for schema, name in LAYERS if schema in kept and not store.exists(schema, name)]
    if missing:
        raise ValueError(f"cannot start at {start}: {', '.join(missing)} not stored")
    written = []

    def model(schema: str, name: str, build: Callable[[], DataFrame], key: list[str] | None = None) -> DataFrame:
        if schema in kept:
            return store.table(schema, name)
        written.append(store.write_version(schema, name, build(), _unique_key(key) if key else None))
        return written[-1].data

    stg = model("staging", "stg_postings", lambda: staging.stage_postings(raw))
    roles = model("dimensions", "dim_role", lambda: dimensions.dim_role(stg), ["role"])
    locations = model("dimensions", "dim_location", lambda: dimensions.dim_location(stg))
    days = model("dimensions", "dim_date", lambda: dimensions.dim_date(stg), ["date_day"])
    fact = model("facts", "job_postings_fact", lambda: facts.fact_postings(stg, roles, locations, days, location_match))

    # The reports run on the new versions first, so one that fails leaves every stored table as it was.
    counts = [(f"{s}.{n}", s not in kept, df.count()) for (s, n), df in zip(LAYERS, (stg, roles, locations, days, fact), strict=True)]
    counts += [(f"marts.{name}", True, spark.sql(sql, fact=fact, roles=roles, locations=locations).count()) for name, sql in REPORTS.items()]

    store.swap_all(written)
    publish_reports(store, *REPORTS)
    return spark.createDataFrame(counts, "object string, rebuilt boolean, row_count bigint")


REPORTS = {"average_salary_by_role": SALARY_BY_ROLE_VIEW, "average_salary_by_location": SALARY_BY_LOCATION_VIEW}


def publish_reports(store: TableStore, *names: str) -> list[DataFrame]:
    """Publish the named reports as views over the stored fact and dimensions."""
    tables = {
        "fact": store.qualified("facts", "job_postings_fact"),
        "roles": store.qualified("dimensions", "dim_role"),
        "locations": store.qualified("dimensions", "dim_location"),
    }
    return [store.publish_view("marts", name, REPORTS[name].format(**tables)) for name in names]


def stored_objects(store: TableStore) -> dict[str, DataFrame]:
    """The stored tables and published reports of the star by name, in layer order."""
    return {f"{schema}.{name}": store.table(schema, name) for schema, name in [*LAYERS, *(("marts", name) for name in REPORTS)]}


def refresh_counts_sql(fact_ctes: str) -> str:
    """Reference SQL (DuckDB): the row count of each refreshed object, after ``fact_ctes``."""
    return f"""{fact_ctes}
SELECT 'staging.stg_postings' AS object, (SELECT count(*) FROM staged) AS row_count
UNION ALL SELECT 'dimensions.dim_role', (SELECT count(*) FROM dim_role)
UNION ALL SELECT 'dimensions.dim_location', (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'dimensions.dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'facts.job_postings_fact', (SELECT count(*) FROM fact)
UNION ALL SELECT 'marts.average_salary_by_role', (SELECT count(*) FROM (
    SELECT r.role FROM fact f LEFT JOIN dim_role r ON f.role_id = r.role_id GROUP BY r.role))
UNION ALL SELECT 'marts.average_salary_by_location', (SELECT count(*) FROM (
    SELECT r.role, l.region FROM fact f JOIN dim_location l ON f.location_id = l.location_id
    JOIN dim_role r ON f.role_id = r.role_id GROUP BY r.role, l.region))"""


def _refresh_star_schema_sql() -> str:
    from hirelake.plans.facts import FACT_CITY_CTES

    return refresh_counts_sql(FACT_CITY_CTES)


REFRESH_STAR_SCHEMA_SQL = _refresh_star_schema_sql()
