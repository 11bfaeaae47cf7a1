"""Reports and merges over the archive of snapshot loads: one row per load and advert."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.plans.loading import ntz_literal
from hirelake.session import broadcast_if_small
from hirelake.sinks.commits import Snapshot, Table, TableSet

ADVERTS, MERGES = "all_job_postings", "merge_audit"
#: Rows in each part of the merged table, on average.
PART_ROWS = 1_000_000

MERGE_AUDIT = "load_date timestamp_ntz, inserted_ids bigint, replaced_ids bigint, stored_rows bigint"


def vacancy_survival(archive: DataFrame) -> DataFrame:
    """Share of each role's adverts still open at each age in days (Kaplan-Meier).

    An advert (id and label) is closed if the newest load lacks it. Open adverts count as at
    risk up to the age they have reached. Repeated rows and gaps between loads change nothing.
    """
    day = F.to_date("load_date")
    newest = archive.agg(F.max(day)).first()[0]
    adverts = archive.groupBy("id", F.col("job_title_short").alias("role")).agg(F.min(day).alias("first"), F.max(day).alias("last"))
    ages = adverts.groupBy("role", F.date_diff("last", "first").alias("age_days")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("last") < F.lit(newest)).alias("closed")
    )
    older = Window.partitionBy("role").orderBy(F.desc("age_days"))
    younger = Window.partitionBy("role").orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ages.withColumn("at_risk", F.sum("_n").over(older))
        .where("closed > 0")
        .withColumn("share_open", F.product(1 - F.col("closed") / F.col("at_risk")).over(younger))
        .select("role", "age_days", "at_risk", "closed", "share_open")
    )


def merge_load(tables: TableSet, before: Snapshot, batch: DataFrame, load_date: datetime, parts: int = 1) -> Snapshot:
    """Merge one load into the stored adverts: its ids replace the stored ones, all others stay.

    Only the parts of the table that hold ids of the load are written again. The adverts and the
    audit row of the merge change in one commit, so a failed merge leaves both as they were
    (``before``). A table that is stored for the first time gets ``parts``.
    """
    rows, ids = batch.agg(F.count(F.lit(1)), F.count_distinct("id")).first()
    replaced = stored = 0
    if ADVERTS in before:
        new = batch.select("id", F.lit(True).alias("_new")).distinct()
        old = before.read(ADVERTS).select("id").join(broadcast_if_small(new), "id", "left")
        replaced, stored = old.agg(F.count_distinct(F.when(F.col("_new"), F.col("id"))), F.count_if(F.col("_new").isNull())).first()
        merged = tables.replace_keys(ADVERTS, before, batch, "id")
    else:
        merged = tables.write(ADVERTS, batch, "id", parts)
    row = (load_date, ids - replaced, replaced, stored + rows)
    audit = tables.write(MERGES, tables.spark.createDataFrame([row], MERGE_AUDIT).coalesce(1))
    past = before.tables[MERGES].paths if MERGES in before else {}
    audit = Table(audit.columns, past | {len(past): audit.paths[0]})
    return tables.commit(before, {ADVERTS: merged, MERGES: audit})


def merge_loads(tables: TableSet, rows: DataFrame) -> DataFrame:
    """Merge the loads in ``rows`` one after another, oldest first; returns the stored table.

    Only the distinct load times come to the driver. Without loads the result is empty.
    """
    merged, parts = tables.snapshot(), rows.count() // PART_ROWS + 1
    for (load_date,) in sorted(rows.select("load_date").distinct().collect()):
        merged = merge_load(tables, merged, rows.where(F.col("load_date") == ntz_literal(load_date)), load_date, parts)
    return merged.read(ADVERTS) if ADVERTS in merged else rows.limit(0)


# Reference SQL (DuckDB) over ``snapshot_archive`` and ``raw_job_postings`` views.
VACANCY_SURVIVAL_SQL = """WITH adverts AS (
    SELECT job_title_short AS role, min(CAST(load_date AS DATE)) AS first, max(CAST(load_date AS DATE)) AS last
    FROM snapshot_archive GROUP BY id, job_title_short
), aged AS (
    SELECT role, CAST(last - first AS INTEGER) AS age, last < (SELECT max(CAST(load_date AS DATE)) FROM snapshot_archive) AS gone
    FROM adverts
), steps AS (
    SELECT s.role, s.age, s.closed, (SELECT count(*) FROM aged a WHERE a.role IS NOT DISTINCT FROM s.role AND a.age >= s.age) AS at_risk
    FROM (SELECT role, age, count(*) AS closed FROM aged WHERE gone GROUP BY role, age) s
)
SELECT role, age AS age_days, at_risk, closed,
       (SELECT product(1 - p.closed / p.at_risk) FROM steps p WHERE p.role IS NOT DISTINCT FROM s.role AND p.age <= s.age) AS share_open
FROM steps s"""

MERGE_SNAPSHOT_LOADS_SQL = """WITH loads AS (SELECT * FROM snapshot_archive UNION ALL BY NAME SELECT * FROM raw_job_postings)
SELECT * FROM loads QUALIFY load_date = max(load_date) OVER (PARTITION BY id)"""
