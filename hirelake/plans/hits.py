"""Plans over landed hits (one row per job element of every landed envelope)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import keywords, salary
from hirelake.functions.dates import is_bad_datetime
from hirelake.operators.dedup import first_per_key
from hirelake.schemas import HIT_FIELDS

LEGACY_COLUMNS = [
    "job_id",
    "job_title",
    "job_posted_date",
    "company_name",
    "job_location",
    "salary_year_avg",
    "job_schedule_type",
    "job_work_from_home",
]


def enrich_hits(hits: DataFrame) -> DataFrame:
    """Analysis-ready rows: fallback salary midpoint and remote flag, no de-duplication."""
    return hits.select(
        F.col("id").alias("job_id"),
        F.col("title").alias("job_title"),
        F.col("created").alias("job_posted_date"),
        "company_name",
        F.col("location").alias("job_location"),
        salary.fallback_midpoint("salary_min", "salary_max").alias("salary_year_avg"),
        F.col("contract_time").alias("job_schedule_type"),
        keywords.remote_flag("description").alias("job_work_from_home"),
    )


def preview(hits: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` enriched rows in landing order (path, then position)."""
    first = hits.orderBy("path", "src_pos").limit(n)
    return enrich_hits(first)


def envelope_counts(envelopes: DataFrame) -> DataFrame:
    """Hits per landed file and label; empty envelopes give 0."""
    return envelopes.select(
        "path", "job_title_short", "country", F.when(F.col("jobs").isNull(), 0).otherwise(F.size("jobs")).cast("int").alias("n_jobs")
    )


def salary_by_country_role(hits: DataFrame) -> DataFrame:
    """Average midpoint per (country, label), first hit per id kept within each country."""
    kept = first_per_key(hits.where(F.col("id").isNotNull()), ["country", "id"], ["path", "src_pos"])
    both = F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
    mid = F.when(both, salary.strict_midpoint("salary_min", "salary_max"))
    return kept.groupBy("country", "job_title_short").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count(F.when(both, 1)).alias("n_with_salary"),
        salary.round_half_away(F.avg(mid)).alias("average_salary"),
    )


_VERSION_FIELDS = [f for f in HIT_FIELDS if f != "id"]


def duplicate_id_conflicts(hits: DataFrame) -> DataFrame:
    """Ids found more than once, with how many labels and distinct versions their copies show."""
    version = F.struct(*_VERSION_FIELDS)
    return (
        hits.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_hits"),
            F.countDistinct("job_title_short").alias("n_labels"),
            F.countDistinct(version).alias("n_versions"),
        )
        .where(F.col("n_hits") >= 2)
    )


def search_overlap(hits: DataFrame) -> DataFrame:
    """Distinct ids shared by each pair of labels within a country.

    Pairs are never formed per id. Ids are first grouped by the set of labels that found
    them (one small array per id); the distinct label sets are few, and only those are
    expanded into label pairs, weighted by how many ids share the set.
    """
    labels = (
        hits.where(F.col("id").isNotNull() & F.col("job_title_short").isNotNull())
        .groupBy("country", "id")
        .agg(F.array_sort(F.collect_set("job_title_short")).alias("labels"))
        .where(F.size("labels") >= 2)
    )
    sets = labels.groupBy("country", "labels").agg(F.count(F.lit(1)).alias("n_ids"))
    pairs = F.expr(
        "flatten(transform(sequence(0, size(labels) - 2), i -> "
        "transform(sequence(i + 1, size(labels) - 1), j -> named_struct('label_a', labels[i], 'label_b', labels[j]))))"
    )
    return (
        sets.select("country", "n_ids", F.inline(pairs))
        .groupBy("country", "label_a", "label_b")
        .agg(F.sum("n_ids").alias("shared_ids"))
    )


def quarantine_reasons(hits: DataFrame) -> DataFrame:
    """Hits that cannot load cleanly, with the first reason that applies."""
    swapped = F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull() & (F.col("salary_min") > F.col("salary_max"))
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(is_bad_datetime("created"), F.lit("bad_created"))
        .when(F.col("title").isNull() | F.col("title").rlike(r"^\s*$"), F.lit("no_title"))
        .when(F.col("location").isNull(), F.lit("no_location"))
        .when(swapped, F.lit("salary_swapped"))
    )
    return hits.select("path", "src_pos", "id", reason.alias("reason")).where(F.col("reason").isNotNull())


HISTORY_FIELDS = ["title", "salary_min", "salary_max"]


def history_observations(hits: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The first hit per id and landing time: id, observed_at, path, src_pos and the tracked fields.

    With ``stored`` observations the hits extend them: runs may be added in any order, and
    adding one again changes nothing.
    """
    seen = hits.where(F.col("id").isNotNull()).select(
        "id", F.col("landed_at").alias("observed_at"), "path", "src_pos", *HISTORY_FIELDS
    )
    if stored is not None:
        seen = stored.unionByName(seen)
    return first_per_key(seen, ["id", "observed_at"], ["path", "src_pos"])


def versions(observations: DataFrame) -> DataFrame:
    """Collapse time-ordered observations per id into validity intervals.

    A version starts at the first observation and wherever the tracked fields differ
    (NULLs equal) from the previous observation. One id's observations are one per
    landing run, so the per-id window stays small whatever the data size.
    """
    per_id = Window.partitionBy("id").orderBy("observed_at")
    same_as_prev = None
    for c in HISTORY_FIELDS:
        eq = F.col(c).eqNullSafe(F.lag(c).over(per_id))
        same_as_prev = eq if same_as_prev is None else same_as_prev & eq
    starts = observations.withColumn("_starts", (F.row_number().over(per_id) == 1) | ~same_as_prev).where("_starts")
    return starts.select(
        "id",
        F.col("observed_at").alias("valid_from"),
        F.lead("observed_at").over(Window.partitionBy("id").orderBy("observed_at")).alias("valid_to"),
        *HISTORY_FIELDS,
    ).withColumn("is_current", F.col("valid_to").isNull())


# Reference SQL (DuckDB) over a ``landed_files`` view.
HITS_CTE = """hits AS (
    SELECT path, landed_at, e.job_title_short, e.country,
           CAST(generate_subscripts(e.jobs, 1) - 1 AS INTEGER) AS src_pos, unnest(e.jobs) AS job
    FROM (
        SELECT path, landed_at, from_json(content, '{"job_title_short": "VARCHAR", "country": "VARCHAR", "jobs": [{
            "id": "VARCHAR", "title": "VARCHAR", "company": {"display_name": "VARCHAR"},
            "location": {"display_name": "VARCHAR"}, "created": "VARCHAR", "contract_time": "VARCHAR",
            "salary_min": "DOUBLE", "salary_max": "DOUBLE", "description": "VARCHAR", "redirect_url": "VARCHAR"}]}') AS e
        FROM landed_files
    )
),
scan AS (
    SELECT path, src_pos, job_title_short, country, landed_at, job.id AS id, job.title AS title,
           job.company.display_name AS company_name, job.location.display_name AS location, job.created AS created,
           job.contract_time AS contract_time, job.salary_min AS salary_min, job.salary_max AS salary_max,
           job.description AS description, job.redirect_url AS redirect_url
    FROM hits
)"""

SCAN_ENVELOPES_SQL = f"""WITH {HITS_CTE}
SELECT path, src_pos, job_title_short, country, id, title, company_name, location, created, contract_time,
       salary_min, salary_max, description, redirect_url
FROM scan"""

_LEGACY_SELECT = """SELECT id AS job_id, title AS job_title, created AS job_posted_date, company_name, location AS job_location,
       (coalesce(salary_min, salary_max) + coalesce(salary_max, salary_min)) / 2 AS salary_year_avg,
       contract_time AS job_schedule_type,
       CASE WHEN description IS NULL THEN NULL ELSE (contains(lower(description), 'remote')
            OR contains(lower(description), 'hybrid') OR contains(lower(description), 'work from home')) END
           AS job_work_from_home"""

LEGACY_ENRICH_SQL = f"""WITH {HITS_CTE}
{_LEGACY_SELECT}
FROM scan"""

LEGACY_PREVIEW_SQL = f"""WITH {HITS_CTE}
{_LEGACY_SELECT}
FROM (SELECT * FROM scan ORDER BY path, src_pos LIMIT 3)
ORDER BY path, src_pos"""

SEARCH_HIT_COUNTS_SQL = """SELECT path, e.job_title_short, e.country, CAST(coalesce(len(e.jobs), 0) AS INTEGER) AS n_jobs
FROM (SELECT path, from_json(content, '{"job_title_short": "VARCHAR", "country": "VARCHAR", "jobs": ["JSON"]}') AS e
      FROM landed_files)"""

SALARY_BY_COUNTRY_ROLE_SQL = f"""WITH {HITS_CTE},
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY country, id ORDER BY path, src_pos) AS rn
        FROM scan WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT country, job_title_short, count(*) AS n_postings,
       count(*) FILTER (WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL) AS n_with_salary,
       round(avg(round((salary_min + salary_max) / 2, 0)), 0) AS average_salary
FROM kept GROUP BY country, job_title_short"""

DUPLICATE_ID_CONFLICTS_SQL = f"""WITH {HITS_CTE}
SELECT id, count(*) AS n_hits, count(DISTINCT job_title_short) AS n_labels,
       count(DISTINCT (title, company_name, location, created, contract_time, salary_min, salary_max, description,
                       redirect_url)) AS n_versions
FROM scan WHERE id IS NOT NULL
GROUP BY id HAVING count(*) >= 2"""

SEARCH_OVERLAP_SQL = f"""WITH {HITS_CTE},
found AS (SELECT DISTINCT country, job_title_short AS label, id FROM scan WHERE id IS NOT NULL AND job_title_short IS NOT NULL)
SELECT a.country, a.label AS label_a, b.label AS label_b, count(*) AS shared_ids
FROM found a JOIN found b ON a.country IS NOT DISTINCT FROM b.country AND a.id = b.id AND a.label < b.label
GROUP BY ALL"""

QUARANTINE_BAD_HITS_SQL = f"""WITH {HITS_CTE}
SELECT path, src_pos, id, reason FROM (
    SELECT path, src_pos, id,
           CASE WHEN id IS NULL THEN 'null_id'
                WHEN created IS NOT NULL AND TRY_CAST(created AS TIMESTAMP) IS NULL THEN 'bad_created'
                WHEN title IS NULL OR regexp_matches(title, '^\\s*$') THEN 'no_title'
                WHEN location IS NULL THEN 'no_location'
                WHEN salary_min > salary_max THEN 'salary_swapped' END AS reason
    FROM scan
) WHERE reason IS NOT NULL"""

POSTING_HISTORY_SQL = f"""WITH {HITS_CTE},
obs AS (
    SELECT id, landed_at AS observed_at, title, salary_min, salary_max FROM (
        SELECT *, row_number() OVER (PARTITION BY id, landed_at ORDER BY path, src_pos) AS rn
        FROM scan WHERE id IS NOT NULL
    ) WHERE rn = 1
),
flagged AS (
    SELECT *, row_number() OVER w = 1
              OR title IS DISTINCT FROM lag(title) OVER w
              OR salary_min IS DISTINCT FROM lag(salary_min) OVER w
              OR salary_max IS DISTINCT FROM lag(salary_max) OVER w AS starts
    FROM obs WINDOW w AS (PARTITION BY id ORDER BY observed_at)
)
SELECT id, observed_at AS valid_from, lead(observed_at) OVER (PARTITION BY id ORDER BY observed_at) AS valid_to,
       title, salary_min, salary_max, lead(observed_at) OVER (PARTITION BY id ORDER BY observed_at) IS NULL AS is_current
FROM flagged WHERE starts"""
