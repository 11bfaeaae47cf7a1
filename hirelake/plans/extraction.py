"""Extraction: captured search-result pages to planned pages, hits and landed envelopes.

The captured responses are hash-partitioned by search once (``by_search``). Bodies are
parsed once, right after that shuffle; choosing each page's capture, the search total,
the page plan and the hit positions are windows inside the search's partition, so the
bodies never move again. Only page metadata (no bodies) takes part in joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import text
from hirelake.operators.paging import (
    PAGE_KEY,
    SEARCH_KEY,
    by_search,
    hit_offsets,
    planned_page_count,
    planned_pages,
)
from hirelake.schemas import HIT_FIELDS, LANDED_HIT_COLUMNS, PAGE
from hirelake.session import materialize
from hirelake.sources.envelopes import job_fields, json_document


def search_labels(df: DataFrame, country: str = "country", title: str = "job_title") -> list:
    """Search as typed, its cleaned country and label, and the envelope file it lands in."""
    c = text.strip_whitespace(country)
    label = text.rstrip_whitespace(title)
    return [
        F.col(country).alias("search_country"),
        F.col(title).alias("search_title"),
        c.alias("country"),
        label.alias("job_title_short"),
        text.envelope_file_name(label, c).alias("src_file"),
    ]


def search_grid(searches: DataFrame) -> DataFrame:
    """One row per distinct search as typed, with the cleaned names and the envelope file."""
    return searches.select("country", "job_title").distinct().select(*search_labels(searches))


def distinct_captures(responses: DataFrame) -> DataFrame:
    """Captured rows co-located by search, exact copies dropped, status-200 bodies parsed.

    ``parsed`` is NULL for other statuses, whose bodies are never parsed. A status-200
    body that is not valid JSON fails the job.
    """
    rows = by_search(responses).dropDuplicates(PAGE_KEY + ["fetched_at"])
    parsed = F.when(F.col("status") == 200, json_document(F.col("body"), PAGE))
    return rows.select(*PAGE_KEY, "fetched_at", "status", parsed.alias("parsed"))


def decoded_view(captures: DataFrame) -> DataFrame:
    """Per capture: count and number of results of a status-200 body, 0 otherwise."""
    ok = F.col("status") == 200
    return captures.select(
        *PAGE_KEY,
        "fetched_at",
        "status",
        F.when(ok, F.coalesce(F.col("parsed.count"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("count"),
        F.when(ok, F.when(F.col("parsed.results").isNull(), 0).otherwise(F.size("parsed.results"))).otherwise(F.lit(0)).cast("int").alias("n_results"),
    )


@dataclass
class Extraction:
    """Lazy frames of one extraction over captured responses."""

    captures: DataFrame  # distinct captures with parsed status-200 bodies
    pages: DataFrame  # one row per attempted page: status, capture and plan facts, chosen body
    plan: DataFrame  # one row per planned page: run_id, country, job_title, page, total, captured
    failed: DataFrame  # planned pages without a usable capture, with the last status
    hits: DataFrame  # one row per hit of planned, captured pages

    @property
    def searches(self) -> DataFrame:
        """Every captured search, with its cleaned label, country and envelope file."""
        return self.pages.select(*SEARCH_KEY).distinct().select("run_id", *search_labels(self.pages))


def extract(responses: DataFrame, page_size: int = 50, page_cap: int = 10) -> Extraction:
    """Plan pages from page 1's count, choose each page's latest status-200 capture and cut hits.

    Failed pages add nothing and later pages still count. Hit positions run 0.. across the
    search's planned, captured pages in (page, position) order.
    """
    captures = distinct_captures(responses)
    ok = F.col("status") == 200
    page_w = Window.partitionBy(*PAGE_KEY)
    search_w = Window.partitionBy(*SEARCH_KEY)
    latest_first = page_w.orderBy(F.col("fetched_at").desc())
    ok_first = page_w.orderBy(ok.desc(), F.col("fetched_at").desc())
    pages = (
        captures.withColumn("last_status", F.first("status").over(latest_first))
        .withColumn("captured", F.max(ok).over(page_w))
        .withColumn("_rk", F.row_number().over(ok_first))
        .where(F.col("_rk") == 1)
        .drop("_rk")
    )
    first_ok = (F.col("page") == 1) & F.col("captured")
    pages = (
        pages.withColumn("has_page1", F.max(first_ok).over(search_w))
        .withColumn("total", F.coalesce(F.max(F.when(first_ok, F.col("parsed.count"))).over(search_w), F.lit(0)))
        .withColumn("n_planned", planned_page_count(F.col("total"), page_size, page_cap))
        .withColumn(
            "n_results", F.when(F.col("captured"), F.when(F.col("parsed.results").isNull(), 0).otherwise(F.size("parsed.results"))).otherwise(F.lit(0))
        )
    )

    meta = pages.select(*PAGE_KEY, "last_status", "captured")
    per_search = pages.groupBy(*SEARCH_KEY).agg(
        F.max("total").alias("total"), F.max("n_planned").alias("n_planned"), F.max("has_page1").alias("has_page1")
    )
    plan = (
        per_search.select(*SEARCH_KEY, "total", F.explode(planned_pages(F.col("n_planned"))).alias("page"))
        .join(meta, PAGE_KEY, "left")
        .select(*PAGE_KEY, F.col("total").cast("bigint").alias("total"), F.coalesce("captured", F.lit(False)).alias("captured"))
    )
    failed_planned = plan.where(~F.col("captured")).join(meta.select(*PAGE_KEY, "last_status"), PAGE_KEY, "left")
    no_probe = (
        per_search.where(~F.col("has_page1"))
        .select(*SEARCH_KEY, F.lit(1).alias("page"))
        .join(meta.select(*PAGE_KEY, "last_status"), PAGE_KEY, "left")
    )
    failed = failed_planned.select(*PAGE_KEY, F.col("last_status").cast("int").alias("last_status")).unionByName(
        no_probe.select(*PAGE_KEY, F.col("last_status").cast("int").alias("last_status"))
    )

    hit_pages = hit_offsets(pages.where(F.col("captured") & (F.col("page") <= F.col("n_planned"))))
    exploded = hit_pages.select(
        *SEARCH_KEY, "offset", F.posexplode("parsed.results").alias("_pos", "job")
    )
    hits = exploded.select(
        "run_id",
        *search_labels(exploded),
        (F.col("offset") + F.col("_pos")).cast("int").alias("src_pos"),
        *job_fields(F.col("job")),
    ).select(*LANDED_HIT_COLUMNS)
    return Extraction(captures=captures, pages=pages, plan=plan, failed=failed, hits=hits)


def page_count_drift(captures: DataFrame) -> DataFrame:
    """Searches whose status-200 pages report more than one distinct total count."""
    ok = captures.where(F.col("status") == 200).select(*PAGE_KEY, F.col("parsed.count").alias("count"))
    return (
        ok.groupBy(*SEARCH_KEY)
        .agg(
            F.countDistinct("count").alias("_n_counts"),
            F.min("count").alias("min_count"),
            F.max("count").alias("max_count"),
            F.countDistinct("page").alias("n_pages"),
        )
        .where(F.col("_n_counts") > 1)
        .drop("_n_counts")
    )


def run_summary(ex: Extraction, gap_hours: int = 1) -> DataFrame:
    """Per run: searches, planned, captured and failed pages, hits, time span and resumption.

    ``resumed`` (two consecutive captures more than ``gap_hours`` apart) is found without
    ordering a whole run in one task: captures are first reduced to the earliest and
    latest time per run and hour bucket, and gaps are looked for between those buckets.
    Within one bucket consecutive captures are less than an hour apart.
    """
    caps = ex.captures
    gap = gap_hours * 3600 * 1_000_000
    micros = F.unix_micros("fetched_at")
    buckets = caps.groupBy("run_id", F.floor(micros / F.lit(gap)).alias("_bucket")).agg(
        F.min(micros).alias("_lo"), F.max(micros).alias("_hi")
    )
    w = Window.partitionBy("run_id").orderBy("_bucket")
    resumed = (
        buckets.withColumn("_gap", F.col("_lo") - F.lag("_hi").over(w))
        .groupBy("run_id")
        .agg(F.coalesce(F.max(F.col("_gap") > F.lit(gap)), F.lit(False)).alias("resumed"))
    )
    base = caps.groupBy("run_id").agg(
        F.count_distinct("country", "job_title").alias("searches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    # Bodies are parsed once, for these figures of each page.
    pages = materialize(ex.pages.select(*PAGE_KEY, "captured", "has_page1", "n_planned", "n_results"))
    used = F.col("captured") & (F.col("page") <= F.col("n_planned"))
    per_search = pages.groupBy(*SEARCH_KEY).agg(
        F.max("n_planned").alias("planned"), F.max("has_page1").alias("probed"), F.count_if(used).alias("captured"), F.sum(F.when(used, F.col("n_results"))).alias("hits")
    )
    found = per_search.groupBy("run_id").agg(
        F.sum("planned").alias("planned_pages"),
        F.sum("captured").alias("captured_pages"),
        # Without a usable page 1 nothing else is planned, and its probe has failed.
        F.sum(F.col("planned") - F.col("captured") + (~F.col("probed")).cast("int")).alias("failed_pages"),
        F.sum("hits").alias("hits"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        base.join(found, "run_id", "left")
        .join(resumed, "run_id", "left")
        .select(
            "run_id",
            "searches",
            F.coalesce("planned_pages", zero).alias("planned_pages"),
            F.coalesce("captured_pages", zero).alias("captured_pages"),
            F.coalesce("failed_pages", zero).alias("failed_pages"),
            F.coalesce("hits", zero).alias("hits"),
            "first_fetched_at",
            "last_fetched_at",
            "resumed",
        )
    )


# Reference SQL (DuckDB) over ``api_responses`` and ``job_searches`` views.
_PAGE_JSON = """'{"count": "BIGINT", "results": [{
    "id": "VARCHAR", "title": "VARCHAR", "company": {"display_name": "VARCHAR"},
    "location": {"display_name": "VARCHAR"}, "created": "VARCHAR", "contract_time": "VARCHAR",
    "salary_min": "DOUBLE", "salary_max": "DOUBLE", "description": "VARCHAR", "redirect_url": "VARCHAR"}]}'"""

EXTRACTION_CTES = f"""WITH captures AS (
    SELECT DISTINCT ON (run_id, country, job_title, page, fetched_at)
           run_id, country, job_title, page, fetched_at, status,
           CASE WHEN status = 200 THEN from_json(body, {_PAGE_JSON}) END AS p
    FROM api_responses
),
page_facts AS (
    SELECT run_id, country, job_title, page,
           arg_max(status, fetched_at) AS last_status,
           bool_or(status = 200) AS captured
    FROM captures GROUP BY ALL
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, country, job_title, page ORDER BY fetched_at DESC) AS rn
        FROM captures WHERE status = 200
    ) WHERE rn = 1
),
searches AS (
    SELECT s.run_id, s.country, s.job_title, coalesce(c.p.count, 0) AS total, c.run_id IS NOT NULL AS has_page1,
           CAST(least(ceil(coalesce(c.p.count, 0) / 50), 10) AS INTEGER) AS n_planned
    FROM (SELECT DISTINCT run_id, country, job_title FROM captures) s
    LEFT JOIN chosen c ON c.run_id = s.run_id AND c.country = s.country AND c.job_title = s.job_title AND c.page = 1
),
plan AS (
    SELECT s.run_id, s.country, s.job_title, CAST(g.page AS INTEGER) AS page, CAST(s.total AS BIGINT) AS total,
           coalesce(f.captured, false) AS captured
    FROM searches s
    CROSS JOIN LATERAL (SELECT unnest(range(1, s.n_planned + 1)) AS page) g
    LEFT JOIN page_facts f ON f.run_id = s.run_id AND f.country = s.country AND f.job_title = s.job_title AND f.page = g.page
),
failed AS (
    SELECT p.run_id, p.country, p.job_title, p.page, f.last_status
    FROM plan p LEFT JOIN page_facts f USING (run_id, country, job_title, page)
    WHERE NOT p.captured
    UNION ALL
    SELECT s.run_id, s.country, s.job_title, 1, f.last_status
    FROM searches s LEFT JOIN page_facts f ON f.run_id = s.run_id AND f.country = s.country
         AND f.job_title = s.job_title AND f.page = 1
    WHERE NOT s.has_page1
),
hit_pages AS (
    SELECT c.run_id, c.country, c.job_title, c.page, c.p,
           coalesce(sum(coalesce(len(c.p.results), 0)) OVER (PARTITION BY c.run_id, c.country, c.job_title ORDER BY c.page
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM chosen c JOIN searches s USING (run_id, country, job_title)
    WHERE c.page <= s.n_planned
),
exploded AS (
    SELECT run_id, country, job_title, off, generate_subscripts(p.results, 1) - 1 AS pos, unnest(p.results) AS job
    FROM hit_pages
),
hits AS (
    SELECT run_id, country AS search_country, job_title AS search_title,
           regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS country,
           regexp_replace(job_title, '\\s+$', '') AS job_title_short,
           replace(regexp_replace(job_title, '\\s+$', ''), ' ', '') || '_'
               || regexp_replace(country, '^\\s+|\\s+$', '', 'g') || '.json' AS src_file,
           CAST(off + pos AS INTEGER) AS src_pos,
           job.id AS id, job.title AS title, job.company.display_name AS company_name,
           job.location.display_name AS location, job.created AS created, job.contract_time AS contract_time,
           job.salary_min AS salary_min, job.salary_max AS salary_max, job.description AS description,
           job.redirect_url AS redirect_url
    FROM exploded
)"""

LAND_SEARCH_RESULTS_SQL = f"{EXTRACTION_CTES}\nSELECT * FROM hits"
ENVELOPE_ROUNDTRIP_SQL = f"{EXTRACTION_CTES}\nSELECT run_id, src_file, job_title_short, country, src_pos, {', '.join(HIT_FIELDS)} FROM hits"
PAGE_PLAN_SQL = f"{EXTRACTION_CTES}\nSELECT * FROM plan"
FAILED_PAGES_SQL = f"{EXTRACTION_CTES}\nSELECT run_id, country, job_title, page, CAST(last_status AS INTEGER) AS last_status FROM failed"
DECODE_RESPONSES_SQL = f"""{EXTRACTION_CTES}
SELECT run_id, country, job_title, page, fetched_at, status,
       CAST(CASE WHEN status = 200 THEN coalesce(p.count, 0) ELSE 0 END AS BIGINT) AS count,
       CAST(CASE WHEN status = 200 THEN coalesce(len(p.results), 0) ELSE 0 END AS INTEGER) AS n_results
FROM captures"""

PAGE_COUNT_DRIFT_SQL = f"""{EXTRACTION_CTES}
SELECT run_id, country, job_title, min(p.count) AS min_count, max(p.count) AS max_count,
       count(DISTINCT page) AS n_pages
FROM captures WHERE status = 200
GROUP BY run_id, country, job_title HAVING count(DISTINCT p.count) > 1"""

EXTRACTION_RUN_SUMMARY_SQL = f"""{EXTRACTION_CTES},
gaps AS (
    SELECT run_id, fetched_at - lag(fetched_at) OVER (PARTITION BY run_id ORDER BY fetched_at) AS gap FROM captures
)
SELECT r.run_id, r.searches,
       (SELECT count(*) FROM plan p WHERE p.run_id = r.run_id) AS planned_pages,
       (SELECT count(*) FROM plan p WHERE p.run_id = r.run_id AND p.captured) AS captured_pages,
       (SELECT count(*) FROM failed f WHERE f.run_id = r.run_id) AS failed_pages,
       (SELECT count(*) FROM hits h WHERE h.run_id = r.run_id) AS hits,
       r.first_fetched_at, r.last_fetched_at,
       coalesce((SELECT bool_or(gap > INTERVAL 1 HOUR) FROM gaps g WHERE g.run_id = r.run_id), false) AS resumed
FROM (
    SELECT run_id, count(DISTINCT (country, job_title)) AS searches, min(fetched_at) AS first_fetched_at,
           max(fetched_at) AS last_fetched_at
    FROM captures GROUP BY run_id
) r"""

SEARCH_GRID_SQL = """SELECT country AS search_country, job_title AS search_title,
       regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS country,
       regexp_replace(job_title, '\\s+$', '') AS job_title_short,
       replace(regexp_replace(job_title, '\\s+$', ''), ' ', '') || '_'
           || regexp_replace(country, '^\\s+|\\s+$', '', 'g') || '.json' AS src_file
FROM (SELECT DISTINCT country, job_title FROM job_searches)"""


def _full_run_ctes() -> str:
    """Reference SQL (DuckDB): hits of all runs loaded as a snapshot named ``new_raw``."""
    return f"""{EXTRACTION_CTES},
first_hits AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id, src_file, job_title_short, src_pos) AS rn FROM hits
    ) WHERE rn = 1
),
new_raw AS (
    SELECT id, job_title_short, title,
           TRY_CAST(regexp_replace(created, '(T[0-9:.]+)(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '\\1') AS TIMESTAMP)
               AS job_posted_date,
           company_name, location, salary_min, salary_max, contract_time AS contract_type, description, redirect_url,
           (SELECT timezone('UTC', max(fetched_at)) FROM api_responses) AS load_date
    FROM first_hits
)"""


def _run_full_sqls() -> tuple[str, str]:
    from hirelake.plans.facts import FACT_CITY_CTES
    from hirelake.plans.refresh import refresh_counts_sql

    ctes = _full_run_ctes()
    narrow = f"""{ctes}
SELECT id, job_title_short, title, job_posted_date, company_name, location, salary_min, salary_max, contract_type,
       description
FROM new_raw"""
    star = FACT_CITY_CTES.replace("WITH staged AS", ",\nstaged AS", 1).replace("FROM raw_job_postings", "FROM new_raw")
    counts = refresh_counts_sql(ctes + star)
    wide = f"""SELECT * FROM ({counts})
UNION ALL
SELECT 'raw.job_postings', count(*) FROM ({ctes} SELECT * FROM new_raw)"""
    return narrow, wide


RUN_FULL_NARROW_SQL, RUN_FULL_WIDE_SQL = _run_full_sqls()
