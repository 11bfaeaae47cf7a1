"""Entry points over captured search-result pages (``api_responses``) and the search grid.

``land_search_results`` lands envelopes under ``landing`` (default: a fresh folder under
the shared checkpoint folder). The full runs chain landing, the snapshot load and, for
the wide profile, the star-schema refresh, and raise on the first failing stage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.jobs.landed import job_store
from hirelake.plans import coverage, extraction, loading
from hirelake.plans.refresh import refresh_star
from hirelake.session import run_dir
from hirelake.sinks.envelopes import envelopes, land_envelopes, land_failed_pages
from hirelake.sources.envelopes import read_landed_searches
from hirelake.sources.tables import read_api_responses, read_job_searches

# Order that decides which hit of an id is kept when loading straight from captures.
CAPTURE_ORDER = ("run_id", "src_file", "job_title_short", "src_pos")


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized search grid."""
    return extraction.search_grid(read_job_searches(spark, data_dir))


def _extract(spark: SparkSession, data_dir: str) -> extraction.Extraction:
    return extraction.extract(read_api_responses(spark, data_dir))


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct capture with its decoded count and number of results."""
    return extraction.decoded_view(extraction.distinct_captures(read_api_responses(spark, data_dir)))


def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned pages per search and whether each has a usable capture."""
    return _extract(spark, data_dir).plan


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned pages without a usable capture, with their last status."""
    return _extract(spark, data_dir).failed


def page_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches whose pages disagree on the total count."""
    return extraction.page_count_drift(extraction.distinct_captures(read_api_responses(spark, data_dir)))


def extraction_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run extraction monitoring figures."""
    return extraction.run_summary(_extract(spark, data_dir))


def search_coverage_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches in the order that finds the most adverts with the fewest searches."""
    return coverage.search_coverage(_extract(spark, data_dir).hits)


def land(spark: SparkSession, responses: DataFrame, landing: str, scratch: str) -> DataFrame:
    """Cut hits from captured pages, store them once as Parquet, land their envelopes; returns the hits.

    Planned pages without a usable capture are reported in ``<landing>_failed_pages``.
    """
    ex = extraction.extract(responses)
    ex.hits.write.parquet(scratch)
    hits = spark.read.schema(ex.hits.schema).parquet(scratch)
    land_envelopes(envelopes(hits, ex.searches), landing)
    land_failed_pages(ex.searches, ex.failed, landing.rstrip("/") + "_failed_pages")
    return hits


def land_search_results(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Land every captured search as an envelope; returns one row per landed hit."""
    folder = run_dir(spark, "land")
    return land(spark, read_api_responses(spark, data_dir), landing or f"{folder}/landing", f"{folder}/hits")


def _fingerprint(rows: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for equal rows in any order."""
    cells = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cells).cast("decimal(20,0)"))).first())


def envelope_roundtrip(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Land every captured search, read the landing folder back and return the hits found there.

    Fails if they differ from the hits that were landed.
    """
    folder = run_dir(spark, "roundtrip")
    landing = landing or f"{folder}/landing"
    hits = land(spark, read_api_responses(spark, data_dir), landing, f"{folder}/hits")
    found = read_landed_searches(spark, landing)
    if _fingerprint(found) != _fingerprint(hits.select(*found.columns)):
        raise RuntimeError(f"the hits read back from {landing} differ from those landed")
    return found


def _full_load(spark, data_dir, profile, load_ts, warehouse, landing):
    folder = run_dir(spark, f"full_{profile}")
    responses = read_api_responses(spark, data_dir)
    hits = land(spark, responses, landing or f"{folder}/landing", f"{folder}/hits")
    if load_ts is None:
        load_ts = loading.newest_instant(responses, "fetched_at") or datetime(1970, 1, 1)
    store, _ = job_store(spark, f"full_{profile}", warehouse)
    result = loading.load_snapshot(spark, hits, store, None, load_ts, profile=profile, order=CAPTURE_ORDER)
    return store, result


def run_full_narrow(
    spark: SparkSession, data_dir: str, load_ts: datetime | None = None, warehouse: str | None = None, landing: str | None = None
) -> DataFrame:
    """Captured pages to landed envelopes to the narrow snapshot; returns the stored snapshot."""
    return _full_load(spark, data_dir, "narrow", load_ts, warehouse, landing)[1].snapshot


def run_full_wide(
    spark: SparkSession, data_dir: str, load_ts: datetime | None = None, warehouse: str | None = None, landing: str | None = None
) -> DataFrame:
    """Land, load the wide snapshot and refresh the star schema; one row per written object."""
    store, result = _full_load(spark, data_dir, "wide", load_ts, warehouse, landing)
    counts = refresh_star(spark, result.snapshot, store)
    raw = spark.createDataFrame([("raw.job_postings", result.stored_rows)], "object string, row_count bigint")
    return raw.unionByName(counts).select("object", F.col("row_count").cast("bigint"))
