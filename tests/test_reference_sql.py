"""Every query with a reference SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck_for, sf_dir
from hirelake.jobs import archive, extraction, landed, star, streams
from hirelake.plans import archive as archive_sql
from hirelake.plans import dimensions, facts, hits, loading, marts, quality, refresh, staging, terms
from hirelake.plans import extraction as extraction_sql
from hirelake.streaming import captures

CASES = {
    "vacancy_survival_by_role": (archive.vacancy_survival_by_role, archive_sql.VACANCY_SURVIVAL_SQL),
    "merge_snapshot_loads": (archive.merge_snapshot_loads, archive_sql.MERGE_SNAPSHOT_LOADS_SQL),
    "distinctive_terms_by_role": (star.distinctive_terms_by_role, terms.DISTINCTIVE_TERMS_SQL),
    "envelope_roundtrip": (extraction.envelope_roundtrip, extraction_sql.ENVELOPE_ROUNDTRIP_SQL),
    "stage_postings": (star.stage_postings, staging.STAGED_POSTINGS_SQL),
    "stg_date_parts": (star.stg_date_parts, staging.DATE_PARTS_SQL),
    "stg_salary_flags": (star.stg_salary_flags, staging.SALARY_FLAGS_SQL),
    "dim_role": (star.dim_role, dimensions.DIM_ROLE_SQL),
    "dim_location": (star.dim_location, dimensions.DIM_LOCATION_SQL),
    "dim_date": (star.dim_date, dimensions.DIM_DATE_SQL),
    "dim_company": (star.dim_company, dimensions.DIM_COMPANY_SQL),
    "fact_postings": (star.fact_postings, facts.FACT_POSTINGS_SQL),
    "fact_postings_city_region": (star.fact_postings_city_region, facts.FACT_POSTINGS_CITY_REGION_SQL),
    "fact_postings_with_company": (star.fact_postings_with_company, facts.FACT_POSTINGS_WITH_COMPANY_SQL),
    "salary_by_role": (star.salary_by_role, marts.SALARY_BY_ROLE_SQL),
    "salary_range_by_role": (star.salary_range_by_role, marts.SALARY_RANGE_BY_ROLE_SQL),
    "salary_by_location": (star.salary_by_location, marts.SALARY_BY_LOCATION_SQL),
    "salary_by_location_city_region": (star.salary_by_location_city_region, marts.SALARY_BY_LOCATION_CITY_REGION_SQL),
    "remote_distribution": (star.remote_distribution, marts.REMOTE_DISTRIBUTION_SQL),
    "hiring_trends_weekly": (star.hiring_trends_weekly, marts.HIRING_TRENDS_WEEKLY_SQL),
    "hiring_trends_monthly": (star.hiring_trends_monthly, marts.HIRING_TRENDS_MONTHLY_SQL),
    "hiring_week_over_week": (star.hiring_week_over_week, marts.HIRING_WEEK_OVER_WEEK_SQL),
    "salary_by_contract_type": (star.salary_by_contract_type, marts.SALARY_BY_CONTRACT_TYPE_SQL),
    "top_hiring_companies": (star.top_hiring_companies, marts.TOP_HIRING_COMPANIES_SQL),
    "posting_freshness": (star.posting_freshness, marts.POSTING_FRESHNESS_SQL),
    "remote_share_trend": (star.remote_share_trend, marts.REMOTE_SHARE_TREND_SQL),
    "salary_histogram": (star.salary_histogram, marts.SALARY_HISTOGRAM_SQL),
    "salary_rollup_region_city": (star.salary_rollup_region_city, marts.SALARY_ROLLUP_REGION_CITY_SQL),
    "skill_mentions_by_role": (star.skill_mentions_by_role, marts.SKILL_MENTIONS_BY_ROLE_SQL),
    "salary_anomalies": (star.salary_anomalies, quality.SALARY_ANOMALIES_SQL),
    "ambiguous_cities": (star.ambiguous_cities, quality.AMBIGUOUS_CITIES_SQL),
    "unresolved_fact_keys": (star.unresolved_fact_keys, quality.UNRESOLVED_FACT_KEYS_SQL),
    "company_name_variants": (star.company_name_variants, quality.COMPANY_NAME_VARIANTS_SQL),
    "refresh_star_schema": (star.refresh_star_schema, refresh.REFRESH_STAR_SCHEMA_SQL),
    "scan_envelopes": (landed.scan_envelopes, hits.SCAN_ENVELOPES_SQL),
    "search_hit_counts": (landed.search_hit_counts, hits.SEARCH_HIT_COUNTS_SQL),
    "legacy_enrich": (landed.legacy_enrich, hits.LEGACY_ENRICH_SQL),
    "legacy_preview": (landed.legacy_preview, hits.LEGACY_PREVIEW_SQL),
    "salary_by_country_role": (landed.salary_by_country_role, hits.SALARY_BY_COUNTRY_ROLE_SQL),
    "duplicate_id_conflicts": (landed.duplicate_id_conflicts, hits.DUPLICATE_ID_CONFLICTS_SQL),
    "search_overlap": (landed.search_overlap, hits.SEARCH_OVERLAP_SQL),
    "quarantine_bad_hits": (landed.quarantine_bad_hits, hits.QUARANTINE_BAD_HITS_SQL),
    "posting_history": (landed.posting_history, hits.POSTING_HISTORY_SQL),
    "key_violations": (landed.key_violations, loading.KEY_VIOLATIONS_SQL),
    "load_raw_snapshot": (landed.load_raw_snapshot, loading.LOAD_RAW_SNAPSHOT_SQL),
    "load_raw_snapshot_narrow": (landed.load_raw_snapshot_narrow, loading.LOAD_RAW_SNAPSHOT_NARROW_SQL),
    "load_audit": (landed.load_audit, loading.LOAD_AUDIT_SQL),
    "snapshot_changes": (landed.snapshot_changes, loading.SNAPSHOT_CHANGES_SQL),
    "upsert_snapshot_incremental": (landed.upsert_snapshot_incremental, loading.UPSERT_SNAPSHOT_INCREMENTAL_SQL),
    "search_grid": (extraction.search_grid, extraction_sql.SEARCH_GRID_SQL),
    "decode_responses": (extraction.decode_responses, extraction_sql.DECODE_RESPONSES_SQL),
    "page_plan": (extraction.page_plan, extraction_sql.PAGE_PLAN_SQL),
    "failed_pages": (extraction.failed_pages, extraction_sql.FAILED_PAGES_SQL),
    "page_count_drift": (extraction.page_count_drift, extraction_sql.PAGE_COUNT_DRIFT_SQL),
    "extraction_run_summary": (extraction.extraction_run_summary, extraction_sql.EXTRACTION_RUN_SUMMARY_SQL),
    "land_search_results": (extraction.land_search_results, extraction_sql.LAND_SEARCH_RESULTS_SQL),
    "run_full_narrow": (extraction.run_full_narrow, extraction_sql.RUN_FULL_NARROW_SQL),
    "run_full_wide": (extraction.run_full_wide, extraction_sql.RUN_FULL_WIDE_SQL),
    "stream_land_responses": (streams.stream_land_responses, extraction_sql.LAND_SEARCH_RESULTS_SQL),
    "stream_hiring_counts": (streams.stream_hiring_counts, captures.STREAM_HIRING_COUNTS_SQL),
    "stream_snapshot_upsert": (streams.stream_snapshot_upsert, loading.UPSERT_SNAPSHOT_INCREMENTAL_SQL),
}

# The odd tables hold landed hits without an id: a checked load refuses them.
FAILS_ON_NULL_IDS = {"load_raw_snapshot", "load_raw_snapshot_narrow", "upsert_snapshot_incremental", "stream_snapshot_upsert"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    fn, sql = CASES[name]
    d = sf_dir(folder)
    con = duck_for(d)
    if folder == "odd" and name in FAILS_ON_NULL_IDS and con.sql(
        f"SELECT count(*) FROM ({hits.SCAN_ENVELOPES_SQL}) WHERE id IS NULL"
    ).fetchall()[0][0]:
        with pytest.raises(Exception):
            fn(spark, d).collect()
        return
    assert_same(fn(spark, d), con, sql)
