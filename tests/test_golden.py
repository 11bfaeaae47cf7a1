"""A seven-hit fixture taken from landed envelopes through the snapshot load to the reports.

All adverts below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hirelake.jobs.landed import job_store
from hirelake.jobs.star import build_star
from hirelake.plans import dimensions, facts, hits, loading, marts, staging
from hirelake.sources.envelopes import explode_hits, parse_envelopes

LOAD_TS = datetime(2025, 2, 1)


def _job(id_, company, location, lo, hi, created, contract, description):
    job = {"id": id_, "title": f"T{id_}"}
    for key, value in (("created", created), ("contract_time", contract), ("salary_min", lo), ("salary_max", hi),
                       ("description", description)):
        if value is not None:
            job[key] = value
    if company is not None:
        job["company"] = {"display_name": company}
    if location is not None:
        job["location"] = {"display_name": location}
    return job


ANALYST = [
    _job("101", "Acme", "Leeds, West Yorkshire", 30000, 40001, "2024-12-30T09:00:00Z", "full_time", "Hybrid working"),
    _job("102", "Birch", "London", 50000, 50000, "2024-12-30T23:59:59Z", None, "Office based"),
    _job("103", None, "Camden, London, UK", 45000, None, "2025-01-01T00:00:00Z", "part_time", "Not a REMOTE role"),
]
ENGINEER = [
    _job("101", "Acme", "Leeds, West Yorkshire", 30000, 40001, "2024-12-30T09:00:00Z", "full_time", "Hybrid working"),
    _job("104", "Acme", "London, UK", 70000, 90000, "2025-01-06T08:00:00Z", "full_time", "Work from home"),
    _job("105", "Cedar", None, 60000, 60000, None, None, None),
    _job("106", "Birch", " Leeds ,  West Yorkshire ", None, None, "2021-01-03T12:00:00Z", "full_time", "work-from-home"),
]


def _envelope(label, jobs):
    return json.dumps({"job_title_short": label, "country": "gb", "jobs": jobs}, indent=4)


@pytest.fixture(scope="module")
def landed(spark):
    rows = [
        ("dataanalyst_gb.json", datetime(2025, 1, 31), _envelope("data analyst", ANALYST)),
        ("dataengineer_gb.json", datetime(2025, 1, 31), _envelope("data engineer", ENGINEER)),
        ("datascientist_gb.json", datetime(2025, 1, 31), _envelope("data scientist", [])),
    ]
    return spark.createDataFrame(rows, "path string, landed_at timestamp, content string")


@pytest.fixture(scope="module")
def raw(spark, landed):
    store, scratch = job_store(spark, "golden")
    result = loading.load_snapshot(spark, explode_hits(parse_envelopes(landed)), store, scratch, LOAD_TS)
    assert (result.hits, result.distinct_ids, result.null_ids, result.stored_rows) == (7, 6, 0, 6)
    return result.snapshot


def test_first_hit_wins_and_fields(raw):
    rows = {r["id"]: r for r in raw.collect()}
    assert rows["101"]["job_title_short"] == "data analyst"
    assert rows["105"]["company_name"] == "Cedar" and rows["105"]["job_posted_date"] is None
    assert rows["103"]["company_name"] is None
    assert rows["101"]["job_posted_date"] == datetime(2024, 12, 30, 9, 0)
    assert all(r["load_date"] == LOAD_TS for r in rows.values())


def test_staging_and_dimensions(raw):
    stg = {r["id"]: r for r in staging.stage_postings(raw).collect()}
    assert (stg["101"]["city"], stg["101"]["region"], stg["101"]["salary_avg_year"]) == ("Leeds", "West Yorkshire", 35001.0)
    assert (stg["102"]["region"], stg["102"]["contract_type"]) == ("", "n/a")
    assert stg["103"]["salary_avg_year"] is None and (stg["103"]["city"], stg["103"]["region"]) == ("Camden", "London")
    assert (stg["106"]["city"], stg["106"]["region"]) == ("Leeds", "West Yorkshire")
    s = staging.stage_postings(raw)
    assert [tuple(r) for r in dimensions.dim_role(s).orderBy("role_id").collect()] == [
        ("R1", "data analyst"),
        ("R2", "data engineer"),
    ]
    assert [tuple(r) for r in dimensions.dim_location(s, partitions=3).orderBy("location_id").collect()] == [
        ("L1", "Camden", "London"),
        ("L2", "Leeds", "West Yorkshire"),
        ("L3", "London", ""),
        ("L4", "London", "UK"),
        ("L5", None, None),
    ]
    days = [tuple(r) for r in dimensions.dim_date(s).collect()]
    assert days == [
        ("20210103", datetime(2021, 1, 3).date(), "Sun", "January", 1, 2021, 53),
        ("20241230", datetime(2024, 12, 30).date(), "Mon", "December", 12, 2024, 1),
        ("20250101", datetime(2025, 1, 1).date(), "Wed", "January", 1, 2025, 1),
        ("20250106", datetime(2025, 1, 6).date(), "Mon", "January", 1, 2025, 2),
    ]


def test_reports_in_both_location_modes(raw):
    star = build_star(raw)
    city, city_region = star.fact("city"), star.fact("city_region")
    assert city.count() == 8 and city_region.count() == 6
    assert [tuple(r) for r in marts.salary_by_role(city, star.roles).collect()] == [
        ("data engineer", 73333.0),
        ("data analyst", 45000.0),
    ]
    assert [tuple(r) for r in marts.salary_by_role(city_region, star.roles).collect()] == [
        ("data engineer", 70000.0),
        ("data analyst", 42501.0),
    ]
    assert [tuple(r) for r in marts.salary_by_location(city, star.roles, star.locations).collect()] == [
        ("data analyst", "London", None),
        ("data analyst", "", 50000.0),
        ("data analyst", "UK", 50000.0),
        ("data analyst", "West Yorkshire", 35001.0),
        ("data engineer", "West Yorkshire", None),
        ("data engineer", "", 80000.0),
        ("data engineer", "UK", 80000.0),
    ]
    once = [tuple(r) for r in marts.salary_by_role_and_region(star.stg).collect()]
    assert once == [tuple(r) for r in marts.salary_by_location(city_region, star.roles, star.locations).collect()] == [
        ("data analyst", "London", None),
        ("data analyst", "", 50000.0),
        ("data analyst", "West Yorkshire", 35001.0),
        ("data engineer", "West Yorkshire", None),
        ("data engineer", "UK", 80000.0),
        ("data engineer", "n/a", 60000.0),
    ]
    rng = {r["roles"]: (r["min_salary"], r["max_salary"]) for r in marts.salary_range_by_role(star.stg).collect()}
    ranged = marts.salary_range_by_role(star.stg).select("roles", "average_salary").collect()
    assert ranged == marts.salary_by_role(city, star.roles).collect()
    assert rng == {"data analyst": (30000.0, 50000.0), "data engineer": (60000.0, 90000.0)}
    companies = dimensions.dim_company(star.stg)
    assert sorted(tuple(r) for r in companies.collect()) == [("C1", "Acme"), ("C2", "Birch"), ("C3", "Cedar")]
    with_company = facts.with_company_key(city_region, companies)
    assert with_company.where(F.col("company_id").isNull()).count() == 1


def test_documented_extras(raw):
    stg = staging.stage_postings(raw)
    weekly = sorted(tuple(r) for r in marts.hiring_trends(stg, "week").collect())
    assert weekly == [
        ("data analyst", datetime(2024, 12, 30).date(), 3),
        ("data engineer", datetime(2020, 12, 28).date(), 1),
        ("data engineer", datetime(2025, 1, 6).date(), 1),
    ]
    flags = {r["id"]: (r["is_salary_missing"], r["is_fixed_salary"]) for r in staging.with_salary_flags(stg).collect()}
    assert {i for i, (missing, _) in flags.items() if missing} == {"103", "106"}
    assert {i for i, (_, fixed) in flags.items() if fixed} == {"102", "105"}


def test_legacy_rows(landed):
    rows = hits.enrich_hits(explode_hits(parse_envelopes(landed))).collect()
    assert len(rows) == 7
    by_id = {}
    for r in rows:
        by_id.setdefault(r["job_id"], r)
    assert by_id["101"]["salary_year_avg"] == 35000.5 and by_id["101"]["job_work_from_home"] is True
    assert by_id["103"]["salary_year_avg"] == 45000.0 and by_id["103"]["job_work_from_home"] is True
    assert by_id["105"]["job_work_from_home"] is None
    assert by_id["106"]["salary_year_avg"] is None and by_id["106"]["job_work_from_home"] is False
    preview = hits.preview(explode_hits(parse_envelopes(landed))).collect()
    assert [r["job_id"] for r in preview] == ["101", "102", "103"]


def test_failed_load_keeps_previous_snapshot(spark, landed):
    store, scratch = job_store(spark, "golden_replace")
    first = loading.load_snapshot(spark, explode_hits(parse_envelopes(landed)), store, scratch + "/1", LOAD_TS)
    assert first.stored_rows == 6
    # A made-up hit without an id makes the second load fail before anything is written.
    bad = spark.createDataFrame(
        [("x.json", datetime(2025, 2, 2), _envelope("data analyst", [{"title": "no id"}]))],
        "path string, landed_at timestamp, content string",
    )
    with pytest.raises(loading.KeyCheckFailed):
        loading.load_snapshot(spark, explode_hits(parse_envelopes(bad)), store, scratch + "/2", LOAD_TS)
    assert store.table("raw", "job_postings").count() == 6
    smaller = landed.where(F.col("path") == "dataanalyst_gb.json")
    second = loading.load_snapshot(spark, explode_hits(parse_envelopes(smaller)), store, scratch + "/3", LOAD_TS)
    assert second.stored_rows == 3 and store.table("raw", "job_postings").count() == 3
    empty = landed.where(F.col("path") == "datascientist_gb.json")
    with pytest.raises(loading.EmptyLoad):
        loading.load_snapshot(spark, explode_hits(parse_envelopes(empty)), store, scratch + "/4", LOAD_TS)
    assert store.table("raw", "job_postings").count() == 3


def test_truncated_envelope_fails(spark):
    bad = spark.createDataFrame([("t.json", datetime(2025, 2, 2), '{"job_title_short": "x", "jobs": [')],
                                "path string, landed_at timestamp, content string")
    with pytest.raises(Exception):
        explode_hits(parse_envelopes(bad)).collect()
