"""Page planning, failed pages and hit order on small made-up captures."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hirelake.operators.paging import planned_page_count, planned_pages
from hirelake.plans.extraction import extract, search_grid

SCHEMA = "run_id bigint, country string, job_title string, page int, status int, fetched_at timestamp, body string"
T0 = datetime(2025, 3, 1, 12, 0, 0)


def _page(count, ids):
    return json.dumps({"count": count, "results": [{"id": i, "title": f"T{i}"} for i in ids]})


def test_page_counts(spark):
    df = spark.createDataFrame([(c,) for c in (0, 1, 50, 51, 500, 501, None)], "c bigint")
    got = [r[0] for r in df.select(F.size(planned_pages(planned_page_count(F.col("c"))))).collect()]
    assert got == [0, 1, 1, 2, 10, 10, 0]


def test_failed_page_skipped_and_later_pages_count(spark):
    rows = [
        (1, "gb", "data engineer ", 1, 200, T0, _page(120, ["a", "b"])),
        (1, "gb", "data engineer ", 2, 429, T0 + timedelta(seconds=1), '{"error": "rate limit"}'),
        (1, "gb", "data engineer ", 3, 200, T0 + timedelta(seconds=2), _page(120, ["c"])),
        # An exact copy of a capture counts once.
        (1, "gb", "data engineer ", 3, 200, T0 + timedelta(seconds=2), _page(120, ["c"])),
        (1, " gb ", "data analyst", 1, 500, T0, "upstream error"),
    ]
    ex = extract(spark.createDataFrame(rows, SCHEMA))
    hits = sorted((r["job_title_short"], r["src_pos"], r["id"], r["src_file"]) for r in ex.hits.collect())
    assert hits == [
        ("data engineer", 0, "a", "dataengineer_gb.json"),
        ("data engineer", 1, "b", "dataengineer_gb.json"),
        ("data engineer", 2, "c", "dataengineer_gb.json"),
    ]
    plan = sorted((r["job_title"], r["page"], r["captured"]) for r in ex.plan.collect())
    assert plan == [("data engineer ", 1, True), ("data engineer ", 2, False), ("data engineer ", 3, True)]
    failed = sorted((r["job_title"], r["page"], r["last_status"]) for r in ex.failed.collect())
    assert failed == [("data analyst", 1, 500), ("data engineer ", 2, 429)]


def test_late_capture_replaces_earlier_one(spark):
    rows = [
        (2, "gb", "bi developer", 1, 200, T0, _page(60, ["x"])),
        (2, "gb", "bi developer", 1, 200, T0 + timedelta(hours=1), _page(60, ["y", "z"])),
        (2, "gb", "bi developer", 2, 200, T0, _page(60, ["w"])),
    ]
    hits = sorted((r["src_pos"], r["id"]) for r in extract(spark.createDataFrame(rows, SCHEMA)).hits.collect())
    assert hits == [(0, "y"), (1, "z"), (2, "w")]


def test_non_json_success_body_fails(spark):
    rows = [(3, "gb", "x", 1, 200, T0, "<html>not json</html>")]
    with pytest.raises(Exception):
        extract(spark.createDataFrame(rows, SCHEMA)).hits.collect()


def test_all_unicode_white_space_is_trimmed(spark):
    spaces = "\u00a0\u3000\x1f \t\n"
    rows = spark.createDataFrame([(f"{spaces}gb{spaces}", f"{spaces}data engineer{spaces}")], "country string, job_title string")
    found = search_grid(rows).first()
    assert (found["country"], found["job_title_short"]) == ("gb", f"{spaces}data engineer")
