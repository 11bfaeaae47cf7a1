"""Runs and captures that arrive late change what is stored as if they had come in time.

All adverts and captures below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from hirelake.jobs import extraction, landed
from hirelake.sources.tables import read_api_responses
from hirelake.streaming.captures import CaptureStreamPaths, read_stream_counts, start_capture_stream

CAPTURE = "run_id bigint, country string, job_title string, page int, status int, fetched_at timestamp, body string"
T0 = datetime(2025, 3, 1, 12, 0, 0)


def _page(count, ids):
    results = [{"id": i, "title": f"T{i}", "created": "2025-02-26T09:00:00Z"} for i in ids]
    return json.dumps({"count": count, "results": results})


def _landed_run(spark, folder, day, title):
    content = json.dumps({"job_title_short": "data analyst", "country": "gb", "jobs": [{"id": "1", "title": title}]})
    row = (f"landing/{day}/dataanalyst_gb.json", datetime(2025, 1, day), content)
    spark.createDataFrame([row], "path string, landed_at timestamp, content string").write.parquet(f"{folder}/landed_files.parquet")
    return str(folder)


def test_late_run_splits_history(spark, tmp_path):
    runs = {day: _landed_run(spark, tmp_path / str(day), day, title) for day, title in ((1, "A"), (2, "B"), (3, "A"))}
    for day in (1, 3, 2, 2):
        history = landed.posting_history(spark, runs[day], warehouse=str(tmp_path / "warehouse"))
    got = [(r["title"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"]) for r in history.orderBy("valid_from").collect()]
    assert got == [("A", 1, 2, False), ("B", 2, 3, False), ("A", 3, None, True)]
    assert spark.table("history.job_postings").count() == 3


def test_late_empty_capture_removes_counts(spark, tmp_path):
    folder = str(tmp_path / "api_responses.parquet")
    paths = CaptureStreamPaths(str(tmp_path / "stream"))
    captures = [(T0, _page(2, ["a", "b"])), (T0 + timedelta(hours=1), _page(0, []))]
    counts = []
    for fetched_at, body in captures:
        rows = [(1, "gb", "data analyst", 1, 200, fetched_at, body)]
        spark.createDataFrame(rows, CAPTURE).write.mode("append").parquet(folder)
        start_capture_stream(spark, folder, paths, read_api_responses(spark, str(tmp_path)).schema).awaitTermination()
        counts.append([r["n_ids"] for r in read_stream_counts(spark, paths).collect()])
    assert counts == [[2], []]


def test_landing_reports_failed_pages(spark, tmp_path):
    rows = [
        (1, "gb", "data analyst", 1, 200, T0, _page(120, ["a"])),
        (1, "gb", "data analyst", 2, 429, T0, "too many requests"),
        (1, "gb", "data engineer", 1, 200, T0, _page(0, [])),
    ]
    spark.createDataFrame(rows, CAPTURE).write.parquet(str(tmp_path / "api_responses.parquet"))
    landing = str(tmp_path / "landing")
    for _ in range(2):  # landing again replaces envelopes and reports
        assert extraction.land_search_results(spark, str(tmp_path), landing).count() == 1
    report = spark.read.parquet(landing + "_failed_pages").collect()
    assert {r["search_title"]: [tuple(p) for p in r["failed_pages"]] for r in report} == {
        "data analyst": [(2, 429), (3, None)],
        "data engineer": [],
    }
    envelopes = spark.read.json(landing).collect()
    assert {r["job_title_short"]: len(r["jobs"]) for r in envelopes} == {"data analyst": 1, "data engineer": 0}
