"""Which searches are worth their requests, and which have stalled."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from compare import spark_rows
from conftest import sf_dir
from hirelake.jobs import extraction, streams
from hirelake.operators.paging import SEARCH_KEY
from hirelake.plans.coverage import search_coverage
from hirelake.streaming import stalls


def _greedy(found):
    covered, steps = set(), []
    while True:
        gain, search = min(((-len(ids - covered), s) for s, ids in found.items()), default=(0, None))
        if not gain:
            return steps
        covered |= found[search]
        steps.append((len(steps) + 1, *search, -gain, len(covered)))


def test_coverage_equals_plain_greedy(spark):
    rng = random.Random(5)
    for n_ids, size in ((30, 8), (400, 60), (12, 3)):
        found = {(rng.choice("ab"), f"t{i}"): set(rng.sample(range(n_ids), rng.randint(1, size))) for i in range(14)}
        rows = [(c, t, str(i)) for (c, t), ids in found.items() for i in ids for _ in range(rng.randint(1, 2))] + [("zz", "none", None)]
        hits = spark.createDataFrame(rows, "country string, job_title_short string, id string")
        assert [tuple(r) for r in search_coverage(hits).orderBy("step").collect()] == _greedy(found)
    assert search_coverage(hits.limit(0)).count() == 0


def test_coverage_of_captured_searches(spark, medium_dir):
    found = {}
    for r in extraction.land_search_results(spark, medium_dir).where("id IS NOT NULL").select("country", "job_title_short", "id").distinct().collect():
        found.setdefault((r[0], r[1]), set()).add(r[2])
    assert [tuple(r) for r in extraction.search_coverage_plan(spark, medium_dir).orderBy("step").collect()] == _greedy(found)


def _stalled(spark, folder):
    """The same from the page plan over all captures at once."""
    captured = extraction._extract(spark, folder)
    times = captured.captures.groupBy(*SEARCH_KEY).agg(F.max("fetched_at").alias("last_fetched_at"))
    newest = times.agg(F.max("last_fetched_at").alias("_newest"))
    missing = captured.failed.groupBy(*SEARCH_KEY).agg(F.count(F.lit(1)).cast("int").alias("missing_pages"))
    planned = captured.plan.groupBy(*SEARCH_KEY).agg(F.count(F.lit(1)).cast("int").alias("n"))
    rows = times.join(missing, SEARCH_KEY).join(planned, SEARCH_KEY, "left").join(F.broadcast(newest)).where("last_fetched_at <= _newest - INTERVAL 1 HOUR")
    return rows.select(*SEARCH_KEY, "last_fetched_at", F.coalesce("n", F.lit(1)).alias("planned_pages"), "missing_pages")


def test_stalled_searches_equal_the_page_plan(spark, odd_dir):
    found = 0
    for folder in (sf_dir("sf0.1"), odd_dir):
        want = sorted(spark_rows(_stalled(spark, folder)))
        assert sorted(spark_rows(streams.stream_stalled_searches(spark, folder))) == want
        found += len(want)
    assert found


def test_reports_come_and_go_and_outlast_stops(spark, tmp_path):
    # Captures made up for the test: minutes after noon, search, page, status.
    start, full = datetime(2025, 5, 1, 12), json.dumps({"count": 120, "results": []})
    batches = [
        [(0, "a", 1, 200), (1, "a", 2, 200), (2, "b", 1, 500), (70, "c", 1, 200), (71, "c", 2, 200), (72, "c", 3, 200)],
        [(3, "a", 3, 200), (130, "c", 1, 200)],
        [(135, "b", 1, 200), (1, "d", 1, 200)],
        [(1, "d", 1, 200)],
    ]
    schema = "run_id long, country string, job_title string, page int, status int, fetched_at timestamp, body string"
    seen = []
    for i, batch in enumerate(batches):
        rows = [(1, "gb", t, p, s, start + timedelta(minutes=m), full if s == 200 else "") for m, t, p, s in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/{i}.parquet")
        stalls.watch_searches(spark, f"{tmp_path}/in/*.parquet", f"{tmp_path}/out", schema).awaitTermination()
        seen.append(sorted((r["job_title"], r["planned_pages"], r["missing_pages"]) for r in stalls.read_stalled(spark, f"{tmp_path}/out").collect()))
    assert seen == [[("a", 3, 1), ("b", 1, 1)], [("b", 1, 1)], [("d", 3, 2)], [("d", 3, 2)]]
    tables = stalls.report_tables(spark, f"{tmp_path}/out")
    events = sorted((r["batch_id"], r["event"], r["job_title"]) for r in tables.snapshot().read(stalls.EVENTS).collect())
    assert events == [(0, "stalled", "a"), (0, "stalled", "b"), (1, "withdrawn", "a"), (2, "stalled", "d"), (2, "withdrawn", "b")]
    number = tables.snapshot().number
    stalls._process(tables, 1)(spark.read.schema(schema).parquet(f"{tmp_path}/in/3.parquet"), 3)  # a batch that runs again
    assert tables.snapshot().number == number
