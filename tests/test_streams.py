"""Streams survive a stop and restart and reach the batch result whatever the arrival order."""

from __future__ import annotations

import os
import time
from datetime import datetime

from compare import spark_rows
from conftest import sf_dir
from hirelake.jobs import landed
from hirelake.plans.extraction import extract
from hirelake.plans.loading import snapshot_rows, upsert_rows
from hirelake.session import run_dir
from hirelake.sources.tables import read_api_responses, read_landed_files, read_raw_snapshot
from hirelake.streaming.captures import (
    CaptureStreamPaths,
    read_stream_counts,
    read_stream_hits,
    start_capture_stream,
    weekly_id_counts,
)
from hirelake.streaming.snapshot import SnapshotStreamPaths, current_snapshot, start_snapshot_stream


def _split_shuffled(df, folder, parts):
    """Write ``df`` as ``parts`` files whose rows arrive in a scrambled order."""
    from pyspark.sql import functions as F

    shuffled = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
        os.rename(
            next(os.path.join(folder, f"part{p}", f) for f in os.listdir(os.path.join(folder, f"part{p}")) if f.endswith(".parquet")),
            os.path.join(folder, f"batch{p}.parquet"),
        )


def test_capture_stream_restart(spark, tmp_path):
    d = sf_dir("sf0.01")
    responses = read_api_responses(spark, d)
    src = str(tmp_path / "src")
    _split_shuffled(responses, src, 4)
    paths = CaptureStreamPaths(run_dir(spark, "test_capture_stream"))
    # The first run is stopped after its first file; the restart resumes from the checkpoint.
    q = start_capture_stream(spark, src, paths, responses.schema, glob="batch*.parquet", max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while not any(p["numInputRows"] > 0 for p in q.recentProgress) and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    assert os.path.isdir(paths.log.removeprefix("file:"))
    q = start_capture_stream(spark, src, paths, responses.schema, glob="batch*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    expected = extract(responses).hits
    got = read_stream_hits(spark, paths, expected.schema)
    assert sorted(spark_rows(got)) == sorted(spark_rows(expected))
    counts = read_stream_counts(spark, paths)
    assert sorted(spark_rows(counts)) == sorted(spark_rows(weekly_id_counts(expected).select(*counts.columns)))


def test_snapshot_stream_order_independent(spark, tmp_path):
    d = sf_dir("sf0.01")
    files = read_landed_files(spark, d)
    src = str(tmp_path / "src")
    _split_shuffled(files, src, 3)
    paths = SnapshotStreamPaths(run_dir(spark, "test_snapshot_stream"))
    q = start_snapshot_stream(spark, src, paths, files.schema, glob="batch*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    load_ts = landed.default_load_ts(spark, d)
    raw = read_raw_snapshot(spark, d)
    got = current_snapshot(spark, raw, paths, load_ts)
    expected = upsert_rows(raw, snapshot_rows(landed.landed_hits(spark, d), load_ts))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(expected), key=repr)


def test_blank_titles_stream_as_in_a_batch(spark, tmp_path):
    # A search without a title, made up for the test.
    body = '{"count": 1, "results": [{"id": "7", "created": "2025-03-04T10:00:00Z"}]}'
    row = [(1, "gb", "  ", 1, 200, datetime(2025, 3, 5), body), (1, "gb", "cook", 1, 200, datetime(2025, 3, 5), body)]
    responses = spark.createDataFrame(row, "run_id long, country string, job_title string, page int, status int, fetched_at timestamp, body string")
    responses.coalesce(1).write.parquet(f"{tmp_path}/in")
    paths, hits = CaptureStreamPaths(f"{tmp_path}/out"), extract(responses).hits
    for _ in range(2):  # the second run finds nothing new
        start_capture_stream(spark, f"{tmp_path}/in", paths, responses.schema).awaitTermination()
        assert sorted(spark_rows(read_stream_hits(spark, paths, hits.schema))) == sorted(spark_rows(hits))
        assert sorted(spark_rows(read_stream_counts(spark, paths))) == sorted(spark_rows(weekly_id_counts(hits)))
