"""Streaming entry points: each runs its stream over the data folder until every file
present is processed (available-now trigger), then returns the resulting table.

Long-running deployments start the same streams with ``available_now=False`` and a
stable ``root`` folder; a restart resumes from the checkpoint under that root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.landed import default_load_ts
from hirelake.plans.extraction import extract
from hirelake.session import run_dir
from hirelake.sources.tables import read_api_responses, read_landed_files, read_raw_snapshot, table_path
from hirelake.streaming.captures import (
    CaptureStreamPaths,
    read_stream_counts,
    read_stream_hits,
    start_capture_stream,
)
from hirelake.streaming import stalls
from hirelake.streaming.snapshot import SnapshotStreamPaths, current_snapshot, start_snapshot_stream


def _source(data_dir: str, name: str) -> str:
    """The table's path, a single file or a folder of parts, as a pattern: streams take single files only by pattern."""
    return table_path(data_dir, name)[:-1] + "[t]"


def _run_capture_stream(spark: SparkSession, data_dir: str, root: str | None, count_weeks: bool) -> CaptureStreamPaths:
    paths = CaptureStreamPaths(root or run_dir(spark, "capture_stream"))
    schema = read_api_responses(spark, data_dir).schema
    query = start_capture_stream(spark, _source(data_dir, "api_responses"), paths, schema, count_weeks=count_weeks)
    query.awaitTermination()
    return paths


def stream_land_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land hits from the captured pages as a stream; returns the landed hits."""
    paths = _run_capture_stream(spark, data_dir, root, count_weeks=False)
    responses = read_api_responses(spark, data_dir)
    hit_schema = extract(spark.createDataFrame([], responses.schema)).hits.schema
    return read_stream_hits(spark, paths, hit_schema)


def stream_hiring_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Distinct hit ids per country, label and posting week, kept current by the capture stream."""
    paths = _run_capture_stream(spark, data_dir, root, count_weeks=True)
    return read_stream_counts(spark, paths)


def stream_snapshot_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge landed files into the raw snapshot as a stream; returns the merged snapshot."""
    paths = SnapshotStreamPaths(root or run_dir(spark, "snapshot_stream"))
    schema = read_landed_files(spark, data_dir).schema
    query = start_snapshot_stream(spark, _source(data_dir, "landed_files"), paths, schema)
    query.awaitTermination()
    return current_snapshot(spark, read_raw_snapshot(spark, data_dir), paths, default_load_ts(spark, data_dir))


def stream_stalled_searches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Searches whose planned pages stopped arriving an hour or more before the newest capture."""
    root = root or run_dir(spark, "stalls")
    schema = read_api_responses(spark, data_dir).schema
    stalls.watch_searches(spark, _source(data_dir, "api_responses"), root, schema).awaitTermination()
    return stalls.read_stalled(spark, root)
