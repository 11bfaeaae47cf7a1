"""Readers for the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw wide snapshot, with its declared column types."""
    return spark.read.schema(schemas.RAW_WIDE).parquet(table_path(data_dir, "raw_job_postings"))


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed envelope files as (path, landed_at, content) rows."""
    return read_table(spark, data_dir, "landed_files")


def read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured search-result pages as (run_id, country, job_title, page, status, fetched_at, body) rows."""
    return read_table(spark, data_dir, "api_responses")


def read_job_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search grid as (country, job_title) rows."""
    return read_table(spark, data_dir, "job_searches")
