"""Streaming extraction: land hits and keep weekly id counts current as captured pages arrive.

Captured pages may arrive in any order: a retry, a later capture of a page or page 1
itself can come after later pages. Each micro-batch therefore

1. appends its captures to a capture log, partitioned by run and batch id (a replayed
   batch overwrites its own folder, so a restart neither loses nor doubles captures);
2. re-extracts only the searches the batch touched, from all logged captures of those
   searches (reading only their runs' partitions), and overwrites those searches' hit
   and envelope partitions (dynamic partition overwrite);
3. recounts distinct ids per (country, label, week) for the labels the batch touched.

Progress lives in the stream's checkpoint folder; with the log and the derived tables
written idempotently per batch, the final tables equal the batch job over all captures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions import dates
from hirelake.operators.paging import SEARCH_KEY
from hirelake.plans.extraction import extract, search_labels
from hirelake.sinks.envelopes import envelopes, land_envelopes
from hirelake.schemas import LANDED_HIT_COLUMNS
from hirelake.session import broadcast_if_small, materialize

HIT_PARTITIONS = ["country", "job_title_short", "run_id", "search_country", "search_title"]
COUNT_PARTITIONS = ["country", "job_title_short"]


@dataclass
class CaptureStreamPaths:
    """Folders of one capture stream: checkpoint, capture log, hits, envelopes and counts."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def log(self) -> str:
        return f"{self.root}/captures"

    @property
    def hits(self) -> str:
        return f"{self.root}/hits"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def counts(self) -> str:
        return f"{self.root}/weekly_ids"


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.repartition(*partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _blank_names(rows: DataFrame, partitions: list[str]) -> DataFrame:
    """``rows`` with blank partition names restored: a folder can't be named '', so they are read back as NULL."""
    names = [c for c in partitions if c != "run_id"]
    return rows.withColumns({c: F.coalesce(c, F.lit("")) for c in names})


def weekly_id_counts(hits: DataFrame) -> DataFrame:
    """Distinct hit ids per (country, label, week of the posting's wall-clock day)."""
    posted = dates.wall_clock("created")
    return (
        hits.where(F.col("id").isNotNull() & posted.isNotNull())
        .groupBy("country", "job_title_short", dates.week_start(posted).alias("week_start"))
        .agg(F.countDistinct("id").alias("n_ids"))
    )


def _process_batch(spark: SparkSession, paths: CaptureStreamPaths, count_weeks: bool):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id))
        runs = [r["run_id"] for r in batch.select("run_id").distinct().collect()]
        if not runs:
            return
        _overwrite_partitions(batch, paths.log, ["run_id", "batch_id"])
        touched = materialize(batch.select(*SEARCH_KEY).distinct())
        logged = spark.read.schema(batch.schema).parquet(paths.log).where(F.col("run_id").isin(runs)).drop("batch_id")
        captures = logged.join(broadcast_if_small(touched), SEARCH_KEY, "left_semi")
        ex = extract(captures)
        hits = ex.hits
        # Every touched search keeps a partition, with a position-less marker row when it has no hits.
        markers = touched.select("run_id", *search_labels(touched)).select(
            *[F.col(c) if c in HIT_PARTITIONS + ["src_file"] else F.lit(None).alias(c) for c in LANDED_HIT_COLUMNS]
        )
        marked = hits.unionByName(markers.select(*[markers[c].cast(hits.schema[c].dataType) for c in LANDED_HIT_COLUMNS]))
        _overwrite_partitions(marked, paths.hits, HIT_PARTITIONS)
        land_envelopes(envelopes(hits, ex.searches), paths.landing)
        if count_weeks:
            labels = touched.select(*search_labels(touched)).select(*COUNT_PARTITIONS).distinct()
            affected = read_stream_hits(spark, paths, hits.schema).join(labels, COUNT_PARTITIONS, "left_semi")
            # A week-less row for each label, so that counts of a label without hits left are replaced too.
            counts = weekly_id_counts(affected).unionByName(labels, allowMissingColumns=True)
            _overwrite_partitions(counts, paths.counts, COUNT_PARTITIONS)

    return run


def read_stream_hits(spark: SparkSession, paths: CaptureStreamPaths, schema=None) -> DataFrame:
    """Current landed hits of the stream (marker rows of hit-less searches dropped)."""
    reader = spark.read.option("basePath", paths.hits)
    if schema is not None:
        reader = reader.schema(schema)
    hits = _blank_names(reader.parquet(paths.hits).where(F.col("src_pos").isNotNull()), HIT_PARTITIONS)
    return hits.select(*LANDED_HIT_COLUMNS)


def read_stream_counts(spark: SparkSession, paths: CaptureStreamPaths) -> DataFrame:
    """Current distinct-id counts per (country, label, week)."""
    schema = "week_start date, n_ids bigint, country string, job_title_short string"
    counts = spark.read.schema(schema).parquet(paths.counts).where(F.col("week_start").isNotNull())
    return _blank_names(counts, COUNT_PARTITIONS).select("country", "job_title_short", "week_start", "n_ids")


def start_capture_stream(
    spark: SparkSession,
    source_dir: str,
    paths: CaptureStreamPaths,
    source_schema,
    glob: str = "*.parquet",
    count_weeks: bool = True,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the capture stream over Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(source_schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(_process_batch(spark, paths, count_weeks)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Reference SQL (DuckDB): distinct hit ids per (country, label, week) over ``api_responses``.
def _weekly_ids_sql() -> str:
    from hirelake.plans.extraction import EXTRACTION_CTES

    return f"""{EXTRACTION_CTES},
posted AS (
    SELECT country, job_title_short, id,
           TRY_CAST(regexp_replace(created, '(T[0-9:.]+)(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '\\1') AS TIMESTAMP) AS ts
    FROM hits
)
SELECT country, job_title_short, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(DISTINCT id) AS n_ids
FROM posted WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""


STREAM_HIRING_COUNTS_SQL = _weekly_ids_sql()
