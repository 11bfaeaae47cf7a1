"""Streaming snapshot upsert: merge each arriving landed file's adverts into the snapshot.

Each micro-batch stores one winning hit per id (the first by file path, then position) in a
folder of its own. A batch never touches what earlier ones stored, and one replayed after a
restart writes its folder again. The winner of an id over all batches (the smallest path,
whatever the arrival order) is chosen on reading. The snapshot is then the stored raw rows
whose ids have no winner, plus one row per winner.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.dedup import first_per_key
from hirelake.plans.loading import KeyCheckFailed, snapshot_rows, upsert_rows
from hirelake.sources.envelopes import explode_hits, parse_envelopes

WINNER_COLUMNS = [
    "path",
    "src_pos",
    "job_title_short",
    "id",
    "title",
    "company_name",
    "location",
    "created",
    "contract_time",
    "salary_min",
    "salary_max",
    "description",
    "redirect_url",
]


@dataclass
class SnapshotStreamPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def winners(self) -> str:
        return f"{self.root}/winners"


def _process_batch(paths: SnapshotStreamPaths):
    def run(batch: DataFrame, batch_id: int) -> None:
        hits = explode_hits(parse_envelopes(batch)).select(*WINNER_COLUMNS)
        if hits.where(F.col("id").isNull()).limit(1).count():
            raise KeyCheckFailed(f"batch {batch_id} has hits with a NULL id; nothing merged")
        winners = first_per_key(hits, ["id"], ["path", "src_pos"])
        winners.write.mode("overwrite").parquet(f"{paths.winners}/batch_id={batch_id}")

    return run


def start_snapshot_stream(
    spark: SparkSession,
    source_dir: str,
    paths: SnapshotStreamPaths,
    source_schema: T.StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging landed-file rows (path, landed_at, content) arriving in ``source_dir``."""
    reader = spark.readStream.schema(source_schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(_process_batch(paths))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_snapshot(spark: SparkSession, raw: DataFrame, paths: SnapshotStreamPaths, load_ts: datetime) -> DataFrame:
    """Stored raw rows without a winner, plus one snapshot row per winning hit."""
    winners = spark.read.parquet(paths.winners).drop("batch_id")
    return upsert_rows(raw, snapshot_rows(winners, load_ts))
