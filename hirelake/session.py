"""Session-level helpers: the shared folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions at or under this size are broadcast to the join; larger ones are shuffled.
DEFAULT_BROADCAST_BYTES = 64 << 20


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:  # a remote (Connect) session has no SparkContext
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/hirelake/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate results (dimensions, page plans) that several later
    steps read, so they are neither recomputed nor lost with an executor.
    """
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` when its rows measure at most ``max_bytes``; otherwise leave the join to Spark.

    ``df`` should be materialized or stored, so that measuring doesn't compute it again.
    """
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row = sum(text, F.lit(16 * len(df.columns)))
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes else df
