"""As-of join: each row with the latest version of its key at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = "1970-01-01"


def asof_join(rows: DataFrame, versions: DataFrame, key: str, time: str, version_time: str, days: int = 7) -> DataFrame:
    """``rows`` with ``version``, a struct of the latest of ``versions`` with the same key at or before their time.

    Both times are zone-less timestamps; a key has one version at a time. Rows without an
    earlier version, and those with a null key or time, have a null ``version``.

    Rows and versions of a key are merged in order of time, in spans of ``days``, so a task
    never holds all of a frequent key, and versions are never paired with each other. What was
    current when a span begins is added to it as a version of its own; that takes one row for
    each key and span.
    """
    span = lambda t: F.floor(F.date_diff(F.to_date(t), F.lit(_EPOCH).cast("date")) / days).alias("span")
    held = F.struct(*versions.columns).alias("version")
    right = versions.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), span(version_time), F.col(version_time).alias("at"), F.lit(1).alias("side"), held)
    left = rows.select(F.col(key).alias("key"), span(time), F.col(time).alias("at"), F.lit(2).alias("side"), F.struct(*rows.columns).alias("row"))

    ends = right.groupBy("key", "span").agg(F.max_by("version", "at").alias("version")).withColumn("asked", F.lit(False))
    asked = left.where("key IS NOT NULL AND span IS NOT NULL").select("key", "span").distinct().withColumn("asked", F.lit(True))
    steps = ends.unionByName(asked, allowMissingColumns=True).groupBy("key", "span").agg(F.first("version", ignorenulls=True).alias("version"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.date_add(F.lit(_EPOCH).cast("date"), (F.col("span") * days).cast("int")).cast("timestamp_ntz")
    carried = steps.withColumn("version", F.last("version", ignorenulls=True).over(earlier)).where("asked AND version IS NOT NULL")
    carried = carried.select("key", "span", begins.alias("at"), F.lit(0).alias("side"), "version")

    so_far = Window.partitionBy("key", "span").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = left.unionByName(right, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    found = merged.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("side = 2")
    known = F.col("key").isNotNull() & F.col("at").isNotNull()
    return found.select("row.*", F.when(known, F.col("version")).alias("version"))
