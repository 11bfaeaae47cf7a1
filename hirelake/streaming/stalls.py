"""Watch a running extraction for searches whose planned pages have stopped arriving.

Captures arrive in any order, so no event is ever too late. The state of each search (its newest
capture, the total of page 1, the pages captured) is a stored table that every micro-batch
merges its captures into. A search with missing pages is due one hour after its newest capture,
by the clock of the newest capture of all. Searches that become due are reported, and reports
are withdrawn when the pages come or new captures show that the search goes on.

State, open reports and the log of reports change in one commit that also holds the number of
the batch, so a batch that runs again after a stop is recognised and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.paging import SEARCH_KEY, planned_page_count, planned_pages
from hirelake.schemas import PAGE
from hirelake.session import broadcast_if_small, materialize
from hirelake.sinks.commits import Table, TableSet
from hirelake.sources.envelopes import json_document

SEARCHES, REPORTS, EVENTS, PROGRESS = "searches", "stalled_searches", "stall_events", "progress"
REPORT = ["run_id", "country", "job_title", "last_fetched_at", "planned_pages", "missing_pages"]
#: Parts of the searches' state; a batch rewrites those that it touches.
PARTS = 8
#: Batches after which the log of reports is written as one table again.
MERGE_EVENTS = 100


def search_progress(captures: DataFrame) -> DataFrame:
    """State of each search in ``captures``: newest capture of any status, page 1's newest total, pages captured."""
    ok = F.col("status") == 200
    probe = ok & (F.col("page") == 1)
    total = F.coalesce(F.when(probe, json_document(F.when(probe, F.col("body")), PAGE)["count"]), F.lit(0))
    return captures.groupBy(*SEARCH_KEY).agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(probe, F.struct(F.col("fetched_at").alias("at"), total.alias("total")))).alias("probe"),
        F.collect_set(F.when(ok, F.col("page"))).alias("pages"),
    ).withColumn("search", F.to_json(F.struct(*SEARCH_KEY)))


def merged(progress: DataFrame) -> DataFrame:
    """One state for each search from several."""
    pages = F.array_distinct(F.flatten(F.collect_list("pages"))).alias("pages")
    return progress.groupBy("search", *SEARCH_KEY).agg(F.max("last_fetched_at").alias("last_fetched_at"), F.max("probe").alias("probe"), pages)


def stalled(progress: DataFrame, due: Column, page_size: int = 50, page_cap: int = 10) -> DataFrame:
    """Searches with planned pages missing whose newest capture is not after ``due``."""
    # Without a usable page 1 its probe is the only page planned.
    n = F.when(F.col("probe").isNull(), 1).otherwise(planned_page_count(F.col("probe.total"), page_size, page_cap))
    missing = F.size(F.array_except(planned_pages(n), "pages"))
    found = progress.withColumn("planned_pages", n.cast("int")).withColumn("missing_pages", missing.cast("int"))
    return found.where((F.col("missing_pages") > 0) & (F.col("last_fetched_at") <= due)).select("search", *REPORT)


def _process(tables: TableSet, hours: float) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        before = tables.snapshot()
        last = before.read(PROGRESS).first() if PROGRESS in before else None
        if last and last["batch_id"] >= batch_id:
            return
        new = materialize(search_progress(batch))
        clock = new.agg(F.max(F.unix_micros("last_fetched_at"))).first()[0]
        if clock is None:
            return
        clock = max(clock, last["clock"]) if last else clock
        if SEARCHES in before:
            known = before.read(SEARCHES).join(broadcast_if_small(new.select("search")), "search", "left_semi")
            new = materialize(merged(known.unionByName(new.select(*known.columns))))
            searches = tables.replace_keys(SEARCHES, before, new, "search")
        else:
            new = merged(new)
            searches = tables.write(SEARCHES, new, "search", PARTS)
        changed = {SEARCHES: searches}
        due = F.timestamp_micros(F.lit(clock - int(hours * 3_600_000_000)))
        reports = tables.write(REPORTS, stalled(_read(tables, searches), due))
        now = _read(tables, reports)
        old = before.read(REPORTS) if REPORTS in before else now.limit(0)
        event = lambda rows, other, kind: rows.join(other.select("search"), "search", "left_anti").select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(kind).alias("event"), *REPORT)
        events = tables.write(EVENTS, event(now, old, "stalled").unionByName(event(old, now, "withdrawn")).coalesce(1))
        past = before.tables[EVENTS].paths if EVENTS in before else {}
        if len(past) >= MERGE_EVENTS:
            events, past = tables.write(EVENTS, before.read(EVENTS).unionByName(_read(tables, events)).coalesce(1)), {}
        changed |= {REPORTS: reports, EVENTS: Table(events.columns, past | {len(past): events.paths[0]})}
        progress = tables.spark.createDataFrame([(batch_id, clock)], "batch_id long, clock long")
        tables.commit(before, changed | {PROGRESS: tables.write(PROGRESS, progress.coalesce(1))})

    return run


def _read(tables: TableSet, table: Table) -> DataFrame:
    return tables.spark.read.schema(table.columns).parquet(*table.paths.values())


def watch_searches(
    spark: SparkSession, source: str, root: str, schema, hours: float = 1, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start watching the captures that arrive as Parquet files matching ``source``; state and reports lie under ``root``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(_process(report_tables(spark, root), hours)).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def report_tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, f"{root}/state")


def read_stalled(spark: SparkSession, root: str) -> DataFrame:
    """The searches that are stalled now."""
    tables = report_tables(spark, root).snapshot()
    schema = "run_id bigint, country string, job_title string, last_fetched_at timestamp, planned_pages int, missing_pages int"
    return tables.read(REPORTS).select(*REPORT) if REPORTS in tables else spark.createDataFrame([], schema)
