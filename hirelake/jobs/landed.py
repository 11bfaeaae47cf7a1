"""Entry points over landed envelope files (``landed_files``) and the raw snapshot.

Jobs that store tables take ``warehouse``: the root folder of the table store. Without
one, each call works in a fresh folder under the shared checkpoint folder with its own
catalog prefix, so ad-hoc runs never touch each other's tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import hits as hit_plans
from hirelake.plans import loading, updates
from hirelake.session import run_dir
from hirelake.sinks.commits import TableSet
from hirelake.sinks.tables import TableStore
from hirelake.sources.envelopes import explode_hits, parse_envelopes, scan_hits
from hirelake.sources.tables import read_landed_files, read_raw_snapshot


def job_store(spark: SparkSession, name: str, warehouse: str | None = None) -> tuple[TableStore, str]:
    """The table store of a job run and a scratch folder for that run."""
    folder = run_dir(spark, name)
    if warehouse is None:
        prefix = "h" + folder.rsplit("/", 1)[1].replace("-", "_").lower() + "_"
        return TableStore(spark, f"{folder}/warehouse", prefix), f"{folder}/scratch"
    return TableStore(spark, warehouse), f"{folder}/scratch"


def landed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job element of every landed file, with its path, position and landing time."""
    return explode_hits(parse_envelopes(read_landed_files(spark, data_dir)))


def scan_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled hit per job element of every landed file."""
    return scan_hits(read_landed_files(spark, data_dir))


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per landed file, empty envelopes included."""
    return hit_plans.envelope_counts(parse_envelopes(read_landed_files(spark, data_dir)))


def legacy_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed hit with the fallback midpoint and the remote flag."""
    return hit_plans.enrich_hits(scan_envelopes(spark, data_dir))


def legacy_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three enriched hits in landing order."""
    return hit_plans.preview(scan_envelopes(spark, data_dir))


def default_load_ts(spark: SparkSession, data_dir: str) -> datetime:
    """Load time of a snapshot built from ``data_dir``: its newest landing time, as UTC wall-clock."""
    ts = loading.newest_instant(read_landed_files(spark, data_dir), "landed_at")
    return ts or datetime(1970, 1, 1)


def _load(spark, data_dir, profile, load_ts, warehouse, raise_on_failure=True) -> loading.LoadResult:
    store, scratch = job_store(spark, f"load_{profile}", warehouse)
    load_ts = load_ts or default_load_ts(spark, data_dir)
    return loading.load_snapshot(
        spark,
        landed_hits(spark, data_dir),
        store,
        scratch,
        load_ts,
        profile=profile,
        raise_on_failure=raise_on_failure,
    )


def load_raw_snapshot(
    spark: SparkSession, data_dir: str, load_ts: datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load every landed file into the wide raw snapshot; returns the stored snapshot."""
    return _load(spark, data_dir, "wide", load_ts, warehouse).snapshot


def load_raw_snapshot_narrow(
    spark: SparkSession, data_dir: str, load_ts: datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load every landed file into the narrow (ten-column) raw snapshot."""
    return _load(spark, data_dir, "narrow", load_ts, warehouse).snapshot


def load_audit(spark: SparkSession, data_dir: str, load_ts: datetime | None = None, warehouse: str | None = None) -> DataFrame:
    """Run the wide load and return its audit row; a failed load reports 0 stored rows."""
    result = _load(spark, data_dir, "wide", load_ts, warehouse, raise_on_failure=False)
    return result.audit(spark)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated ids of the stored raw snapshot."""
    return loading.key_violations(read_raw_snapshot(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added, removed or changed by loading the landed files over the stored snapshot.

    Fails where the load would: if a hit has no id, or there are none.
    """
    batch = checked_batch(spark, data_dir, None, f"{run_dir(spark, 'changes')}/scratch")
    return loading.snapshot_changes(read_raw_snapshot(spark, data_dir), batch)


def checked_batch(spark: SparkSession, data_dir: str, load_ts: datetime | None, scratch: str) -> DataFrame:
    """Snapshot rows of the landed files, one for each id, parsed once into ``scratch``.

    Fails, before anything else is written, if a hit has no id or there are no hits.
    """
    hits = landed_hits(spark, data_dir)
    hits.write.parquet(scratch)
    landed = spark.read.schema(hits.schema).parquet(scratch)
    n_hits, _, n_null = loading.audit_counts(landed)
    if n_null:
        raise loading.KeyCheckFailed(f"{n_null} hits have a NULL id; the batch is not merged")
    if not n_hits:
        raise loading.EmptyLoad("the batch has no hits; nothing is merged")
    return loading.snapshot_rows(landed, load_ts or default_load_ts(spark, data_dir))


def upsert_snapshot_incremental(
    spark: SparkSession, data_dir: str, load_ts: datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Merge the landed files into the stored snapshot: new ids added, known ids replaced.

    The batch is validated first (no NULL ids); the merged snapshot is written as a new
    version, checked, and swapped in as one catalog update.
    """
    store, scratch = job_store(spark, "upsert", warehouse)
    batch = checked_batch(spark, data_dir, load_ts, scratch)
    stored = store.exists(loading.RAW_SCHEMA, loading.RAW_TABLE)
    base = store.table(loading.RAW_SCHEMA, loading.RAW_TABLE) if stored else read_raw_snapshot(spark, data_dir)
    return store.replace(loading.RAW_SCHEMA, loading.RAW_TABLE, loading.upsert_rows(base, batch))


def update_star_incremental(
    spark: SparkSession, data_dir: str, load_ts: datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Carry the landed files into the stored star schema; returns the updated fact.

    Without a stored star, that of the raw snapshot is stored first. Keys of the stored
    dimensions never change, and readers see the old star or the new one.
    """
    folder = run_dir(spark, "update_star")
    batch = checked_batch(spark, data_dir, load_ts, f"{folder}/scratch")
    tables = TableSet(spark, f"{warehouse or folder}/star")
    if updates.FACT not in tables.snapshot():
        updates.store_star(tables, read_raw_snapshot(spark, data_dir))
    return updates.update_star(tables, batch).read(updates.FACT)


def salary_by_country_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average midpoint per country and label, countries kept apart."""
    return hit_plans.salary_by_country_role(scan_envelopes(spark, data_dir))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids landed more than once and how their copies disagree."""
    return hit_plans.duplicate_id_conflicts(scan_envelopes(spark, data_dir))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids shared by each pair of labels in a country."""
    return hit_plans.search_overlap(scan_envelopes(spark, data_dir))


def quarantine_bad_hits(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hits that cannot load cleanly, stored in ``quality.quarantined_hits``."""
    store, _ = job_store(spark, "quarantine", warehouse)
    return store.replace("quality", "quarantined_hits", hit_plans.quarantine_reasons(scan_envelopes(spark, data_dir)))


def posting_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Extend the ``history.job_postings`` table with the landed files' runs; returns the stored history.

    What each run showed is kept in ``history.observations``, so a run that arrives late
    still splits the validity intervals around it.
    """
    store, _ = job_store(spark, "history", warehouse)
    stored = store.table("history", "observations") if store.exists("history", "observations") else None
    observed = store.write_version("history", "observations", hit_plans.history_observations(landed_hits(spark, data_dir), stored))
    history = store.write_version("history", "job_postings", hit_plans.versions(observed.data))
    store.swap_all([observed, history])
    return history.data
