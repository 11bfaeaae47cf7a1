"""Loading landed hits into the raw snapshot, and comparing or merging snapshots.

The load lands the parsed hits once as Parquet in a scratch folder under the run folder,
so the JSON is parsed a single time; the audit then reads only the ``id`` column and the
de-duplication reads the rest. Only one audit row ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.dates import wall_clock
from hirelake.operators.dedup import first_per_key
from hirelake.plans.hits import HITS_CTE
from hirelake.schemas import RAW_NARROW, RAW_WIDE
from hirelake.sinks.tables import CheckFailed, TableStore

PROFILES = {"wide": RAW_WIDE, "narrow": RAW_NARROW}
RAW_SCHEMA, RAW_TABLE = "raw", "job_postings"

# Ordering that decides which hit of an id is kept, for hits read from landed files.
LANDED_ORDER = ("path", "src_pos")

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("hits", T.LongType()),
        T.StructField("distinct_ids", T.LongType()),
        T.StructField("null_ids", T.LongType()),
        T.StructField("stored_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class KeyCheckFailed(CheckFailed):
    """Input hits have NULL ids, so the snapshot key cannot hold."""


class EmptyLoad(CheckFailed):
    """No hits to load and an empty snapshot was not allowed."""


def newest_instant(df: DataFrame, column: str) -> datetime | None:
    """The greatest value of a timestamp column as a UTC wall-clock ``datetime`` (no zone)."""
    micros = df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
    return None if micros is None else datetime(1970, 1, 1) + timedelta(microseconds=micros)


def ntz_literal(ts: datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def snapshot_rows(
    hits: DataFrame, load_ts: datetime, order: Sequence[str | Column] = LANDED_ORDER, profile: str = "wide"
) -> DataFrame:
    """One row per id: the first hit by ``order``, mapped to the raw snapshot columns.

    ``created`` becomes a wall-clock timestamp and the hit's ``contract_time`` fills
    ``contract_type``. No text is trimmed or re-cased.
    """
    first = first_per_key(hits, ["id"], list(order))
    rows = first.select(
        "id",
        "job_title_short",
        "title",
        wall_clock("created").alias("job_posted_date"),
        "company_name",
        "location",
        F.col("salary_min").cast("double").alias("salary_min"),
        F.col("salary_max").cast("double").alias("salary_max"),
        F.col("contract_time").alias("contract_type"),
        "description",
        "redirect_url",
        ntz_literal(load_ts).alias("load_date"),
    )
    return rows.select(*PROFILES[profile].fieldNames())


@dataclass
class LoadResult:
    """Outcome of one snapshot load."""

    hits: int
    distinct_ids: int
    null_ids: int
    stored_rows: int
    snapshot: DataFrame | None

    @property
    def passed(self) -> bool:
        return self.null_ids == 0 and self.stored_rows == self.distinct_ids

    def audit(self, spark: SparkSession) -> DataFrame:
        row = (self.hits, self.distinct_ids, self.null_ids, self.stored_rows, self.passed)
        return spark.createDataFrame([row], AUDIT_SCHEMA)


def audit_counts(hits: DataFrame) -> tuple[int, int, int]:
    """(hits, distinct non-NULL ids, NULL ids) in one aggregation over the ``id`` column."""
    row = hits.agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
    ).first()
    return int(row["hits"]), int(row["distinct_ids"]), int(row["null_ids"])


def load_snapshot(
    spark: SparkSession,
    hits: DataFrame,
    store: TableStore,
    scratch: str | None,
    load_ts: datetime,
    profile: str = "wide",
    order: Sequence[str | Column] = LANDED_ORDER,
    allow_empty: bool = False,
    raise_on_failure: bool = True,
) -> LoadResult:
    """Replace ``raw.job_postings`` with one checked row per id of ``hits``.

    Creates the schema and table if absent; checks the key before writing; writes the new
    version, checks that it holds one row per distinct id, and only then swaps it in. A
    failed load leaves the previous snapshot in place. With ``raise_on_failure=False`` a
    failed load returns its audit (with ``stored_rows`` 0) instead of raising. Hits that
    are stored already need no ``scratch`` folder.
    """
    columns = PROFILES[profile]
    store.ensure_table(RAW_SCHEMA, RAW_TABLE, columns)
    landed = hits
    if scratch is not None:
        hits.write.parquet(scratch)
        landed = spark.read.schema(hits.schema).parquet(scratch)
    n_hits, n_ids, n_null = audit_counts(landed)
    try:
        if n_null:
            raise KeyCheckFailed(f"{n_null} hits have a NULL id; the snapshot key would not hold")
        if n_hits == 0 and not allow_empty:
            raise EmptyLoad("no hits to load; pass allow_empty=True to store an empty snapshot")

        def check(stored: DataFrame) -> None:
            n = stored.count()
            if n != n_ids:
                raise CheckFailed(f"stored {n} rows for {n_ids} distinct ids")

        version = store.write_version(RAW_SCHEMA, RAW_TABLE, snapshot_rows(landed, load_ts, order, profile), check)
    except CheckFailed:
        if raise_on_failure:
            raise
        return LoadResult(n_hits, n_ids, n_null, 0, None)
    snapshot = store.swap(version)
    return LoadResult(n_hits, n_ids, n_null, n_ids, snapshot)


def key_violations(raw: DataFrame) -> DataFrame:
    """Ids that are NULL or stored more than once, with row and distinct-row counts.

    The id-only aggregation finds the violating ids first; full rows are compared only
    for those ids, so descriptions of the (usually few) violators are all that is
    shuffled by content.
    """
    counts = raw.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.where(F.col("id").isNull() | (F.col("n_rows") > 1))
    bad_rows = raw.join(bad.select(F.col("id").alias("_bad_id")), raw["id"].eqNullSafe(F.col("_bad_id")), "left_semi")
    distinct_rows = bad_rows.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return bad.join(distinct_rows, bad["id"].eqNullSafe(distinct_rows["id"]), "left").select(
        bad["id"], "n_rows", F.coalesce(F.col("n_distinct_rows"), F.lit(0)).alias("n_distinct_rows")
    )


_COMPARED = ("title", "company_name", "location", "salary_min", "salary_max", "contract_type", "description", "job_posted_date")


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids added, removed or changed between a stored snapshot and a new load.

    ``old`` may repeat ids; an id is changed when any of its old rows differs from the new
    row in a compared field (NULLs equal). Both sides meet in one join on ``id``.
    """
    o = old.select(F.col("id").alias("_id"), F.lit(True).alias("_in_old"), *[F.col(c).alias(f"_o_{c}") for c in _COMPARED])
    n = new.select("id", F.lit(True).alias("_in_new"), *_COMPARED)
    joined = o.join(n, o["_id"] == n["id"], "full_outer")
    same = None
    for c in _COMPARED:
        eq = F.col(f"_o_{c}").eqNullSafe(F.col(c))
        same = eq if same is None else same & eq
    per_id = joined.groupBy(F.coalesce(F.col("_id"), F.col("id")).alias("id")).agg(
        F.max(F.col("_in_old").isNotNull()).alias("in_old"),
        F.max(F.col("_in_new").isNotNull()).alias("in_new"),
        F.max(F.when(F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull() & ~same, True)).alias("changed"),
    )
    change = (
        F.when(~F.col("in_old"), F.lit("added"))
        .when(~F.col("in_new"), F.lit("removed"))
        .when(F.col("changed"), F.lit("changed"))
    )
    return per_id.select("id", change.alias("change")).where(F.col("change").isNotNull())


def upsert_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Every batch row, plus every stored row whose id is not in the batch (repeats kept)."""
    kept = stored.join(batch.select("id"), "id", "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


# Reference SQL (DuckDB) over ``landed_files`` and ``raw_job_postings`` views. The load time
# is the newest landing time as UTC wall-clock, the default of the load jobs. DuckDB's cast
# would apply a UTC offset, so the offset is cut off the text first.
LOAD_TS_SQL = "(SELECT timezone('UTC', max(landed_at)) FROM landed_files)"
_WALL_CLOCK = r"TRY_CAST(regexp_replace(created, '(T[0-9:.]+)(Z|[+-][0-9]{2}:?[0-9]{2})$', '\1') AS TIMESTAMP)"

NEW_SNAPSHOT_CTES = f"""WITH {HITS_CTE},
first_hits AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY path, src_pos) AS rn FROM scan) WHERE rn = 1
),
new_rows AS (
    SELECT id, job_title_short, title, {_WALL_CLOCK} AS job_posted_date, company_name, location,
           salary_min, salary_max, contract_time AS contract_type, description, redirect_url,
           {LOAD_TS_SQL} AS load_date
    FROM first_hits
)"""

LOAD_RAW_SNAPSHOT_SQL = f"{NEW_SNAPSHOT_CTES}\nSELECT * FROM new_rows"
LOAD_RAW_SNAPSHOT_NARROW_SQL = (
    f"{NEW_SNAPSHOT_CTES}\nSELECT id, job_title_short, title, job_posted_date, company_name, location, "
    "salary_min, salary_max, contract_type, description FROM new_rows"
)

LOAD_AUDIT_SQL = f"""WITH {HITS_CTE},
c AS (SELECT count(*) AS hits, count(DISTINCT id) AS distinct_ids, count(*) FILTER (WHERE id IS NULL) AS null_ids FROM scan)
SELECT hits, distinct_ids, null_ids,
       CASE WHEN null_ids = 0 AND hits > 0 THEN distinct_ids ELSE 0 END AS stored_rows,
       null_ids = 0 AND hits > 0 AS passed
FROM c"""

KEY_VIOLATIONS_SQL = """SELECT id, count(*) AS n_rows, count(DISTINCT (id, job_title_short, title, job_posted_date, company_name,
       location, salary_min, salary_max, contract_type, description, redirect_url, load_date)) AS n_distinct_rows
FROM raw_job_postings
GROUP BY id HAVING id IS NULL OR count(*) > 1"""

SNAPSHOT_CHANGES_SQL = f"""{NEW_SNAPSHOT_CTES},
old_ids AS (
    SELECT o.id, bool_or(n.id IS NOT NULL AND NOT (
        o.title IS NOT DISTINCT FROM n.title AND o.company_name IS NOT DISTINCT FROM n.company_name
        AND o.location IS NOT DISTINCT FROM n.location AND o.salary_min IS NOT DISTINCT FROM n.salary_min
        AND o.salary_max IS NOT DISTINCT FROM n.salary_max AND o.contract_type IS NOT DISTINCT FROM n.contract_type
        AND o.description IS NOT DISTINCT FROM n.description
        AND o.job_posted_date IS NOT DISTINCT FROM n.job_posted_date)) AS changed,
        bool_or(n.id IS NOT NULL) AS in_new
    FROM raw_job_postings o LEFT JOIN new_rows n ON o.id = n.id
    GROUP BY o.id
)
SELECT id, CASE WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change FROM old_ids WHERE NOT in_new OR changed
UNION ALL
SELECT id, 'added' FROM new_rows WHERE id NOT IN (SELECT id FROM raw_job_postings)"""

UPSERT_SNAPSHOT_INCREMENTAL_SQL = f"""{NEW_SNAPSHOT_CTES}
SELECT * FROM new_rows
UNION ALL
SELECT * FROM raw_job_postings WHERE id NOT IN (SELECT id FROM new_rows)"""
