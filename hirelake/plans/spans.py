"""How many different adverts any span of loads holds, from one stored summary for each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.sinks.commits import Table, TableSet

SUMMARIES = "load_summaries"
#: Sketches of 2^14 registers: a standard error of 0.8 %, so 5 % is out of reach.
REGISTERS = 14


def summarize_loads(tables: TableSet, archive: DataFrame) -> DataFrame:
    """Store a sketch of the ids of each load in ``archive`` that has none yet; returns all summaries.

    Only the rows of new loads are read. A summary is written once and never changed.
    """
    before = tables.snapshot()
    stored = before.read(SUMMARIES) if SUMMARIES in before else None
    if stored is not None:
        known = [r[0] for r in stored.select(F.col("load_date").cast("string")).collect()]  # one row a load
        archive = archive.where(~F.col("load_date").isin(*(F.lit(t).cast("timestamp_ntz") for t in known)))
    new = tables.write(SUMMARIES, archive.groupBy("load_date").agg(F.hll_sketch_agg("id", REGISTERS).alias("ids")).coalesce(1))
    past = before.tables[SUMMARIES].paths if stored is not None else {}
    return tables.commit(before, {SUMMARIES: Table(new.columns, past | {len(past): new.paths[0]})}).read(SUMMARIES)


def distinct_by_span(summaries: DataFrame) -> DataFrame:
    """(first_load, last_load, n_ids) of every span of loads; an advert that several loads hold counts once.

    The summaries after each first load are merged one after another, so each span costs one merge.
    """
    first = summaries.select(F.col("load_date").alias("first_load"))
    later = first.join(summaries, F.col("first_load") <= F.col("load_date"))
    upto = Window.partitionBy("first_load").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_sketch_estimate(F.hll_union_agg("ids").over(upto))
    return later.select("first_load", F.col("load_date").alias("last_load"), merged.alias("n_ids"))


# Reference SQL (DuckDB) over a ``snapshot_archive`` view: the exact numbers.
EXACT_SPANS_SQL = """WITH loads AS (SELECT DISTINCT load_date FROM snapshot_archive)
SELECT a.load_date AS first_load, b.load_date AS last_load, count(DISTINCT s.id) AS n_ids
FROM loads a JOIN loads b ON a.load_date <= b.load_date JOIN snapshot_archive s ON s.load_date BETWEEN a.load_date AND b.load_date
GROUP BY ALL"""
