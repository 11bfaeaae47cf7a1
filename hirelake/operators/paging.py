"""Page planning over captured search-result pages.

A search is one (run, country, title) as captured. Its pages are planned from page 1's
total count: pages ``1 .. min(ceil(total / page_size), page_cap)``, none for a total of 0.
Every per-search step below is a window over that search's own pages, so the captures
are hash-partitioned by the search key once and each search (at most ``page_cap`` pages
plus retries) is processed inside one task: no step groups more than one search's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEARCH_KEY = ["run_id", "country", "job_title"]
PAGE_KEY = SEARCH_KEY + ["page"]


def planned_page_count(total: Column, page_size: int = 50, page_cap: int = 10) -> Column:
    """``min(ceil(total / page_size), page_cap)``, 0 for a NULL or zero total."""
    t = F.coalesce(total, F.lit(0))
    return F.least(F.ceil(t / F.lit(page_size)), F.lit(page_cap)).cast("int")


def planned_pages(n_pages: Column) -> Column:
    """Array of page numbers ``1..n``; empty for ``n <= 0`` (``sequence(1, 0)`` would count down)."""
    return F.when(n_pages > 0, F.sequence(F.lit(1), n_pages)).otherwise(F.array().cast("array<int>"))


def by_search(df: DataFrame) -> DataFrame:
    """Co-locate each search's rows so all later per-search windows need no further shuffle."""
    return df.repartition(*SEARCH_KEY)


def latest_capture(df: DataFrame, key: list[str] = PAGE_KEY, ts: str = "fetched_at") -> Column:
    """True on the latest row per ``key`` by ``ts`` (copies of one capture tie; one is kept)."""
    w = Window.partitionBy(*key).orderBy(F.col(ts).desc())
    return F.row_number().over(w) == 1


def hit_offsets(pages: DataFrame, size_col: str = "n_results") -> DataFrame:
    """Add ``offset``: hits on the search's earlier pages, for 0-based positions across pages."""
    w = Window.partitionBy(*SEARCH_KEY).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    return pages.withColumn("offset", F.coalesce(F.sum(size_col).over(w), F.lit(0)).cast("int"))
