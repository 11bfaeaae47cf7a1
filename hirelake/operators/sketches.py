"""Bounded-error summaries computed in one pass over partitions.

``heavy_hitters`` is a Misra-Gries summary: every partition keeps at most ``k`` counters
(with pandas inside the task), counters are merged by a grouped sum, and a value's merged
counter underestimates its true count by at most N / (k + 1) in total. Only ``k`` rows per
partition are shuffled, whatever the number of distinct values or how skewed they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.session import materialize

_SUMMARY = T.StructType([T.StructField("value", T.StringType()), T.StructField("counter", T.LongType())])


def _misra_gries(k: int):
    """The per-partition summarizer. It is self-contained (pandas only) so Python workers
    need nothing from this package."""

    def shrink(counts: pd.Series) -> pd.Series:
        # Keep at most k counters: subtract the (k+1)-th largest count from all, drop the rest.
        if len(counts) <= k:
            return counts
        ordered = counts.sort_values(ascending=False)
        kept = ordered.iloc[:k] - ordered.iloc[k]
        return kept[kept > 0]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        total = 0
        for pdf in batches:
            col = pdf["value"]
            total += len(col)
            vc = col.value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 2 * k:
                counts = shrink(counts)
        if counts is not None:
            counts = shrink(counts)
            yield pd.DataFrame({"value": counts.index.astype(object), "counter": counts.values.astype("int64")})
        # The partition's row count travels as the counter of a NULL value.
        yield pd.DataFrame({"value": pd.Series([None], dtype=object), "counter": [total]})

    return summarize


def heavy_hitters(values: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Values holding at least ``support`` of the non-NULL rows, with estimates within ``error * N``.

    Every value with count >= support * N is reported; none with count < (support - 2 * error) * N
    is; estimates are lower bounds within ``error * N``.
    """
    k = math.ceil(1.0 / error)
    col = values.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull())
    summary = materialize(
        col.mapInPandas(_misra_gries(k), _SUMMARY).groupBy("value").agg(F.sum("counter").alias("counter"))
    )
    n = summary.where(F.col("value").isNull()).first()["counter"] or 0
    return summary.where(F.col("value").isNotNull() & (F.col("counter") >= F.lit((support - error) * n))).select(
        F.col("value").alias(column), F.col("counter").alias("est_rows")
    )
