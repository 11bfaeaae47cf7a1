"""Keep-first de-duplication.

Spark has no row order, so "the first row per key" needs explicit ordering columns that
the scan carries (file path, position in the file). ``dropDuplicates`` keeps an arbitrary
survivor and is not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ties broken by nothing; order must be unique per key).

    ``row_number() == 1`` plans as a per-partition group limit before the shuffle, so each
    map task sends at most one row per key: a hot key does not move all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
