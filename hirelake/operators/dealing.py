"""Dealing the members of buckets to tasks so that every two members of a bucket meet in one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members that are compared with each other in one step at most, and members dealt to a task at a time.
BLOCK = 1024
PACK = 4096


def deal(rows: DataFrame, keys: list[str], member: str, block: int = BLOCK, pack: int = PACK) -> DataFrame:
    """``rows`` with unit, side and pack, without buckets (``keys``) of a single member.

    A bucket of up to ``block`` rows is one unit. A larger one is dealt into parts; each part
    is a unit, and so are each two parts, in which ``side`` tells them apart (0 otherwise).
    Units are spread over packs of about ``pack`` rows.
    """
    full = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").withColumn("_parts", F.ceil(F.col("_n") / block))
    packs = max(1, rows.count() // pack)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    met = rows.join(full, keys).withColumn("_part", F.pmod(F.xxhash64(member), F.col("_parts"))).withColumn("_other", other)
    unit = F.xxhash64(*keys, F.least("_part", "_other"), F.greatest("_part", "_other"))
    side = F.when(F.col("_part") == F.col("_other"), 0).when(F.col("_part") < F.col("_other"), 1).otherwise(2)
    return met.withColumns({"unit": unit, "side": side, "pack": F.pmod(unit, F.lit(packs))}).drop("_n", "_parts", "_part", "_other")


def units(unit: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of two or more equal values in the sorted array ``unit``."""
    edges = np.concatenate([[0], np.flatnonzero(unit[1:] != unit[:-1]) + 1, [len(unit)]])
    return [(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True) if b - a > 1]


def local_groups(pairs: np.ndarray, n: int) -> np.ndarray:
    """Smallest index that each of ``n`` rows reaches through ``pairs`` (two rows of indexes)."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[pairs[0]], low[pairs[1]])
        new = low.copy()
        np.minimum.at(new, pairs[0], least)
        np.minimum.at(new, pairs[1], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new
