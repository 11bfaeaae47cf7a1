"""How salaries are distributed per role, estimated from the advertised ranges themselves."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The mean log-likelihood is at most this far from the highest possible.
GAP = 5e-4


def cells(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lower, upper) ends of the cells that can hold probability: a lower end next to an upper end above it."""
    starts, ends = np.unique(low), np.unique(high)
    upto = ends[np.minimum(np.searchsorted(ends, starts), len(ends) - 1)]
    following = np.append(starts[1:], np.inf)
    keep = (following > upto) | (np.arange(len(starts)) == len(starts) - 1)
    return starts[keep], upto[keep]


def turnbull(low: np.ndarray, high: np.ndarray, count: np.ndarray, gap: float = GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turnbull's estimate for values known only to lie in ranges: (lower end, upper end, share) of each cell.

    Each step shares every range among its cells by their present shares. The likelihood is
    concave, so the largest ratio by which a share would grow bounds the distance from its
    highest value, and steps end once that is within ``gap``.
    """
    starts, ends = cells(low, high)
    first, last = np.searchsorted(starts, low), np.searchsorted(ends, high, side="right")
    weight = count / count.sum()
    share = np.full(len(starts), 1 / len(starts))

    def ratios(share: np.ndarray) -> np.ndarray:
        upto = np.append(0, np.cumsum(share))
        pull = weight / np.maximum(upto[last] - upto[first], 1e-300)
        moves = np.bincount(first, pull, len(starts) + 1) - np.bincount(last, pull, len(starts) + 1)
        return np.cumsum(moves)[:-1]

    grow = ratios(share)
    while grow.max() > 1 + gap:
        share = share * np.maximum(grow, 0)  # rounding can leave a ratio just below 0
        share /= share.sum()
        grow = ratios(share)
    return starts, ends, share


def salary_distribution(stg: DataFrame) -> DataFrame:
    """(role, salary_from, salary_to, share, share_up_to): where the salaries of each role lie.

    A range without one bound is open on that side; rows without any, or with the minimum above
    the maximum, are left out. Ranges are counted first, so a role's task gets one row for each
    different range, however many adverts state it.
    """
    low, high = F.col("minimum_salary"), F.col("maximum_salary")
    stated = stg.where((low.isNotNull() | high.isNotNull()) & ~F.coalesce(low > high, F.lit(False)))
    ranges = stated.groupBy("role", low.alias("low"), high.alias("high")).agg(F.count(F.lit(1)).alias("n"))

    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].fillna(-np.inf).to_numpy(float), rows["high"].fillna(np.inf).to_numpy(float)
        starts, ends, share = turnbull(low, high, rows["n"].to_numpy(float))
        found = {"role": rows["role"].iloc[0], "salary_from": starts, "salary_to": ends, "share": share, "share_up_to": np.cumsum(share)}
        return pd.DataFrame(found)

    found = ranges.groupBy("role").applyInPandas(estimate, "role string, salary_from double, salary_to double, share double, share_up_to double")
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c)).alias(c)
    return found.select("role", finite("salary_from"), finite("salary_to"), "share", "share_up_to")
