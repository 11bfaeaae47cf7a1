"""Weeks in which hiring for a role changed its level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TIE = 1e-9


def periods(counts: np.ndarray) -> list[int]:
    """Ends of the periods into which ``counts`` fall, so that each has its own level.

    The best cut has the highest sum of n ln(n / w) - ln(W) over its periods of w entries and n
    in total, W being all entries; of equal ones the fewest periods count, then the earliest
    breaks. Cuts are built from the end. A later break that can't win from here, even without
    the cost of a period, can't win from further left either, and is dropped for good.
    """
    size = len(counts)
    total = np.append(0, np.cumsum(counts)).astype(float)
    price = np.log(size)
    best, parts, following = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    open_ = np.array([size])
    for i in range(size - 1, -1, -1):
        n = total[open_] - total[i]
        level = np.where(n > 0, n * np.log(np.maximum(n, 1) / (open_ - i)), 0) + best[open_]
        tied = open_[level >= level.max() - _TIE]
        j = min(tied, key=lambda k: (parts[k], k))
        best[i], parts[i], following[i] = level[open_ == j][0] - price, parts[j] + 1, j
        open_ = np.append(open_[level >= best[i] - 1e-6], i)
    ends, at = [], 0
    while at < size:
        at = int(following[at])
        ends.append(at)
    return ends


def hiring_breaks(weekly: DataFrame) -> DataFrame:
    """(role, first_week, last_week, n_weeks, n_postings, weekly_rate) of each period of steady hiring.

    ``weekly`` has one row for each role and week with postings, so a role's task gets as many
    rows as there are weeks. Weeks in between without postings count as 0.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        week = pd.to_datetime(rows["week_start"])
        first = week.min()
        at = ((week - first).dt.days // 7).to_numpy()
        counts = np.bincount(at, rows["n_postings"].to_numpy(), at.max() + 1)
        ends = np.array(periods(counts))
        starts = np.append(0, ends[:-1])
        n = np.add.reduceat(counts, starts)
        day = lambda weeks: [(first + pd.Timedelta(days=7 * int(w))).date() for w in weeks]
        found = {"first_week": day(starts), "last_week": day(ends - 1), "n_weeks": ends - starts, "n_postings": n.astype(int), "weekly_rate": n / (ends - starts)}
        return pd.DataFrame({"role": [rows["role"].iloc[0]] * len(ends)} | found)

    schema = "role string, first_week date, last_week date, n_weeks int, n_postings bigint, weekly_rate double"
    return weekly.groupBy("role").applyInPandas(cut, schema)
