"""Salary distributions against a general optimiser's bound, and trend breaks against all cuts."""

from __future__ import annotations

import itertools
import math

import numpy as np

from hirelake.jobs import star
from hirelake.plans import breaks, distributions


def test_shares_are_the_most_likely(spark):
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 60, 800):
        value, width = rng.normal(50, 10, n).round(), rng.integers(0, 15, n)
        low = np.where(rng.random(n) < 0.2, -np.inf, value - width * rng.random(n).round(1))
        high = np.where((rng.random(n) < 0.2) & np.isfinite(low), np.inf, value + width)
        starts, ends, share = distributions.turnbull(low, high, np.ones(n))
        # By definition: from a lower end to the next upper end, without another lower end on the way.
        want = [(a, b) for a in sorted(set(low)) for b in [min(h for h in high if h >= a)] if not any(a < x <= b for x in low)]
        assert list(zip(starts, ends)) == want and abs(share.sum() - 1) < 1e-9 and (share >= 0).all()
        inside = (low[:, None] <= starts) & (ends <= high[:, None])
        likely = inside @ share
        # No move of probability to one cell raises the mean log-likelihood by more than its slope.
        assert (inside / likely[:, None]).mean(axis=0).max() <= 1.001


def test_known_quartiles_are_found():
    rng = np.random.default_rng(2)
    value = rng.uniform(20_000, 60_000, 6000)
    low, high = np.floor(value / 2500) * 2500 - 2500 * rng.integers(0, 2, 6000), np.ceil(value / 2500) * 2500
    high = np.where(rng.random(6000) < 0.1, np.inf, high)
    _, ends, share = distributions.turnbull(low, high, np.ones(6000))
    for q in (0.25, 0.5, 0.75):
        assert abs(ends[np.searchsorted(np.cumsum(share), q)] - (20_000 + 40_000 * q)) <= 3000


def test_distribution_of_stored_adverts(spark, medium_dir):
    rows = star.salary_distribution_by_role(spark, medium_dir).collect()
    by_role = {}
    for r in rows:
        by_role.setdefault(r["role"], []).append(r)
    assert len(by_role) > 3
    for cells in by_role.values():
        cells.sort(key=lambda r: -math.inf if r["salary_from"] is None else r["salary_from"])
        assert abs(sum(r["share"] for r in cells) - 1) < 1e-9 and abs(cells[-1]["share_up_to"] - 1) < 1e-9
    stg = spark.createDataFrame([("a", None, None), ("a", 9.0, 1.0), ("b", None, 5.0)], "role string, minimum_salary double, maximum_salary double")
    assert list(map(tuple, distributions.salary_distribution(stg).collect())) == [("b", None, 5.0, 1.0, 1.0)]


def _all_cuts(counts):
    size, found = len(counts), []
    for k in range(size):
        for inner in itertools.combinations(range(1, size), k):
            ends = [*inner, size]
            score = 0.0
            for a, b in zip([0, *inner], ends):
                n = sum(counts[a:b])
                score += (n * math.log(n / (b - a)) if n else 0) - math.log(size)
            found.append((score, ends))
    top = max(s for s, _ in found)
    return min((len(e), e) for s, e in found if s >= top - 1e-9)[1]


def test_breaks_equal_the_best_of_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(150):
        counts = rng.poisson(rng.choice([0, 1, 5, 20], rng.integers(1, 11)))
        assert breaks.periods(counts) == _all_cuts(counts.tolist())
    assert breaks.periods(np.array([5] * 40 + [0] * 30 + [9] * 50)) == [40, 70, 120]


def test_periods_cover_the_weeks_of_a_role(spark, medium_dir):
    weekly = star.hiring_trends_weekly(spark, medium_dir).toPandas()
    got = star.hiring_trend_breaks(spark, medium_dir).toPandas()
    for role, rows in got.groupby("role", dropna=False):
        own = weekly[weekly["role"].isna() if role is None or role != role else weekly["role"] == role]
        rows = rows.sort_values("first_week")
        assert rows["n_postings"].sum() == own["n_postings"].sum()
        assert rows["first_week"].iloc[0] == own["week_start"].min() and rows["last_week"].iloc[-1] == own["week_start"].max()
        assert ((rows["last_week"] - rows["first_week"]).map(lambda d: d.days // 7 + 1) == rows["n_weeks"]).all()
        assert [(b - a).days for a, b in zip(rows["last_week"], rows["first_week"].iloc[1:])] == [7] * (len(rows) - 1)
