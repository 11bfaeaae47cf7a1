"""The order of searches that finds the most adverts with the fewest searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import broadcast_if_small, materialize

PLAN = "step int, country string, job_title_short string, new_ids bigint, covered_ids bigint"
_SEARCH = ["country", "job_title_short"]


def search_coverage(hits: DataFrame) -> DataFrame:
    """Searches by the adverts each adds to those before it; searches that add none are absent.

    The next search is always the one with the most ids that none before it has, ties going to
    the smallest country and label. Ids are counted once by the searches that hold them, and the
    counts stay distributed; a pass over them sends one row for each search to the driver.

    A search's gain only falls as others are picked, so an old gain is an upper bound. Each pass
    therefore also counts what the searches would add in the order of their last known gains,
    and as many of them are taken as still beat the bounds of all others.
    """
    found = hits.where(F.col("id").isNotNull()).select(*_SEARCH, "id").distinct()
    searches = sorted(map(tuple, found.select(*_SEARCH).distinct().collect()), key=lambda s: [(x is not None, (x or "").encode()) for x in s])
    if not searches:
        return hits.sparkSession.createDataFrame([], PLAN)
    numbers = hits.sparkSession.createDataFrame([(*s, i) for i, s in enumerate(searches)], "_country string, _label string, search int")
    same = F.col("country").eqNullSafe(F.col("_country")) & F.col("job_title_short").eqNullSafe(F.col("_label"))
    held = found.join(broadcast_if_small(numbers), same).groupBy("id").agg(F.sort_array(F.collect_set("search")).alias("searches"))
    held = materialize(held.groupBy("searches").agg(F.count(F.lit(1)).alias("n")))

    picked: list[tuple[int, int]] = []
    order = list(range(len(searches)))
    while order:
        gain, adds = _gains(held, [s for s, _ in picked], order)
        before = len(picked)
        best = min(order, key=lambda s: (-gain.get(s, 0), s))
        if order[0] != best:
            picked.append((best, gain.get(best, 0)))
        else:
            for i, s in enumerate(order):
                bound = min(((-gain.get(o, 0), o) for o in order[i + 1 :]), default=(0, len(searches)))
                if i and (-adds.get(s, 0), s) > bound:
                    break
                picked.append((s, adds.get(s, 0)))
        if picked[-1][1] == 0:
            break
        done = {s for s, _ in picked[before:]}
        order = sorted((s for s in order if s not in done), key=lambda s: (-gain.get(s, 0), s))
    rows, covered = [], 0
    for s, n in picked:
        if n:
            covered += n
            rows.append((len(rows) + 1, *searches[s], n, covered))
    return hits.sparkSession.createDataFrame(rows, PLAN)


def _gains(held: DataFrame, picked: list[int], order: list[int]) -> tuple[dict[int, int], dict[int, int]]:
    """(ids each search adds to the picked ones, ids it adds if those before it in ``order`` are picked too)."""
    rank = dict.fromkeys(picked, -1) | {s: i for i, s in enumerate(order)}
    ranks = F.array(*(F.lit(rank[s]) for s in range(len(rank))))
    first = F.array_min(F.transform("searches", lambda s: F.get(ranks, s)))
    left = held.withColumn("first", first).where("first >= 0").select("n", "first", F.explode("searches").alias("search"))
    adds = F.sum(F.when(F.get(ranks, F.col("search")) == F.col("first"), F.col("n")).otherwise(0))
    rows = left.groupBy("search").agg(F.sum("n").alias("gain"), adds.alias("adds")).collect()
    return {r["search"]: r["gain"] for r in rows}, {r["search"]: r["adds"] for r in rows}
