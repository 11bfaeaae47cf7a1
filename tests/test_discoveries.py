"""As-of joins, city matching, full-text search, span counts and weighted samples."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_rows, spark_rows
from conftest import duck_for, sf_dir
from hirelake.jobs import archive, star
from hirelake.operators.asof import asof_join
from hirelake.plans import sampling, search, sightings, spans
from hirelake.sinks.commits import TableSet


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sightings_equal_reference_sql(spark, folder):
    assert_same(archive.sightings_beside_archive(spark, sf_dir(folder)), duck_for(sf_dir(folder)), sightings.SIGHTINGS_BESIDE_ARCHIVE_SQL)


def test_asof_join_takes_the_latest_version_until_then(spark):
    rng, noon = random.Random(1), datetime(1969, 12, 1, 12)
    time = lambda: rng.choice([None, noon.replace(hour=0) + timedelta(days=rng.randint(0, 60)), noon + timedelta(hours=rng.randint(0, 1500))])
    versions = {(rng.choice("abc"), t): i for i in range(60) if (t := time())}
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), time()) for i in range(300)]
    got = asof_join(
        spark.createDataFrame(rows, "n int, k string, at timestamp_ntz"),
        spark.createDataFrame([(k, t, i) for (k, t), i in versions.items()], "k string, since timestamp_ntz, v int"), "k", "at", "since",
    ).select("n", "version.v").collect()
    want = {}
    for n, k, at in rows:
        want[n] = max(((t, v) for (key, t), v in versions.items() if key == k and at and t <= at), default=(0, None))[1]
    assert dict(got) == want and len(got) == len(rows)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cities_equal_a_full_comparison(spark, folder):
    con, city = duck_for(sf_dir(folder)), "trim(split_part(location, ',', 1), ' ')"
    known = dict(con.sql(f"SELECT {city}, count(*) FROM raw_job_postings WHERE {city} <> '' GROUP BY ALL").fetchall())
    want = set()
    for name, n in con.sql(f"SELECT {city}, count(*) FROM advert_sightings WHERE {city} <> '' GROUP BY ALL").fetchall():
        if name not in known:
            best = min((edits(name.lower(), k.lower()), -c, k.encode(), k) for k, c in known.items())
            want.add((name, n, *((best[3], best[0]) if best[0] <= 2 else (None, None))))
    got = archive.resolve_misspelt_cities(spark, sf_dir(folder)).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 3


def test_short_cities_match(spark):
    place = lambda *names: spark.createDataFrame([(n,) for n in names], "location string")
    got = sightings.resolve_cities(place("A", "Abcd", "xyz", "ÅÉ, x", None, ""), place("BC", "ab", "åé", None, "", "ÅÈ"))
    assert {r[0]: tuple(r)[2:] for r in got.collect()} == {"A": ("ab", 1), "Abcd": ("BC", 2), "xyz": (None, None), "ÅÉ": ("åé", 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_equals_reference_sql(spark, folder):
    assert_same(star.search_stored_adverts(spark, sf_dir(folder)), duck_for(sf_dir(folder)), search.SEARCH_STORED_ADVERTS_SQL)


def test_spans_within_their_error_and_loads_read_once(spark, medium_dir, tmp_path):
    con, tables = duck_for(medium_dir), TableSet(spark, str(tmp_path))
    exact = {r[:2]: r[2] for r in duck_rows(con, spans.EXACT_SPANS_SQL)[1]}
    loads = archive.read_archive(spark, medium_dir)
    cut = sorted({k[0] for k in exact})[-3]
    first = dict(((r[0], r[1]), r[2]) for r in spark_rows(spans.distinct_by_span(spans.summarize_loads(tables, loads.where(F.col("load_date") < F.lit(cut))))))
    rest = loads.where(F.col("load_date") >= F.lit(cut)).unionByName(loads.where(F.col("load_date") < F.lit(cut)).withColumn("id", F.lit("read again")))
    got = {r[:2]: r[2] for r in spark_rows(spans.distinct_by_span(spans.summarize_loads(tables, rest)))}
    assert got.keys() == exact.keys() and all(abs(n - exact[k]) <= math.ceil(0.05 * exact[k]) for k, n in got.items())
    assert all(got[k] == n for k, n in first.items())


def test_review_sample_draws_by_weight(spark):
    # Six adverts of one agency and three of small employers, made up for the test.
    rows = [("r", str(i), "agency") for i in range(6)] + [("r", "7", "b"), ("r", "8", None), ("r", "9", "")] + [(None, "1", "x")]
    stg = spark.createDataFrame(rows * 2, "role string, id string, company_name string")
    sample = sampling.review_sample(stg, size=3)
    assert Counter(r["role"] for r in sample.collect()) == {"r": 3, None: 1}
    assert sorted(map(str, sample.collect())) == sorted(map(str, sampling.review_sample(stg.orderBy("id"), size=3).collect()))

    seeds = spark.range(2000).withColumnRenamed("id", "seed")
    drawn = sampling.weighted_adverts(stg.where("role = 'r'")).join(F.broadcast(seeds)).withColumn("t", sampling.draw_time(F.col("weight"), F.col("seed"), "role", "id", "company_name"))
    first = drawn.groupBy("seed").agg(F.slice(F.array_sort(F.collect_list(F.struct("t", "id"))), 1, 3).alias("s")).select(F.explode("s.id").alias("id"))
    share = {r["id"]: r["count"] / 2000 for r in first.groupBy("id").count().collect()}
    rng, weights, want = random.Random(3), {r[1]: 1 / 6 if r[2] == "agency" else 1 for r in rows[:9]}, Counter()
    for _ in range(20000):
        left = dict(weights)
        for _ in range(3):
            pick = rng.choices(list(left), list(left.values()))[0]
            want[pick] += 1 / 20000
            del left[pick]
    assert all(abs(share[i] - want[i]) < 0.05 for i in weights)
