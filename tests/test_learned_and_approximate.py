"""Approximate, learned and clustering queries checked against brute force or held-out data."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from conftest import sf_dir
from hirelake.jobs import star
from hirelake.plans import staging
from hirelake.plans.resolution import company_name_clusters, near_duplicate_adverts
from hirelake.operators.surrogate import number_in_order
from hirelake.sources.tables import read_raw_snapshot


def test_heavy_hitters_bounds(spark):
    d = sf_dir("sf0.01")
    got = {r[0]: r[1] for r in star.approx_top_companies(spark, d).collect()}
    exact = dict(
        duckdb.sql(f"SELECT company_name, count(*) FROM '{d}/raw_job_postings.parquet' "
                   "WHERE company_name IS NOT NULL GROUP BY 1").fetchall()
    )
    n = sum(exact.values())
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n and abs(got[c] - exact[c]) <= 0.005 * n for c in got)


def test_quantiles_are_group_values_near_exact_rank(spark):
    d = sf_dir("sf0.01")
    stg = staging.stage_postings(read_raw_snapshot(spark, d)).where(F.col("salary_avg_year").isNotNull())
    values = {}
    for r in stg.select("role", "salary_avg_year").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in star.approx_salary_quantiles_by_role(spark, d).collect():
        group = sorted(values[r["role"]])
        assert r["n"] == len(group)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(q * len(group))
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(group))


def test_distinct_companies_within_five_percent(spark):
    d = sf_dir("sf0.01")
    got = star.approx_distinct_companies_by_role_week(spark, d)
    stg = staging.stage_postings(read_raw_snapshot(spark, d)).where(
        F.col("job_posted_date").isNotNull() & F.col("company_name").isNotNull()
    )
    exact = stg.groupBy("role", F.to_date(F.date_trunc("week", "job_posted_date")).alias("week_start")).agg(
        F.countDistinct("company_name").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    joined = got.join(exact, got["role"].eqNullSafe(exact["role"]) & (got["week_start"] == exact["week_start"])).collect()
    assert len(joined) == got.count() == exact.count()
    within = sum(abs(r["n_companies"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
    assert within >= 0.95 * len(joined)
    assert all(r["n_postings"] == r["rows"] for r in joined)


def test_near_duplicates_found_and_singletons_left_out(spark):
    # Made-up adverts: two re-posts of one advert with one word changed, and an unrelated one.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [
        ("1", "Acme Ltd", "Data Engineer", text),
        ("2", "acme ltd ", "data engineer", text.replace("word30", "changed")),
        ("3", "Acme Ltd", "Data Engineer", " ".join(f"other{i}" for i in range(60))),
        ("4", "Birch", "Data Engineer", text),
    ]
    raw = spark.createDataFrame(rows, "id string, company_name string, title string, description string")
    got = sorted((r["cluster_id"], r["id"], r["n_ids"]) for r in near_duplicate_adverts(raw).collect())
    assert got == [("1", "1", 2), ("1", "2", 2)]


def test_near_duplicates_found_behind_shared_boilerplate(spark):
    # Made-up adverts: three of each company share most of their text, and only the last two are re-posts.
    rows = []
    for c in range(60):
        common = [f"c{c}w{i}" for i in range(304)]
        own = [[f"c{c}{kind}{i}" for i in range(44)] for kind in "xy"]
        own.append([f"c{c}new{i}" if i % 6 == 2 and i < 40 else word for i, word in enumerate(own[1])])
        rows += [(f"{c:02}-{k}", f"Company {c}", "Data Engineer", " ".join(common + words)) for k, words in enumerate(own)]
    raw = spark.createDataFrame(rows, "id string, company_name string, title string, description string")
    got = sorted((r["cluster_id"], r["id"]) for r in near_duplicate_adverts(raw).collect())
    assert got == [(f"{c:02}-1", f"{c:02}-{k}") for c in range(60) for k in (1, 2)]


def test_company_clusters_pick_most_used_spelling(spark):
    rows = [("Acme Ltd",), ("Acme Ltd",), ("ACME LIMITED",), ("Acme Ltd ",), ("Birch plc",), (None,)]
    raw = spark.createDataFrame(rows, "company_name string")
    got = {r["company_name"]: r["canonical_company"] for r in company_name_clusters(raw).collect()}
    assert got == {"Acme Ltd": "Acme Ltd", "ACME LIMITED": "Acme Ltd", "Acme Ltd ": "Acme Ltd", "Birch plc": "Birch plc"}


def test_ordered_keys_gap_free_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("name"))
    keyed = number_in_order(df, [F.col("name").asc()], "key", "K", partitions=7).collect()
    by_name = sorted((r["name"], r["key"]) for r in keyed)
    assert [k for _, k in by_name] == [f"K{i}" for i in range(1, 5001)]
