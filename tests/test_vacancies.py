"""Re-posted vacancies, the report of every load, the catalogue of columns and adverts of different jobs."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from conftest import duck_for, sf_dir
from hirelake import schemas
from hirelake.jobs import archive, star
from hirelake.plans import backfill, catalogue, resolution, vacancies
from hirelake.sinks.commits import TableSet


def brute_vacancies(rows):
    """Vacancies of (id, label, company, description, load) rows by comparing all pairs of ids."""
    words = lambda t: frozenset(re.findall(r"[^\W_]+", t.lower()))
    held, loads = {}, {}
    for i, label, company, text, load in rows:
        loads.setdefault(i, []).append(load)
        if None not in (label, company, text) and words(text):
            held.setdefault(i, set()).add((label, company.strip().lower(), words(text)))
    group = {i: i for i in loads}
    like = lambda a, b: a[:2] == b[:2] and 5 * len(a[2] & b[2]) >= 4 * len(a[2] | b[2])
    for a in held:
        for b in held:
            if max(loads[a]) < min(loads[b]) and group[a] != group[b] and any(like(x, y) for x in held[a] for y in held[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    out = []
    for g in set(group.values()):
        ids = [i for i in group if group[i] == g]
        first, last = min(min(loads[i]) for i in ids), max(max(loads[i]) for i in ids)
        out.append((g, len(ids), first, last, (last.date() - first.date()).days))
    return sorted(out)


def _archive(spark, rows):
    return spark.createDataFrame(rows, "id string, job_title_short string, company_name string, description string, load_date timestamp_ntz")


def test_vacancies_equal_comparing_all_pairs(spark):
    # Made-up adverts: few words, so that many texts are just above or below the threshold.
    rng, start = random.Random(4), datetime(2025, 1, 1, 18)
    rows = []
    for i in range(250):
        texts = [" ".join(rng.sample("abcdefg", rng.randint(4, 7))) + rng.choice(["", " É", "!"]) for _ in range(rng.randint(1, 2))]
        begin = rng.randint(0, 12)
        for text in texts:
            place = (rng.choice(["x", "x", "y", None]), rng.choice(["Acme", " acme\t", "Other", "Third", None]))
            rows.append((f"{i}", *place, rng.choice([text] * 9 + [None, "", "..."]), start + timedelta(hours=13 * (begin + rng.randint(0, 3)))))
    rows += rows[:20]
    got = sorted(spark_rows(vacancies.reposted_vacancies(_archive(spark, rows))))
    assert got == brute_vacancies(rows)
    assert 20 < len(got) < 240
    assert vacancies.reposted_vacancies(_archive(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vacancies_of_tables_equal_comparing_all_pairs(spark, folder):
    rows = archive.read_archive(spark, sf_dir(folder)).select("id", "job_title_short", "company_name", "description", "load_date")
    assert sorted(spark_rows(archive.reposted_vacancies(spark, sf_dir(folder)))) == brute_vacancies([tuple(r) for r in rows.collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_equals_reference_sql(spark, folder):
    got = archive.backfill_salary_by_role(spark, sf_dir(folder))
    assert_same(got, duck_for(sf_dir(folder)), backfill.BACKFILL_SALARY_BY_ROLE_SQL)


def _load(spark, day, *rows):
    """Rows of one load made up for the test from (label, location, salary)."""
    at = datetime(2025, 3, day)
    return spark.createDataFrame([(str(i), r, "t", at, "Acme", place, pay, pay, None, "d", None, at) for i, (r, place, pay) in enumerate(rows)], schemas.RAW_WIDE)


def test_one_load_run_again_replaces_its_own_rows(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    loads = [_load(spark, 1, ("a", "X, n", 10.0)), _load(spark, 2, ("a", "X, n", 20.0), ("a", "X, s", 40.0), ("b", None, None)), _load(spark, 3, ("a", "Y", 50.0))]
    report = lambda df: [(r.load_date.day, *r[1:]) for r in df.orderBy("load_date", "roles").collect()]
    first = report(backfill.backfill_reports(tables, loads[0].unionByName(loads[1]).unionByName(loads[2])))
    assert first == [(1, "a", 10.0, 1, None), (2, "a", 30.0, 4, 20.0), (2, "b", None, 1, None), (3, "a", 50.0, 1, 20.0)]
    again = report(backfill.backfill_reports(tables, _load(spark, 2, ("a", "X", 45.0))))
    assert again == [(1, "a", 10.0, 1, None), (2, "a", 45.0, 1, 35.0), (3, "a", 50.0, 1, 5.0)]


def test_catalogue_counts_each_column(spark):
    rows = spark.createDataFrame([("a", 1.5), ("A", None), ("a ", 1.5), ("", None)], "name string, `odd.name` double")
    got = catalogue.describe_columns(spark, {"t": rows, "empty": rows.limit(0)}).orderBy("object", "position").collect()
    assert [tuple(r) for r in got] == [
        ("empty", 1, "name", "string", 0, 0, 0), ("empty", 2, "odd.name", "double", 0, 0, 0),
        ("t", 1, "name", "string", 4, 0, 4), ("t", 2, "odd.name", "double", 4, 2, 1),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_of_the_stored_star(spark, folder, tmp_path):
    got = star.document_star_schema(spark, sf_dir(folder), str(tmp_path)).collect()
    assert len(got) == 13 + 2 + 3 + 7 + 11 + 2 + 3
    stored = {name: spark.table(name) for name in {r.object for r in got}}
    for r in got:
        column = F.col(r.column_name)
        want = stored[r.object].agg(F.count(F.lit(1)), F.count_if(column.isNull()), F.count_distinct(column)).first()
        assert tuple(r)[4:] == tuple(want), r


def test_different_jobs_with_one_boilerplate_stay_apart(spark):
    text = " ".join(f"benefit{i}" for i in range(60))
    titles = ["Data Engineer", "Data Engineer (m/w/d)", "Senior Data Engineer", "Head Chef", "head chef", None, "Sous Chef"]
    rows = [(f"{i}", title, "Agency", text) for i, title in enumerate(titles)]
    got = resolution.near_duplicate_adverts(spark.createDataFrame(rows, "id string, title string, company_name string, description string"))
    assert {(r.cluster_id, r.id) for r in got.collect()} == {("0", "0"), ("0", "1"), ("0", "2"), ("3", "3"), ("3", "4")}
