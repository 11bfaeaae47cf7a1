"""Hand-computed cases of the archive reports, successive merges and the restart of a refresh."""

from __future__ import annotations

from datetime import datetime

import pytest

from hirelake import schemas
from hirelake.plans import archive, terms
from hirelake.plans.refresh import rebuild_star, refresh_star
from hirelake.sinks.commits import TableSet
from hirelake.sinks.tables import TableStore


def _rows(spark, *rows):
    """Raw snapshot rows made up for the test from (id, label, day of load, title, location)."""
    full = [(i, role, title, datetime(2025, 1, 1), "Acme", place, 10.0, 20.0, None, title, None, datetime(2025, 3, day)) for i, role, day, title, place in rows]
    return spark.createDataFrame(full, schemas.RAW_WIDE)


def test_open_adverts_count_as_at_risk(spark):
    loads = [("a", 1), ("b", 1), ("b", 8), ("b", 8), ("c", 1), ("c", 15), ("d", 8), ("d", 15)]
    got = archive.vacancy_survival(_rows(spark, *((i, None, day, "t", "x") for i, day in loads))).orderBy("age_days").collect()
    # a closed at 0 of 4 at risk, b at 7 of 3; c and d are still open.
    assert [(r.role, r.age_days, r.at_risk, r.closed, round(r.share_open, 9)) for r in got] == [(None, 0, 4, 1, 0.75), (None, 7, 3, 1, 0.5)]
    assert archive.vacancy_survival(_rows(spark)).count() == 0


def test_each_merge_builds_on_the_last(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    first = _rows(spark, ("a", "r", 1, "old", "x"), ("b", "r", 1, "kept", "x"), ("b", "r", 1, "kept", "x"))
    second = _rows(spark, ("a", "r", 2, "new", "x"), ("c", "r", 2, "added", "x"))
    archive.merge_loads(tables, first.unionByName(second))
    titles = lambda: sorted(r.title for r in tables.snapshot().read(archive.ADVERTS).collect())
    assert titles() == ["added", "kept", "kept", "new"]
    audit = tables.snapshot().read(archive.MERGES).orderBy("load_date").collect()
    assert [tuple(r)[1:] for r in audit] == [(2, 0, 3), (1, 1, 4)]
    archive.merge_loads(tables, second)
    assert titles() == ["added", "kept", "kept", "new"]


def test_distinctive_terms_rank_by_excess(spark):
    texts = [("x", "Java java api"), ("x", "java team"), ("y", "sql team"), ("y", "sql")]
    stg = spark.createDataFrame([*texts, ("y", None), (None, "sql")], "role string, description string")
    got = terms.distinctive_terms(stg).orderBy("role", "rank").collect()
    assert [tuple(r) for r in got] == [("x", 1, "java", 2, 1.0), ("x", 2, "api", 1, 0.5), ("y", 1, "sql", 2, 1.0)]
    assert terms.distinctive_terms(stg.limit(0)).count() == 0


def test_restart_leaves_earlier_layers_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "restart_test_")
    old = _rows(spark, ("a", "r", 1, "t", "Leeds, North"))
    new = _rows(spark, ("a", "r", 2, "t", "Leeds, North"), ("b", "s", 2, "t", "Hull, North"))
    for start in ("dimensions", "unheard-of"):
        with pytest.raises(ValueError):
            rebuild_star(spark, new, store, start)
    refresh_star(spark, old, store)
    for start, rebuilt, rows in (("marts", 2, 1), ("facts", 3, 1), ("dimensions", 6, 1), ("staging", 7, 2)):
        got = rebuild_star(spark, new, store, start).collect()
        assert sum(r.rebuilt for r in got) == rebuilt
        # All adverts were posted on one day, so only the date dimension never grows.
        assert {r.object: r.row_count for r in got} == {r.object: 1 if r.object == "dimensions.dim_date" else rows for r in got}
        assert store.table("marts", "average_salary_by_role").count() == rows
