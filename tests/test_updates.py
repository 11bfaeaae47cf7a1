"""Updates of a stored star schema: keys that last, one commit for all tables, failures in between."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from compare import assert_same
from conftest import duck_for
from hirelake import schemas
from hirelake.jobs import landed
from hirelake.plans import updates
from hirelake.plans.loading import KeyCheckFailed
from hirelake.sinks.commits import TableSet


def _raw(spark, *rows):
    """Raw snapshot rows made up for the test from (id, label, location, title)."""
    day = datetime(2025, 1, 1)
    full = [(i, role, title, day, "Acme", place, 10.0, 20.0, None, title, None, day) for i, role, place, title in rows]
    return spark.createDataFrame(full, schemas.RAW_WIDE)


def _contents(snapshot):
    return {name: Counter(map(tuple, snapshot.read(name).collect())) for name in snapshot.tables}


def test_update_equals_reference_sql(spark, medium_dir, tmp_path):
    con = duck_for(medium_dir)
    assert_same(landed.update_star_incremental(spark, medium_dir, warehouse=str(tmp_path)), con, updates.UPDATE_STAR_SQL)
    assert_same(landed.update_star_incremental(spark, medium_dir, warehouse=str(tmp_path)), con, updates.UPDATE_STAR_SQL)


def test_keys_last_and_a_second_run_changes_nothing(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    updates.store_star(tables, _raw(spark, ("1", "m", "Leeds, N", "a"), ("2", "z", None, "b"), ("2", "z", None, "b"), ("3", None, "Hull, N", "c")))
    batch = _raw(spark, ("1", "a", "Ayr, S", "new"), ("9", "b", "Leeds, S", "d"))
    after = updates.update_star(tables, batch)
    assert {r["role"]: r["role_id"] for r in after.read(updates.ROLES).collect()} == {"m": "R1", "z": "R2", "a": "R3", "b": "R4"}
    places = {(r["city"], r["region"]): r["location_id"] for r in after.read(updates.LOCATIONS).collect()}
    assert places == {("Hull", "N"): "L1", ("Leeds", "N"): "L2", (None, None): "L3", ("Ayr", "S"): "L4", ("Leeds", "S"): "L5"}
    fact = sorted((r["job_id"], r["role_id"], r["location_id"], r["title"]) for r in after.read(updates.FACT).fillna("-").collect())
    assert fact == [("1", "R3", "L4", "new"), ("2", "R2", "L3", "b"), ("2", "R2", "L3", "b"), ("3", "-", "L1", "c"), ("9", "R4", "L5", "d")]
    assert _contents(updates.update_star(tables, batch)) == _contents(after)


def test_failure_between_writes_keeps_the_old_star(spark, tmp_path, monkeypatch):
    tables = TableSet(spark, str(tmp_path))
    old = _contents(updates.store_star(tables, _raw(spark, ("1", "m", "Leeds, N", "a"))))
    batch, write = _raw(spark, ("1", "n", "Hull, N", "b"), ("2", "o", "Ayr, S", "c")), TableSet.write
    for allowed in range(4):
        done = []

        def failing(self, *args, done=done, allowed=allowed):
            if len(done) == allowed:
                raise OSError("disk full")
            done.append(args[0])
            return write(self, *args)

        monkeypatch.setattr(TableSet, "write", failing)
        with pytest.raises(OSError):
            updates.update_star(tables, batch)
        assert _contents(TableSet(spark, str(tmp_path)).snapshot()) == old
    monkeypatch.setattr(TableSet, "write", write)
    assert _contents(updates.update_star(tables, batch)) == _contents(tables.snapshot()) != old


def test_only_touched_parts_are_written(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    before = updates.store_star(tables, _raw(spark, *((str(i), "m", "Leeds, N", "a") for i in range(40))), part_rows=10)
    after = updates.update_star(tables, _raw(spark, ("7", "m", "Leeds, N", "b")))
    moved = [k for k, p in after.tables[updates.FACT].paths.items() if before.tables[updates.FACT].paths.get(k) != p]
    assert len(moved) == 1 and after.read(updates.FACT).count() == 40


def test_batch_without_ids_is_refused_before_any_write(spark, tmp_path):
    content = '{"job_title_short": "a", "country": "gb", "jobs": [{"id": "1"}, {"title": "x"}]}'
    rows = spark.createDataFrame([("p", datetime(2025, 1, 1), content)], "path string, landed_at timestamp, content string")
    rows.write.parquet(f"{tmp_path}/in/landed_files.parquet")
    with pytest.raises(KeyCheckFailed):
        landed.update_star_incremental(spark, f"{tmp_path}/in", warehouse=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
