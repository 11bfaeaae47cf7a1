"""Steps whose size per task, or whose rows on the move, must not grow with the tables."""

from __future__ import annotations

from datetime import datetime

import numpy as np

from hirelake.plans import resolution, search, vacancies
from hirelake.sinks import commits


def test_replacing_keys_moves_only_new_rows(spark, monkeypatch, tmp_path):
    tables = commits.TableSet(spark, str(tmp_path))
    rows = lambda ids, text: spark.createDataFrame([(str(i), text) for i in ids], "id string, text string")
    before = tables.commit(tables.snapshot(), {"t": tables.write("t", rows(range(100), "old"), "id", 4)})
    moved, new = [], rows([*range(95, 105), 95], "new")
    hint = type(new).hint
    monkeypatch.setattr(type(new), "hint", lambda df, name, *of: (moved.append(df.count()) if name == "rebalance" else None) or hint(df, name, *of))
    after = tables.commit(before, {"t": tables.replace_keys("t", before, new, "id")})
    assert moved == [11]
    assert sorted(map(tuple, after.read("t").collect())) == sorted([(str(i), "old") for i in range(95)] + [tuple(r) for r in new.collect()])


def test_reposts_are_compared_without_storing_words(spark, monkeypatch):
    stored, materialize = [], vacancies.materialize
    monkeypatch.setattr(vacancies, "materialize", lambda df: stored.extend(t for _, t in df.dtypes) or materialize(df))
    # Made-up adverts.
    text, day = "we need a calm person for our river boat", lambda n: datetime(2025, 1, n)
    rows = [("1", "x", "A", text, day(1)), ("2", "x", "a ", text + "s", day(2)), ("3", "x", "B", text, day(3))]
    found = vacancies.reposted_vacancies(spark.createDataFrame(rows, "id string, job_title_short string, company_name string, description string, load_date timestamp_ntz"))
    assert sorted((r["vacancy_id"], r["n_ids"]) for r in found.collect()) == [("1", 2), ("3", 1)]
    assert "array<string>" not in stored


def test_search_scores_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(search, "PART_SCORES", 10, raising=False)
    searches = spark.createDataFrame([("river boat",), ("boat",)], "job_title string")
    adverts = spark.createDataFrame([(f"{i:03}", "boat", "river " * (i % 3)) for i in range(100)], "id string, title string, description string")
    parts, repartition = [], type(adverts).repartition
    monkeypatch.setattr(type(adverts), "repartition", lambda df, *by: parts.append(by[0]) or repartition(df, *by))
    found = search.search_adverts(searches, adverts, k=3).collect()
    assert parts == [27]  # 100 adverts with "boat" for two phrases and 66 with "river" for one
    assert [r["id"] for r in sorted(found, key=lambda r: (r["phrase"], r["rank"]))] == ["000", "003", "006", "002", "005", "008"]


def test_least_hashes_agree_as_often_as_sets_overlap(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(200):
        values = rng.integers(-(1 << 63), 1 << 63, 120).tolist()
        rows.append((values[:110], values[10:]))  # 100 of 120 in common
    got = spark.createDataFrame(rows, "a array<long>, b array<long>").select(resolution._least("a"), resolution._least("b")).collect()
    same = [np.mean(np.array(a) == np.array(b)) for a, b in got]
    assert abs(np.mean(same) - 100 / 120) < 0.02 and np.std(same) < 0.08
