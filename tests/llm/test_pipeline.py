"""The corpus pipeline from end to end on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def _prose(rng, n, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))


def _documents(languages=True):
    rng = random.Random(7)
    letters = {"aa": "abcdefgh", "zz": "stuvwxyz"}
    rows = [(i, _prose(rng, 80, letters["aa" if i % 2 else "zz"]), "aa" if i % 2 else "zz") for i in range(60)]
    item = _prose(rng, 30, "abcdefgh")
    rows += [(100, rows[1][1], "aa"), (101, f"{rows[3][1]} {item}", None), (102, "12 ...", None), (103, None, None), (104, "", None)]
    secret = "password: hunter2hunter2"  # made up
    rows.append((105, f"{_prose(rng, 80, 'abcdefgh')} {secret}", None))
    return [(i, t, lang if languages else None, f"s{i % 3}", len(t or ""), "kept") for i, t, lang in rows], item


def _run(spark, folder, documents, item):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(folder))
    mixed = corpus_pipeline.run(spark, str(folder)).collect()
    assert mixed and {r["doc_id"] for r in mixed} <= {r["doc_id"] for r in kept.collect()}
    return kept.columns, kept.collect()


def test_each_stage_takes_what_it_should(spark, tmp_path):
    columns, got = _run(spark, tmp_path, *_documents())
    assert columns == ["doc_id", "text", "lang", "source", "n_chars", "found"]
    assert {r["doc_id"] for r in got} == {*range(60), 105}
    assert not any("hunter2" in r["text"] for r in got)


def test_corpus_without_languages_is_kept(spark, tmp_path):
    _, got = _run(spark, tmp_path, *_documents(languages=False))
    assert {r["doc_id"] for r in got} == {*range(60), 105}
