"""Operators on small made-up rows, against brute-force versions, round trips and held-out rows."""

from __future__ import annotations

import gzip
import random
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import contamination, language, mixture, quality, toxicity, web_archive
from hirelake.llm.near_duplicates import near_duplicates
from hirelake.llm.near_vectors import near_vectors
from hirelake.llm.repeats import find_repeats, remove_repeats
from hirelake.llm.suffixes import suffix_array

DOC = "doc_id long, text string, source string, n long"
ODD = [None, "", " ", "\n", "one", "é", "..."]


def prose(rng, n, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, source(i), i) for i, t in enumerate(texts)], DOC)


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        x = rng.integers(1, 4, rng.integers(0, 40))
        assert suffix_array(x).tolist() == sorted(range(len(x)), key=lambda i: x[i:].tolist())


def test_repeated_strings_removed_as_by_brute_force(spark):
    rng = random.Random(2)
    passage = prose(rng, 30)
    texts = ODD + [prose(rng, 20) + passage[rng.randint(0, 60) :] + prose(rng, 20) for _ in range(12)] + ["ab" * 100, passage, passage]
    length, docs = 40, frame(spark, texts)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for i, d in enumerate(data):
        gone = {j for k in range(len(d) - length + 1) if seen[d[k : k + length]] > 1 for j in range(k, k + length)}
        want[i] = (len(d), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(d) if j not in gone))
    for group in (2000, 3):  # by suffix arrays, and by shuffled hashes for larger groups
        got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(docs, length, part=15, group=group).collect()}
        assert got == want
    assert find_repeats(docs.limit(0), length, part=15).count() == 0


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(8):
        words = prose(rng, 80).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(80)] = prose(rng, 1)
            texts.append(" ".join(copy))
    cells = []
    for t in texts:
        w = re.findall(r"[0-9a-z\x80-￿]+", (t or "").lower())
        runs = Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w))))
        cells.append({(r, n) for r, c in runs.items() for n in range(c)})
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if cells[a] and len(cells[a] & cells[b]) >= 0.8 * len(cells[a] | cells[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert dict(near_duplicates(frame(spark, texts)).collect()) == dict(enumerate(group))
    assert near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_near_duplicates_found_in_repeated_rows(spark):
    # Of each kind, the last two documents are alike; the others hold most of their text, but too little to be alike.
    rng, texts, want = random.Random(8), [], {}
    for c in range(12):
        parts = [" ".join(f"c{c}p{i}w{j}" for j in range(12)) for i in range(50)]
        texts += [" ".join(parts[i] for i in sorted(rng.sample(range(50), 40))) for _ in range(20)]
        want[len(texts) + 1] = len(texts)
        texts += [" ".join(parts), " ".join([*parts[:-2], "other", "words"])]
    docs = frame(spark, texts)
    got = dict(near_duplicates(docs.unionByName(docs)).collect())
    assert got == {i: want.get(i, i) for i in range(len(texts))}


def test_near_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(5, 16))
    x = np.repeat(base, 12, axis=0) + rng.normal(size=(60, 16)) * 0.12
    x[5] = x[4]
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2) & ~np.eye(60, dtype=bool)
    got = {r[0]: r[1:] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert linked.sum() > 50
    assert [got[i][0] for i in range(60)] == linked.sum(axis=1).tolist()
    assert all(got[i] == (0, i) for i in [*range(100, 105), 200])


def test_vectors_link_within_each_length(spark):
    rows = [(i, [1.0, i / 100, 0.0], 0) for i in range(4)] + [(10, [1.0, 0.0, 0.0, 0.0], 0), (11, [1.0, 0.1, 0.0, 0.0], 0), (20, [1.0] * 9, 0)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r[0]: r[1:] for r in got} == {0: (3, 0), 1: (3, 0), 2: (3, 0), 3: (3, 0), 10: (1, 10), 11: (1, 10), 20: (0, 20)}


def test_vectors_with_a_common_direction_link(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 32)) / 32**0.5 + 2 * np.eye(32)[0]
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) / (x * x).sum(axis=1, keepdims=True) * x
    side *= np.linalg.norm(x, axis=1, keepdims=True) / np.linalg.norm(side, axis=1, keepdims=True)
    x = np.concatenate([x, x + 0.2 * side])  # each has a partner at a cosine of 0.9806
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    rows = [(i, [float(v) for v in row], 0) for i, row in enumerate(x)]
    got = dict(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).select("vec_id", "n_links").collect())
    assert want.min() == 1 and [got[i] for i in range(len(x))] == want.tolist()


def test_passages_found_in_any_case_and_position(spark):
    item = "Alpha beta gamma delta, epsilon zeta eta theta iota KAPPA lambda"
    texts = [f"x {item.upper()} y", item.replace("zeta", "other"), "alpha beta", "Solo!", None, "", "beta gamma delta epsilon zeta eta theta iota kappa lambda"]
    items = spark.createDataFrame([(1, item), (2, "solo"), (3, None), (4, "...")], "item_id long, text string")
    found = contamination.find_passages(frame(spark, texts), items)
    got = {r[0]: (r[1], sorted(r[2])) for r in found.select("doc_id", contamination.hit_words(F.col("phrases")), "phrases.item_id").where("size(phrases) > 0").collect()}
    assert got == {0: (11, [1, 1]), 3: (1, [2]), 6: (10, [1])}


def test_moved_words_found_at_the_start_of_a_text(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    swapped = " ".join([words[1], words[0], *words[2:]])
    texts = [swapped, " ".join([words[0], *words[2:]])]  # "beta" is the rarest word and stands before its place
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.find_passages(frame(spark, texts), items).collect()}
    assert len(found[0]["near"]) >= 1 and not found[0]["phrases"]


def test_mixture_meets_targets_and_keeps_text(spark):
    rng = random.Random(5)
    texts = ODD + [prose(rng, rng.randint(1, 1500)) + " " for _ in range(60)]
    docs = frame(spark, texts, lambda i: None if i % 7 == 0 else f"s{i % 3}")
    pieces, targets = mixture.plan_mixture(docs)
    taken = {r[0]: r[1:] for r in pieces.groupBy("doc_id").agg(F.first("size"), F.sum("words")).collect()}
    assert all(n == len((texts[i] or "").split()) and t <= 2 * n for i, (n, t) in taken.items()) and len(taken) == len(texts)
    total = sum(n for n, _ in taken.values())
    assert abs(sum(t for _, t in taken.values()) - 1.5 * total) <= 4
    parts = mixture.mixture_texts(docs).collect()
    for i, text in enumerate(texts):
        first = {p["first"]: p for p in parts if p["doc_id"] == i}
        if sum(p["words"] for p in first.values()) == taken[i][0] > 0:
            assert "".join(first[k]["text"] for k in sorted(first)) == text
    assert mixture.plan_mixture(docs.limit(0))[0].count() == 0


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 3, 7, 8, 1000):
        out = spark.range(n).select(mixture.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3))).collect()
        assert sorted(r[0] for r in out) == list(range(n))


def test_classifiers_learn_and_take_odd_texts(spark):
    rng = random.Random(6)
    clean = [prose(rng, 60) for _ in range(120)]
    # Made-up insults, and a misspelling that training never shows.
    rude = [t + " grumblefool" * 3 for t in clean[:60]]
    labels = lambda n, m: spark.createDataFrame([(i, int(i >= n)) for i in range(n + m)], "doc_id long, label int")
    new = frame(spark, ODD + [prose(rng, 60) + " grumblefoool" * 3, prose(rng, 60)])
    model = toxicity.train(frame(spark, clean + rude), labels(120, 60))
    score = [r[0] for r in new.select(toxicity.toxicity(model, new.text)).collect()]
    assert score[-2] > 0.5 > 0.3 > score[-1] and all(0 <= s <= 1 for s in score)

    poor = [" | ".join(t.split()) for t in clean[:60]]
    ranked = quality.train(frame(spark, poor + clean), labels(60, 120))
    new = frame(spark, ODD + [" | ".join(prose(rng, 60).split()), prose(rng, 60)])
    score = [r[0] for r in new.select(quality.quality(ranked, new.text)).collect()]
    assert score[-2] < 0.3 < score[-1] and all(0 <= s <= 1 for s in score)

    other = [prose(rng, 60, "stuvwxyz") for _ in range(60)]
    names = spark.createDataFrame([(i, "aa" if i < 120 else "zz") for i in range(180)] + [(500, None)], "doc_id long, label string")
    codes = language.train(frame(spark, clean + other), names)
    new = frame(spark, [None, "", "12 ...", prose(rng, 20), prose(rng, 20, "stuvwxyz")])
    assert [r[0] for r in new.select(language.language(codes, new.text)["lang"]).collect()] == ["und", "und", "und", "aa", "zz"]


def test_quality_learns_from_every_labelled_text(spark):
    # Only documents with a large hash show what parts the classes; the others are alike. Texts are made up.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    labels = spark.range(10_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("label"))
    mark = F.when(place < 0.5, "same words").when(F.col("label") == 1, "calm river").otherwise("zigzag buzz")
    model = quality.train(labels.select("doc_id", mark.alias("text")), labels, part_rows=4000)
    new = frame(spark, ["zigzag buzz", "calm river"])
    low, high = (r[0] for r in new.orderBy("doc_id").select(quality.quality(model, new.text)).collect())
    assert low < 0.3 < high


def test_archive_records_read_back(spark, tmp_path):
    pages = [(1, "http://a/ b", "<html lang='en'><title>T &amp; x</title><body><p>Hi <b>é</b></p><a href=/q>q</a></body>"), (2, None, None)]
    records = web_archive.derive_records(web_archive.responses(spark.createDataFrame(pages, "page_id long, url string, html string")))
    web_archive.write_records(records, f"{tmp_path}/out")
    found = []
    for file in (tmp_path / "out").glob("part-*"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            assert rest[size : size + 4] == b"\r\n\r\n"
            found.append((head.decode(), rest[:size].decode()))
            data = rest[size + 4 :]
    assert len(found) == 4
    assert ("title: T & x\r\nlanguage: en\r\noutlink: /q\r\n") in [b for h, b in found]
    assert "Hi é\nq" in [b for h, b in found]
    rows = records.collect()
    assert all(f"WARC-Refers-To-Payload-Digest: {r['source_digest']}\r\n" in r["record"] for r in rows)
    assert len({r["record_id"] for r in rows}) == 4 and len({r["refers_to"] for r in rows}) == 2


def test_text_kept_without_end_of_head():
    for end in ("</head>", ""):
        for body in ("<body>", ""):
            page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{end}{body}<p>Hi</p><p>there</p>"
            assert web_archive.plain_text(page) == "Hi\nthere"


def test_pages_of_tags_that_never_end_are_read_in_linear_time():
    for piece in ("<a ", "<p ", "<title>", "<html ", "<a href=x ", "<a href='"):
        page = piece * (1_000_000 // len(piece))
        start = time.process_time()
        web_archive.plain_text(page), web_archive.describe(page)
        assert time.process_time() - start < 5  # 60 KB took 30 s


def test_page_fields_of_odd_tags():
    page = """<html><html lang=de><title>a<b</title><a name=x href=">1">t</a><a <a href = '2'><a href=><a title="3" href=4"""
    assert web_archive.describe(page) == "title: a<b\r\nlanguage: de\r\noutlink: >1\r\noutlink: 2\r\noutlink: 4\r\n"


def test_repeated_vectors_keep_a_row_each(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [1.0, 0.01], "a"), (3, [0.0, 0.0], "a"), (3, [0.0, 0.0], "a"), (4, [1.0, 0.0], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = sorted(tuple(r) for r in near_vectors(vectors).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 0, 3), (4, 0, 4)]
    assert near_vectors(vectors.limit(0)).count() == 0
