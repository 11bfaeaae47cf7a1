"""Token files against the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirelake.llm import token_files

ODD = [None, "", " ", "\n\n", "a\x01b \x01 c", "é à  don't, it's", "<|endoftext|> x<|endoftext|>y", "́a é", "ΑΣ ΑΣ. ΣΑ", "x" * 5000, "\x1c \x85  z"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_any_range_of_packed_ids_reads_back(tmp_path):
    rng = np.random.default_rng(2)
    ids = np.concatenate([rng.integers(0, 300, 3000), rng.integers(0, 1 << 32, 500), np.zeros(700, int), [255, 256, 65535, 65536]]).astype(np.uint32)
    cuts = [ids[:0], ids[:10], ids[10:4000], ids[4000:]]
    assert token_files.write_file(f"{tmp_path}/new/x.bin", [None, "é", 3, 4], [x.tobytes() for x in cuts]) == len(ids)
    with token_files.TokenFile(f"{tmp_path}/new/x.bin") as file:
        assert file.keys == [None, "é", 3, 4] and all((file.document(i) == x).all() for i, x in enumerate(cuts))
        assert [int(file.ids(i, i + 1)[0]) for i in range(0, len(ids), 7)] == ids[::7].tolist()
        for a, b in rng.integers(0, len(ids) + 1, (200, 2)):
            assert (file.ids(a, b) == ids[a:b]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_read_back_in_order(spark, tmp_path, name):
    rng = random.Random(3)
    texts = ODD + [" ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 400))) for _ in range(80)]
    rows = [(i * 37 % 101, t) for i, t in enumerate(texts)]
    index = token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), path(name), file_tokens=3000)
    tokenizer, want, start = Tokenizer.from_file(path(name)), [], 0
    for key, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert index.count() > 3
    assert sorted(map(tuple, token_files.checksums(index).collect())) == want
    assert sum(len(r["ids"]) for r in token_files.read_documents(index).collect()) == start


def test_many_different_words_take_few_steps(monkeypatch):
    rng, steps = random.Random(5), []
    word = lambda: rng.choice([str, str.capitalize, str.upper])("".join(rng.choices("abcdefghijklmnoß", k=7))) + rng.choice(["", "", ",", ".", "?!", "'s"])
    texts = [*("" if t is None else t for t in ODD), *(" ".join(word() for _ in range(500)) for _ in range(40))]
    encoder = token_files.Encoder(path("word_bpe_49k.json"), 1)
    sys.setprofile(lambda frame, event, _: steps.append(event))
    try:
        got = encoder.encode(pa.array(texts))
    finally:
        sys.setprofile(None)
    want = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert [np.frombuffer(x, np.uint32).tolist() for x in got] == want
    assert len(steps) < 20_000  # less than one for each word
    monkeypatch.setattr(token_files, "WORD_BYTES", 0)  # forgets all words before each call
    assert encoder.encode(pa.array(texts[::-1])) == got[::-1]


def test_repeated_null_and_missing_documents(spark, tmp_path):
    rows = spark.createDataFrame([(None, "b"), ("k", "a"), ("k", "a"), ("k", None)], "doc_id string, text string")
    got = token_files.checksums(token_files.write_tokens(rows, str(tmp_path), path("word_bpe_49k.json")), "string").orderBy("start").collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(None, 0, 2), ("k", 2, 1), ("k", 3, 2), ("k", 5, 2)]
    assert token_files.checksums(token_files.write_tokens(rows.limit(0), str(tmp_path), path("word_bpe_49k.json"))).count() == 0
