"""Long passages that occur more than once in a corpus, found by sorting suffixes.

A byte is repeated if it lies in a string of ``LENGTH`` bytes that also starts anywhere else.
Sorting every suffix of a corpus is out of reach, and most text never repeats, so strings are
first told apart by an anchor: the place, within the string, of the part with the smallest
hash. Equal strings have equal anchors. Neighbouring strings with one anchor form a stretch,
and shuffles by anchor leave three cases: the anchor's part is unique, so nothing repeats;
the whole stretch occurs again, so all of it repeats; or only some of it may. Stretches of
the last kind go, by anchor, to tasks that build suffix arrays over them and compare
neighbours in suffix order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.dart_minhash import _FACTOR, _INVERSE, _powers, mix
from hirelake.llm.suffixes import suffix_array
from hirelake.session import DEFAULT_BROADCAST_BYTES, materialize

LENGTH = 400
PART = 150
#: Stretches with one anchor that are sorted together; larger groups are told apart by shuffling their strings' hashes.
GROUP = 2000
_PACK_BYTES = 1 << 20
_PLACE_BYTES = 56
_STRETCH = "array<struct<part:long,content:long,low:int,high:int>>"


def _prefix(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(_FACTOR, n), dtype=np.uint64)])
    return total, _powers(_INVERSE, n)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of each string of ``length`` bytes in ``data``."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    total, inverse = _prefix(data.astype(np.uint64))
    return mix((total[length:] - total[: len(total) - length]) * inverse[: len(data) - length + 1])


def stretches(data: np.ndarray, length: int, part: int) -> np.ndarray:
    """Rows (part hash, content hash, first, last string start) of the stretches in one text."""
    n = len(data)
    if n < length:
        return np.zeros((0, 4), np.int64)
    total, inverse = _prefix(data.astype(np.uint64))
    code = mix((total[part:] - total[: n + 1 - part]) * inverse[: n - part + 1])
    least = (code >> np.uint64(32) << np.uint64(32)) | np.arange(len(code), dtype=np.uint64)
    width, span = length - part + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: n - length + 1], least[width - span :][: n - length + 1])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.flatnonzero(np.diff(at, prepend=-1))
    high = np.append(low[1:], len(at)) - 1
    shape = ((at[low] - low) * (length + 1) + high - low).astype(np.uint64)
    content = mix((total[high + length] - total[low]) * inverse[low] + mix(shape))
    return np.stack([code[at[low]].view(np.int64), content.view(np.int64), low, high], axis=1)


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether the string at each start occurs at another start of any text."""
    data = np.concatenate([x for t in texts for x in (np.frombuffer(t, np.uint8).astype(np.int64) + 2, [1])])
    first = np.cumsum([0] + [len(t) + 1 for t in texts])
    counts = np.array([max(len(t) - length + 1, 0) for t in texts])
    starts = np.zeros(len(data), bool)
    for at, n in zip(first, counts, strict=False):
        starts[at : at + n] = True
    order = suffix_array(data)
    order = order[starts[order]]
    code = window_hashes(data, length)[order]
    same = code[1:] == code[:-1]
    found = np.zeros(len(data), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return [found[at : at + n] for at, n in zip(first, counts, strict=False)]


def _runs(marks: np.ndarray) -> list[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist(), strict=True))


def _to_texts(places: DataFrame, lists: str) -> DataFrame:
    """``places`` in texts, broadcast if its lists measure little, so that the texts are not shuffled to meet it."""
    held = places.agg(F.sum(F.size(lists) * _PLACE_BYTES + 64)).first()[0] or 0
    return F.broadcast(places) if held <= DEFAULT_BROADCAST_BYTES // 2 else places


def find_repeats(documents: DataFrame, length: int = LENGTH, part: int = PART, group: int = GROUP) -> DataFrame:
    """(doc_id, runs): the starts, from low to high, of repeated strings in each document that has any."""

    @F.pandas_udf(_STRETCH)
    def cut(texts: pd.Series) -> pd.Series:
        names = ("part", "content", "low", "high")
        rows = (stretches(np.frombuffer((t or "").encode("utf-8", "replace"), np.uint8), length, part).tolist() for t in texts)
        return pd.Series([[dict(zip(names, r, strict=True)) for r in x] for x in rows], dtype=object)

    all_ = documents.where(F.octet_length("text") >= length).select("doc_id", F.explode(cut(F.col("text"))).alias("s"))
    all_ = materialize(all_.select("doc_id", "s.*"))
    contents = materialize(
        all_.groupBy("part", "content").agg(F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("doc_id", "low", "high")))
    )
    whole = all_.join(contents.where("n > 1").select("part", "content"), ["part", "content"]).select("doc_id", "low", "high")

    parts = contents.groupBy("part").agg(F.count(F.lit(1)).alias("_texts"), F.min("n").alias("_least")).where("_texts > 1 AND _least = 1")
    open_ = contents.join(parts, "part").select("part", "_texts", "n", "doc_id", "low", "high")
    wanted = materialize(open_.groupBy("doc_id").agg(F.collect_list(F.struct("part", "_texts", "n", "low", "high")).alias("_open")))
    data = documents.select("doc_id", F.col("text").cast("binary").alias("_data")).join(_to_texts(wanted, "_open"), "doc_id")
    strings = materialize(
        data.select("doc_id", "_data", F.explode("_open").alias("o")).select(
            "doc_id", "o.*", F.expr(f"substring(_data, o.low + 1, o.high - o.low + {length})").alias("data")
        )
    )
    packs = max(1, (strings.agg(F.sum(F.octet_length("data"))).first()[0] or 0) // _PACK_BYTES)

    def sort(pack: pd.DataFrame) -> pd.DataFrame:
        marks = repeated_starts(pack["data"].tolist(), length)
        found = [(d, low + a, low + b) for d, low, n, m in zip(pack["doc_id"], pack["low"], pack["n"], marks, strict=True) if n == 1 for a, b in _runs(m)]
        return pd.DataFrame(found, columns=["doc_id", "low", "high"])

    small = strings.where(F.col("_texts") <= group).select("doc_id", "low", "n", "data", F.pmod(F.xxhash64("part"), F.lit(packs)).alias("pack"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sorted_ = small.groupBy("pack").applyInPandas(sort, f"doc_id {id_type}, low int, high int")

    @F.pandas_udf("array<long>")
    def hashes(data: pd.Series) -> pd.Series:
        return pd.Series([window_hashes(np.frombuffer(x, np.uint8), length).view(np.int64) for x in data], dtype=object)

    each = strings.where(F.col("_texts") > group).select("doc_id", "low", "n", F.posexplode(hashes("data")).alias("i", "code"))
    again = each.groupBy("code").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1").select("code")
    at = F.col("low") + F.col("i")
    large = each.where("n = 1").join(again, "code").select("doc_id", at.alias("low"), at.alias("high"))
    return whole.unionByName(sorted_).unionByName(large).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("runs"))


def remove_repeats(documents: DataFrame, length: int = LENGTH, **options) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document: its UTF-8 bytes without the repeated ones.

    Strings are judged on the input, so all copies of a passage go. ``kept`` may end in the
    middle of a character. A null text has no bytes; texts below ``length`` bytes stay whole.
    """
    runs = materialize(find_repeats(documents, length, **options).withColumnRenamed("doc_id", "_id"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(data: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for x, found in zip(data, runs, strict=True):
            parts, at, spans, removed = [], 0, 0, 0
            for r in sorted(found if found is not None else (), key=lambda r: r["low"]):
                if r["low"] > at or not spans:
                    parts.append(x[at : r["low"]])
                    spans, at = spans + 1, r["low"]
                removed += max(r["high"] + length - at, 0)
                at = max(at, r["high"] + length)
            out.append((removed, spans, b"".join(parts) + x[at:] if spans else x))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    data = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_data"))
    return data.join(_to_texts(runs, "runs"), F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", F.octet_length("_data").cast("long").alias("n_bytes"), cut("_data", "runs").alias("_cut")
    ).select("doc_id", "n_bytes", "_cut.*")
