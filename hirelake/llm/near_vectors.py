"""Near-equal vectors: learned binary codes propose pairs, the vectors themselves decide.

Iterative quantisation learns a rotation after which the signs of a vector's components are
balanced bits that lose little of it. Hash tables over groups of these bits bring vectors of
small Hamming distance together, and each pair that meets is compared by cosine once.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.components import connected_components
from hirelake.operators.dealing import BLOCK, deal, local_groups, units
from hirelake.session import materialize

#: So many comparisons in a bucket weigh as much as one more table; low, so that buckets stay small as vectors get more.
COMPARISONS = 32


class Codes(NamedTuple):
    """How vectors of one length are coded: the signs of (x - center) @ turn, and the bits of each table."""

    center: np.ndarray
    turn: np.ndarray
    tables: np.ndarray

    def signs(self, x: np.ndarray) -> np.ndarray:
        return (x - self.center) @ self.turn >= 0


def learn_rotation(x: np.ndarray, bits: int, rounds: int = 40, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(offset, projection) whose signs are the codes: principal axes, turned until they lie close to the signs."""
    center = x.mean(axis=0)
    _, _, axes = np.linalg.svd(x - center, full_matrices=False)
    axes = axes[:bits].T
    z = (x - center) @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(z.shape[1], z.shape[1])))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(z @ turn >= 0, 1.0, -1.0).T @ z)
        turn = (u @ v).T
    return center, axes @ turn


def choose_tables(
    x: np.ndarray, label: np.ndarray, vectors: int, center: np.ndarray, turn: np.ndarray, cosine: float, miss: float = 1e-4, seed: int = 7
) -> np.ndarray:
    """Which bits each table uses, measured on the sampled unit vectors ``x`` and their labels.

    How often a pair at the threshold differs in a bit depends on how the vectors lie around
    their centre: the closer, the wider the angle seen from there. So each sampled vector gets
    neighbours at the threshold, and their codes tell how many tables leave a share of at most
    ``miss`` of such pairs apart. Of all numbers of bits, the one with the least work for
    ``vectors`` vectors is taken; without any bits, all are compared.
    """
    bits, rng = turn.shape[1], np.random.default_rng(seed)
    cosine = min(max(cosine, -1.0), 1.0)
    near, other, draws = np.zeros(bits + 1), np.zeros(bits + 1), 0
    for _ in range(25):
        a, b = rng.integers(len(x), size=(2, 4096))
        side = rng.normal(size=(len(a), bits)) @ turn.T
        side -= (side * x[a]).sum(axis=1, keepdims=True) * x[a]
        side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-300)
        code = (x[a] - center) @ turn >= 0
        beside = (cosine * x[a] + math.sqrt(1 - cosine**2) * side - center) @ turn >= 0
        near += np.bincount((code != beside).sum(axis=1), minlength=bits + 1)
        apart = (code != ((x[b] - center) @ turn >= 0)).sum(axis=1)
        other += np.bincount(apart[(label[a] == label[b]) & (a != b)], minlength=bits + 1)
        draws += len(a)
    tries, best = np.arange(1, 1001), (math.inf, 0, 1)
    for width in range(min(bits, 40) + 1):
        together = np.array([math.comb(bits - k, width) / math.comb(bits, width) for k in range(bits + 1)])
        enough = near / draws @ (1 - together)[:, None] ** tries <= miss
        if enough.any():
            count = int(tries[enough.argmax()])
            best = min(best, (count * (1 + vectors * (other @ together) / draws / COMPARISONS), width, count))
    _, width, count = best
    return np.stack([np.sort(rng.permutation(bits)[:width]) for _ in range(count)])


def _unit(embedding: pd.Series, dims: int) -> np.ndarray:
    x = np.array(embedding.tolist(), np.float64).reshape(-1, dims)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _learn(distinct: DataFrame, dims: int, n: int, cosine: float, sample: int) -> Codes:
    """Codes for the ``n`` vectors of length ``dims``; so few that one step compares them all need no bits."""
    if n <= BLOCK:
        return Codes(np.zeros(dims), np.zeros((dims, 0)), np.zeros((1, 0), int))
    place = F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = distinct.where((F.col("dims") == dims) & (place < sample / n)).select("embedding", F.xxhash64("label")).limit(2 * sample).collect()
    x, label = _unit(pd.Series([r[0] for r in rows] or [[0.0] * dims]), dims), np.array([r[1] for r in rows] or [0])
    center, turn = learn_rotation(x, min(dims, 64))
    return Codes(center, turn, choose_tables(x, label, n, center, turn, cosine))


def _links(side: np.ndarray, codes: np.ndarray, x: np.ndarray, table: int, tables: np.ndarray, cosine: float) -> np.ndarray:
    """Pairs of a unit that are linked and meet in no earlier table; rows of the first side by all rows."""
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    if side.any():  # parts of a divided bucket: only pairs across them
        linked &= side[:, None] != side[None, :]
    a, b = np.nonzero(np.triu(linked))
    for bits in tables[:table]:
        if not len(a):
            break
        apart = (codes[a][:, bits] != codes[b][:, bits]).any(axis=1)
        a, b = a[apart], b[apart]
    return np.stack([a, b])


def near_vectors(vectors: DataFrame, cosine: float = 0.98, sample: int = 20_000) -> DataFrame:
    """(vec_id, n_links, component_id) of every vector in ``vectors`` (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine in double precision is at least
    ``cosine``. ``n_links`` counts the linked vectors, equal ones included; ``component_id`` is
    the smallest vec_id reachable by links. A vector links with nothing if it or its label is
    null, if it is zero, or if it holds a null or non-finite component. Repeated rows are separate
    vectors, each with a row of its own, and an empty table gives no rows. Vectors of different
    lengths never link; those of each length are compared among themselves, with a rotation
    learned from about ``sample`` of them.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    usable = F.col("label").isNotNull() & F.coalesce((size > 0) & (size < float("inf")), F.lit(False))
    valid = vectors.select("vec_id", "label", "embedding").where(usable)
    distinct = materialize(
        valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")).withColumn("dims", F.size("embedding"))
    )
    codes = {dims: _learn(distinct, dims, n, cosine, sample) for dims, n in distinct.groupBy("dims").count().collect()}
    if codes:
        links = _compare(distinct, codes, cosine)
    else:
        links = distinct.select("rep", F.lit(0).cast("long").alias("n"), F.col("rep").alias("low"))
    links = materialize(links)
    groups = connected_components(links.where("rep <> low").select("rep", "low"))
    counted = (
        distinct.join(links.groupBy("rep").agg(F.sum("n").alias("_n")), "rep", "left")
        .join(groups.withColumnRenamed("id", "rep"), "rep", "left")
        .select(
            F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
            (F.coalesce("_n", F.lit(0)) + F.col("copies") - 1).alias("_links"), F.coalesce("component", "rep").alias("_component"),
        )
    )
    # Other vectors are in no group, so they find no match.
    return vectors.select("vec_id", "label", "embedding").join(counted, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("_component", "vec_id").alias("component_id")
    )


def _compare(distinct: DataFrame, codes: dict[int, Codes], cosine: float) -> DataFrame:
    """(rep, n, low): links of each vector in one part of a bucket, copies counted, and the least vector of its group there."""

    @F.pandas_udf("array<long>")
    def values(embedding: pd.Series) -> pd.Series:
        found = np.full(len(embedding), None, object)
        length = embedding.map(len).to_numpy()
        for dims in np.unique(length):
            on = np.flatnonzero(length == dims)
            bits = codes[dims].signs(_unit(embedding.iloc[on], dims))
            held = np.stack([bits[:, t] @ (1 << np.arange(len(t))) for t in codes[dims].tables], axis=1)
            for i, row in zip(on, held, strict=True):
                found[i] = row
        return pd.Series(found, dtype=object)

    rows = distinct.select("label", "dims", "rep", "copies", "embedding", F.posexplode(values("embedding")).alias("t", "value"))
    met = deal(rows, ["label", "dims", "t", "value"], "rep").select("dims", "rep", "copies", "embedding", "t", "unit", "side", "pack")

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        out = []
        for dims, part in pack.sort_values(["unit", "rep"], kind="stable").groupby("dims"):
            x, rep, copies, t, side = _unit(part["embedding"], dims), *(part[c].to_numpy() for c in ("rep", "copies", "t", "side"))
            bits = codes[dims].signs(x)
            for a, b in units(part["unit"].to_numpy()):
                pairs = _links(side[a:b], bits[a:b], x[a:b], t[a], codes[dims].tables, cosine)
                if pairs.size:
                    n = np.bincount(pairs[0], copies[a:b][pairs[1]], b - a) + np.bincount(pairs[1], copies[a:b][pairs[0]], b - a)
                    on = np.flatnonzero(n)
                    low = local_groups(pairs, b - a)
                    out.append(pd.DataFrame({"rep": rep[a:b][on], "n": n[on].astype(np.int64), "low": rep[a:b][low[on]]}))
        return pd.concat(out) if out else pd.DataFrame({"rep": [], "n": [], "low": []}).astype(np.int64)

    return met.groupBy("pack").applyInPandas(compare, "rep long, n long, low long")
