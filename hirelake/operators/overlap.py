"""Links between groups of similar sets that share a bucket but not its leader.

Comparing every member of a bucket with one leader joins large groups cheaply, but two members
that are alike and unlike the leader stay apart. Buckets that then hold several groups are
compared in full, inside tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.dealing import deal, local_groups, units


def undecided(placed: DataFrame) -> DataFrame:
    """Rows of ``placed`` (bucket, rep, component) in buckets of several components; of buckets with equal members, one."""
    # A sum, unlike an exclusive or, does not cancel out members that a bucket holds twice.
    held = F.sum(F.xxhash64("rep").cast("decimal(20,0)"))
    mixed = (
        placed.groupBy("bucket").agg(F.min("component").alias("_a"), F.max("component").alias("_b"), F.count(F.lit(1)).alias("_n"), held.alias("_held"))
        .where("_a <> _b").groupBy("_n", "_held").agg(F.min("bucket").alias("bucket")).select("bucket")
    )
    return placed.join(mixed, "bucket", "left_semi")


def links_between_groups(members: DataFrame, sets: DataFrame, threshold: float, **further: float) -> DataFrame:
    """(a, b) that join groups of ``members`` (bucket, rep, component) with similar sets in one bucket.

    ``sets`` (rep, units) has an array without repeats for each member; two are similar from
    ``threshold`` Jaccard similarity on. ``further`` names more such columns of ``sets`` that must
    be similar too, each with its own threshold. Members are compared inside tasks, block by block, and only
    links that join groups leave them.
    """
    met = deal(members, ["bucket"], "rep", block=1024, pack=1024).select("rep", "component", "unit", "side", "pack").join(sets, "rep")

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        pack = pack.sort_values(["unit", "rep"], kind="stable")
        rep, component = pack["rep"].to_numpy(), pack["component"].to_numpy()
        out = []
        for a, b in units(pack["unit"].to_numpy()):
            linked = component[a:b, None] != component[None, a:b]
            for column, least in {"units": threshold, **further}.items():
                held = pack[column].to_numpy()[a:b]
                shared, size = shared_units(held), np.array([len(x) for x in held])
                linked &= shared >= least * (size[:, None] + size[None, :] - shared)
            pairs = np.stack(np.nonzero(np.triu(linked)))
            low = local_groups(pairs, b - a)
            out += [(x, y) for x, y in zip(rep[a:b], rep[a:b][low], strict=True) if x != y]
        return pd.DataFrame(out, columns=["a", "b"])

    kind = members.schema["rep"].dataType.simpleString()
    return met.groupBy("pack").applyInPandas(compare, f"a {kind}, b {kind}").distinct()


def shared_units(sets: np.ndarray) -> np.ndarray:
    """Number of common values of each two of the given arrays, each without repeats."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[value] > 1
    column = np.cumsum(count > 1) - 1
    owner, value = owner[common], column[value[common]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        a, b = np.searchsorted(value, [first, first + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], value[a:b] - first] = 1
        total += held @ held.T
    return total
