"""A tree of digests over a dataset, and what a changed row would do to its root.

Each row is a leaf. Within a group, every eight consecutive nodes become one parent, level by
level, until one is left; the groups' tops form a tree of the same kind. A parent is the sha256
of its children's digests one after another, and keeps a copy of the hash state before each
child. To fold a replaced child in, the copy before it is resumed with the new digest and the
siblings to its right; those to its left are never hashed again.

Trees are built in blocks of complete subtrees, each a bounded group for one task. Blocks' tops
are nodes of the next pass, so the number of passes grows with the logarithm of the rows.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.surrogate import number_in_order
from hirelake.session import broadcast_if_small, materialize

BRANCH = 8
#: Levels that one task builds: blocks of 4,096 nodes.
DEPTH = 4
_NODE = "tree long, place long, size long, digest string"
_PATH = "path array<struct<left:string,right:string>>"


def leaf(*columns: str | Column) -> Column:
    """Digest of a row's values: ``-`` for null, otherwise the length in bytes, a colon and the value as text."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def parent(children: list[str]) -> tuple[str, list]:
    """(digest, hash state before each child) of a node."""
    state, before = sha256(), []
    for child in children:
        before.append(state.copy())
        state.update(child.encode())
    return state.hexdigest(), before


def resume(before, child: str, right: bytes) -> str:
    """The parent's digest with ``child`` in the place that the state ``before`` leads up to."""
    state = before.copy()
    state.update(child.encode())
    state.update(right)
    return state.hexdigest()


def _levels(size: int, branch: int, depth: int) -> int:
    """Levels from the nodes of a tree of ``size`` to the top of their block."""
    n = 0
    while size > 1 and n < depth:
        size, n = -(-size // branch), n + 1
    return n


def climb(digests: list[str], levels: int, branch: int) -> tuple[str, list[list[tuple]]]:
    """(top, steps) of a block: for each level and node, the state before it and its siblings to the left and right."""
    steps = []
    for _ in range(levels):
        level, tops = [], []
        for i in range(0, len(digests), branch):
            run = digests[i : i + branch]
            top, before = parent(run)
            tops.append(top)
            level += [(state, "".join(run[:j]), "".join(run[j + 1 :])) for j, state in enumerate(before)]
        steps.append(level)
        digests = tops
    return digests[0], steps


def _paths(nodes: DataFrame, branch: int, depth: int) -> DataFrame:
    """(tree, place, path, root) of ``nodes`` (tree, place, size, digest): siblings on the way to the root of each tree."""
    block = branch**depth
    blocks = nodes.withColumn("block", F.floor(F.col("place") / block))
    above = _above(blocks, branch, depth)

    def extend(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        _, steps = climb(nodes["digest"].tolist(), _levels(int(nodes["size"].iloc[0]), branch, depth), branch)
        rest = [(s["left"], s["right"]) for s in above["path"].iloc[0]]
        paths = [[level[i // branch**k][1:] for k, level in enumerate(steps)] + rest for i in range(len(nodes))]
        names = ("left", "right")
        paths = [[dict(zip(names, step, strict=True)) for step in path] for path in paths]
        return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "path": paths, "root": above["root"].iloc[0]})

    return materialize(blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInPandas(extend, f"tree long, place long, {_PATH}, root string"))


def _above(blocks: DataFrame, branch: int, depth: int) -> DataFrame:
    """(tree, place, path, root) of the tops of ``blocks``, whose rows also have a block number."""

    def top(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        first = nodes.iloc[0]
        digest, _ = climb(nodes["digest"].tolist(), _levels(int(first["size"]), branch, depth), branch)
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "size": [-(-first["size"] // branch**depth)], "digest": [digest]})

    tops = materialize(blocks.select("tree", "block", "place", "size", "digest").groupBy("tree", "block").applyInPandas(top, _NODE))
    if tops.where("size > 1").head(1):
        return _paths(tops, branch, depth)
    return tops.select("tree", "place", F.array().cast(_PATH.removeprefix("path ")).alias("path"), F.col("digest").alias("root"))


def fold(rows: DataFrame, group: str, key: str, branch: int = BRANCH, depth: int = DEPTH) -> DataFrame:
    """Build the tree over ``rows`` and fold each received row into it.

    ``rows`` has the columns ``group`` and ``key``, ``leaf`` (the digest on record) and
    ``received`` (the digest of the row as it came back). Groups follow each other by value,
    null first, and rows within a group by key, null first; repeated keys are rows of their own,
    ordered by their digests. Returns for each row the key, leaf, subroot (the top of its
    group), root, proof_sha256 (the digest of all siblings on the way to the root, left to
    right, level by level), folded_root (the root with the received row in place of the row on
    record) and verified, whether both roots are equal. An empty table has no root and gives no
    rows. ``key`` is an integer or text.
    """
    kind = rows.schema[key].dataType.simpleString()
    known = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), "leaf", "received")
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf").asc(), F.col("received").asc()]
    known = materialize(number_in_order(known, order, "n", "").withColumn("n", F.col("n").cast("long")))
    groups = known.groupBy("group").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = materialize(number_in_order(groups, [F.col("group").asc_nulls_first()], "tree", ""))
    trees = groups.select(F.col("group").alias("_group"), "first", "size", (F.col("tree").cast("long") - 1).alias("tree"))
    leaves = known.join(broadcast_if_small(trees), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("n") - F.col("first")).alias("place"), "size", F.col("leaf").alias("digest"), "received", F.col("key").cast("string").alias("key")
    )
    blocks = leaves.withColumn("block", F.floor(F.col("place") / branch**depth))
    above = _above(blocks, branch, depth)

    tops = above.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).alias("size"), F.col("root").alias("digest"))
    last = _paths(tops, branch, depth).select(F.col("place").alias("tree"), F.col("path").alias("_rest"), F.col("root").alias("_root"))
    above = above.join(broadcast_if_small(last), "tree").select("tree", "place", F.concat("path", "_rest").alias("path"), F.col("root").alias("subroot"), F.col("_root").alias("root"))

    def check(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        _, steps = climb(nodes["digest"].tolist(), _levels(int(nodes["size"].iloc[0]), branch, depth), branch)
        inner = [[(state, right.encode(), (left + right).encode()) for state, left, right in level] for level in steps]
        outer = [(sha256(s["left"].encode()), s["right"].encode()) for s in above["path"].iloc[0]]
        others = "".join(s["left"] + s["right"] for s in above["path"].iloc[0]).encode()
        proofs, roots = [], []
        for i, digest in enumerate(nodes["received"]):
            proof = sha256()
            for level in inner:
                before, right, siblings = level[i]
                digest, i = resume(before, digest, right), i // branch
                proof.update(siblings)
            for before, right in outer:
                digest = resume(before, digest, right)
            proof.update(others)
            proofs.append(proof.hexdigest())
            roots.append(digest)
        subroot, root = above["subroot"].iloc[0], above["root"].iloc[0]
        return pd.DataFrame({"key": nodes["key"], "leaf": nodes["digest"], "subroot": subroot, "root": root, "proof_sha256": proofs, "folded_root": roots})

    schema = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInPandas(check, schema)
    return found.select(F.col("key").cast(kind).alias(key), *found.columns[1:], (F.col("folded_root") == F.col("root")).alias("verified"))
