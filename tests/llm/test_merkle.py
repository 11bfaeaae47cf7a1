"""The digest tree against one built by hand, for trees of one node to several blocks."""

from __future__ import annotations

from hashlib import sha256

import pytest

from hirelake.llm import merkle


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def up(nodes, at):
    """(top, siblings of node ``at`` on the way) of one tree."""
    siblings = []
    while len(nodes) > 1:
        first = at // 8 * 8
        siblings += [d for i, d in enumerate(nodes[first : first + 8], first) if i != at]
        nodes, at = [H(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


def by_hand(rows):
    """{key: (leaf, subroot, root, proof, folded root)} of rows (group, key, leaf, received) with different keys."""
    groups = {}
    for g, k, leaf, received in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        groups.setdefault(g, []).append((k, leaf, received))
    leaves = [[r[1] for r in v] for v in groups.values()]
    tops = [up(x, 0)[0] for x in leaves]
    out = {}
    for g, members in enumerate(groups.values()):
        for i, (key, leaf, received) in enumerate(members):
            _, inner = up(leaves[g], i)
            root, outer = up(tops, g)
            changed = up([*leaves[g][:i], received, *leaves[g][i + 1 :]], 0)[0]
            out[key] = (leaf, tops[g], root, H(*inner, *outer), up([*tops[:g], changed, *tops[g + 1 :]], 0)[0])
    return out


@pytest.mark.parametrize("depth", [1, 4])
def test_tree_equals_one_built_by_hand(spark, depth):
    sizes = {None: 1, "": 8, "a": 9, "b": 65, "é": 150, **{f"g{i}": 2 for i in range(6)}}
    rows, key = [], 0
    for group, n in sizes.items():
        for _ in range(n):
            key += 1
            leaf = H(str(key))
            rows.append((group, key * 7919 % 1009, leaf, leaf if key % 3 else H("other", str(key))))
    want = by_hand(rows)
    frame = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, received string")
    got = merkle.fold(frame, "lang", "doc_id", depth=depth).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == want and len(got) == len(rows)
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got) and 0 < sum(r["verified"] for r in got) < len(rows)


def test_repeated_null_and_missing_rows(spark):
    leaf = H("x")
    rows = [(None, None, leaf, leaf), ("a", "k", leaf, leaf), ("a", "k", leaf, leaf), ("a", "k", leaf, H("y"))]
    frame = spark.createDataFrame(rows, "lang string, doc_id string, leaf string, received string")
    got = merkle.fold(frame, "lang", "doc_id").collect()
    assert sorted((r["doc_id"] or "", r["verified"]) for r in got) == [("", True), ("k", False), ("k", True), ("k", True)]
    assert len({r["root"] for r in got}) == 1
    assert merkle.fold(frame.limit(0), "lang", "doc_id").count() == 0


def test_leaf_tells_null_from_text_and_where_values_end(spark):
    rows = [(1, None, "-"), (1, "-", None), (1, "é", ""), (1, "", "é"), (1, "a1:b", "c"), (1, "a", "b1:c")]
    frame = spark.createDataFrame(rows, "n long, a string, b string")
    got = [r[0] for r in frame.select(merkle.leaf("n", "a", "b")).collect()]
    assert got[0] == H("1:1", "-", "1:-") and got[2] == H("1:1", "2:é", "0:") and len(set(got)) == len(rows)
