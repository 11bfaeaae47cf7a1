"""Connected components of an edge list, as grouped aggregations over stars.

Each round runs a large-star and a small-star step: every node's neighbours are re-linked
to the smallest neighbour. The number of rounds grows with the logarithm of the longest
chain, no step gathers a component in one task, and rounds go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in ``edges``: the smallest id it can reach.

    The first two columns of ``edges`` are the linked ids. Null ids and self-links are
    ignored, repeated links count once, and an empty edge list gives an empty result.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = materialize(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, state = None, _state(links)
    while state != before:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.unionByName(low.withColumnRenamed("m", "v")).distinct())
        before, state = state, _state(links)
    roots = links.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
