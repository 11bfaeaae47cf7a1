"""Weighted samples of adverts for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import broadcast_if_small, materialize

_ADVERT = ["role", "id", "company_name"]


def draw_time(weight: Column, seed: Column | int, *names: str) -> Column:
    """When a row is drawn if each waits an exponential time with its weight as the rate.

    Taking the first k of these is drawing k rows one after another without putting back, each
    draw by weight. The time depends on the seed and the named values alone.
    """
    seed = F.lit(seed) if isinstance(seed, int) else seed
    cells = [x for c in names for x in (F.col(c).isNull(), F.col(c))]
    place = F.shiftrightunsigned(F.xxhash64(seed.cast("long"), *cells), 11)
    return -F.log((place + 0.5) / F.lit(float(1 << 53))) / weight


def weighted_adverts(stg: DataFrame) -> DataFrame:
    """Each different (role, id, company_name) with 1 / the adverts its company has in that role."""
    adverts = materialize(stg.select(*_ADVERT).distinct())
    sizes = materialize(adverts.groupBy(F.col("role").alias("_role"), F.col("company_name").alias("_company")).agg(F.count(F.lit(1)).alias("_n")))
    same = F.col("role").eqNullSafe(F.col("_role")) & F.col("company_name").eqNullSafe(F.col("_company"))
    return adverts.join(broadcast_if_small(sizes), same).select(*_ADVERT, (1 / F.col("_n")).alias("weight"))


def review_sample(stg: DataFrame, size: int = 50, seed: int = 42) -> DataFrame:
    """``size`` adverts of each role, or all if there are fewer, drawn so that each company counts alike.

    A task sends on ``size`` adverts a role at most. The same rows and seed give the same sample
    in any order; repeated rows change nothing.
    """
    first = Window.partitionBy("role").orderBy(draw_time(F.col("weight"), seed, *_ADVERT), *_ADVERT)
    return weighted_adverts(stg).withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= size).drop("_rank")
