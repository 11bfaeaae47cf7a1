"""Gap-free ordered surrogate keys that scale with the number of members.

``row_number() OVER (ORDER BY ...)`` without a partition runs in one task. For members
that grow with the data (company names) that task becomes the bottleneck, so the numbering
here is the distributed form of ``zipWithIndex`` written with DataFrame operations:

1. range-partition the members on the sort key and sort within each partition, so
   partition ``p`` holds one contiguous run of the global order;
2. a row's position inside its partition is ``monotonically_increasing_id()`` minus the
   partition's base (Spark puts the partition index in the upper 31 bits);
3. the sizes of the partitions (one row per partition) give each partition's offset, and
   that tiny table is broadcast back.

The broadcast is bounded by the partition count, not by the data. Members must be
distinct on the ordering columns so that the order, and therefore every key, is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import materialize

_PARTITION_BASE = 1 << 33


def number_in_order(
    df: DataFrame,
    order: Sequence[Column],
    key_col: str,
    prefix: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = ``prefix`` + the 1-based position of each row in ``order``.

    ``order`` holds sort expressions (e.g. ``F.col('city').asc_nulls_last()``); strings are
    compared by UTF-8 bytes. The key comes first in the output, followed by ``df``'s columns.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = df.columns
    # Stored once: a second range partitioning could draw other bounds and so other positions.
    ranged = materialize(
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.col("_part").cast("long") * F.lit(_PARTITION_BASE))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    number = F.col("_offset") + F.col("_pos") + F.lit(1)
    return ranged.join(F.broadcast(offsets), "_part").select(
        F.concat(F.lit(prefix), number.cast("string")).alias(key_col), *cols
    )
