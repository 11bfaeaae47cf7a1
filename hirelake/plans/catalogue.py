"""A catalogue of tables: every column with its type, how filled and how varied it is."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def describe_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(object, position, column_name, data_type, row_count, null_count, distinct_count) of all columns of ``tables``.

    Counts are exact. Values are counted by their digest, so a column of long texts moves 32
    bytes for each different text of a task, and all columns are counted in one go. Columns of
    empty tables have a row as well.
    """
    columns = [(name, i, c, kind) for name, df in tables.items() for i, (c, kind) in enumerate(df.dtypes, 1)]
    listed = spark.createDataFrame(columns, "object string, position int, column_name string, data_type string")

    def values(name: str, df: DataFrame) -> DataFrame:
        digest = lambda c: F.unhex(F.sha2(F.col(f"`{c}`").cast("string").cast("binary"), 256))
        return df.select(F.lit(name).alias("object"), F.posexplode(F.array(*(digest(c) for c in df.columns))).alias("_at", "_value"))

    found = reduce(DataFrame.unionByName, (values(name, df) for name, df in tables.items()))
    counts = (
        found.groupBy("object", "_at", "_value").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("object", (F.col("_at") + 1).alias("position"))
        .agg(F.sum("_n").alias("rows"), F.sum(F.when(F.col("_value").isNull(), F.col("_n"))).alias("nulls"), F.count("_value").alias("values"))
    )
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    return listed.join(counts, ["object", "position"], "left").select(
        "object", "position", "column_name", "data_type", count("rows", "row_count"), count("nulls", "null_count"), count("values", "distinct_count")
    )
