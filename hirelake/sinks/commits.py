"""Tables that change together: readers see all of them as one commit left them.

New data is written to folders of its own. A commit is then a single small file that lists the
folders of every table, and appears at once, by one rename. Until it does, readers get the last
commit, so a job that fails between any two writes leaves the old tables readable. Large tables
are split into parts by a hash of their key; a change rewrites only the parts it touches and the
commit takes the others over. One job at a time may commit to a set.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.session import broadcast_if_small

PART = "_part"
_LOG = "commit long, name string, columns string, parts int, part int, path string"


def part_of(key: str | Column, parts: int) -> Column:
    """The part that holds the rows with ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


@dataclass
class Table:
    """The folders of one table, by part; parts without rows have none.

    A table keeps the number of parts it began with. One without a key has a folder for each write.
    """

    columns: T.StructType
    paths: dict[int, str]
    parts: int = 1


class Snapshot:
    """The tables of one commit."""

    def __init__(self, spark: SparkSession, number: int, tables: dict[str, Table]):
        self.spark, self.number, self.tables = spark, number, tables

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, parts: list[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts."""
        table = self.tables[name]
        paths = [p for k, p in table.paths.items() if parts is None or k in parts]
        return self.spark.read.schema(table.columns).parquet(*paths) if paths else self.spark.createDataFrame([], table.columns)


class TableSet:
    """The tables under ``root`` and the log of their commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def snapshot(self) -> Snapshot:
        """The newest commit; without one, a set without tables."""
        log = self.spark.read.schema(_LOG)
        try:
            log = log.parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Snapshot(self.spark, 0, {})
        newest = log.agg(F.max("commit")).first()[0] or 0
        tables: dict[str, Table] = {}
        for row in log.where(F.col("commit") == newest).collect():  # one row for each table and part
            table = tables.setdefault(row["name"], Table(T.StructType.fromJson(json.loads(row["columns"])), {}, row["parts"]))
            if row["path"] is not None:
                table.paths[row["part"]] = row["path"]
        return Snapshot(self.spark, newest, tables)

    def write(self, name: str, rows: DataFrame, key: str | None = None, parts: int = 1, kept: DataFrame | None = None) -> Table:
        """Write ``rows`` to a new folder, split into ``parts`` if there is a ``key``; nothing refers to it yet.

        ``kept`` are further rows, read from such parts. They are written from where they are read.
        """
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if key is None or parts == 1:
            (rows if kept is None else kept.unionByName(rows)).write.parquet(path)
            return Table(rows.schema, {0: path})
        split = rows.withColumn(PART, part_of(key, parts))
        moved = split.hint("rebalance", PART)  # splits large parts, joins small ones
        if kept is not None:
            moved = kept.withColumn(PART, part_of(key, parts)).unionByName(moved)
        moved.write.partitionBy(PART).parquet(path)
        found = self.spark.read.schema(split.schema).parquet(path).select(PART).distinct().collect()  # one row a part
        return Table(rows.schema, {r[0]: f"{path}/{PART}={r[0]}" for r in found}, parts)

    def replace_keys(self, name: str, before: Snapshot, rows: DataFrame, key: str) -> Table:
        """Write ``rows`` in place of the stored rows with the same keys; parts without such keys stay as they are.

        ``rows`` is read several times, so it should be stored.
        """
        old = before.tables[name]
        touched = [0] if old.parts == 1 else [r[0] for r in rows.select(part_of(key, old.parts)).distinct().collect()]
        replaced = broadcast_if_small(rows.select(key).distinct())
        kept = before.read(name, touched).join(replaced, key, "left_anti").select(*old.columns.names)
        new = self.write(name, rows.select(*old.columns.names), key, old.parts, kept)
        return Table(old.columns, {k: p for k, p in old.paths.items() if k not in touched} | new.paths, old.parts)

    def commit(self, before: Snapshot, changed: dict[str, Table]) -> Snapshot:
        """Make the written tables current, all at once; other tables of ``before`` stay."""
        tables = before.tables | changed
        rows = [
            (before.number + 1, name, table.columns.json(), table.parts, part, path)
            for name, table in tables.items()
            for part, path in (table.paths or {0: None}).items()
        ]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return Snapshot(self.spark, before.number + 1, tables)
