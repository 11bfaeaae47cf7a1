"""A table store over the session catalog with write-check-swap replacement.

Every table version is written to a new folder under the store's root, read back and
checked, and only then does the catalog table point at it (``CREATE TABLE ... LOCATION``
the first time, ``ALTER TABLE ... SET LOCATION`` after that). A failed write or check
leaves the table on its previous version, so readers never see a truncated or partial
table. Swapping several tables is a short series of catalog updates, not one transaction;
``swap_all`` is called only after every version of a refresh is written and checked.

Old versions are kept: they belong to earlier runs, and pruning them is left to the
storage's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class CheckFailed(RuntimeError):
    """A written table version failed its check and was not swapped in."""


@dataclass
class Version:
    schema: str
    name: str
    path: str
    columns: T.StructType
    data: DataFrame


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class TableStore:
    """Tables ``<prefix><schema>.<name>`` stored as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def qualified(self, schema: str, name: str) -> str:
        return f"`{self.prefix}{schema}`.`{name}`"

    def ensure_schema(self, schema: str) -> None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.prefix}{schema}` LOCATION '{self.root}/{schema}'")

    def exists(self, schema: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.prefix}{schema}.{name}")

    def ensure_table(self, schema: str, name: str, columns: T.StructType) -> None:
        """Create the table on an empty first version if it does not exist yet."""
        if self.exists(schema, name):
            return
        self.ensure_schema(schema)
        empty = self.spark.createDataFrame([], columns)
        path = self._new_path(schema, name)
        empty.write.parquet(path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(schema, name)} ({_ddl(columns)}) USING parquet LOCATION '{path}'"
        )

    def _new_path(self, schema: str, name: str) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/{schema}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    def write_version(
        self, schema: str, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> Version:
        """Write ``df`` as a new version, read it back and run ``check`` on it (which raises on failure)."""
        path = self._new_path(schema, name)
        df.write.mode("errorifexists").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        if check is not None:
            check(stored)
        return Version(schema, name, path, df.schema, stored)

    def swap(self, version: Version) -> DataFrame:
        """Point the catalog table at ``version``; return the stored rows."""
        self.ensure_schema(version.schema)
        table = self.qualified(version.schema, version.name)
        known = self.exists(version.schema, version.name)
        if known and self.table(version.schema, version.name).dtypes != version.data.dtypes:
            self.spark.sql(f"DROP TABLE {table}")  # the entry only: versions lie in folders of their own
            known = False
        if known:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{version.path}'")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:
            self.spark.sql(
                f"CREATE TABLE {table} ({_ddl(version.columns)}) USING parquet LOCATION '{version.path}'"
            )
        return version.data

    def swap_all(self, versions: list[Version]) -> None:
        for v in versions:
            self.swap(v)

    def replace(
        self, schema: str, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Write, check, then swap one table."""
        return self.swap(self.write_version(schema, name, df, check))

    def publish_view(self, schema: str, name: str, sql: str) -> DataFrame:
        """Create or replace a stored view ``schema.name`` defined by ``sql`` over stored tables."""
        self.ensure_schema(schema)
        view = self.qualified(schema, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")
        return self.spark.table(f"{self.prefix}{schema}.{name}")

    def table(self, schema: str, name: str) -> DataFrame:
        return self.spark.table(f"{self.prefix}{schema}.{name}")
