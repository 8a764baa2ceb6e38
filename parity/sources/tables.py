"""Reading the two sides of a migration check.

Either side may be given as an already loaded DataFrame or as a Parquet path;
the target may also be a function of the source (the migration itself), which
lets a team validate a transformation before it is written anywhere.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TableLike = DataFrame | str
TargetLike = DataFrame | str | Callable[[DataFrame], DataFrame]


def load_table(spark: SparkSession, table: TableLike) -> DataFrame:
    """A DataFrame as is, or a Parquet path read with the file's own schema."""
    if isinstance(table, DataFrame):
        return table
    return spark.read.parquet(table)


def load_pair(spark: SparkSession, source: TableLike, target: TargetLike) -> tuple[DataFrame, DataFrame]:
    """The source and target tables; a callable target is applied to the source."""
    src = load_table(spark, source)
    if callable(target) and not isinstance(target, DataFrame):
        tgt = src.transform(target)
    else:
        tgt = load_table(spark, target)
    return src, tgt


@dataclass(frozen=True)
class MigrationFolder:
    """A folder holding the extracts of an account migration as Parquet files.

    ``legacy_accounts`` / ``migrated_accounts`` are the account tables before
    and after migration, and ``legacy_positions`` / ``migrated_positions``
    the position tables.  Each lives at ``<root>/<name>.parquet``.
    """

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def accounts(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return load_pair(spark, self.path("legacy_accounts"), self.path("migrated_accounts"))

    def positions(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return load_pair(spark, self.path("legacy_positions"), self.path("migrated_positions"))
