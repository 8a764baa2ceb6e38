"""Verdicts that are saved after a run, so that the next one judges only keys with new target rows.

A saved table holds one slim row per key: its verdict and a fingerprint of its
source row.  It is bucketed by key, so a later run shuffles only its own new
rows, compares them with the saved fingerprints, and leaves both full tables
unread.

A key is judged on its latest target rows, by a column that orders deliveries:

* ``missing``: only the source has it;
* ``extra``: only the target has it;
* ``conflict``: its latest target rows differ from each other;
* ``mismatch``: they differ from the source row;
* ``ok``: they equal it.

Rows are equal when all shared columns match as in
:func:`parity.operators.content.row_mismatches`; a repeated source row counts
as a difference of its own.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.types import named
from parity.operators.content import ContentCheck
from parity.operators.estimate import fingerprint
from parity.operators.keys import KeyLike, all_not_null, key_columns, key_exprs, key_types

VERDICT, SOURCE, TARGET = "verdict", "__source_print", "__target_print"


@dataclass(frozen=True)
class Comparison:
    """What is compared between two tables, so that later runs judge by the same columns and types."""

    key: tuple[str, ...]
    key_types: dict[str, T.DataType]
    content: ContentCheck
    order: str

    @classmethod
    def of(cls, source: DataFrame, target: DataFrame, key: KeyLike, order: str) -> Comparison:
        return cls(tuple(key_columns(key)), key_types(key, source, target), ContentCheck.of(source, target, key), order)

    def _by_key(self, table: DataFrame) -> GroupedData:
        keyed = table.filter(all_not_null(self.key))
        return keyed.groupBy(*key_exprs(keyed, list(self.key), self.key_types))

    def source_prints(self, source: DataFrame) -> DataFrame:
        """Each key's fingerprint; NULL, which equals nothing, where its rows differ."""
        print_ = fingerprint(self.content, "source")
        one = F.when(F.min(print_) == F.max(print_), F.min(print_))
        return self._by_key(source).agg(F.struct(one.alias("print")).alias(SOURCE))

    def target_prints(self, target: DataFrame) -> DataFrame:
        """The fingerprint of each key's latest rows; NULL where they differ from each other.

        One aggregation, combined on the map side, finds both the largest and
        (through its complement) the smallest fingerprint of the latest rows.
        """
        order, print_ = F.col(self.order), fingerprint(self.content, "target")
        ends = self._by_key(target).agg(
            F.max(F.struct(order.alias("at"), print_.alias("print"))).alias("high"),
            F.max(F.struct(order.alias("at"), F.bitwise_not(print_).alias("print"))).alias("low"),
        )
        same = F.when(F.col("high.print") == F.bitwise_not(F.col("low.print")), F.col("high.print"))
        return ends.select(*named(self.key), F.struct(same.alias("print")).alias(TARGET))


def _verdict() -> Column:
    source, target = F.col(SOURCE), F.col(TARGET)
    return (
        F.when(target.isNull() & source.isNull(), F.lit(None))
        .when(target.isNull(), F.lit("missing"))
        .when(source.isNull(), F.lit("extra"))
        .when(target["print"].isNull(), F.lit("conflict"))
        .when(target["print"].eqNullSafe(source["print"]), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )


@dataclass(frozen=True)
class SavedVerdicts:
    """A saved table of verdicts at ``path``, bucketed by key into ``n_buckets``."""

    comparison: Comparison
    path: str
    n_buckets: int

    @classmethod
    def save(cls, rows: DataFrame, comparison: Comparison, folder: str, n_buckets: int) -> SavedVerdicts:
        """Write the rows of :func:`judge_all` to a new folder inside ``folder``."""
        saved = cls(comparison, os.path.join(folder, f"verdicts-{uuid.uuid4().hex}"), n_buckets)
        columns = saved.table(rows.sparkSession).columns
        # One task for each bucket, so that a bucket is one file.
        rows.select(*named(columns)).repartition(n_buckets, *named(comparison.key)).write.insertInto(saved._name)
        return saved

    @property
    def _name(self) -> str:
        return os.path.basename(self.path).replace("-", "_")

    def table(self, spark: SparkSession) -> DataFrame:
        """Every key's verdict as of this run, also where another session saved it."""
        keys = ", ".join(f"`{c}`" for c in self.comparison.key)
        types = ", ".join(f"`{c}` {t.simpleString()}" for c, t in self.comparison.key_types.items())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({types}, {VERDICT} string, {SOURCE} struct<print: bigint>) "
            f"USING parquet CLUSTERED BY ({keys}) INTO {self.n_buckets} BUCKETS LOCATION '{self.path}'"
        )
        return spark.table(self._name)

    def recheck(self, arrived: DataFrame) -> DataFrame:
        """``verdict_before`` and ``verdict_now`` of every key among the target rows that arrived since.

        ``arrived`` must hold all rows later than those of the saved run.
        Rows with a NULL key are left out.
        """
        changed = self.comparison.target_prints(arrived)
        saved = self.table(arrived.sparkSession).withColumnRenamed(VERDICT, "verdict_before")
        return changed.hint("shuffle_merge").join(saved, list(self.comparison.key), "left").select(
            *named(self.comparison.key), "verdict_before", _verdict().alias("verdict_now"), SOURCE
        )

    def updated(self, rechecked: DataFrame) -> SavedVerdicts:
        """The verdicts after the rows of :meth:`recheck`, saved beside the old ones for the next run."""
        key = list(self.comparison.key)
        now = rechecked.select(*named(key), "verdict_now", F.col(SOURCE).alias("__now"), F.lit(True).alias("__changed"))
        both = self.table(rechecked.sparkSession).hint("shuffle_merge").join(now, key, "full")
        newer = F.col("__changed").isNotNull()
        rows = both.select(
            *named(key),
            F.when(newer, F.col("verdict_now")).otherwise(F.col(VERDICT)).alias(VERDICT),
            F.when(newer, F.col("__now")).otherwise(F.col(SOURCE)).alias(SOURCE),
        )
        return self.save(rows, self.comparison, os.path.dirname(self.path), self.n_buckets)


def judge_all(source: DataFrame, target: DataFrame, comparison: Comparison) -> DataFrame:
    """Every non-NULL key of either table with its verdict, from the full tables."""
    both = comparison.source_prints(source).join(comparison.target_prints(target), list(comparison.key), "full")
    return both.select(*named(comparison.key), _verdict().alias(VERDICT), SOURCE)
