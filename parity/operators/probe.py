"""Trying rule expressions on a small sample before paying for the full run.

A bad expression (a misspelt field, a type clash) is found in seconds on a
hundred paired rows instead of after an hour-long job.  Each check is an SQL
expression over the structs ``source`` and ``target`` of a paired row; each
is evaluated in full over the sample (aggregated, so it cannot be pruned
away) in its own job, so one failing check does not stop the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from parity.functions.collections import has_items
from parity.functions.normalize import canonical_json
from parity.operators.keys import KeyLike, key_columns
from parity.operators.pairs import smallest_keys


@dataclass(frozen=True)
class ProbeCheck:
    """A named expression over the structs ``source`` and ``target``, as a column or as SQL text."""

    name: str
    expression: Column | str


def income_rule_checks(source: T.StructType, target: T.StructType) -> list[ProbeCheck]:
    """What the income-to-assets rule evaluates, plus a field that income records may lack."""
    held, income, assets = F.col("source.assets"), F.col("source.INCOME"), F.col("target.assets")
    income_type = source["INCOME"].dataType
    reported = F.filter(income, lambda record: record["ASSETS_AMOUNT"].isNotNull())
    return [
        ProbeCheck("case1b", ~has_items(assets)),
        ProbeCheck("case2", canonical_json(held, source["assets"].dataType) == canonical_json(assets, target["assets"].dataType)),
        ProbeCheck("case1a", canonical_json(reported, income_type)),
        ProbeCheck("missing_field", F.filter(income, lambda record: record["INCOME_TYPE"].isNotNull())),
    ]


def probe_sample(source: DataFrame, target: DataFrame, key: KeyLike, n: int = 100) -> DataFrame:
    """Up to ``n`` paired rows (equal non-NULL key), as structs ``source`` and ``target``.

    The smallest ``n`` keys held once on each side are chosen with
    :func:`parity.operators.pairs.smallest_keys` and broadcast (at most
    ``n`` keys), so the join gives at most one row for each of them.
    """
    cols = key_columns(key)
    chosen = smallest_keys(source, target, key, n, once=True)
    keys = F.broadcast(source.sparkSession.createDataFrame(chosen, source.select(*cols).schema))
    s = source.join(keys, cols, "left_semi").select(*cols, F.struct(*source.columns).alias("source"))
    t = target.join(keys, cols, "left_semi").select(*cols, F.struct(*target.columns).alias("target"))
    return s.join(t, cols, "inner")


def _error_class(err: Exception) -> str:
    if isinstance(err, PySparkException):
        cond = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
        if cond:
            return cond
    return type(err).__name__


def probe_checks(
    spark: SparkSession,
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    checks: Sequence[ProbeCheck],
    n: int = 100,
) -> DataFrame:
    """One row per check: ``ok`` or ``error`` with the error's class; values are not returned."""
    sample = probe_sample(source, target, key, n).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for check in checks:
            try:
                value = F.expr(check.expression) if isinstance(check.expression, str) else check.expression
                sample.agg(F.count(F.xxhash64(value)), F.count(value)).collect()
                rows.append((check.name, "ok", None))
            except (PySparkException, Py4JJavaError) as err:
                rows.append((check.name, "error", _error_class(err)))
    finally:
        sample.unpersist()
    return spark.createDataFrame(rows, "check_name string, status string, error_class string")


def dry_run(
    spark: SparkSession,
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    checks: dict[str, str],
    n: int = 100,
) -> DataFrame:
    """Evaluate named SQL expressions on ``n`` paired rows; see :func:`probe_checks`."""
    return probe_checks(spark, source, target, key, [ProbeCheck(k, v) for k, v in checks.items()], n)


__all__ = ["ProbeCheck", "dry_run", "income_rule_checks", "probe_checks", "probe_sample"]
