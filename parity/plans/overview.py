"""Jobs that look at both table pairs of the migration folder together.

The pairs are ``accounts`` (key ``ACCT_ID``, income-to-assets rule, ``INCOME``
and ``assets`` left to the rule) and ``positions`` (key ``position_id``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators import content, estimate, keys, schema
from parity.plans import accounts, positions
from parity.plans.validate import TablePair, validate_pairs
from parity.sources.tables import MigrationFolder


def _pairs(spark: SparkSession, data_dir: str):
    folder = MigrationFolder(data_dir)
    return [
        ("accounts", *folder.accounts(spark), accounts.KEY, accounts.RULE_COLUMNS),
        ("positions", *folder.positions(spark), positions.KEY, ()),
    ]


def _per_pair(spark: SparkSession, data_dir: str, fn: Callable[..., DataFrame]) -> DataFrame:
    out = None
    for name, src, tgt, key, exclude in _pairs(spark, data_dir):
        df = fn(src, tgt, key, exclude).select(F.lit(name).alias("pair"), "*")
        out = df if out is None else out.unionByName(df)
    return out


def key_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, source rows and target rows per status, for both pairs."""
    return _per_pair(spark, data_dir, lambda s, t, k, _: keys.key_status_counts(s, t, k))


def column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared column of both pairs: paired keys checked and keys that differ."""
    return _per_pair(spark, data_dir, content.column_mismatch_counts)


def one_sided_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared column of both pairs: values lost to NULL and gained from NULL."""
    return _per_pair(spark, data_dir, content.one_sided_null_counts)


def string_drift_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared string column of both pairs, changed keys by kind of change (cosmetic or real)."""
    return _per_pair(spark, data_dir, content.string_drift_kinds)


def numeric_drift_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared numeric column of both pairs, changed keys by size of the change."""
    return _per_pair(spark, data_dir, content.numeric_drift_kinds)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per side and shared keys, for both pairs."""
    return _per_pair(spark, data_dir, lambda s, t, k, _: estimate.approx_key_overlap(s, t, k))


def duplicate_key_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated key of the four tables: exact copies or conflicting versions."""
    folder = MigrationFolder(data_dir)
    tables = [
        ("legacy_accounts", accounts.KEY),
        ("migrated_accounts", accounts.KEY),
        ("legacy_positions", positions.KEY),
        ("migrated_positions", positions.KEY),
    ]
    out = None
    for name, key in tables:
        df = keys.duplicate_key_kinds(folder.read(spark, name), key, name).withColumnRenamed(key, "key_value")
        out = df if out is None else out.unionByName(df)
    return out


def column_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level column of both pairs with presence, types and comparison status."""
    rows = []
    for name, src, tgt, key, exclude in _pairs(spark, data_dir):
        rows += schema.alignment_rows(name, src.schema, tgt.schema, key, exclude)
    return schema.column_alignment_report(spark, rows)


def validate_table_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage of both pairs in one run: accounts with the rule, positions without."""
    folder = MigrationFolder(data_dir)
    src_a, tgt_a = folder.accounts(spark)
    src_p, tgt_p = folder.positions(spark)
    return validate_pairs(
        spark,
        [
            TablePair("accounts", src_a, tgt_a, accounts.KEY, (accounts.RULE,)),
            TablePair("positions", src_p, tgt_p, positions.KEY),
        ],
    )
