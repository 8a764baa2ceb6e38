"""Table reconciliation for data migrations, built on Spark DataFrames.

Given a source table, a target table and a key, ``parity`` finds missing,
extra, repeated and NULL keys, compares shared columns whatever the order of
array elements or struct fields, and checks declarative rules for nested
collections that were carried over, filtered or renamed.  Results are
DataFrames (violations, counts) and small reports.
"""

from parity.functions.collections import INCOME_TO_ASSETS, MigrationRule
from parity.functions.types import SchemaMismatch
from parity.operators.content import ContentCheck, column_mismatch_counts, match_flags, row_mismatches
from parity.operators.keys import duplicate_key_kinds, key_status_counts, key_violations, reconcile_keys
from parity.operators.rules import check_migration, rule_verdicts
from parity.plans.validate import Report, TablePair, validate, validate_pairs
from parity.sources.tables import MigrationFolder, load_pair

__all__ = [
    "INCOME_TO_ASSETS",
    "ContentCheck",
    "MigrationFolder",
    "MigrationRule",
    "Report",
    "SchemaMismatch",
    "TablePair",
    "check_migration",
    "column_mismatch_counts",
    "duplicate_key_kinds",
    "key_status_counts",
    "key_violations",
    "load_pair",
    "match_flags",
    "reconcile_keys",
    "row_mismatches",
    "rule_verdicts",
    "validate",
    "validate_pairs",
]
