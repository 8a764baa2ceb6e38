"""Jobs over the account migration: ``legacy_accounts`` against ``migrated_accounts``.

Each job takes a session and the folder holding the extracts (see
:class:`parity.sources.tables.MigrationFolder`) and returns a DataFrame.
The key is ``ACCT_ID``; ``INCOME`` and ``assets`` are left out of the
content comparison because the income-to-assets rule checks them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.collections import INCOME_TO_ASSETS
from parity.functions.normalize import canonical_json
from parity.operators import content, keys, legacy, probe, rules, schema
from parity.operators.field_map import discovered_field_map
from parity.operators.links import renumbered_links
from parity.operators.pairs import side_stats
from parity.operators.record_changes import changed_records
from parity.plans.validate import validate, violations
from parity.sources.export import write_run
from parity.sources.storage import job_folder
from parity.sources.tables import MigrationFolder, load_pair

KEY = "ACCT_ID"
RULE = INCOME_TO_ASSETS
RULE_COLUMNS = ("INCOME", "assets")


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return MigrationFolder(data_dir).accounts(spark)


# Loading and keys ------------------------------------------------------------------------


def account_side_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, NULL keys and distinct keys of each side."""
    folder = MigrationFolder(data_dir)
    src, tgt = load_pair(spark, folder.path("legacy_accounts"), folder.path("migrated_accounts"))
    return side_stats(src, KEY, "source").unionByName(side_stats(tgt, KEY, "target"))


def reconcile_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account key with its status and row count on each side."""
    return keys.reconcile_keys(*_pair(spark, data_dir), KEY)


def account_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account keys that break the one-to-one match."""
    return keys.key_violations(*_pair(spark, data_dir), KEY)


def first_account_key_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest account key that breaks the one-to-one match."""
    return keys.first_key_violation(*_pair(spark, data_dir), KEY)


# Content -------------------------------------------------------------------------------------


def account_row_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired accounts whose shared columns differ, naming the columns."""
    return content.row_mismatches(*_pair(spark, data_dir), KEY, RULE_COLUMNS)


def match_account_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paired account, whether name, segment, balance and opened_on were carried over."""
    return content.match_flags(*_pair(spark, data_dir), KEY, ["name", "segment", "balance", "opened_on"], RULE_COLUMNS)


def match_account_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paired account, whether the tag list is the same multiset."""
    return content.match_flags(*_pair(spark, data_dir), KEY, ["tags"], RULE_COLUMNS)


def match_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paired account, whether the profile matches field by field by name."""
    return content.match_flags(*_pair(spark, data_dir), KEY, ["profile"], RULE_COLUMNS)


def match_account_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paired account, whether the housing records are the same multiset of records."""
    return content.match_flags(*_pair(spark, data_dir), KEY, ["HOUSING"], RULE_COLUMNS).withColumnRenamed(
        "HOUSING_match", "housing_match"
    )


def legacy_tags_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy verdict on tag lists: NULL on either side passes."""
    return content.match_flags(*_pair(spark, data_dir), KEY, ["tags"], RULE_COLUMNS, "_pass", compat=True)


def legacy_profile_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy verdict on profiles: millisecond precision, NULL profile equals NULL fields."""
    return content.match_flags(*_pair(spark, data_dir), KEY, ["profile"], RULE_COLUMNS, "_pass", compat=True)


def legacy_housing_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy verdict on housing records: a NULL array on either side passes."""
    flags = content.match_flags(*_pair(spark, data_dir), KEY, ["HOUSING"], RULE_COLUMNS, "_pass", compat=True)
    return flags.withColumnRenamed("HOUSING_pass", "housing_pass")


def housing_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account row's housing records as one order-independent text, per side."""
    src, tgt = _pair(spark, data_dir)

    def side(df: DataFrame, name: str) -> DataFrame:
        dtype = df.schema["HOUSING"].dataType
        return df.filter(F.col(KEY).isNotNull()).select(
            F.lit(name).alias("side"), KEY, canonical_json(F.col("HOUSING"), dtype).alias("housing_text")
        )

    return side(src, "source").unionByName(side(tgt, "target"))


def account_array_null_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per array column, accounts whose value switched between NULL and empty."""
    return content.empty_vs_null_arrays(*_pair(spark, data_dir), KEY, RULE_COLUMNS)


# Income-to-assets rule -----------------------------------------------------------------


def account_rule_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy account row with its migration case."""
    return rules.classify_rows(MigrationFolder(data_dir).read(spark, "legacy_accounts"), KEY, RULE)


def account_has_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy account row with whether it already holds asset records."""
    src = MigrationFolder(data_dir).read(spark, "legacy_accounts")
    return rules.has_items_rows(src, KEY, "assets", "has_assets")


def account_has_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy account row with whether any income record qualifies."""
    return rules.has_qualifying_rows(MigrationFolder(data_dir).read(spark, "legacy_accounts"), KEY, RULE)


def qualifying_income_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy account row with its income record count and qualifying count."""
    return rules.qualifying_counts(MigrationFolder(data_dir).read(spark, "legacy_accounts"), KEY, RULE)


def qualifying_income_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every qualifying income record of every legacy account row."""
    return rules.qualifying_records(MigrationFolder(data_dir).read(spark, "legacy_accounts"), KEY, RULE)


def income_as_asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL income record renamed into an asset record."""
    return rules.remapped_records(MigrationFolder(data_dir).read(spark, "legacy_accounts"), KEY, RULE)


def check_account_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paired account with its rule case and verdict."""
    return rules.check_migration(*_pair(spark, data_dir), KEY, RULE)


def check_carried_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired accounts in the carry case with their verdict."""
    return rules.check_case(*_pair(spark, data_dir), KEY, RULE, "carry")


def check_derived_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired accounts in the derive case with their verdict."""
    return rules.check_case(*_pair(spark, data_dir), KEY, RULE, "derive")


def check_empty_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired accounts in the empty case with their verdict."""
    return rules.check_case(*_pair(spark, data_dir), KEY, RULE, "empty")


def account_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per migration case with keys checked and failed."""
    return rules.rule_verdicts(check_account_migration(spark, data_dir))


def first_rule_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest account failing the rule, with its case."""
    checked = check_account_migration(spark, data_dir)
    return checked.filter(~F.col("ok")).select(KEY, "rule_case").orderBy(KEY).limit(1)


def assets_record_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failing account, expected asset records missing and unexpected ones held."""
    return rules.assets_diff(*_pair(spark, data_dir), KEY, RULE)


def unknown_qualification_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts the legacy check never verified because qualification was unknown."""
    return rules.unchecked_rule_rows(*_pair(spark, data_dir), KEY, RULE)


def rule_failures_by_load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule checks and failures per target load batch and case."""
    return rules.rule_failures_by_target_column(*_pair(spark, data_dir), KEY, RULE, "load_batch")


def rule_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both account tables narrowed to what the rule reads, as record counts."""
    return rules.rule_input_rows(*_pair(spark, data_dir), KEY, RULE)


def legacy_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy per-case flags of the income-to-assets check."""
    return legacy.rule_flags(*_pair(spark, data_dir), KEY, RULE)


# Schema ----------------------------------------------------------------------------------


def account_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nested field of both account tables with presence and type."""
    src, tgt = _pair(spark, data_dir)
    return schema.nested_field_report(spark, src.schema, tgt.schema)


# Whole check -----------------------------------------------------------------------------


def validate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, content, then the rule, stopping at the first failing stage."""
    src, tgt = _pair(spark, data_dir)
    return validate(src, tgt, KEY, [RULE], fail_fast=True).summary(spark)


def validate_accounts_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage of the account check, none skipped, from one pass."""
    src, tgt = _pair(spark, data_dir)
    return validate(src, tgt, KEY, [RULE], fail_fast=False).summary(spark)


def legacy_account_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy pass/fail verdicts for the account pair, blind spots included."""
    return legacy.validate_verdicts(spark, *_pair(spark, data_dir), KEY, [RULE])


def account_violations(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every violation of the account check: one row per failing key and stage.

    ``keys``: keys not present once on each side, detail the status;
    ``content``: paired keys whose columns differ, detail the column names;
    ``rules``: paired keys failing the rule, detail the case.
    """
    return violations(source, target, KEY, [RULE])


def export_account_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every account violation as Parquet partitioned by stage and read the run back."""
    src, tgt = _pair(spark, data_dir)
    out = job_folder(spark, "account_violations", data_dir)
    written = write_run(account_violations(src, tgt), out, partition_by="stage")
    return written.select(KEY, "stage", "detail")


def probe_account_rule_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try the rule's expressions on 100 paired account rows and report which fail."""
    src, tgt = _pair(spark, data_dir)
    return probe.probe_checks(spark, src, tgt, KEY, probe.income_rule_checks(src.schema, tgt.schema), n=100)



def link_renumbered_accounts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Which unexpected account of ``target`` is which missing one of ``source`` under a new number."""
    links = renumbered_links(source, target, KEY, ["name", "balance", "opened_on"], ["segment", "tags", "profile", "HOUSING"])
    return links.select(
        F.col("source_key").alias("legacy_acct_id"), F.col("target_key").alias("migrated_acct_id"), "match_probability"
    )


def changed_asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account that fails the assets rule, which expected record became which held one."""
    return changed_records(*_pair(spark, data_dir), KEY, RULE)


def account_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which legacy field each renamed account field came from, by its values alone."""
    return discovered_field_map(*_pair(spark, data_dir), KEY)
