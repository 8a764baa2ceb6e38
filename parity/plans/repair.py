"""Jobs that go on from a faulty account migration: judge what can be judged, correct it, compare runs.

``migrated_accounts`` is the first run of the migration and
``remigrated_accounts`` the second, into a schema whose structs gained
fields; those are not compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.normalize import match
from parity.operators.content import ContentCheck
from parity.operators.keys import (
    MISSING,
    N_SOURCE,
    N_TARGET,
    SOURCE_ROW,
    STATUS,
    TARGET_ROW,
    key_violations,
    latest_rows,
    pair_profiles,
)
from parity.operators.rules import RuleCheck
from parity.operators.schema import without_added_fields
from parity.plans.accounts import KEY, RULE, RULE_COLUMNS
from parity.plans.validate import SUMMARY_SCHEMA, first_failing_stage, validate
from parity.sources.export import write_run
from parity.sources.storage import job_folder
from parity.sources.tables import MigrationFolder

RUNS = ("migrated_accounts", "remigrated_accounts")
CARRIED = ("name", "segment", "balance", "opened_on", "tags", "profile", "HOUSING")


def validate_single_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both runs judged fail-fast on the accounts held once on each side.

    The accounts set aside are written, with their status, under the job's
    folder ``accounts_set_aside``.
    """
    folder = MigrationFolder(data_dir)
    source = folder.read(spark, "legacy_accounts")
    targets = {run: folder.read(spark, run) for run in RUNS}
    set_aside = [key_violations(source, t, KEY).withColumn("target", F.lit(run)) for run, t in targets.items()]
    write_run(reduce(DataFrame.unionByName, set_aside), job_folder(spark, "accounts_set_aside", data_dir), "target")
    rows = []
    for run, target in targets.items():
        report = validate(source, target, KEY, [RULE], ignore_added_fields=True, single_keys_only=True)
        rows += [(run, s.stage, s.status, s.n_checked, s.n_failed) for s in report.stages]
    return spark.createDataFrame(rows, "target string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SUMMARY_SCHEMA))


def corrected_accounts(latest: DataFrame) -> DataFrame:
    """The account table that a right migration gives for one legacy row per account."""
    check = RuleCheck.of(RULE, latest.schema, latest.schema)
    return latest.select(KEY, *CARRIED, check.expected(prefix=None).alias(RULE.target_col))


def repair_actions(corrected: DataFrame, migrated: DataFrame) -> DataFrame:
    """What turns ``migrated`` into ``corrected``: one row per account of either table.

    ``insert`` an account that is missing, ``delete`` one that should not be
    there (all rows without a number count as one), ``keep`` a single row that
    is right and ``replace`` anything else.  NULL and empty assets are alike.
    """
    content = ContentCheck.of(corrected, migrated, KEY, [RULE.target_col])
    columns = [*CARRIED, RULE.target_col]
    prof = pair_profiles(corrected, migrated, KEY, columns, columns)
    due, held = (F.col(row).getField(RULE.target_col) for row in (SOURCE_ROW, TARGET_ROW))
    due, held = (F.when(F.size(c) > 0, c) for c in (due, held))
    types = [df.schema[RULE.target_col].dataType for df in (corrected, migrated)]
    right = (F.col(N_TARGET) == 1) & ~content.differs() & match(due, types[0], held, types[1])
    action = (
        F.when(F.col(N_SOURCE) == 0, F.lit("delete"))
        .when(F.col(STATUS) == MISSING, F.lit("insert"))
        .when(right, F.lit("keep"))
        .otherwise(F.lit("replace"))
    )
    return prof.select(KEY, action.alias("action"), F.col(N_TARGET).cast("bigint").alias("n_target"))


def repair_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account table that the first run should have delivered, and say what happens to each account.

    Each account counts as last extracted.  The table goes to a new run under
    the job's folder ``corrected_accounts`` and must itself pass every stage.
    """
    legacy, migrated = MigrationFolder(data_dir).accounts(spark)
    latest = latest_rows(legacy.filter(F.col(KEY).isNotNull()), KEY, "extracted_at")
    written = write_run(corrected_accounts(latest), job_folder(spark, "corrected_accounts", data_dir), None)
    report = validate(latest, written, KEY, [RULE])
    if not report.passed:
        raise RuntimeError(f"the corrected accounts fail validation: {report.stages}")
    return repair_actions(written, migrated)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many legacy accounts had which result in the first and in the second run.

    A result is the first stage that the account fails, or ``ok``.
    """
    folder = MigrationFolder(data_dir)
    source = folder.read(spark, "legacy_accounts")

    def results(run: str, name: str) -> DataFrame:
        target = without_added_fields(source, folder.read(spark, run))
        return first_failing_stage(source, target, KEY, [RULE]).withColumnRenamed("result", name)

    both = results(RUNS[0], "first_run").join(results(RUNS[1], "second_run"), KEY)
    return both.groupBy("first_run", "second_run").agg(F.count(F.lit(1)).alias("n_accounts"))
