"""Streaming jobs over the migration folder: the target tables read as they arrive.

Each job starts its streaming query with an available-now trigger (process
everything that has arrived, then stop), waits for it, and returns the
current result.  Progress is kept under the session's shared checkpoint
folder, one work folder per job and input, so running the job again
resumes from where it stopped instead of counting rows twice.  A table file
that was rewritten since is a new input and starts afresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.plans import accounts, positions
from parity.sources.storage import file_version, job_folder
from parity.sources.tables import MigrationFolder
from parity.streaming.late import late_alerts, pass_time, start_late_alerts
from parity.streaming.reconcile import key_status_view, rule_verdict_view, start_target_state, table_stream


def stream_position_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position key statuses over the static legacy table and the streamed migrated table."""
    folder = MigrationFolder(data_dir)
    source = folder.read(spark, "legacy_positions")
    path = folder.path("migrated_positions")
    schema = spark.read.parquet(path).schema
    work = job_folder(spark, "stream_position_keys", path, file_version(spark, path))
    start_target_state(table_stream(spark, path, schema), positions.KEY, work).awaitTermination()
    return key_status_view(spark, source, positions.KEY, work)


def stream_account_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income-to-assets verdicts over the static legacy table and the streamed migrated table."""
    folder = MigrationFolder(data_dir)
    source = folder.read(spark, "legacy_accounts")
    path = folder.path("migrated_accounts")
    schema = spark.read.parquet(path).schema
    work = job_folder(spark, "stream_account_rules", path, file_version(spark, path))
    start_target_state(table_stream(spark, path, schema), accounts.KEY, work, [accounts.RULE.target_col]).awaitTermination()
    return rule_verdict_view(spark, source, schema, accounts.KEY, accounts.RULE, work)


def late_position_alerts(spark: SparkSession, data_dir: str, days: int = 45, files_per_trigger: int | None = None) -> DataFrame:
    """Legacy positions that no migrated row reached within ``days`` of their valuation, both tables read as they arrive.

    The tables are taken as complete: after the last rows, time passes until
    every deadline is over.
    """
    folder = MigrationFolder(data_dir)
    paths = [folder.path(name) for name in ("legacy_positions", "migrated_positions")]
    schemas = [spark.read.parquet(path).schema for path in paths]
    source, target = (table_stream(spark, path, schema, files_per_trigger) for path, schema in zip(paths, schemas))
    work = job_folder(spark, "late_position_alerts", *paths, *[file_version(spark, path) for path in paths], str(days))
    due_at = F.col("as_of") + F.make_dt_interval(F.lit(days))

    def go_on() -> None:
        start_late_alerts(source, target, positions.KEY, due_at, F.col("loaded_at"), work, keep=("ACCT_ID",)).awaitTermination()

    go_on()
    last = spark.read.parquet(paths[0]).agg(F.max("as_of")).first()[0]
    if last:
        pass_time(spark, work, last + dt.timedelta(days=days + 4))
        go_on()
    return late_alerts(spark, work, f"{positions.KEY} long, ACCT_ID long, due_at timestamp_ntz")
