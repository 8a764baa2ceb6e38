"""Streaming reconciliation gives the batch result, survives a restart and ignores arrival order."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parity import INCOME_TO_ASSETS
from parity.operators.keys import reconcile_keys
from parity.operators.rules import check_migration, rule_verdicts
from parity.plans.streams import stream_position_keys
from parity.streaming.reconcile import key_status_view, rule_verdict_view, start_target_state, table_stream


def _split_into_files(spark, df, order_col, parts, folder, descending=False):
    """Write ``df`` as ``parts`` files in ``order_col`` order; return their paths in arrival order."""
    ordered = df.withColumn("__part", F.ntile(parts).over(_window(order_col, descending)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ordered.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _window(col, descending):
    from pyspark.sql import Window

    order = F.col(col).desc() if descending else F.col(col)
    return Window.orderBy(order)


def _arrive(paths, inbox, upto):
    """Move the files of the first ``upto`` parts into the folder the stream reads."""
    for path in paths[:upto]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{os.path.basename(path)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_position_keys_stream_matches_batch_with_restart(spark, small_dir):
    source = spark.read.parquet(os.path.join(small_dir, "legacy_positions.parquet"))
    target = spark.read.parquet(os.path.join(small_dir, "migrated_positions.parquet"))
    expected = _rows(reconcile_keys(source, target, "position_id"))
    for descending in (False, True):
        scratch = tempfile.mkdtemp(prefix="stream-test-")
        staged, inbox, work = (os.path.join(scratch, d) for d in ("staged", "inbox", "work"))
        os.makedirs(inbox)
        paths = _split_into_files(spark, target, "loaded_at", 4, staged, descending)
        _arrive(paths, inbox, 2)
        start_target_state(table_stream(spark, inbox, target.schema, 1), "position_id", work).awaitTermination()
        partial = key_status_view(spark, source, "position_id", work)
        assert partial.filter("status = 'extra'").count() <= len(expected)
        # Restart on the same work folder after the rest of the target has arrived.
        _arrive(paths, inbox, 4)
        start_target_state(table_stream(spark, inbox, target.schema, 1), "position_id", work).awaitTermination()
        assert _rows(key_status_view(spark, source, "position_id", work)) == expected
        # A run with nothing new changes nothing and counts nothing twice.
        start_target_state(table_stream(spark, inbox, target.schema, 1), "position_id", work).awaitTermination()
        assert _rows(key_status_view(spark, source, "position_id", work)) == expected


def test_rule_verdict_stream_matches_batch(spark, odd_dir):
    source = spark.read.parquet(os.path.join(odd_dir, "legacy_accounts.parquet"))
    target = spark.read.parquet(os.path.join(odd_dir, "migrated_accounts.parquet"))
    expected = _rows(rule_verdicts(check_migration(source, target, "ACCT_ID", INCOME_TO_ASSETS)))
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    staged, inbox, work = (os.path.join(scratch, d) for d in ("staged", "inbox", "work"))
    os.makedirs(inbox)
    paths = _split_into_files(spark, target, "migrated_at", 3, staged)
    for upto in (1, 3):
        _arrive(paths, inbox, upto)
        start_target_state(table_stream(spark, inbox, target.schema, 1), "ACCT_ID", work, ["assets"]).awaitTermination()
    got = _rows(rule_verdict_view(spark, source, target.schema, "ACCT_ID", INCOME_TO_ASSETS, work))
    assert got == expected


def test_rewritten_table_gives_the_batch_result(spark, small_dir, tmp_path):
    """The job reads a rewritten file afresh instead of adding it to the rows it has seen."""
    source = spark.read.parquet(os.path.join(small_dir, "legacy_positions.parquet"))
    target = pq.read_table(os.path.join(small_dir, "migrated_positions.parquet"))
    pq.write_table(pq.read_table(os.path.join(small_dir, "legacy_positions.parquet")), tmp_path / "legacy_positions.parquet")
    for rows in (target.slice(0, 300), target):
        pq.write_table(rows, tmp_path / "migrated_positions.parquet")
        now = spark.read.parquet(str(tmp_path / "migrated_positions.parquet"))
        assert _rows(stream_position_keys(spark, str(tmp_path))) == _rows(reconcile_keys(source, now, "position_id"))
