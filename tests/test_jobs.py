"""Jobs without reference SQL: exports, probes, estimates, schema reports and plan shapes."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from parity import INCOME_TO_ASSETS, validate
from parity.operators import estimate, keys, probe
from parity.operators.key_candidates import _without_third_copies, key_candidates
from parity.plans import accounts, duplicates, overview, positions
from parity.sources.export import latest_run, read_run, write_run


def test_export_replaces_previous_run_as_a_whole(spark, small_dir):
    src, tgt = accounts._pair(spark, small_dir)
    out = tempfile.mkdtemp(prefix="export-test-")
    first = write_run(accounts.account_violations(src, tgt), out)
    n_first = first.count()
    one_key = src.filter(F.col("ACCT_ID") != F.lit(-1))
    second = write_run(accounts.account_violations(one_key, tgt).filter("stage = 'keys'"), out)
    assert second.count() == second.filter("stage = 'keys'").count() < n_first
    # An interrupted run (no commit marker) is never read.
    os.makedirs(os.path.join(out, "run-99991231T000000000000Z-partial"))
    assert read_run(spark, out).count() == second.count()
    assert latest_run(spark, out).endswith(os.path.basename(latest_run(spark, out)))
    assert set(first.columns) == {"ACCT_ID", "stage", "detail"}


def test_export_rows_follow_stage_definitions(spark, odd_dir):
    src, tgt = accounts._pair(spark, odd_dir)
    rows = accounts.account_violations(src, tgt)
    stages = {r.stage for r in rows.collect()}
    assert stages <= {"keys", "content", "rules"}
    null_rows = rows.filter(F.col("ACCT_ID").isNull()).collect()
    assert all(r.stage == "keys" and r.detail == "null_key" for r in null_rows)


def test_probe_reports_each_check(spark, small_dir):
    got = {r.check_name: (r.status, r.error_class) for r in accounts.probe_account_rule_expressions(spark, small_dir).collect()}
    assert got["case1b"] == ("ok", None)
    assert got["case2"] == ("ok", None)
    assert got["case1a"] == ("ok", None)
    assert got["missing_field"][0] == "error" and got["missing_field"][1]


def test_probe_sample_is_bounded(spark, small_dir):
    src, tgt = accounts._pair(spark, small_dir)
    assert probe.probe_sample(src, tgt, "ACCT_ID", n=7).count() == 7


def test_key_overlap_estimate_is_close(spark, small_dir):
    exact = {
        r.pair: r for r in overview.key_status_counts(spark, small_dir).groupBy("pair").agg(
            F.sum(F.when(F.col("status").isin("ok", "duplicate"), F.col("n_keys"))).alias("shared")
        ).collect()
    }
    for r in overview.approx_key_overlap(spark, small_dir).collect():
        assert abs(r.shared_keys - exact[r.pair].shared) <= 0.05 * exact[r.pair].shared


def test_mismatch_rate_checks_every_key(spark, small_dir):
    src, tgt = positions._pair(spark, small_dir)
    got = estimate.estimate_row_mismatch_rate(src, tgt, "position_id").first()
    assert got.est_mismatched == positions.position_row_mismatches(spark, small_dir).count()


def test_mismatch_rate_compares_values_not_types(spark):
    s = spark.createDataFrame([(1, 0.0, None), (2, float("nan"), "a"), (3, 1.0, None), (4, 1.0, "b")], "k int, v double, w string")
    t = spark.createDataFrame([(1, -0.0, None), (2, float("nan"), "a"), (3, 1.0, ""), (4, 1.5, "b")], "k bigint, v double, w string")
    assert tuple(estimate.estimate_row_mismatch_rate(s, t, "k").first()) == (2.0, 0.5)
    assert tuple(estimate.approx_key_overlap(s, t, "k").first()) == (4.0, 4.0, 4.0)
    assert tuple(estimate.approx_key_overlap(s, t, ["k", "v"]).first())[2] == 3.0


def test_rewritten_table_starts_a_new_stream(spark, small_dir, tmp_path):
    from parity.plans import streams

    for name in ("legacy_positions", "migrated_positions"):
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    rows = lambda job: sorted((tuple(r) for r in job(spark, str(tmp_path)).collect()), key=repr)
    assert rows(streams.stream_position_keys) == rows(positions.reconcile_position_keys)
    shorter = spark.read.parquet(os.path.join(small_dir, "migrated_positions.parquet")).limit(100).toPandas()
    shorter.to_parquet(tmp_path / "migrated_positions.parquet", coerce_timestamps="us")
    assert rows(streams.stream_position_keys) == rows(positions.reconcile_position_keys)


def test_alignment_report_statuses(spark, small_dir):
    rows = {(r.pair, r.column_name): r.status for r in overview.column_alignment_report(spark, small_dir).collect()}
    assert rows[("accounts", "ACCT_ID")] == "key"
    assert rows[("accounts", "INCOME")] == "excluded"
    assert rows[("accounts", "balance")] == "shared"
    assert rows[("accounts", "profile")] == "shared"
    assert rows[("accounts", "legacy_branch")] == "source_only"
    assert rows[("accounts", "load_batch")] == "target_only"
    assert rows[("positions", "quantity")] == "shared"


def test_nested_field_report_paths(spark, small_dir):
    paths = {r.path: r for r in accounts.account_nested_fields(spark, small_dir).collect()}
    assert paths["HOUSING[].cost"].in_source and paths["HOUSING[].cost"].in_target
    assert paths["INCOME[].ASSETS_AMOUNT"].in_source and not paths["INCOME[].ASSETS_AMOUNT"].in_target
    assert paths["assets[].untaxed_income_amount"].target_type == "bigint"


def test_duplicate_key_kinds_tells_copies_from_conflicts(spark):
    df = spark.createDataFrame(
        [(1, [1, 2], float("nan")), (1, [2, 1], float("nan")), (2, [1], 0.0), (2, [1], 1.0), (3, None, None)],
        "k bigint, a array<int>, d double",
    )
    got = {(r.k, r.n_rows, r.n_versions, r.kind) for r in keys.duplicate_key_kinds(df, "k", "t").collect()}
    assert got == {(1, 2, 1, "copies"), (2, 2, 2, "conflicting")}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairing_shuffles_each_side_once_whatever_the_key_nullability(spark):
    from parity.operators.keys import once_pairs, pair_profiles

    not_null = spark.range(100).select(F.col("id").alias("k"), F.col("id").alias("v"))
    nullable = spark.range(100).select(F.when(F.col("id") > -1, F.col("id")).alias("k"), F.col("id").alias("v"))
    filtered = nullable.filter("k IS NOT NULL")
    for a, b in [(not_null, not_null), (nullable, not_null), (not_null, nullable), (filtered, nullable)]:
        for df in (pair_profiles(a, b, "k", ["v"], ["v"]), once_pairs(a, b, "k", ["v"], ["v"])):
            assert _plan(df).count("Exchange hashpartitioning") == 2


def test_full_check_shuffles_each_side_once(spark, small_dir):
    src, tgt = accounts._pair(spark, small_dir)
    from parity.plans.validate import Plan
    from parity.operators.keys import OK, pair_profiles

    plan = Plan.of(src, tgt, "ACCT_ID", [INCOME_TO_ASSETS])
    prof = pair_profiles(src, tgt, "ACCT_ID", plan.source_columns, plan.target_columns)
    text = _plan(prof.agg(F.count_if(F.col(keys.STATUS) == OK), F.count_if(plan.content.differs())))
    assert text.count("Exchange hashpartitioning") == 2
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_validate_releases_kept_data_after_an_error(spark, small_dir):
    src, tgt = positions._pair(spark, small_dir)
    once = src.dropDuplicates(["position_id"]).filter("position_id IS NOT NULL")
    target = once.withColumn("status", F.expr("CASE WHEN position_id % 2 = 0 THEN raise_error('boom') ELSE status END"))
    with pytest.raises(Exception):
        validate(once, target, "position_id", fail_fast=True)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == 0


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_key_jobs_read_only_key_columns(spark, small_dir):
    scans = _scans(positions.reconcile_position_keys(spark, small_dir))
    # Per side: the key profile, and the NULL-key count whose filter reaches the scan.
    assert len(scans) == 4
    assert all("ReadSchema: struct<position_id:bigint>" in s for s in scans)
    assert sum("PushedFilters: [IsNull(position_id)]" in s for s in scans) == 2
    assert sum("PushedFilters: [IsNotNull(position_id)]" in s for s in scans) == 2
    line_scans = _scans(positions.reconcile_line_keys(spark, small_dir))
    assert all("ReadSchema: struct<ACCT_ID:bigint,line_no:int>" in s for s in line_scans)


def test_content_jobs_read_only_compared_columns(spark, small_dir):
    scans = _scans(accounts.account_row_mismatches(spark, small_dir))
    assert scans and all("INCOME" not in s and "legacy_branch" not in s and "load_batch" not in s for s in scans)


def test_duplicate_check_pushes_null_filter_to_the_scan(spark, small_dir):
    from parity.plans import duplicates

    scans = _scans(duplicates.duplicate_line_item_keys(spark, small_dir))
    assert len(scans) == 1 and "IsNotNull(l_orderkey)" in scans[0] and "IsNotNull(l_linenumber)" in scans[0]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_mismatch_values_name_the_differing_columns_and_tell_values_apart(spark, small_dir, odd_dir, folder):
    from parity.plans import reference_sql
    from tests.compare import duckdb_rows

    d = small_dir if folder == "small" else odd_dir
    rows = positions.position_mismatch_values(spark, d).collect()
    got = sorted((r.position_id, r.column_name) for r in rows)
    _, expected = duckdb_rows(d, reference_sql.POSITION_ROW_MISMATCHES_SQL)
    want = sorted((pid, c) for pid, cols in expected for c in cols.split(","))
    assert got == want
    assert all(r.source_value != r.target_value for r in rows)


def test_smallest_keys_falls_back_when_candidates_do_not_suffice(spark):
    from parity.operators.pairs import smallest_keys

    # Source keys 0..99; the target holds only keys 60..99 once, and 0..59 twice.
    src = spark.range(100).withColumnRenamed("id", "k")
    tgt = spark.range(60, 100).unionByName(spark.range(0, 60)).unionByName(spark.range(0, 60)).withColumnRenamed("id", "k")
    got = [r.k for r in smallest_keys(src, tgt, "k", 5, once=True, candidates=2)]
    assert got == [60, 61, 62, 63, 64]
    got_any = [r.k for r in smallest_keys(src, tgt, "k", 5, once=False, candidates=2)]
    assert got_any == [0, 1, 2, 3, 4]


def test_hot_key_is_combined_before_the_shuffle(spark):
    # One key holds a third of the rows on both sides (every third id, plus id 7 itself).
    src = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    tgt = src.select("k", (F.col("v") + 1).alias("v"))
    plan = _plan(keys.pair_profiles(src, tgt, "k", ["v"], ["v"]))
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    for i in exchanges:
        below = "\n".join(lines[i + 1 : i + 4])
        assert "partial_count" in below and "partial_first" in below
    hot = keys.reconcile_keys(src, tgt, "k").filter("k = 7").collect()[0]
    assert (hot.status, hot.n_source, hot.n_target) == ("duplicate", 1001, 1001)


def test_line_key_results_do_not_depend_on_partitioning(spark, small_dir):
    src, tgt = positions._pair(spark, small_dir)
    a = keys.reconcile_keys(src.repartition(3, "ACCT_ID"), tgt.repartition(5, "ACCT_ID"), ["ACCT_ID", "line_no"])
    b = keys.reconcile_keys(src.repartition(11), tgt.repartition(2), ["ACCT_ID", "line_no"])
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_key_overlap_on_composite_and_date_keys(spark):
    import datetime as dt

    from parity.operators.estimate import approx_key_overlap

    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(50)]
    rows = [(d, i % 3) for i, d in enumerate(days)]
    s = spark.createDataFrame(rows, "d date, n int")
    t = spark.createDataFrame(rows[10:], "d date, n int")
    single = approx_key_overlap(s, t, "d").collect()[0]
    assert (single.source_keys, single.target_keys, single.shared_keys) == (50.0, 40.0, 40.0)
    both = approx_key_overlap(s, t, ["d", "n"]).collect()[0]
    assert (both.source_keys, both.shared_keys) == (50.0, 40.0)


def test_command_line_validates_and_writes_violations(spark, small_dir, capsys):
    from parity.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-test-")
    code = main([
        "validate",
        os.path.join(small_dir, "legacy_accounts.parquet"),
        os.path.join(small_dir, "migrated_accounts.parquet"),
        "--key", "ACCT_ID", "--rule", "income_to_assets", "--all-stages", "--violations", out,
    ])
    printed = capsys.readouterr().out
    assert code == 1 and printed.startswith("keys") and "rules" in printed
    assert read_run(spark, out).count() == accounts.account_violations(*accounts._pair(spark, small_dir)).count()


def test_export_of_no_violations_reads_back_empty(spark):
    out = tempfile.mkdtemp(prefix="export-empty-")
    df = spark.createDataFrame([], "ACCT_ID bigint, stage string, detail string")
    assert write_run(df, out).count() == 0
    assert sorted(read_run(spark, out).columns) == ["ACCT_ID", "detail", "stage"]


def test_key_overlap_estimate_above_exact_range(spark):
    from parity.operators.estimate import approx_key_overlap

    s = spark.range(0, 200_000).withColumnRenamed("id", "k")
    t = spark.range(50_000, 250_000).withColumnRenamed("id", "k")
    r = approx_key_overlap(s, t, "k").collect()[0]
    for got, want in ((r.source_keys, 200_000), (r.target_keys, 200_000), (r.shared_keys, 150_000)):
        assert abs(got - want) <= 0.05 * want


def test_first_violation_and_dry_run(spark, small_dir):
    from parity.operators.pairs import first_violation
    from parity.operators.probe import dry_run

    v = spark.createDataFrame([(None, "null_key"), (5, "missing"), (3, "extra")], "k bigint, status string")
    assert [r.k for r in first_violation(v, "k", n=2).collect()] == [3, 5]
    src, tgt = accounts._pair(spark, small_dir)
    got = {r.check_name: r.status for r in dry_run(spark, src, tgt, "ACCT_ID", {"ok": "size(target.assets)", "bad": "source.nope"}).collect()}
    assert got == {"ok": "ok", "bad": "error"}


def test_repeated_line_items_are_counted(spark, small_dir):
    assert duplicates.duplicate_line_item_keys(spark, small_dir).count() == 1161


def test_key_candidates(spark):
    """Worked by hand: 0.0 equals -0.0 and NaN equals NaN; a NULL part leaves a row without a value."""
    nan = float("nan")
    s = spark.createDataFrame([(1, 0.0), (2, nan), (3, None)], "a int, b double")
    t = spark.createDataFrame([(1, -0.0), (2, nan), (2, 5.0)], "a bigint, b double")
    got = {r.columns: tuple(r)[1:] for r in key_candidates(s, t).collect()}
    assert got == {"a": (3, 1, 1, True, False), "b": (2, 3, 2, False, True), "a,b": (2, 3, 2, False, True)}


def test_key_candidates_deal_values_to_buckets(spark, small_dir, monkeypatch):
    """Many buckets and tasks count as one does, and a value held by most rows is sent twice a task at most."""
    tables = [spark.read.parquet(f"{small_dir}/{name}_positions.parquet") for name in ("legacy", "migrated")]
    whole = {tuple(r) for r in key_candidates(*tables).collect()}
    monkeypatch.setattr("parity.operators.key_candidates.TASK_ROWS", 300)
    monkeypatch.setattr("parity.operators.key_candidates.BUCKET_ROWS", 200)
    assert {tuple(r) for r in key_candidates(*tables).collect()} == whole and len(whole) == 55
    values, buckets = _without_third_copies(np.array([7] * 1000 + [3, 9, 9], np.uint64), np.array([1] * 1000 + [0, 2, 2]))
    assert values.tolist() == [3, 7, 7, 9, 9] and buckets.tolist() == [0, 1, 1, 2, 2]
