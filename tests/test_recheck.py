"""Saved verdicts: rechecking changed keys gives what a full run gives, without shuffling the saved table."""

from __future__ import annotations

import os

from parity.operators.recheck import Comparison, SavedVerdicts, judge_all
from parity.plans import positions, reference_sql
from tests.compare import assert_same_rows

SOURCE = "k long, v double, tags array<int>"
TARGET = "k long, v float, tags array<int>, at int"


def test_changed_positions(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(positions.revalidate_changed_positions(spark, folder), folder, reference_sql.CHANGED_POSITIONS_SQL)


def test_verdicts_by_hand_and_next_runs(spark, tmp_path):
    source = spark.createDataFrame([(1, 0.0, [1, 2]), (2, 1.0, None), (3, float("nan"), []), (4, 4.0, []), (5, None, [])], SOURCE)
    loads = [
        [(1, -0.0, [2, 1], 1), (2, 1.0, [], 1), (3, float("nan"), [], 1), (3, 9.0, [], 0), (9, 1.0, [], 1), (None, 1.0, [], 1)],
        [(2, 1.0, None, 2), (2, 1.0, None, 2), (1, 5.0, [], 2), (4, 4.0, [], 2), (4, 5.0, [], 2), (8, 0.0, [], 2), (None, 0.0, [], 2)],
        [(4, 5.0, [], 3), (4, 4.0, [], 4), (8, 1.0, [], 3), (5, 0.0, [], 3)],
    ]
    expected = [
        {1: "ok", 2: "mismatch", 3: "ok", 4: "missing", 5: "missing", 9: "extra"},
        {1: "mismatch", 2: "ok", 3: "ok", 4: "conflict", 5: "missing", 8: "extra", 9: "extra"},
        {1: "mismatch", 2: "ok", 3: "ok", 4: "ok", 5: "mismatch", 8: "extra", 9: "extra"},
    ]
    seen = [spark.createDataFrame(sum(loads[:i + 1], []), TARGET) for i in range(3)]
    comparison = Comparison.of(source, seen[0], "k", "at")
    full = [{r.k: r.verdict for r in judge_all(source, target, comparison).collect()} for target in seen]
    assert full == expected
    saved = SavedVerdicts.save(judge_all(source, seen[0], comparison), comparison, str(tmp_path), 8)
    for run, load in enumerate(loads[1:], 1):
        saved = SavedVerdicts(comparison, saved.path, 8)  # as a later session finds it
        rechecked = saved.recheck(spark.createDataFrame(load, TARGET))
        changes = {r.k: (r.verdict_before, r.verdict_now) for r in rechecked.collect()}
        assert changes == {k: (expected[run - 1].get(k), expected[run][k]) for k, *_ in load if k is not None}
        saved = saved.updated(rechecked)
        assert {r.k: r.verdict for r in saved.table(spark).collect()} == expected[run]


def test_saved_side_is_not_shuffled(spark, small_dir, tmp_path):
    source, target = positions._pair(spark, small_dir)
    comparison = Comparison.of(source, target, positions.KEY, "loaded_at")
    saved = SavedVerdicts.save(judge_all(source, target, comparison), comparison, os.path.join(tmp_path, "runs"), 8)
    plan = saved.recheck(target)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # the new rows, combined by key
    assert "Bucketed: true" in plan
