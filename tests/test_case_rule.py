"""Names are told apart by case where the session does so, in columns and in nested fields."""

from __future__ import annotations

import pytest

from parity import SchemaMismatch, row_mismatches, validate
from parity.sources.session import session_settings

SENSITIVE = {"spark.sql.caseSensitive": "true"}


def test_names_that_differ_in_case(spark):
    with session_settings(spark, SENSITIVE):
        source = spark.createDataFrame([(1, 2, "a", (1, 2)), (2, 2, "b", (1, 2))], "k int, K int, name string, s struct<x: int, X: int>")
        target = spark.createDataFrame([("z", 2, 1, (2, 1)), ("z", 3, 2, (1, 2))], "Name string, K int, k int, s struct<X: int, x: int>")
        assert {tuple(r) for r in row_mismatches(source, target, "k").collect()} == {(2, "K,s")}
        report = validate(source, target, "k", fail_fast=False, num_partitions=3)
        assert [s.n_failed for s in report.stages] == [0, 1]
        assert report.ignored_columns == {"source_only": ["name"], "target_only": ["Name"]}
        with pytest.raises(SchemaMismatch):
            validate(source, target.withColumnRenamed("k", "key"), "k")


def test_settings_are_put_back_after_an_error(spark):
    before = spark.conf.get("spark.sql.caseSensitive")
    with pytest.raises(ZeroDivisionError), session_settings(spark, SENSITIVE | {"made.up": "x"}):
        1 / 0
    assert spark.conf.get("spark.sql.caseSensitive") == before and spark.conf.get("made.up", None) is None
