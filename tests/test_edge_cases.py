"""Edge cases of key, content and rule checks on small tables built here, strict and legacy."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity import INCOME_TO_ASSETS, SchemaMismatch, validate
from parity.operators import content, estimate, keys, legacy, rules

KEY = "ACCT_ID"


def _df(spark, schema: str, rows):
    return spark.createDataFrame(rows, schema)


def _status(spark, src_keys, tgt_keys):
    s = _df(spark, "ACCT_ID bigint", [(k,) for k in src_keys])
    t = _df(spark, "ACCT_ID bigint", [(k,) for k in tgt_keys])
    return {(r.ACCT_ID, r.status, r.n_source, r.n_target) for r in keys.reconcile_keys(s, t, KEY).collect()}


def _strict_and_legacy(spark, schema_s, schema_t, a, b, col):
    s = _df(spark, f"ACCT_ID bigint, {col} {schema_s}", [(1, a)])
    t = _df(spark, f"ACCT_ID bigint, {col} {schema_t}", [(1, b)])
    strict = content.match_flags(s, t, KEY, [col]).collect()[0][1]
    compat = content.match_flags(s, t, KEY, [col], suffix="_pass", compat=True).collect()[0][1]
    return strict, compat


def test_no_rows_passes(spark):
    s = _df(spark, "ACCT_ID bigint, name string", [])
    report = validate(s, s, KEY, fail_fast=False)
    assert report.passed
    assert [(x.stage, x.n_checked, x.n_failed) for x in report.stages] == [("keys", 0, 0), ("content", 0, 0)]


def test_missing_and_extra_keys(spark):
    assert _status(spark, [1, 2], [2, 3]) == {(1, "missing", 1, 0), (2, "ok", 1, 1), (3, "extra", 0, 1)}


def test_copied_row_is_a_duplicate(spark):
    assert _status(spark, [1], [1, 1]) == {(1, "duplicate", 1, 2)}


def test_null_keys_form_one_value(spark):
    assert _status(spark, [None, None, 5], [None]) == {(None, "null_key", 2, 1), (5, "missing", 1, 0)}


def test_composite_null_key_parts_form_one_value(spark):
    s = _df(spark, "a bigint, b int", [(1, None), (None, 2), (1, 2)])
    t = _df(spark, "a bigint, b int", [(None, None), (1, 2)])
    got = {tuple(r) for r in keys.reconcile_keys(s, t, ["a", "b"]).collect()}
    assert got == {(None, None, "null_key", 2, 1), (1, 2, "ok", 1, 1)}


def test_legacy_keys_ignore_duplicates_but_fail_null_keys(spark):
    s = _df(spark, "ACCT_ID bigint, v string", [(1, "x")])
    t = _df(spark, "ACCT_ID bigint, v string", [(1, "x"), (1, "x")])
    assert legacy.legacy_verdicts(s, t, KEY)["keys"] is True
    n = _df(spark, "ACCT_ID bigint, v string", [(None, "x")])
    assert legacy.legacy_verdicts(n, n, KEY)["keys"] is False


def test_legacy_content_fails_when_some_pair_differs(spark):
    # Two different rows under one key fail even against an identical table.
    s = _df(spark, "ACCT_ID bigint, v string", [(1, "x"), (1, "y")])
    assert legacy.legacy_verdicts(s, s, KEY)["content"] is False
    same = _df(spark, "ACCT_ID bigint, v string", [(1, "x"), (1, "x"), (2, None)])
    other = _df(spark, "ACCT_ID bigint, v string", [(1, "x"), (2, "z")])
    assert legacy.legacy_verdicts(same, other, KEY)["content"] is True


@pytest.mark.parametrize(
    "stype,ttype,a,b,strict,compat",
    [
        ("string", "string", None, None, True, True),
        ("string", "string", "a", None, False, True),
        ("double", "double", float("nan"), float("nan"), True, True),
        ("double", "double", 0.0, -0.0, True, True),
        ("array<string>", "array<string>", ["a", "b", None], [None, "b", "a"], True, True),
        ("array<string>", "array<string>", ["a", "a", "b"], ["a", "b"], False, False),
        ("array<string>", "array<string>", [], None, False, True),
        ("decimal(18,2)", "decimal(20,2)", Decimal("1.50"), Decimal("1.5"), True, True),
    ],
)
def test_scalar_and_array_values(spark, stype, ttype, a, b, strict, compat):
    assert _strict_and_legacy(spark, stype, ttype, a, b, "v") == (strict, compat)


def test_struct_fields_match_by_name(spark):
    s = "struct<a:int,b:int>"
    t = "struct<b:int,a:int>"
    assert _strict_and_legacy(spark, s, t, (1, 2), (2, 1), "v") == (True, True)
    assert _strict_and_legacy(spark, s, t, (1, 2), (1, 2), "v") == (False, False)


def test_null_struct_differs_from_struct_of_nulls(spark):
    assert _strict_and_legacy(spark, "struct<a:int,b:int>", "struct<a:int,b:int>", None, (None, None), "v") == (
        False,
        True,
    )


def test_sub_millisecond_drift_in_a_struct(spark):
    t0 = dt.datetime(2026, 1, 1, 10, 0, 0, 123000)
    t1 = t0 + dt.timedelta(microseconds=1)
    typ = "struct<city:string,since:timestamp_ntz>"
    assert _strict_and_legacy(spark, typ, typ, ("X", t0), ("X", t1), "profile") == (False, True)


def test_decimal_scale_inside_a_struct(spark):
    assert _strict_and_legacy(spark, "struct<a:decimal(3,2)>", "struct<a:decimal(2,1)>", (Decimal("1.50"),), (Decimal("1.5"),), "v") == (
        True,
        False,
    )


def test_records_as_multisets_ignoring_field_order(spark):
    s = "array<struct<kind:string,cost:bigint>>"
    t = "array<struct<cost:bigint,kind:string>>"
    assert _strict_and_legacy(spark, s, t, [("x", 1), ("y", 2)], [(2, "y"), (1, "x")], "HOUSING") == (True, True)
    assert _strict_and_legacy(spark, s, t, [("x", 1), None], [(1, "x"), (None, None)], "HOUSING") == (False, True)
    assert _strict_and_legacy(spark, s, t, [("x", 1)], None, "HOUSING") == (False, True)


def test_order_ignored_at_every_depth(spark):
    typ = "struct<v:array<int>>"
    assert _strict_and_legacy(spark, typ, typ, ([1, 2],), ([2, 1],), "v") == (True, False)


def test_maps_compare_by_entries(spark):
    s = _df(spark, "ACCT_ID bigint, m map<string,int>", [(1, {"a": 1, "b": 2})])
    t = spark.createDataFrame([(1, {"b": 2, "a": 1})], "ACCT_ID bigint, m map<string,int>")
    assert content.match_flags(s, t, KEY, ["m"]).collect()[0][1] is True


def test_one_sided_columns_are_reported_not_compared(spark):
    s = _df(spark, "ACCT_ID bigint, v string, z string", [(1, "a", "q")])
    t = _df(spark, "ACCT_ID bigint, v string, w string", [(1, "a", "r")])
    report = validate(s, t, KEY, fail_fast=False)
    assert report.passed
    assert report.ignored_columns == {"source_only": ["z"], "target_only": ["w"]}


def test_column_names_match_case_insensitively(spark):
    s = _df(spark, "ACCT_ID bigint, Name string", [(1, "a")])
    t = _df(spark, "ACCT_ID bigint, name string", [(1, "b")])
    assert [tuple(r) for r in content.row_mismatches(s, t, KEY).collect()] == [(1, "Name")]


def test_type_change_is_a_schema_error(spark):
    s = _df(spark, "ACCT_ID bigint, v string", [(1, "01")])
    t = _df(spark, "ACCT_ID bigint, v int", [(1, 1)])
    with pytest.raises(SchemaMismatch):
        validate(s, t, KEY)


# Income-to-assets rule -------------------------------------------------------------------

INCOME = (
    "array<struct<INCM_SOURCE:string,INCOME_CHANNEL_NAME:string,STRATEGY_NAME:string,"
    "INCOME_LAST_MODIFIED_SOURCE_SYSTEM:string,INCOME_REPORTED_TS:timestamp_ntz,ASSETS_AMOUNT:bigint,"
    "UNTAXED_INCOME_AMOUNT:bigint>>"
)
ASSETS = (
    "array<struct<assets_source:string,assets_channel_name:string,assets_strategy_name:string,"
    "assets_last_modified_source_system:string,assets_reported_utc_timestamp:timestamp_ntz,"
    "assets_amount:bigint,untaxed_income_amount:bigint>>"
)
TARGET_ASSETS = (
    "array<struct<assets_amount:bigint,assets_channel_name:string,assets_last_modified_source_system:string,"
    "assets_reported_utc_timestamp:timestamp_ntz,assets_source:string,assets_strategy_name:string,"
    "untaxed_income_amount:bigint>>"
)
TS = dt.datetime(2026, 3, 1, 9, 30, 0, 1)
Q = ("CUSTOMER_PROVIDED", "WEB", "S1", "SYS", TS, 10, None)  # a qualifying income record
NQ = ("BUREAU", "WEB", "S1", "SYS", TS, 10, None)  # has an amount, wrong origin
UNKNOWN = (None, "WEB", "S1", "SYS", TS, 10, None)  # has an amount, NULL origin
M_Q = (10, "WEB", "SYS", TS, "CUSTOMER_PROVIDED", "S1", None)  # Q renamed, target field order
X = ("STORED", None, None, None, None, 5, None)
Y = ("STORED", None, None, None, None, 6, None)
X_T = (5, None, None, None, "STORED", None, None)
Y_T = (6, None, None, None, "STORED", None, None)


def _rule_pair(spark, income, assets, target_assets):
    s = _df(spark, f"ACCT_ID bigint, INCOME {INCOME}, assets {ASSETS}", [(1, income, assets)])
    t = _df(spark, f"ACCT_ID bigint, assets {TARGET_ASSETS}", [(1, target_assets)])
    return s, t


def _check(spark, income, assets, target_assets):
    s, t = _rule_pair(spark, income, assets, target_assets)
    row = rules.check_migration(s, t, KEY, INCOME_TO_ASSETS).collect()[0]
    return row.rule_case, row.ok


@pytest.mark.parametrize(
    "income,assets,target,expected",
    [
        ([Q], [X, Y], [Y_T, X_T], ("carry", True)),
        ([], [X], None, ("carry", False)),
        ([Q, NQ], [], [M_Q], ("derive", True)),
        ([Q, NQ], [], [M_Q, M_Q], ("derive", False)),
        ([Q], None, None, ("derive", False)),
        ([Q], None, [], ("derive", False)),
        ([], None, None, ("empty", True)),
        ([], None, [], ("empty", True)),
        ([], None, [X_T], ("empty", False)),
        (None, None, [X_T], ("empty", False)),
        ([UNKNOWN], None, [X_T], ("empty", False)),
        ([None], None, [None], ("empty", False)),
    ],
)
def test_rule_cases(spark, income, assets, target, expected):
    assert _check(spark, income, assets, target) == expected


def test_no_carry_column_derives_from_income(spark):
    s = _df(spark, f"ACCT_ID bigint, INCOME {INCOME}", [(1, [Q])])
    t = _df(spark, f"ACCT_ID bigint, assets {TARGET_ASSETS}", [(1, None)])
    row = rules.check_migration(s, t, KEY, INCOME_TO_ASSETS).collect()[0]
    assert (row.rule_case, row.ok) == ("derive", False)


def test_missing_income_field_becomes_typed_null(spark):
    partial = INCOME.replace("STRATEGY_NAME:string,", "")
    s = _df(spark, f"ACCT_ID bigint, INCOME {partial}, assets {ASSETS}", [(1, [("CUSTOMER_PROVIDED", "WEB", "SYS", TS, 10, None)], None)])
    t = _df(spark, f"ACCT_ID bigint, assets {TARGET_ASSETS}", [(1, [(10, "WEB", "SYS", TS, "CUSTOMER_PROVIDED", None, None)])])
    row = rules.check_migration(s, t, KEY, INCOME_TO_ASSETS).collect()[0]
    assert (row.rule_case, row.ok) == ("derive", True)


def test_rule_without_its_columns_fails_before_reading(spark):
    s = _df(spark, "ACCT_ID bigint, v string", [(1, "a")])
    with pytest.raises(SchemaMismatch):
        validate(s, s, KEY, rules=[INCOME_TO_ASSETS])
    assert validate(s, s, KEY).passed


def test_every_failing_case_is_counted(spark):
    s = _df(
        spark,
        f"ACCT_ID bigint, INCOME {INCOME}, assets {ASSETS}",
        [(1, [], [X]), (2, [], None), (3, [], None)],
    )
    t = _df(spark, f"ACCT_ID bigint, assets {TARGET_ASSETS}", [(1, None), (2, [X_T]), (3, None)])
    verdicts = {r.rule_case: (r.n_checked, r.n_failed, r.passed) for r in rules.rule_verdicts(
        rules.check_migration(s, t, KEY, INCOME_TO_ASSETS)).collect()}
    assert verdicts == {"carry": (1, 1, False), "derive": (0, 0, True), "empty": (2, 1, False)}
    flags = {r.legacy_case: r.passed for r in legacy.rule_flags(s, t, KEY, INCOME_TO_ASSETS).collect()}
    # The legacy report flags only the case of the first failing key.
    assert flags == {"case1a": True, "case1b": True, "case2": False}


def test_unknown_qualification_escapes_legacy_rule(spark):
    s, t = _rule_pair(spark, [UNKNOWN], None, [X_T])
    assert legacy.legacy_verdicts(s, t, KEY, [INCOME_TO_ASSETS])["rules"] is True
    got = [tuple(r) for r in rules.unchecked_rule_rows(s, t, KEY, INCOME_TO_ASSETS).collect()]
    assert got == [(1, True)]


def test_assets_diff_counts_as_multisets(spark):
    s, t = _rule_pair(spark, [Q, Q], [], [M_Q, X_T, X_T])
    got = [tuple(r) for r in rules.assets_diff(s, t, KEY, INCOME_TO_ASSETS).collect()]
    assert got == [(1, "derive", 1, 2)]
    s, t = _rule_pair(spark, [Q], [], None)
    assert [tuple(r) for r in rules.assets_diff(s, t, KEY, INCOME_TO_ASSETS).collect()] == [(1, "derive", 1, 0)]


def test_schema_field_order_does_not_matter_for_types():
    from parity.functions.types import comparable

    a = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.StringType())])
    b = T.StructType([T.StructField("y", T.StringType()), T.StructField("x", T.LongType())])
    assert comparable(a, b)
    assert not comparable(T.StringType(), T.IntegerType())
    assert not comparable(T.LongType(), T.DoubleType())


def test_compat_policy_reports_legacy_verdicts(spark):
    s = _df(spark, "ACCT_ID bigint, v string", [(1, "a"), (2, "b")])
    t = _df(spark, "ACCT_ID bigint, v string", [(1, None), (2, "b"), (2, "b")])
    strict = validate(s, t, KEY, fail_fast=False)
    compat = validate(s, t, KEY, policy="compat")
    assert [x.status for x in strict.stages] == ["failed", "failed"]
    assert [(x.stage, x.status, x.n_checked, x.n_failed) for x in compat.stages] == [
        ("keys", "passed", 2, 0),
        ("content", "passed", 2, 0),
    ]


def test_canonical_json_text(spark):
    from pyspark.sql import functions as F

    from parity.functions.normalize import canonical_json

    typ = "array<struct<kind:string,cost:bigint>>"
    df = _df(
        spark,
        f"ACCT_ID bigint, HOUSING {typ}",
        [(1, [("RENT", 120000), ("OWNED", None), None, ("OWNED", None)]), (2, []), (3, None)],
    )
    dtype = df.schema["HOUSING"].dataType
    got = {r.ACCT_ID: r.t for r in df.select(KEY, canonical_json(F.col("HOUSING"), dtype).alias("t")).collect()}
    assert got == {
        1: '[null,{"cost":120000,"kind":"RENT"},{"kind":"OWNED"},{"kind":"OWNED"}]',
        2: "[]",
        3: None,
    }


def test_load_pair_accepts_paths_frames_and_transformations(spark, small_dir):
    import os

    from pyspark.sql import functions as F

    from parity import load_pair

    path = os.path.join(small_dir, "orders.parquet")
    src, tgt = load_pair(spark, path, lambda df: df.withColumn("o_totalprice", F.col("o_totalprice") + 1))
    assert src.count() == tgt.count()
    assert [r.columns for r in content.row_mismatches(src, tgt, "o_orderkey").limit(1).collect()] == ["o_totalprice"]
    same_src, same_tgt = load_pair(spark, src, path)
    assert same_tgt.columns == src.columns


def test_align_and_narrow(spark):
    from parity.operators.schema import align_columns, narrow_pair

    s = _df(spark, "ACCT_ID bigint, a string, b int, only_s int", [(1, "x", 1, 0)])
    t = _df(spark, "ACCT_ID bigint, B bigint, a string, only_t int", [(1, 1, "x", 0)])
    s2, t2 = align_columns(s, t, KEY, exclude=["a"])
    assert s2.columns == ["ACCT_ID", "b"] and t2.columns == ["ACCT_ID", "B"]
    s3, t3 = narrow_pair(s, t, KEY, ["a", "missing_ok"], ["only_t"], optional=["missing_ok"])
    assert s3.columns == ["ACCT_ID", "a"] and t3.columns == ["ACCT_ID", "only_t"]
    with pytest.raises(SchemaMismatch):
        narrow_pair(s, t, KEY, ["nope"], [])


def test_null_arrays_without_ansi_mode(spark):
    """With ANSI mode off, size(NULL) is -1; counts and flags must not change."""
    s = _df(spark, f"ACCT_ID bigint, INCOME {INCOME}, assets {ASSETS}", [(1, None, None), (2, [Q], [])])
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        counts = {r.ACCT_ID: (r.n_income, r.n_qualifying) for r in rules.qualifying_counts(s, KEY, INCOME_TO_ASSETS).collect()}
        flags = {r.ACCT_ID: r.has_assets for r in rules.has_items_rows(s, KEY, "assets", "has_assets").collect()}
        cases = {r.ACCT_ID: r.rule_case for r in rules.classify_rows(s, KEY, INCOME_TO_ASSETS).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert counts == {1: (None, 0), 2: (1, 1)}
    assert flags == {1: False, 2: False}
    assert cases == {1: "empty", 2: "derive"}


def test_rule_error_leaves_other_stages_reported(spark):
    # The income amounts are made up for the test; one is planted to fail at run time.
    s, t = _rule_pair(spark, [Q], [], [M_Q])
    bad = s.withColumn(
        "INCOME",
        F.expr("transform(INCOME, x -> named_struct('INCM_SOURCE', x.INCM_SOURCE, 'INCOME_CHANNEL_NAME', "
               "x.INCOME_CHANNEL_NAME, 'STRATEGY_NAME', x.STRATEGY_NAME, 'INCOME_LAST_MODIFIED_SOURCE_SYSTEM', "
               "x.INCOME_LAST_MODIFIED_SOURCE_SYSTEM, 'INCOME_REPORTED_TS', x.INCOME_REPORTED_TS, 'ASSETS_AMOUNT', "
               "CAST(raise_error('bad amount') AS BIGINT), 'UNTAXED_INCOME_AMOUNT', x.UNTAXED_INCOME_AMOUNT))"),
    )
    for fail_fast in (False, True):
        report = validate(bad, t, KEY, rules=[INCOME_TO_ASSETS], fail_fast=fail_fast)
        assert [(x.stage, x.status) for x in report.stages] == [
            ("keys", "passed"),
            ("content", "passed"),
            ("rules", "incomplete"),
        ]


def test_string_drift_kinds(spark):
    import unicodedata

    # Names are made up for the test.
    nfc = unicodedata.normalize("NFC", "Zoë")
    nfd = unicodedata.normalize("NFD", "Zoë")
    rows_s = [(1, "Ann"), (2, nfc), (3, "Ann  Lee"), (4, "ann"), (5, " Ann  LEE"), (6, "Ann"), (7, None), (8, "x")]
    rows_t = [(1, None), (2, nfd), (3, "Ann Lee"), (4, "ANN"), (5, "ann lee"), (6, "Bob"), (7, "y"), (8, "x")]
    s = _df(spark, "ACCT_ID bigint, name string", rows_s)
    t = _df(spark, "ACCT_ID bigint, name string", rows_t)
    got = {r.drift_kind: r.n_keys for r in content.string_drift_kinds(s, t, KEY).collect()}
    assert got == {"lost": 1, "unicode_form": 1, "blanks": 1, "case": 1, "cosmetic": 1, "other": 1, "gained": 1}


def test_report_keeps_lazy_violations(spark):
    s = _df(spark, "ACCT_ID bigint, v string", [(1, "a"), (2, "b"), (3, "c")])
    t = _df(spark, "ACCT_ID bigint, v string", [(1, "a"), (2, "x"), (4, "d")])
    report = validate(s, t, KEY)
    got = sorted((r.ACCT_ID, r.stage, r.detail) for r in report.violations.collect())
    assert got == [(2, "content", "v"), (3, "keys", "missing"), (4, "keys", "extra")]


def test_numeric_drift_kinds(spark):
    rows_s = [(1, 1.0), (2, 0.0), (3, float("nan")), (4, 100.0), (5, 100.0), (6, 100.0), (7, None), (8, 1e6), (9, 5.0)]
    rows_t = [(1, None), (2, -0.0), (3, 1.0), (4, 100.005), (5, 100.5), (6, 102.0), (7, 2.0), (8, 1e6 * (1 + 1e-15)), (9, 5.0)]
    s = _df(spark, "ACCT_ID bigint, v double", rows_s)
    t = _df(spark, "ACCT_ID bigint, v double", rows_t)
    got = {r.drift_kind: r.n_keys for r in content.numeric_drift_kinds(s, t, KEY).collect()}
    assert got == {"lost": 1, "nan": 1, "within_0.01": 1, "within_1": 1, "larger": 1, "gained": 1, "rounding": 1}


def test_exact_numbers_never_drift_by_rounding(spark):
    from decimal import Decimal

    schema = "ACCT_ID bigint, account bigint, balance decimal(20,2), value double"
    s = _df(spark, schema, [(1, 999000000001, Decimal("20000000000.00"), float("inf"))])
    t = _df(spark, schema, [(1, 999000000002, Decimal("20000000000.01"), 1.0)])
    got = {r.column_name: r.drift_kind for r in content.numeric_drift_kinds(s, t, KEY).collect()}
    assert got == {"account": "within_1", "balance": "within_0.01", "value": "infinite"}


def test_pair_that_raises_leaves_the_others(spark):
    from parity import TablePair, validate_pairs

    good = _df(spark, "ACCT_ID bigint, v string", [(1, "a")])
    other = _df(spark, "ACCT_ID bigint, v int", [(1, 1)])
    rows = validate_pairs(spark, [TablePair("types", good, other, KEY), TablePair("good", good, good, KEY)]).collect()
    assert {(r.pair, r.stage, r.status) for r in rows} == {
        ("types", "keys", "incomplete"), ("types", "content", "incomplete"), ("good", "keys", "passed"), ("good", "content", "passed")
    }


def test_pairs_are_validated_independently(spark):
    from parity import TablePair, validate_pairs

    good = _df(spark, "ACCT_ID bigint, v string", [(1, "a"), (2, "b")])
    bad = _df(spark, "ACCT_ID bigint, v string", [(1, "a"), (1, "a"), (3, "z")])
    rows = validate_pairs(spark, [TablePair("first", good, bad, KEY, fail_fast=True), TablePair("second", good, good, KEY)])
    got = {(r.pair, r.stage): (r.status, r.n_checked, r.n_failed) for r in rows.collect()}
    assert got == {
        ("first", "keys"): ("failed", 3, 3),
        ("first", "content"): ("skipped", None, None),
        ("second", "keys"): ("passed", 2, 0),
        ("second", "content"): ("passed", 2, 0),
    }


def test_variant_columns_must_be_excluded(spark):
    df = spark.sql("""SELECT 1L AS ACCT_ID, parse_json('{"a": 1}') AS v""")
    with pytest.raises(SchemaMismatch):
        validate(df, df, KEY)
    assert validate(df, df, KEY, exclude=["v"]).passed


@pytest.mark.parametrize("name", ["n", "status", "source", "target", "n_source", "a.b", "K"])
def test_keys_of_any_name(spark, name):
    """The key may be called anything, dotted or in another case, and be wider on one side."""
    s = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, v string").withColumnRenamed("k", name.lower())
    t = spark.createDataFrame([(1, "x"), (2, "Y"), (3, "z")], "k bigint, v string").withColumnRenamed("k", name)
    for fail_fast in (True, False):
        report = validate(s, t, name.lower(), fail_fast=fail_fast)
        assert [(x.stage, x.n_checked, x.n_failed) for x in report.stages] == [("keys", 3, 0), ("content", 3, 1)]
    assert [tuple(r) for r in report.violations.collect()] == [(2, "content", "v")]
    assert [tuple(r) for r in content.row_mismatches(s, t, name.lower()).collect()] == [(2, "v")]
    assert estimate.estimate_row_mismatch_rate(s, t, name.lower()).first().est_mismatched == 1


def test_added_struct_fields_are_ignored_on_request(spark):
    s = _df(spark, "ACCT_ID bigint, p struct<a: int>, r array<struct<b: int>>", [(1, (1,), [(2,)]), (2, None, None)])
    t = _df(spark, "ACCT_ID bigint, p struct<x: int, a: int>, r array<struct<b: int, y: int>>",
            [(1, (9, 1), [(2, 9)]), (2, (9, None), None)])
    with pytest.raises(SchemaMismatch):
        validate(s, t, KEY)
    stages = validate(s, t, KEY, ignore_added_fields=True).stages
    assert [(x.stage, x.n_failed) for x in stages] == [("keys", 0), ("content", 1)]
    assert [x.status for x in validate(s, t, KEY, policy="compat").stages] == ["passed", "passed"]


def test_single_keys_only_judges_the_rest(spark):
    s = _df(spark, "ACCT_ID bigint, v string", [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")])
    t = _df(spark, "ACCT_ID bigint, v string", [(1, "a"), (2, "b"), (4, "c")])
    report = validate(s, t, KEY, single_keys_only=True)
    assert [(x.stage, x.status, x.n_checked, x.n_failed) for x in report.stages] == [
        ("keys", "passed", 1, 0), ("content", "passed", 1, 0)
    ]
    with pytest.raises(ValueError):
        validate(s, t, KEY, single_keys_only=True, fail_fast=False)


def test_summary_carries_time_and_ignored_columns(spark):
    s = _df(spark, "ACCT_ID bigint, old int", [(1, 1)])
    t = _df(spark, "ACCT_ID bigint, new int", [(1, 1)])
    run = validate(s, t, KEY).summary(spark).schema["stage"].metadata
    assert run["ignored_columns"] == {"source_only": ["old"], "target_only": ["new"]} and run["elapsed_seconds"] > 0


def test_drift_of_a_pair_without_such_columns_is_empty(spark):
    s = _df(spark, "ACCT_ID bigint, d date", [(1, None)])
    assert content.string_drift_kinds(s, s, KEY).count() == content.numeric_drift_kinds(s, s, KEY).count() == 0


def test_values_read_differently_across_float_widths(spark):
    s, t = _df(spark, "ACCT_ID bigint, v float", [(1, 0.1)]), _df(spark, "ACCT_ID bigint, v double", [(1, 0.1)])
    row = content.mismatch_value_pairs(s, t, KEY).first()
    assert row.source_value != row.target_value == "0.1"


def test_assets_diff_of_records_with_fewer_fields(spark):
    income = ", ".join(f"{old}: string" for old, _ in INCOME_TO_ASSETS.field_map)
    assets = ", ".join(f"{new}: string" for _, new in INCOME_TO_ASSETS.field_map)
    s = _df(spark, f"ACCT_ID bigint, INCOME array<struct<{income}>>, assets array<struct<assets_source: string>>", [(1, None, [("a",), ("b",)])])
    t = _df(spark, f"ACCT_ID bigint, assets array<struct<{assets}>>", [(1, [("a", *[None] * 6), ("c", *["x"] * 6), ("c", *["y"] * 6)])])
    assert [tuple(r) for r in rules.assets_diff(s, t, KEY, INCOME_TO_ASSETS).collect()] == [(1, "carry", 1, 2)]
