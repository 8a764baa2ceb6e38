"""Properties of the strict comparison on generated tables.

A table with unique, non-NULL keys matches itself whatever the order of
rows, array elements and struct fields; any single changed value is found,
in exactly its key and column; the partition count never changes a verdict.
"""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parity import validate
from parity.operators.content import row_mismatches

SOURCE_SCHEMA = (
    "k bigint, name string, score double, tags array<string>, "
    "info struct<city:string,n:int>, recs array<struct<kind:string,cost:bigint>>"
)
TARGET_SCHEMA = (
    "k bigint, name string, score double, tags array<string>, "
    "info struct<n:int,city:string>, recs array<struct<cost:bigint,kind:string>>"
)

text = st.one_of(st.none(), st.sampled_from(["a", "b", "A", "a ", "é", ""]))
score = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, float("nan"), -2.25]))
tags = st.one_of(st.none(), st.lists(text, max_size=4))
info = st.one_of(st.none(), st.tuples(text, st.one_of(st.none(), st.integers(-3, 3))))
recs = st.one_of(
    st.none(), st.lists(st.one_of(st.none(), st.tuples(text, st.one_of(st.none(), st.integers(0, 3)))), max_size=4)
)
row = st.tuples(text, score, tags, info, recs)
table = st.lists(row, min_size=1, max_size=12)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _source(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SOURCE_SCHEMA)


def _shuffled_target(spark, rows, seed):
    rnd = random.Random(seed)
    out = []
    for i, (name, sc, tg, inf, rc) in enumerate(rows):
        tg = None if tg is None else rnd.sample(tg, len(tg))
        inf = None if inf is None else (inf[1], inf[0])
        rc = None if rc is None else [None if r is None else (r[1], r[0]) for r in rnd.sample(rc, len(rc))]
        out.append((i, name, sc, tg, inf, rc))
    rnd.shuffle(out)
    return spark.createDataFrame(out, TARGET_SCHEMA)


@SETTINGS
@given(rows=table, seed=st.integers(0, 1000))
def test_table_matches_its_shuffled_self(spark, rows, seed):
    s = _source(spark, rows)
    t = _shuffled_target(spark, rows, seed)
    assert row_mismatches(s, t, "k").count() == 0


@SETTINGS
@given(rows=table, seed=st.integers(0, 1000), which=st.integers(0, 100))
def test_a_single_changed_value_is_found(spark, rows, seed, which):
    s = _source(spark, rows)
    t = _shuffled_target(spark, rows, seed)
    key = which % len(rows)
    name = rows[key][0]
    changed = "changed" if name != "changed" else "other"
    t = t.withColumn("name", F.when(F.col("k") == key, F.lit(changed)).otherwise(F.col("name")))
    assert [tuple(r) for r in row_mismatches(s, t, "k").collect()] == [(key, "name")]


@SETTINGS
@given(rows=table, seed=st.integers(0, 1000), parts=st.integers(1, 5))
def test_partition_count_does_not_change_verdicts(spark, rows, seed, parts):
    s = _source(spark, rows)
    t = _shuffled_target(spark, rows, seed).filter(F.col("k") != 0)
    plain = validate(s, t, "k", fail_fast=False).stages
    spread = validate(s, t, "k", fail_fast=False, num_partitions=parts).stages
    assert plain == spread
