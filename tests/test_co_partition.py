"""Tables kept by key for a long check: balanced parts, reused partitioning, settings put back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parity import validate
from parity.operators import keys, pairs


def _skewed(spark, n: int):
    """A third of the rows share one key and differ, a sixth have no key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END")
    return spark.range(n, numPartitions=12).select(key.alias("k"), F.col("id").alias("value"), F.lit("a").alias("`dotted.name"))


def test_hot_keys_and_nulls_do_not_fill_one_part(spark):
    source, target = _skewed(spark, 30_000), _skewed(spark, 30_600)
    with pairs.co_partition(source, target, "k", 10) as (s, t):
        for kept, n in ((s, 30_000), (t, 30_600)):
            sizes = [r.n for r in kept.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
            assert len(sizes) == 10 and max(sizes) < 1.3 * sum(sizes) / 10
            assert kept.agg(F.sum(keys.N_ROWS)).first()[0] == n
            assert set(source.columns) < set(kept.columns)
        joined = keys.pair_profiles(s, t, "k", ["value"], ["value"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan.split("Union")[1].split("InMemoryRelation")[0]
        got = {tuple(r) for r in keys.reconcile_keys(s, t, "k").collect()}
    assert got == {tuple(r) for r in keys.reconcile_keys(source, target, "k").collect()}


def test_validation_over_kept_tables_gives_the_same_report(spark):
    source = _skewed(spark, 3000).filter("k != 7 OR value = 0")
    target = source.withColumn("value", F.when(F.col("k") == 11, None).otherwise(F.col("value")))
    for fail_fast in (True, False):
        plain, kept = (validate(source, target, "k", fail_fast=fail_fast, num_partitions=n).stages for n in (0, 6))
        assert plain == kept and plain[1].n_failed == 1


def test_an_error_releases_kept_tables_and_settings(spark):
    names = ["spark.sql.shuffle.partitions", *pairs.PARTS]
    before = [spark.conf.get(name, None) for name in names]
    failing = _skewed(spark, 100).withColumn("value", F.raise_error(F.lit("broken")).cast("long"))
    with pytest.raises(Exception, match="broken"):
        with pairs.co_partition(_skewed(spark, 100), failing, "k", 5):
            pass
    assert [spark.conf.get(name, None) for name in names] == before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
