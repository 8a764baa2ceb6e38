"""Record linkage of renumbered keys: planted links, shared values, repeated rows and NULLs."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from parity.operators.links import match_probabilities, renumbered_links

SCHEMA = "id long, name string, balance decimal(18,2), opened date, tags array<string>, city string"
COLUMNS = ["name", "balance", "opened"]


def _links(source, target):
    found = renumbered_links(source, target, "id", COLUMNS, ["tags", "city"]).collect()
    assert all(0.5 <= r.match_probability <= 1 for r in found)
    return {r.source_key: r.target_key for r in found}


def test_planted_renumbering_with_a_block_of_a_third_of_all_rows(spark):
    """Every third record shares balance and date; names then tell them apart, unless they are lost too."""
    n = 3000
    source = spark.range(n, numPartitions=6).select(
        "id",
        F.concat(F.lit("n"), F.col("id")).alias("name"),
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("decimal(18,2)").alias("balance"),
        F.when(F.col("id") % 3 == 0, F.lit(dt.date(2020, 1, 1))).otherwise(F.date_add(F.lit(dt.date(1990, 1, 1)), F.col("id").cast("int"))).alias("opened"),
        F.array(F.lit("b"), F.lit("a")).alias("tags"),
        F.concat(F.lit("c"), F.col("id") % 50).alias("city"),
    )
    moved = F.col("id") % 5 == 0
    target = source.select(
        F.when(moved, F.col("id") + 10_000).otherwise(F.col("id")).alias("id"),
        F.when(F.col("id") % 50 != 10, F.col("name")).alias("name"),  # a fifth of those that moved lost it
        F.col("balance").cast("decimal(20,2)").alias("balance"), "opened", F.array(F.lit("a"), F.lit("b")).alias("tags"), "city",
    )
    gone, new = source.filter("id % 7 != 1 OR id % 5 = 0"), target.filter("id % 11 != 2 OR id > 9999")
    got = _links(gone, new)
    expected = {i: i + 10_000 for i in range(0, n, 5) if i % 50 != 10 or i % 3}
    assert {k: v for k, v in got.items() if k in expected} == expected
    assert all(v == k + 10_000 for k, v in got.items())


def test_ambiguous_repeated_and_empty_records(spark):
    day, other = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    source = [
        (1, "a", 1, day, ["x"], "P"), (1, "a", 1, day, ["x"], "P"), (1, "old", 9, other, None, None),  # one account, several rows
        (2, "b", 2, day, ["x"], "P"), (3, "b", 2, day, ["x"], "P"),  # twins
        (4, None, None, day, ["x"], "P"), (5, "e", 5, day, None, None), (None, "n", 3, day, [], "P"), (6, "f", 6, day, ["x"], "Q"),
    ]
    target = [
        (-1, "a", 1, other, ["x"], "P"), (-1, "a", 1, day, ["x"], "P"), (-2, "b", 2, day, ["x"], "P"), (-4, None, None, day, ["x"], "P"),
        (-5, "e", 5, None, ["x"], "P"), (None, "n", 3, day, [], "P"), (6, "a", 1, day, ["x"], "P"), (-6, "f", 7, day, [], "Q"),
    ]
    make = lambda rows: spark.createDataFrame(rows, SCHEMA.replace("decimal(18,2)", "long"))
    got = _links(make(source), make(target))
    assert got == {1: -1, 5: -5}
    assert renumbered_links(make(source), make(target).limit(0), "id", COLUMNS).count() == 0
    assert renumbered_links(make([]), make([]), "id", COLUMNS).count() == 0


def test_estimated_weights_follow_the_data():
    """Pairs drawn from the model: the estimate finds the share of matches and tells reliable columns from noise."""
    rng = np.random.default_rng(0)
    chance = np.array([0.01, 0.01, 0.01, 0.02, 0.5])
    patterns, truth = {}, {}
    for _ in range(20_000):
        same = rng.random() < 0.6
        left_out = None if rng.random() < (0.9 if same else 0.0034) else rng.integers(3)
        head = [int(i != left_out) for i in range(3)]
        tail = [int(rng.random() < p) for p in ((0.95, 0.5) if same else (0.02, 0.5))]
        name = "".join(map(str, head + tail))
        patterns[name] = patterns.get(name, 0) + 1
        truth[name] = truth.get(name, 0) + same
    got = match_probabilities(patterns, chance, 3)
    for name, n in patterns.items():
        if n > 200:
            assert abs(got[name] - truth[name] / n) < 0.08
