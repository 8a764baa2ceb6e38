"""Jobs that explain failures: renamed fields, changed records, hotspots and audit samples, against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from parity.functions.collections import INCOME_TO_ASSETS
from parity.operators.audit_sample import weighted_sample
from parity.operators.field_map import discovered_field_map
from parity.operators.hotspots import mismatch_hotspots
from parity.operators.record_changes import cheapest_pairs, record_changes
from parity.plans import accounts


def test_renames_are_found_without_being_told(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = {r.target_field: r.source_field for r in accounts.account_field_map(spark, folder).collect()}
        renames = {f"assets.{new}": f"INCOME.{old}" for old, new in INCOME_TO_ASSETS.field_map}
        assert len(renames) == 7 and {k: v for k, v in found.items() if k.startswith("assets.")} == renames


def test_field_map_counts_by_hand(spark):
    at = dt.datetime(2020, 1, 1)
    source = spark.createDataFrame(
        [(1, "a", 5, [("x", 1.5), ("y", None)], at), (2, "b", 6, None, at), (3, "c", 7, [("z", 2.0)], None), (4, "d", 0, [], at), (4, "d", 0, [], at)],
        "k int, name string, n int, items array<struct<code: string, v: double>>, at timestamp_ntz",
    )
    target = spark.createDataFrame(
        [(1, "a", ["y", "x", "x", None], 5.0, "5", at), (2, "b!", ["b"], None, "6", at), (3, "c", ["z", "q"], 7.0, None, at), (4, "d", ["d"], 0.0, "", at)],
        "k long, NAME string, codes array<string>, amount double, text string, at timestamp_ntz",
    )
    got = {tuple(r) for r in discovered_field_map(source, target, "k").collect()}
    # "b" stood in the name of account 2, numbers never equal texts, and "b!" stood nowhere.
    assert got == {("codes", "items.code", 5, 3), ("amount", "n", 2, 2)}


def test_cheapest_pairs_equal_all_orders():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n, m = rng.integers(1, 7, 2)
        costs = rng.integers(0, 6, (n, m)).astype(float)
        pairs = cheapest_pairs(costs)
        wide = costs if n <= m else costs.T
        best = min(sum(wide[i, j] for i, j in enumerate(order)) for order in itertools.permutations(range(wide.shape[1]), wide.shape[0]))
        assert len(pairs) == len({i for i, _ in pairs}) == len({j for _, j in pairs}) == min(n, m)
        assert sum(costs[i, j] for i, j in pairs) == best


def test_record_changes():
    a, b, c = ("1", "x", None), ("2", "x", None), ("2", "y", "z")
    assert record_changes([a, b, b], [b, a, b], 3) == []
    assert record_changes([a, None, a], [b, a], 3) == [(2, 0, [0]), (1, None, [])] or record_changes([a, None, a], [b, a], 3) == [(0, 0, [0]), (1, None, [])]
    assert record_changes([None], [c, None, c], 3) == [(None, 0, []), (None, 2, [])]
    assert record_changes([None], [c], 3) == [(0, 0, [0, 1, 2])]


def test_changed_records_add_up_to_the_record_diff(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        missing, unexpected = Counter(), Counter()
        for r in accounts.changed_asset_records(spark, folder).collect():
            assert (r.expected_record is None) == (r.change == "added") and (r.held_record is None) == (r.change == "lost")
            assert (r.changed_fields is not None) == (r.change == "changed") and r.expected_record != r.held_record
            missing[r.ACCT_ID] += r.change != "added"
            unexpected[r.ACCT_ID] += r.change != "lost"
        diff = [r for r in accounts.assets_record_diff(spark, folder).collect() if r.n_missing or r.n_unexpected]
        assert {r.ACCT_ID: (r.n_missing, r.n_unexpected) for r in diff} == {k: (missing[k], unexpected[k]) for k in missing}


def test_planted_hotspot_and_brute_force(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(2000):
        a, b, c = rng.randrange(8) or None, rng.choice("xyz"), rng.randrange(300)
        rows.append((a, b, c, rng.random() < (0.3 if (a, b) == (3, "y") else 0.04)))
    table = spark.createDataFrame(rows, "a int, b string, c int, bad boolean")
    got = {tuple(r) for r in mismatch_hotspots(table, ["c", "a", "b"], F.col("bad")).collect()}
    share, hot = Fraction(sum(r[3] for r in rows), len(rows)), {}
    for size in (1, 2, 3):
        for fixed in itertools.combinations(range(3), size):
            for values in {tuple(r[i] for i in fixed) for r in rows}:
                cell = [r[3] for r in rows if tuple(r[i] for i in fixed) == values]
                wider = [dict(zip(fixed, values)).items() > set(h) for h in hot]
                if sum(cell) >= 5 and Fraction(sum(cell), len(cell)) >= 3 * share and not any(wider):
                    hot[tuple(zip(fixed, values))] = (len(cell), sum(cell))
    expected = {(",".join("abc"[i] for i, _ in h), dict(h).get(2), dict(h).get(0), dict(h).get(1), *n) for h, n in hot.items()}
    assert got == expected and any(g[0] == "a,b" and g[2:4] == (3, "y") for g in got)
    assert mismatch_hotspots(table.limit(0), ["a", "b"], F.col("bad")).count() == 0


def test_weighted_sample_of_a_hot_stratum(spark):
    """Nearly all rows in one stratum, dealt over many ranges, against a plain running total."""
    rng = random.Random(8)
    rows = [(i, "hot" if i % 10 else None, int(rng.paretovariate(0.8))) for i in range(5000)] + [(9000, "none", 0), (9001, "none", None)]
    got = weighted_sample(spark.createDataFrame(rows, "id int, s string, w long").repartition(7), "s", "id", F.col("w"), points=50)
    expected = set()
    for s in ("hot", None):
        own = [(i, w) for i, stratum, w in rows if stratum == s]
        total, start = sum(w for _, w in own), 0
        for i, w in own:
            n = sum(start * 100 < (2 * k + 1) * total <= (start + w) * 100 for k in range(50))
            start += w
            if n:
                expected.add((s, i, n))
    assert {tuple(r) for r in got.collect()} == expected and sum(r[2] for r in expected) == 100
