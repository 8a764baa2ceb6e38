"""Legacy verdicts on accounts whose outcome is known by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from parity import INCOME_TO_ASSETS
from parity.operators import legacy

NOON = dt.datetime(2026, 3, 1, 12)
HELD = ("CUSTOMER_PROVIDED", "web", "growth", "crm", NOON, 100, None)
OTHER = ("CUSTOMER_PROVIDED", "web", "growth", "crm", NOON, 101, None)
LATER = ("CUSTOMER_PROVIDED", "web", "growth", "crm", NOON.replace(microsecond=999), 100, None)  # the same millisecond
ESTIMATED = ("ESTIMATE", "web", "growth", "crm", NOON, 100, None)

# Name and records of an account before the move, name and assets after it, and the failures expected.
CASES = [
    ("assets carried over", "a", None, [HELD, OTHER], "a", [OTHER, HELD], set()),
    ("assets changed", "a", None, [HELD], "a", [OTHER], {"2"}),
    ("assets lost", "a", None, [HELD], "a", None, {"2"}),
    ("time differs within a millisecond", "a", None, [HELD], "a", [LATER], set()),
    ("income became assets", "a", [HELD, ESTIMATED], None, "a", [HELD], set()),
    ("income was dropped", "a", [HELD], [], "a", None, {"1a"}),
    ("no income qualifies", "a", [ESTIMATED], None, "a", [], set()),
    ("assets from nowhere", "a", [ESTIMATED], None, "a", [HELD], {"1b"}),
    ("name changed", "a", [ESTIMATED], None, "b", None, {"content"}),
    ("name lost", "a", [ESTIMATED], None, None, None, set()),
    ("name gained", None, [ESTIMATED], None, "b", None, set()),
]


@pytest.mark.parametrize("name,income,assets,new_name,new_assets,expected", [c[1:] for c in CASES], ids=[c[0] for c in CASES])
def test_known_verdicts(spark, small_dir, name, income, assets, new_name, new_assets, expected):
    before = spark.read.parquet(os.path.join(small_dir, "legacy_accounts.parquet")).select("ACCT_ID", "name", "INCOME", "assets").schema
    after = spark.read.parquet(os.path.join(small_dir, "migrated_accounts.parquet")).select("ACCT_ID", "name", "assets").schema
    fields = [f.name for f in before["assets"].dataType.elementType.fields]
    records = new_assets and [dict(zip(fields, r, strict=True)) for r in new_assets]
    source = spark.createDataFrame([(7, name, income, assets)], before)
    target = spark.createDataFrame([(7, new_name, records)], after)
    got = legacy.legacy_summary(source, target, "ACCT_ID", [INCOME_TO_ASSETS]).first()
    failed = {case for case in ("1a", "1b", "2") if got[f"first_{case}"] is not None}
    assert got["bad_keys"] == 0 and failed | ({"content"} if got["content_failures"] else set()) == expected
