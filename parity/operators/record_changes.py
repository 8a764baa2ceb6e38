"""Which record of an array became which: edited records told from lost and added ones.

Equal records are set aside in pairs.  The rest are paired so that as few
fields as possible differ in total, an assignment problem that Spark has no
expression for; it is solved per row in Arrow batches, for failing rows only.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.collections import MigrationRule
from parity.functions.normalize import FULL_PRECISION_JSON, value_text
from parity.functions.types import named
from parity.operators.keys import SOURCE_ROW, TARGET_ROW, KeyLike, key_columns, once_pairs
from parity.operators.rules import RuleCheck

Record = tuple[str | None, ...] | None


def cheapest_pairs(costs: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs with the least total cost, as many as the shorter side has.

    Rows join one by one: each takes the cheapest chain of reassignments that
    ends at a free column, by prices that make all present pairs optimal.
    """
    if costs.shape[0] > costs.shape[1]:
        return [(row, col) for col, row in cheapest_pairs(costs.T)]
    n_rows, n_cols = costs.shape
    row_price, col_price = np.zeros(n_rows), np.zeros(n_cols)
    owner = np.full(n_cols, -1)
    for new in range(n_rows):
        distance, came_from, done = np.full(n_cols, np.inf), np.full(n_cols, -1), np.zeros(n_cols, bool)
        row, last, travelled = new, -1, 0.0
        while True:
            through = travelled + costs[row] - row_price[row] - col_price
            better = ~done & (through < distance)
            distance[better], came_from[better] = through[better], last
            last = int(np.where(done, np.inf, distance).argmin())
            travelled, row = distance[last], owner[last]
            if row < 0:
                break
            done[last] = True
        row_price[new] += travelled
        row_price[owner[done]] += travelled - distance[done]
        col_price[done] -= travelled - distance[done]
        while last >= 0:
            before = came_from[last]
            owner[last] = owner[before] if before >= 0 else new
            last = before
    return [(int(row), col) for col, row in enumerate(owner) if row >= 0]


def _differing(a: Record, b: Record, n_fields: int) -> list[int]:
    if a is None or b is None:
        return [] if a is b else list(range(n_fields))
    return [i for i, (x, y) in enumerate(zip(a, b)) if x != y]


def record_changes(expected: list[Record], held: list[Record], n_fields: int) -> list[tuple[int | None, int | None, list[int]]]:
    """(expected, held, differing fields) by position, for all records that have no equal on the other side."""
    places: defaultdict[Record, list[int]] = defaultdict(list)
    for at, record in enumerate(held):
        places[record].append(at)
    lost = []
    for at, record in enumerate(expected):
        if places[record]:
            places[record].pop()
        else:
            lost.append(at)
    added = sorted(at for left in places.values() for at in left)
    diffs = [[_differing(expected[a], held[b], n_fields) for b in added] for a in lost]
    pairs = cheapest_pairs(np.array([[len(d) for d in row] for row in diffs], float)) if lost and added else []
    out = [(lost[i], added[j], diffs[i][j]) for i, j in pairs]
    paired = Counter(a for a, _, _ in out), Counter(b for _, b, _ in out)
    return out + [(a, None, []) for a in lost if a not in paired[0]] + [(None, b, []) for b in added if b not in paired[1]]


def changed_records(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """For each key that fails ``rule``: the records that were ``changed``, ``lost`` or ``added``.

    ``changed_fields`` names the differing fields of a changed record; both
    records are shown as JSON, NULL where there is none.
    """
    cols = key_columns(key)
    check = RuleCheck.of(rule, source.schema, target.schema)
    pairs = once_pairs(source, target, key, check.source_columns, check.target_columns)
    cased = pairs.select(*named(cols), check.case().alias("rule_case"), SOURCE_ROW, TARGET_ROW)
    case = F.col("rule_case")
    failing = cased.filter(~check.ok(case)).select(
        *named(cols), check.expected_canonical(case).alias("__expected"), check.target_canonical(case).alias("__held")
    )
    fields = sorted(failing.schema["__expected"].dataType.elementType.fields, key=lambda f: f.name)
    names = [f.name for f in fields]

    def compared(records: str) -> Column:
        return F.transform(records, lambda r: F.when(r.isNotNull(), F.array(*[value_text(r[f.name], f.dataType) for f in fields])))

    returned = T.ArrayType(T.StructType.fromDDL("e int, h int, changed_fields string"))
    kind = pa.list_(pa.struct([("e", pa.int32()), ("h", pa.int32()), ("changed_fields", pa.string())]))

    @F.arrow_udf(returnType=returned)
    def match(expected: pa.Array, held: pa.Array) -> pa.Array:
        rows = []
        for a, b in zip(expected.to_pylist(), held.to_pylist()):
            sides = [[None if r is None else tuple(r) for r in side] for side in (a, b)]
            rows.append([
                (e, h, ",".join(names[i] for i in diff) if diff else None) for e, h, diff in record_changes(*sides, len(names))
            ])
        return pa.array(rows, kind)

    def shown(records: str, at: str) -> Column:
        text = F.coalesce(F.to_json(F.get(records, F.col(at)), FULL_PRECISION_JSON), F.lit("null"))
        return F.when(F.col(at).isNotNull(), text)

    found = failing.select("*", F.explode(match(compared("__expected"), compared("__held"))).alias("__x")).select("*", "__x.*")
    change = F.when(F.col("h").isNull(), "lost").when(F.col("e").isNull(), "added").otherwise("changed")
    return found.select(
        *named(cols), change.alias("change"), "changed_fields",
        shown("__expected", "e").alias("expected_record"), shown("__held", "h").alias("held_record"),
    )
