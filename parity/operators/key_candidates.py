"""Which columns, alone or in pairs, could serve as the key of a table pair."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.normalize import canonical, value_text
from parity.functions.types import column, comparison_type
from parity.operators.schema import shared_columns

TASK_ROWS = 1 << 18
BUCKET_ROWS = 1 << 19
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _without_third_copies(values: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most two copies of each value, with their buckets: a third tells nothing new."""
    order = np.argsort(values)
    values = values[order]
    kept = np.ones(len(values), bool)
    kept[2:] = values[2:] != values[:-2]
    return values[kept], buckets[order[kept]]


def _singles(keys: pa.ChunkedArray) -> tuple[np.ndarray, bool]:
    """The values that occur once, and whether others occur more often."""
    values, counts = np.unique(np.frombuffer(b"".join(keys.to_pylist()), np.uint64), return_counts=True)
    single = values[counts == 1]
    return single, len(single) < len(values)


def key_candidates(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every shared column and every pair of them, with how well it identifies rows.

    ``n_source_single`` and ``n_target_single`` count values held by exactly
    one row of that side and ``n_matched`` those held by exactly one row on
    each; a column is a side's key when every row has a value and none
    repeats.  A NULL part leaves a row without a value.

    Values are compared as 64-bit hashes within buckets that a second, independent
    hash deals.  Each task sends a bucket's hashes as one block of bytes, and
    at most two copies of each, so a value held by a third of all rows costs
    no more than any other.
    """
    shared = sorted(shared_columns(source.schema, target.schema, ()), key=lambda p: p.name)
    numbers = range(len(shared))
    candidates = [*((i, i) for i in numbers), *combinations(numbers, 2)]
    sizes = {"source": source.count(), "target": target.count()}
    n_buckets = sum(sizes.values()) // BUCKET_ROWS + 1

    def dealt(df: DataFrame, side: str) -> DataFrame:
        hashes = []
        for n, p in enumerate(shared):
            common = comparison_type(p.source.dataType, p.target.dataType)
            value = canonical(column(p.name), getattr(p, side).dataType, common)
            value = value if isinstance(common, T.AtomicType) else value_text(value, common)
            hashes += [F.when(value.isNotNull(), F.xxhash64(F.lit(half), value)).alias(f"h{half}_{n}") for half in (0, 1)]

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            if not batches:
                return
            table = pa.Table.from_batches(batches)
            given = [table[f"h0_{n}"].is_valid().to_numpy() for n in numbers]
            halves = [[table[f"h{half}_{n}"].fill_null(0).to_numpy().view(np.uint64) for n in numbers] for half in (0, 1)]
            for candidate, (i, j) in enumerate(candidates):
                whole = given[i] & given[j]
                values, other = (h[i][whole] if i == j else (h[i] * _FACTOR + h[j])[whole] for h in halves)
                buckets = ((other >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.min_scalar_type(n_buckets))
                values, buckets = _without_third_copies(values, buckets)
                ends = 8 * np.cumsum(np.bincount(buckets, minlength=n_buckets))
                block = values[np.argsort(buckets, kind="stable")].tobytes()
                missing = np.zeros(n_buckets, np.int64)
                missing[0] = len(whole) - whole.sum()
                yield pa.record_batch({
                    "candidate": np.full(n_buckets, candidate, np.int32), "bucket": np.arange(n_buckets, dtype=np.int32),
                    "is_source": np.full(n_buckets, side == "source"), "missing": missing,
                    "hashes": pa.array([block[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.binary()),
                })

        rows = df.repartition(sizes[side] // TASK_ROWS + 1).select(*hashes)
        return rows.mapInArrow(deal, "candidate int, bucket int, is_source boolean, missing long, hashes binary")

    def count(table: pa.Table) -> pa.Table:
        source, target = (table.filter(side) for side in (table["is_source"], pc.invert(table["is_source"])))
        (s, s_repeats), (t, t_repeats) = _singles(source["hashes"]), _singles(target["hashes"])
        faults = [any(part["missing"].to_pylist()) or repeats for part, repeats in ((source, s_repeats), (target, t_repeats))]
        matched = len(np.intersect1d(s, t, assume_unique=True))
        row = [table["candidate"][0].as_py(), len(s), len(t), matched, *faults]
        return pa.table({name: [value] for name, value in zip(("candidate", "s", "t", "both", "s_fault", "t_fault"), row, strict=True)}).cast(counted)

    counted = pa.schema([
        ("candidate", pa.int32()), ("s", pa.int64()), ("t", pa.int64()), ("both", pa.int64()), ("s_fault", pa.bool_()), ("t_fault", pa.bool_()),
    ])
    per_bucket = (
        dealt(source, "source").unionByName(dealt(target, "target")).groupBy("candidate", "bucket")
        .applyInArrow(count, "candidate int, s long, t long, both long, s_fault boolean, t_fault boolean")
    )
    names = F.array(*[F.lit(",".join(shared[i].name for i in sorted({i, j}))) for i, j in candidates])
    counts = per_bucket.groupBy("candidate").agg(
        F.sum("s").alias("n_source_single"), F.sum("t").alias("n_target_single"), F.sum("both").alias("n_matched"),
        (~F.bool_or("s_fault")).alias("is_source_key"), (~F.bool_or("t_fault")).alias("is_target_key"),
    )
    return counts.select(F.get(names, F.col("candidate")).alias("columns"), *counts.columns[1:])
