"""Pairing the rows of both sides by key.

:func:`paired_rows` is what the content and rule checks run on: one row per
key present exactly once on each side, with both versions of the row side by
side.  It is built from the key profiles, so repeated keys are dropped after
map-side combining and never multiply rows in a join.

:func:`pair_rows` is the plain inner join (m x n rows for a key held m and n
times), for reading both values of a column side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from parity.functions.types import column, named
from parity.operators.keys import (
    N_ROWS,
    N_SOURCE,
    N_TARGET,
    OK,
    SOURCE_ROW,
    STATUS,
    TARGET_ROW,
    KeyLike,
    all_not_null,
    any_null,
    combined_rows,
    key_columns,
    key_exprs,
    key_profile,
    key_types,
    once_pairs,
    pair_profiles,
    weight,
)
from parity.sources.session import session_settings

# Keeps the number of parts from being changed at run time.
PARTS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def paired_rows(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    source_columns: Sequence[str],
    target_columns: Sequence[str],
) -> DataFrame:
    """Keys present exactly once on each side, with structs ``SOURCE_ROW`` and ``TARGET_ROW``."""
    return once_pairs(source, target, key, source_columns, target_columns)


def join_rows(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    source_columns: Sequence[str],
    target_columns: Sequence[str],
) -> DataFrame:
    """:func:`paired_rows` for tables known to hold every key once on each side: a plain join."""
    types = key_types(key, source, target)
    s = source.select(*key_exprs(source, key, types), F.struct(*named(source_columns)).alias(SOURCE_ROW))
    t = target.select(*key_exprs(target, key, types), F.struct(*named(target_columns)).alias(TARGET_ROW))
    return s.join(t, key_columns(key), "inner")


def pair_rows(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    source_columns: Sequence[str],
    target_columns: Sequence[str],
) -> DataFrame:
    """Every (source row, target row) pair with equal non-NULL key.

    Output columns are the key, then ``source_<col>`` and ``target_<col>``.
    Each side is narrowed to the columns asked for before the join.
    """
    cols = key_columns(key)
    s = source.select(*named(cols), *[column(c).alias(f"source_{c}") for c in source_columns])
    t = target.select(*named(cols), *[column(c).alias(f"target_{c}") for c in target_columns])
    return s.join(t, on=cols, how="inner")


def smallest_keys(
    source: DataFrame, target: DataFrame, key: KeyLike, n: int, once: bool, candidates: int = 4
) -> list[Row]:
    """The ``n`` smallest non-NULL keys held on both sides (exactly once each when ``once``).

    First tries the ``candidates * n`` smallest source keys, found with a
    top-k (at most that many rows per partition reach one task, no shuffle
    of all keys), and counts only those on both sides through a broadcast of
    at most ``candidates * n`` keys.  Every source key up to the largest
    candidate is a candidate, so when ``n`` keys qualify they are the ``n``
    smallest overall.  Otherwise the keys of both tables are reconciled in
    full, which is exact in every case.
    """
    cols = key_columns(key)
    spark = source.sparkSession
    k = n * candidates
    taken = source.select(*named(cols)).filter(all_not_null(cols)).orderBy(*named(cols)).limit(k).collect()
    keys = spark.createDataFrame(list({tuple(r) for r in taken}), source.select(*named(cols)).schema)

    def counts(df: DataFrame, name: str) -> DataFrame:
        hit = df.select(*named(cols)).join(F.broadcast(keys), cols, "left_semi")
        return hit.groupBy(*named(cols)).agg(F.count(F.lit(1)).alias(name))

    both = counts(source, "n_s").join(counts(target, "n_t"), cols, "inner")
    if once:
        both = both.filter((F.col("n_s") == 1) & (F.col("n_t") == 1))
    chosen = both.select(*named(cols)).orderBy(*named(cols)).limit(n).collect()
    if len(chosen) == n or len(taken) < k:
        return chosen
    prof = pair_profiles(source, target, key).filter(column(cols[0]).isNotNull())
    if once:
        prof = prof.filter(F.col(STATUS) == OK)
    else:
        prof = prof.filter((F.col(N_SOURCE) > 0) & (F.col(N_TARGET) > 0))
    return prof.select(*named(cols)).orderBy(*named(cols)).limit(n).collect()


def sample_pairs(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    source_columns: Sequence[str],
    target_columns: Sequence[str],
    n: int = 100,
) -> DataFrame:
    """The ``n`` smallest keys present once on each side, paired, for a cheap trial.

    The keys come from :func:`smallest_keys`; at most ``n`` of them are
    broadcast to pick the rows, so no full-width row is shuffled.
    """
    cols = key_columns(key)
    chosen = smallest_keys(source, target, key, n, once=True)
    keys = F.broadcast(source.sparkSession.createDataFrame(chosen, source.select(*named(cols)).schema))
    s = source.select(*named(cols), *[column(c).alias(f"source_{c}") for c in source_columns]).join(keys, cols, "left_semi")
    t = target.select(*named(cols), *[column(c).alias(f"target_{c}") for c in target_columns]).join(keys, cols, "left_semi")
    return s.join(t, on=cols, how="inner")


def first_violation(violations: DataFrame, key: KeyLike, n: int = 1) -> DataFrame:
    """The ``n`` violations with the smallest keys (NULL keys last), as a counterexample.

    Planned as a top-n per partition merged on one task, never a global sort.
    """
    cols = key_columns(key)
    return violations.orderBy(*[c.asc_nulls_last() for c in named(cols)]).limit(n)


def side_stats(df: DataFrame, key: KeyLike, side: str) -> DataFrame:
    """One row: ``side``, all rows, rows with a NULL key, distinct non-NULL keys.

    Distinct keys come from a map-side combined count per key, not from a
    global distinct over raw rows; NULL-key rows are only counted.
    """
    cols = key_columns(key)
    keyed = key_profile(df, key).select(
        F.col(N_ROWS).alias("__rows"), F.lit(0).alias("__nulls"), F.lit(1).alias("__keys")
    )
    nulls = df.filter(any_null(cols)).select(weight(df).alias("__rows"), weight(df).alias("__nulls"), F.lit(0).alias("__keys"))
    return keyed.unionByName(nulls).agg(
        F.lit(side).alias("side"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("__nulls"), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.coalesce(F.sum("__keys"), F.lit(0)).cast("bigint").alias("n_distinct_keys"),
    )


@contextmanager
def co_partition(
    source: DataFrame, target: DataFrame, key: KeyLike, n: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Both tables combined by key, hash-partitioned into ``n`` parts and kept for the block.

    Each key becomes one row before anything is shuffled (see
    :func:`parity.operators.keys.combined_rows`), so no part outgrows the
    others, however often a key is repeated or NULL.  Key profiles of these
    tables, and the joins between them, reuse the partitioning instead of
    shuffling again.  Kept data spills to disk when memory is short and is
    released when the block ends, also after an error.  With ``n == 0`` both
    tables are yielded unchanged and nothing is kept.
    """
    if n <= 0:
        yield source, target
        return
    types = key_types(key, source, target)
    kept: list[DataFrame] = []
    try:
        # Aggregations take their number of parts from the session. The caches are filled
        # here, as only a filled one tells the planner its partitioning.
        with session_settings(source.sparkSession, PARTS | {"spark.sql.shuffle.partitions": str(n)}):
            for table in (source, target):
                kept.append(combined_rows(table, key, types).persist(StorageLevel.MEMORY_AND_DISK))
                kept[-1].count()
        yield kept[0], kept[1]
    finally:
        for table in kept:
            table.unpersist()
