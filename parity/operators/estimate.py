"""Cheap estimates to run before an exact reconciliation.

* :func:`approx_key_overlap` sketches the key sets (theta sketches,
  mergeable per task) in one scan of the key columns and no shuffle:
  distinct keys per side and, from the sketches' intersection, the shared
  keys.
* :func:`estimate_row_mismatch_rate` compares one fingerprint per key, which
  shuffles a few bytes for each key instead of its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.normalize import canonical, value_text
from parity.functions.types import column, comparison_type, named
from parity.operators.content import ContentCheck
from parity.operators.keys import SOURCE_ROW, TARGET_ROW, KeyLike, all_not_null, key_columns, key_exprs, key_types, once_pairs


def _key_value(df: DataFrame, key: KeyLike, types: dict[str, T.DataType]) -> Column:
    """The value the sketch counts, in the type both sides share: the key itself where it can be, else a hash."""
    parts = key_exprs(df, key, types)
    single = len(parts) == 1 and isinstance(next(iter(types.values())), (T.IntegerType, T.LongType, T.StringType))
    return parts[0] if single else F.xxhash64(*parts)


def approx_key_overlap(source: DataFrame, target: DataFrame, key: KeyLike, lg_k: int = 16) -> DataFrame:
    """One row: estimated distinct non-NULL keys per side and keys on both sides.

    Each side's keys go into a theta sketch (``2**lg_k`` nominal entries,
    exact below that many keys, relative error about ``1 / sqrt(2**lg_k)``
    above); the shared keys are estimated from the sketches' intersection.
    Sketches merge per task, so this is one scan of the key columns and one
    global aggregate, with no shuffle of keys.
    """
    cols = key_columns(key)
    types = key_types(key, source, target)
    value_s, value_t = _key_value(source, key, types), _key_value(target, key, types)
    s = source.filter(all_not_null(cols)).select(value_s.alias("k"), F.lit(0).alias("side"))
    t = target.filter(all_not_null(cols)).select(value_t.alias("k"), F.lit(1).alias("side"))
    sk = s.unionByName(t).agg(
        F.theta_sketch_agg(F.when(F.col("side") == 0, F.col("k")), lg_k).alias("s"),
        F.theta_sketch_agg(F.when(F.col("side") == 1, F.col("k")), lg_k).alias("t"),
    )
    return sk.select(
        F.theta_sketch_estimate("s").cast("double").alias("source_keys"),
        F.theta_sketch_estimate("t").cast("double").alias("target_keys"),
        F.theta_sketch_estimate(F.theta_intersection("s", "t")).cast("double").alias("shared_keys"),
    )


def fingerprint(check: ContentCheck, side: str) -> Column:
    """One 64-bit hash of the compared values of a ``source`` or ``target`` row, each in the type both sides share.

    Nested values enter as canonical text, and a NULL marker beside each value
    keeps a NULL from hiding in the hash.
    """
    parts: list[Column] = [F.lit(0)]
    for pair in check.columns:
        own, name = getattr(pair, side).dataType, getattr(pair, f"{side}_name")
        common = comparison_type(pair.source.dataType, pair.target.dataType)
        value = canonical(column(name), own, common)
        parts += [value if isinstance(common, T.AtomicType) else value_text(value, common), column(name).isNull()]
    return F.xxhash64(*parts)


def estimate_row_mismatch_rate(source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()) -> DataFrame:
    """One row: mismatched keys and their share among keys present once on each side.

    Each side is reduced to a count and a 64-bit fingerprint of the compared
    values per key, and only these are joined.  Every key is checked, whatever
    the table size; two different rows share a fingerprint with a chance of
    about 1 in 2**64.
    """
    check = ContentCheck.of(source, target, key, exclude)
    s = source.select(*named(check.key), fingerprint(check, "source").alias("fingerprint"))
    t = target.select(*named(check.key), fingerprint(check, "target").alias("fingerprint"))
    pairs = once_pairs(s, t, list(check.key), ["fingerprint"], ["fingerprint"])
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(SOURCE_ROW).fingerprint != F.col(TARGET_ROW).fingerprint).alias("bad")
    )
    return agg.select(
        F.col("bad").cast("double").alias("est_mismatched"),
        F.when(F.col("n") > 0, F.col("bad") / F.col("n")).otherwise(F.lit(0.0)).cast("double").alias("est_rate"),
    )
