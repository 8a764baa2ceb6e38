"""Which source field each renamed target field came from, found from the values alone.

Both tables are paired by key once.  A target value that the source's field of
the same name doesn't explain is looked up in all other source fields of its
row, and the counts per pair of fields tell where a field came from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.types import column, name_rule, widen
from parity.operators.keys import SOURCE_ROW, TARGET_ROW, KeyLike, key_columns, once_pairs


def leaf_fields(schema: T.StructType) -> list[tuple[str, tuple[str, ...], T.DataType]]:
    """Every field that holds single values, with its path, its steps and its type; arrays count as what they hold."""
    out = []
    for field in schema.fields:
        dtype = field.dataType
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, T.StructType):
            out += [(f"{field.name}.{path}", (field.name, *steps), leaf) for path, steps, leaf in leaf_fields(dtype)]
        elif isinstance(dtype, T.AtomicType):
            out.append((field.name, (field.name,), dtype))
    return out


def _values(value: Column, dtype: T.DataType, steps: tuple[str, ...]) -> Column:
    """All values under a path as one array, whatever arrays lie on the way."""
    if isinstance(dtype, T.ArrayType):
        return F.flatten(F.transform(F.coalesce(value, F.array().cast(dtype)), lambda e: _values(e, dtype.elementType, steps)))
    if isinstance(dtype, T.StructType) and steps:
        return _values(value.getField(steps[0]), dtype[steps[0]].dataType, steps[1:])
    return F.array(value)


def _kind(dtype: T.DataType) -> str:
    """Values compare only with values of the same kind."""
    if isinstance(dtype, T.NumericType):
        return "number"
    return "timestamp" if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) else dtype.typeName()


def _labelled(kind: str) -> Callable[[Column], Column]:
    return lambda text: F.concat(F.lit(f"{kind}:"), text)


def _field_values(row: str, table: DataFrame, skip: set[str], number: T.DataType) -> Column:
    """An array of (path, distinct non-NULL values as comparable texts) for all fields of a row."""
    known = name_rule()
    entries = []
    for path, steps, leaf in leaf_fields(table.schema):
        if known(path) in skip:
            continue
        found = _values(F.col(row).getField(steps[0]), table.schema[steps[0]].dataType, steps[1:])
        common = number if _kind(leaf) == "number" else T.TimestampNTZType() if _kind(leaf) == "timestamp" else leaf
        texts = F.transform(found.cast(T.ArrayType(common)).cast("array<string>"), _labelled(_kind(leaf)))
        entries.append(F.struct(F.lit(path).alias("path"), F.array_distinct(F.array_compact(texts)).alias("values")))
    return F.array(*entries)


def discovered_field_map(source: DataFrame, target: DataFrame, key: KeyLike, min_share: float = 0.5) -> DataFrame:
    """The source field that best explains each target field's new values: ``target_field, source_field, n_values, n_found``.

    Counts distinct values per row over the keys held once on each side.
    ``n_values`` are those that the source field of the same path lacks,
    ``n_found`` those of them that ``source_field`` has; target fields for
    which no source field finds ``min_share`` are left out.  Numbers compare
    by value whatever their type.
    """
    known = name_rule()
    skip = {known(c) for c in key_columns(key)}
    numbers = [leaf for table in (source, target) for _, _, leaf in leaf_fields(table.schema) if _kind(leaf) == "number"]
    number = reduce(lambda a, b: (widen(a, b) or T.DoubleType()) if a else b, numbers, None) or T.LongType()
    pairs = once_pairs(source, target, key, source.columns, target.columns)
    fields = pairs.select(
        _field_values(SOURCE_ROW, source, skip, number).alias("source"), _field_values(TARGET_ROW, target, skip, number).alias("target")
    )
    same = lambda a, b: (F.lower(a) == F.lower(b)) if known is str.lower else a == b
    new = fields.select("source", F.explode("target").alias("t")).select(
        "source", F.col("t.path").alias("target_field"),
        F.array_except("t.values", F.flatten(F.transform(F.filter("source", lambda s: same(s["path"], F.col("t.path"))), lambda s: s["values"]))).alias("new"),
    ).filter(F.size("new") > 0)
    hits = F.filter(
        F.transform("source", lambda s: F.struct(s["path"].alias("path"), F.size(F.array_intersect(s["values"], F.col("new"))).alias("n"))),
        lambda s: (s["n"] > 0) & ~same(s["path"], F.col("target_field")),
    )
    # The entry without a path counts the values themselves.
    counted = new.select("target_field", F.explode(F.array_append(hits, F.struct(F.lit(None).cast("string").alias("path"), F.size("new").alias("n")))).alias("x"))
    sums = counted.groupBy("target_field", F.col("x.path").alias("source_field")).agg(F.sum("x.n").alias("n"))
    found = F.col("source_field").isNotNull()
    best = sums.groupBy("target_field").agg(
        F.max(F.when(~found, F.col("n"))).alias("n_values"), F.min(F.when(found, F.struct(-F.col("n"), "source_field"))).alias("best")
    )
    return best.select("target_field", "best.source_field", "n_values", (-F.col("best").getField("col1")).alias("n_found")).filter(
        F.col("n_found") >= min_share * F.col("n_values")
    )
