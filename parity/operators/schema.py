"""Schema alignment: which columns and nested fields are compared, and how.

These operators read only the two schemas.  Names match case-insensitively
(as Spark resolves them by default) and are spelled as in the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parity.functions.normalize import conform
from parity.functions.types import SchemaMismatch, column, comparable, find_field, name_rule, named, nested_fields, short_type
from parity.operators.keys import KeyLike, key_columns

KEY, EXCLUDED, SOURCE_ONLY, TARGET_ONLY, SHARED, TYPE_ERROR = (
    "key",
    "excluded",
    "source_only",
    "target_only",
    "shared",
    "type_error",
)


@dataclass(frozen=True)
class ColumnPair:
    """One column as it appears on each side (``None`` where absent)."""

    name: str
    source: T.StructField | None
    target: T.StructField | None
    status: str

    @property
    def source_name(self) -> str:
        return self.source.name if self.source else self.name

    @property
    def target_name(self) -> str:
        return self.target.name if self.target else self.name


def align_schemas(
    source: T.StructType, target: T.StructType, key: KeyLike, exclude: Sequence[str] = ()
) -> list[ColumnPair]:
    """Every top-level column found on either side, with its comparison status.

    Source columns come first in source order, then target-only columns in
    target order.  ``shared`` means the types are equal up to struct field
    order and lossless numeric widening; other shared names are ``type_error``.
    """
    known = name_rule()
    keys = {known(k) for k in key_columns(key)}
    skip = {known(c) for c in exclude}
    tmap = {known(f.name): f for f in target.fields}
    seen = set()
    out = []
    for f in source.fields:
        low = known(f.name)
        seen.add(low)
        other = tmap.get(low)
        if low in keys:
            status = KEY
        elif low in skip:
            status = EXCLUDED
        elif other is None:
            status = SOURCE_ONLY
        elif comparable(f.dataType, other.dataType):
            status = SHARED
        else:
            status = TYPE_ERROR
        out.append(ColumnPair(f.name, f, other, status))
    for f in target.fields:
        low = known(f.name)
        if low in seen:
            continue
        status = KEY if low in keys else EXCLUDED if low in skip else TARGET_ONLY
        out.append(ColumnPair(f.name, None, f, status))
    return out


def shared_columns(
    source: T.StructType, target: T.StructType, key: KeyLike, exclude: Sequence[str] = ()
) -> list[ColumnPair]:
    """The columns that are compared; raises :class:`SchemaMismatch` for type errors."""
    pairs = align_schemas(source, target, key, exclude)
    bad = [p for p in pairs if p.status == TYPE_ERROR]
    if bad:
        detail = ", ".join(
            f"{p.name}: {short_type(p.source.dataType)} against {short_type(p.target.dataType)}" for p in bad
        )
        raise SchemaMismatch(f"columns cannot be compared: {detail}")
    return [p for p in pairs if p.status == SHARED]


def align_columns(
    source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Both tables projected to the key plus their shared columns, less exclusions."""
    cols = key_columns(key)
    pairs = shared_columns(source.schema, target.schema, key, exclude)
    return (
        source.select(*named([*cols, *[p.source_name for p in pairs]])),
        target.select(*named([*cols, *[p.target_name for p in pairs]])),
    )


def without_added_fields(source: DataFrame, target: DataFrame) -> DataFrame:
    """The target without struct fields, at any depth, that the source's column of that name lacks."""
    cols = []
    for f in target.schema.fields:
        own = find_field(source.schema, f.name)
        cols.append(conform(column(f.name), f.dataType, own.dataType).alias(f.name) if own else column(f.name))
    return target.select(*cols)


def narrow_pair(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    source_columns: Sequence[str],
    target_columns: Sequence[str],
    optional: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Each side narrowed to the key and its own column list.

    Columns named in ``optional`` are dropped from a list when the table
    lacks them; any other absent column raises :class:`SchemaMismatch`.
    """
    cols = key_columns(key)

    def pick(df: DataFrame, wanted: Sequence[str], side: str) -> DataFrame:
        known = name_rule()
        have = {known(f.name): f.name for f in df.schema.fields}
        chosen = []
        for c in wanted:
            if known(c) in have:
                chosen.append(have[known(c)])
            elif c not in optional:
                raise SchemaMismatch(f"{side} has no column {c}")
        return df.select(*named([*cols, *chosen]))

    return pick(source, source_columns, "source"), pick(target, target_columns, "target")


_ALIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("pair", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("in_source", T.BooleanType()),
        T.StructField("in_target", T.BooleanType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def alignment_rows(pair: str, source: T.StructType, target: T.StructType, key: KeyLike, exclude=()) -> list[tuple]:
    return [
        (
            pair,
            p.name,
            p.source is not None,
            p.target is not None,
            short_type(p.source.dataType) if p.source else None,
            short_type(p.target.dataType) if p.target else None,
            p.status,
        )
        for p in align_schemas(source, target, key, exclude)
    ]


def column_alignment_report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The alignment of one or more table pairs as a small DataFrame."""
    return spark.createDataFrame(rows, _ALIGNMENT_SCHEMA)


_NESTED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("in_source", T.BooleanType()),
        T.StructField("in_target", T.BooleanType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
    ]
)


def nested_field_rows(source: T.StructType, target: T.StructType) -> list[tuple]:
    """Every nested field path on either side with its presence and short type."""

    def paths(schema: T.StructType) -> dict[str, tuple[str, T.DataType]]:
        known, out = name_rule(), {}
        for f in schema.fields:
            for path, dtype in nested_fields(f.dataType, f.name):
                out[known(path)] = (path, dtype)
        return out

    s, t = paths(source), paths(target)
    rows = []
    for low, (path, dtype) in s.items():
        other = t.get(low)
        rows.append((path, True, other is not None, short_type(dtype), short_type(other[1]) if other else None))
    for low, (path, dtype) in t.items():
        if low not in s:
            rows.append((path, False, True, None, short_type(dtype)))
    return rows


def nested_field_report(spark: SparkSession, source: T.StructType, target: T.StructType) -> DataFrame:
    """Every field of every struct (or struct array element) at any depth, on each side."""
    return spark.createDataFrame(nested_field_rows(source, target), _NESTED_SCHEMA)


__all__ = [
    "ColumnPair",
    "SchemaMismatch",
    "align_columns",
    "align_schemas",
    "alignment_rows",
    "column_alignment_report",
    "narrow_pair",
    "nested_field_report",
    "nested_field_rows",
    "shared_columns",
    "without_added_fields",
]
