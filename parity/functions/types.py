"""Type rules for comparing a source column with its target counterpart.

Two columns are comparable when their types are equal, differ only in the
order of struct fields (at any depth), or differ by a lossless numeric
widening such as decimal(18,2) to decimal(20,2).  Anything else is a schema
error: comparing a string with a number, for example, would otherwise be
silently coerced by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """Raised when two columns cannot be compared value by value."""


def column(name: str) -> Column:
    """The top-level column of this name, which may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def named(names: Iterable[str]) -> list[Column]:
    """The top-level columns of these names; see :func:`column`."""
    return [column(n) for n in names]


def name_rule() -> Callable[[str], str]:
    """What the session makes of names before it compares them: lower case, unless it is case-sensitive."""
    session = SparkSession.getActiveSession()
    sensitive = session is not None and session.conf.get("spark.sql.caseSensitive") == "true"
    return str if sensitive else str.lower


def find_field(schema: T.StructType, name: str) -> T.StructField | None:
    """The field of this name by the session's case rule, or None."""
    known = name_rule()
    return next((f for f in schema.fields if known(f.name) == known(name)), None)


# Decimal digits needed to hold every value of each integral type.
_INTEGRAL_DIGITS = {
    T.ByteType: 3,
    T.ShortType: 5,
    T.IntegerType: 10,
    T.LongType: 20,
}
# Integral types that a double holds exactly (|v| < 2**53).
_EXACT_IN_DOUBLE = (T.ByteType, T.ShortType, T.IntegerType)


def short_type(dtype: T.DataType) -> str:
    """Spark's short type name, such as ``decimal(18,2)`` or ``array<string>``."""
    return dtype.simpleString()


def _is_integral(dtype: T.DataType) -> bool:
    return type(dtype) in _INTEGRAL_DIGITS


def _decimal_of(dtype: T.DataType) -> T.DecimalType | None:
    if isinstance(dtype, T.DecimalType):
        return dtype
    if _is_integral(dtype):
        return T.DecimalType(_INTEGRAL_DIGITS[type(dtype)], 0)
    return None


def widen(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The narrowest type both atomic types convert to without loss, or None."""
    if a == b:
        return a
    if _is_integral(a) and _is_integral(b):
        return a if _INTEGRAL_DIGITS[type(a)] >= _INTEGRAL_DIGITS[type(b)] else b
    if isinstance(a, T.DecimalType) or isinstance(b, T.DecimalType):
        da, db = _decimal_of(a), _decimal_of(b)
        if da is None or db is None:
            return None
        scale = max(da.scale, db.scale)
        digits = max(da.precision - da.scale, db.precision - db.scale)
        if digits + scale > 38:
            return None
        return T.DecimalType(digits + scale, scale)
    floats = (T.FloatType, T.DoubleType)
    if isinstance(a, floats) and isinstance(b, floats):
        return T.DoubleType()
    for x, y in ((a, b), (b, a)):
        if isinstance(x, floats) and isinstance(y, _EXACT_IN_DOUBLE):
            return T.DoubleType()
    return None


def comparison_type(source: T.DataType, target: T.DataType, path: str = "") -> T.DataType:
    """The type both sides are brought to before comparison.

    Struct fields are taken from the source, matched to the target by name
    by the session's case rule, and listed in name order so that field order plays
    no part.  Fields only the target has are not compared.  Raises
    :class:`SchemaMismatch` when a source field is missing from the target
    or two leaves have no lossless common type.
    """
    where = path or "<column>"
    variant = getattr(T, "VariantType", None)
    if variant is not None and (isinstance(source, variant) or isinstance(target, variant)):
        raise SchemaMismatch(f"{where}: variant values have no equality; exclude the column")
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        known = name_rule()
        by_name = {known(f.name): f for f in target.fields}
        fields = []
        for f in sorted(source.fields, key=lambda f: known(f.name)):
            other = by_name.get(known(f.name))
            if other is None:
                raise SchemaMismatch(f"{where}.{f.name} is missing from the target")
            fields.append(
                T.StructField(f.name, comparison_type(f.dataType, other.dataType, f"{where}.{f.name}"), True)
            )
        return T.StructType(fields)
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        return T.ArrayType(comparison_type(source.elementType, target.elementType, f"{where}[]"), True)
    if isinstance(source, T.MapType) and isinstance(target, T.MapType):
        return T.MapType(
            comparison_type(source.keyType, target.keyType, f"{where}{{key}}"),
            comparison_type(source.valueType, target.valueType, f"{where}{{value}}"),
            True,
        )
    if isinstance(source, (T.StructType, T.ArrayType, T.MapType)) or isinstance(
        target, (T.StructType, T.ArrayType, T.MapType)
    ):
        raise SchemaMismatch(f"{where}: {short_type(source)} against {short_type(target)}")
    common = widen(source, target)
    if common is None:
        raise SchemaMismatch(f"{where}: {short_type(source)} against {short_type(target)}")
    return common


def comparable(source: T.DataType, target: T.DataType) -> bool:
    """True when the two types are equal up to field order and lossless widening."""
    try:
        comparison_type(source, target)
        comparison_type(target, source)
    except SchemaMismatch:
        return False
    return True


def nested_fields(dtype: T.DataType, prefix: str) -> list[tuple[str, T.DataType]]:
    """Every field of every struct inside ``dtype``, as ``(path, type)`` pairs.

    Paths use ``[]`` for array elements and ``.`` before a field name, for
    example ``HOUSING[].cost``.  Map keys and values are not descended into.
    """
    out: list[tuple[str, T.DataType]] = []
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            path = f"{prefix}.{f.name}"
            out.append((path, f.dataType))
            out.extend(nested_fields(f.dataType, path))
    elif isinstance(dtype, T.ArrayType):
        out.extend(nested_fields(dtype.elementType, f"{prefix}[]"))
    return out
