"""Order-independent forms of nested values, and the match predicates built on them.

The canonical form of a value is what two columns are compared on:

* struct fields are rebuilt in name order, so ``{a:1, b:2}`` equals ``{b:2, a:1}``;
* arrays are sorted after their elements are made canonical, so they compare
  as multisets at every depth (``[1, 1, 2]`` still differs from ``[1, 2]``);
* maps become sorted arrays of entries;
* leaves are cast to the common type of both sides.

A NULL struct stays NULL (it is not turned into a struct of NULL fields) and
NULL stays distinct from an empty array.  Equality is then ``<=>``, under
which NaN equals NaN and 0.0 equals -0.0.  Everything is built from Spark
expressions (``sort_array``, ``transform``, ``struct``) and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.types import comparison_type, find_field, name_rule


def canonical_type(ctype: T.DataType) -> T.DataType:
    """The Spark type of :func:`canonical`'s result for comparison type ``ctype``."""
    if isinstance(ctype, T.StructType):
        return T.StructType([T.StructField(f.name, canonical_type(f.dataType), True) for f in ctype.fields])
    if isinstance(ctype, T.ArrayType):
        return T.ArrayType(canonical_type(ctype.elementType), True)
    if isinstance(ctype, T.MapType):
        entry = T.StructType(
            [
                T.StructField("key", canonical_type(ctype.keyType), True),
                T.StructField("value", canonical_type(ctype.valueType), True),
            ]
        )
        return T.ArrayType(entry, True)
    return ctype


def _same_shape(dtype: T.DataType, ctype: T.DataType) -> bool:
    """True when a value of ``dtype`` already is canonical for ``ctype``."""
    if isinstance(ctype, T.StructType):
        if not isinstance(dtype, T.StructType) or len(dtype.fields) != len(ctype.fields):
            return False
        return all(
            a.name == b.name and _same_shape(a.dataType, b.dataType) for a, b in zip(dtype.fields, ctype.fields)
        )
    if isinstance(ctype, (T.ArrayType, T.MapType)):
        return False
    return dtype == ctype


def canonical(col: Column, dtype: T.DataType, ctype: T.DataType | None = None) -> Column:
    """Canonical form of ``col`` (of type ``dtype``) for comparison type ``ctype``.

    ``ctype`` defaults to the column's own comparison type, which is what a
    table compared with itself uses.
    """
    if ctype is None:
        ctype = comparison_type(dtype, dtype)
    if _same_shape(dtype, ctype):
        return col
    if isinstance(ctype, T.StructType):
        known = name_rule()
        by_name = {known(f.name): f for f in dtype.fields}
        parts = []
        for cf in ctype.fields:
            sf = by_name[known(cf.name)]
            parts.append(canonical(col.getField(sf.name), sf.dataType, cf.dataType).alias(cf.name))
        return F.when(col.isNull(), F.lit(None).cast(canonical_type(ctype))).otherwise(F.struct(*parts))
    if isinstance(ctype, T.ArrayType):
        elem, celem = dtype.elementType, ctype.elementType
        if _same_shape(elem, celem):
            return F.sort_array(col)
        return F.sort_array(F.transform(col, lambda e: canonical(e, elem, celem)))
    if isinstance(ctype, T.MapType):
        kt, vt = dtype.keyType, dtype.valueType
        entries = F.transform(
            F.map_entries(col),
            lambda e: F.struct(
                canonical(e.getField("key"), kt, ctype.keyType).alias("key"),
                canonical(e.getField("value"), vt, ctype.valueType).alias("value"),
            ),
        )
        return F.sort_array(entries)
    return col.cast(ctype)


def conform(col: Column, dtype: T.DataType, like: T.DataType) -> Column:
    """``col`` (of type ``dtype``) with only the struct fields that ``like`` has, in its order, at every depth.

    Values are kept unchanged; NULL structs stay NULL.
    """
    if dtype == like:
        return col
    if isinstance(dtype, T.StructType) and isinstance(like, T.StructType):
        shared = [(find_field(dtype, f.name), f) for f in like.fields]
        parts = [conform(col.getField(own.name), own.dataType, f.dataType).alias(f.name) for own, f in shared if own]
        return F.when(col.isNotNull(), F.struct(*parts))
    if isinstance(dtype, T.ArrayType) and isinstance(like, T.ArrayType):
        return F.transform(col, lambda e: conform(e, dtype.elementType, like.elementType))
    return col


def match(a: Column, a_type: T.DataType, b: Column, b_type: T.DataType) -> Column:
    """True when both values are NULL or equal in canonical form; never NULL.

    This single predicate covers scalars (by value across numeric widths),
    arrays (multisets at every depth), structs (fields by name) and arrays of
    structs.  It raises :class:`SchemaMismatch` for incomparable types.
    """
    ctype = comparison_type(a_type, b_type)
    return canonical(a, a_type, ctype).eqNullSafe(canonical(b, b_type, ctype))


def match_scalar(a: Column, b: Column) -> Column:
    """Equal or both NULL; NULL against a value is a mismatch.  Never NULL."""
    return a.eqNullSafe(b)


def match_array(a: Column, a_type: T.DataType, b: Column, b_type: T.DataType) -> Column:
    """Multiset equality of two arrays: order is ignored, repeats count."""
    return match(a, a_type, b, b_type)


def match_struct(a: Column, a_type: T.DataType, b: Column, b_type: T.DataType) -> Column:
    """Struct equality with fields matched by name whatever their order."""
    return match(a, a_type, b, b_type)


def match_struct_array(a: Column, a_type: T.DataType, b: Column, b_type: T.DataType) -> Column:
    """Multiset equality of records, ignoring element order and field order."""
    return match(a, a_type, b, b_type)


def canonical_json(col: Column, dtype: T.DataType, fields: list[str] | None = None) -> Column:
    """One order-independent text for a struct or an array of structs.

    Each record becomes a JSON object with its fields in name order (or in
    the order of ``fields``, which also chooses them) and NULL fields left
    out; a NULL record becomes ``null``.  For an array the record texts are
    sorted by code point, repeats kept, and joined with commas inside
    brackets.  A NULL input gives NULL.
    """
    elem = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype
    if not isinstance(elem, T.StructType):
        raise TypeError(f"canonical_json needs a struct or an array of structs, got {dtype.simpleString()}")
    names = fields if fields is not None else sorted((f.name for f in elem.fields), key=name_rule())

    def record(e: Column) -> Column:
        body = F.to_json(F.struct(*[e.getField(n).alias(n) for n in names]))
        return F.when(e.isNull(), F.lit("null")).otherwise(body)

    if isinstance(dtype, T.ArrayType):
        texts = F.sort_array(F.transform(col, record))
        return F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(record(col))


# JSON options that keep timestamps to the microsecond (the default cuts to milliseconds).
FULL_PRECISION_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def value_text(col: Column, dtype: T.DataType) -> Column:
    """A readable text for any value that tells apart values that do not match.

    Atomic values use Spark's cast to string (timestamps keep microseconds,
    doubles print the shortest round-tripping form); nested values print
    their canonical form as JSON.
    """
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(F.struct(canonical(col, dtype).alias("v")), FULL_PRECISION_JSON)
    return col.cast("string")
