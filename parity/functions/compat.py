"""The legacy verdicts: how the legacy check compared values, blind spots included.

The ``COMPAT`` policy reproduces these so that old sign-offs can be compared
with strict results.  Values are brought to a text or sorted form per type:

* an array of structs becomes a sorted array of JSON texts, one per record
  with fields in name order (a NULL record reads like a record of NULLs);
* another array is sorted;
* a struct becomes one JSON text with fields in name order, so a NULL struct
  reads like a struct of NULL fields and timestamps are cut to milliseconds;
* anything else is compared as it is.

A column then fails only when the comparison is *false*: a NULL on either
side makes the comparison unknown, and unknown was never reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _record_json(e: Column, names: list[str]) -> Column:
    return F.to_json(F.struct(*[e.getField(n).alias(n) for n in names]))


def compat_form(col: Column, dtype: T.DataType, fields: list[str] | None = None) -> Column:
    """The form the legacy check compared ``col`` on; ``fields`` are the source's field names."""
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        names = fields if fields is not None else sorted(f.name for f in dtype.elementType.fields)
        return F.sort_array(F.transform(col, lambda e: _record_json(e, names)))
    if isinstance(dtype, T.ArrayType):
        return F.sort_array(col)
    if isinstance(dtype, T.StructType):
        names = fields if fields is not None else sorted(f.name for f in dtype.fields)
        return _record_json(col, names)
    return col


def source_fields(dtype: T.DataType) -> list[str] | None:
    """Field names the legacy check used for a column: the source's, sorted."""
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return sorted(f.name for f in dtype.elementType.fields)
    if isinstance(dtype, T.StructType):
        return sorted(f.name for f in dtype.fields)
    return None


def compat_pass(a: Column, a_type: T.DataType, b: Column, b_type: T.DataType) -> Column:
    """The legacy verdict for one column: false only when the comparison is false.

    Both sides use the source's field names, as the legacy check did.
    """
    names = source_fields(a_type)
    eq = compat_form(a, a_type, names) == compat_form(b, b_type, names)
    return F.coalesce(eq, F.lit(True))
