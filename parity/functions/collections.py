"""Column functions for migrating a nested collection from one array column to another.

A :class:`MigrationRule` says what the target array must hold for each source
row:

* ``carry``  - the source already has records in ``carry_col``: they are
  carried over unchanged;
* ``derive`` - otherwise, the records of ``source_col`` that qualify are
  renamed field by field (``field_map``) into target records;
* ``empty``  - otherwise the target array must be NULL or empty.

A record qualifies when one of its amount fields is non-NULL (zero counts)
and its origin field equals ``origin_value`` exactly.  Strict qualification
is never unknown: a NULL origin or a NULL record does not qualify.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Income record field -> asset record field, as the new system names them.
INCOME_TO_ASSETS_FIELDS = (
    ("INCM_SOURCE", "assets_source"),
    ("INCOME_CHANNEL_NAME", "assets_channel_name"),
    ("STRATEGY_NAME", "assets_strategy_name"),
    ("INCOME_LAST_MODIFIED_SOURCE_SYSTEM", "assets_last_modified_source_system"),
    ("INCOME_REPORTED_TS", "assets_reported_utc_timestamp"),
    ("ASSETS_AMOUNT", "assets_amount"),
    ("UNTAXED_INCOME_AMOUNT", "untaxed_income_amount"),
)

CARRY, DERIVE, EMPTY = "carry", "derive", "empty"
RULE_CASES = (CARRY, DERIVE, EMPTY)


@dataclass(frozen=True)
class MigrationRule:
    """Declarative description of a nested-collection migration."""

    source_col: str = "INCOME"
    target_col: str = "assets"
    carry_col: str | None = "assets"
    field_map: tuple[tuple[str, str], ...] = INCOME_TO_ASSETS_FIELDS
    amount_fields: tuple[str, ...] = ("ASSETS_AMOUNT", "UNTAXED_INCOME_AMOUNT")
    origin_field: str | None = "INCM_SOURCE"
    origin_value: str = "CUSTOMER_PROVIDED"
    name: str = field(default="income_to_assets", compare=False)


INCOME_TO_ASSETS = MigrationRule()


def element_fields(dtype: T.DataType) -> dict[str, T.DataType]:
    """Field name -> type of the struct elements of an array type (empty if none)."""
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return {f.name: f.dataType for f in dtype.elementType.fields}
    return {}


def has_items(col: Column | None) -> Column:
    """True for a non-NULL array with at least one element (a NULL element counts).

    Never NULL; an absent column (``None``) gives false.
    """
    if col is None:
        return F.lit(False)
    return F.coalesce(F.size(col) > 0, F.lit(False))


def qualifies(e: Column, rule: MigrationRule, fields: dict[str, T.DataType], strict: bool = True) -> Column:
    """Whether one record qualifies for conversion.

    Strict results are never NULL.  With ``strict=False`` the legacy
    three-valued result is kept: an amount with a NULL origin is unknown.
    Amount fields the record type lacks are skipped; with none at all,
    nothing qualifies.
    """
    amounts = [e.getField(a).isNotNull() for a in rule.amount_fields if a in fields]
    if not amounts:
        return F.lit(False)
    cond = amounts[0]
    for a in amounts[1:]:
        cond = cond | a
    if rule.origin_field and rule.origin_field in fields:
        cond = cond & (e.getField(rule.origin_field) == F.lit(rule.origin_value))
    return F.coalesce(cond, F.lit(False)) if strict else cond


def filter_qualifying(col: Column, rule: MigrationRule, fields: dict[str, T.DataType]) -> Column:
    """The qualifying records of an array, repeats kept, in their order."""
    return F.filter(col, lambda e: qualifies(e, rule, fields))


def has_qualifying(col: Column, rule: MigrationRule, fields: dict[str, T.DataType]) -> Column:
    """Whether any record qualifies; false for a NULL or empty array.  Never NULL."""
    return F.coalesce(F.exists(col, lambda e: qualifies(e, rule, fields)), F.lit(False))


def count_qualifying(col: Column, rule: MigrationRule, fields: dict[str, T.DataType]) -> Column:
    """How many records qualify, repeats counted; 0 for a NULL or empty array."""
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(filter_qualifying(col, rule, fields)))


def remapped_type(rule: MigrationRule, fields: dict[str, T.DataType], target_fields: dict[str, T.DataType]) -> T.StructType:
    """Record type produced by :func:`remap_elements`.

    A field the source record lacks takes its type from the target record,
    or string when the target lacks it too.
    """
    out = []
    for old, new in rule.field_map:
        dtype = fields.get(old) or target_fields.get(new) or T.StringType()
        out.append(T.StructField(new, dtype, True))
    return T.StructType(out)


def remap_record(e: Column, rule: MigrationRule, fields: dict[str, T.DataType], rtype: T.StructType) -> Column:
    parts = []
    for (old, new), f in zip(rule.field_map, rtype.fields):
        value = e.getField(old) if old in fields else F.lit(None).cast(f.dataType)
        parts.append(value.alias(new))
    return F.when(e.isNull(), F.lit(None).cast(rtype)).otherwise(F.struct(*parts))


def remap_elements(
    col: Column,
    rule: MigrationRule,
    fields: dict[str, T.DataType],
    target_fields: dict[str, T.DataType] | None = None,
) -> Column:
    """Rename every record's mapped fields to the target names and drop the rest.

    Values are kept unchanged (no cast, no time-zone shift); a NULL record
    stays NULL and a source field that does not exist becomes a typed NULL.
    """
    rtype = remapped_type(rule, fields, target_fields or {})
    return F.transform(col, lambda e: remap_record(e, rule, fields, rtype))


def rule_case(carry: Column | None, source: Column, rule: MigrationRule, fields: dict[str, T.DataType]) -> Column:
    """carry when there are records to carry, else derive when one qualifies, else empty."""
    return (
        F.when(has_items(carry), F.lit(CARRY))
        .when(has_qualifying(source, rule, fields), F.lit(DERIVE))
        .otherwise(F.lit(EMPTY))
    )
