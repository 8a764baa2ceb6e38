"""Checking a nested-collection migration rule row by row.

For each key present once on each side, the source row's case decides what
the target array must be (see :mod:`parity.functions.collections`):

* ``carry``  - the same records as the source's carry column, as a multiset;
* ``derive`` - exactly the qualifying source records, renamed, as a multiset;
* ``empty``  - NULL or no elements.

Records compare field by field by name, both NULL or equal, timestamps to
the microsecond.  A NULL target fails ``carry`` and ``derive``.  The three
cases are evaluated in one projection (``when`` evaluates only the branch a
row needs), so one pass over the paired rows checks every case.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.collections import (
    CARRY,
    DERIVE,
    EMPTY,
    RULE_CASES,
    MigrationRule,
    count_qualifying,
    element_fields,
    filter_qualifying,
    has_items,
    has_qualifying,
    qualifies,
    remap_elements,
    remapped_type,
    rule_case,
)
from parity.functions.normalize import canonical, canonical_type, conform
from parity.functions.types import SchemaMismatch, column, comparison_type, find_field, named
from parity.operators.keys import SOURCE_ROW, TARGET_ROW, KeyLike, key_columns, once_pairs
from parity.operators.pairs import paired_rows


def with_fields(records: Column, wanted: T.ArrayType, given: T.ArrayType) -> Column:
    """Records (of type ``given``) in the type ``wanted``, with NULL for fields they lack."""
    have = element_fields(given)

    def record(e: Column) -> Column:
        fields = wanted.elementType.fields
        values = [(e.getField(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
        return F.when(e.isNotNull(), F.struct(*values))

    return F.transform(records, record)


@dataclass(frozen=True)
class RuleCheck:
    """A :class:`MigrationRule` resolved against the two schemas.

    Construction checks everything the rule reads, so a missing column or an
    incomparable record type fails before any data is touched.
    """

    rule: MigrationRule
    source_col: str
    target_col: str
    carry_col: str | None
    source_fields: dict
    target_type: T.ArrayType
    carry_type: T.ArrayType | None
    derived_type: T.ArrayType

    @classmethod
    def of(cls, rule: MigrationRule, source: T.StructType, target: T.StructType) -> "RuleCheck":
        src = find_field(source, rule.source_col)
        if src is None:
            raise SchemaMismatch(f"the source has no column {rule.source_col}")
        fields = element_fields(src.dataType)
        if not fields:
            raise SchemaMismatch(f"{rule.source_col} is not an array of records")
        tgt = find_field(target, rule.target_col)
        if tgt is None:
            raise SchemaMismatch(f"the target has no column {rule.target_col}")
        tfields = element_fields(tgt.dataType)
        if not tfields:
            raise SchemaMismatch(f"target {rule.target_col} is not an array of records")
        carry = find_field(source, rule.carry_col) if rule.carry_col else None
        derived = T.ArrayType(remapped_type(rule, fields, tfields), True)
        comparison_type(derived, tgt.dataType, rule.target_col)
        if carry is not None:
            comparison_type(carry.dataType, tgt.dataType, carry.name)
        return cls(
            rule,
            src.name,
            tgt.name,
            carry.name if carry is not None else None,
            fields,
            tgt.dataType,
            carry.dataType if carry is not None else None,
            derived,
        )

    @property
    def source_columns(self) -> list[str]:
        return [self.source_col] + ([self.carry_col] if self.carry_col else [])

    @property
    def target_columns(self) -> list[str]:
        return [self.target_col]

    # Columns over a paired frame (structs ``SOURCE_ROW`` and ``TARGET_ROW``) or,
    # with ``prefix=None``, over a plain source row.
    def _src(self, name: str, prefix: str | None) -> Column:
        return column(name) if prefix is None else F.col(prefix).getField(name)

    def income(self, prefix: str | None = SOURCE_ROW) -> Column:
        return self._src(self.source_col, prefix)

    def carried(self, prefix: str | None = SOURCE_ROW) -> Column | None:
        return self._src(self.carry_col, prefix) if self.carry_col else None

    def target(self) -> Column:
        return F.col(TARGET_ROW).getField(self.target_col)

    def case(self, prefix: str | None = SOURCE_ROW) -> Column:
        return rule_case(self.carried(prefix), self.income(prefix), self.rule, self.source_fields)

    def derived(self, prefix: str | None = SOURCE_ROW) -> Column:
        """The qualifying source records renamed into target records."""
        tfields = element_fields(self.target_type)
        return remap_elements(
            filter_qualifying(self.income(prefix), self.rule, self.source_fields), self.rule, self.source_fields, tfields
        )

    def _carry_ctype(self) -> T.DataType:
        return comparison_type(self.carry_type, self.target_type)

    def _derive_ctype(self) -> T.DataType:
        return comparison_type(self.derived_type, self.target_type)

    def carried_ok(self) -> Column:
        ctype = self._carry_ctype()
        same = canonical(self.carried(), self.carry_type, ctype).eqNullSafe(
            canonical(self.target(), self.target_type, ctype)
        )
        return self.target().isNotNull() & same

    def derived_ok(self) -> Column:
        ctype = self._derive_ctype()
        same = canonical(self.derived(), self.derived_type, ctype).eqNullSafe(
            canonical(self.target(), self.target_type, ctype)
        )
        return self.target().isNotNull() & same

    def empty_ok(self) -> Column:
        return ~has_items(self.target())

    def ok(self, case: Column) -> Column:
        """The verdict for a row in ``case``; never NULL."""
        out = F.when(case == DERIVE, self.derived_ok()).when(case == EMPTY, self.empty_ok())
        if self.carry_col:
            out = F.when(case == CARRY, self.carried_ok()).otherwise(out)
        return F.coalesce(out, F.lit(False))

    def expected(self, prefix: str | None = SOURCE_ROW) -> Column:
        """The records the target should hold, laid out as the carried ones where there are any; NULL for none."""
        case = self.case(prefix)
        if not self.carry_col:
            return F.when(case == DERIVE, self.derived(prefix))
        derived = conform(self.derived(prefix), self.derived_type, self.carry_type)
        return F.when(case == CARRY, self.carried(prefix)).when(case == DERIVE, derived)

    def expected_canonical(self, case: Column) -> Column:
        """Expected target records in canonical form (empty array for ``empty``)."""
        dctype = self._derive_ctype()
        rtype = canonical_type(dctype)
        expected = F.when(case == DERIVE, canonical(self.derived(), self.derived_type, dctype))
        if self.carry_col:
            cctype = self._carry_ctype()
            expected = expected.when(case == CARRY, with_fields(canonical(self.carried(), self.carry_type, cctype), rtype, cctype))
        return expected.otherwise(F.array().cast(rtype))

    def target_canonical(self, case: Column) -> Column:
        """Target records in the canonical form matching ``case`` (empty array for NULL)."""
        dctype = self._derive_ctype()
        rtype = canonical_type(dctype)
        form = canonical(self.target(), self.target_type, dctype)
        if self.carry_col:
            cctype = self._carry_ctype()
            held = with_fields(canonical(self.target(), self.target_type, cctype), rtype, cctype)
            form = F.when(case == CARRY, held).otherwise(form)
        return F.coalesce(form, F.array().cast(rtype))


def rule_pairs(
    source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule, extra_target: Sequence[str] = ()
) -> tuple[RuleCheck, DataFrame]:
    """The resolved rule and the paired rows narrowed to the columns it reads."""
    check = RuleCheck.of(rule, source.schema, target.schema)
    tcols = check.target_columns + [c for c in extra_target if c not in check.target_columns]
    return check, paired_rows(source, target, key, check.source_columns, tcols)


def check_migration(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """Every key present once on each side with its case and verdict; ``ok`` is never NULL."""
    cols = key_columns(key)
    check, pairs = rule_pairs(source, target, key, rule)
    cased = pairs.select(*named(cols), check.case().alias("rule_case"), SOURCE_ROW, TARGET_ROW)
    return cased.select(*named(cols), "rule_case", check.ok(F.col("rule_case")).alias("ok"))


def check_case(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule, case: str) -> DataFrame:
    """Keys whose source row is in ``case``, with the verdict of that case's check."""
    cols = key_columns(key)
    return check_migration(source, target, key, rule).filter(F.col("rule_case") == case).select(*named(cols), "ok")


def check_carried(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """Keys in the carry case: the target holds the source's records as a multiset; NULL fails."""
    return check_case(source, target, key, rule, CARRY)


def check_derived(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """Keys in the derive case: the target holds exactly the qualifying records, renamed."""
    return check_case(source, target, key, rule, DERIVE)


def check_empty(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """Keys in the empty case: the target is NULL or has no elements."""
    return check_case(source, target, key, rule, EMPTY)


def rule_verdicts(checked: DataFrame) -> DataFrame:
    """One verdict per case from :func:`check_migration` rows; a case with no keys passes.

    One global aggregate, unpivoted, so all three cases are always present.
    """
    aggs = []
    for c in RULE_CASES:
        hit = F.col("rule_case") == c
        aggs += [F.count_if(hit).alias(f"{c}__n"), F.count_if(hit & ~F.col("ok")).alias(f"{c}__f")]
    wide = checked.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("rule_case"),
                F.col(f"{c}__n").cast("bigint").alias("n_checked"),
                F.col(f"{c}__f").cast("bigint").alias("n_failed"),
                (F.col(f"{c}__f") == 0).alias("passed"),
            )
            for c in RULE_CASES
        ]
    )
    return wide.select(F.inline(arr))


def rule_failures_by_target_column(
    source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule, group_col: str
) -> DataFrame:
    """Rule checks and failures per value of a target column (such as a load batch) and case."""
    cols = key_columns(key)
    check, pairs = rule_pairs(source, target, key, rule, extra_target=[group_col])
    cased = pairs.select(
        *named(cols), F.col(TARGET_ROW).getField(group_col).alias(group_col), check.case().alias("rule_case"), SOURCE_ROW, TARGET_ROW
    )
    return (
        cased.select(group_col, "rule_case", check.ok(F.col("rule_case")).alias("ok"))
        .groupBy(group_col, "rule_case")
        .agg(F.count(F.lit(1)).alias("n_checked"), F.count_if(~F.col("ok")).alias("n_failed"))
    )


def assets_diff(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """For each failing key, expected records the target lacks and records it holds unexpectedly.

    Both arrays are exploded into one stream of (key, record, +expected,
    +held) and counted per distinct record, then per key; a record matches at
    most one record on the other side.  Only failing keys are exploded, and
    both aggregations group on the key columns, so they reuse the
    partitioning of the pairing join instead of shuffling again (one key's
    records come from one row on each side, so a key's group stays small).
    """
    cols = key_columns(key)
    check = RuleCheck.of(rule, source.schema, target.schema)
    pairs = once_pairs(source, target, key, check.source_columns, check.target_columns)
    cased = pairs.select(*named(cols), check.case().alias("rule_case"), SOURCE_ROW, TARGET_ROW)
    failing = cased.filter(~check.ok(F.col("rule_case")))
    case = F.col("rule_case")
    tagged = F.concat(
        F.transform(check.expected_canonical(case), lambda r: F.struct(r.alias("rec"), F.lit(1).alias("e"), F.lit(0).alias("t"))),
        F.transform(check.target_canonical(case), lambda r: F.struct(r.alias("rec"), F.lit(0).alias("e"), F.lit(1).alias("t"))),
    )
    exploded = failing.select(*named(cols), "rule_case", F.explode_outer(tagged).alias("__x"))
    per_record = exploded.groupBy(*named(cols), "rule_case", F.col("__x.rec").alias("__rec")).agg(
        F.coalesce(F.sum("__x.e"), F.lit(0)).alias("__e"), F.coalesce(F.sum("__x.t"), F.lit(0)).alias("__t")
    )
    per_key = per_record.groupBy(*named(cols), "rule_case").agg(
        F.sum(F.greatest(F.col("__e") - F.col("__t"), F.lit(0))).cast("bigint").alias("n_missing"),
        F.sum(F.greatest(F.col("__t") - F.col("__e"), F.lit(0))).cast("bigint").alias("n_unexpected"),
    )
    return per_key.select(*named(cols), "rule_case", "n_missing", "n_unexpected")


def unchecked_rule_rows(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """Keys without records to carry whose qualification the legacy check could not decide.

    That is a NULL source array, or no qualifying record while some record
    has an amount but a NULL origin.  ``target_has_assets`` tells whether
    such a key would fail the strict ``empty`` check.
    """
    cols = key_columns(key)
    check, pairs = rule_pairs(source, target, key, rule)
    legacy = F.exists(check.income(), lambda e: qualifies(e, rule, check.source_fields, strict=False))
    no_carry = ~has_items(check.carried())
    return pairs.filter(no_carry & legacy.isNull()).select(
        *named(cols), has_items(check.target()).alias("target_has_assets")
    )


# Per-row views of the source table alone -------------------------------------------------


def _source_check(source: DataFrame, rule: MigrationRule) -> RuleCheck:
    src = find_field(source.schema, rule.source_col)
    if src is None:
        raise SchemaMismatch(f"the source has no column {rule.source_col}")
    fields = element_fields(src.dataType)
    carry = find_field(source.schema, rule.carry_col) if rule.carry_col else None
    tfields = {new: fields.get(old, T.StringType()) for old, new in rule.field_map}
    ttype = T.ArrayType(T.StructType([T.StructField(n, t, True) for n, t in tfields.items()]), True)
    return RuleCheck(
        rule,
        src.name,
        rule.target_col,
        carry.name if carry is not None else None,
        fields,
        ttype,
        carry.dataType if carry is not None else None,
        T.ArrayType(remapped_type(rule, fields, tfields), True),
    )


def classify_rows(source: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """Every source row (repeats kept) with the case that decides its target array."""
    check = _source_check(source, rule)
    return source.select(*named(key_columns(key)), check.case(prefix=None).alias("rule_case"))


def has_items_rows(source: DataFrame, key: KeyLike, column: str, alias: str) -> DataFrame:
    """Every row with whether ``column`` holds at least one element; never NULL."""
    present = find_field(source.schema, column)
    col = F.col(present.name) if present is not None else None
    return source.select(*named(key_columns(key)), has_items(col).alias(alias))


def has_qualifying_rows(source: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """Every row with whether any source record qualifies; never NULL."""
    check = _source_check(source, rule)
    return source.select(
        *named(key_columns(key)), has_qualifying(check.income(None), rule, check.source_fields).alias("has_qualifying")
    )


def qualifying_counts(source: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """Every row with its record count (NULL for a NULL array) and qualifying count."""
    check = _source_check(source, rule)
    income = check.income(None)
    return source.select(
        *named(key_columns(key)),
        F.when(income.isNull(), F.lit(None).cast("int")).otherwise(F.size(income)).alias("n_income"),
        count_qualifying(income, rule, check.source_fields).cast("int").alias("n_qualifying"),
    )


def qualifying_records(source: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """One row per qualifying record of every source row, with the record's fields."""
    check = _source_check(source, rule)
    names = list(check.source_fields)
    recs = source.select(*named(key_columns(key)), F.explode(filter_qualifying(check.income(None), rule, check.source_fields)).alias("__r"))
    return recs.select(*named(key_columns(key)), *[F.col("__r").getField(n).alias(n) for n in names])


def remapped_records(source: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """One row per non-NULL source record, renamed into a target record."""
    check = _source_check(source, rule)
    remapped = remap_elements(check.income(None), rule, check.source_fields)
    recs = source.select(*named(key_columns(key)), F.explode(remapped).alias("__r")).filter(F.col("__r").isNotNull())
    return recs.select(*named(key_columns(key)), *[F.col("__r").getField(new).alias(new) for _, new in rule.field_map])


def rule_input_rows(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """Both tables narrowed to what the rule reads: record counts per row and side.

    ``n_income`` is NULL on the target, which has no source column.
    """
    cols = key_columns(key)

    def count(df: DataFrame, name: str | None) -> Column:
        f = find_field(df.schema, name) if name else None
        if f is None:
            return F.lit(None).cast("int")
        return F.when(F.col(f.name).isNull(), F.lit(None).cast("int")).otherwise(F.size(F.col(f.name)))

    s = source.select(F.lit("source").alias("side"), *named(cols), count(source, rule.source_col).alias("n_income"),
                      count(source, rule.carry_col).alias("n_assets"))
    t = target.select(F.lit("target").alias("side"), *named(cols), F.lit(None).cast("int").alias("n_income"),
                      count(target, rule.target_col).alias("n_assets"))
    return s.unionByName(t)
