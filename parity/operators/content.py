"""Content comparison: do the shared columns of each paired key agree?

All operators work over :func:`parity.operators.pairs.paired_rows`, the keys
present exactly once on each side, and pick the comparison by type through
:func:`parity.functions.normalize.match`: scalars by value, arrays as
multisets, structs by field name, at every depth.  Per-column flags are
computed in one projection and names of differing columns are gathered with
``array_compact`` instead of a deep AND chain, which keeps wide tables cheap
to plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.compat import compat_pass
from parity.functions.normalize import match, value_text
from parity.functions.types import name_rule, named, widen
from parity.operators.keys import (
    DUPLICATE,
    EXTRA,
    MISSING,
    NULL_KEY,
    OK,
    SOURCE_ROW,
    STATUS,
    TARGET_ROW,
    KeyLike,
    key_columns,
    pair_profiles,
)
from parity.operators.pairs import paired_rows
from parity.operators.schema import ColumnPair, shared_columns


@dataclass(frozen=True)
class ContentCheck:
    """The shared columns of a table pair and how each one is compared."""

    key: tuple[str, ...]
    columns: tuple[ColumnPair, ...]

    @classmethod
    def of(cls, source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()) -> "ContentCheck":
        cols = shared_columns(source.schema, target.schema, key, exclude)
        ordered = sorted(cols, key=lambda p: p.name)  # code-point order: upper case first
        return cls(tuple(key_columns(key)), tuple(ordered))

    @property
    def source_columns(self) -> list[str]:
        return [p.source_name for p in self.columns]

    @property
    def target_columns(self) -> list[str]:
        return [p.target_name for p in self.columns]

    def values(self, p: ColumnPair) -> tuple[Column, Column]:
        return F.col(SOURCE_ROW).getField(p.source_name), F.col(TARGET_ROW).getField(p.target_name)

    def match(self, p: ColumnPair) -> Column:
        """Strict flag: both NULL or equal in canonical form.  Never NULL."""
        a, b = self.values(p)
        return match(a, p.source.dataType, b, p.target.dataType)

    def compat(self, p: ColumnPair) -> Column:
        """The legacy flag: false only when both sides are present and unequal."""
        a, b = self.values(p)
        return compat_pass(a, p.source.dataType, b, p.target.dataType)

    def differing(self) -> Column:
        """Names of the differing columns, in code-point order, as an array."""
        return F.array_compact(F.array(*[F.when(~self.match(p), F.lit(p.name)) for p in self.columns]))

    def differs(self) -> Column:
        """True when any shared column differs."""
        if not self.columns:
            return F.lit(False)
        return F.size(self.differing()) > 0

    def pairs(self, source: DataFrame, target: DataFrame, extra_target: Sequence[str] = ()) -> DataFrame:
        """Keys present once on each side, with the shared (and extra target) columns."""
        tcols = self.target_columns + [c for c in extra_target if c not in self.target_columns]
        return paired_rows(source, target, list(self.key), self.source_columns, tcols)


def row_mismatches(source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()) -> DataFrame:
    """Paired keys whose shared columns differ, with the differing names joined by commas."""
    check = ContentCheck.of(source, target, key, exclude)
    return (
        check.pairs(source, target)
        .select(*named(check.key), check.differing().alias("__cols"))
        .filter(F.size("__cols") > 0)
        .select(*named(check.key), F.array_join("__cols", ",").alias("columns"))
    )


def first_content_violation(
    source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()
) -> DataFrame:
    """The smallest paired key whose columns differ (a top-1, not a global sort)."""
    cols = key_columns(key)
    return row_mismatches(source, target, key, exclude).orderBy(*named(cols)).limit(1)


def match_flags(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    suffix: str = "_match",
    compat: bool = False,
) -> DataFrame:
    """One row per paired key with a flag per column (``<col><suffix>``).

    Strict flags are true when both values are NULL or equal; with
    ``compat=True`` the legacy verdict is given instead, which also passes a
    NULL on one side.  ``columns`` picks and orders the flags (default: all
    shared columns in source order).
    """
    check = ContentCheck.of(source, target, key, exclude)
    known = name_rule()
    by_name = {known(p.name): p for p in check.columns}
    if columns is None:
        src_order = [known(f.name) for f in source.schema.fields]
        chosen = [by_name[c] for c in src_order if c in by_name]
    else:
        chosen = [by_name[known(c)] for c in columns]
    sub = ContentCheck(check.key, tuple(chosen))
    flag = sub.compat if compat else sub.match
    return sub.pairs(source, target).select(*named(sub.key), *[flag(p).alias(f"{p.name}{suffix}") for p in chosen])


def column_mismatch_counts(
    source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()
) -> DataFrame:
    """Per shared column: paired keys checked and keys where that column differs.

    One aggregate over the paired rows, unpivoted, so every shared column is
    present even with no differences.
    """
    check = ContentCheck.of(source, target, key, exclude)
    pairs = check.pairs(source, target)
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(~check.match(p)).alias(f"__m{i}") for i, p in enumerate(check.columns)]
    wide = pairs.agg(*aggs)
    return _unpivot(
        wide,
        [(p.name, F.col("__n"), F.col(f"__m{i}")) for i, p in enumerate(check.columns)],
        ["column_name", "n_checked", "n_mismatched"],
    )


def one_sided_null_counts(
    source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()
) -> DataFrame:
    """Per shared column: values that became NULL (``n_lost``) or stopped being NULL (``n_gained``).

    Only the value itself counts: an empty array, a NaN or a struct of NULL
    fields is not NULL.  These are the differences the legacy check let pass.
    """
    check = ContentCheck.of(source, target, key, exclude)
    pairs = check.pairs(source, target)
    aggs = []
    for i, p in enumerate(check.columns):
        a, b = check.values(p)
        aggs += [
            F.count_if(a.isNotNull() & b.isNull()).alias(f"__l{i}"),
            F.count_if(a.isNull() & b.isNotNull()).alias(f"__g{i}"),
        ]
    wide = pairs.agg(*aggs)
    known = name_rule()
    src_order = {known(f.name): i for i, f in enumerate(source.schema.fields)}
    items = sorted(enumerate(check.columns), key=lambda ip: src_order[known(ip[1].name)])
    return _unpivot(
        wide,
        [(p.name, F.col(f"__l{i}"), F.col(f"__g{i}")) for i, p in items],
        ["column_name", "n_lost", "n_gained"],
    )


def empty_vs_null_arrays(
    source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()
) -> DataFrame:
    """Per shared array column: NULL turned empty, and empty turned NULL.

    An array holding only NULL elements is not empty.
    """
    check = ContentCheck.of(source, target, key, exclude)
    arrays = [p for p in check.columns if isinstance(p.source.dataType, T.ArrayType)]
    sub = ContentCheck(check.key, tuple(arrays))
    pairs = sub.pairs(source, target)
    aggs = []
    for i, p in enumerate(arrays):
        a, b = sub.values(p)
        aggs += [
            F.count_if(a.isNull() & (F.size(b) == 0)).alias(f"__ne{i}"),
            F.count_if((F.size(a) == 0) & b.isNull()).alias(f"__en{i}"),
        ]
    wide = pairs.agg(*aggs) if aggs else pairs.agg(F.count(F.lit(1)).alias("__n"))
    known = name_rule()
    src_order = {known(f.name): i for i, f in enumerate(source.schema.fields)}
    items = sorted(enumerate(arrays), key=lambda ip: src_order[known(ip[1].name)])
    return _unpivot(
        wide,
        [(p.name, F.col(f"__ne{i}"), F.col(f"__en{i}")) for i, p in items],
        ["column_name", "n_null_to_empty", "n_empty_to_null"],
    )


def _comparable_text(value: Column, own: T.DataType, other: T.DataType) -> Column:
    """The value's text in the type it is compared in: 0.1 as a float and as a double read differently."""
    return value_text(value.cast(widen(own, other)) if isinstance(own, T.NumericType) else value, own)


def mismatch_value_pairs(
    source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()
) -> DataFrame:
    """Long form of every differing column of every paired key, with both values as text."""
    check = ContentCheck.of(source, target, key, exclude)
    entries = []
    for p in check.columns:
        a, b = check.values(p)
        entry = F.struct(
            F.lit(p.name).alias("column_name"),
            _comparable_text(a, p.source.dataType, p.target.dataType).alias("source_value"),
            _comparable_text(b, p.target.dataType, p.source.dataType).alias("target_value"),
        )
        entries.append(F.when(~check.match(p), entry))
    return (
        check.pairs(source, target)
        .select(*named(check.key), F.explode(F.array_compact(F.array(*entries))).alias("__d"))
        .select(*named(check.key), "__d.column_name", "__d.source_value", "__d.target_value")
    )


def mismatches_by_target_column(
    source: DataFrame, target: DataFrame, key: KeyLike, group_col: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Paired keys checked and changed, grouped by a target-only column such as a load batch."""
    check = ContentCheck.of(source, target, key, [*exclude, group_col])
    pairs = check.pairs(source, target, extra_target=[group_col])
    return (
        pairs.select(F.col(TARGET_ROW).getField(group_col).alias(group_col), check.differs().alias("__d"))
        .groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("n_checked"), F.count_if("__d").alias("n_mismatched"))
    )


# Kinds of change between two strings, in the order they are decided.
DRIFT_KINDS = ("lost", "gained", "unicode_form", "blanks", "case", "cosmetic", "other")
_BLANKS = "[ \t\n\r]+"


def _blanks_normalised(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, _BLANKS, " "))


def _canonically_equal(a: Column, b: Column) -> Column:
    """Equal as Unicode text: the same characters in any normalisation form (ICU collation)."""
    return F.collate(a, "UNICODE") == F.collate(b, "UNICODE")


def drift_kind(a: Column, b: Column) -> Column:
    """How two different strings differ: lost or gained (NULL on one side), unicode_form
    (the same text in another normalisation form), blanks (only spacing), case (only
    letter case), cosmetic (a mix of these) or other.  NULL when the values are equal.
    """
    na, nb = _blanks_normalised(a), _blanks_normalised(b)
    return (
        F.when(a.eqNullSafe(b), F.lit(None).cast("string"))
        .when(b.isNull(), F.lit("lost"))
        .when(a.isNull(), F.lit("gained"))
        .when(_canonically_equal(a, b), F.lit("unicode_form"))
        .when(na == nb, F.lit("blanks"))
        .when(F.lower(a) == F.lower(b), F.lit("case"))
        .when(_canonically_equal(F.lower(na), F.lower(nb)), F.lit("cosmetic"))
        .otherwise(F.lit("other"))
    )


def string_drift_kinds(
    source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()
) -> DataFrame:
    """Per shared string column and kind of change, how many paired keys changed that way.

    Tells cosmetic drift (spacing, letter case, Unicode normalisation form)
    from values that really changed.  All in the JVM: Unicode equivalence
    uses Spark's ICU collation.
    """
    check = ContentCheck.of(source, target, key, exclude)
    strings = [p for p in check.columns if isinstance(p.source.dataType, T.StringType)]
    sub = ContentCheck(check.key, tuple(strings))
    pairs = sub.pairs(source, target)
    return _count_kinds(pairs, {p.name: drift_kind(*sub.values(p)) for p in strings})


def _count_kinds(pairs: DataFrame, kinds: dict[str, Column]) -> DataFrame:
    """Paired keys per column name and kind of change; no rows for no columns."""
    if not kinds:
        return pairs.sparkSession.createDataFrame([], "column_name string, drift_kind string, n_keys bigint")
    entries = [F.struct(F.lit(name).alias("column_name"), kind.alias("drift_kind")) for name, kind in kinds.items()]
    changes = pairs.select(F.inline(F.array(*entries))).filter(F.col("drift_kind").isNotNull())
    return changes.groupBy("column_name", "drift_kind").agg(F.count(F.lit(1)).alias("n_keys"))


# Kinds of change between two numbers, in the order they are decided.
NUMERIC_DRIFT_KINDS = ("lost", "gained", "nan", "infinite", "rounding", "within_0.01", "within_1", "larger")


def numeric_drift_kind(a: Column, a_type: T.DataType, b: Column, b_type: T.DataType) -> Column:
    """How two different numbers differ.

    lost or gained (NULL on one side), nan or infinite (on one side), rounding
    (relative difference up to 1e-12, only where a side is floating-point), then
    within_0.01, within_1 or larger by absolute difference.  Integers and
    decimals are subtracted exactly.  NULL when the values match (NaN = NaN,
    0.0 = -0.0).
    """
    floating = any(isinstance(t, T.FractionalType) and not isinstance(t, T.DecimalType) for t in (a_type, b_type))
    kind = F.when(a.eqNullSafe(b), F.lit(None).cast("string")).when(b.isNull(), F.lit("lost")).when(a.isNull(), F.lit("gained"))
    if floating:
        a, b = a.cast("double"), b.cast("double")
        size = F.greatest(F.abs(a), F.abs(b))
        kind = kind.when(F.isnan(a) | F.isnan(b), F.lit("nan")).when(size == float("inf"), F.lit("infinite"))
        kind = kind.when(F.abs(a - b) <= size * 1e-12, F.lit("rounding"))
    else:
        a, b = (c if isinstance(t, T.DecimalType) else c.cast("decimal(20,0)") for c, t in ((a, a_type), (b, b_type)))
    change = F.abs(a - b)
    cent = F.lit(0.01) if floating else F.lit(Decimal("0.01"))
    return kind.when(change <= cent, F.lit("within_0.01")).when(change <= F.lit(1), F.lit("within_1")).otherwise(F.lit("larger"))


def _numeric_drift(check: ContentCheck, p: ColumnPair) -> Column:
    a, b = check.values(p)
    return numeric_drift_kind(a, p.source.dataType, b, p.target.dataType)


def numeric_drift_kinds(
    source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()
) -> DataFrame:
    """Per shared numeric column (key excluded) and kind of change, how many paired keys changed that way.

    Separates rounding noise and cent-level drift from real changes.
    """
    check = ContentCheck.of(source, target, key, exclude)
    numbers = [p for p in check.columns if isinstance(p.source.dataType, T.NumericType)]
    sub = ContentCheck(check.key, tuple(numbers))
    pairs = sub.pairs(source, target)
    return _count_kinds(pairs, {p.name: _numeric_drift(sub, p) for p in numbers})


MATCHING, CHANGED = "matching", "changed"


def key_outcomes(source: DataFrame, target: DataFrame, key: KeyLike, exclude: Sequence[str] = ()) -> DataFrame:
    """How many keys match, changed, are missing or extra: the headline of a copy check.

    ``matching`` and ``changed`` split the keys present once on each side by
    whether any shared column differs (NULL against a value differs).  Keys
    that are repeated or NULL are counted as ``duplicate`` / ``null_key``
    rows, which appear only when there are such keys.  One pass: one
    aggregation per side, one join, one global aggregate.
    """
    check = ContentCheck.of(source, target, key, exclude)
    prof = pair_profiles(source, target, key, check.source_columns, check.target_columns)
    ok = F.col(STATUS) == OK
    outcomes = [
        (MATCHING, ok & ~check.differs()),
        (CHANGED, ok & check.differs()),
        (MISSING, F.col(STATUS) == MISSING),
        (EXTRA, F.col(STATUS) == EXTRA),
        (DUPLICATE, F.col(STATUS) == DUPLICATE),
        (NULL_KEY, F.col(STATUS) == NULL_KEY),
    ]
    wide = prof.agg(*[F.count_if(cond).alias(f"__{name}") for name, cond in outcomes])
    arr = F.array(
        *[F.struct(F.lit(name).alias("outcome"), F.col(f"__{name}").cast("bigint").alias("n_keys")) for name, _ in outcomes]
    )
    rows = wide.select(F.inline(arr))
    return rows.filter(F.col("outcome").isin(MATCHING, CHANGED, MISSING, EXTRA) | (F.col("n_keys") > 0))


def _unpivot(wide: DataFrame, rows: list[tuple[str, Column, Column]], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per (name, value, value) triple, counts as bigint."""
    if not rows:
        schema = f"{names[0]} string, {names[1]} bigint, {names[2]} bigint"
        return wide.sparkSession.createDataFrame([], schema)
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias(names[0]),
                a.cast("bigint").alias(names[1]),
                b.cast("bigint").alias(names[2]),
            )
            for name, a, b in rows
        ]
    )
    return wide.select(F.inline(arr))
