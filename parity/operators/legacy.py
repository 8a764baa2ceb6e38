"""The legacy check's verdicts, reproduced at scale.

The legacy check paired rows with a plain inner join on the key, so a key
held m times in the source and n times in the target was compared m x n
times, and a stage failed when *some* pair failed.  Emitting every pair is
quadratic in a hot key, so the verdicts are computed from per-key summaries
instead, which give the same answer:

* a flat or text-form column fails for a key when both sides have non-NULL
  values and they are not all one and the same value: with S and T the
  sets of non-NULL forms, some pair differs unless ``min(S) = max(S) =
  min(T) = max(T)``;
* the rule fails for a key when a source row in the derive or carry case
  meets a target row whose form differs from its expected form (or is
  NULL), or when a source row in the empty case meets a non-empty target.

Each side is aggregated by key once (combined on the map side), the two
summaries are joined once, and one global aggregate yields every stage.
The per-case flags come from the smallest failing key, as the legacy check
reported the flags of the one failing row it fetched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.collections import MigrationRule, element_fields, has_items, qualifies
from parity.functions.compat import compat_form, source_fields
from parity.functions.types import column, find_field, named
from parity.operators.keys import (
    N_SOURCE,
    N_TARGET,
    NULL_KEY,
    STATUS,
    KeyLike,
    any_null,
    key_columns,
    key_exprs,
    key_types,
    pair_profiles,
)

# Legacy case names and the strict case each corresponds to.
LEGACY_CASES = (("case1a", "derive"), ("case1b", "empty"), ("case2", "carry"))


def _legacy_shared(source: DataFrame, target: DataFrame, key: Sequence[str], excluded: Sequence[str]):
    """Shared columns as the legacy check found them: exact names, source types."""
    tnames = set(target.columns)
    skip = set(key) | set(excluded)
    return [f for f in source.schema.fields if f.name in tnames and f.name not in skip]


def _json_records(col: Column, names: list[str], renames: dict[str, str] | None = None) -> Column:
    """Sorted array of one JSON text per record, fields in the given order."""
    renames = renames or {}
    return F.sort_array(
        F.transform(col, lambda e: F.to_json(F.struct(*[e.getField(renames.get(n, n)).alias(n) for n in names])))
    )


class _RuleForms:
    """The legacy rule's row classification and text forms."""

    def __init__(self, rule: MigrationRule, source: T.StructType, target: T.StructType):
        self.rule = rule
        names = {f.name: f for f in source.fields}
        self.income = rule.source_col
        self.fields = element_fields(names[rule.source_col].dataType)
        self.carry = rule.carry_col if rule.carry_col in names else None
        self.carry_fields = source_fields(names[self.carry].dataType) if self.carry else None
        mapped = dict(rule.field_map)
        self.mapped_names = sorted(mapped.values())
        self.from_target = {new: old for old, new in rule.field_map}

    def source_parts(self) -> dict[str, Column]:
        carry = F.col(self.carry) if self.carry else None
        carried = has_items(carry)
        reported = F.filter(F.col(self.income), lambda e: qualifies(e, self.rule, self.fields, strict=False))
        # True: income is due as assets; false: nothing is; NULL: carried over, or not known.
        due = F.when(~carried, F.exists(F.col(self.income), lambda e: qualifies(e, self.rule, self.fields, strict=False)))
        parts = {
            "in_1a": due.eqNullSafe(F.lit(True)),
            "in_1b": due.eqNullSafe(F.lit(False)),
            "in_2": carried,
            "e1a": _json_records(reported, self.mapped_names, self.from_target),
        }
        if self.carry:
            parts["e2"] = _json_records(carry, self.carry_fields)
        return parts

    def target_parts(self) -> dict[str, Column]:
        t = F.col(self.rule.target_col)
        parts = {
            "t_null": t.isNull(),
            "t_items": has_items(t),
            "t1a": _json_records(t, self.mapped_names),
        }
        if self.carry:
            parts["t2"] = _json_records(t, self.carry_fields)
        return parts


def legacy_summary(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    rules: Sequence[MigrationRule] = (),
    excluded: Sequence[str] = ("assets", "INCOME"),
) -> DataFrame:
    """One row of legacy verdict inputs: bad key count, content failures, rule failure keys."""
    cols = key_columns(key)
    shared = _legacy_shared(source, target, cols, excluded)
    rule = rules[0] if rules else None
    forms = _RuleForms(rule, source.schema, target.schema) if rule else None

    s_aggs = [F.count(F.lit(1)).alias("n")]
    t_aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(shared):
        names = source_fields(f.dataType)
        sf = compat_form(column(f.name), f.dataType, names)
        tf = compat_form(column(f.name), find_field(target.schema, f.name).dataType, names)
        s_aggs += [F.count(sf).alias(f"c{i}"), F.min(sf).alias(f"lo{i}"), F.max(sf).alias(f"hi{i}")]
        t_aggs += [F.count(tf).alias(f"c{i}"), F.min(tf).alias(f"lo{i}"), F.max(tf).alias(f"hi{i}")]
    if forms is not None:
        sp = forms.source_parts()
        s_aggs += [F.count_if(sp["in_1a"]).alias("n1a"), F.count_if(sp["in_1b"]).alias("n1b"),
                   F.count_if(sp["in_2"]).alias("n2")]
        s_aggs += [F.min(F.when(sp["in_1a"], sp["e1a"])).alias("e1a_lo"), F.max(F.when(sp["in_1a"], sp["e1a"])).alias("e1a_hi")]
        if "e2" in sp:
            s_aggs += [F.min(F.when(sp["in_2"], sp["e2"])).alias("e2_lo"), F.max(F.when(sp["in_2"], sp["e2"])).alias("e2_hi")]
        tp = forms.target_parts()
        t_aggs += [F.count_if(tp["t_null"]).alias("t_null"), F.count_if(tp["t_items"]).alias("t_items"),
                   F.min(tp["t1a"]).alias("t1a_lo"), F.max(tp["t1a"]).alias("t1a_hi")]
        if "t2" in tp:
            t_aggs += [F.min(tp["t2"]).alias("t2_lo"), F.max(tp["t2"]).alias("t2_hi")]

    types = key_types(cols, source, target)
    s = source.groupBy(*key_exprs(source, cols, types)).agg(*s_aggs)
    t = target.groupBy(*key_exprs(target, cols, types)).agg(*t_aggs)
    s = s.select(*named(cols), *[F.col(c).alias(f"s_{c}") for c in s.columns[len(cols):]])
    t = t.select(*named(cols), *[F.col(c).alias(f"t_{c}") for c in t.columns[len(cols):]])
    # NULL keys never match in the join, as in the legacy check: each side's
    # NULL-key group stays a row of its own and fails the key stage.
    j = s.hint("shuffle_merge").join(t, on=cols, how="full")
    is_null = any_null(cols)
    key_val = column(cols[0]) if len(cols) == 1 else F.struct(*named(cols))
    paired = ~is_null & F.col("s_n").isNotNull() & F.col("t_n").isNotNull()
    has_null = F.coalesce(F.max(F.when(is_null, F.lit(1))), F.lit(0))

    def one_value(i: int) -> Column:
        return (F.col(f"s_lo{i}") == F.col(f"s_hi{i}")) & (F.col(f"t_lo{i}") == F.col(f"t_hi{i}")) & (
            F.col(f"s_lo{i}") == F.col(f"t_lo{i}")
        )

    content_fail = F.lit(False)
    for i in range(len(shared)):
        bad = (F.col(f"s_c{i}") > 0) & (F.col(f"t_c{i}") > 0) & ~F.coalesce(one_value(i), F.lit(False))
        content_fail = content_fail | bad
    outs = [
        (F.count_if(~is_null) + has_null).alias("n_keys"),
        F.count_if(paired).alias("n_paired"),
        (F.count_if(~is_null & (F.col("s_n").isNull() | F.col("t_n").isNull())) + has_null).alias("bad_keys"),
        F.count_if(paired & content_fail).alias("content_failures"),
    ]
    if forms is not None:

        def mismatch(e: str, tt: str) -> Column:
            same = (F.col(f"t_{tt}_lo") == F.col(f"t_{tt}_hi")) & (F.col(f"s_{e}_lo") == F.col(f"s_{e}_hi")) & (
                F.col(f"s_{e}_lo") == F.col(f"t_{tt}_lo")
            )
            return (F.col("t_t_null") > 0) | ~F.coalesce(same, F.lit(False))

        fail_1a = paired & (F.col("s_n1a") > 0) & mismatch("e1a", "t1a")
        fail_1b = paired & (F.col("s_n1b") > 0) & (F.col("t_t_items") > 0)
        fail_2 = paired & (F.col("s_n2") > 0) & mismatch("e2", "t2") if forms.carry else F.lit(False)
        key_order = key_val
        outs += [
            F.count_if(fail_1a | fail_1b | fail_2).alias("rule_failures"),
            F.min(F.when(fail_1a, key_order)).alias("first_1a"),
            F.min(F.when(fail_1b, key_order)).alias("first_1b"),
            F.min(F.when(fail_2, key_order)).alias("first_2"),
        ]
    return j.agg(*outs)


def legacy_key_counts(source: DataFrame, target: DataFrame, key: KeyLike) -> Row:
    """``n_keys`` and ``bad_keys`` (on one side only, or NULL), from the key columns alone."""
    one_sided = (F.col(N_SOURCE) == 0) | (F.col(N_TARGET) == 0) | (F.col(STATUS) == NULL_KEY)
    counts = [F.count(F.lit(1)).alias("n_keys"), F.count_if(one_sided).alias("bad_keys")]
    return pair_profiles(source, target, key).agg(*counts).first()


def legacy_verdicts(
    source: DataFrame, target: DataFrame, key: KeyLike, rules: Sequence[MigrationRule] = (), row: Row | None = None
) -> dict[str, bool | None]:
    """The legacy check's stage verdicts; a stage after a failed one is None (not reached).

    ``row`` is a result of :func:`legacy_summary`, or of :func:`legacy_key_counts`
    where that found bad keys.  Without it, the keys are checked first and the
    other columns are read only when they pass.
    """
    if row is None:
        row = legacy_key_counts(source, target, key)
        if row["bad_keys"] == 0:
            row = legacy_summary(source, target, key, rules).first()
    out: dict[str, bool | None] = {"keys": row["bad_keys"] == 0, "content": None, "rules": None,
                                   "case1a": None, "case1b": None, "case2": None}
    if out["keys"]:
        out["content"] = row["content_failures"] == 0
    if out["content"] and rules:
        firsts = {c: row[f"first_{c[4:]}"] for c, _ in LEGACY_CASES}
        failing = [(v, c) for c, v in firsts.items() if v is not None]
        first = min(failing)[1] if failing else None
        for c, _ in LEGACY_CASES:
            out[c] = c != first
        out["rules"] = first is None
    elif out["content"]:
        out["rules"] = True
    stages = [out["keys"], out["content"], out["rules"]] if rules else [out["keys"], out["content"]]
    out["overall"] = all(v is True for v in stages)
    return out


_VERDICT_SCHEMA = T.StructType([T.StructField("check_name", T.StringType()), T.StructField("passed", T.BooleanType())])


def validate_verdicts(
    spark: SparkSession, source: DataFrame, target: DataFrame, key: KeyLike, rules: Sequence[MigrationRule] = ()
) -> DataFrame:
    """The legacy verdicts as rows: keys, content, rules, case1a, case1b, case2, overall."""
    v = legacy_verdicts(source, target, key, rules)
    names = ["keys", "content", "rules", "case1a", "case1b", "case2", "overall"]
    return spark.createDataFrame([(n, v[n]) for n in names], _VERDICT_SCHEMA)


def flat_verdicts(spark: SparkSession, source: DataFrame, target: DataFrame, key: KeyLike) -> DataFrame:
    """The legacy verdicts for a pair without rules: one row of keys, content and overall."""
    v = legacy_verdicts(source, target, key)
    schema = "keys_passed boolean, content_passed boolean, overall_passed boolean"
    return spark.createDataFrame([(v["keys"], v["content"], v["overall"])], schema)


def rule_flags(source: DataFrame, target: DataFrame, key: KeyLike, rule: MigrationRule) -> DataFrame:
    """The legacy per-case flags of a rule, as if the key and content stages had passed.

    One row per legacy case (case1a, case1b, case2) with the strict case it
    corresponds to, the flag the legacy report showed and the smallest key
    failing that case (the flag reflects only the first failing key overall).
    """
    summary = legacy_summary(source, target, key, [rule])
    firsts = [(c, F.col(f"first_{c[4:]}")) for c, _ in LEGACY_CASES]
    overall_first = F.least(*[v for _, v in firsts])
    rows = []
    for (legacy_case, strict_case), (_, first) in zip(LEGACY_CASES, firsts):
        earlier = [v for c, v in firsts if c < legacy_case]
        is_reported = first.isNotNull() & (first == overall_first)
        for prev in earlier:
            is_reported = is_reported & ~F.coalesce(prev == overall_first, F.lit(False))
        rows.append(
            F.struct(
                F.lit(legacy_case).alias("legacy_case"),
                F.lit(strict_case).alias("rule_case"),
                (~F.coalesce(is_reported, F.lit(False))).alias("passed"),
                first.alias("first_failing_key"),
            )
        )
    return summary.select(F.inline(F.array(*rows)))
