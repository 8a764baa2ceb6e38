"""The whole migration check: keys, then content, then nested-collection rules.

:func:`validate` resolves both schemas and every rule on the driver first, so
a missing column or an incomparable type fails before any data is read.
Then:

* with ``fail_fast=True`` (the default) the key stage runs on key columns
  only; content runs only when keys pass and rules only when content passes.
  Each stage joins only the columns it reads.
* with ``fail_fast=False`` one pass computes every stage: both tables are
  aggregated by key once, joined once, and one global aggregate counts the
  failures of all stages.

The rule stage is present only when rules are given.  Each stage reports
``passed``, ``failed`` or ``skipped`` (or ``incomplete`` for a rule stage
whose expressions fail at run time, which leaves the other stages
reported) with the number of
keys checked and failed.  Content and rules look only at keys present
exactly once on each side, so repeated or NULL keys never multiply rows.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    PySparkException,
    SparkRuntimeException,
    UnsupportedOperationException,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.collections import MigrationRule
from parity.functions.types import SchemaMismatch, find_field, named
from parity.operators.content import ContentCheck
from parity.operators.keys import N_SOURCE, NULL_KEY, OK, STATUS, KeyLike, key_columns, once_pairs, pair_profiles
from parity.operators.pairs import co_partition, join_rows
from parity.operators.rules import RuleCheck
from parity.operators.schema import SOURCE_ONLY, TARGET_ONLY, align_schemas, without_added_fields

log = logging.getLogger(__name__)

PASSED, FAILED, SKIPPED, INCOMPLETE = "passed", "failed", "skipped", "incomplete"
# Policies: strict semantics, or the legacy check's verdicts with its blind spots.
STRICT, COMPAT = "strict", "compat"
STAGES = ("keys", "content", "rules")
# What a faulty expression raises; a lost executor or a full disk raises other errors.
EVALUATION_ERRORS = (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    SparkRuntimeException,
    UnsupportedOperationException,
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_checked", T.LongType()),
        T.StructField("n_failed", T.LongType()),
    ]
)


@dataclass(frozen=True)
class StageResult:
    stage: str
    status: str
    n_checked: int | None
    n_failed: int | None

    @classmethod
    def of(cls, stage: str, n_checked: int, n_failed: int) -> "StageResult":
        return cls(stage, PASSED if n_failed == 0 else FAILED, int(n_checked), int(n_failed))

    @classmethod
    def skipped(cls, stage: str) -> "StageResult":
        return cls(stage, SKIPPED, None, None)

    @classmethod
    def incomplete(cls, stage: str) -> "StageResult":
        return cls(stage, INCOMPLETE, None, None)


@dataclass
class Report:
    """The outcome of one :func:`validate` run."""

    stages: list[StageResult]
    elapsed_seconds: float
    ignored_columns: dict[str, list[str]] = field(default_factory=dict)
    violations_of: Callable[[], DataFrame] | None = None

    @property
    def violations(self) -> DataFrame | None:
        """Every failing key and stage (see :func:`violations`), planned only when asked for."""
        return self.violations_of() if self.violations_of is not None else None

    @property
    def passed(self) -> bool:
        return all(s.status == PASSED for s in self.stages)

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row per stage: stage, status, n_checked, n_failed.

        The metadata of the column ``stage`` holds the run's ``elapsed_seconds``
        and ``ignored_columns``.
        """
        rows = [(s.stage, s.status, s.n_checked, s.n_failed) for s in self.stages]
        run = {"elapsed_seconds": self.elapsed_seconds, "ignored_columns": self.ignored_columns}
        return spark.createDataFrame(rows, SUMMARY_SCHEMA).withMetadata("stage", run)


@dataclass(frozen=True)
class Plan:
    """What a run compares, resolved from the schemas before any data is read."""

    key: tuple[str, ...]
    content: ContentCheck
    rules: tuple[RuleCheck, ...]

    @classmethod
    def of(
        cls,
        source: DataFrame,
        target: DataFrame,
        key: KeyLike,
        rules: Sequence[MigrationRule] = (),
        exclude: Sequence[str] = (),
    ) -> "Plan":
        cols = key_columns(key)
        missing = [c for c in cols if not find_field(source.schema, c) or not find_field(target.schema, c)]
        if missing:
            raise SchemaMismatch(f"key columns missing: {', '.join(missing)}")
        checks = tuple(RuleCheck.of(r, source.schema, target.schema) for r in rules)
        rule_cols = [c for r in checks for c in (*r.source_columns, *r.target_columns)]
        skip = [*exclude, *rule_cols]
        content = ContentCheck.of(source, target, cols, skip)
        return cls(tuple(cols), content, checks)

    def rule_columns(self, side: str) -> list[str]:
        """The columns that rules read; ``side`` is ``source_columns`` or ``target_columns``."""
        return list(dict.fromkeys(c for r in self.rules for c in getattr(r, side)))

    @property
    def source_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.content.source_columns, *self.rule_columns("source_columns")]))

    @property
    def target_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.content.target_columns, *self.rule_columns("target_columns")]))

    def rule_failed(self) -> Column:
        """True when any rule fails for a paired row."""
        bad = F.lit(False)
        for r in self.rules:
            bad = bad | ~r.ok(r.case())
        return bad


def _key_stage(source: DataFrame, target: DataFrame, key: KeyLike, single_keys_only: bool) -> StageResult:
    ok = F.col(STATUS) == OK
    row = pair_profiles(source, target, key).agg(F.count_if(ok).alias("ok"), F.count_if(~ok).alias("bad")).first()
    return StageResult.of("keys", row["ok"], 0) if single_keys_only else StageResult.of("keys", row["ok"] + row["bad"], row["bad"])


def _paired_stage(stage: str, paired: DataFrame, failed: Column) -> StageResult:
    row = paired.agg(F.count(F.lit(1)).alias("n"), F.count_if(failed).alias("bad")).first()
    return StageResult.of(stage, row["n"], row["bad"])


def _run_fail_fast(plan: Plan, source: DataFrame, target: DataFrame, single_keys_only: bool) -> list[StageResult]:
    """Stage after stage, each on its own columns, up to the first that fails."""
    key = list(plan.key)
    later = [StageResult.skipped("rules")] if plan.rules else []
    keys = _key_stage(source, target, key, single_keys_only)
    if keys.status != PASSED:
        return [keys, StageResult.skipped("content"), *later]
    # Once the key stage has passed, every key is held once on each side.
    pair = once_pairs if single_keys_only else join_rows
    paired = pair(source, target, key, plan.content.source_columns, plan.content.target_columns)
    content = _paired_stage("content", paired, plan.content.differs())
    if content.status != PASSED or not plan.rules:
        return [keys, content, *later]
    try:
        paired = pair(source, target, key, plan.rule_columns("source_columns"), plan.rule_columns("target_columns"))
        return [keys, content, _paired_stage("rules", paired, plan.rule_failed())]
    except EVALUATION_ERRORS as err:
        log.warning("rule stage could not be evaluated: %s", err)
        return [keys, content, StageResult.incomplete("rules")]


def _run_all(plan: Plan, source: DataFrame, target: DataFrame) -> list[StageResult]:
    ok = F.col(STATUS) == OK

    def counts(prof: DataFrame) -> list:
        return [
            F.count(F.lit(1)).alias("keys_n"),
            F.count_if(~ok).alias("keys_bad"),
            F.count_if(ok).alias("pairs_n"),
            F.count_if(ok & plan.content.differs()).alias("content_bad"),
        ]

    prof = pair_profiles(source, target, list(plan.key), plan.source_columns, plan.target_columns)
    rules = StageResult.skipped("rules")
    try:
        row = prof.agg(*counts(prof), F.count_if(ok & plan.rule_failed()).alias("rules_bad")).first()
        rules = StageResult.of("rules", row["pairs_n"], row["rules_bad"])
    except EVALUATION_ERRORS as err:
        if not plan.rules:
            raise
        # A rule that fails to evaluate must not hide the other stages: rerun them without it.
        log.warning("rule stage could not be evaluated: %s", err)
        alone = pair_profiles(source, target, list(plan.key), plan.content.source_columns, plan.content.target_columns)
        row = alone.agg(*counts(alone)).first()
        rules = StageResult.incomplete("rules")
    stages = [
        StageResult.of("keys", row["keys_n"], row["keys_bad"]),
        StageResult.of("content", row["pairs_n"], row["content_bad"]),
    ]
    if plan.rules:
        stages.append(rules)
    return stages


def _run_compat(
    key: KeyLike, source: DataFrame, target: DataFrame, rules: Sequence[MigrationRule], exclude: Sequence[str]
) -> list[StageResult]:
    from parity.operators.legacy import legacy_key_counts, legacy_summary, legacy_verdicts

    rule_cols = [c for r in rules for c in (r.source_col, r.target_col, r.carry_col) if c]
    excluded = [*exclude, *rule_cols] if (exclude or rule_cols) else ("assets", "INCOME")
    row = legacy_key_counts(source, target, key)
    if row["bad_keys"] == 0:
        row = legacy_summary(source, target, key, rules, excluded).first()
    verdicts = legacy_verdicts(source, target, key, rules, row=row)
    counts = {"keys": ("n_keys", "bad_keys"), "content": ("n_paired", "content_failures"), "rules": ("n_paired", "rule_failures")}
    stages = []
    for stage in ("keys", "content", "rules") if rules else ("keys", "content"):
        if verdicts[stage] is None:
            stages.append(StageResult.skipped(stage))
        else:
            n_checked, n_failed = (row[name] for name in counts[stage])
            stages.append(StageResult(stage, PASSED if verdicts[stage] else FAILED, int(n_checked), int(n_failed)))
    return stages


def _ignored_columns(
    source: DataFrame, target: DataFrame, key: KeyLike, rules: Sequence[MigrationRule], exclude: Sequence[str]
) -> dict[str, list[str]]:
    """The columns that only one side has, other than those that rules read."""
    skip = [*exclude, *[c for r in rules for c in (r.source_col, r.target_col, r.carry_col) if c]]
    aligned = align_schemas(source.schema, target.schema, key, skip)
    return {side: [p.name for p in aligned if p.status == side] for side in (SOURCE_ONLY, TARGET_ONLY)}


def validate(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    rules: Sequence[MigrationRule] = (),
    exclude: Sequence[str] = (),
    fail_fast: bool = True,
    num_partitions: int = 0,
    policy: str = STRICT,
    ignore_added_fields: bool = False,
    single_keys_only: bool = False,
) -> Report:
    """Check that ``target`` carries ``source`` faithfully; see the module text.

    ``num_partitions > 0`` combines both tables by key and keeps them in so
    many parts for a strict run (useful when the inputs are expensive to
    recompute); it never changes a verdict.  ``policy=COMPAT`` gives the legacy check's verdicts
    instead (repeated keys unnoticed, a NULL on one side passing, rows of a
    repeated key compared pair by pair), stopping at the first failed stage
    as it did; its counts are keys (all, then paired) and failing keys.

    Struct fields that only the target has are a schema error unless
    ``ignore_added_fields`` is set; the legacy check always ignored them.
    With ``single_keys_only`` a fail-fast run sets aside the keys that are not
    held once on each side (see :func:`parity.operators.keys.key_violations`)
    and judges the rest.
    """
    start = time.monotonic()
    if single_keys_only and (policy == COMPAT or not fail_fast):
        raise ValueError("single_keys_only needs a strict fail-fast run")
    if ignore_added_fields:
        target = without_added_fields(source, target)
    plan = Plan.of(source, target, key, rules, exclude) if policy == STRICT else None
    # The legacy check looks at every row of repeated keys, so it takes the tables as they are.
    with co_partition(source, target, key, num_partitions if plan else 0) as (s, t):
        if plan is None:
            stages = _run_compat(key, s, t, rules, exclude)
        elif fail_fast:
            stages = _run_fail_fast(plan, s, t, single_keys_only)
        else:
            stages = _run_all(plan, s, t)

    def found() -> DataFrame:
        return violations(source, target, key, rules, exclude)

    ignored = _ignored_columns(source, target, key, rules, exclude)
    report = Report(stages, time.monotonic() - start, ignored, found if policy == STRICT else None)
    log.info(
        "validation finished in %.1fs: %s; not compared: %s",
        report.elapsed_seconds,
        [(x.stage, x.status) for x in stages],
        report.ignored_columns,
    )
    return report


def first_failing_stage(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    rules: Sequence[MigrationRule] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Each non-NULL source key with ``result``: the first stage it fails, or ``ok``."""
    plan = Plan.of(source, target, key, rules, exclude)
    prof = pair_profiles(source, target, key, plan.source_columns, plan.target_columns)
    result = (
        F.when(F.col(STATUS) != OK, F.lit("keys"))
        .when(plan.content.differs(), F.lit("content"))
        .when(plan.rule_failed(), F.lit("rules"))
        .otherwise(F.lit("ok"))
    )
    held = prof.filter((F.col(N_SOURCE) > 0) & (F.col(STATUS) != NULL_KEY))
    return held.select(*named(plan.key), result.alias("result"))


def violations(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    rules: Sequence[MigrationRule] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Every violation of the check: one row per failing key and stage, with a detail.

    ``keys``: key values not present once on each side, detail the status;
    ``content``: paired keys whose columns differ, detail the differing
    column names; ``rules``: paired keys failing a rule, detail the case.
    All stages come from one pass: one aggregation per side and one join.
    """
    plan = Plan.of(source, target, key, rules, exclude)
    cols = list(plan.key)
    prof = pair_profiles(source, target, cols, plan.source_columns, plan.target_columns)
    ok = F.col(STATUS) == OK

    def entry(stage: str, detail: Column) -> Column:
        return F.struct(F.lit(stage).alias("stage"), detail.alias("detail"))

    differing = plan.content.differing()
    entries = [
        F.when(~ok, entry("keys", F.col(STATUS))),
        F.when(ok & (F.size(differing) > 0), entry("content", F.array_join(differing, ","))),
    ]
    for r in plan.rules:
        case = r.case()
        entries.append(F.when(ok & ~r.ok(case), entry("rules", case)))
    exploded = prof.select(*named(cols), F.explode(F.array_compact(F.array(*entries))).alias("__v"))
    return exploded.select(*named(cols), "__v.stage", "__v.detail")


@dataclass(frozen=True)
class TablePair:
    """One source/target pair for :func:`validate_pairs`."""

    name: str
    source: DataFrame
    target: DataFrame
    key: KeyLike
    rules: tuple[MigrationRule, ...] = ()
    exclude: tuple[str, ...] = ()
    fail_fast: bool = False
    policy: str = STRICT


def validate_pairs(spark: SparkSession, pairs: Sequence[TablePair], num_partitions: int = 0) -> DataFrame:
    """Validate several pairs in one run; one row per pair and stage.

    Pairs run one after another and each releases its kept data before the
    next starts.  A pair that raises an error is logged and has all its stages
    reported as ``incomplete``; the others keep their rows.
    """
    rows = []
    for p in pairs:
        try:
            stages = validate(p.source, p.target, p.key, p.rules, p.exclude, p.fail_fast, num_partitions, p.policy).stages
        except (PySparkException, Py4JJavaError, SchemaMismatch):
            log.exception("pair %s could not be validated", p.name)
            stages = [StageResult.incomplete(stage) for stage in STAGES[: 3 if p.rules else 2]]
        rows += [(p.name, s.stage, s.status, s.n_checked, s.n_failed) for s in stages]
    schema = T.StructType([T.StructField("pair", T.StringType()), *SUMMARY_SCHEMA.fields])
    return spark.createDataFrame(rows, schema)
