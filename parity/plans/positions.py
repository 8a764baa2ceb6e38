"""Jobs over the position migration: ``legacy_positions`` against ``migrated_positions``.

Positions are flat.  The key is ``position_id``; ``loaded_at`` and
``load_batch`` exist only in the target and are not compared.  One omnibus
account holds a large share of all positions, so the account-and-line key
jobs rely on map-side combining and hash partitioning on both key parts,
never on the account alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators import content, estimate, keys, legacy, pairs
from parity.operators.audit_sample import weighted_sample
from parity.operators.hotspots import mismatch_hotspots
from parity.operators.key_candidates import key_candidates
from parity.operators.recheck import Comparison, SavedVerdicts, judge_all
from parity.plans.validate import validate
from parity.sources.storage import checkpoint_root
from parity.sources.tables import MigrationFolder

KEY = "position_id"
LINE_KEY = ("ACCT_ID", "line_no")


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return MigrationFolder(data_dir).positions(spark)


def reconcile_position_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position key with its status and row count on each side."""
    return keys.reconcile_keys(*_pair(spark, data_dir), KEY)


def reconcile_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (account, line number) key with its status and row counts."""
    return keys.reconcile_keys(*_pair(spark, data_dir), LINE_KEY)


def position_row_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired positions whose shared columns differ, naming the columns."""
    return content.row_mismatches(*_pair(spark, data_dir), KEY)


def first_position_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest paired position whose columns differ."""
    return content.first_content_violation(*_pair(spark, data_dir), KEY)


def position_mismatch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both values of every differing column of every paired position, as text."""
    return content.mismatch_value_pairs(*_pair(spark, data_dir), KEY)


def position_mismatches_by_load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired and changed positions per target load batch."""
    return content.mismatches_by_target_column(*_pair(spark, data_dir), KEY, "load_batch")


def match_position_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paired position, one strict flag per shared column."""
    return content.match_flags(*_pair(spark, data_dir), KEY)


def legacy_position_column_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paired position, the legacy verdict per shared column (NULL on one side passes)."""
    return content.match_flags(*_pair(spark, data_dir), KEY, suffix="_pass", compat=True)


def pair_position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source/target row pair with equal position_id, quantities and values side by side."""
    src, tgt = _pair(spark, data_dir)
    paired = pairs.pair_rows(src, tgt, KEY, ["quantity", "market_value"], ["quantity", "market_value", "loaded_at"])
    return paired.select(
        KEY, "source_quantity", "target_quantity", "source_market_value", "target_market_value",
        paired["target_loaded_at"].alias("loaded_at"),
    )


def sample_position_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 smallest positions present once on each side, paired."""
    src, tgt = _pair(spark, data_dir)
    sample = pairs.sample_pairs(src, tgt, KEY, ["quantity", "market_value"], ["quantity", "market_value"], n=100)
    return sample.select(KEY, "source_quantity", "target_quantity", "source_market_value", "target_market_value")


def co_partitioned_position_stats(spark: SparkSession, data_dir: str, n: int = 400) -> DataFrame:
    """Side statistics computed over both tables spread by key into ``n`` kept partitions.

    The statistics are collected while the partitioned tables are kept and
    returned as a two-row frame after they are released.
    """
    src, tgt = _pair(spark, data_dir)
    with pairs.co_partition(src, tgt, KEY, n) as (s, t):
        stats = pairs.side_stats(s, KEY, "source").unionByName(pairs.side_stats(t, KEY, "target"))
        rows = stats.collect()
    return spark.createDataFrame(rows, stats.schema)


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and content of the position pair, no stage skipped."""
    src, tgt = _pair(spark, data_dir)
    report = validate(src, tgt, KEY, fail_fast=False)
    return report.summary(spark)


def validate_positions_by_line_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and content of the position pair on the (account, line number) key."""
    src, tgt = _pair(spark, data_dir)
    report = validate(src, tgt, list(LINE_KEY), fail_fast=False)
    return report.summary(spark)


def legacy_position_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy verdicts for the position pair: keys, content, overall."""
    return legacy.flat_verdicts(spark, *_pair(spark, data_dir), KEY)


def estimate_position_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number and share of changed positions from a hash sample of keys."""
    return estimate.estimate_row_mismatch_rate(*_pair(spark, data_dir), KEY)


def key_status_by_load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrated position rows per load batch and key status: which loads repeated or added keys."""
    return keys.target_status_by_group(*_pair(spark, data_dir), KEY, "load_batch")


def validate_positions_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and content of the position pair, judging each key by its latest migrated delivery.

    Re-deliveries that corrected a position replace the earlier load instead
    of counting as repeated keys, so the content stage judges final values.
    """
    src, tgt = _pair(spark, data_dir)
    latest = keys.latest_rows(tgt, KEY, "loaded_at")
    return validate(src, latest, KEY, fail_fast=False).summary(spark)


def position_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each column, and each pair of columns, identifies positions on both sides."""
    return key_candidates(*_pair(spark, data_dir))


def instrument_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and units held per instrument before and after migration, and whether the units agree.

    Every row counts, repeated and re-delivered ones too, as both systems
    report them.
    """
    src, tgt = _pair(spark, data_dir)
    units = tgt.schema["quantity"].dataType
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    nothing, quantity = F.lit(0).cast(units), F.coalesce(F.col("quantity").cast(units), F.lit(0).cast(units))
    rows = src.select("instrument", one.alias("s"), none.alias("t"), quantity.alias("su"), nothing.alias("tu")).unionByName(
        tgt.select("instrument", none.alias("s"), one.alias("t"), nothing.alias("su"), quantity.alias("tu"))
    )
    sums = rows.groupBy("instrument").agg(*[F.sum(c).alias(c) for c in ("s", "t", "su", "tu")])
    change = F.col("tu") - F.col("su")
    total = "decimal(38,4)"
    return sums.select(
        "instrument",
        F.col("s").alias("n_source"),
        F.col("t").alias("n_target"),
        F.col("su").cast(total).alias("source_units"),
        F.col("tu").cast(total).alias("target_units"),
        change.cast(total).alias("difference"),
        (change == 0).alias("balanced"),
    )


def accounts_missing_for_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that migrated positions refer to but the new system lacks, with their number of positions.

    ``cause`` is ``lost`` for an account that the legacy system has, else
    ``absent_before``.  Positions are counted per account before any join, so
    an account with very many of them is one row there.
    """
    folder = MigrationFolder(data_dir)
    referred = (
        folder.read(spark, "migrated_positions").filter(F.col("ACCT_ID").isNotNull())
        .groupBy("ACCT_ID").agg(F.count_distinct(KEY).alias("n_positions"))
    )
    missing = referred.join(folder.read(spark, "migrated_accounts").select("ACCT_ID"), "ACCT_ID", "left_anti")
    known = folder.read(spark, "legacy_accounts").select("ACCT_ID").distinct().withColumn("known", F.lit(True))
    cause = F.when(F.col("known"), F.lit("lost")).otherwise(F.lit("absent_before"))
    return missing.join(known, "ACCT_ID", "left").select("ACCT_ID", "n_positions", cause.alias("cause"))


def unmatched_position_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrated positions whose number the legacy system doesn't know, explained by their account and line.

    ``new``: the legacy system has no such line; ``renumbered``: it has one
    whose own number never arrived; ``copy``: all its positions on that line
    also arrived under their own numbers.
    """
    src, tgt = _pair(spark, data_dir)
    numbered = tgt.filter(F.col(KEY).isNotNull())
    # Rows without a number can't match, and stay out of a join that would gather them in one task.
    unknown = numbered.join(src.select(KEY), KEY, "left_anti").unionByName(tgt.filter(F.col(KEY).isNull()))
    arrived = numbered.select(KEY).distinct().withColumn("arrived", F.lit(True))
    lines = (
        src.select(KEY, *LINE_KEY).join(arrived, KEY, "left")
        .groupBy(*LINE_KEY).agg(F.bool_and(F.col("arrived").isNotNull()).alias("all_arrived"))
    )
    origin = (
        F.when(F.col("all_arrived").isNull(), F.lit("new"))
        .when(F.col("all_arrived"), F.lit("copy"))
        .otherwise(F.lit("renumbered"))
    )
    return unknown.select(KEY, *LINE_KEY).join(lines, list(LINE_KEY), "left").select(KEY, *LINE_KEY, origin.alias("origin"))


def revalidate_changed_positions(spark: SparkSession, data_dir: str, since: str = "2026-05-01") -> DataFrame:
    """How verdicts changed for the positions delivered again on or after ``since``, after a run over all earlier rows.

    The earlier run's verdicts are saved, only keys with newer rows are judged
    again, and the updated verdicts are saved for the next run.
    """
    src, tgt = _pair(spark, data_dir)
    folder = checkpoint_root(spark)
    comparison = Comparison.of(src, tgt, KEY, "loaded_at")
    is_new = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last_run = SavedVerdicts.save(judge_all(src, tgt.filter(~is_new), comparison), comparison, folder, n_buckets)
    rechecked = last_run.recheck(tgt.filter(is_new)).checkpoint()
    last_run.updated(rechecked)
    return rechecked.select(KEY, "verdict_before", "verdict_now")


def position_mismatch_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of instrument, currency, status, account and load batch in which changed positions pile up."""
    src, tgt = _pair(spark, data_dir)
    check = content.ContentCheck.of(src, tgt, KEY)
    rows = check.pairs(src, tgt, ["load_batch"]).select(
        *[F.col(keys.SOURCE_ROW).getField(c).alias(c) for c in ("ACCT_ID", "currency", "instrument", "status")],
        F.col(keys.TARGET_ROW).getField("load_batch").alias("load_batch"),
        check.differs().alias("changed"),
    )
    return mismatch_hotspots(rows, ["ACCT_ID", "currency", "instrument", "status", "load_batch"], F.col("changed"))


def value_weighted_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions drawn in proportion to their market value, 100 points per currency, with what became of each."""
    src, tgt = _pair(spark, data_dir)
    size = F.abs("market_value")
    # A double's shortest decimal form has at most 17 digits, so nothing is lost before the rounding to cents.
    cents = F.when(size < 1e15, F.round(size.cast("string").try_cast("decimal(38,20)"), 2) * 100)
    drawn = weighted_sample(src, "currency", KEY, cents).checkpoint()
    judged = ["quantity", "market_value", "currency"]
    check = content.ContentCheck.of(src, tgt, KEY, [c for c in src.columns if c not in judged])
    sides = [side.join(drawn.select(KEY), KEY, "left_semi") for side in (src, tgt)]
    rows = keys.pair_profiles(*sides, KEY, judged, judged)
    n_target = F.col(keys.N_TARGET)
    outcome = F.when(n_target == 0, "missing").when(n_target > 1, "duplicate").when(check.differs(), "changed").otherwise("ok")
    return drawn.join(rows.select(KEY, outcome.alias("outcome")), KEY).select("currency", KEY, "n_points", "outcome")
