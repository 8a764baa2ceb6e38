"""Reconciliation that stays current while the target table is still being loaded.

The source is a static table; the target arrives as a stream of Parquet
files.  A streaming aggregation keeps, per target key, its row count (and,
for rule checks, its row) in Spark's fault-tolerant state store.  The current
result is read at any time by joining the static source profile with that
state, so late re-deliveries and repeated rows update statuses as they
arrive: a key that receives a second target row turns from ``ok`` into
``duplicate``.

Progress and state live in one checkpoint folder on shared storage.  A query
restarted on the same folder resumes where it stopped, and arrival order and
trigger sizes do not change the final result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parity.functions.collections import MigrationRule
from parity.functions.types import named
from parity.operators.keys import (
    N_ROWS,
    N_SOURCE,
    N_TARGET,
    OK,
    SOURCE_ROW,
    STATUS,
    TARGET_ROW,
    KeyLike,
    all_not_null,
    any_null,
    combine_profiles,
    key_columns,
    key_exprs,
    key_profile,
    key_types,
    with_null_key,
)
from parity.operators.rules import RuleCheck, rule_verdicts


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream with a declared schema.

    ``path`` is a folder receiving files, or one file, which is then read
    from its folder with a filter on its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def start_target_state(
    target: DataFrame,
    key: KeyLike,
    work_dir: str,
    columns: Sequence[str] = (),
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start counting the rows of each key of a streaming ``target`` (NULL keys included).

    With ``columns``, a row of each key is kept too, as rule checks need.
    """
    aggs = [F.count(F.lit(1))]
    if columns:
        aggs.append(F.max(F.struct(*named(columns))))
    state = target.groupBy(*named(key_columns(key))).agg(*aggs)
    writer = state.writeStream.outputMode("update").format("noop").option("checkpointLocation", work_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def target_state(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each target key seen so far with ``N_ROWS`` and, where it is kept, ``TARGET_ROW``.

    Reads the state store as of the last finished trigger, at least one of
    which must have run.
    """
    state = spark.read.format("statestore").load(work_dir)
    kept = zip(state.schema["value"].dataType.names, (N_ROWS, TARGET_ROW))
    return state.select("key.*", *[F.col("value").getField(stored).alias(name) for stored, name in kept])


def key_status_view(spark: SparkSession, source: DataFrame, key: KeyLike, work_dir: str) -> DataFrame:
    """Every key value over the static source and the target seen so far, with status and counts."""
    cols = key_columns(key)
    state = target_state(spark, work_dir)
    types = key_types(key, source, state)
    seen = state.filter(all_not_null(cols)).select(*key_exprs(state, key, types), N_ROWS)
    main = combine_profiles(key_profile(source, key, types=types), seen, key)
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    nulls = (
        source.filter(any_null(cols)).select(one.alias(N_SOURCE), zero.alias(N_TARGET))
        .unionByName(state.filter(any_null(cols)).select(zero.alias(N_SOURCE), F.col(N_ROWS).alias(N_TARGET)))
        .agg(F.sum(N_SOURCE).alias(N_SOURCE), F.sum(N_TARGET).alias(N_TARGET))
    )
    rows = with_null_key(main, nulls.filter(F.col(N_SOURCE).isNotNull()), key)
    return rows.select(
        *named(cols), F.col(STATUS).alias("status"), F.col(N_SOURCE).alias("n_source"), F.col(N_TARGET).alias("n_target")
    )


def rule_verdict_view(
    spark: SparkSession,
    source: DataFrame,
    target_schema: T.StructType,
    key: KeyLike,
    rule: MigrationRule,
    work_dir: str,
) -> DataFrame:
    """Rule verdicts per case over keys present once in the source and once in the target so far."""
    cols = key_columns(key)
    check = RuleCheck.of(rule, source.schema, target_schema)
    state = target_state(spark, work_dir)
    types = key_types(key, source, state)
    s = key_profile(source, key, check.source_columns, SOURCE_ROW, types)
    t = state.filter(all_not_null(cols)).select(*key_exprs(state, key, types), N_ROWS, TARGET_ROW)
    paired = combine_profiles(s, t, key, SOURCE_ROW, TARGET_ROW).filter(F.col(STATUS) == OK)
    cased = paired.select(check.case().alias("rule_case"), SOURCE_ROW, TARGET_ROW)
    return rule_verdicts(cased.select("rule_case", check.ok(F.col("rule_case")).alias("ok")))
