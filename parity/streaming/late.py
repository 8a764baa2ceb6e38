"""Alerts for rows of one system that did not reach another in time, while both still deliver.

Both tables are read as streams, each in the order of its own event time: the
deadlines of the expected rows, and the arrivals of the delivered ones.  An
outer join of the two streams holds each expected row until an arrival in time
settles it or the watermark of both streams has passed its deadline.  Only
then is it certain that nothing in time is still to be read, and the row comes
out without a partner: that is the alert.

Event time only moves with data.  When both systems fall silent, deadlines
still pass: :func:`pass_time` tells a running or later query how late it is.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

DISORDER = "3 days"  # how far out of order rows may be read
MEMORY = "90 days"  # how long before a deadline an arrival can lie; older ones are forgotten


def _instant(local: Column) -> Column:
    """A local time read as UTC: event times must be instants, whatever the session's time zone."""
    seconds = F.unix_date(local.cast("date")).cast("long") * 86_400 + F.hour(local) * 3600 + F.minute(local) * 60
    return F.timestamp_micros(seconds * 1_000_000 + (F.extract(F.lit("SECOND"), local) * 1_000_000).cast("long"))


def _clock(work_dir: str) -> str:
    return os.path.join(work_dir, "clock")


def pass_time(spark: SparkSession, work_dir: str, now: dt.datetime) -> None:
    """Let the alerts of ``work_dir`` know that all rows up to ``now`` have been delivered."""
    spark.createDataFrame([(now,)], "now timestamp_ntz").write.mode("append").parquet(_clock(work_dir))


def start_late_alerts(
    expected: DataFrame,
    arrived: DataFrame,
    key: str,
    due_at: Column,
    arrived_at: Column,
    work_dir: str,
    keep: tuple[str, ...] = (),
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing an alert for each row of ``expected`` whose key does not arrive by ``due_at``.

    ``expected`` holds each key once; repeated arrivals and keys that nobody
    expects change nothing.  Both times are local times without a zone.
    Progress, state and alerts live in ``work_dir``: a query started there
    again goes on where the last one stopped and repeats no alert.
    """
    spark = expected.sparkSession
    pass_time(spark, work_dir, dt.datetime(1970, 1, 1))
    clock = spark.readStream.schema("now timestamp_ntz").parquet(_clock(work_dir)).select(_instant(F.col("now")).alias("now"))
    # The clock's rows have no key and only move the watermarks. Keys are joined inside structures, which
    # are never NULL themselves; else the planner would drop the clock's rows before they count.
    waiting = expected.filter(F.col(key).isNotNull()).select(key, *keep, due_at.alias("due_at"), _instant(due_at).alias("due"))
    waiting = waiting.unionByName(clock.select(F.col("now").alias("due")), allowMissingColumns=True)
    landed = arrived.filter(F.col(key).isNotNull()).select(F.col(key).alias("arrived_key"), _instant(arrived_at).alias("arrived"))
    landed = landed.unionByName(clock.select(F.col("now").alias("arrived")), allowMissingColumns=True)
    in_time = F.struct(F.col(key).alias("k")) == F.struct(F.col("arrived_key").alias("k"))
    in_time &= (F.col("arrived") <= F.col("due")) & (F.col("arrived") >= F.col("due") - F.expr(f"INTERVAL {MEMORY}"))
    joined = waiting.withWatermark("due", DISORDER).join(landed.withWatermark("arrived", DISORDER), in_time, "left")
    alerts = joined.filter(F.col("arrived").isNull()).select(key, *keep, "due_at")
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", os.path.join(work_dir, "progress"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start(os.path.join(work_dir, "alerts"))


def late_alerts(spark: SparkSession, work_dir: str, schema: T.StructType | str) -> DataFrame:
    """The alerts raised so far; ``schema`` is that of the key, the kept columns and ``due_at``."""
    alerts = spark.read.schema(schema).parquet(os.path.join(work_dir, "alerts"))
    return alerts.filter(F.col(alerts.columns[0]).isNotNull())
