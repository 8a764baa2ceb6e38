"""Writing check results to storage for follow-up by data owners.

Every run writes into its own new folder ``<out>/run-<utc time>-<id>``; a
run is complete when Spark's commit marker ``_SUCCESS`` is present.  The
run's schema is written first, as ``<out>/schema-<utc time>-<id>``, so a
run without rows still reads back with its columns.  Readers
take the newest complete run, so a new run replaces the previous one as a
whole, runs never mix, and an interrupted run is never read.  Nothing is
deleted: old runs stay until the owner of the folder removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "run-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_run_path(out: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{out.rstrip('/')}/{_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, out: str) -> str | None:
    """The newest complete run folder under ``out``, or None."""
    fs, root = _fs(spark, out)
    if not fs.exists(root):
        return None
    runs = sorted(
        (s.getPath() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith(_PREFIX)),
        key=lambda p: p.getName(),
        reverse=True,
    )
    for p in runs:
        if fs.exists(p.suffix("/_SUCCESS")):
            return p.toString()
    return None


def _schema_path(run_path: str) -> str:
    head, _, name = run_path.rpartition("/")
    return f"{head}/schema-{name.removeprefix(_PREFIX)}"


def _read_schema(spark: SparkSession, run_path: str) -> T.StructType | None:
    try:
        text = spark.read.text(_schema_path(run_path)).first()
    except PySparkException:
        return None
    return T.StructType.fromJson(json.loads(text[0])) if text else None


def write_run(df: DataFrame, out: str, partition_by: str | None = "stage") -> DataFrame:
    """Write ``df`` as a new run under ``out`` (Parquet, partitioned) and return this run as read back."""
    path = new_run_path(out)
    fields = [f for f in df.schema.fields if f.name != partition_by]
    fields += [f for f in df.schema.fields if f.name == partition_by]
    schema = T.StructType(fields)
    spark = df.sparkSession
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.text(_schema_path(path))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_run(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete run under ``out``."""
    path = latest_run(spark, out)
    if path is None:
        raise FileNotFoundError(f"no complete run under {out}")
    schema = _read_schema(spark, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
