"""Duplicate-key checks on tables that have no counterpart to reconcile against."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators.keys import duplicate_keys


def duplicate_line_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and line number pairs held by more than one ``lineitem`` row.

    The check to run before reconciling on a composite key that is meant to
    be unique but may not be.
    """
    lineitem = spark.read.parquet(os.path.join(data_dir, "lineitem.parquet"))
    dups = duplicate_keys(lineitem, ["l_orderkey", "l_linenumber"])
    return dups.select("l_orderkey", "l_linenumber", F.col("n_rows").cast("bigint"))
