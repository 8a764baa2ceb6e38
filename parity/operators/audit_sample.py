"""Rows drawn in proportion to their value, evenly spaced over the total.

The rows of a stratum are lined up by key, each as long as its weight, and
points are set at equal distances: a row is drawn for every point on it, so
one that holds a hundredth of the total is always among a hundred points.

A running total over all rows would gather a stratum in one task.  Instead the
rows are dealt into ranges of keys, the ranges are summed, and only the few
that hold a point are looked at row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.types import column
from parity.sources.storage import checkpoint_root

_SUM = "decimal(33,0)"


def weighted_sample(rows: DataFrame, stratum: str, key: str, weight: Column, points: int = 100) -> DataFrame:
    """``stratum``, ``key`` and ``n_points`` of the rows that hold at least one of each stratum's ``points``.

    ``weight`` is a whole number; rows without a positive one are never drawn.
    ``key`` must be unique.  NULL is a stratum of its own.
    """
    checkpoint_root(rows.sparkSession)
    weighed = rows.select(column(stratum).alias("stratum"), column(key).alias("id"), weight.cast(_SUM).alias("w")).filter("w > 0")
    # Written before the ranges are numbered, so that a lost executor cannot deal the rows anew.
    lined_up = weighed.repartitionByRange("stratum", "id").withColumn("part", F.spark_partition_id()).checkpoint()
    sums = lined_up.groupBy("stratum", "part").agg(F.sum("w").cast(_SUM).alias("length"))
    ranges = sums.selectExpr(
        "stratum", "part", "length",
        f"CAST(sum(length) OVER (PARTITION BY stratum ORDER BY part) AS {_SUM}) AS end",
        f"CAST(sum(length) OVER (PARTITION BY stratum) AS {_SUM}) AS total",
    )

    def held(end: str, length: str) -> str:
        """How many points, at 1, 3, 5, ... parts of ``2 * points``, lie after the start and up to the end."""
        last, before = f"({2 * points} * {end} + total) DIV (2 * total)", f"({2 * points} * ({end} - {length}) + total) DIV (2 * total)"
        return f"({last}) - ({before})"

    hit = ranges.filter(f"{held('end', 'length')} > 0").selectExpr("stratum AS s", "part AS p", "end - length AS start", "total")
    near = lined_up.join(hit, F.col("stratum").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    placed = near.selectExpr(
        "stratum", "id", "w", "total", f"CAST(start + sum(w) OVER (PARTITION BY stratum, part ORDER BY id) AS {_SUM}) AS own_end"
    )
    drawn = placed.withColumn("n_points", F.expr(held("own_end", "w")).cast("bigint")).filter("n_points > 0")
    return drawn.select(F.col("stratum").alias(stratum), F.col("id").alias(key), "n_points")
