"""Combinations of column values in which faulty rows pile up.

All combinations of up to every listed column form a lattice.  Faulty rows are
few, so only they are unfolded over it: what is rare among them can't be a
hotspot, and neither can anything that adds to it.  The remaining
combinations are then counted over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.types import column
from parity.sources.storage import checkpoint_root


def _unfolded(rows: DataFrame, sets: Sequence[tuple[int, ...]], columns: Sequence[str]) -> DataFrame:
    """Each row once for every set of columns: ``fixed`` (the set, as bits) and a structure with only its values."""
    kept = [
        F.struct(
            F.lit(sum(1 << i for i in chosen)).alias("fixed"),
            *[(F.col(c) if i in chosen else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for i, c in enumerate(columns)],
        )
        for chosen in sets
    ]
    return rows.select("*", F.explode(F.array(*kept)).alias("at"))


def mismatch_hotspots(
    rows: DataFrame, columns: Sequence[str], mismatched: Column, min_mismatched: int = 5, times: int = 3
) -> DataFrame:
    """The most general combinations with at least ``times`` the overall share of ``mismatched`` rows.

    ``fixed_columns`` names the columns that a combination fixes; these hold
    their values, the others are NULL.  ``n_checked`` and ``n_mismatched``
    count its rows.  NULL is a value like any other.  Combinations that only
    add values to another hotspot are left out.
    """
    checkpoint_root(rows.sparkSession)
    names = sorted(columns)
    numbered = range(len(names))
    sets = [chosen for size in range(1, len(names) + 1) for chosen in combinations(numbered, size)]
    # Equal rows are counted once, which shrinks tables with few distinct combinations.
    counted = (
        rows.select(*[column(c) for c in names], mismatched.alias("bad")).groupBy(*names)
        .agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad")).checkpoint()
    )
    bad = _unfolded(counted.filter("n_bad > 0"), sets, names).groupBy("at").agg(F.sum("n_bad").alias("n_mismatched"))
    suspects = bad.filter(F.col("n_mismatched") >= min_mismatched).checkpoint()
    # Structures are equal where all their values are, NULLs included.
    checked = _unfolded(counted, sets, names).join(suspects, "at").groupBy("at", "n_mismatched").agg(F.sum("n").alias("n_checked"))
    overall = counted.agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")).first()
    exact = lambda number: F.lit(number or 0).cast("decimal(19,0)")
    enough = F.col("n_mismatched") * exact(overall["n"]) >= F.col("n_checked") * exact(overall["n_bad"]) * times
    hot = checked.filter(enough).select("at", "n_checked", "n_mismatched").checkpoint()
    narrower = _unfolded(hot.select("at.*"), sets, names).filter(
        (F.col("at.fixed") != F.col("fixed")) & (F.col("at.fixed").bitwiseAND(F.col("fixed")) == F.col("at.fixed"))
    )
    own = F.struct("fixed", *names)
    added = narrower.select(own.alias("own"), "at").join(hot.select("at"), "at", "left_semi").select(F.col("own").alias("at"))
    label = F.array_join(F.array_compact(F.array(*[F.when(F.col("at.fixed").bitwiseAND(1 << i) > 0, c) for i, c in enumerate(names)])), ",")
    return hot.join(added, "at", "left_anti").select(
        label.alias("fixed_columns"), *[F.col("at").getField(c).alias(c) for c in columns], "n_checked", "n_mismatched"
    )
