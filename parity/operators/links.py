"""Rows that exist on both sides under different keys, found by record linkage.

After a migration some keys are missing from the target and others are new
there; some of them may be the same record under a new number.  Two records
are compared when they agree in all identifying columns but one at most, and
when nobody else on either side fits the same values, so a value shared by very
many records never multiplies them into pairs: such records are told apart by
further columns or stay unlinked.

How much an agreement is worth comes from the data (the model of Fellegi and
Sunter).  The chance that two different records agree in a column follows from
its value counts; expectation-maximisation estimates how reliably the column
stays the same for one record, and how many of the compared pairs are one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.normalize import canonical, value_text
from parity.functions.types import comparison_type, find_field
from parity.operators.keys import all_not_null, key_exprs, key_types
from parity.sources.storage import checkpoint_root

ROUNDS = 50  # of expectation-maximisation, over at most a few hundred patterns
S, T = "source", "target"


def _evidence(table: DataFrame, other: DataFrame, key: str, columns: Sequence[str], side: str) -> DataFrame:
    """The rows whose key ``other`` lacks: ``side``, ``id`` and one hash for each column, NULL for NULL."""
    types = key_types(key, table, other)
    rows = table.filter(all_not_null([key]))
    hashes = []
    for name in columns:
        own, their = find_field(table.schema, name), find_field(other.schema, name)
        common = comparison_type(own.dataType, their.dataType)
        value = canonical(F.col(f"`{own.name}`"), own.dataType, common)
        hashes.append(F.when(value.isNotNull(), F.xxhash64(value_text(value, common))))
    known = other.filter(all_not_null([key])).select(*key_exprs(other, key, types))
    alone = rows.select(*key_exprs(rows, key, types), F.array(*hashes).alias("hashes")).join(known, key, "left_anti")
    return alone.select(F.lit(side).alias("side"), F.col(key).alias("id"), "hashes")


def _candidates(rows: DataFrame, n_identifying: int, n_columns: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a source and a target record that alone share enough values, with both sides' hashes.

    Each row enters one group for every set of identifying columns that it may
    be found by, with and without all its other columns.  A group is reduced
    to its smallest and largest id per side, so its size doesn't matter.
    """
    everything = range(n_identifying)
    groups = []
    for left_out in (None, *everything):
        used = [i for i in everything if i != left_out]
        complete = F.lit(True)
        for i in used:
            complete &= F.get("hashes", F.lit(i)).isNotNull()
        values = F.transform(F.array(*map(F.lit, used)), lambda i: F.get("hashes", i))
        others = [i for i in range(n_columns) if i not in used]
        rest = F.xxhash64(F.lit(0), *[c for i in others for c in (F.get("hashes", F.lit(i)), F.get("hashes", F.lit(i)).isNull())])
        code = F.lit(-1 if left_out is None else left_out)
        for detail in (F.lit(None).cast("bigint"), rest):
            groups.append(F.when(complete, F.struct(code.alias("code"), values.alias("values"), detail.alias("detail"))))
    entries = rows.select("*", F.explode(F.array_compact(F.array(*groups))).alias("fit"))
    ends = [
        end(F.when(F.col("side") == side, F.struct("id", "hashes"))).alias(f"{side}_{name}")
        for side in (S, T) for name, end in (("first", F.min), ("last", F.max))
    ]
    alone = F.lit(True)
    for side in (S, T):
        alone &= F.col(f"{side}_first.id") == F.col(f"{side}_last.id")
    met = entries.groupBy("fit").agg(*ends).filter(alone)
    return met.select(*[
        F.col(f"{side}_first.{part}").alias(f"{name}_{part}") for side, name in ((S, "a"), (T, "b")) for part in ("id", "hashes")
    ])


def _agreement(n_columns: int) -> Column:
    """One digit for each column: 1 where both records agree, 0 where they differ, 2 where one has no value."""
    parts = []
    for i in range(n_columns):
        a, b = F.get("a_hashes", F.lit(i)), F.get("b_hashes", F.lit(i))
        parts.append(F.when(a.isNull() | b.isNull(), "2").when(a == b, "1").otherwise("0"))
    return F.concat(*parts)


def _chance_agreement(rows: DataFrame, n_columns: int) -> np.ndarray:
    """For each column, the share of all (source, target) pairs that agree, from the counts of its values."""
    values = rows.select("side", F.posexplode("hashes").alias("at", "value")).filter("value IS NOT NULL")
    counts = values.groupBy("at", "value").agg(
        F.count_if(F.col("side") == S).cast("double").alias("s"), F.count_if(F.col("side") == T).cast("double").alias("t")
    )
    out = np.full(n_columns, 0.5)
    for row in counts.groupBy("at").agg(F.sum(F.col("s") * F.col("t")).alias("both"), F.sum("s").alias("s"), F.sum("t").alias("t")).collect():
        out[row["at"]] = (row["both"] + 0.5) / (row["s"] * row["t"] + 1)
    return np.clip(out, 1e-12, 0.999)


def match_probabilities(patterns: dict[str, int], chance: np.ndarray, n_identifying: int) -> dict[str, float]:
    """The probability that a pair is one record, for each pattern of agreement with its number of pairs.

    ``chance`` is how often different records agree in a column.  Only pairs
    that agree in all identifying columns but one at most are ever compared, so these
    columns count together, by their chance among the patterns that can occur.
    """
    names = list(patterns)
    weights = np.array([patterns[name] for name in names], float)
    digits = np.array([[int(d) for d in name] for name in names]).reshape(len(names), -1)
    head, tail = digits[:, :n_identifying] == 1, digits[:, n_identifying:]
    kinds = np.vstack([np.ones(n_identifying, bool), ~np.eye(n_identifying, dtype=bool)])
    kind = np.array([int(np.flatnonzero((kinds == row).all(1))[0]) for row in head], int)
    own_chance = np.where(kinds, chance[:n_identifying], 1 - chance[:n_identifying]).prod(1)
    by_chance = (own_chance / own_chance.sum())[kind]
    rest = chance[n_identifying:]
    by_chance = by_chance * np.where(tail == 2, 1, np.where(tail == 1, rest, 1 - rest)).prod(1)
    share, reliable = 0.5, np.full(len(rest), 0.9)
    kept = np.array([0.9, *[0.1 / n_identifying] * n_identifying])
    for _ in range(ROUNDS):
        same = share * kept[kind] * np.where(tail == 2, 1, np.where(tail == 1, reliable, 1 - reliable)).prod(1)
        probability = same / (same + (1 - share) * by_chance)
        matched = weights * probability
        # One imagined pair of each kind keeps estimates from few pairs off 0 and 1.
        share = (matched.sum() + 1) / (weights.sum() + 2)
        kept = np.bincount(kind, matched, len(kinds)) + np.array([0.9, *[0.1 / n_identifying] * n_identifying])
        kept /= kept.sum()
        reliable = ((matched[:, None] * (tail == 1)).sum(0) + 0.9) / ((matched[:, None] * (tail != 2)).sum(0) + 1)
    return dict(zip(names, probability.tolist()))


def renumbered_links(
    source: DataFrame,
    target: DataFrame,
    key: str,
    identifying: Sequence[str],
    supporting: Sequence[str] = (),
    min_probability: float = 0.5,
) -> DataFrame:
    """Which missing key of ``source`` is which new key of ``target``: ``source_key``, ``target_key``, ``match_probability``.

    Linked records agree, not NULL, in all ``identifying`` columns but one at
    most; the ``supporting`` ones only add evidence.  Each key has at most one
    link, to the partner it fits best, and only if that one fits it best too.
    The keys themselves are no evidence.
    """
    checkpoint_root(source.sparkSession)
    columns = [*identifying, *supporting]
    rows = _evidence(source, target, key, columns, S).unionByName(_evidence(target, source, key, columns, T)).checkpoint()
    found = _candidates(rows, len(identifying), len(columns))
    pairs = found.select("a_id", "b_id", _agreement(len(columns)).alias("pattern")).distinct().checkpoint()
    patterns = {row["pattern"]: row["count"] for row in pairs.groupBy("pattern").count().collect()}
    known = match_probabilities(patterns, _chance_agreement(rows, len(columns)), len(identifying)) if patterns else {}
    judged = source.sparkSession.createDataFrame(list(known.items()), "pattern string, probability double")
    likely = pairs.join(judged, "pattern").filter(F.col("probability") >= min_probability)
    scored = likely.groupBy("a_id", "b_id").agg(F.max("probability").alias("probability"))
    best_b = scored.groupBy("a_id").agg(F.min(F.struct(-F.col("probability"), "b_id")).alias("best")).select("a_id", "best.b_id")
    best_a = scored.groupBy("b_id").agg(F.min(F.struct(-F.col("probability"), "a_id")).alias("best")).select("best.a_id", "b_id")
    links = scored.join(best_b, ["a_id", "b_id"]).join(best_a, ["a_id", "b_id"])
    return links.select(F.col("a_id").alias("source_key"), F.col("b_id").alias("target_key"), F.col("probability").alias("match_probability"))
