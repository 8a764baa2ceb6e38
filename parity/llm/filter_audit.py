"""What each quality filter removes, in every order in which the filters could run.

Filters overlap: what one removes, another may have removed already, so a
filter's worth depends on those before it.  Every document gets one flag per
filter; the flags of each part of the corpus make a table of counts with one
axis per filter.  Any question about an order of filters is then a
contraction of that table, with each axis set to those that pass, those that
fail, or all.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.texts import keep, read_table, text_column

FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 3 % of the characters are capitals A-Z",
    "D": "holds one of # $ % & * |",
    "E": "repeats the text of a document with a smaller doc_id",
}
_CAPITALS, _SYMBOLS = bytes(range(65, 91)), b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't start a character

PASS, FAIL, ALL = np.array([[1, 0], [0, 1], [1, 1]])
SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_flags(text: bytes) -> tuple[int, bytes]:
    """Which filters a text fails by itself (A first, as the bits of a number), and its digest."""
    words = text.split()
    n_chars = len(text.translate(None, _CONTINUED))
    n_capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * n_capitals > 3 * n_chars,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(fails << i for i, fails in enumerate(failed)), hashlib.sha256(text).digest()


def flag_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language, empty if NULL) and ``failed``: the filters each document fails, as bits.

    Copies are told by digest.  Only the smallest ``doc_id`` of each text is
    looked up, so a text with very many copies adds one small row to the join.
    """
    flags = text_column(lambda: text_flags, "failed long, digest binary", raw=True)
    own = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), flags("text").alias("own"))
    rows = keep(own.select("doc_id", "part", "own.*"), "filter-flags")
    named = rows.filter("doc_id IS NOT NULL")
    first = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    repeated = F.when(F.col("is_first"), F.col("failed")).otherwise(F.col("failed") + 16)
    flagged = named.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", repeated.alias("failed"))
    return flagged.unionAll(rows.filter("doc_id IS NULL").select("doc_id", "part", "failed"))


def contract(counts: np.ndarray, axes: dict[str, np.ndarray]) -> np.ndarray:
    """Sums of ``counts`` (kinds x one axis per filter) with the named axes set and the others at all."""
    return np.einsum("kedcba,a,b,c,d,e->k", counts, *(axes.get(name, ALL) for name in FILTERS))


def audit_orders(counts: np.ndarray) -> list[tuple]:
    """One row per order and step from the counts of all, good and toxic documents (3 x 32, by failed filters)."""
    counts = counts.reshape(3, 2, 2, 2, 2, 2)
    fails = {name: contract(counts, {name: FAIL})[0] for name in FILTERS}
    alone = {name: contract(counts, dict.fromkeys(FILTERS, PASS) | {name: FAIL})[0] for name in FILTERS}
    rows, worth = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before: dict[str, np.ndarray] = {}
        for step, name in enumerate(order, 1):
            removed, good, toxic = contract(counts, before | {name: FAIL})
            before[name] = PASS
            kept = contract(counts, before)[0]
            worth[name] += removed
            rows.append((name, "".join(order), step, kept, removed, fails[name] - removed, alone[name], good, toxic))
    return [(*row, worth[name]) for name, *row in rows]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes from each part of the corpus, at each step of all 120 orders.

    ``kept`` counts the documents left after the step and ``removed`` those
    that go there; ``redundant`` fail the filter but went earlier;
    ``unique_fails`` fail no other filter.  ``good_lost`` and ``toxic_lost``
    are the removed ones labelled so, and ``shapley`` sums what the filter
    removes over all orders.

    NULL texts count as empty ones, NULL languages as the part ``""``.  A row
    without ``doc_id`` is neither a copy nor an original, and has no labels; rows that share the
    smallest ``doc_id`` of a text are all originals.  Repeated labels count
    once.  Empty tables give no rows; further columns are ignored.
    """
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    flagged = flag_documents(docs)
    marked = flagged.filter("doc_id IS NOT NULL").join(marks, "doc_id", "left").drop("doc_id").unionByName(
        flagged.filter("doc_id IS NULL").drop("doc_id"), allowMissingColumns=True
    )
    counted = marked.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")
    )

    def audit(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        counts = np.zeros((3, 32), np.int64)
        counts[:, table["failed"]] = [table["n"], table["n_good"], table["n_toxic"]]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        rows = [(key[0].as_py(), *row) for row in audit_orders(counts)]
        return pa.table([pa.array(values, pa.int32() if name == "step" else None) for name, values in zip(names, zip(*rows))], names)

    return counted.groupBy("part").applyInArrow(audit, SCHEMA)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How do the filters interact on the folder's documents?"""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
