"""Near copies of documents, found by comparing SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
all shingles of a text, so texts that share most shingles differ in few bits.
Fingerprints within a few bits of each other are found by lookups: each is
split into segments, every value within a small Hamming ball of a segment is
entered in a table, and fingerprints that meet at an entry are compared in
full.  An entry also carries the other segments' bits, so that at most 65
different fingerprints can meet there, however many copies a text has.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.graph import components
from parity.llm.texts import keep, read_table, spaced_words, text_column, unused

SHINGLE_WORDS = 3
SEGMENTS = (range(0, 32), range(32, 64))
MAX_BITS = 2  # fingerprints link at this many differing bits or fewer: one in the ball of each
_BLOCK = 1 << 17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed number; 0 for a text without words."""
    words = spaced_words(text)
    if len(words) < shingle_words:
        words = [b" ".join(words)] if words else []
        shingle_words = 1
    total = max(0, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _BLOCK):
        block = words[start:start + _BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows with a column ``fingerprint``."""
    mark = partial(fingerprint, shingle_words=shingle_words)
    column = text_column(lambda: lambda text: (mark(text),), "fingerprint long", raw=True)
    return docs.withColumn("fingerprint", column("text")["fingerprint"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints of a table within ``MAX_BITS`` bits.

    ``prints`` has one row per ``fingerprint``.  Of the fingerprints that meet
    at an entry, each is linked to the smallest, which suffices to connect them.
    """
    own = F.col("fingerprint")
    ball = [own.bitwiseXOR(F.lit(1 << bit if bit < 63 else -1 << 63)) for segment in SEGMENTS for bit in segment]
    entries = prints.select(own.alias("a"), F.explode(F.array(own, *ball)).alias("entry"))
    met = entries.selectExpr("a", "min(a) OVER (PARTITION BY entry) AS b")
    return met.filter(f"a != b AND bit_count(a ^ b) <= {MAX_BITS}").distinct()


def near_copy_groups(prints: DataFrame) -> DataFrame:
    """Each distinct fingerprint of ``prints`` (``doc_id``, ``fingerprint``) with its group.

    ``root`` names the group, ``component_id`` is the smallest ``doc_id`` in it
    (NULL when no document of the group has an id).
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(fingerprint_links(distinct.select("fingerprint")))
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    alone = grouped.filter("root IS NULL").select("fingerprint", F.col("fingerprint").alias("root"), F.col("first_id").alias("component_id"))
    groups = grouped.filter("root IS NOT NULL")
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return alone.unionAll(groups.join(lowest, "root").select("fingerprint", "root", "component_id"))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint (hexadecimal) and the smallest ``doc_id`` among its near copies.

    Near copies are transitive: a document belongs with all that it reaches
    over links.  NULL and wordless texts have fingerprint 0 and link like any
    other; repeated rows each get their result.
    """
    prints = keep(with_fingerprints(docs.select("doc_id", "text")).drop("text"), "fingerprints")
    return prints.join(near_copy_groups(prints), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of near copies: that with the smallest ``doc_id``.

    Rows without an id come last; among equal ids the choice is fixed by the
    text.  All columns stay as they are.
    """
    key, check = unused(docs, "_key"), unused(docs, "_check")
    keyed = docs.withColumns({key: F.xxhash64("doc_id", "text"), check: F.hash("text", "doc_id")})
    prints = keep(with_fingerprints(keyed.select("doc_id", "text", key, check)).drop("text"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key, check)).alias("first")
    chosen = (
        prints.groupBy("fingerprint").agg(first)
        .join(near_copy_groups(prints).select("fingerprint", "root"), "fingerprint")
        .groupBy("root").agg(F.min("first").alias("first"))
        .select(f"first.{key}", f"first.{check}")
    )
    return keyed.dropDuplicates([key, check]).join(chosen, [key, check], "left_semi").select(docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the folder are near copies of each other?"""
    return group_near_copies(read_table(spark, folder, "documents"))
