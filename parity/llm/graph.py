"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.texts import keep


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Ties the larger (or smaller) neighbours of each node to the smallest one around it."""
    around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = around.join(lowest, "a")
    if larger:
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest).filter("a != b")


def components(links: DataFrame) -> DataFrame:
    """Nodes that have links, with the smallest node of their component.

    ``links`` holds pairs ``a``, ``b`` of comparable, non-NULL nodes in any
    order; the result has columns ``node`` and ``root``.  Alternates two
    steps that turn every component into a star around its smallest node; the
    number of rounds grows with the logarithm of a component's size, however
    long its chains are.  Neighbours are never gathered: a node with a third
    of all links only has their minimum taken and joined back.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        stars = _star(links, larger=True).distinct()
        links = keep(_star(stars, larger=False).distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
