"""Training documents that repeat passages of a benchmark.

A benchmark item is cut into windows of ten consecutive words (a shorter item
is one window).  Documents are worked through in shards: each shard's words
are indexed by a suffix array, and every benchmark window is looked up in it
by binary search, which gives all its verbatim occurrences with their places.
Only suffixes whose first words all occur in the benchmark enter the array;
no other can match, so nothing is lost and most text is never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.texts import batch_column, keep, plain_words, read_table, unused

WINDOW = 10
SHARD_WORDS = 1 << 21
BLOCK_CHARS = 1 << 25  # benchmark text that is searched for at once


class Windows:
    """All windows of one length of a benchmark block, ready to be looked up."""

    def __init__(self, length: int, ids: list[list[int]], items: list[int], n_words: int) -> None:
        self.length = length
        self.grid = np.array(ids, ">u4")
        self.items = np.array(items)
        self.used = np.zeros(n_words + 1, bool)
        self.used[self.grid.ravel()] = True

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a shard and numbers of the windows that stand there."""
        size = self.length
        if len(words) < size:
            return np.empty(0, int), np.empty(0, int)
        known = np.concatenate([[0], np.cumsum(self.used[words])])
        starts = np.flatnonzero(known[size:] - known[:-size] == size)
        key = f"S{4 * size}"
        suffixes = np.lib.stride_tricks.sliding_window_view(words, size)[starts].astype(">u4").view(key).ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        wanted = self.grid.view(key).ravel()
        low = np.searchsorted(suffixes, wanted, "left")
        count = np.searchsorted(suffixes, wanted, "right") - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return starts[np.repeat(low, count) + within], np.repeat(np.arange(len(wanted)), count)


class Benchmark:
    """A block of benchmark items: its vocabulary and its windows by length."""

    def __init__(self, rows: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in rows]
        self.vocabulary: dict[bytes, int] = {}
        cut: dict[int, tuple[list, list]] = {}
        for item, (_, text) in enumerate(rows):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text.encode())]
            size = min(WINDOW, len(ids))
            windows, items = cut.setdefault(size, ([], []))
            for i in range(len(ids) - size + 1 if ids else 0):
                windows.append(ids[i:i + size])
                items.append(item)
        self.windows = [Windows(n, *found, len(self.vocabulary)) for n, found in cut.items() if n]

    def search(self, texts: list[bytes], hits: list[bytes | None], items: list[list[str] | None],
               longest: list[int | None]) -> list[tuple]:
        """Matches per text, added to what earlier blocks have found."""
        out: list[tuple] = []
        shard: list[np.ndarray] = []
        size = 0
        for text in texts:
            words = plain_words(text)
            shard.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint32, len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                out += self._search_shard(shard)
                shard, size = [], 0
        out += self._search_shard(shard)
        return [_merged(*row) for row in zip(out, hits, items, longest, strict=True)]

    def _search_shard(self, shard: list[np.ndarray]) -> list[tuple]:
        if not shard:
            return []
        gap = np.zeros(1, np.uint32)  # keeps windows from running on into the next text
        words = np.concatenate([part for text in shard for part in (text, gap)])
        ends = np.cumsum([len(text) + 1 for text in shard])
        change = np.zeros(len(words) + 1, np.int64)
        named: list[set[str]] = [set() for _ in shard]
        longest = np.zeros(len(shard), np.int64)
        for windows in self.windows:
            at, window = windows.occurrences(words)
            if not len(at):
                continue
            np.add.at(change, at, 1)
            np.add.at(change, at + windows.length, -1)
            text, item = np.searchsorted(ends, at, "right"), windows.items[window]
            for t, i in np.unique(np.stack([text, item]), axis=1).T.tolist():
                named[t].add(self.names[i])
            # Windows that follow each other in item and text make up one longer match.
            order = np.lexsort((at, at - window))
            at, text, item, shift = at[order], text[order], item[order], (at - window)[order]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(shift) != 0) | (np.diff(at) != 1) | (np.diff(item) != 0)
            first = np.flatnonzero(new)
            run = np.diff(np.append(first, len(at))) + windows.length - 1
            np.maximum.at(longest, text[first], run)
        hit = np.cumsum(change[:-1]) > 0
        return [
            (len(text), np.packbits(hit[end - len(text) - 1:end - 1]).tobytes() if names else b"", names, int(most))
            for text, end, names, most in zip(shard, ends, named, longest, strict=True)
        ]


def _places(bits: bytes) -> str:
    """The runs of set bits, as ``start:end`` with the end exclusive."""
    if not bits:
        return ""
    edges = np.flatnonzero(np.diff(np.unpackbits(np.frombuffer(bits, np.uint8)), prepend=0, append=0))
    return ",".join(f"{start}:{end}" for start, end in edges.reshape(-1, 2).tolist())


def _merged(found: tuple, hits: bytes | None, items: list[str] | None, longest: int | None) -> tuple:
    n_words, bits, names, most = found
    if hits:
        old = np.frombuffer(hits, np.uint8)
        bits = (np.frombuffer(bits, np.uint8) | old).tobytes() if bits else hits
        names = names | set(items)
    n_hit = int.from_bytes(bits).bit_count()
    return n_words, n_hit, bits, sorted(names), max(most, longest or 0), _places(bits)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Benchmark]:
    rows, size = [], 0
    for name, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text").toLocalIterator():
        rows.append((name, text or ""))
        size += len(text or "")
        if size >= block_chars:
            yield Benchmark(rows)
            rows, size = [], 0
    if rows:
        yield Benchmark(rows)


def _matched(docs: DataFrame, benchmark: DataFrame, match: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents with a struct column ``match``; one pass per benchmark block, without a shuffle.

    What a block has found is written before the next one is read, so that
    only one block at a time is held and sent to tasks.
    """
    schema = "n_words long, n_hit long, hits binary, items strings, longest_match long, places string"
    out = docs
    old = [F.lit(None).cast(t) for t in ("binary", "array<string>", "long")]
    for n, block in enumerate(_blocks(benchmark, block_chars) if benchmark.take(1) else [Benchmark([])]):
        if n:
            out = keep(out, "benchmark-matches")
            old = [F.col(match).getField(name) for name in ("hits", "items", "longest_match")]
        out = out.withColumn(match, batch_column(lambda b=block: b.search, schema, raw=True)("text", *old))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: words inside benchmark passages, and the items these come from.

    ``n_hit`` of ``n_words`` words lie in an occurrence of a window,
    ``longest_match`` is the longest verbatim match in words, ``places`` lists
    the hit words as ``start:end`` (words from 0, end exclusive), and
    ``items_sha256`` digests the ids of the ``n_items`` matched items, sorted
    as strings and comma-joined.  NULL texts have no words; an empty benchmark
    contaminates nothing; repeated rows each get their result.
    """
    return _matched(docs.select("doc_id", "text"), benchmark, "found", block_chars).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.longest_match", "found.places",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, unchanged."""
    match = unused(docs, "_match")
    return _matched(docs, benchmark, match).filter(F.col(match).getField("n_hit") == 0).drop(match)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the folder hold passages of its benchmark?"""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
