"""Phrases whose words belong together, mined from exact counts.

Every contiguous phrase of up to four words is a candidate if it is frequent.
A frequent phrase has only frequent parts, so the texts are read three times:
to count words, then hashes of pairs of frequent words, and at last all
phrases made of pairs whose hashes are frequent.

Phrases are counted in a trie whose first level leads from a word to a hash
container with what follows it.  Containers burst into one for each second
word when they grow, and when the trie holds too many entries, its largest
subtrees leave the task as sorted runs, which are merged over all tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.texts import keep, read_table, text_column

MIN_COUNT = 30
BEST = 2000  # phrases reported for each language
SCALE = 2_000_000  # of the score: two parts that only occur together score half of it each way
ABSORBED = 80  # percent of a phrase's occurrences inside a longer one at which the longer one replaces it

# Lower-cases A-Z and turns what ends a piece of text into a byte that no text holds.
_END = b"\xff"
_LOWER = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_CHUNK = 1 << 22  # bytes of a text split at once, extended to the end of a piece
_BLOCK = 1 << 18  # words counted at once
_ENTRIES = 1_000_000  # counted in a task before some leave it
_BURST = 4096  # entries of a container

_PARTS = 16  # into which the phrases of a first word are dealt

_ID_BITS = 21
_IDS = (1 << _ID_BITS) - 1
_SLOTS = 1 << 27  # bits of the filter of frequent phrases, 16 MiB at any size of corpus
_SHIFT = 64 - 27  # leaves a hash's highest bits, the number of its bit in the filter
_SLOT_MAP = 1 << 15  # bits in each of Spark's bitmaps
_MIX = 0x9E3779B97F4A7C15
_RUN = "lang string, phrase string, n long"


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in lists, with ``_END`` after each piece."""
    text = text.translate(_LOWER)
    start = 0
    while start < len(text):
        end = text.find(_END, start + _CHUNK)
        end = end if end >= 0 else len(text)
        words = text[start:end].replace(_END, b" \xff ").split()
        words.append(_END)
        yield words
        start = end + 1


def _word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b"\0" + word) * _MIX % (1 << 64)


def _signed(number: int) -> int:
    return number - (number >> 63 << 64)


def frequent_filter(hashes: DataFrame) -> np.ndarray:
    """One bit for each ``hash`` of a table, in a bitmap of fixed size.

    Where hashes share a bit, others may pass for frequent; they are counted
    for nothing then, and dropped with their true counts.
    """
    slots = hashes.select((F.shiftrightunsigned("hash", _SHIFT) + 1).alias("slot"))
    maps = slots.groupBy(F.bitmap_bucket_number("slot").alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    out = np.zeros((_SLOTS // _SLOT_MAP, _SLOT_MAP // 8), np.uint8)
    for row in maps.collect():
        out[row.number - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


class Vocabulary(dict):
    """The ids of one language's frequent words; 0 for any other word and between pieces."""

    def __init__(self, lang: str, all_words: FrequentWords) -> None:
        super().__init__({_END: 0})
        self.lang, self.all_words = lang, all_words

    def __missing__(self, word: bytes) -> int:
        own = self.all_words.add(self.lang, word)
        if own:  # rare words aren't kept, as there are too many
            self[word] = own
        return own


class FrequentWords:
    """Numbers for the frequent words of all languages, as far as a task has met them."""

    def __init__(self, frequent: np.ndarray) -> None:
        self.frequent = frequent
        self.words: list[tuple[str, bytes]] = [("", b"")]
        self.hashes = np.zeros(_IDS + 1, np.uint64)
        self.vocabularies: dict[str, Vocabulary] = {}

    def add(self, lang: str, word: bytes) -> int:
        hashed = _word_hash(lang, word)
        slot = hashed >> _SHIFT
        if not self.frequent[slot >> 3] >> (slot & 7) & 1:
            return 0
        own = len(self.words)
        self.words.append((lang, word))
        self.hashes[own] = hashed
        return own

    def is_full(self) -> bool:
        """Whether another block of words may run out of numbers."""
        return len(self.words) + _BLOCK + 4 > _IDS

    def blocks(self, lang: str, words: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of a list of words in blocks, each with the next three words, or zeros, after it."""
        for start in range(0, len(words), _BLOCK):
            block = words[start:start + _BLOCK + 3]
            if lang not in self.vocabularies:
                self.vocabularies[lang] = Vocabulary(lang, self)
            ids = np.zeros(min(_BLOCK, len(words) - start) + 3, np.int64)
            ids[:len(block)] = np.fromiter(map(self.vocabularies[lang].__getitem__, block), np.int64, len(block))
            yield ids

    def pair_hashes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (self.hashes[first] ^ self.hashes[second] >> np.uint64(1)) * np.uint64(_MIX)


class PhraseTrie:
    """Counts phrases of two to four words that are made of frequent pairs.

    ``words`` and ``pairs`` are bitmaps of :func:`frequent_filter`.
    """

    def __init__(self, words: np.ndarray, pairs: np.ndarray, entries: int = _ENTRIES, burst: int = _BURST) -> None:
        self.known, self.pairs, self.entries, self.burst = FrequentWords(words), pairs, entries, burst
        self.subtrees: dict[int, Counter[int] | defaultdict[int, Counter[int]]] = {}
        self.sizes: Counter[int] = Counter()

    def add(self, lang: str, words: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of a list of words; gives what has to leave the trie."""
        for ids in self.known.blocks(lang, words):
            self._count(ids)
            if self.known.is_full():
                yield from self.spill(0)
                self.known = FrequentWords(self.known.frequent)
            elif self.sizes.total() > self.entries:
                yield from self.spill(self.entries // 2)

    def _count(self, ids: np.ndarray) -> None:
        """Enter what follows each word but the last three of ``ids``, packed into one number."""
        first, second = ids[:-1], ids[1:]
        slots = (self.known.pair_hashes(first, second) >> np.uint64(_SHIFT)).astype(np.int64)
        linked = (first > 0) & (second > 0) & (self.pairs[slots >> 3] >> (slots & 7) & 1).astype(bool)
        starts = np.flatnonzero(linked[:-2])
        starts = starts[np.argsort(ids[starts], kind="stable")]
        third = np.where(linked[starts + 1], ids[starts + 2], 0)
        fourth = np.where((third > 0) & linked[starts + 2], ids[starts + 3], 0)
        entries = (ids[starts + 1] << 2 * _ID_BITS | third << _ID_BITS | fourth).tolist()
        firsts, begins = np.unique(ids[starts], return_index=True)
        for first_id, begin, end in zip(firsts.tolist(), begins.tolist(), [*begins[1:].tolist(), len(entries)]):
            self._enter(first_id, entries[begin:end])

    def _enter(self, first: int, entries: list[int]) -> None:
        tree = self.subtrees.get(first)
        if tree is None:
            tree = self.subtrees[first] = Counter()
        if isinstance(tree, Counter):
            tree.update(entries)
            self.sizes[first] = len(tree)
            if len(tree) > self.burst:
                self.subtrees[first] = burst = defaultdict(Counter)
                for entry, n in tree.items():
                    burst[entry >> 2 * _ID_BITS][entry] = n
        else:
            for entry in entries:
                container = tree[entry >> 2 * _ID_BITS]
                self.sizes[first] += entry not in container
                container[entry] += 1

    def spill(self, left: int) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the largest subtrees, until no more than ``left`` entries stay."""
        total = self.sizes.total()
        runs: list[tuple[str, bytes, int, list[bytes], list[int]]] = []
        size = 0
        for first, entries in self.sizes.most_common():
            if total <= left:
                break
            total -= entries
            size += entries
            del self.sizes[first]
            runs += self._runs(first, self.subtrees.pop(first))
            if size > 1 << 16:
                yield _run_batch(runs)
                runs, size = [], 0
        if runs:
            yield _run_batch(runs)

    def _runs(self, first: int, tree: Counter[int] | defaultdict[int, Counter[int]]) -> Iterator[tuple]:
        """What follows a word, with counts, in sorted runs that are dealt by the second word."""
        words = self.known.words
        lang, start = words[first]
        dealt: defaultdict[int, list[tuple[bytes, int]]] = defaultdict(list)
        for container in [tree] if isinstance(tree, Counter) else tree.values():
            for entry, n in container.items():
                second = words[entry >> 2 * _ID_BITS][1]
                later = [words[i][1] for i in (entry >> _ID_BITS & _IDS, entry & _IDS) if i]
                dealt[zlib.crc32(second) % _PARTS].append((b" ".join([second, *later]), n))
        for part, run in dealt.items():
            run.sort()
            yield lang, start, part, [rest for rest, _ in run], [n for _, n in run]


def _run_batch(runs: list[tuple]) -> pa.RecordBatch:
    langs, starts, parts, rests, counts = zip(*runs)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(langs, pa.string()), pa.array(starts, pa.binary()).cast(pa.string()), pa.array(parts, pa.int32()),
            pa.array(rests, pa.list_(pa.binary())).cast(pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int64())),
        ],
        ["lang", "start", "part", "rests", "counts"],
    )


def _batch(run: list[tuple[str, bytes | None, int]]) -> pa.RecordBatch:
    langs, phrases, counts = zip(*run)
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
        ["lang", "phrase", "n"],
    )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"].cast(pa.binary())):
            yield lang.as_py(), text.as_py() or b""


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of word counts; the number of all words of a language has no phrase."""
    counts: defaultdict[str, Counter[bytes]] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            del words[_END]
            if words:
                yield _batch([(lang, None, words.total()), *((lang, word, words[word]) for word in sorted(words))])
        counts.clear()

    for lang, text in _texts(batches):
        for words in split_words(text):
            counts[lang].update(words)
            if len(counts[lang]) > _ENTRIES // 2 or len(counts) > 1000:
                yield from flush()
    yield from flush()


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of all texts, those of short texts of a language together."""
    waiting: defaultdict[str, list[bytes]] = defaultdict(list)
    n_waiting = 0
    for lang, text in _texts(batches):
        for words in split_words(text):
            waiting[lang] += words
            n_waiting += len(words)
            if n_waiting >= _BLOCK:
                yield from waiting.items()
                waiting.clear()
                n_waiting = 0
    yield from waiting.items()


def _pair_counts(texts: DataFrame, frequent: Broadcast) -> DataFrame:
    """How often the hash of each pair of frequent words occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FrequentWords(frequent.value)
        found: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            found.clear()
            return pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "n": counts})

        for lang, words in _gathered(batches):
            for ids in known.blocks(lang, words):
                first, second = ids[:-3], ids[1:-2]
                both = (first > 0) & (second > 0)
                found.append(known.pair_hashes(first[both], second[both]))
                if sum(map(len, found)) > 8 * _ENTRIES:
                    yield flush()
                if known.is_full():
                    known = FrequentWords(frequent.value)
        yield flush()

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def phrase_runs(texts: DataFrame, words: Broadcast, pairs: Broadcast) -> DataFrame:
    """Sorted runs of all phrases made of frequent pairs, with counts.

    Each task sends a run for nearly every frequent word, and both tasks and
    frequent words grow with the texts.  So there is one trie for each core,
    not one for each split of the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(words.value, pairs.value)
        for lang, gathered in _gathered(batches):
            yield from trie.add(lang, gathered)
        yield from trie.spill(0)

    tries = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    return tries.mapInArrow(count, "lang string, start string, part int, rests array<string>, counts array<long>")


def _phrase_counts(runs: DataFrame) -> DataFrame:
    """The counts of all phrases in the runs of :func:`phrase_runs`.

    Runs are merged by first word; as one word may start a third of all
    phrases, each first word is dealt into parts by the second one.
    """
    prefix = ["lang", "start", "part"]
    entries = runs.repartition(*prefix).selectExpr(*prefix, "inline(arrays_zip(rests, counts))").groupBy(*prefix, "rests").agg(F.sum("counts").alias("n"))
    # An entry also counts for the shorter phrases that it starts with.
    ends = entries.selectExpr(*prefix, "n", "split(rests, ' ') AS later").selectExpr(
        *prefix, "n", "explode(transform(sequence(1, size(later)), k -> array_join(slice(later, 1, k), ' '))) AS rest"
    )
    merged = ends.groupBy(*prefix, "rest").agg(F.sum("n").alias("n"))
    return merged.select("lang", F.concat_ws(" ", "start", "rest").alias("phrase"), "n")


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """All phrases of one to four words with at least ``min_count`` occurrences in their language: ``lang, phrase, n``.

    Words are lower-cased (A-Z) and stand between blanks; phrases don't reach
    over punctuation or line ends.  The row without a phrase counts all words
    of a language.  NULL languages count as ``und``, NULL texts as empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    context = docs.sparkSession.sparkContext
    is_frequent = F.col("n") >= min_count
    word_counts = texts.mapInArrow(_count_words, _RUN).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    found = keep(word_counts.filter(is_frequent | F.col("phrase").isNull()), "frequent-words")
    hashes = text_column(lambda: lambda word, lang: (_signed(_word_hash(lang, word)),), "hash long", raw=True)
    words = context.broadcast(frequent_filter(found.filter("phrase IS NOT NULL").select(hashes("phrase", "lang")["hash"].alias("hash"))))
    pairs = context.broadcast(frequent_filter(_pair_counts(texts, words).filter(is_frequent)))
    longer = keep(_phrase_counts(phrase_runs(texts, words, pairs)).filter(is_frequent), "frequent-phrases")
    for sent in (words, pairs):
        sent.unpersist()
    return found.unionAll(longer)


def score_phrases(counts: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language from the counts of :func:`count_phrases`.

    A phrase of ``a`` occurrences is cut where it holds together least, into
    parts with ``l`` and ``r`` occurrences; its score is ``2 a / (l + r)`` in
    millionths, rounded down.  A phrase that mostly stands inside a longer one
    is left out.  Ties are settled by frequency, then by the phrase itself.
    """
    frequent = counts.filter("phrase IS NOT NULL")
    candidates = frequent.filter("phrase LIKE '% %'").withColumn("words", F.split("phrase", " "))
    cuts = candidates.selectExpr("lang", "phrase", "n AS a", "words", "explode(sequence(1, size(words) - 1)) AS cut").selectExpr(
        "lang", "phrase", "a", "cut", "array_join(slice(words, 1, cut), ' ') AS first_part",
        "array_join(slice(words, cut + 1, 4), ' ') AS rest",
    )
    scored = (
        cuts.join(frequent.selectExpr("lang", "phrase AS first_part", "n AS l"), ["lang", "first_part"])
        .join(frequent.selectExpr("lang", "phrase AS rest", "n AS r"), ["lang", "rest"])
        .withColumn("score", F.expr(f"{SCALE} * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "lowest.*")
    )
    inner = candidates.filter("size(words) > 2").selectExpr(
        "lang", "n", "explode(IF(size(words) = 3, array(slice(words, 1, 2), slice(words, 2, 2)), array("
        "slice(words, 1, 2), slice(words, 2, 2), slice(words, 3, 2), slice(words, 1, 3), slice(words, 2, 3)))) AS part",
    )
    longest = inner.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n").alias("longer"))
    left = scored.join(longest, ["lang", "phrase"], "left").filter(
        f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {ABSORBED} * CAST(a AS DECIMAL(20, 0))"
    )
    # Most phrases may be of one language: only the best of each partition are ranked together.
    order = "score DESC, a DESC, phrase"
    near = left.withColumn("part", F.spark_partition_id()).selectExpr(
        "*", f"row_number() OVER (PARTITION BY lang, part ORDER BY {order}) AS near"
    ).filter(F.col("near") <= best)
    ranked = near.selectExpr("*", f"row_number() OVER (PARTITION BY lang ORDER BY {order}) AS rank").filter(F.col("rank") <= best)
    totals = counts.filter("phrase IS NULL").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long")
    )


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """The phrases of each language whose words belong together most, best first by ``rank``.

    Needs ``lang`` and ``text``; further columns are ignored, repeated rows
    count each time, and empty tables give no rows.
    """
    return score_phrases(count_phrases(docs, min_count), best)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Which phrases are typical of each language in the folder's documents?"""
    return mine_phrases(read_table(spark, folder, "documents"))
