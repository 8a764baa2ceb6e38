"""A language model of the corpus, and how likely it finds each document.

The model is log-bilinear: the vectors of the two words before predict the next
word, and the product of a prediction with a word's vector is that word's
score.  It learns by noise-contrastive estimation, telling real successors from
words drawn by frequency, and its scores are normalised.

Words are scored in two steps.  Units are the most frequent words, and classes
of all other words by their last letters; matrix products over all units give
the probability of the next unit.  Every word of a class that occurs often
enough then has a vector of its own, which says after which units it is likelier
than its class-mates.  These vectors are learned word by word on the executors,
so the modelled vocabulary grows with the corpus.

All training texts count: words, pairs of units, and pairs of a unit and a word
are counted over the whole corpus.  Only tables of fixed size reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.texts import batch_column, keep, read_table, spaced_words

END = b" "  # closes every text; no word holds a space
OWN_UNITS = 640
CLASSES = 383
LISTED_WORDS = 200_000  # most frequent words, which travel with the job; others are joined
LISTED_BYTES = 64  # longer words are never listed and have no vector, which bounds the list
LEARNED_COUNT = 8  # words of a class that occur this often get a vector
COUNTED_AT_ONCE = 1 << 19
DIMENSIONS = 32
NOISE = 10
STEPS = 120
CONTEXT_WEIGHTS = (0.65, 0.35)  # of the predictions by the word before and by the one before that
RIDGE = 6.0  # pulls the vectors of rare words towards their class
WORD_STEPS = 8
MOST_LIFT = 12.0  # natural logarithm
SLOTS = 8  # parts in which the words of one class are learned
_WORDS_AT_ONCE = 512
_BLOCK = 1 << 17


class Vocabulary:
    """The units of the model, and the counts of the most frequent words.

    ``listed`` starts with the end of texts.  ``whole`` tells that no word
    outside the list occurs often enough to have a vector.
    """

    def __init__(self, listed: list[tuple[bytes, int]]) -> None:
        self.places = {word: i for i, (word, _) in enumerate(listed)}
        self.counts = np.array([*(count for _, count in listed), 0])
        self.whole = len(listed) < LISTED_WORDS or listed[-1][1] < LEARNED_COUNT
        endings: Counter[bytes] = Counter()
        for word, count in listed[OWN_UNITS + 1:]:
            endings[word[-3:]] += count
        self.first_class = min(len(listed), OWN_UNITS + 1)
        self.endings = {end: self.first_class + 1 + i for i, (end, _) in enumerate(endings.most_common(CLASSES))}
        self.size = self.first_class + 1 + len(self.endings)
        others = [self.class_of(word) for word, _ in listed[self.first_class:]]
        self.units = np.array([*range(self.first_class), *others, self.first_class])

    def class_of(self, word: bytes) -> int:
        """A word's class; ``first_class`` holds words with any other ending."""
        return self.endings.get(word[-3:], self.first_class)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places in the list (-1: none) and units of words."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        units = self.units[places]
        for i in np.flatnonzero(places < 0).tolist():
            units[i] = self.class_of(words[i])
        return places, units


def contexts(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unit before each one of a text, and the one before that; a text starts after ends."""
    padded = np.concatenate([[0, 0], units])
    return padded[1:-1], padded[:-2]


def _tokens(text: bytes) -> list[bytes]:
    return [*spaced_words(text), END]


def count_words(docs: DataFrame) -> DataFrame:
    """All tokens of the texts, ends included, with their counts (``word``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(_tokens(text.as_py() or b""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
                    counts.clear()
        yield flush()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_contexts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """What follows what in the texts, in partial counts ``n``.

    Rows without a ``word`` count ``unit`` after ``before``, ``gap`` words
    apart.  Rows with one count that word of the class ``unit`` right after ``before``.
    """
    schema = pa.schema({"word": pa.binary(), "gap": pa.int32(), "before": pa.int32(), "unit": pa.int32(), "n": pa.int64()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        size, listed = known.size, pa.array(known.places, pa.binary())
        has_vector = (known.units >= known.first_class) & (known.counts >= LEARNED_COUNT)
        pairs = np.zeros((2, size * size), np.int64)
        seen: list[np.ndarray] = []
        others: Counter[tuple[bytes, int, int]] = Counter()

        def rows(words: pa.Array, gap: int, pair: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [words, np.full(len(n), gap), pair // size, pair % size, n]
            return pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        def flush() -> Iterator[pa.RecordBatch]:
            found, n = np.unique(np.concatenate([*seen, np.empty(0, np.int64)]), return_counts=True)
            place, before = found // size, found % size
            yield rows(listed.take(pa.array(place)), 1, before * size + known.units[place], n)
            if others:
                words, before, units = zip(*others, strict=True)
                pair = np.array(before) * size + np.array(units)
                yield rows(pa.array(words, pa.binary()), 1, pair, np.array([*others.values()]))
            seen.clear()
            others.clear()

        waiting = 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                words = _tokens(text.as_py() or b"")
                places, units = known.encode(words)
                near, far = contexts(units)
                for table, before in zip(pairs, (near, far), strict=True):
                    np.add.at(table, before * size + units, 1)
                own = has_vector[places]
                seen.append(places[own] * size + near[own])
                waiting += len(seen[-1])
                if not known.whole:
                    unlisted = [i for i in np.flatnonzero(places < 0).tolist() if len(words[i]) <= LISTED_BYTES]
                    others.update((words[i], int(near[i]), int(units[i])) for i in unlisted)
                if waiting > 8 * COUNTED_AT_ONCE or len(others) > COUNTED_AT_ONCE:
                    yield from flush()
                    waiting = 0
        yield from flush()
        for gap, table in enumerate(pairs, 1):
            found = np.flatnonzero(table)
            yield rows(pa.nulls(len(found), pa.binary()), gap, found, table[found])

    return docs.select("text").mapInArrow(count, "word binary, gap int, before int, unit int, n long")


def pair_table(counted: DataFrame, gap: int, size: int) -> np.ndarray:
    """How often each unit (column) stands ``gap`` words after each other one (row)."""
    pairs = counted.filter(F.col("word").isNull() & (F.col("gap") == gap)).groupBy("before", "unit").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((size, size))
    table[pairs["before"].to_numpy(), pairs["unit"].to_numpy()] = pairs["n"].to_numpy()
    return table


def fit(pairs: np.ndarray, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """log10 P(next unit | unit before) of a log-bilinear model fitted to pair counts, and its predictions.

    Every step weighs all observed pairs against all noise words by their
    expected numbers, so the estimate has no sampling noise.  Scores are
    relative to log P(unit), the optimum of a model without context.
    """
    rng, size = np.random.default_rng(seed), len(pairs)
    total = max(1.0, pairs.sum())
    noise = (pairs.sum(0) + 0.5) / (total + 0.5 * size)
    before = pairs.sum(1, keepdims=True)
    real, drawn = (pairs / total).astype("f4"), (NOISE * before / total * noise).astype("f4")
    given = rng.normal(0, 0.1, (size, DIMENSIONS)).astype("f4")  # vectors of the words before
    mix = np.eye(DIMENSIONS, dtype="f4")  # what their position makes of them
    wanted = rng.normal(0, 0.1, (size, DIMENSIONS)).astype("f4")  # vectors of the next words
    bias = np.zeros(size, "f4")
    learned = [given, mix, wanted, bias]
    mean, square = [np.zeros_like(p) for p in learned], [np.zeros_like(p) for p in learned]
    scale = 1 / np.sqrt(np.maximum(before / total, 1e-7)).astype("f4")  # rare words before learn as fast as others
    for step in range(1, STEPS + 1):
        predicted = given @ mix
        is_real = 1 / (1 + NOISE * np.exp(-np.clip(predicted @ wanted.T + bias, -30, 30)))
        error = (real + drawn) * is_real - real
        error *= scale
        back = error @ wanted
        slopes = [back @ mix.T, given.T @ back, error.T @ predicted, error.sum(0)]
        rate = 0.05 * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for value, slope, m, s in zip(learned, slopes, mean, square, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    scores = (given @ mix @ wanted.T + bias).astype("f8") + np.log(noise)
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10), given @ mix


def _features(predicted: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """What each unit before says about the next word: a constant and its prediction, on one scale."""
    weight = pairs.sum(1) / max(1.0, pairs.sum())
    centred = predicted - weight @ predicted
    return np.column_stack([np.ones(len(pairs)), centred / np.sqrt(weight @ centred**2 + 1e-9)]).astype("f4")


def lift(vectors: np.ndarray, features: np.ndarray) -> np.ndarray:
    """How much likelier each word is after each unit than its share of its class (natural logarithm)."""
    return np.clip(vectors.astype("f4") @ features.T, -MOST_LIFT, MOST_LIFT)


def fit_words(seen: np.ndarray, expected: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Vectors of words, from how often each was seen after each unit and how often its share makes one expect it.

    Noise-contrastive estimation against words of the same class.  All steps
    are scaled by one curvature per word; words do not depend on each other.
    """
    width = features.shape[1]
    squares = (features[:, :, None] * features[:, None, :]).reshape(len(features), -1)
    curve = ((seen + expected) @ squares).reshape(-1, width, width) + RIDGE * np.eye(width, dtype="f4")
    scale = np.linalg.inv(curve)
    both = seen + NOISE * expected
    vectors = np.zeros((len(seen), width), "f4")
    for _ in range(WORD_STEPS):
        is_real = 1 / (1 + NOISE * np.exp(-lift(vectors, features)))
        slope = (both * is_real - seen) @ features + RIDGE * vectors
        vectors -= (scale @ slope[:, :, None])[:, :, 0]
    return vectors.astype("f2")


def learn_words(counted: DataFrame, pairs: Broadcast, features: Broadcast, in_class: np.ndarray) -> DataFrame:
    """A ``vector`` for each word of a class that occurs often enough.

    Further rows without a word hold, for a part of the class ``unit``, what
    its words add to the class's total after each unit.  ``in_class`` is the
    number by which a class divides its words' counts.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, context = pairs.value, features.value
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), _WORDS_AT_ONCE):
                part = batch.slice(start, _WORDS_AT_ONCE)
                units, befores, ns = part["unit"].to_numpy(), part["before"], part["n"]
                seen = np.zeros((len(part), len(table)), "f4")
                row = np.repeat(np.arange(len(part)), befores.value_lengths().to_numpy())
                seen[row, befores.flatten().to_numpy()] = ns.flatten().to_numpy()
                count = seen.sum(1, dtype=float)
                after = table[:, units].T
                vectors = fit_words(seen, (after * (count / after.sum(1))[:, None]).astype("f4"), context)
                added = np.expm1(lift(vectors, context).astype("f8")) * ((count + 1) / in_class[units])[:, None]
                for unit in np.unique(units).tolist():
                    totals[unit] = totals.get(unit, 0) + added[units == unit].sum(0)
                yield pa.RecordBatch.from_pydict({"word": part["word"], "unit": part["unit"], "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})
        yield pa.RecordBatch.from_pydict({
            "word": pa.nulls(len(totals), pa.binary()), "unit": pa.array(totals.keys(), pa.int32()),
            "vector": pa.array([t.astype("f4").tobytes() for t in totals.values()], pa.binary()),
        })

    keys = ["unit", "slot", "word"]
    # A word has at most one entry for each unit before it, so its lists are short.
    return (
        counted.filter("word IS NOT NULL").withColumn("slot", F.crc32("word") % SLOTS).repartition("unit", "slot")
        .groupBy(*keys, "before").agg(F.sum("n").alias("n"))
        .groupBy(*keys).agg(F.collect_list("before").alias("before"), F.collect_list("n").alias("n"), F.sum("n").alias("total"))
        .filter(F.col("total") >= LEARNED_COUNT).select("word", "unit", "before", "n")
        .mapInArrow(learn, "word binary, unit int, vector binary")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A seventh of all ids, kept from training so that the model can be judged on them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


class Model:
    """Everything that scores texts, as sent to the tasks."""

    def __init__(self, words: Vocabulary, chances: list[np.ndarray], features: np.ndarray, in_class: np.ndarray,
                 learned: pa.Table, totals: pa.Table) -> None:
        self.words, self.features = words, features
        self.near, self.far = (w * 10**c for w, c in zip(CONTEXT_WEIGHTS, chances, strict=True))
        self.near, self.far = self.near.astype("f4"), self.far.astype("f4")
        total = np.ones((words.size, words.size))
        for unit, added in zip(totals["unit"].to_pylist(), totals["vector"].to_pylist(), strict=True):
            total[unit] += np.frombuffer(added, "f4")
        shared = np.where(np.arange(words.size) >= words.first_class, in_class, 1.0)
        self.shares = np.log10(total * shared[:, None]).astype("f4")  # by unit and unit before
        self.rows = np.full(len(words.counts), len(learned))
        self.rows[[words.places[w] for w in learned["word"].to_pylist()]] = np.arange(len(learned))
        vectors = np.frombuffer(b"".join(learned["vector"].to_pylist()), "f2").reshape(-1, features.shape[1])
        self.vectors = np.vstack([vectors, np.zeros((1, features.shape[1]), "f2")])
        self.logs = np.where(words.counts > 0, np.log10(words.counts + 1), -1.0)

    def lifts(self, vectors: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of how much likelier each word is after the unit before it."""
        lifted = np.einsum("ij,ij->i", vectors.astype("f4"), self.features[before])
        return np.clip(lifted, -MOST_LIFT, MOST_LIFT) / np.log(10)

    def score(self, text: bytes) -> tuple:
        """Token counts, both scores without the unlisted words' counts, and these words."""
        found = _tokens(text)
        places, units = self.words.encode(found)
        near, far = contexts(units)
        log = self.logs[places]
        listed, shared = log >= 0, units >= self.words.first_class
        modelled = 0.0
        for at in range(0, len(found), _BLOCK):
            block = slice(at, at + _BLOCK)
            unit, before = units[block], near[block]
            modelled += (np.log10(self.near[before, unit] + self.far[far[block], unit]) - self.shares[unit, before]).sum(dtype=float)
            row = self.rows[places[block]]
            own = row < len(self.vectors) - 1
            modelled += self.lifts(self.vectors[row[own]], before[own]).sum(dtype=float)
        after = np.zeros_like(near) if self.words.whole else near
        rare = Counter((found[i], int(after[i])) for i in np.flatnonzero(~listed).tolist())
        return (len(found), int(listed.sum()), float(log[listed].sum()), float(modelled + log[shared & listed].sum()),
                [word for word, _ in rare], [before for _, before in rare], [*rare.values()])


@lru_cache(1)
def _model(model: Broadcast) -> Model:
    return model.value


def train(training: DataFrame, counts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the training texts, and the table of word vectors; ``counts`` are the texts' words."""
    context = training.sparkSession.sparkContext
    is_end = F.col("word") == F.lit(END)
    listed = counts.filter(~is_end & (F.length("word") <= LISTED_BYTES)).orderBy(F.desc("n"), "word").limit(LISTED_WORDS).toArrow()
    ends = counts.filter(is_end).first()
    words = Vocabulary([(END, ends.n if ends else 0), *zip(listed["word"].to_pylist(), listed["n"].to_pylist(), strict=True)])
    vocabulary = context.broadcast(words)
    unit = batch_column(lambda: lambda found: [(u,) for u in vocabulary.value.encode(found)[1].tolist()], "unit long", raw=True)
    in_units = counts.select("n", unit("word")["unit"].alias("unit")).groupBy("unit").agg(F.sum("n"), F.count("*")).toArrow()
    # A class's probability is shared out as the base does it: one more than its count for each word, and one for new words.
    in_class = np.ones(words.size)
    tokens, types = (in_units.column(i).to_numpy() for i in (1, 2))
    in_class[in_units["unit"].to_numpy()] += tokens + types
    counted = keep(count_contexts(training, vocabulary), "word-contexts")
    near, far = (pair_table(counted, gap, words.size) for gap in (1, 2))
    (chances, predicted), (far_chances, _) = fit(near), fit(far)
    features = _features(predicted, near)
    vectors = keep(learn_words(counted, context.broadcast(near.astype("f4")), context.broadcast(features), in_class), "word-vectors")
    learned = vectors.filter("word IS NOT NULL")
    if not words.whole:
        learned = learned.join(F.broadcast(training.sparkSession.createDataFrame(listed.select(["word"]))), "word", "left_semi")
    model = Model(words, [chances, far_chances], features, in_class, learned.toArrow(), vectors.filter("word IS NULL").toArrow())
    return model, vectors.filter("word IS NOT NULL").select("word", "vector")


def score_documents(docs: DataFrame) -> DataFrame:
    """Two log10 probabilities per document: by word frequency alone, and by the language model.

    Learns from all rows but the held-out ones.  Tokens are words between
    white space, A-Z lower-cased, and an end for every text, so a NULL or
    empty text is one token.  ``n_known`` tokens occur in training texts,
    which have ``train_tokens`` in all.  Repeated rows each get their scores.
    """
    docs = docs.select("doc_id", "text")
    training = docs.filter(~held_out())
    counts = keep(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    trained, vectors = train(training, counts)
    model = docs.sparkSession.sparkContext.broadcast(trained)
    schema = "n_tokens long, n_listed long, base double, modelled double, rare words, before longs, rare_n longs"
    column = batch_column(lambda: lambda texts: list(map(_model(model).score, texts)), schema, raw=True)
    scored = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), column("text").alias("s")).select("doc_id", "row", "s.*")
    scored = keep(scored, "partial-scores")  # fixes row numbers for the join below
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "before", "rare_n")).alias("r"))
    rare = rare.select("row", F.col("r.rare").alias("word"), "r.before", "r.rare_n").join(counts, "word")
    lifted = F.lit(0.0)
    if not trained.words.whole:

        def lifts(found: list[bytes], before: list[int]) -> list[tuple]:
            rows = [i for i, vector in enumerate(found) if vector]
            values = np.zeros(len(found))
            own = np.frombuffer(b"".join(found), "f2").reshape(len(rows), -1) if rows else np.empty((0, DIMENSIONS + 1))
            values[rows] = _model(model).lifts(own, np.array(before, int)[rows])
            return [(v,) for v in values.tolist()]

        rare = rare.join(vectors, "word", "left")
        lifted = batch_column(lambda: lifts, "lift double", raw=True)("vector", "before")["lift"]
    looked_up = rare.select("row", "rare_n", F.log10(F.col("n") + 1).alias("log"), lifted.alias("lift")).groupBy("row").agg(
        F.sum("rare_n").alias("n"), F.sum(F.col("rare_n") * F.col("log")).alias("log"), F.sum(F.col("rare_n") * F.col("lift")).alias("lift")
    )
    log, lifted = (F.coalesce(name, F.lit(0.0)) for name in ("log", "lift"))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", (F.col("n_listed") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + log - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("modelled") + log + lifted).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document of the folder, given the others?"""
    return score_documents(read_table(spark, folder, "documents"))
