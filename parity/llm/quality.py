"""A quality classifier for documents: a factorisation machine over words, structure and metadata.

Every document becomes a sparse vector: its distinct words, hashed; steps of
statistics on its structure (upper case, symbols, repetition, line lengths);
and steps of numeric metadata columns, where the caller names any.  The model
adds a weight for each feature and a low-rank interaction for each pair, which
the identity  sum of products of pairs = (square of sum - sum of squares) / 2
makes linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.texts import read_table, text_column, unused

WORD_BUCKETS = 1 << 14
STEPS = 12
RANK = 6
SAMPLE_ROWS = 6000  # labelled rows the model learns from, at most about so many
EPOCHS = 8

# Byte classes counted in a text: capitals, small letters, digits, white space, line ends, other ASCII.
_CLASS = np.zeros((256, 6))
for _row, _bytes in enumerate([range(65, 91), range(97, 123), range(48, 58), [32, *range(9, 14)], [10]]):
    _CLASS[list(_bytes), _row] = 1
_CLASS[:128, 5] = _CLASS[:128, :5].sum(1) == 0
N_STATISTICS = 12


def statistics(text: bytes, words: list[bytes], distinct: set[bytes]) -> np.ndarray:
    """Structure of a text as numbers from 0 to 1."""
    size, n = max(len(text), 1), max(len(words), 1)
    upper, lower, digits, white, _, other = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS / size
    lines = text.split(b"\n")
    sentences = text.split(b". ")
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    symbol = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n
    double = sum(not w[-2:-1].isalnum() and w[-2] < 128 for w in words if len(w) > 1) / n
    bare = sum(len(w) == 1 and not w.isalnum() and w[0] < 128 for w in words) / n
    return np.array([
        upper / (upper + lower + 1e-9), digits, white, min(1, 4 * other), len(distinct) / n, again,
        len(set(lines)) / len(lines), len(set(sentences)) / len(sentences), symbol, double, bare, min(1, len(text) / n / 20),
    ])


def features(text: bytes, *metadata: float | None) -> np.ndarray:
    """The numbers of a document's features: hashed words first, then one step of each statistic."""
    words = text.split()
    distinct = set(words)
    hashed = np.unique(np.fromiter((zlib.crc32(w.lower()) % WORD_BUCKETS for w in distinct), np.int64, len(distinct)))
    steps = np.minimum((statistics(text, words, distinct) * STEPS).astype(int), STEPS - 1)
    sizes = [0 if m is None else 1 + min(STEPS - 2, int(np.log2(1 + max(0.0, float(m))) / 2)) for m in (len(text), *metadata)]
    steps = np.concatenate([steps, sizes]).astype(np.int64)
    return np.concatenate([hashed, steps + STEPS * np.arange(len(steps)) + WORD_BUCKETS])


def values(numbers: np.ndarray) -> np.ndarray:
    """The values of features: all of a text's words together weigh as much as one statistic."""
    n_words = max(1, np.searchsorted(numbers, WORD_BUCKETS))
    return np.where(numbers < WORD_BUCKETS, 0.5 / np.sqrt(n_words), 0.5)


class FactorisationMachine:
    """Weights and factors of all features, learned by AdaGrad on the logistic loss."""

    def __init__(self, n_features: int, seed: int = 7) -> None:
        self.bias = 0.0
        self.weights = np.zeros(n_features)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (n_features, RANK))

    def score(self, numbers: np.ndarray) -> float:
        """The probability of label 1."""
        given = values(numbers)
        scaled = self.factors[numbers] * given[:, None]
        pairs = (scaled.sum(0) ** 2 - (scaled**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[numbers] @ given + pairs, -30, 30))))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, rate: float = 0.2, decay: float = 1e-4) -> None:
        if not len(rows):
            self.factors[:] = 0
            return
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        seen_w, seen_v = np.full(len(self.weights), 1e-4), np.full(self.factors.shape, 1e-4)
        rng = np.random.default_rng(11)
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for batch in np.array_split(order, max(1, len(rows) // 32)):
                numbers = np.concatenate([rows[i] for i in batch])
                given = np.concatenate([values(rows[i]) for i in batch])[:, None]
                sizes = [len(rows[i]) for i in batch]
                starts, owner = np.cumsum([0, *sizes[:-1]]), np.repeat(np.arange(len(batch)), sizes)
                scaled = self.factors[numbers] * given
                sums = np.add.reduceat(scaled, starts)
                pairs = (sums**2 - np.add.reduceat(scaled**2, starts)).sum(1) / 2
                linear = np.add.reduceat(self.weights[numbers] * given[:, 0], starts)
                error = 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs, -30, 30))) - labels[batch]
                self.bias -= 0.05 * rate * error.mean()
                pull = (error / len(batch))[owner, None] * given
                used, place = np.unique(numbers, return_inverse=True)
                step_w = np.bincount(place, pull[:, 0]) + decay * self.weights[used]
                bent = pull * (sums[owner] - scaled)
                step_v = np.stack([np.bincount(place, column) for column in bent.T], 1) + decay * self.factors[used]
                seen_w[used] += step_w**2
                seen_v[used] += step_v**2
                self.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
                self.factors[used] -= 0.3 * rate * step_v / np.sqrt(seen_v[used])


def train(docs: DataFrame, labels: DataFrame, metadata: Iterable[str] = (), sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """A model of ``labels`` (``doc_id``, ``quality`` 0 or 1), fitted on a sample of about ``sample_rows`` rows.

    The sample is drawn by a hash of the id, so it is the same in every run.
    Rows without an id or a label are left out; an id with both labels counts
    with their mean.  Without any labels the model gives 0.5 for every text.
    """
    metadata = list(metadata)
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("_label"))
    share = sample_rows / max(sample_rows, known.count())
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    column = text_column(lambda: lambda *row: (features(*row),), "numbers longs", raw=True)
    needed = docs.select("doc_id", "text", *metadata)
    rows = needed.join(F.broadcast(sample), "doc_id").select("_label", column("text", *metadata)["numbers"].alias("numbers")).toArrow()
    model = FactorisationMachine(WORD_BUCKETS + STEPS * (N_STATISTICS + 1 + len(metadata)))
    model.fit([row.values.to_numpy() for row in rows["numbers"]], rows["_label"].to_numpy())
    return model


def score_column(model: FactorisationMachine, metadata: Iterable[str] = ()) -> Column:
    """The probability of label 1 for column ``text``."""
    return text_column(lambda: lambda *row: (model.score(features(*row)),), "score double", raw=True)("text", *metadata)["score"]


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, kept from training so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A quality score from 0 to 1 for every document, and the label it predicts.

    Scores depend on the text and its stored length only.  NULL texts count as
    empty and are scored like any other; repeated rows each get their score.
    """
    model = train(docs, labels.filter(~held_out()), ["n_chars"])
    scored = docs.select("doc_id", held_out().alias("held_out"), score_column(model, ["n_chars"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, unchanged."""
    model = train(docs, labels.filter(~held_out()), ["n_chars"])
    score = unused(docs, "_score")
    return docs.withColumn(score, score_column(model, ["n_chars"])).filter(F.col(score) >= 0.5).drop(score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each document of the folder, judged by its labelled ones?"""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
