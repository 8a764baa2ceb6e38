"""Phrase mining against plain counting and exact fractions."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np

from parity.llm.phrases import PhraseTrie, mine_phrases, phrase_runs, score_phrases, split_words

DOCS = "lang string, text string, n long"


def _counted(docs: list[tuple]) -> tuple[Counter, Counter]:
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    return counts, totals


def _mined(docs: list[tuple], min_count: int, best: int) -> list[tuple]:
    counts, totals = _counted(docs)
    candidates = {key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1}
    absorbed = {
        (lang, words[i:j])
        for (lang, words), n in candidates.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and 100 * n >= 80 * counts[lang, words[i:j]]
    }
    rows = []
    for (lang, words), a in candidates.items():
        if (lang, words) not in absorbed:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((int(Fraction(2_000_000 * a, l + r)), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= best:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def _random_docs() -> list[tuple]:
    rng = random.Random(4)
    words = ["New", "york", "the", "of", "États", "UNIS", "a", "ß", "z\x00", "(x)", " ", "日本"] + [f"w{i}" for i in range(30)]
    marks = [" ", " ", " ", " ", " ", " ", "\t", ". ", ",", "\n", "!? ", "\x0b", "  "]
    docs = []
    for _ in range(300):
        text = "".join(w + rng.choice(marks) for w in rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 60)))
        docs.append((rng.choice(["en", "en", "en", "de", None, "und", ""]), text.replace("the", rng.choice(["the", "the new york city of"]))))
    return docs + [("en", None), ("en", ""), (None, " ,. "), ("fr", "one")] + docs[:20]


def test_mined_phrases_equal_plain_counting(spark):
    docs = _random_docs()
    table = spark.createDataFrame([(*d, 1) for d in docs], DOCS).repartition(5)
    for min_count, best in ((30, 2000), (5, 7)):
        got = sorted(map(tuple, mine_phrases(table, min_count, best).collect()))
        assert got and got == _mined(docs, min_count, best)
    assert mine_phrases(table.limit(0)).count() == 0


def test_trie_spills_and_bursts_without_losing_counts():
    docs = [d for d in _random_docs() if d[0] == "en"]
    counts, _ = _counted(docs)
    everything = np.full(1 << 24, 255, np.uint8)  # lets all phrases through
    trie, got = PhraseTrie(everything, everything, entries=200, burst=10), Counter()
    runs = [run for _, text in docs for words in split_words((text or "").encode()) for run in trie.add("en", words)]
    assert len(runs) > 10
    for run in [*runs, *trie.spill(0)]:
        for row in run.to_pylist():
            assert row["rests"] == sorted(row["rests"], key=str.encode)
            for rest, n in zip(row["rests"], row["counts"]):
                words = (row["start"], *rest.split(" "))
                got.update({(row["lang"], words[:size]): n for size in range(2, len(words) + 1)})
    assert got == Counter({key: n for key, n in counts.items() if len(key[1]) > 1})


def test_runs_do_not_multiply_with_the_splits_of_the_input(spark):
    cores = spark.sparkContext.defaultParallelism
    everything = spark.sparkContext.broadcast(np.full(1 << 24, 255, np.uint8))  # lets all phrases through
    texts = spark.range(0, 60 * cores, 1, 6 * cores).selectExpr("'en' AS lang", "'one two. three four five' AS text")
    runs = phrase_runs(texts, everything, everything).collect()
    assert len(runs) <= 3 * cores  # phrases start with three words
    assert sum(n for run in runs for n in run["counts"]) == 3 * 60 * cores


def test_scores_of_very_large_counts_are_exact(spark):
    a, l, r = 9 * 10**17 + 1, 10**18 + 3, 9 * 10**18
    rows = [("en", "x y", a), ("en", "x", l), ("en", "y", r), ("en", None, r)]
    got = score_phrases(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert [tuple(row) for row in got] == [("en", 1, "x y", a, l, r, r, 2_000_000 * a // (l + r))]
