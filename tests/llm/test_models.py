"""Near copies, language model, quality classifier, packing, chat formatting and fingerprints."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from parity.llm import chat, graph, language_model, near_copies, order_minhash, packing, quality


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


def _brute_print(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(make_docs):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(500)}" for _ in range(300)] for _ in range(6)]
    texts = [None, "", "One", "one two", "É one two three"]
    for words in base:
        for _ in range(12):
            copy = words[:]
            copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 5
    prints = [_brute_print(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = near_copies.group_near_copies(make_docs(*texts)).orderBy("doc_id").collect()
    assert [(r.fingerprint, r.component_id) for r in got] == [(f"{p:016x}", r) for p, r in zip(prints, root, strict=True)]
    docs = make_docs(*texts)
    kept = near_copies.drop_near_copies(docs.unionAll(docs))  # every row twice
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_near_copies_without_ids(make_docs):
    docs = make_docs((None, "some text"), (None, "some text"), (None, "quite different words here"))
    assert near_copies.drop_near_copies(docs).count() == 2
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0


def test_language_model_scores(make_docs):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["red green", "blue grey", f"Rare{i % 5}x"]) for _ in range(60)) for i in range(80)] + [None, ""]
    got = language_model.score_documents(make_docs(*texts)).orderBy("doc_id").collect()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held, strict=True) if not h for w in t)
    total = sum(counts.values())
    for row, words, out in zip(got, tokens, held, strict=True):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known) == (out, len(words), sum(counts[w] > 0 for w in words))
        assert row.train_tokens == total and row.base_score == pytest.approx(base)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)  # word order is predictable


def test_language_model_is_normalised_and_follows_the_counts():
    pairs = np.random.default_rng(1).integers(0, 50, (12, 12)).astype(float)
    fitted = 10 ** language_model.fit(pairs)[0]
    assert fitted.sum(1) == pytest.approx(np.ones(12))
    assert np.abs(fitted - pairs / pairs.sum(1, keepdims=True)).mean() < 0.02


def test_unlisted_words_are_looked_up(make_docs, monkeypatch):
    texts = [f"common w{i % 9} w{i % 11}" for i in range(40)]
    whole = language_model.score_documents(make_docs(*texts)).select("doc_id", "n_known", "base_score").collect()
    monkeypatch.setattr(language_model, "LISTED_WORDS", 3)
    few = language_model.score_documents(make_docs(*texts)).select("doc_id", "n_known", "base_score").collect()
    rounded = lambda rows: sorted((r.doc_id, r.n_known, round(r.base_score, 6)) for r in rows)
    assert rounded(whole) == rounded(few)


def test_word_vectors_follow_the_counts():
    rng = np.random.default_rng(3)
    features = np.column_stack([np.ones(6), np.eye(6)[:, :5]]).astype("f4")
    expected = np.full((4, 6), 400.0, "f4")
    seen = rng.integers(100, 1600, (4, 6)).astype("f4")
    lifted = language_model.lift(language_model.fit_words(seen, expected, features), features)
    assert lifted == pytest.approx(np.log(seen / expected), abs=0.15)


def _model_of(make_docs, texts):
    docs = make_docs(*texts).select("doc_id", "text")
    return language_model.train(docs, language_model.count_words(docs))[0]


def test_chances_of_all_words_add_up_to_one(make_docs, monkeypatch):
    monkeypatch.setattr(language_model, "OWN_UNITS", 3)
    monkeypatch.setattr(language_model, "CLASSES", 2)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the red fox", "a blue boxes", "some old taxes", "w1 w2", "x1"]) for _ in range(30)) for _ in range(30)]
    model = _model_of(make_docs, texts)
    words = [w for w in model.words.places if w != language_model.END]
    assert len(model.vectors) > 5
    for start in ("", "the red", "old taxes", "w1"):
        # The chance of a text that goes on with a word, without that of what follows it.
        def chance(word: bytes) -> float:
            text = f"{start} ".lstrip().encode() + word
            places, units = model.words.encode([*text.split()])
            near, far = language_model.contexts(units)
            unit, before = units[-1:], near[-1:]
            log = np.log10(model.near[before, unit] + model.far[far[-1:], unit]) - model.shares[unit, before]
            if unit[0] >= model.words.first_class:
                log = log + model.lifts(model.vectors[model.rows[places[-1:]]], before) + model.logs[places[-1:]]
            return float(10 ** log[0])

        _, units = model.words.encode([*start.encode().split()])
        last = [0, 0, *units.tolist()]
        end = float(model.near[last[-1], 0] + model.far[last[-2], 0])
        new = sum(10 ** (np.log10(model.near[last[-1], u] + model.far[last[-2], u]) - model.shares[u, last[-1]])
                  for u in range(model.words.first_class, model.words.size))
        assert sum(map(chance, words)) + end + new == pytest.approx(1, abs=2e-3)


def test_unlisted_words_have_vectors_too(make_docs, monkeypatch):
    monkeypatch.setattr(language_model, "OWN_UNITS", 2)
    monkeypatch.setattr(language_model, "CLASSES", 0)
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["the fox", "the fox", "a boat", "a car", "the a"]) for _ in range(40)) for _ in range(30)] + [None, ""]
    scores = []
    for listed in (200_000, 3):
        monkeypatch.setattr(language_model, "LISTED_WORDS", listed)
        rows = language_model.score_documents(make_docs(*texts)).orderBy("doc_id").collect()
        scores.append([r.score for r in rows])
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)
    assert language_model.score_documents(make_docs(*texts).limit(0)).count() == 0


def test_quality_on_held_out_documents(spark, make_docs):
    rng = random.Random(6)
    good = lambda: ". ".join(" ".join(rng.choices("the cat sees a red house near old trees".split(), k=8)) for _ in range(9))
    texts = [good() if i % 2 else " ".join(rng.choices(["BUY!!", "NOW###", "$$$", "CLICK"], k=60)) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(300)] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    docs = make_docs(*texts, None, "")
    rows = quality.score_quality(docs, labels).filter("held_out AND doc_id < 300").collect()
    assert len(rows) > 60 and sum(r.predicted == r.doc_id % 2 for r in rows) >= 0.98 * len(rows)
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and 140 < kept.count() < 160
    assert quality.score_quality(docs, labels.limit(0)).filter("score = 0.5").count() > 0


def test_pairs_by_the_square_of_sums():
    model = quality.FactorisationMachine(quality.WORD_BUCKETS + 200)
    numbers = quality.features(b"some words, some more")
    x, v = quality.values(numbers), model.factors[numbers]
    pairs = sum(x[i] * x[j] * v[i] @ v[j] for i in range(len(x)) for j in range(i))
    assert model.score(numbers) == pytest.approx(1 / (1 + math.exp(-pairs)))


def test_packing_is_exact_and_tight(make_docs):
    definition = packing.tokenizer_definition("word_bpe_49k.json")
    rng = random.Random(3)
    texts = ["", None, "ΑΣ don't <|endoftext|> é 12", *(" ".join(rng.choices(["word", "Häuser,", "x9"], k=rng.randint(1, 90))) for _ in range(200))]
    rows = packing.pack_documents(make_docs(*texts), definition, capacity=64).collect()
    tokenizer = packing.WordTokenizer(definition).tokenizer
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in pieces] == [
            (a, len(ids[a:a + 64]), zlib.crc32(np.array(ids[a:a + 64], "<u4").tobytes())) for a in range(0, len(ids), 64)
        ]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64 and len(filled) <= 1.01 * math.ceil(sum(filled.values()) / 64)


def test_fullest_combination_equals_brute_force():
    from itertools import combinations

    rng = random.Random(1)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(8)]
        space = rng.randint(0, 80)
        best = max(sum(c) for n in range(9) for c in combinations(items, n) if sum(c) <= space)
        chosen = packing.fullest(space, sorted(set(items), reverse=True), Counter(items))
        assert sum(chosen) == best and not Counter(chosen) - Counter(items)


def test_chat_round_trip(spark):
    definition = packing.tokenizer_definition("byte_bpe_50k.json")
    # Made-up turns, some with control strings and broken roles.
    turns = [
        (1, 0, "user", "hi"), (1, 1, "assistant", " two  spaces \n"), (1, 2, "assistant", r"<|end|> <\|end|> <\\|"),
        (2, 1, "assistant", "日本 é́ 😀"), (2, 0, None, None), (3, 0, "assistant", ""), (None, None, "<|text|>", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table, definition)
    got = {r.conv_id: r for r in chat.read_back(formatted, definition).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1] or 0)
        learned = "".join(t[3] for t in own if t[2] == "assistant")
        assert got[conv].turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for *_, r, t in own))
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(own), len(learned), sha(learned))
    assert chat.format_conversations(table.limit(0), definition).count() == 0


def test_fingerprints_follow_edits_and_order(make_docs):
    rng = random.Random(9)
    words = [f"{rng.randrange(10**6)}" for _ in range(400)]
    alike = lambda other: order_minhash.likeness(order_minhash.signature(" ".join(words)), order_minhash.signature(" ".join(other)))
    edited = [["new" if i % n == 0 else w for i, w in enumerate(words)] for n in (100, 20, 5)]
    assert 1 == alike(words) > alike(edited[0]) > alike(edited[1]) > alike(edited[2]) > 0
    assert alike(words[200:] + words[:200]) < 0.75  # the same k-mers in another order
    assert alike(words * 2) < 1 and alike(["other"] * 50) == 0
    rows = order_minhash.fingerprint_documents(make_docs("a", "a", None, "", "long enough text")).orderBy("doc_id").collect()
    prints = [r.fingerprint for r in rows]
    assert prints[0] == prints[1] != prints[2] == prints[3] != prints[4]
