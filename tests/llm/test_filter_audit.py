"""The audit of interacting filters against a plain simulation of every order."""

from __future__ import annotations

import re
from itertools import permutations

from parity.llm.filter_audit import FILTERS, audit_filters

PLENTY = " ".join(f"w{i}" for i in range(200))
LABELS = "doc_id long, quality int, toxic int"


def _simulated(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    """Every order applied step by step to lists of documents."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, is_toxic in labels if is_toxic == 1 and i is not None}
    failed = []
    for n, (i, text, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in docs),
        }
        failed.append({name for name, fail in fails.items() if fail})
    rows, worth = [], {}
    for part in {lang or "" for *_, lang in docs}:
        own = [n for n, (*_, lang) in enumerate(docs) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [n for n in left if name in failed[n]]
                left = [n for n in left if name not in failed[n]]
                worth[part, name] = worth.get((part, name), 0) + len(gone)
                rows.append((
                    part, "".join(order), step, len(left), len(gone), sum(name in failed[n] for n in own) - len(gone),
                    sum(failed[n] == {name} for n in own), sum(docs[n][0] in good for n in gone),
                    sum(docs[n][0] in toxic for n in gone), name,
                ))
    return {(*row, worth[row[0], name]) for *row, name in rows}


def test_audit_equals_simulation(spark):
    texts = [
        PLENTY, PLENTY, PLENTY + " #", "", None, " \t\n", "a " * 300, "a " * 300, "A B C", PLENTY.upper(), PLENTY.upper() + "|",
        "É" * 96 + "ABC", "É" * 97 + "ABC", "a b " * 150 + PLENTY, PLENTY + "\x0b$", "&",
    ]
    docs = [(i, text, (None, "", "en", "de")[i % 4]) for i, text in enumerate(texts)]
    docs += [(0, PLENTY, "en"), (None, PLENTY, "en"), (None, "", None), (-5, "a " * 300, "fr")]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 14)] + [(1, 0, None), (3, 1, 1), (None, 1, 1), (99, 1, 1)]
    table = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, lang string, failed string")
    got = audit_filters(table, spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == 4 * 120 * 5
    assert {tuple(r) for r in got} == _simulated(docs, labels)
    assert list(FILTERS) == list("ABCDE")


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], LABELS)
    assert audit_filters(make_docs("some text").limit(0), none).count() == 0
    assert audit_filters(make_docs("some text"), none).count() == 600
