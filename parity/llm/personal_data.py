"""Personal data in documents, found by rules that vote and a classifier that learns from the votes.

Strict patterns give the spans that are always reported.  Looser patterns give
candidates: numbers and addresses written in other ways.  Each candidate is
judged by four labelers - a checker of its form, gazetteers of prefixes and
domains, cue words before it, and what surrounds it - which vote for, against
or not at all.  Expectation-maximisation estimates from their agreement over
the whole corpus how reliable each labeler is, and a logistic classifier of
spans is trained on the outcome.  Candidates share few patterns of votes and
shape, so both work on counts of patterns, a table of bounded size.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.texts import keep, read_table, text_column

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban", "national-id"]
LABELERS = 4

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPELLED_AT = re.compile(r"[\[(]at[\])]", re.I)
_DIGITS = re.compile(r"[0-9][0-9]")  # no candidate but a spelled-out address does without
_LOOSE = [
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]+)+", re.I)),
    ("phone", re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")),
    ("phone", re.compile(r"(?<![\w+.-])00[1-9][0-9 ().-]{7,18}[0-9](?![\w-])")),
    ("national-id", re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")),
    ("iban", re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")),
]

# Generic domains at the end of addresses (those of countries have two letters); first digits of card networks; countries with bank account numbers of this form.
_TOP_DOMAINS = {
    "app", "arpa", "biz", "blog", "cloud", "com", "coop", "dev", "edu", "email", "gov", "info", "int", "jobs", "mil", "mobi",
    "museum", "name", "net", "online", "org", "pro", "shop", "site", "store", "tech", "travel", "xyz",
}
_CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35")
_IBAN_COUNTRIES = {"AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "LU", "NL", "NO", "PL", "PT", "SE"}
# Words before a span that speak for its kind, and words that speak against any.
_CUES = {
    "email": ("mail", "contact", "write", "correo", "kontakt"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "master", "credit", "karte", "tarjeta", "carte"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "contact", "móvil"),
    "iban": ("iban", "account", "konto", "bank", "compte", "cuenta"),
    "national-id": ("ssn", "social", "security", "id"),
}
_COUNTER_CUES = ("version", "isbn", "issn", "order", "invoice", "page", "release", "figure", "section")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_base(text: str) -> Iterator[tuple[str, int, int]]:
    """Personal data in strict form, as kind, start and end."""
    low = at = 0
    while (at := text.find("@", at)) >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        if start < at and (m := _DOMAIN.match(text, at)):
            yield "email", start, m.end()
            low = at = m.end()
        else:
            low = at = at + 1
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()


def find_loose(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Candidates in other forms that do not overlap a base span; ``base`` is sorted by start."""
    starts = [start for _, start, _ in base]
    ends = [0, *accumulate((end for *_, end in base), max)]  # how far the first spans reach
    spelled, digits = _SPELLED_AT.search(text), _DIGITS.search(text)
    for kind, pattern in _LOOSE:
        for m in pattern.finditer(text) if (spelled if kind == "email" else digits) else ():
            if ends[bisect_left(starts, m.end())] <= m.start():
                yield kind, *m.span()


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, int, int, int]:
    """What each labeler says of a span: 1 for, -1 against, 0 nothing."""
    span, digits = text[start:end], _digits(text[start:end])
    before = text[max(0, start - 40):start].lower()
    form = gazetteer = 0
    if kind == "email":
        form = 1 if "@" in span else 0
        last = re.split(r"\W+", span.lower().rstrip(").]"))[-1]
        gazetteer = 1 if last in _TOP_DOMAINS or len(last) == 2 and last.isalpha() else -1
    elif kind == "ip":
        form, gazetteer = 1, -1 if span.startswith(("0.", "127.")) else 0
    elif kind == "card":
        form, gazetteer = 1 if _luhn(digits) else -1, 1 if digits.startswith(_CARD_PREFIXES) else -1
    elif kind == "phone":
        local = digits[-10:]
        form = 1 if span[0] == "+" or local[0] > "1" and local[3] > "1" else -1
        gazetteer = 1 if span.startswith(("+", "00")) else 0
    elif kind == "iban":
        plain = span.replace(" ", "")
        form = 1 if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else -1
        gazetteer = 1 if plain[:2] in _IBAN_COUNTRIES else -1
    else:
        form = -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    words = set(re.findall(r"\w+", before))
    context = -1 if words & set(_COUNTER_CUES) else 1 if any(w.startswith(_CUES[kind]) for w in words) else 0
    around = text[max(0, start - 1):start] + text[end:end + 1]
    return form, gazetteer, context, -1 if any(c.isalnum() or c in "/=_" for c in around) else 1


def spans_text(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def _scan(text: str) -> tuple:
    """Base spans, counted and digested, and all candidates with their vote patterns."""
    base = sorted(find_base(text), key=lambda s: (s[1], KINDS.index(s[0])))
    found = [(*s, "".join("-0+"[v + 1] for v in votes(text, *s)), min(9, (s[2] - s[1]) // 4)) for s in base]
    loose = [(*s, "".join("-0+"[v + 1] for v in votes(text, *s)), min(9, (s[2] - s[1]) // 4)) for s in set(find_loose(text, base))]
    listed = spans_text(base)
    counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
    return (*counts, hashlib.sha256(listed.encode()).hexdigest(), listed, spans_text(found), spans_text(loose))


def reliabilities(kinds: np.ndarray, said: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns and how often each occurs.

    Returns the probability of each pattern being personal data, and for each
    labeler the probabilities of its votes (-1, 0, 1) for spans that are not
    and that are.
    """
    truth = np.clip(0.5 + 0.2 * said.sum(1), 0.05, 0.95)
    one_hot = (said[:, :, None] == np.array([-1, 0, 1])).astype(float)
    for _ in range(rounds):
        weight = np.stack([n * (1 - truth), n * truth])
        given = np.einsum("cp,plv->clv", weight, one_hot) + np.array([[2, 1, 1], [1, 1, 2]])[:, None]  # votes mean what they say
        given /= given.sum(2, keepdims=True)
        prior = (np.bincount(kinds, n * truth, len(KINDS)) + 1) / (np.bincount(kinds, n, len(KINDS)) + 2)
        log = np.einsum("plv,clv->cp", one_hot, np.log(given)) + np.log(np.stack([1 - prior, prior]))[:, kinds]
        truth = 1 / (1 + np.exp(log[0] - log[1]))
    return truth, given.transpose(1, 0, 2)


def train_classifier(patterns: list[tuple[str, int]]) -> dict[str, float]:
    """The probability that a span of each pattern is personal data, from all patterns and their counts."""
    if not patterns:
        return {}
    fields = [p.split(":") for p, _ in patterns]
    kinds = np.array([KINDS.index(f[0]) for f in fields])
    said = np.array([["-0+".index(v) - 1 for v in f[1]] for f in fields])
    n = np.array([count for _, count in patterns], float)
    truth, _ = reliabilities(kinds, said, n)
    size = np.eye(10)[[int(f[2]) for f in fields]]
    x = np.hstack([np.ones((len(n), 1)), np.eye(len(KINDS))[kinds], said == 1, said == -1, size]).astype(float)
    weights, share = np.zeros(x.shape[1]), np.sqrt(n) / np.sqrt(n).sum()
    for _ in range(30):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (p - truth)) + 1e-3 * weights
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights -= np.linalg.solve(bend, slope)
    return dict(zip((p for p, _ in patterns), (1 / (1 + np.exp(-x @ weights))).tolist(), strict=True))


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data per document: counts by strict kind, a digest of their spans, and all accepted spans.

    Spans are ``kind:start:end`` in characters, end exclusive, by start and
    then kind.  ``spans`` holds the strict ones and every candidate that the
    classifier finds more likely than not.  NULL texts count as empty;
    repeated rows each get their result.
    """
    schema = (
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, found string, loose string"
    )
    scanned = docs.select("doc_id", text_column(lambda: _scan, schema)("text").alias("s")).select("doc_id", "s.*")
    scanned = keep(scanned, "personal-data")  # texts are read once, for the votes and for the result
    every = scanned.select(F.explode(F.split(F.concat_ws(",", "found", "loose"), ",")).alias("span"))
    pattern = F.concat_ws(":", F.split_part("span", F.lit(":"), F.lit(1)), F.substring_index("span", ":", -2))
    counted = every.filter("span != ''").groupBy(pattern.alias("pattern")).count().collect()  # at most 6 kinds x 81 votes x 10 sizes
    likely = train_classifier(sorted((r["pattern"], r["count"]) for r in counted))

    def accept(base: str, loose: str) -> tuple:
        spans = [s.split(":") for s in base.split(",") if s]
        for span in filter(None, (loose or "").split(",")):
            kind, start, end, *rest = span.split(":")
            if likely[":".join([kind, *rest])] >= 0.5:
                spans.append([kind, start, end])
        return (spans_text(sorted(spans, key=lambda s: (int(s[1]), KINDS.index(s[0]), int(s[2])))),)

    column = text_column(lambda: accept, "spans string")
    return scanned.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", column("base", "loose")["spans"].alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the folder hold personal data, and where?"""
    return scan_personal_data(read_table(spark, folder, "documents"))
