"""Secrets in documents, also behind layers of encoding.

Each text is searched for credentials.  Regions that look URL-encoded,
escaped, base64-coded or compressed are then decoded to new layers, which are
searched and decoded in turn until nothing new appears.  Every layer knows all
places it came from, so that a secret three layers deep is still reported, and
can be redacted, wherever it stands.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.texts import read_table, text_column

KINDS = ["assign", "access", "hex", "private-key", "service-token", "hidden"]

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----")
# Prefixes that public code hosts and chat services give their tokens.
_SERVICE_TOKEN = re.compile(r"(?:gh[oprsu]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}|xox[abprs]-[A-Za-z0-9-]{10,})")

_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#(?:[0-9]{1,7}|x[0-9A-Fa-f]{1,6});")
_LAST = frozenset("0123456789abcdefABCDEF;")  # how escapes end
_LAST_ESCAPE = re.compile(f"(?:{_ESCAPE.pattern})\\Z")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_BASE64 = re.compile(  # 16 characters in a row, or any number before a line break, and the lines that follow
    r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]++(?=[ \t]*[\r\n]))"
    r"(?:[ \t]*+[\r\n]++[ \t]*+[A-Za-z0-9+/_-]++)*+={0,2}"
)
_COMPRESSED = re.compile(r"\x1f\x8b\x08|BZh[1-9]1AY&SY|\xfd7zXZ\0|x[\x01\x5e\x9c\xda]")  # how gzip, bzip2, xz and zlib data start
_WIDE = re.compile(r"(?:[\x01-\x7f]\0){13,}[\x01-\x7f]?")  # UTF-16, as encoded shell commands use it
# Something that every secret and every encoded region has; most decoded data has nothing of it.
_PROMISING = re.compile(
    r"AKIA|[0-9a-f]{32}|PRIVATE KEY|gh[oprsu]_|github_|xox|[Pp][Aa][Ss][Ss]|[Ss][Ee][Cc][Rr]|[Tt][Oo][Kk]|[Aa][Pp][Ii]"
    rf"|[A-Za-z0-9+/_-]{{16}}|[\r\n]|(?:[\x01-\x7f]\0){{13}}|{_ESCAPE.pattern}|{_COMPRESSED.pattern}"
)
PIECE = 1 << 20  # decompressed bytes that are searched at once
OVERLAP = 1 << 12  # bytes shared by neighbouring pieces, so that no secret is cut
SHORTEST = 14  # characters of the shortest secret
SINGLE_STEPS = 8  # escapes within escapes undone one by one; deeper ones are undone together
DEEPEST = 50  # compressed streams opened inside each other


Where = Callable[[int, int], tuple[int, int]]  # span in a decoded layer -> span it came from in the layer around it


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Credentials standing openly in a text, as kind, start and end."""
    if "=" in text or ":" in text:
        yield from (("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in _ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in _HEX.finditer(text))
    if "PRIVATE KEY" in text:
        yield from (("private-key", *m.span()) for m in _PRIVATE_KEY.finditer(text))
    if "gh" in text or "xox" in text:
        yield from (("service-token", *m.span()) for m in _SERVICE_TOKEN.finditer(text))


def _character(escape: str) -> str:
    if escape[0] == "&":
        number = int(escape[3:-1], 16) if escape[2] == "x" else int(escape[2:-1])
    else:
        number = int(escape.lstrip("%\\ux"), 16)
    return chr(number) if number < 0xD800 or 0xDFFF < number < 0x110000 else "\ufffd"


def _unescaped(text: str) -> tuple[str, Where, list[int]] | None:
    """The whole text with its URL and Unicode escapes and character references resolved, and where it changed.

    Octets of URL escapes become a character each: all secrets are ASCII.
    """
    chars, inner, outer, size, at = [], [0], [0], 0, 0
    for m in _ESCAPE.finditer(text):
        chars += [text[at:m.start()], _character(m[0])]
        size += m.start() - at
        inner += [size, size + 1]
        outer += m.span()
        size, at = size + 1, m.end()
    return ("".join([*chars, text[at:]]), partial(_moved, inner, outer), inner[1::2]) if chars else None


def _fully_unescaped(text: str) -> tuple[str, Where, list[int]]:
    """As ``_unescaped``, with all escapes undone that the resolved characters make up, in one pass."""
    chars: list[str] = []
    begins: list[int] = []
    changed: list[bool] = []
    for at, char in enumerate(text):
        chars.append(char)
        begins.append(at)
        changed.append(False)
        while chars[-1] in _LAST:
            end = "".join(chars[-10:])
            m = _LAST_ESCAPE.search(end)
            if not m:
                break
            n = len(m[0])
            chars[-n:], begins[-n:], changed[-n:] = [_character(m[0])], [begins[-n]], [True]
    ends = [*begins[1:], len(text)]
    return "".join(chars), lambda s, e: (begins[s], ends[e - 1]), [i for i, new in enumerate(changed) if new]


def _moved(inner: list[int], outer: list[int], *places: int) -> tuple[int, ...]:
    """Where places of a layer lie in the one around it, given where its pieces start in both."""
    pieces = [bisect_right(inner, place) - 1 for place in places]
    return tuple(outer[k] + place - inner[k] for k, place in zip(pieces, places, strict=True))


class _Stream:
    """Decompressed data as it comes, searched piece by piece; streams inside it are opened as they come too."""

    def __init__(self, opener: object, around: tuple[bytes, ...]) -> None:
        self.opener, self.around = opener, around  # digests of how the streams around this one begin
        self.tail = b""
        self.inner: list[_Stream] = []
        self.has_secret = self.is_done = False

    def feed(self, data: bytes | memoryview) -> None:
        """Decompress and search more data, until a secret turns up or the stream ends or breaks."""
        while not (self.is_done or self.has_secret):
            try:
                piece = self.opener.decompress(data, PIECE)
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                self.is_done = True
                return
            if piece:
                self._search(piece)
            self.is_done |= self.opener.eof
            data = getattr(self.opener, "unconsumed_tail", b"")
            if not data and (not piece or getattr(self.opener, "needs_input", len(piece) < PIECE)):
                return

    def _search(self, piece: bytes) -> None:
        for stream in self.inner:
            stream.feed(piece)
        window = self.tail + piece
        if not self.tail:
            digest = hashlib.blake2b(piece, digest_size=16).digest()
            if digest in self.around or len(self.around) == DEEPEST:  # data that decompresses to itself
                self.is_done = True
                return
            self.around += (digest,)
        text = window.decode("latin-1")
        for m in _COMPRESSED.finditer(text):
            if m.end() > len(self.tail):
                self.inner.append(_opened(m[0][0], window[m.start():], self.around))
        self.has_secret = any(s.has_secret for s in self.inner) or next(find_secrets(text), None) is not None or bool(_hidden(text, False))
        self.inner = [s for s in self.inner if not s.is_done]
        self.tail = window[-OVERLAP:]


def _opened(first: str, data: bytes | memoryview, around: tuple[bytes, ...] = ()) -> _Stream:
    opener = {"B": bz2.BZ2Decompressor, "\xfd": lzma.LZMADecompressor}.get(first, lambda: zlib.decompressobj(47))()
    stream = _Stream(opener, around)
    stream.feed(data)
    return stream


def _compressed_secrets(text: str) -> Iterator[tuple[int, int]]:
    """Spans of compressed streams among the octets of a layer that hold a secret at any depth."""
    data = None
    for m in _COMPRESSED.finditer(text):
        data = data or memoryview(text.encode("latin-1", "replace"))
        stream = _opened(m[0][0], data[m.start():])
        if stream.has_secret:
            yield m.start(), len(text) - len(stream.opener.unused_data)


def _decoded(text: str, changed: list[int] | None) -> Iterator[tuple[str, Where]]:
    """The octets of base64 runs, a character each, and the characters of UTF-16 text.

    Lines that follow each other are one run.  The words before coded data may
    look like a part of it, so decoding starts at each of the first four
    characters; one of these fits wherever the data starts.  With ``changed``,
    only runs that one of these places touches are decoded.
    """
    for m in _WIDE.finditer(text):
        yield m[0][::2], lambda s, e, at=m.start(), end=m.end(): (at + 2 * s, min(end, at + 2 * e))
    for m in _BASE64.finditer(text):
        if changed is not None and bisect_right(changed, m.end()) == bisect_left(changed, m.start() - 1):
            continue
        if m.end() - m.start() < SHORTEST * 4 // 3:
            continue
        lines = list(_BASE64_LINE.finditer(text, *m.span()))
        run = "".join(line[0] for line in lines).translate({45: 43, 95: 47})
        inner = [0, *accumulate(len(line[0]) for line in lines[:-1])]
        outer = [line.start() for line in lines]
        for skipped in range(4):
            coded = run[skipped:len(run) - ((len(run) - skipped) % 4 == 1)]
            octets = binascii.a2b_base64(coded + "=" * (-len(coded) % 4)).decode("latin-1")

            def where(start: int, end: int, skipped=skipped, size=len(octets), inner=inner, outer=outer, close=m.end()) -> tuple:
                first, last = _moved(inner, outer, skipped + start * 8 // 6, skipped - (-end * 8 // 6) - 1)
                return first, close if end == size else last + 1

            yield octets, where


class _Layer:
    """A text on the way to being decoded, with the secrets that stand in it openly and those found inside."""

    def __init__(self, text: str, steps: int, changed: list[int] | None, where: Where | None, compressed: bool = True) -> None:
        self.where, self.open, self.steps = where, set(find_secrets(text)), steps
        self.found = {("hidden", *span) for span in _compressed_secrets(text)} if compressed else set()
        self.digest = b""
        self.inner = self._inner(text, changed)

    def _inner(self, text: str, changed: list[int] | None) -> Iterator[tuple[str, Where, int, list[int] | None]]:
        if _ESCAPE.search(text):
            plain = _unescaped(text) if self.steps < SINGLE_STEPS else _fully_unescaped(text)
            yield plain[0], plain[1], self.steps + 1, plain[2]
            del plain
        for inner, where in _decoded(text, changed):
            yield inner, where, 0, None

    def take(self, secrets: set[tuple[str, int, int]], where: Where) -> None:
        """Note the secrets of an inner layer where that one stands, unless they can be read here already."""
        for kind, start, end in secrets:
            span = where(start, end)
            if (kind, *span) not in self.open:
                self.found.add(("hidden", *span))


def _hidden(text: str, compressed: bool = True) -> set[tuple[str, int, int]]:
    """What :func:`hidden_secrets` returns; streams are left to the caller unless ``compressed`` is set."""
    known: dict[bytes, set[tuple[str, int, int]]] = {}  # secrets of each distinct layer that is worth remembering
    layers = [_Layer(text, 0, None, None, compressed)]
    while True:
        layer = layers[-1]
        inner = next(layer.inner, None)
        if inner is None:
            layers.pop()
            if not layers:
                return layer.found
            if layer.digest:
                known[layer.digest] = layer.open | layer.found
            layers[-1].take(layer.open | layer.found, layer.where)
            continue
        decoded, where, steps, changed = inner
        if len(decoded) < SHORTEST or not _PROMISING.search(decoded):
            continue
        digest = b""
        if not steps and len(decoded) > 64:  # long data may stand in a text many times
            digest = hashlib.blake2b(decoded.encode("utf-8", "replace"), digest_size=16).digest()
            if digest in known:
                layer.take(known[digest], where)
                continue
        layers.append(_Layer(decoded, steps, changed, where))
        layers[-1].digest = digest


def hidden_secrets(text: str) -> set[tuple[str, int, int]]:
    """Where a text hides secrets behind any number of encodings, as spans of the text itself.

    Layers are decoded one inside the other, and each is dropped once its
    secrets are carried outwards.  Decoding makes texts shorter, so it ends;
    streams that decompress to themselves are recognised.
    """
    return _hidden(text)


def all_secrets(text: str) -> list[tuple[str, int, int]]:
    """Open and hidden secrets by start, then kind."""
    return sorted({*find_secrets(text), *hidden_secrets(text)}, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def spans_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _summary(text: str) -> tuple:
    spans = all_secrets(text)
    base = [s for s in spans if s[0] in KINDS[:3]]
    count = [sum(s[0] == k for s in base) for k in KINDS[:3]]
    return (*count, hashlib.sha256(spans_text(base).encode()).hexdigest(), spans_text(spans))


def _redacted(text: str) -> tuple:
    out, at = [], 0
    for _, start, end in all_secrets(text):
        if start >= at:
            out += [text[at:start], "[REDACTED]"]
        at = max(at, end)
    return ("".join([*out, text[at:]]),)


secret_summary = text_column(
    lambda: _summary, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
)
redacted = text_column(lambda: _redacted, "text string")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets per document: counts by open kind, a digest of their spans, and all spans.

    Spans are ``kind:start:end`` in characters, end exclusive; ``hidden`` marks
    the encoded region that holds a secret.  NULL texts count as empty.
    """
    return docs.select("doc_id", secret_summary("text").alias("scan")).select("doc_id", "scan.*")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[REDACTED]``; other texts and all columns stay.

    ``n_chars``, where there is such a column, follows the text.  A NULL text stays NULL.
    """
    text = F.when(F.col("text").isNotNull(), redacted("text")["text"])
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the folder carry credentials, and where?"""
    return scan_secrets(read_table(spark, folder, "documents"))
