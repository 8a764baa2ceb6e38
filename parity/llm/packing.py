"""Packing tokenised documents into sequences of a fixed length with almost no gaps.

Documents are tokenised, closed with an end id and, only where longer than a
sequence, cut into full pieces and a rest.  Pieces are dealt into groups of
some ten thousand, and each group is packed by minimum bin slack: a sequence
starts with the longest piece left, and subset sums over the available lengths,
held as the bits of one integer, give the fullest way to complete it.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.texts import batch_column, keep, read_table

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 1 << 16
CACHED_WORDS = 1 << 19
_BREAK = b"\xff" * 4  # no id, at any alignment
_LATIN = regex.compile(r"[\x21-\x7e\u00a1-\u024f]+").fullmatch


class WordTokenizer:
    """A tokenizer that never joins across white space, with the ids of words it has met.

    Such a tokenizer cuts a text into runs of letters, digits and punctuation
    and encodes each by itself, so a text's ids are those of its words in a
    row, and a word's those of its parts.  New words are cut with the
    tokenizer's own pattern, and parts that are new too are encoded by it; the
    last id of each part carries the mark ``</w>``.  Both caches are emptied
    when full.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.cut = regex.compile(rf"{pattern}|\n").findall
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]) or "(?!)").search
        blanks = {"type": "WhitespaceSplit"}
        self.model = Tokenizer.from_str(json.dumps(settings | {
            "added_tokens": [], "normalizer": None,
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [blanks, *settings["pre_tokenizer"]["pretokenizers"][1:]]},
        }))
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"\n": _BREAK}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        out = []
        for i in range(0, len(texts), 256):
            split = [text.split() for text in texts[i:i + 256]]
            words = set().union(*split)
            new = words.difference(self.words)
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words, new = {}, words
            self.words |= self._learn(list(new))
            out += [b"".join(map(self.words.__getitem__, words)) for words in split]
        return out

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        if not words:
            return {}
        text = b"\n".join(words).decode()
        # Capital sigma becomes the same small letter everywhere, as in the tokenizer.
        cut = self.cut(normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
        if len(self.parts) > CACHED_WORDS:
            self.parts = {"\n": _BREAK}
        unknown = set(cut).difference(self.parts)
        # Letters that every version of Unicode treats alike are not normalised and cut a second time.
        latin = [part for part in unknown if _LATIN(part)]
        for tokenizer, new in ((self.model, latin), (self.tokenizer, list(unknown.difference(latin)))):
            if not new:
                continue
            ids = self._ids([" ".join(new)], tokenizer)[0]
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(new):
                raw, ends = ids.tobytes(), (4 * ends).tolist()
                self.parts.update((part, raw[a:b]) for part, a, b in zip(new, [0, *ends], ends))
            else:  # some part would be cut further
                self.parts.update(zip(new, (i.tobytes() for i in self._ids(new)), strict=True))
        ids = dict(zip(words, b"".join(map(self.parts.__getitem__, cut)).split(_BREAK), strict=True))
        if self.special(text):
            whole = [word for word in words if self.special(word.decode())]
            ids.update(zip(whole, (i.tobytes() for i in self._ids([w.decode() for w in whole])), strict=True))
        return ids

    def _ids(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[np.ndarray]:
        coded = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in coded]


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: where it starts in its document, its length, its ids and their CRC-32.

    The ids, a document's end id included, are little-endian unsigned 32-bit numbers.
    """
    end, size = end_id.to_bytes(4, "little"), 4 * capacity

    def pieces(texts: list[bytes]) -> list[tuple]:
        coded = (ids + end for ids in _tokenizer(definition).encode(texts))
        return [([ids[i:i + size] for i in range(0, len(ids), size)],) for ids in coded]

    column = batch_column(lambda: pieces, "pieces words", raw=True)
    return docs.select("doc_id", column("text").alias("coded")).select("doc_id", F.posexplode("coded.pieces").alias("piece", "ids")).select(
        "doc_id", "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "ids",
    )


def fullest(space: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """Of the lengths left, those whose sum comes closest to a space without exceeding it."""
    reach, full, steps = 1, (1 << space + 1) - 1, []
    for length in lengths:
        if length > space:
            continue
        for _ in range(min(left[length], space // length)):
            more = (reach | reach << length) & full
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
            if reach >> space:
                break
        if reach >> space:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (numbered from 0) and the offset in it of each piece."""
    order = np.argsort(-lengths, kind="stable")
    sizes, first, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    sizes = (-sizes).tolist()
    left = dict(zip(sizes, counts.tolist(), strict=True))
    at = dict(zip(sizes, first.tolist(), strict=True))
    sequence, offset, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while sizes:
        longest = sizes[0]
        left[longest] -= 1
        combination = [longest, *fullest(capacity - longest, sizes, left)]
        left[longest] += 1
        needs = {size: combination.count(size) for size in combination}
        for _ in range(min(left[size] // n for size, n in needs.items())):  # as long as it can be had again
            filled = 0
            for size in combination:
                piece = order[at[size]]
                at[size] += 1
                sequence[piece], offset[piece] = number, filled
                filled += size
            number += 1
            for size, n in needs.items():
                left[size] -= n
        sizes = [size for size in sizes if left[size]]
    return sequence, offset


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: where it starts in its document, its length, its ids, and its place in a sequence.

    ``definition`` is a tokenizer's JSON text; it travels with the job.
    Sequence numbers are unique but have gaps; pieces lie in a sequence without
    gaps from offset 0, so a sequence is the ``ids`` of its pieces joined by
    offset (``numpy.frombuffer(ids, "<u4")``).  A NULL or empty text is one
    piece of the end id alone.  Repeated rows are packed each for itself.  An
    empty table gives no rows.
    """
    pieces = token_pieces(docs, definition, capacity, end_id).withColumn("row", F.monotonically_increasing_id())
    pieces = keep(pieces, "token-pieces")  # fixes row numbers, and tokenises once
    groups = pieces.count() // GROUP_PIECES + 1

    def pack_group(table: pa.Table) -> pa.Table:
        sequence, offset = pack(table["length"].to_numpy(), capacity)
        sequence += table["group"][0].as_py() << 32
        return pa.table({"row": table["row"], "sequence_id": sequence, "offset": offset})

    places = (
        pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
        .groupBy("group").applyInArrow(pack_group, "row long, sequence_id long, offset long")
    )
    # Only lengths are grouped; the ids meet their places in a hash join, which never sorts them.
    return pieces.join(places.hint("shuffle_hash"), "row").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"
    )


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; the folder is by default that in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder in as few 4096-token sequences as can be."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json"))
