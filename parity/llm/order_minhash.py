"""Fingerprints whose likeness follows the edit distance of texts.

Plain MinHash sees a text as a set and misses that parts changed places.  An
order MinHash numbers the occurrences of each k-mer, picks some of the
smallest by hash, and keeps these in the order in which they stand in the text.
The hash of that sequence is one entry of the fingerprint; it survives only
where both the k-mers and their order do.

One hash function deals all k-mers into bins, one for each entry, instead of
one function ordering all of them anew for each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from parity.llm.texts import read_table, text_column

K = 8  # characters
ENTRIES = 128
PICKED = 2  # k-mers behind each entry
_EMPTY = 0
_HALF = np.uint64(32)  # numbers to sort hold a hash in their upper half and a place in their lower one
_LOW = np.uint64(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (the finaliser of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def signature(text: str) -> np.ndarray:
    """``ENTRIES`` numbers of 16 bits; 0 marks an entry without k-mers.

    A text shorter than a k-mer counts as one k-mer, an empty one as none.
    """
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(chars):
        return np.zeros(ENTRIES, np.uint16)
    mers, width = _mix(chars + np.uint64(1)), 1
    while 2 * width <= K and 2 * width <= len(chars):
        mers = _mix(mers[:-width] * np.uint64(3) + mers[width:])
        width *= 2
    places = np.arange(len(mers), dtype=np.uint64)
    # Sorted by k-mer, then place: equal k-mers lie side by side, and their number in that run is their occurrence.
    packed = np.sort((mers & ~_LOW) | places)
    kinds, at = packed >> _HALF, packed & _LOW
    new = np.flatnonzero(np.concatenate([[True], kinds[1:] != kinds[:-1]]))
    sizes = np.diff(np.append(new, len(kinds)))
    occurrence = np.arange(len(kinds)) - np.repeat(new, sizes)
    hashes = _mix(kinds * np.uint64(0x9E3779B97F4A7C15) + occurrence.astype(np.uint64))
    # Sorted by bin, then hash: the first few of each bin are picked.
    packed = np.sort((hashes & ~_LOW) | at)
    bins = packed >> np.uint64(64 - (ENTRIES - 1).bit_length())
    first = np.searchsorted(bins, np.arange(ENTRIES + 1, dtype=np.uint64))
    picked = first[:-1, None] + np.arange(PICKED)
    there = picked < first[1:, None]
    chosen = packed[np.minimum(picked, len(packed) - 1)]
    order = np.argsort(np.where(there, chosen & _LOW, _LOW), axis=1, kind="stable")
    values = np.take_along_axis(np.where(there, chosen >> _HALF, np.uint64(0)), order, axis=1)
    entry = np.zeros(ENTRIES, np.uint64)
    for column in values.T:
        entry = _mix(entry * np.uint64(31) + column + np.uint64(1))
    return np.where(there[:, 0], np.maximum(entry & np.uint64(0xFFFF), np.uint64(1)), np.uint64(_EMPTY)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of entries that agree, among those that either text fills; 1 for two empty texts."""
    filled = (a != _EMPTY) | (b != _EMPTY)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint as hexadecimal text; a NULL text counts as empty, equal texts have equal ones."""
    column = text_column(lambda: lambda text: (signature(text).tobytes().hex(),), "fingerprint string")
    return docs.select("doc_id", column("text")["fingerprint"].alias("fingerprint"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """An edit-sensitive fingerprint for every document of the folder."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
