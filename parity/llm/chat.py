"""Conversations as training text with a loss mask over what the assistant says.

A conversation is rendered whole, each turn between control tokens, and
encoded once.  The encoder tells which characters each token covers; a binary
search over the sorted spans of the assistant's texts then marks the tokens
inside them.  Control strings inside a text are escaped, and come back when
the output is read.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.texts import text_column

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """A text without ``<|``, which opens every control string: one backslash more goes between."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<" in text else text


@lru_cache(1)
def _encoder(definition: str):
    """The tokenizer with the template's control tokens added, and offsets that cover every character."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import AddedToken, Tokenizer, pre_tokenizers, processors

    encoder = Tokenizer.from_str(definition)
    encoder.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    encoder.post_processor = processors.ByteLevel(trim_offsets=False)
    encoder.add_special_tokens([AddedToken(t, normalized=False) for t in (START, TEXT, END)])
    return encoder


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the spans in it that are to be learned."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        at += len(head)
        if role == LEARNED_ROLE and body:
            spans.append((at, at + len(body)))
        parts += [head, body, END]
        at += len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie inside one of the sorted spans?"""
    if not spans or not len(offsets):
        return np.zeros(len(offsets), bool)
    starts, ends = np.array(spans).T
    span = np.searchsorted(starts, offsets[:, 0], "right") - 1
    return (span >= 0) & (offsets[:, 1] <= ends[span]) & (offsets[:, 0] < offsets[:, 1])


def format_conversations(conversations: DataFrame, definition: str) -> DataFrame:
    """One row per conversation: ``text``, the token ``ids`` and ``loss``, the numbers of tokens to learn.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    taken in order (equal ones by role and text, NULL first), NULL roles and
    texts count as empty, and rows without ``conv_id`` form one conversation.
    ``definition`` is a byte-level tokenizer's JSON text.  Rows arrive sorted,
    so a task holds one conversation at a time.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for conv_id, turns in groupby(rows(batches), lambda row: row[0]):
            text, spans = render([(role or "", said or "") for _, role, said in turns])
            coded = encoder.encode(text, add_special_tokens=False)
            mask = loss_mask(np.array(coded.offsets).reshape(-1, 2), spans)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([text]), pa.array([coded.ids], pa.list_(pa.int32())),
                 pa.array([np.flatnonzero(mask)], pa.list_(pa.int32()))],
                ["conv_id", "text", "ids", "loss"],
            )

    ordered = conversations.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select(F.col("conv_id").cast("long"), "role", "text").mapInArrow(
        form, "conv_id long, text string, ids array<int>, loss array<int>"
    )


def read_back(formatted: DataFrame, definition: str) -> DataFrame:
    """What formatted conversations say, decoded from their ids alone, as counts and digests.

    ``turns_sha256`` is of each turn's role, a line break, its text and a line
    break; ``loss_sha256`` of all text under the loss mask; both unescaped.
    """

    def make():
        encoder = _encoder(definition)
        start, middle, end = map(encoder.token_to_id, (START, TEXT, END))

        def read(text: str, ids: list[int], loss: list[int]) -> tuple:
            turns, learned = hashlib.sha256(), []
            coded = np.array(ids)
            masked = np.zeros(len(coded), bool)
            masked[loss] = True
            bounds = [np.flatnonzero(coded == control) for control in (start, middle, end)]
            for a, b, c in zip(*bounds, strict=True):
                role, said = (unescape(encoder.decode(coded[i + 1:j].tolist())) for i, j in ((a, b), (b, c)))
                turns.update(f"{role}\n{said}\n".encode())
                if masked[a:c].any():
                    learned.append(unescape(encoder.decode(coded[a:c][masked[a:c]].tolist())))
            text_learned = "".join(learned)
            return (len(bounds[0]), turns.hexdigest(), len(text_learned),
                    hashlib.sha256(text_learned.encode()).hexdigest(), len(text))

        return read

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", text_column(make, schema)("text", "ids", "loss").alias("read")).select("conv_id", "read.*")
