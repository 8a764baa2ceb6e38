"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as read back from
Parquet, and returns those it keeps with all their columns; the last returns
the documents' token ids with their places in packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.llm.credentials import redact_secrets
from parity.llm.decontaminate import remove_contaminated
from parity.llm.near_copies import drop_near_copies
from parity.llm.packing import pack_documents, tokenizer_definition
from parity.llm.quality import drop_low_quality
from parity.llm.texts import keep, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return pack_documents(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark passages", keep_unseen),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared checkpoint folder and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
