"""The corpus pipeline keeps what it should, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from parity.llm.credentials import redact_secrets
from parity.llm.decontaminate import remove_contaminated
from parity.llm.near_copies import drop_near_copies
from parity.llm.quality import drop_low_quality
from parity.llm.texts import read_table


def test_stages_over_the_small_tables(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.filter("ids IS NULL OR octet_length(ids) <> 4 * length OR crc32(ids) <> ids_crc32").isEmpty()
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_stages_keep_columns_with_names_that_they_use_themselves(spark, make_docs):
    names = ["_label", "_score", "_match", "_key", "_check", "root", "found"]
    docs = make_docs("some plain text", "some plain text", "another text here", None).selectExpr("*", *[f"concat('{n}', doc_id) AS {n}" for n in names])
    labels = spark.createDataFrame([(0, 1), (2, 1), (3, 0)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([("a", "nothing of this occurs")], "item_id string, text string")
    before = {tuple(r) for r in docs.collect()}
    stages = [
        lambda d: drop_low_quality(d, labels), drop_near_copies, lambda d: remove_contaminated(d, benchmark), redact_secrets,
    ]
    for stage in stages:
        after = stage(docs)
        assert after.columns == docs.columns and {tuple(r) for r in after.collect()} <= before
