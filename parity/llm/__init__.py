"""Preparing text for language-model training: filters, scans, packing and chat formatting.

Each module holds one operator over a DataFrame of documents (``doc_id``,
``text``) and the job that applies it to a folder of tables.  Documents are
scored inside Arrow batches on the executors; only bounded summaries, whose
bound each module states, reach the driver.
"""
