"""Operators that prepare text for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and
further columns) and a job that reads ``<base_dir>/documents.parquet``.
"""
