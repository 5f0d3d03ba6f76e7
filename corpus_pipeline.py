"""Prepare a document corpus for training: a chain of stages, each stored before the next.

Every stage takes ``(spark, docs, base_dir)``.  All but the last return documents
with their columns; the last returns the packed pieces of the final sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adkpi.llm.exact_copies import without_copies
from adkpi.llm.language import known_language
from adkpi.llm.mixing import mixed
from adkpi.llm.near_copies import one_of_each
from adkpi.llm.packing import packed_documents
from adkpi.llm.staging import read_documents, stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packed_documents(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send all documents of ``base_dir`` through the stages."""
    docs = read_documents(spark, base_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
