"""Find texts that are equal but for white space, by progressive refinement.

Documents are grouped by the length of their text without white space, then by a
hash of its beginning.  Only texts whose group still has company are hashed in
full.  What is shuffled is a few numbers a document, never its text, and all
grouping is by aggregation, so a group of copies of any size costs each task one
row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import ROW, KeyFilter, numbered, read_documents, stage, without_rows
from .wordbytes import IS_SPACE, RangeHasher, chain, code_points, slices, utf8

PREFIX_BYTES = 64


def _solid(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes without white space, where each text begins in them, code points of the originals."""
    data, at = utf8(rows.column("text"))
    keep = ~IS_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=before[1:])
    return data[keep], before[at], code_points(data, at)


def _group_keys(solid: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One key for the length and the beginning of each text."""
    ends = np.minimum(at[:-1] + PREFIX_BYTES, at[1:])
    head = np.concatenate([solid[a:b] for a, b in zip(at[:-1], ends)]) if len(at) > 1 else solid[:0]
    begins = np.concatenate([[0], np.cumsum(ends - at[:-1])])
    return chain(RangeHasher(head)(begins[:-1], begins[1:]), np.diff(at).astype(np.uint64)).view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            solid, at, _ = _solid(rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(at)), pa.array(_group_keys(solid, at))], ["length", "key"])


def copy_groups(docs: DataFrame, all_digests: bool = False) -> DataFrame:
    """Each document with the one that stands for all texts equal to its own.

    Texts are equal when they are identical without white space; a null text is
    an empty one.  Of equal texts the one with the most code points stays, then
    the one with the smallest ``doc_id`` (null last).  Rows that repeat a
    ``doc_id`` count one by one and share its verdict.  Other columns of
    ``docs`` are not read.  An empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  The digest (of the
    text without white space, in UTF-8) is null where length and beginning already
    tell a text from all others, unless ``all_digests`` asks for it.
    """
    texts = docs.select("doc_id", "text")
    shared = (
        texts.select("text").mapInArrow(_keys, "length long, key long")
        .groupBy("length", "key").agg(F.count("*").alias("n")).where("n > 1")
    )
    surviving = KeyFilter(shared, "key")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                solid, at, n_chars = _solid(rows)
                again = surviving.may_hold(_group_keys(solid, at))
                full = [
                    hashlib.sha256(solid[a:b]).hexdigest() if s or all_digests else None
                    for a, b, s in zip(at[:-1].tolist(), at[1:].tolist(), again.tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n_chars), pa.array(again), pa.array(full, pa.string())],
                    ["doc_id", "n_chars", "again", "text_sha256"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stage(
        texts.mapInArrow(digests, f"doc_id {id_type}, n_chars long, again boolean, text_sha256 string"), "digests"
    )
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id"))
    groups = stage(
        rows.where("again").groupBy("text_sha256")
        .agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1").withColumnRenamed("text_sha256", "digest"),
        "copy-groups",
    )
    # Texts without a digest meet nothing; their ids spread them over the join's tasks.
    digest = F.coalesce("text_sha256", F.col("doc_id").cast("string"))
    return rows.join(groups, digest == F.col("digest"), "left").select(
        "doc_id",
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("digest").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, whatever ids the rows have."""
    rows = numbered(docs)
    groups = copy_groups(rows.select(F.col(ROW).alias("doc_id"), "text"))
    return without_rows(rows, groups.where("NOT kept").select("doc_id"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The copy groups of all documents, with every text's digest."""
    return copy_groups(read_documents(spark, base_dir), all_digests=True)
