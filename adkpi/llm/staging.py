"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.logs import read_table
from ..sources.store import shared_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    What follows starts from the files, so an executor lost later costs no
    recomputation.  The folder can go when the results built on it are stored.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """A few rows that the driver holds, as a table.

    They are sent in Arrow's format: plain Python rows would start further Python
    workers on every executor, which stay there for a while.
    """
    columns = [pa.array([row[k] for row in rows], field.type) for k, field in enumerate(schema)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=schema))


#: Tells the rows of a table apart that ``numbered`` has stored.
ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` in a stored table, with an identity for each row: ids can be repeated or missing.

    ``__row`` sorts like ``doc_id``, null last, and then by its ``number``.
    """
    own = (F.col("doc_id").isNull().alias("absent"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("number"))
    return stage(docs.withColumn(ROW, F.struct(*own)), "rows")


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` of ``numbered`` without those whose identity is in the only column of ``dropped``, as they were before.

    Most rows that stay are told by a filter where they lie.  Only the others, texts
    and all, are moved to be compared with the dropped ones.
    """
    numbers = stage(dropped.select(F.col(f"{dropped.columns[0]}.number").alias("__dropped")), "dropped")
    held = KeyFilter(numbers.select(F.xxhash64("__dropped").alias("key")), "key", bits=1 << 26)

    @F.arrow_udf("boolean")
    def may_go(keys: pa.Array) -> pa.Array:
        return pa.array(held.may_hold(keys.to_numpy(zero_copy_only=False)))

    number = F.col(f"{ROW}.number")
    doubtful = may_go(F.xxhash64(number))
    stay = rows.where(doubtful).join(numbers, number == F.col("__dropped"), "left_anti")
    return rows.where(~doubtful).union(stay).drop(ROW)


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def learns(modulus: int, held_out: int, column: str = "doc_id") -> Column:
    """Whether a row may be learnt from: its id's CRC-32 leaves another remainder than ``held_out``."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % modulus != held_out, F.lit(True))


class KeyFilter:
    """A bit field of fixed size that tells which 64-bit keys cannot be in a set.

    It may let other keys pass, so what passes is still compared exactly.  Its
    size (``bits`` / 8 bytes) does not depend on the number of keys; when they
    outgrow it, it only excludes less.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = 1 << 23):
        place = F.pmod(F.col(column), F.lit(bits))
        rows = (
            keys.where(F.col(column).isNotNull())
            .select((place / 32).cast("int").alias("word"), (place % 32).cast("int").alias("bit"))
            .groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("set"))
            .toArrow()
        )
        self.bits = bits
        self.words = np.zeros(bits // 32, dtype=np.uint32)
        self.words[rows.column("word").to_numpy()] = rows.column("set").to_numpy().astype(np.uint32)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys.astype(np.int64) % self.bits
        return (self.words[place // 32] >> (place % 32).astype(np.uint32) & 1).astype(bool)
