"""Whiten embeddings: project them on their leading principal components, each scaled to unit variance.

Entries are first made whole numbers, so that counts and sums are exact in whatever
order tasks deliver them, and a rerun gives the same components.  One pass adds up the
entries, a second the products of the centred ones; each task sends one matrix, of the
size of the vectors squared, which are added by rows across the cluster.  Only the
final covariance reaches the driver, whose eigenvectors ``spectrum`` finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.logs import read_table
from .spectrum import leading_eigenpairs
from .staging import stage

#: Steps between two neighbouring whole numbers.
STEPS = 1024
#: Entries of this size or more count as not finite.
LARGEST = 2.0**40
COMPONENTS = 8


def _whole(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries as whole numbers (flat), each vector's length, and whether it has entries, all of them finite."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten()
    entries = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    bad = ~(np.abs(entries) < LARGEST)
    ends = np.cumsum(sizes)
    wrong = np.append(0, np.cumsum(bad))
    good = (wrong[ends] == wrong[ends - sizes]) & (sizes > 0)
    return np.floor(STEPS * np.where(bad, 0, entries)).astype(np.int64), sizes, good


def _matrix(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sound vectors of length ``size``, one a row, and which rows of the column they are."""
    entries, sizes, good = _whole(column)
    chosen = good & (sizes == size)
    return entries[np.repeat(chosen, sizes)].reshape(-1, size), chosen


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum of every entry, by length of the vectors."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        entries, sizes, good = _whole(batch.column(0))
        for size in np.unique(sizes[good]).tolist():
            rows = entries[np.repeat(good & (sizes == size), sizes)].reshape(-1, size)
            count = int((good & (sizes == size)).sum())
            totals[size] = totals.get(size, 0) + np.append(rows.sum(axis=0), count)
    for size, total in totals.items():
        columns = [np.full(size + 1, size), np.append(np.arange(size), -1), total]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["size", "place", "total"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the rows of each place."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for place, row in zip(batch.column("place").to_pylist(), batch.column("row")):
            sums[place] = sums.get(place, 0.0) + row.values.to_numpy()
    yield _matrix_rows(list(sums), list(sums.values()))


def _matrix_rows(places: list[int], rows: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(rows, pa.list_(pa.float64()))], ["place", "row"])


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact sums of products along the last axis, as Python's unbounded integers."""
    if len(left) and int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[-1] >= 2**62:
        return (left.astype(object) * right.astype(object)).sum(axis=-1)
    return (left * right).sum(axis=-1).astype(object)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, from ``vec_id`` and ``embedding`` (an array of numbers).

    A vector that is null or empty, or holds null, infinite or NaN entries or ones of 2**40 and
    more, is left out, as are vectors of another length than most (of the longest, if
    several are as frequent).  Every entry ``c`` becomes ``floor(1024 * c)``.
    Components are the unit eigenvectors of the covariance of these numbers (divisor
    ``n``), numbered from 1 by falling variance.  Those without variance have no rows,
    so equal vectors, a single one, or none give an empty result.  Repeated rows count
    and are returned each time.

    Returns ``vec_id, component, n, deviation`` (sum over the entries of
    ``(n * x - S) ** 2`` with their sums ``S``, exact), ``whitened, explained`` (share
    of all variance) and ``identity_error`` (how far the covariance of all whitened
    rows is from the identity, measured on the result).
    """
    spark = vectors.sparkSession
    only = vectors.select("embedding")
    sums = stage(
        only.mapInArrow(_sums, "size long, place long, total long")
        .groupBy("size", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")), "vector-sums"
    )
    common = sums.where("place = -1").orderBy(F.desc("total"), F.desc("size")).first()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], schema)
    size, n = common["size"], int(common["total"])
    totals = {r["place"]: int(r["total"]) for r in sums.where(F.col("size") == size).toLocalIterator()}
    middle = np.array([round(totals[k] / n) for k in range(size)], dtype=np.int64)
    left = [totals[k] - n * int(middle[k]) for k in range(size)]
    offset = np.array([r / n for r in left])  # the mean, counted from ``middle``

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (_matrix(batch.column(0), size)[0] - middle).astype(np.float64)
            total += centred.T @ centred
        yield _matrix_rows(list(range(size)), list(total))

    matrix_row = "place long, row array<double>"
    added = only.mapInArrow(products, matrix_row).repartition("place").mapInArrow(_added, matrix_row)
    covariance = np.array([r["row"] for r in sorted(added.collect(), key=lambda r: r["place"])]) / n - np.outer(offset, offset)
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    rest = np.array(left, dtype=object if max(map(abs, left)) >= 2**62 else np.int64)
    rest_square = sum(r * r for r in left)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, chosen = _matrix(batch.column("embedding"), size)
            centred = rows - middle
            deviation = n * n * _dot(centred, centred) - 2 * n * _dot(centred, rest) + rest_square
            columns = [
                batch.column("vec_id").filter(pa.array(chosen)),
                pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)),
                pa.array(list((centred - offset) @ scaled), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "projected"])

    rows = stage(
        vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {id_type}, deviation decimal(38,0), projected array<double>"),
        "whitened",
    )
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    measured = rows.agg(*[F.covar_pop(F.col("projected")[i], F.col("projected")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(measured, pairs))
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    return rows.select("vec_id", "deviation", F.posexplode("projected").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their eight leading components.  A deviation too large for a long is null."""
    rows = whitened(read_table(spark, base_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
