"""Predict each text's language by sparse multinomial logistic regression.

Features are hashed character n-grams, weighted by relative frequency in the
text and inverse document frequency in the corpus.  The weights are learnt with
the follow-the-regularised-leader update under an elastic-net penalty, then a
temperature makes the scores honest on texts kept apart for it.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import learns, read_documents
from .wordbytes import code_points, slices, utf8

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKET_BITS = 16
#: Texts of each language that the weights are fitted on; counts cover all texts.
SAMPLE_PER_LANGUAGE = 1500
#: Documents whose prediction is less sure than this are rejected by ``known_language``.
LEAST_SCORE = 0.3
MODULUS, HELD_OUT = 4, 2
_SLICE = 250_000


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)


@functools.cache
def _folded() -> np.ndarray:
    """The lower-case form of each code point, so that capitals resemble the language they are in."""
    return np.fromiter((ord(chr(c).lower()[0]) for c in range(sys.maxunicode + 1)), dtype=np.uint32)


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points in lower case, and where each text's begin."""
    data, at = utf8(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    return _folded()[points], np.append(0, np.cumsum(code_points(data, at)))


def _buckets(points: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the bucket of every n-gram that lies within a text, and where each text's begin."""
    key = np.zeros(len(points), dtype=np.uint64)
    for n in range(1, max(ORDERS) + 1):
        key = (key[: len(points) - n + 1] * np.uint64(0x100000001B3)) + points[n - 1 :] + np.uint64(n)
        if n in ORDERS:
            bucket = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            inside = np.ones(len(bucket), dtype=bool)
            for back in range(1, n):
                cut = at[1:-1] - back
                inside[cut[(cut >= 0) & (cut < len(inside))]] = False
            lengths = np.maximum(np.diff(at) - n + 1, 0)
            yield bucket[inside], np.append(0, np.cumsum(lengths))


def _grams(texts: pa.Array) -> list[np.ndarray]:
    """The buckets of each text's n-grams of all orders."""
    parts = list(_buckets(*_characters(texts)))
    return [np.concatenate([b[f[i] : f[i + 1]] for b, f in parts]) for i in range(len(texts))]


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Number of texts with each bucket, and last the number of texts: a vector of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64)
        for batch in batches:
            for rows in slices(batch, size=_SLICE):
                for grams in _grams(rows.column("text")):
                    seen = np.zeros(len(total), dtype=bool)
                    seen[grams] = seen[-1] = True
                    total += seen
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


class FollowTheLeader:
    """Multinomial logistic regression by per-coordinate FTRL-proximal steps."""

    def __init__(self, classes: int, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.05):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z = np.zeros((classes, 1 << BUCKET_BITS))
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[:, at], self.n[:, at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.smooth + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = softmax(w @ x)
        error[label] -= 1
        g = error[:, None] * x
        n = self.n[:, at]
        self.z[:, at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.rate * w
        self.n[:, at] = n + g * g


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    tried = np.geomspace(0.05, 20, 121)
    rows = np.arange(len(labels))
    return float(tried[np.argmin([-np.log(softmax(logits / t)[rows, labels] + 1e-12).sum() for t in tried])])


class LanguageModel:
    """Weights of every language (times inverse document frequency) and their names."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Logits of each text, and whether it has any letter."""
        points, at = _characters(texts)
        out = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for bucket, first in _buckets(points, at):
            total += np.diff(first)
            for k, w in enumerate(self.weights):
                sums = np.append(0.0, np.cumsum(w[bucket]))
                out[:, k] += sums[first[1:]] - sums[first[:-1]]
        has = np.append(0, np.cumsum(_letters()[points]))
        return 100 * out / np.maximum(total, 1)[:, None], has[at[1:]] > has[at[:-1]]


def fit(rows: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 3) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``rows``; rows without a language only count as texts."""
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect() if r["lang"] is not None}
    languages = sorted(counts)
    seen = document_frequencies(rows)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1, 1 << BUCKET_BITS)))

    share = F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / counts[k])])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    sample = rows.where("lang IS NOT NULL").where(draw < share[F.col("lang")]).select("doc_id", "text", "lang")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted, so that a rerun learns the same from rows that arrive in another order.
        table = pa.Table.from_batches(batches)
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        examples = []
        for batch in table.to_batches():
            for part in slices(batch, size=_SLICE):
                for grams, lang in zip(_grams(part.column("text")), part.column("lang").to_pylist()):
                    at, n = np.unique(grams, return_counts=True)
                    examples.append((at, 100 * n * idf[at] / max(len(grams), 1), languages.index(lang)))
        order = np.random.default_rng(5).permutation(len(examples))
        apart, own = order[: len(order) // 5], order[len(order) // 5 :]
        model = FollowTheLeader(len(languages))
        for _ in range(epochs):
            for i in own:
                model.learn(*examples[i])
        w = model.weights()
        temperature = 1.0
        if len(apart):
            logits = np.array([w[:, examples[i][0]] @ examples[i][1] for i in apart])
            temperature = _temperature(logits, np.array([examples[i][2] for i in apart]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(languages))), pa.array(list((w * idf / temperature).astype(np.float32)), pa.list_(pa.float32()))],
            ["language", "weights"],
        )

    learnt = sample.repartition(1).mapInArrow(train, "language long, weights array<float>").collect()
    return LanguageModel(languages, np.array([r["weights"] for r in sorted(learnt)], dtype=np.float32))


def predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document; ``und`` with score 0 if it has no letter."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for rows in slices(batch, size=_SLICE):
                logits, known = model.logits(rows.column("text"))
                p = softmax(logits)
                best = np.where(known, p.argmax(axis=1), len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.where(known, p.max(axis=1), 0.0))],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")


def known_language(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without texts that have no letter or resemble no language that the table names."""
    model = fit(docs)
    schema = docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, size=_SLICE):
                logits, known = model.logits(rows.column("text"))
                yield rows.filter(pa.array(known & (softmax(logits).max(axis=1) >= least_score)))

    return docs.mapInArrow(keep, schema)


def language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language and score of all documents, by a model that a quarter of them had no part in."""
    docs = read_documents(spark, base_dir)
    may = learns(MODULUS, HELD_OUT)
    model = fit(docs.where(may))
    return predictions(docs, model).withColumn("held_out", ~may).select("doc_id", "held_out", "lang_pred", "score")
