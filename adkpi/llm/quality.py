"""Score text quality by positive-unlabelled learning.

Trusted good texts and plain unlabelled text suffice: the classifier minimises
the non-negative unbiased risk, in which the unlabelled texts stand for a known
share of good ones and the bad rest.  Its features are the document's shape:
which kinds of characters follow each other, and how much its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.logs import read_table
from .staging import learns, read_documents
from .wordbytes import chain, slices, utf8, word_hashes

#: Kinds of characters: lower case and others, A-Z, digits, spaces, line ends, punctuation, symbols.
KINDS = 7
#: Bounds of the fitted samples.
POSITIVES, UNLABELLED = 4000, 10_000
#: Scores from here on count as good.
THRESHOLD = 0.3
MODULUS, HELD_OUT = 5, 0

_KIND = np.zeros(256, dtype=np.int64)
_KIND[33:127] = 6
_KIND[97:123] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[0x20, 0x09]] = 3
_KIND[[0x0A, 0x0B, 0x0C, 0x0D]] = 4
_KIND[[ord(c) for c in ".,;:?'\"-"]] = 5
N_FEATURES = KINDS**3 + 7


def _distinct(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Number of different values of each owner."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return np.bincount(owner[new], minlength=n)


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; a null text is an empty one."""
    data, at = utf8(texts)
    n = len(texts)
    out = np.zeros((n, N_FEATURES), dtype=np.float32)
    leads = (data & 0xC0) != 0x80
    owner = np.repeat(np.arange(n), np.diff(at))[leads]
    kind = _KIND[data[leads]]
    if len(kind) > 2:
        same = owner[2:] == owner[:-2]
        shape = (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]
        counts = np.bincount((owner[2:] * KINDS**3 + shape)[same], minlength=n * KINDS**3).reshape(n, -1)
        out[:, : KINDS**3] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    words, first = word_hashes(data, at)
    number = np.diff(first)
    of = np.repeat(np.arange(n), number)
    chars = np.bincount(owner, minlength=n)
    rest = [np.log1p(chars), np.log1p(number), chars / np.maximum(number, 1) / 10, _distinct(of, words, n) / np.maximum(number, 1)]
    grams, last = words, of
    for k in (1, 2, 3):
        if len(words) > k:
            grams, last = chain(grams[:-1], words[k:]), of[k:]
            own = last == of[:-k]
            rest.append(_distinct(last[own], grams[own], n) / np.maximum(number - k, 1))
        else:
            rest.append(np.zeros(n))
    out[:, KINDS**3 :] = np.array(rest).T
    return out


def fit_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.02, decay: float = 1e-4) -> np.ndarray:
    """Weights (the intercept last) that minimise the non-negative risk under the logistic loss.

    The risk of calling bad texts good is estimated from the unlabelled texts less
    the good ones' share.  A share that turns negative only shows overfitting, so
    such steps go back up.
    """
    if not len(positive) or not len(unlabelled):
        return np.zeros(positive.shape[1])
    w = np.zeros(positive.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for t in range(1, steps + 1):
        good, any_ = positive @ w, unlabelled @ w
        good_up = positive.T @ sigmoid(good) / len(good)
        bad = np.logaddexp(0, any_).mean() - prior * np.logaddexp(0, good).mean()
        bad_up = unlabelled.T @ sigmoid(any_) / len(any_) - prior * good_up
        g = -bad_up if bad < 0 else -prior * positive.T @ sigmoid(-good) / len(good) + bad_up
        g = g + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def good_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones, from features alone.

    Above any score lie at least as many unlabelled texts as the good ones among them,
    so each threshold gives an upper bound; the lowest is taken, with an allowance
    for thresholds that few texts pass.  Each half of the texts is bounded with scores
    learnt from the other.
    """
    bounds = []
    for learnt, other in ((0, 1), (1, 0)):
        w = fit_risk(positive[learnt::2], unlabelled[learnt::2], 0.5)
        good, any_ = np.sort(positive[other::2] @ w), np.sort(unlabelled[other::2] @ w)
        if not len(good) or not len(any_):
            return 0.5
        above = 1 - np.arange(len(good)) / len(good)
        any_above = 1 - np.searchsorted(any_, good) / len(any_)
        allowance = (np.sqrt(1 / len(good)) + np.sqrt(1 / len(any_))) / above
        best = int((any_above / above + allowance).argmin())
        bounds.append(any_above[best] / above[best])
    return float(np.clip(np.mean(bounds), 0.01, 0.99))


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learnt from texts marked good in ``labels`` (``doc_id, quality``) and from ``docs`` as they are.

    Texts marked bad are not needed: the class prior is estimated from the unlabelled
    ones.  Null marks are passed over.  Without any good text all scores are 0.
    """
    marked = labels.where("quality = 1").select("doc_id")
    known = marked.count()
    if not known:
        weights = np.append(np.zeros(N_FEATURES), -30.0)
        return np.array([weights, np.zeros(N_FEATURES + 1), np.ones(N_FEATURES + 1)])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    # At most about POSITIVES rows, whatever the table's size.
    trusted = marked.where(draw < POSITIVES / known).select("doc_id", F.lit(True).alias("good"))
    texts = docs.select("doc_id", "text")
    sample = texts.join(F.broadcast(trusted), "doc_id").unionByName(
        texts.where(draw >= 1 - UNLABELLED / max(docs.count(), 1)).withColumn("good", F.lit(False))
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                x = pa.array(list(features(rows.column("text"))), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.string()), rows.column("good"), x], ["doc_id", "good", "x"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("doc_id")
        x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1).astype(float)
        good = table.column("good").to_numpy()
        mean, scale = x.mean(axis=0), x.std(axis=0) + 0.01
        x = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
        any_ = x[~good] if (~good).any() else x
        w = fit_risk(x[good], any_, good_share(x[good], any_))
        rows = [w, np.append(mean, 0), np.append(scale, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(3)), pa.array(rows, pa.list_(pa.float64()))], ["part", "x"])

    described = sample.mapInArrow(describe, "doc_id string, good boolean, x array<float>")
    learnt = described.repartition(1).mapInArrow(train, "part long, x array<double>").collect()
    return np.array([r["x"] for r in sorted(learnt)])


def scores(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, mean, scale = weights
        for batch in batches:
            for rows in slices(batch, size=500_000):
                x = np.hstack([features(rows.column("text")), np.ones((len(rows), 1))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip((x - mean) / np.where(scale == 0, 1, scale) @ w, -30, 30))))],
                    ["doc_id", "score"],
                )

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, by a model that a fifth of them had no part in."""
    docs, labels = read_documents(spark, base_dir), read_table(spark, base_dir, "labels")
    may = learns(MODULUS, HELD_OUT)
    weights = fit(docs.where(may), labels.where(may))
    return scores(docs, weights).withColumn("held_out", ~may).select("doc_id", "held_out", "score", "predicted")
