"""Mix documents of several, possibly overlapping sources to target token shares.

Documents are aggregated by membership pattern, that is by the set of sources
they belong to.  A minimum-cost flow routes the patterns' words to the sources'
quotas, each further repetition of a text costing more than the one before.
Within a pattern a seeded hash of the id decides which documents are repeated
once more, so reruns agree and the choice takes one number a pattern.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import read_documents, small_table, stage
from .wordbytes import slices, utf8, word_ranges

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEED = 17

Pattern = tuple[str | None, ...]


def quotas(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share all words among the sources by weight, none above ``repeats`` times its size.

    The weights go to the sources in order of their names (null last), over and
    over.  What a source can't hold is shared anew among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > repeats * sizes[s]}
        if not full:
            return out | {s: weight[s] * unit for s in open_}
        out |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def route(sizes: dict[Pattern, int], targets: dict[str | None, float], repeats: int = MAX_REPEATS) -> dict[Pattern, float]:
    """Words to take of each pattern so that the sources' targets are met at the least cost.

    A path to a source may reroute earlier flow but always starts with a fresh
    copy of some pattern's text, which alone costs anything.  Filling the network
    with first copies, then second ones and so on is therefore the cheapest flow.
    """
    flow = {(p, s): 0.0 for p in sizes for s in set(p)}
    members: dict[str | None, list[Pattern]] = {}
    for p, s in flow:
        members.setdefault(s, []).append(p)
    quota, least = dict(targets), 1e-6
    for _ in range(repeats):
        fresh = {p: float(n) for p, n in sizes.items()}
        for p in sizes:
            while fresh[p] > least:
                came: dict = {("p", p): None}
                queue, end = deque([("p", p)]), None
                while queue and end is None:
                    kind, x = node = queue.popleft()
                    if kind == "s" and quota.get(x, 0.0) > least:
                        end = node
                    elif kind == "s":
                        nexts = [("p", q) for q in members[x] if flow[q, x] > least]
                        queue.extend(n for n in nexts if came.setdefault(n, node) is node and n not in queue)
                    else:
                        nexts = [("s", s) for s in set(x)]
                        queue.extend(n for n in nexts if came.setdefault(n, node) is node and n not in queue)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                steps = list(zip(path, path[1:]))
                back = [flow[b[1], a[1]] for a, b in steps if a[0] == "s"]
                amount = min([fresh[p], quota[end[1]], *back])
                for a, b in steps:
                    if a[0] == "p":
                        flow[a[1], b[1]] += amount
                    else:
                        flow[b[1], a[1]] -= amount
                fresh[p] -= amount
                quota[end[1]] -= amount
    return {p: sum(flow[p, s] for s in set(p)) for p in sizes}


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            counts = np.diff(word_ranges(*utf8(rows.column("text")))[2])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("sources"), pa.array(counts)], ["doc_id", "sources", "size"])


def _order(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def repetitions(docs: DataFrame, sources: Column, weights: Sequence[float] = WEIGHTS, repeats: int = MAX_REPEATS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document, and the plan of the mix.

    ``sources`` is each document's array of sources; a null source counts as one
    of its own.  A document's size is its number of words; a null text has none.
    The number of distinct patterns must fit the driver; the number of documents
    need not.

    Returns the documents (``doc_id, sources, size, times``) and a row a pattern
    (``sources, target`` of its first source, ``source_size``, ``whole``, ``last``):
    a text is taken ``whole`` times, and once more if the seeded hash of its id is
    not above ``last``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sized = stage(
        docs.select("doc_id", "text", F.array_sort(F.array_distinct(sources)).alias("sources"))
        .mapInArrow(_sizes, f"doc_id {id_type}, sources array<string>, size long"),
        "sizes",
    )
    found = sized.groupBy("sources").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    sizes = {tuple(r["sources"]): r["words"] for r in found}
    by_source: dict[str | None, int] = {}
    for pattern, words in sizes.items():
        for source in pattern:
            by_source[source] = by_source.get(source, 0) + words
    targets = quotas(by_source, weights, repeats)
    taken = route(sizes, targets, repeats)

    whole = {p: min(repeats, math.floor(taken[p] / sizes[p] + 1e-9)) if sizes[p] else 0 for p in sizes}
    rest = [(list(p), taken[p] - whole[p] * sizes[p]) for p in sizes if whole[p] < repeats]
    spark = docs.sparkSession
    # Running sums in hash order: within about a square root of the rows, then over these parts.
    parts = max(1, math.isqrt(sum(r["n"] for r in found)))
    hashed = sized.withColumn("at", _order(seed)).withColumn("part", F.floor(F.col("at") / 2.0**64 * parts))
    before = (
        hashed.groupBy("sources", "part").agg(F.sum("size").alias("words"))
        .selectExpr("sources", "part", "sum(words) OVER (PARTITION BY sources ORDER BY part) - words AS before")
    )
    last = (
        hashed.selectExpr("*", "sum(size) OVER (PARTITION BY sources, part ORDER BY at) AS upto")
        .join(before, ["sources", "part"])
        .join(F.broadcast(small_table(spark, rest, pa.schema({"sources": pa.list_(pa.string()), "rest": pa.float64()}))), "sources")
        .where(F.col("before") + F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("sources").agg(F.max("at").alias("last"))
    )
    cuts = {tuple(r["sources"]): r["last"] for r in last.collect()}
    # A row a pattern, all of which the driver holds anyway: small enough to send to every task.
    kinds = {"sources": pa.list_(pa.string()), "target": pa.float64(), "source_size": pa.int64(), "whole": pa.int32(), "last": pa.int64()}
    plan = small_table(
        spark,
        [
            (list(p), float(targets[p[0]]) if p else 0.0, by_source[p[0]] if p else 0, whole[p], cuts.get(p))
            for p in sizes
        ],
        pa.schema(kinds),
    )
    return sized.join(F.broadcast(plan.select("sources", "whole", "last")), "sources").select("doc_id", "sources", "size", _times(seed)), plan


def _times(seed: int) -> Column:
    more = F.coalesce((_order(seed) <= F.col("last")).cast("int"), F.lit(0))
    return (F.col("whole") + more).alias("times")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` in the mix by ``source``: each row as often as it is taken, others left out."""
    _, plan = repetitions(docs, F.array("source"), weights, repeats, seed)
    again = F.expr("explode(array_repeat(true, times))")
    # Names of the plan that no column of a document can clash with.
    cuts = F.broadcast(plan.select(F.col("sources").alias("__sources"), F.struct("whole", "last").alias("__cut")))
    rows = docs.select(F.struct("*").alias("row"), F.array("source").alias("own"), "doc_id")
    return (
        rows.join(cuts, F.col("own") == F.col("__sources"))
        .select("row", "doc_id", "__cut.whole", "__cut.last")
        .select("row", _times(seed))
        .select("row", again.alias("taken"))
        .select("row.*")
    )


def mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document, its source's size and target, and the words that the mix takes of it."""
    documents, plan = repetitions(read_documents(spark, base_dir), F.array("source"))
    return documents.join(F.broadcast(plan), "sources").selectExpr(
        "doc_id", "size", "source_size", "target", "size * times AS taken", "sources[0] AS source", "times"
    )
