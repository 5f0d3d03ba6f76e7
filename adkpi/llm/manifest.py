"""A Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

The digests climb the tree by time-forward processing.  Every node has a label that
is larger than those of its children, nodes are handled in the order of their labels,
and each sends its digest to its parent through a priority queue ordered by label.
Going up, the queue is external: Spark's sorted shuffle delivers the digests of up to
``3 ** LEVELS`` neighbouring leaves to one small heap, whose single result is a message
to the next round.  Three rounds cover ten billion rows.  A reversed sweep then sends
the end of every proof down from the root to the leaves.  Only digests travel, never
texts, and a source of any size is spread over blocks of fixed size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

#: Children of a node; the last node of a level may have fewer.
FAN_OUT = 3
#: Levels that one block climbs in a round.
LEVELS = 7
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes; ``replaced`` gives other values for some."""
    parts = []
    for name in FIELDS:
        value = replaced.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf to the root."""
    return F.sha2(F.translate(proof, "<>", ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings in its proof."""
    steps = F.filter(F.split(proof, ">"), lambda step: step != "")

    def parent(digest: Column, step: Column) -> Column:
        sides = F.split(step, "<")
        return F.sha2(F.concat(sides[0], digest, sides[1]), 256)

    return F.aggregate(steps, leaf, parent)


def _parent(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def _climb(digests: list[str], levels: int) -> list[list[str]]:
    """All digests above the given ones, level by level, handled in the order of their labels."""
    nodes: list[list[str]] = [[] for _ in range(levels + 1)]
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    heapify(queue)
    while queue:
        level, place, digest = heappop(queue)
        nodes[level].append(digest)
        complete = place % FAN_OUT == FAN_OUT - 1 or not queue or queue[0][0] > level
        if level < levels and complete:
            heappush(queue, (level + 1, place // FAN_OUT, _parent(nodes[level][place - place % FAN_OUT :])))
    return nodes


def _descend(nodes: list[list[str]], proof: str) -> list[str]:
    """Proofs of the lowest nodes, handed down in reversed order from the top node's ``proof``.

    Each step of a proof is written ``left<right>``: the digests on both sides of the node.
    """
    proofs = [""] * len(nodes[0])
    queue = [(1 - len(nodes), 0, proof)]
    while queue:
        below, place, proof = heappop(queue)
        if below == 0:
            proofs[place] = proof
            continue
        first = place * FAN_OUT
        run = nodes[-below - 1][first : first + FAN_OUT]
        for k in range(len(run)):
            step = f"{''.join(run[:k])}<{''.join(run[k + 1 :])}>"
            heappush(queue, (below + 1, first + k, step + proof))
    return proofs


def _height(total: int, most: int) -> int:
    """Levels that a block climbs in a tree with ``total`` nodes at its bottom."""
    height = 0
    while total > 1 and height < most:
        total, height = -(-total // FAN_OUT), height + 1
    return height


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of each block; their first two columns are its tree and number."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return (list(block) for _, block in groupby(rows, key=itemgetter(0, 1)))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` (from 0) and its ``total``, numbered range by range."""
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stage(ranges.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "ordered")
    parts = ranges.groupBy(F.col("tree").alias("t"), F.col("part").alias("p")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("t")
    before = parts.select("t", "p", "first", (F.sum("n").over(tree.orderBy("p")) - F.col("n")).alias("before"), F.sum("n").over(tree).alias("total"))
    return (
        ranges.join(before, F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")))
        .withColumn("place", F.col("before") + F.col("at") - F.col("first"))
        .drop("t", "p", "first", "before", "at", "part")
    )


def _up(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Climb to the top of every tree.  Returns the nodes at the start of each round, and ``tree, digest`` of the tops."""

    size = FAN_OUT**levels

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            tree, place, _, total, _ = block[0]
            top = _climb([row[4] for row in block], _height(total, levels))[-1][0]
            rows = [[tree], [place], [-(-total // size)], [top]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, types)], ["tree", "place", "total", "digest"])

    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    rounds = [stage(nodes, "nodes")]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        blocks = rounds[-1].select("tree", F.floor(F.col("place") / size).alias("block"), "place", "total", "digest")
        sorted_ = blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
        rounds.append(stage(sorted_.mapInArrow(climb, "tree string, place long, total long, digest string"), "nodes"))
    return rounds, rounds[-1].select("tree", "digest")


def _down(rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Hand ``tops`` (``tree, top, proof``) down to the nodes of the first round: their ``kept, digest, top, proof``."""

    def hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        arrow_type = first.schema.field("kept").type

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        for message, *block in _blocks(all_batches()):
            digests = [row[4] for row in block]
            proofs = _descend(_climb(digests, _height(block[0][3], levels)), message[7])
            columns = {
                "tree": pa.array([message[0]] * len(block), pa.string()),
                "place": pa.array([row[2] for row in block], pa.int64()),
                "kept": pa.array([row[5] for row in block], arrow_type),
                "digest": pa.array(digests, pa.string()),
                "top": pa.array([message[6]] * len(block), pa.string()),
                "proof": pa.array(proofs, pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    size = FAN_OUT**levels
    kept_type = rounds[0].schema["kept"].dataType.simpleString()
    messages = tops.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(rounds[:-1] or rounds):
        if "kept" not in nodes.columns:
            nodes = nodes.withColumn("kept", F.lit(None).cast(kept_type))
        sent = messages.select(
            "tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), F.lit(None).cast("long").alias("total"),
            F.lit(None).cast("string").alias("digest"), F.lit(None).cast(kept_type).alias("kept"), "top", "proof",
        )
        none = F.lit(None).cast("string")
        waiting = nodes.select("tree", F.floor(F.col("place") / size).alias("block"), "place", "total", "digest", "kept", none.alias("top"), none.alias("proof"))
        blocks = waiting.union(sent).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
        messages = blocks.mapInArrow(hand_down, f"tree string, place long, kept {kept_type}, digest string, top string, proof string")
    return messages.select("kept", "digest", "top", "proof")


def merkle_manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Root, subroot and proof of every row of ``leaves`` (``doc_id, source, leaf`` and any columns to keep).

    The leaves of a source ascend by ``doc_id`` (null first, repeated ids by digest).
    Every three neighbours become one parent, the rest of a level another, until one
    node is left: the source's ``subroot``.  The subroots, ordered by source (null
    first, then by bytes), lead to ``root`` in the same way.  ``proof`` holds the
    siblings on the way from leaf to root, for ``folded_root`` and ``proof_digest``.
    A lone leaf is its own root, with an empty proof.  An empty table gives an empty
    result.  A task handles blocks of ``3 ** levels`` leaves.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in leaves.columns if c not in ("source", "leaf")])
    rows = stage(leaves.select(F.col("source").alias("tree"), F.col("leaf").alias("digest"), kept.alias("kept")), "leaves")
    by_id = _placed(rows.withColumn("id", F.col("kept.doc_id")), ["id", "digest"]).drop("id")
    rounds, subroots = _up(by_id, levels)
    sources = subroots.select(F.lit("").alias("name"), F.col("tree").alias("kept"), "digest")
    in_order = _placed(sources.withColumnsRenamed({"name": "tree", "kept": "source"}), ["source"])
    source_rounds, roots = _up(in_order.withColumnRenamed("source", "kept"), levels)
    root = (roots.first() or {"digest": None})["digest"]
    no_proof = roots.select("tree", F.lit(None).cast("string").alias("top"), F.lit("").alias("proof"))
    tops = stage(
        _down(source_rounds, no_proof, levels).select(F.col("kept").alias("tree"), F.col("digest").alias("top"), "proof"), "sources"
    )
    return _down(rounds, tops, levels).select("kept.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(root).alias("root"), "proof")


def dataset_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of ``docs``: ``doc_id, leaf, subroot, root, proof``.  Null fields count as such, not as empty."""
    return merkle_manifest(docs.select("doc_id", "source", leaf_digest().alias("leaf")))
