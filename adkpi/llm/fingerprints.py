"""Document fingerprints by locally consistent parsing.

Every text is parsed into a hierarchy of phrases.  Where a phrase ends is decided
by deterministic coin tossing: each symbol's label comes from how it differs from
its left neighbour, and phrases begin at local maxima of the labels.  That looks at
a few neighbours only, so equal passages get equal phrases inside, wherever they
lie.  A phrase's name is a hash of the names it spans; equal phrases have equal
names.  The fingerprint samples the set of phrase names by least hash values, so
the share of equal entries estimates how much two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import read_documents, stage
from .wordbytes import RangeHasher, chain, code_points, mix, slices, utf8

#: Phrases are parsed so often; those of the first levels are too short to tell texts apart.
LEVELS, FIRST_LEVEL = 5, 2
#: Entries of a fingerprint, 16 bits each.
ENTRIES = 64
_SLICE = 300_000
_SPREAD = mix(np.arange(1, ENTRIES + 1, dtype=np.uint64)) | np.uint64(1)


def _toss(symbols: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Labels below 8 in which direct neighbours differ, if the symbols do."""
    one = np.uint64(1)
    for _ in range(4):
        left = np.empty_like(symbols)
        left[1:] = symbols[:-1]
        left[opens] = ~symbols[opens]
        differ = symbols ^ left
        place = np.bitwise_count((differ & (~differ + one)) - one).astype(np.uint64)
        symbols = place * np.uint64(2) + (symbols >> place & one)
    return symbols


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: the names of all phrases, and the first phrase of each text.

    ``first`` has one more entry, the end; a text without symbols has no phrases.
    """
    if not len(symbols):
        return symbols, first
    # Runs of one symbol become one, so that all neighbours differ.
    new = np.ones(len(symbols), dtype=bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first[:-1][first[:-1] < first[1:]]] = True
    begins = np.flatnonzero(new)
    runs = np.diff(begins, append=len(symbols))
    symbols = np.where(runs > 1, chain(symbols[begins], runs.astype(np.uint64)), symbols[begins])
    first = np.searchsorted(begins, first)
    opens = first[:-1][first[:-1] < first[1:]]

    label = _toss(symbols, opens)
    peak = np.zeros(len(symbols), dtype=bool)
    peak[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:])
    peak[opens[1:] - 1] = False  # the last symbol of a text has no right neighbour
    peak[opens] = True  # also where it is the only one
    begins = np.flatnonzero(peak)
    names = RangeHasher(mix(symbols), coded=True)(begins, np.append(begins[1:], len(symbols)))
    return names, np.searchsorted(begins, first)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of ``ENTRIES`` numbers for each text; all ones for an empty or null one."""
    data, first = utf8(texts)
    names = data.astype(np.uint64)
    out = np.full((len(texts), ENTRIES), np.uint64(2**64 - 1))
    for level in range(1, LEVELS + 1):
        names, first = parse(names, first)
        full = first[:-1] < first[1:]
        if level >= FIRST_LEVEL and len(names):
            for k, spread in enumerate(_SPREAD):
                least = np.minimum.reduceat((names ^ spread) * spread, first[:-1][full])
                out[full, k] = np.minimum(out[full, k], least)
    return (mix(out) >> np.uint64(48)).astype(">u2")


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).mean(axis=1)


def _edited(texts: pa.Array) -> list[bytes]:
    """Each text but the last, its second half replaced by as much of the next one's beginning."""
    data, at = utf8(texts)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    leads = np.append(leads, len(data))
    n = code_points(data, at)
    first = np.append(0, np.cumsum(n))
    half = n[:-1] // 2
    ends = leads[first[1:-1] - half]
    heads = leads[first[1:-1] + np.minimum(half, n[1:])]
    raw = data.tobytes()
    return [raw[a:b] + raw[c:d] for a, b, c, d in zip(at[:-2].tolist(), ends.tolist(), at[1:-1].tolist(), heads.tolist())]


_COLUMNS = (
    "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
)


def _compare(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
    """What ``neighbours`` returns for all texts but the last, each compared with the one after it."""
    edited = pa.array(_edited(texts), pa.large_binary())
    own, new = fingerprints(texts), fingerprints(edited.view(pa.large_string()))
    binary = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
    return [
        ids[:-1],
        pa.array(code_points(*utf8(texts))[:-1]),
        pa.array([hashlib.sha256(x).digest() for x in edited.to_pylist()], pa.binary()),
        binary(own[:-1]),
        binary(new),
        pa.array(likeness(own[:-1], new)),
        pa.array(likeness(own[:-1], own[1:])),
    ]


def neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and its like with half of the next text spliced in.

    The next text is that of the next higher ``doc_id``, after the last the first
    (of rows that share an id, the order is that of their texts; null ids come
    first).  A null text is an empty one.  Texts are sorted by range once; only the
    texts at the edges of the ranges move again.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *[c.split()[0] for c in _COLUMNS.split(", ")], "part", "edge", "text"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def edge(row: pa.Table, kind: str) -> pa.RecordBatch:
            known = {"doc_id": row.column("doc_id"), "text": row.column("text"), "part": pa.array([part]), "edge": pa.array([kind])}
            return pa.RecordBatch.from_pydict({n: known.get(n, pa.nulls(1, kinds.field(n).type)) for n in names}, kinds)

        held = None
        for batch in batches:
            kinds = pa.schema(
                [("doc_id", batch.schema.field("doc_id").type), ("n_chars", pa.int64())]
                + [(n, pa.binary()) for n in names[2:5]]
                + [("near_edited", pa.float64()), ("near_next", pa.float64()), ("part", pa.int64()), ("edge", pa.string())]
                + [("text", batch.schema.field("text").type)]
            )
            for rows in slices(batch, size=_SLICE):
                if held is None:
                    yield edge(rows.slice(0, 1), "first")
                    own = rows
                else:
                    own = pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
                held = own.slice(len(own) - 1)
                if len(own) > 1:
                    columns = _compare(own.column("doc_id"), own.column("text"))
                    rest = [pa.nulls(len(own) - 1, kinds.field(n).type) for n in names[-3:]]
                    yield pa.RecordBatch.from_arrays([*columns, *rest], schema=kinds)
        if held is not None:
            yield edge(held, "last")

    walked = stage(
        docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(walk, f"doc_id {id_type}, {_COLUMNS}, part long, edge string, text string"),
        "fingerprints",
    )
    parts = [r["part"] for r in walked.where("edge = 'first'").select("part").orderBy("part").collect()]
    after = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part long, next long")
    last = walked.where("edge = 'last'").select("doc_id", "text", "part").join(after, "part")
    heads = walked.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("next_text"))

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = batch.column("doc_id")[row : row + 1]
                texts = [batch.column(c)[row].as_py() for c in ("text", "next_text")]
                yield pa.RecordBatch.from_arrays(_compare(pa.concat_arrays([ids, ids]), pa.array(texts, pa.string())), names[:7])

    edges = last.join(heads, "next").select("doc_id", "text", "next_text").mapInArrow(join_edges, f"doc_id {id_type}, {_COLUMNS}")
    found = walked.where("edge IS NULL").select(*names[:7]).unionByName(edges)
    return found.withColumns({c: F.lower(F.hex(c)) for c in names[2:5]})


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return neighbours(read_documents(spark, base_dir))
