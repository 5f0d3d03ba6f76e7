"""Pack documents into token sequences of fixed length, by best fit in supersteps.

Long pieces go first.  Each superstep sorts the pieces of similar length and all gaps
by size, over as many ranges as there are tasks, and sweeps every range from large to
small: a piece takes the smallest gap that holds it and is still free.  Pieces and gaps
without a partner in their range are matched by rank across ranges, pieces that no gap
holds open new sequences, and the gaps are updated for the next superstep.  The driver
only sees how many were left in each range.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import read_documents, stage
from .wordbytes import IS_SPACE, slices, utf8

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary with the tokens added to it, which stand for themselves wherever a text has them.
TOKENIZER = "byte_bpe_50k.json"
#: The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First bytes of the code points above U+007F that count as white space.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
#: For each byte, whether a visible character begins with it for certain.  A translation takes a
#: byte for each byte of text; indexing an array would take eight more.
_VISIBLE = bytes(not IS_SPACE[b] and b not in _WIDE_SPACE_LEADS for b in range(256))
#: A superstep places the pieces of which as many fit side by side as one of these, up to the next.
SIDE_BY_SIDE = (2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 32, 64, 128)
_ROW = "__row"


class BatchEncoder:
    """Token ids of many texts, encoding each distinct word of a batch once.

    The vocabulary's pattern always begins a new token at a space that a visible
    character follows, so texts are cut there and the pieces encoded on their own.
    An added token ends the text before it and begins another one after it.
    """

    def __init__(self, tokenizer_dir: str):
        import tiktoken

        with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        with open(os.path.join(tokenizer_dir, TOKENIZER), encoding="utf-8") as tokenizer:
            self._added = {t["content"].encode(): t["id"] for t in json.load(tokenizer)["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._find_added = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)").finditer
        self._length = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._length[rank] = len(token)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin (one more entry: the end)."""
        data, at = utf8(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(at), dtype=np.int64)
        opens = np.zeros(len(data), dtype=bool)
        visible = np.frombuffer(data.tobytes().translate(_VISIBLE), dtype=bool)
        opens[:-1] = (data[:-1] == 0x20) & visible[1:]
        last = at[1:][at[1:] > at[:-1]] - 1
        begins_text = at[:-1][at[1:] > at[:-1]]
        added = np.array([m.span() for m in self._find_added(data)], dtype=np.int64).reshape(-1, 2)
        added = added[np.searchsorted(at, added[:, 0], side="right") == np.searchsorted(at, added[:, 1] - 1, side="right")]
        opens[last] = False  # what follows the last space of a text is another text
        opens[added[added[:, 0] > 0, 0] - 1] = False  # nor does an added token belong to the space before it
        opens[begins_text] = True
        opens[added[:, 0]] = True
        opens[added[added[:, 1] < len(data), 1]] = True
        begins = np.flatnonzero(opens)
        edges = np.append(begins, len(data))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        ids, first = self._distinct(coded.dictionary)
        which = coded.indices.to_numpy()
        counts = np.diff(first)[which]
        ends = np.cumsum(counts)
        source = np.repeat(first[which] - (ends - counts), counts)
        source += np.arange(len(source))
        return ids[source], np.append(0, ends)[np.searchsorted(begins, at)]

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word; those that begin with a space are encoded as one text."""
        plain = words.to_pylist()
        spaced = np.array([w[0] == 0x20 and len(w) > 1 and not IS_SPACE[w[1]] for w in plain])
        joined = np.array(self._encoding.encode_ordinary(b"".join(w for w, s in zip(plain, spaced) if s).decode()), dtype=np.uint32)
        sizes = np.array([len(w) for w in plain], dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self._length[joined]), np.cumsum(sizes[spaced]), side="left") + 1
        single = [
            [self._added[w]] if w in self._added else self._encoding.encode_ordinary(w.decode())
            for w, s in zip(plain, spaced) if not s
        ]
        counts = np.zeros(len(plain), dtype=np.int64)
        counts[spaced] = np.diff(cuts, prepend=0)
        counts[~spaced] = [len(x) for x in single]
        first = np.append(0, np.cumsum(counts))
        ids = np.zeros(first[-1], dtype=np.uint32)
        from_joined = np.repeat(spaced, counts)
        ids[from_joined] = joined
        ids[~from_joined] = [i for x in single for i in x]
        return ids, first


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Cut each document's tokens, an end token after them, into pieces of at most ``size``.

    All pieces of a document are full but the first.  Returns ``doc_id, piece,
    start, length, ids_crc32`` and, if asked for, the ``ids``.  A null text is empty:
    one piece with the end token alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = BatchEncoder(tokenizer_dir)
        for batch in batches:
            for rows in slices(batch, size=2_000_000):
                ids, at = encode(rows.column("text"))
                out: dict[str, list] = {k: [] for k in ("row", "piece", "start", "length", "ids_crc32", "ids")}
                for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(END_TOKEN)).astype("<u4")
                    cuts = [0, *range(len(own) % size or size, len(own) + 1, size)]
                    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        part = own[start:end]
                        values = (row, k, start, end - start, zlib.crc32(part), part if with_ids else None)
                        for column, value in zip(out.values(), values):
                            column.append(value)
                doc_ids = rows.column("doc_id").take(pa.array(out.pop("row"), pa.int64()))
                kinds = {"piece": pa.int32(), "ids": pa.list_(pa.int32())}
                columns = {k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items() if k != "ids" or with_ids}
                yield pa.RecordBatch.from_pydict({"doc_id": doc_ids} | columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def _successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of the sweep: from large to small, each piece takes the smallest gap seen that nobody took.

    What finds no partner here, pieces and gaps alike, is numbered for the ranges around it.
    """
    task = TaskContext.get().partitionId()
    gaps: list[int] = []
    waiting = 0

    def found(pieces: bool, ids, lengths, sequences, places) -> pa.RecordBatch:
        kinds = (pa.bool_(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        columns = ([pieces] * len(ids), [task] * len(ids), ids, lengths, sequences, places)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["is_piece", "task", "id", "length", "sequence_id", "place"])

    for batch in batches:
        rows: tuple[list, ...] = ([], [], [], [])
        for size, is_piece, own in zip(*(batch.column(c).to_pylist() for c in ("size", "is_piece", "id"))):
            if not is_piece:
                gaps.append(own)
                continue
            taken = gaps.pop() if gaps else None
            for column, value in zip(rows, (own, size, taken, waiting if taken is None else None)):
                column.append(value)
            waiting += taken is None
        yield found(True, *rows)
    yield found(False, gaps, [None] * len(gaps), gaps, range(len(gaps)))


def _across(left: dict[tuple[int, bool], int]) -> list[tuple[int, int, int, int | None, int]]:
    """Settle by rank which range's gaps the pieces without a partner take; ``left`` counts both by range.

    Returns runs of pieces: range, first and end place, range of their gaps (null: they
    need new sequences), and the last of these gaps, or the number of such pieces before.
    """
    runs: list[tuple[int, int, int, int | None, int]] = []
    gaps: list[list[int]] = []
    opening = 0
    for task in sorted({t for t, _ in left}):
        first, end = 0, left.get((task, True), 0)
        while first < end and gaps:
            n = min(end - first, gaps[-1][1])
            runs.append((task, first, first + n, gaps[-1][0], gaps[-1][1] - 1))
            first += n
            gaps[-1][1] -= n
            if not gaps[-1][1]:
                gaps.pop()
        if first < end:
            runs.append((task, first, end, None, opening))
            opening += end - first
        if left.get((task, False)):
            gaps.append([task, left[task, False]])
    return runs


def _superstep(pieces: DataFrame, gaps: DataFrame, longest: int, opened: int, size: int) -> tuple[DataFrame, DataFrame, int]:
    """Place all ``pieces`` (``id, length``), none longer than ``longest``, into ``gaps`` (``sequence_id, room``) or new sequences.

    Returns the places (``id, sequence_id, length, opens``), the gaps left and the number of sequences opened so far.
    """
    slots = gaps.selectExpr("room AS size", "false AS is_piece", "sequence_id AS id", f"explode(sequence(1, greatest(1, room div {longest}))) AS slot")
    order = [F.desc("size"), "is_piece", "id", "slot"]
    swept = stage(
        slots.union(pieces.selectExpr("length", "true", "id", "0L"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_successors, "is_piece boolean, task int, id long, length long, sequence_id long, place long"),
        "swept",
    )
    left = swept.where("place IS NOT NULL").groupBy("task", "is_piece").agg(F.count("*").alias("n")).collect()
    runs = _across({(r["task"], r["is_piece"]): r["n"] for r in left})
    beside = size // longest

    # A few runs for each range, however many pieces there are.
    kinds = {"in_task": pa.int32(), "first": pa.int64(), "end": pa.int64(), "gap_task": pa.int32(), "at": pa.int64()}
    table = pa.table([pa.array([r[k] for r in runs], t) for k, t in enumerate(kinds.values())], list(kinds))
    run = F.broadcast(pieces.sparkSession.createDataFrame(table))
    waiting = swept.where("is_piece AND place IS NOT NULL").drop("sequence_id").join(
        run, (F.col("task") == F.col("in_task")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("end"))
    )
    partners = swept.where("NOT is_piece").selectExpr("task AS gap_task", "place AS gap_place", "sequence_id")
    crossing = waiting.where("gap_task IS NOT NULL").withColumn("gap_place", F.expr("at - (place - first)")).join(partners, ["gap_task", "gap_place"])
    nth = "(at + place - first)"
    places = stage(
        swept.where("is_piece AND place IS NULL").selectExpr("id", "sequence_id", "length", "false AS opens")
        .union(crossing.selectExpr("id", "sequence_id", "length", "false"))
        .union(waiting.where("gap_task IS NULL").selectExpr("id", f"{opened} + {nth} div {beside}", "length", f"{nth} % {beside} = 0")),
        "places",
    )
    room = places.selectExpr("sequence_id", f"if(opens, {size}, 0) - length AS room")
    gaps = stage(gaps.union(room).groupBy("sequence_id").agg(F.sum("room").alias("room")).where("room > 0"), "gaps")
    return places, gaps, opened + -(-sum(end - first for _, first, end, gap, _ in runs if gap is None) // beside)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (with a ``length`` from 1 to ``size``) a ``sequence_id`` and its ``offset`` there.

    Pieces fill each sequence without gaps from 0.  Every row gets a place of its own,
    rows that repeat another one too.  An empty table gives an empty result.
    """
    pieces = stage(pieces.withColumn(_ROW, F.monotonically_increasing_id()), "pieces")
    bounds = sorted({size // n for n in SIDE_BY_SIDE if n <= size}, reverse=True)
    band = sum((F.col("length") <= b).cast("int") for b in bounds)
    bands = pieces.groupBy(band.alias("band")).agg(F.min("length").alias("least"), F.max("length").alias("most")).collect()
    none = pieces.sparkSession.range(0)
    gaps, opened = none.selectExpr("id AS sequence_id", "id AS room"), 0
    placed = none.selectExpr("id", "id AS sequence_id")
    for _, least, most in sorted(bands):
        step = pieces.where(F.col("length").between(least, most)).select(F.col(_ROW).alias("id"), "length")
        places, gaps, opened = _superstep(step, gaps, most, opened, size)
        placed = placed.union(places.select("id", "sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy(_ROW)
    return (
        pieces.join(placed.withColumnRenamed("id", _ROW), _ROW)
        .withColumn("offset", F.sum("length").over(before) - F.col("length")).drop(_ROW)
    )


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack ``docs``; one row a piece.  The folder defaults to ``TOKENIZER_DIR``."""
    return pack(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], size), size)


def packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    return packed_documents(read_documents(spark, base_dir))
