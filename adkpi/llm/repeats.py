"""Remove long passages that occur more than once, by refining buckets of suffixes.

Suffixes are put into buckets by a q-gram, and buckets are refined by what lies at
later offsets until they hold equal strings of the full length.  To sort every byte
position would take many times the text's size, so positions are handled in groups:
each string of ``LENGTH`` bytes is filed under the q-gram in it with the least hash.
Equal strings have the same one at the same offset, and about 180 neighbouring
strings share it.  A group moves as one while its members' common part, or all that
they span, decides the question; only groups at the edge of a passage are split.

Texts whose q-grams are all unique are settled in the first step and never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import KeyFilter, read_documents, stage
from .wordbytes import RangeHasher, chain, slices, utf8

#: Bytes of a repeated string, and of the q-grams of the first buckets.
LENGTH, GRAM = 400, 40
#: Strings that begin up to so many bytes before their q-gram can share it.
REACH = LENGTH - GRAM + 1
#: Neighbouring strings in a group, step by step.
GROUPS = (REACH, 24, 1)
#: Text bytes that are refined together, and that are searched at once.  The working
#: arrays take about a hundred times as much.
BLOCK_BYTES, SLICE_BYTES = 500_000, 200_000


class Strings:
    """All strings of ``LENGTH`` bytes in some texts, in runs that are filed under one q-gram."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.data, self.at = data, at
        self.hash = RangeHasher(data)
        n = max(len(data) - GRAM + 1, 0)
        begins = np.arange(n)
        key = (self.hash(begins, begins + GRAM) & np.uint64(0xFFFFFFFF00000000)) | begins.astype(np.uint64)
        # Least key of every REACH in a row: from its start to a grid line, and from there on.
        grid = np.full((n // REACH + 2) * REACH, np.uint64(2**64 - 1))
        grid[:n] = key
        grid = grid.reshape(-1, REACH)
        after = np.minimum.accumulate(grid, axis=1).ravel()
        before = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(before[:n], after[REACH - 1 : n + REACH - 1]) & np.uint64(0xFFFFFFFF)

        whole = np.zeros(len(data) + 1, dtype=np.int64)
        long = np.diff(at) >= LENGTH
        np.add.at(whole, at[:-1][long], 1)
        np.add.at(whole, at[1:][long] - LENGTH + 1, -1)
        starts = np.flatnonzero(np.cumsum(whole[:-1]))
        gram = least[starts].astype(np.int64)
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (gram[1:] != gram[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        #: Of each run: the q-gram's place, the first and the last string's, and the text it is in.
        self.gram, self.low = gram[first], starts[first]
        self.high = starts[np.append(first[1:], len(starts)) - 1] if len(first) else starts[:0]
        self.text = np.searchsorted(at, self.low, side="right") - 1

    def buckets(self) -> np.ndarray:
        return self.hash(self.gram, self.gram + GRAM).view(np.int64)


def refine(strings: Strings, known: list[dict[str, np.ndarray]]) -> tuple[np.ndarray, np.ndarray | None]:
    """Take the refinement as far as the answers ``known`` of earlier steps allow.

    Returns which strings (by start) are repeated, and the bucket names that the
    next step must have counted: what each group spans, and what its members have
    in common.  After the last step there are none.
    """
    repeated = np.zeros(len(strings.data) + 1, dtype=np.int64)
    run, part = np.arange(len(strings.gram)), np.zeros(len(strings.gram), dtype=np.int64)
    for step, size in enumerate(GROUPS):
        gram, text = strings.gram[run], strings.text[run]
        left, right = gram - (part + 1) * size + 1, gram - part * size
        inside = (left >= strings.at[text]) & (right + LENGTH <= strings.at[text + 1])
        span = strings.hash(np.where(inside, left, 0), np.where(inside, right + LENGTH, 0))
        common = strings.hash(right, left + LENGTH)
        name = lambda hashes, kind: chain(hashes, part.astype(np.uint64) * np.uint64(8) + np.uint64(kind)).view(np.int64)
        span, common = name(span, 1), name(common, 2)
        if step == len(known):
            return repeated, np.concatenate([span[inside], common])
        answer = known[step]

        def total(names: np.ndarray, column: str) -> np.ndarray:
            place = np.minimum(np.searchsorted(answer["name"], names), max(len(answer["name"]) - 1, 0))
            there = answer["name"][place] == names if len(answer["name"]) else np.zeros(len(names), dtype=bool)
            return np.where(there, answer[column][place] if len(answer["name"]) else 0, 1)

        spans, commons = np.where(inside, total(span, "total"), 1), total(common, "total")
        found = spans > 1
        np.add.at(repeated, np.maximum(left, strings.low[run])[found], 1)
        np.add.at(repeated, np.minimum(right, strings.high[run])[found] + 1, -1)
        # One of a settled group stays as long as others may match a part of it.
        one = np.zeros(len(run), dtype=bool)
        one[np.unique(span, return_index=True)[1]] = True
        stays = np.where(found, one & (total(span, "first") > 0) & (spans < commons), commons > 1)
        run, part = run[stays], part[stays]
        if step + 1 < len(GROUPS):
            # Cut each group into the smaller groups that its run reaches.
            smaller = GROUPS[step + 1]
            near = np.maximum(strings.gram[run] - strings.high[run], part * size)
            far = np.minimum(strings.gram[run] - strings.low[run], (part + 1) * size - 1)
            begin, counts = near // smaller, far // smaller - near // smaller + 1
            run = np.repeat(run, counts)
            part = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begin, counts)
    return np.cumsum(repeated[:-1]) > 0, None


def _text_keys(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return chain(RangeHasher(data)(at[:-1], at[1:]), np.diff(at).astype(np.uint64)).view(np.int64)


def _runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches where ``mask`` holds."""
    edges = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges of each text that strings of ``LENGTH`` bytes with another occurrence cover.

    Returns ``text_key, spans`` (arrays of ``begin, end``, possibly overlapping) of the
    texts that have any; ``text_key`` is a hash of the text, so equal texts share a row.
    """
    texts = docs.select("text")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, size=SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(Strings(*utf8(rows.column("text"))).buckets())], ["bucket"])

    shared = texts.mapInArrow(file, "bucket long").groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    alive = KeyFilter(shared, "bucket", bits=1 << 26)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of text whose strings lie in buckets with company."""
        for batch in batches:
            for rows in slices(batch, size=SLICE_BYTES):
                data, at = utf8(rows.column("text"))
                strings = Strings(data, at)
                left = alive.may_hold(strings.buckets())
                mask = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(mask, strings.low[left], 1)
                np.add.at(mask, strings.high[left] + 1, -1)
                begins, ends = _runs_of(np.cumsum(mask[:-1]) > 0)
                ends += LENGTH - 1
                text = np.searchsorted(at, begins, side="right") - 1
                parts = [data[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_text_keys(data, at)[text]), pa.array(begins - at[text]), pa.array(parts, pa.binary())],
                    ["text_key", "begin", "part"],
                )

    parts = stage(texts.mapInArrow(cut, "text_key long, begin long, part binary"), "stretches")
    size = parts.agg(F.sum(F.length("part")).alias("bytes")).first()["bytes"] or 0
    blocks = F.lit(size // BLOCK_BYTES + 1)
    dealt = parts.withColumn("block", F.pmod(F.monotonically_increasing_id(), blocks))
    dealt = stage(dealt, "blocks").groupBy("block")

    def strings_of(table: pa.Table) -> Strings:
        pieces = table.column("part").to_pylist()
        return Strings(np.frombuffer(b"".join(pieces), dtype=np.uint8), np.cumsum([0] + [len(p) for p in pieces]))

    def answers_of(table: pa.Table, steps: int) -> list[dict[str, np.ndarray]]:
        table = table.sort_by("name")
        columns = {c: table.column(c).to_numpy() for c in ("step", "name", "total", "first")}
        return [{c: v[columns["step"] == k] for c, v in columns.items()} for k in range(steps)]

    spark = docs.sparkSession
    known = spark.createDataFrame([], "block long, step long, name long, total long, first long")

    def asker(step: int):
        def ask(table: pa.Table, counted: pa.Table) -> pa.Table:
            _, names = refine(strings_of(table), answers_of(counted, step))
            names, n = np.unique(names, return_counts=True)
            block = np.full(len(names), table.column("block")[0].as_py())
            return pa.table([pa.array(block, pa.int64()), pa.array(names), pa.array(n)], ["block", "name", "n"])

        return ask

    for step in range(len(GROUPS)):
        asked = stage(dealt.cogroup(known.groupBy("block")).applyInArrow(asker(step), "block long, name long, n long"), "bucket-names")
        # A passage found in every block has a row in each: they are added up before they
        # are shuffled, and the join back can split them.
        totals = asked.groupBy("name").agg(F.sum("n").alias("total"), F.min("block").alias("least")).where("total > 1")
        counted = asked.join(totals, "name").selectExpr(
            "block", f"{step}L AS step", "name", "total", "CAST(block = least AS long) AS first"
        )
        known = known.unionByName(stage(counted, "bucket-sizes"))

    def collect(table: pa.Table, counted: pa.Table) -> pa.Table:
        strings = strings_of(table)
        repeated, _ = refine(strings, answers_of(counted, len(GROUPS)))
        begins, ends = _runs_of(repeated)
        part = np.searchsorted(strings.at, begins, side="right") - 1
        shift = table.column("begin").to_numpy()[part] - strings.at[part]
        columns = [table.column("text_key").to_numpy()[part], begins + shift, ends + LENGTH - 1 + shift]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["text_key", "begin", "end"])

    spans = dealt.cogroup(known.groupBy("block")).applyInArrow(collect, "text_key long, begin long, end long")
    return stage(spans.groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans")), "repeated-spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text_kept`` (bytes)``, n_bytes, n_removed, n_spans`` of every document.

    Each byte that lies in a string of ``LENGTH`` bytes which also begins anywhere else
    in ``docs``, in the same text too, is removed.  All strings are judged on the texts
    as they are given.  A null text is empty.  What is left need not be valid UTF-8.
    """
    spans = repeated_spans(docs)
    touched = KeyFilter(spans, "text_key")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_kept binary, n_bytes long, n_removed long, n_spans long"

    def finished(ids: pa.Array, kept: list[bytes], sizes: np.ndarray, removed: np.ndarray, n_spans: np.ndarray) -> pa.RecordBatch:
        columns = [ids, pa.array(kept, pa.binary()), pa.array(sizes), pa.array(removed), pa.array(n_spans)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_kept", "n_bytes", "n_removed", "n_spans"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, size=SLICE_BYTES):
                rows = rows.filter(pa.array(~touched.may_hold(_text_keys(*utf8(rows.column("text"))))))
                data, at = utf8(rows.column("text"))
                kept = [data[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                none = np.zeros(len(rows), dtype=np.int64)
                yield finished(rows.column("doc_id"), kept, np.diff(at), none, none)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, size=SLICE_BYTES):
                keys = _text_keys(*utf8(rows.column("text")))
                left = touched.may_hold(keys)
                own = rows.select(["doc_id", "text"]).filter(pa.array(left))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(keys[left])], ["doc_id", "text", "text_key"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, size=SLICE_BYTES):
                data, at = utf8(rows.column("text"))
                kept, removed, n_spans = [], [], []
                for a, b, spans in zip(at[:-1].tolist(), at[1:].tolist(), rows.column("spans").to_pylist()):
                    gone = np.zeros(b - a, dtype=bool)
                    for span in spans or []:
                        gone[span["begin"] : span["end"]] = True
                    kept.append(data[a:b][~gone].tobytes())
                    removed.append(int(gone.sum()))
                    n_spans.append(len(_runs_of(gone)[0]))
                yield finished(rows.column("doc_id"), kept, np.diff(at), np.array(removed, dtype=np.int64), np.array(n_spans, dtype=np.int64))

    texts = docs.select("doc_id", "text")
    marked = texts.mapInArrow(others, f"doc_id {id_type}, text string, text_key long").join(spans, "text_key", "left")
    return texts.mapInArrow(whole, schema).unionByName(marked.select("doc_id", "text", "spans").mapInArrow(remove, schema))


def repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What repeated passages take from each document, and a digest of what is left."""
    kept = without_repeats(read_documents(spark, base_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text_kept", 256).alias("kept_sha256"))
