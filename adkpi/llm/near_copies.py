"""Group documents whose word n-grams overlap, by a prefix-filtering similarity join.

A text's n-grams are sorted rarest first.  Two similar sets must share one of their
first few, so only these are joined.  Length, position and suffix bounds drop most
candidates, outlines of the sets most others, and each pair left is compared once on
its full sets.

Equal sets are one from the start.  Of all sets that share an n-gram, the one with
the fewest rarer n-grams is the pivot; the others are compared with it first.  What
that connects needs no further comparison, so a large group of near copies costs as
many pairs as it has members.  Only sets still apart from their pivot's group are
then compared with everything they can be similar to, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .staging import ROW, KeyFilter, numbered, read_documents, stage, without_rows
from .wordbytes import chain, mix, slices, utf8, word_hashes

#: Words in an n-gram, and the least similarity in percent.
WORDS, PERCENT = 4, 85
#: Counters of the frequency table.  N-grams share them, which only blurs the order.
COUNTERS, SEGMENT = 1 << 22, 1 << 12


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted n-gram hashes of each text; a shorter text is one n-gram, an empty one has none."""
    hashes, first = word_hashes(*utf8(texts))
    grams = hashes
    for k in range(1, words):
        if len(hashes) > k:
            grams = chain(grams[:-1], hashes[k:])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(grams[a : b - words + 1]))
        else:
            whole = hashes[a : min(a + 1, b)]
            for k in range(a + 1, b):
                whole = chain(whole, hashes[k : k + 1])
            out.append(mix(whole + np.uint64(b - a)))
    return out


def _set_key(grams: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(mix(np.array([mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def outline(grams: np.ndarray) -> bytes:
    """How many of a set's hashes lie in each of 2, 4, 8 ... equal ranges, some four to eight in a range."""
    bits = max(0, len(grams).bit_length() - 3)
    place = grams >> np.uint64(64 - bits) if bits else np.zeros(len(grams), dtype=np.uint64)
    counts = np.bincount(place.astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes()


def most_shared(x: bytes, y: bytes, n_x: int, n_y: int) -> int:
    """The most hashes that two sets of ``n_x`` and ``n_y`` can share by their outlines."""
    sides = []
    for data, n in ((x, n_x), (y, n_y)):
        ranges = 1 << max(0, n.bit_length() - 3)
        sides.append(np.frombuffer(data, dtype=np.uint8 if len(data) == ranges else np.uint32).astype(np.int64))
    ranges = min(map(len, sides))
    a, b = (s.reshape(ranges, -1).sum(axis=1) for s in sides)
    return int(np.minimum(a, b).sum())


def _frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How common the n-grams of each counter are, over all texts, on a rough logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for rows in slices(batch):
                grams = np.concatenate(shingle_sets(rows.column("text"), words))
                np.add.at(total, (grams % COUNTERS).astype(np.int64), 1)
        # A task's counts are small; those that aren't are common enough at 255.
        parts = [p.tobytes() for p in np.minimum(total, 255).astype(np.uint8).reshape(-1, SEGMENT)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array(parts)], ["segment", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch.column("segment").to_pylist(), batch.column("counts").to_pylist()):
                sums[segment] = sums.get(segment, 0) + np.frombuffer(counts, dtype=np.uint8).astype(np.float64)
        levels = [np.minimum(8 * np.log2(1 + s), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(levels, pa.binary())], ["segment", "counts"])

    schema = "segment long, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition("segment").mapInArrow(add, schema).collect()
    return np.frombuffer(b"".join(r["counts"] for r in sorted(rows)) or bytes(COUNTERS), dtype=np.uint8)


class _Prefixes:
    """The joined n-grams of each text: ``gram, key, n, at, low``, or ``gram`` alone unless some are ``wanted``.

    ``at`` counts the set's rarer n-grams, ``low`` those from here on whose hash is
    in the lower half of all hashes.  Equal sets of one task appear once.
    """

    def __init__(self, levels: np.ndarray, words: int, percent: int, wanted: KeyFilter | None = None):
        self.levels, self.words, self.percent, self.wanted = levels, words, percent, wanted
        self.columns = ["gram", "key", "n", "at", "low"][: 5 if wanted else 1]
        self.schema = ", ".join(f"{c} long" for c in self.columns)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for rows in slices(batch):
                found = []
                for grams in shingle_sets(rows.column("text"), self.words):
                    key = _set_key(grams)
                    if not len(grams) or key in seen:
                        continue
                    seen.add(key)
                    n = len(grams)
                    order = np.lexsort((grams, self.levels[(grams % COUNTERS).astype(np.int64)]))
                    size = n + self.percent * n // -100 + 1
                    low = np.cumsum((grams[order] >> np.uint64(63) == 0)[::-1])[::-1][:size]
                    head = grams[order[:size]].view(np.int64)
                    found.append(np.array([head, np.full(size, key), np.full(size, n), np.arange(size), low]))
                if found:
                    columns = np.concatenate(found, axis=1)
                    if self.wanted:
                        columns = columns[:, self.wanted.may_hold(columns[0])]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns[: len(self.columns)]], self.columns)


def _may_link(left: str, right: str, percent: int) -> Column:
    """Length, positional and suffix bound on what two sets can share if this n-gram is their first common one.

    All sets are sorted alike, so nothing before the first common n-gram is shared;
    a pair that is similar enough passes at that one at least.
    """
    a, b = ({c: F.col(f"{side}{c}") for c in ("n", "at", "low")} for side in (left, right))
    high = lambda x: x["n"] - x["at"] - x["low"]
    most = F.least(a["low"], b["low"]) + F.least(high(a), high(b))
    return (100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])) & (
        (100 + percent) * most >= percent * (a["n"] + b["n"])
    )


def _full_sets(texts: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """``key, grams`` of the texts whose set is among ``keys`` (and of a few others)."""
    wanted = KeyFilter(keys, "key", bits=1 << 26)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for rows in slices(batch):
                sets = {_set_key(s): s for s in shingle_sets(rows.column("text"), words) if len(s)}
                keys = np.array([k for k in sets if k not in seen], dtype=np.int64)
                keys = keys[wanted.may_hold(keys)]
                seen.update(keys.tolist())
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([sets[k].tobytes() for k in keys.tolist()], pa.binary())], ["key", "grams"])

    return stage(texts.select("text").mapInArrow(fetch, "key long, grams binary"), "sets")


def _likely(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose outlines show that they are not similar enough."""
    sets = members.where("key IS NOT NULL").select("key", "n_shingles", "outline").dropDuplicates(["key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(*(batch.column(c).to_pylist() for c in ("x", "y", "n_x", "n_y")))
            held = [(100 + percent) * most_shared(x, y, n, m) >= percent * (n + m) for x, y, n, m in sides]
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    both = pairs.join(sets.toDF("a", "n_x", "x"), "a").join(sets.toDF("b", "n_y", "y"), "b")
    return both.select("a", "b", "x", "y", "n_x", "n_y").mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``: set keys) whose full sets are similar enough."""
    pairs = stage(_likely(pairs.distinct(), members, percent), "pairs")
    sets = _full_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("key")), words)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                shared = int((x[at] == y).sum())
                held.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    # Copies in other tasks repeat a set, and so a link; links are made distinct later.
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    A text's set holds its distinct runs of ``words`` words (a shorter text is one
    run); two texts are linked when their sets' intersection is at least ``percent``
    per cent of the union.  ``component_id`` is the smallest ``doc_id`` that can be
    reached over links.  A null text or one without words is linked with nothing.
    Rows that repeat a ``doc_id`` count as documents of their own.
    """
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                sets = shingle_sets(rows.column("text"), words)
                keys = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
                outlines = pa.array([outline(s) if len(s) else None for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), keys, outlines],
                    ["doc_id", "n_shingles", "key", "outline"],
                )

    members = stage(texts.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, key long, outline binary"), "members")
    levels = _frequency_levels(texts, words)

    heads = _Prefixes(levels, words, percent)
    repeated = texts.select("text").mapInArrow(heads, heads.schema).groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1")
    heads = _Prefixes(levels, words, percent, KeyFilter(repeated, "gram", bits=1 << 26))
    shared = stage(texts.select("text").mapInArrow(heads, heads.schema).distinct(), "shared")
    # Every shared n-gram with its pivot.  Ties in position go by key.
    first = F.col("at") * (1 << 40) + F.col("key").bitwiseAND((1 << 40) - 1)
    pivots = stage(
        shared.groupBy("gram")
        .agg(F.count("*").alias("sets"), *[F.min_by(c, first).alias(f"pivot_{c}") for c in ("key", "n", "at", "low")])
        .where("sets > 1"),
        "pivots",
    )
    # Most n-grams are shared by two sets only, by chance: all there is to do is to compare these.
    near_pivot = (F.col("key") != F.col("pivot_key")) & _may_link("", "pivot_", percent)
    lists = stage(shared.join(pivots, "gram").where((F.col("sets") > 2) | near_pivot), "lists")

    to_pivot = lists.where(near_pivot)
    links = stage(_verified(to_pivot.selectExpr("key AS a", "pivot_key AS b"), texts, members, words, percent), "pivot-links")
    groups = components(links)

    group_of = lambda side: groups.toDF(side, f"{side}_group")
    grouped = stage(
        lists.where("sets > 2").join(group_of("key"), "key", "left").join(group_of("pivot_key"), "pivot_key", "left")
        .selectExpr(
            "gram", "key", "n", "at", "low", "coalesce(key_group, key) AS grp",
            "coalesce(key_group, key) <> coalesce(pivot_key_group, pivot_key) AS apart",
        ),
        "grouped",
    )
    apart = grouped.where("apart").select("gram", *[F.col(c).alias(f"apart_{c}") for c in ("key", "n", "at", "low", "grp")])
    others = (
        grouped.join(apart, "gram")
        .where("grp <> apart_grp AND (NOT apart OR key < apart_key)")
        .where(_may_link("", "apart_", percent))
        .select(F.least("key", "apart_key").alias("a"), F.greatest("key", "apart_key").alias("b"))
    )
    # What these links join are the groups found so far.
    more = _verified(others, texts, members, words, percent).join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    merged = components(more.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")))

    grouped = members.join(group_of("key"), "key", "left").withColumn("label", F.coalesce("key_group", "key"))
    labelled = stage(
        grouped.join(merged.toDF("label", "merged"), "label", "left").select("doc_id", "n_shingles", F.coalesce("merged", "label").alias("label")),
        "labelled",
    )
    smallest = stage(
        labelled.where("label IS NOT NULL").groupBy(F.col("label").alias("of")).agg(F.min("doc_id").alias("least"), F.count("*").alias("size")).where("size > 1"),
        "groups",
    )
    # Texts without words have no label; their ids spread them over the join's tasks.
    label = F.coalesce("label", F.xxhash64("doc_id"))
    found = labelled.join(smallest, (label == F.col("of")) & F.col("label").isNotNull(), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), F.coalesce("size", F.lit(1)).alias("group_size"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first row of each group of near copies, whatever ids the rows have."""
    rows = numbered(docs)
    groups = near_groups(rows.select(F.col(ROW).alias("doc_id"), "text"), words, percent)
    return without_rows(rows, groups.where("doc_id <> component_id").select("doc_id"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy group of every document: runs of four words, at least 85 per cent shared."""
    return near_groups(read_documents(spark, base_dir))
