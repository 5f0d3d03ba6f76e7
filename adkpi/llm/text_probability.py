"""Probability of texts under an n-gram model, read off a weighted backoff automaton.

Each n-gram counted in the learning texts is a state, left by an arc for every word
seen after it; a failure arc leads to the state of the next shorter n-gram.  A text's
score adds up the log-probabilities of the arcs it takes.  The words before a place
tell the state there, so all places of many texts are traversed at the same time.

The model grows with the corpus, so no task ever holds all of it.  Texts are dealt
into blocks.  A block asks for the counts of the n-grams it contains, by hash range;
each range adds up what all blocks have learnt and answers.  Only these totals tell
which n-grams occur once in the whole corpus, so the number of words seen once after
a state is added up in a second turn of the same kind.  The block then builds the
part of the automaton that its own texts can reach.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import learns, read_documents, stage
from .wordbytes import chain, slices, utf8, word_hashes

#: Longest n-grams counted.
ORDER = 3
#: Text bytes in a block, and n-grams in a hash range, on average.
BLOCK_BYTES, RANGE_GRAMS = 5_000_000, 1_000_000
#: Each hash range tells its n-grams apart by so many further bits of the hash.  Words, whose
#: counts are reported, keep all bits.
KEY_BITS = 40
#: Bits of a key that are sent as they are; the others as steps from one key to the next.
LOW_BITS = 24
#: Added to the new and to all words after a state when its failure weight is estimated.
NEW_PRIOR, SEEN_PRIOR = 2.0, 0.25
MODULUS, HELD_OUT = 5, 1

_END = np.uint64(0x9AE16A3B2F90404F)


class Block:
    """The n-grams of a block of texts: for each order the distinct ones, sorted, and where each occurs."""

    def __init__(self, table: pa.Table, order: int):
        hashes, lengths = [], []
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for rows in slices(batch):
                own, first = word_hashes(*utf8(rows.column("text")))
                ends = first[1:] + np.arange(len(rows))
                tokens = np.full(len(own) + len(rows), _END)
                inner = np.ones(len(tokens), dtype=bool)
                inner[ends] = False
                tokens[inner] = own
                hashes.append(tokens)
                lengths.append(np.diff(first) + 1)
        tokens, lengths = np.concatenate(hashes), np.concatenate(lengths)
        self.first = np.append(0, np.cumsum(lengths))
        place = np.arange(len(tokens)) - np.repeat(self.first[:-1], lengths)
        self.learn = np.repeat(table.column("learn").to_numpy(), lengths)
        #: By order: distinct hashes, their learnt occurrences, and by token the n-gram that ends there (or -1).
        self.grams, self.learnt, self.ending = [], [], []
        gram = tokens
        for n in range(1, order + 1):
            if n > 1:
                gram = np.append(gram[:1], chain(gram[:-1], tokens[1:]))
            whole = place >= n - 1
            found, which = np.unique(gram[whole], return_inverse=True)
            self.grams.append(found)
            self.learnt.append(np.bincount(which[self.learn[whole]], minlength=len(found)))
            self.ending.append(np.full(len(tokens), -1))
            self.ending[-1][whole] = which

    def once(self, totals: list[np.ndarray]) -> list[np.ndarray]:
        """By order below the last: how many words follow each n-gram once in this block and in no other.

        ``totals`` are the occurrences of the block's n-grams in all blocks.
        """
        out = []
        for n in range(1, len(totals)):
            longer, shorter = self.ending[n][1:], self.ending[n - 1][:-1]
            once = (longer >= 0) & self.learn[1:]
            once[once] = totals[n][longer[once]] == 1
            out.append(np.bincount(shorter[once], minlength=len(self.grams[n - 1])))
        return out

    def ranges(self, order: int, bits: int) -> np.ndarray:
        """Where each hash range begins among the distinct n-grams (one more entry: the end)."""
        if not bits:
            return np.array([0, len(self.grams[order])])
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        return np.concatenate([[0], np.searchsorted(self.grams[order], edges), [len(self.grams[order])]])

    def asks(self, number: int, counts: list[np.ndarray], bits: int) -> pa.Table:
        """A row for each hash range: its n-grams in this block and what the block adds to their counts."""
        rows = []
        for n, own in enumerate(counts):
            # Without the bits that all n-grams of a range share; still ascending within each.
            keys = self.grams[n] << np.uint64(bits) >> np.uint64(max(bits, 64 - KEY_BITS) if n else bits)
            low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : LOW_BITS // 8]
            high = (keys >> np.uint64(LOW_BITS)).astype(np.int64)
            edges = self.ranges(n, bits).tolist()
            rows += [
                (number, n, k, low[a:b].tobytes(), _pack(np.diff(high[a:b], prepend=0)), _pack(own[a:b]))
                for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a
            ]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["block", "size", "range", "low", "steps", "counts"])

    def answers(self, counted: pa.Table, kind: str, orders: int, bits: int) -> list[np.ndarray]:
        """The total counts of this block's n-grams, put together from the ranges' answers."""
        got = {(r["size"], r["range"]): r["counts"] for r in counted.to_pylist() if r["kind"] == kind}
        out = []
        for n in range(orders):
            sizes = np.diff(self.ranges(n, bits)).tolist()
            parts = [_unpack(got[n, k], size) for k, size in enumerate(sizes) if size]
            out.append(np.concatenate(parts or [np.zeros(0, dtype=np.int64)]))
        return out


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in the fewest bytes each that hold the largest, compressed: most of them are small."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15, 9, zlib.Z_HUFFMAN_ONLY)
    return deflate.compress(numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()) + deflate.flush()


def _unpack(data: bytes, n: int) -> np.ndarray:
    plain = zlib.decompress(data, -15)
    return np.frombuffer(plain, dtype=f"u{len(plain) // n}" if n else np.uint8).astype(np.int64)


def _add_up(table: pa.Table) -> pa.Table:
    """Total counts of one hash range's n-grams, for every block that asked."""
    low = table.column("low").to_pylist()
    n = [len(x) // (LOW_BITS // 8) for x in low]
    keys = np.zeros((sum(n), 8), dtype=np.uint8)
    keys[:, : LOW_BITS // 8] = np.frombuffer(b"".join(low), dtype=np.uint8).reshape(-1, LOW_BITS // 8)
    keys = keys.view("<u8").ravel()
    high = np.concatenate([np.cumsum(_unpack(x, k)) for x, k in zip(table.column("steps").to_pylist(), n)])
    keys |= high.astype(np.uint64) << np.uint64(LOW_BITS)
    found, which = np.unique(keys, return_inverse=True)
    edges = np.append(0, np.cumsum(n))
    own = np.concatenate([_unpack(x, k) for x, k in zip(table.column("counts").to_pylist(), n)])
    totals = np.bincount(which, weights=own, minlength=len(found)).astype(np.int64)
    counts = pa.array([_pack(totals[which[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary())
    # What the range holds in all is told once, in its first row.
    types, tokens = ([x] + [0] * (len(n) - 1) for x in (int((totals > 0).sum()), int(totals.sum())))
    kept = {c: table.column(c) for c in ("block", "size", "range")}
    return pa.table(kept | {"counts": counts, "types": pa.array(types), "tokens": pa.array(tokens)})


class Automaton:
    """The states and arcs that a block's texts can reach.

    A state is an n-gram that was learnt, or the empty one, with an arc for every
    word.  The probability of a word after a state mixes its share of the words
    learnt there with its probability after the next shorter state.  The latter's
    weight, on the failure arc, is the estimated share of words new to the state.
    An arc is known by the n-gram that its state and word make together.
    """

    def __init__(self, block: Block, counts: list[np.ndarray], once: list[np.ndarray], base: np.ndarray):
        self.block = block
        #: By order: whether an n-gram was learnt, so that it is a state and an arc leads to it.
        self.known = [c > 0 for c in counts]
        #: Log-probability of the arc of each n-gram; the empty state has one for every word.
        self.logs = [np.log10(base)]
        #: By order of the state: log-weight of its failure arc.
        self.weights = []
        probability = base
        for n in range(1, len(counts)):
            share = (once[n - 1] + NEW_PRIOR) / (counts[n - 1] + NEW_PRIOR + SEEN_PRIOR)
            self.weights.append(np.log10(share))
            # One occurrence of each n-gram shows its beginning and its ending.
            at = np.zeros(len(counts[n]), dtype=np.int64)
            there = np.flatnonzero(block.ending[n] >= 0)
            at[block.ending[n][there]] = there
            before, ending = block.ending[n - 1][at - 1], block.ending[n - 1][at]
            new = np.where(self.known[n - 1][before], share[before], 1.0)
            probability = (1 - new) * counts[n] / np.maximum(counts[n - 1][before], 1) + new * probability[ending]
            self.logs.append(np.log10(probability))

    def scores(self) -> np.ndarray:
        """Log-probability of every token: of the failure arcs on its way and the arc it takes."""
        total = np.zeros(self.block.first[-1])
        waiting = np.arange(len(total))
        for n in range(len(self.logs) - 1, 0, -1):
            gram = self.block.ending[n][waiting]
            arc = (gram >= 0) & self.known[n][gram] if len(self.known[n]) else np.zeros(len(gram), dtype=bool)
            total[waiting[arc]] += self.logs[n][gram[arc]]
            # The others leave by the failure arc, if the words before them are a state of this length.
            failing = waiting[~arc & (gram >= 0)]
            state = self.block.ending[n - 1][failing - 1]
            left = self.known[n - 1][state]
            total[failing[left]] += self.weights[n - 1][state[left]]
            waiting = waiting[~arc]
        total[waiting] += self.logs[0][self.block.ending[0][waiting]]
        return total


def text_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every text of ``docs`` (``doc_id, text, learn``), learning from those marked ``learn``.

    Words are lower-cased; each text ends with one further token.  A null text is
    empty.  Rows are scored one by one, repeated ones too.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score``: the
    numbers of tokens, of those learnt and of all learnt from, and the text's log10
    probability under single words alone and under the model.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    blocks = size // BLOCK_BYTES + 1
    bits = max(0, math.ceil(math.log2(max(size, 1) / 6 / RANGE_GRAMS)))
    dealt = docs.select("doc_id", "text", "learn", F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(blocks)).alias("block"))

    asked = "block long, size long, range long, low binary, steps binary, counts binary"
    added = "block long, size long, range long, counts binary, types long, tokens long"

    def ask(table: pa.Table) -> pa.Table:
        block = Block(table, order)
        return block.asks(table.column("block")[0].as_py(), block.learnt, bits)

    def ask_once(table: pa.Table, counted: pa.Table) -> pa.Table:
        block = Block(table, order)
        return block.asks(table.column("block")[0].as_py(), block.once(block.answers(counted, "learnt", order, bits)), bits)

    answers = stage(
        dealt.groupBy("block").applyInArrow(ask, asked).groupBy("size", "range").applyInArrow(_add_up, added)
        .withColumn("kind", F.lit("learnt")),
        "ngram-counts",
    )
    total = answers.where("size = 0").agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).first()
    types, tokens = total["types"] or 0, total["tokens"] or 0
    id_type = docs.schema["doc_id"].dataType.simpleString()
    if order > 1:
        once = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ask_once, asked)
        answers = answers.unionByName(once.groupBy("size", "range").applyInArrow(_add_up, added).withColumn("kind", F.lit("once")))

    def score(table: pa.Table, counted: pa.Table) -> pa.Table:
        block = Block(table, order)
        counts, once = block.answers(counted, "learnt", order, bits), block.answers(counted, "once", order - 1, bits)
        base = (counts[0] + 0.5) / (tokens + 0.5 * (types + 1))
        words, first = block.ending[0], block.first
        add = lambda x: np.add.reduceat(x, first[:-1])
        scores = add(Automaton(block, counts, once, base).scores())
        return pa.table(
            [
                table.column("doc_id"), table.column("learn"), pa.array(np.diff(first)), pa.array(add((counts[0] > 0).astype(np.int64)[words])),
                pa.array(np.full(len(table), tokens)), pa.array(add(np.log10(base)[words])), pa.array(scores),
            ],
            ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def text_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents, by a model that a fifth of them had no part in."""
    docs = read_documents(spark, base_dir).withColumn("learn", learns(MODULUS, HELD_OUT))
    scored = text_scores(docs)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), *scored.columns[2:])
