"""Find personal data with fixed patterns and a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers in their
usual forms.  The random field then judges the other words that hold a digit or an
``@``.  Neighbouring words share a potential, and so do distant words that repeat
or resemble each other; messages passed along both kinds of links make their labels
agree, so a number found once is also found where it is written another way.  What a
word's digits rule out (a card number with a wrong checksum, a phone number with
too few digits) no message can bring back.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import read_documents
from .wordbytes import slices, utf8

KINDS = ("email", "ip", "card", "phone")
#: Texts that the field's potentials are learnt from.
SAMPLE_TEXTS = 4000
FEATURE_BUCKETS = 1 << 12
#: A word is added if the messages leave it at least this likely to be personal data.
LEAST_BELIEF = 0.6
ROUNDS, DAMPING = 12, 0.3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    odd = [int(d) for d in digits[-1::-2]]
    even = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(odd) + sum(even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From each ``@``, back over the name and on over the domain; every character is seen once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if name else None
        if found:
            yield 0, at - name, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual forms, by kind, then by start."""
    spans = list(_emails(text))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    return spans


class Words:
    """The words of a text that can be personal data, with features, labels of the patterns and links."""

    def __init__(self, text: str, spans: list[Span]):
        every = [m.span() for m in _WORD.finditer(text)]
        held = [i for i, (a, b) in enumerate(every) if re.search(r"[0-9@]", text[a:b])]
        self.spans, self.labels, self.features, self.possible = [], [], [], []
        self.near, self.far, last = [], [], {}
        ordered, k = sorted((a, b, kind) for kind, a, b in spans), 0
        reach = np.maximum.accumulate([b for _, b, _ in ordered]) if ordered else []
        for node, i in enumerate(held):
            a, b = every[i]
            word = text[a:b]
            left = len(word) - len(word.lstrip(".,;:!?\"'()[]<>"))
            right = len(word.rstrip(".,;:!?\"'()[]<>"))
            self.spans.append((a + left, a + max(right, left)))
            while k < len(ordered) and reach[k] <= a:
                k += 1
            over = next((kind for s, e, kind in ordered[k : k + len(KINDS)] if s < b and e > a), None)
            self.labels.append(0 if over is None else over + 1)
            self.features.append(self._describe(word, text[slice(*every[i - 1])] if i else ""))
            self.possible.append(self._possible(word))
            if node and held[node - 1] == i - 1:
                self.near.append((node - 1, node))
            for key in self._keys(word[left:right]):
                if key in last:
                    self.far.append((last[key], node))
                last[key] = node

    @staticmethod
    def _describe(word: str, before: str) -> list[int]:
        shape = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", word))
        short = re.sub(r"(.)\1+", r"\1", shape)
        facts = (f"w{short}", f"d{min(shape.count('9'), 20)}", f"p{before[-12:].lower()}", f"s{word.count('.')}", f"@{'@' in word}")
        return [zlib.crc32(f.encode()) % FEATURE_BUCKETS for f in facts]

    @staticmethod
    def _possible(word: str) -> list[bool]:
        """Which labels (none, then ``KINDS``) the word's digits leave open."""
        groups = re.findall(r"[0-9]+", word)
        digits = "".join(groups)
        address = len(groups) == 4 and all(len(g.lstrip("0")) < 4 and int(g) < 256 for g in groups)
        return [True, True, address, 13 <= len(digits) <= 19 and _luhn(digits), 9 <= len(digits) <= 15]

    @staticmethod
    def _keys(word: str) -> set[str]:
        """What a word has in common with other ways to write the same: its last digits, its name part."""
        digits = re.sub(r"[^0-9]", "", word)
        name = re.sub(r"[\W_]", "", word.split("@")[0]).lower()
        return {k for k in (f"d{digits[-7:]}" if len(digits) >= 7 else "", f"n{name}" if len(name) >= 5 else "") if k}


class SkipChainField:
    """Potentials of labels alone, of neighbours and of similar words."""

    def __init__(self, single: np.ndarray, near: np.ndarray, far: np.ndarray):
        self.single, self.near, self.far = single, near, far

    @classmethod
    def learn(cls, texts: list[Words]) -> SkipChainField:
        """Fit each potential on its own, with the patterns' finds as labels."""
        n = len(KINDS) + 1
        x = np.array([f for t in texts for f in t.features], dtype=np.int64).reshape(-1, 5)
        y = np.array([v for t in texts for v in t.labels], dtype=np.int64)
        single, seen = np.zeros((FEATURE_BUCKETS, n)), np.full((FEATURE_BUCKETS, n), 1e-6)
        truth = np.eye(n)[y]
        for _ in range(200 if len(y) else 0):
            logits = single[x].sum(axis=1)
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = p / p.sum(axis=1, keepdims=True) - truth
            slope = 1e-3 * single
            for column in x.T:
                np.add.at(slope, column, error / len(y))
            seen += slope**2
            single -= 0.3 * slope / np.sqrt(seen)

        def agreement(links: str) -> np.ndarray:
            pairs = np.full((n, n), 0.5) + np.eye(n)
            for t in texts:
                for a, b in getattr(t, links):
                    pairs[t.labels[a], t.labels[b]] += 1
            pairs /= pairs.sum()
            return np.log(pairs / pairs.sum(axis=1, keepdims=True) / pairs.sum(axis=0, keepdims=True))

        far = agreement("far")
        return cls(single, agreement("near"), (far + far.T) / 2)

    def beliefs(self, words: Words) -> np.ndarray:
        """Each word's label probabilities after message passing; the patterns' finds are certain."""
        n = len(KINDS) + 1
        own = self.single[np.array(words.features)].sum(axis=1)
        own = np.where(words.possible, own, -30.0)
        own -= np.logaddexp.reduce(own, axis=1, keepdims=True)
        labels = np.array(words.labels)
        own[labels > 0] = np.where(np.eye(n)[labels[labels > 0]] > 0, 0.0, -30.0)
        links = [(a, b, self.near) for a, b in words.near] + [(a, b, self.far) for a, b in words.far]
        total = own
        if links:
            source = np.array([a for a, _, _ in links] + [b for _, b, _ in links])
            target = np.array([b for _, b, _ in links] + [a for a, _, _ in links])
            shared = np.array([p for _, _, p in links] + [p.T for _, _, p in links])
            back = np.roll(np.arange(len(source)), len(links))
            messages = np.zeros((len(source), n))
            for _ in range(ROUNDS):
                sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + shared, axis=1)
                sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
                messages = DAMPING * messages + (1 - DAMPING) * sent
                total = own.copy()
                np.add.at(total, target, messages)
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))

    def added(self, text: str, base: list[Span]) -> list[Span]:
        """Further spans that the field finds beside those of the patterns."""
        words = Words(text, base)
        if all(words.labels):
            return []
        beliefs = self.beliefs(words)
        best = beliefs[:, 1:].argmax(axis=1)
        return [
            (int(best[i]), *span)
            for i, span in enumerate(words.spans)
            if not words.labels[i] and span[0] < span[1] and beliefs[i, 1 + best[i]] >= LEAST_BELIEF
        ]


def _may_hold(texts: pa.Array) -> np.ndarray:
    """Whether a text has a digit or an ``@``; no other text has personal data."""
    data, at = utf8(texts)
    marks = np.append(0, np.cumsum(((data >= 48) & (data < 58)) | (data == 64)))
    return marks[at[1:]] > marks[at[:-1]]


def learn_field(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> SkipChainField:
    """Learn the potentials from at most about ``texts`` of the documents that can hold personal data."""

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield rows.filter(pa.array(_may_hold(rows.column("text"))))

    schema = docs.select("doc_id", "text").schema
    count = docs.select("doc_id", "text").mapInArrow(holders, schema).count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    sample = docs.where(draw < texts / max(count, 1)).select("doc_id", "text").mapInArrow(holders, schema)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted(t for batch in batches for t in batch.column("text").to_pylist())
        field = SkipChainField.learn([Words(t, pattern_spans(t)) for t in texts])
        parts = [field.single.ravel(), field.near.ravel(), field.far.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(range(3)), pa.array(parts, pa.list_(pa.float64()))], ["part", "x"])

    n = len(KINDS) + 1
    learnt = sample.repartition(1).mapInArrow(train, "part long, x array<double>").collect()
    return SkipChainField(*[np.array(r["x"]).reshape(-1, n) for r in sorted(learnt)])


def find_spans(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``doc_id, base, added`` of every document: arrays of ``kind, start, end`` in code points, ends exclusive.

    Both are ordered by kind as listed in ``KINDS``, then by start.  A null text is empty.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def named(found: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(found)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                texts, found = rows.column("text"), defaultdict(lambda: ([], []))
                for i in np.flatnonzero(_may_hold(texts)).tolist():
                    text = texts[i].as_py()
                    base = pattern_spans(text)
                    found[i] = named(base), named(field.added(text, base))
                base, added = zip(*(found[i] for i in range(len(rows))))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(base, spans), pa.array(added, spans)], ["doc_id", "base", "added"])

    kind = "array<struct<kind: string, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, base {kind}, added {kind}")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of the patterns' finds, and all spans as text."""
    docs = read_documents(spark, base_dir)
    found = find_spans(docs, learn_field(docs))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(kind: str, spans: Column) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    # Spans of each kind in turn, the patterns' and the field's by start.
    both = F.concat(*[F.array_sort(of(k, F.concat("base", "added"))) for k in KINDS])
    return found.select(
        "doc_id",
        *[F.size(of(k, F.col("base"))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(both).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
