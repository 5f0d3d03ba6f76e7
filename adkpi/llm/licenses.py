"""Find licence texts in documents with a generalised suffix automaton of licence wordings.

The automaton knows every run of words that occurs in any template.  Reading a
document word by word, it always tells the longest run ending there that some
template holds: the matching statistics.  Long matches are chained, in the order of
both texts, into spans that cover a template, so that notices with filled-in names,
left-out sentences or small changes are still found.  Set phrases are found on the
way: the state reached tells which of them end there.

Each task builds the small automaton once and streams its documents through it;
nothing is shuffled.  Most words of a document occur in no template next to their
neighbour; whole columns of words are sieved for such pairs before single words
are followed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .license_texts import PHRASES, TEMPLATES
from .staging import read_documents
from .wordbytes import RangeHasher, slices, utf8, word_ranges

#: Words of a template that must stand together to count as a long match.
LONG_MATCH = 4
#: Other words allowed between two matches of a span, in the document and in the template.
GAP = 30
#: Share of a template that a span must cover.
COVERED = 0.6

#: Words are made of ASCII letters and digits and of all other characters beyond ASCII.
BETWEEN_WORDS = np.ones(256, dtype=bool)
BETWEEN_WORDS[0x80:] = False
BETWEEN_WORDS[[c for c in range(128) if chr(c).isalnum()]] = False


class Span(NamedTuple):
    """Words ``first`` to ``last`` of a document that match ``matched`` words of a template of ``label``."""

    label: str
    first: int
    last: int
    matched: int
    covered: float


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the first word of each text (one more entry: the count)."""
    data, at = utf8(pa.array(texts, pa.string()))
    begins, ends, first = word_ranges(data, at, BETWEEN_WORDS)
    return RangeHasher(data, fold_case=True)(begins, ends), first


class LicenseAutomaton:
    """Every run of words of the templates and phrases, as states joined by words."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES):
        self.labels = [label for label, _ in templates]
        hashes, first = _words([text for _, text in templates] + list(phrases))
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        texts = [codes[a:b].tolist() for a, b in zip(first, first[1:])]
        self.sizes = [len(text) for text in texts]
        self.pairs = np.zeros((len(self.vocabulary) + 1,) * 2, dtype=bool)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set[tuple[int, int]]] = defaultdict(set)
        finals = []
        for number, text in enumerate(texts):
            self.pairs[text[:-1], text[1:]] = True
            state = 0
            for place, word in enumerate(text):
                state = self._extend(state, word)
                if number < len(templates):
                    ends[state].add((number, place))
            finals.append(state)
        # What ends at a state also ends at those with shorter runs of the same words.
        longest_first = sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True)
        for state in longest_first:
            ends[self.link[state]] |= ends[state]
        self.ends = [sorted(ends[state]) for state in range(len(self.link))]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.link]
        for label, size, state in zip(phrases.values(), self.sizes[len(templates) :], finals[len(templates) :]):
            self.phrases[state].append((size, label))
        for state in reversed(longest_first):
            self.phrases[state] += self.phrases[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """The state of the text read so far, longer by ``word``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            same = self.length[known] == self.length[last] + 1
            self.link[new] = known if same else self._split(last, word, known)
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        shorter = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = shorter
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the templates; one beyond the last for other words."""
        place = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(place, len(self.vocabulary) - 1)] == hashes
        return np.where(known, place, len(self.vocabulary))

    def read(self, words: list[int], begin: int) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, int]]]:
        """Follow a run of words that begins at word ``begin`` of its document.

        Returns the phrases (first word, words, label) and the matches that cannot
        grow further (end in the document, words, state).
        """
        phrases, matches = [], []
        state = length = 0
        for at, word in enumerate(words, begin):
            before = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length <= before[1] and before[1] >= LONG_MATCH:
                matches.append((at, before[1], before[0]))
            phrases += [(at + 1 - size, size, label) for size, label in self.phrases[state] if size <= length]
        if length >= LONG_MATCH:
            matches.append((begin + len(words), length, state))
        return phrases, matches

    def spans(self, matches: list[tuple[int, int, int]]) -> list[Span]:
        """Chain a document's matches into the spans that cover a template best."""
        chains = defaultdict(list)  # by template: end in document and template, words matched, first word
        for end, length, state in matches:
            for template, place in self.ends[state]:
                best = (length, end - length)
                for other_end, other_place, matched, first in reversed(chains[template]):
                    if other_end < end - length - GAP - self.sizes[template]:
                        break
                    doc_gap, gap = end - length - other_end, place + 1 - length - other_place
                    if other_end < end and other_place < place + 1 and max(doc_gap, gap) <= GAP:
                        best = max(best, (matched + length + min(0, doc_gap, gap), first), key=lambda b: (b[0], -b[1]))
                chains[template].append((end, place + 1, *best))
        found = [
            Span(self.labels[template], first, end - 1, matched, matched / self.sizes[template])
            for template, ends in chains.items() for end, _, matched, first in ends
            if matched >= COVERED * self.sizes[template]
        ]
        return _apart(found)


def _apart(found: list[Span]) -> list[Span]:
    """The spans with most matched words among those of one licence that overlap, in order."""
    kept: list[Span] = []
    for label in {span.label for span in found}:
        taken: list[Span] = []
        for span in sorted((s for s in found if s.label == label), key=lambda s: (s.first, -s.matched)):
            if taken and span.first <= taken[-1].last:
                if span.matched > taken[-1].matched:
                    taken[-1] = span
            else:
                taken.append(span)
        kept += taken
    return sorted(kept, key=lambda s: (s.first, s.last, s.label))


PLACES = "array<struct<first_word:long,last_word:long,label:string>>"
SPANS = "array<struct<label:string,first_word:long,last_word:long,matched:long,covered:double>>"


def license_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, phrases, spans`` of every document.

    ``phrases`` are the places where a set phrase stands word by word, ``spans`` the
    passages that cover at least 60 % of a template.  ``A-Z`` count as ``a-z``;
    positions count words from 0.  A null or empty text has no words and empty
    lists.  Repeated rows are read one by one.  A text is handled as a whole: it
    takes about fifty times its size in memory.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenseAutomaton()
        for batch in batches:
            for rows in slices(batch):
                yield _scanned(automaton, rows)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_words long, phrases {PLACES}, spans {SPANS}")


def _scanned(automaton: LicenseAutomaton, rows: pa.RecordBatch) -> pa.RecordBatch:
    data, at = utf8(rows.column("text"))
    begins, ends, first = word_ranges(data, at, BETWEEN_WORDS)
    codes = automaton.codes(RangeHasher(data, fold_case=True)(begins, ends))
    joined = np.zeros(len(codes) + 1, dtype=bool)  # does a template hold this word after the one before it?
    joined[1:-1] = automaton.pairs[codes[:-1], codes[1:]]
    joined[first] = False
    edges = np.flatnonzero(joined[1:] != joined[:-1])
    phrases: list[list] = [[] for _ in range(len(rows))]
    matches: list[list] = [[] for _ in range(len(rows))]
    starts, stops = edges[::2], edges[1::2] + 1
    owners = np.searchsorted(first, starts, side="right") - 1
    for start, stop, row in zip(starts.tolist(), stops.tolist(), owners.tolist()):
        named, matched = automaton.read(codes[start:stop].tolist(), start - int(first[row]))
        phrases[row] += named
        matches[row] += matched
    lists = [
        pa.array([[{"first_word": a, "last_word": a + n - 1, "label": label} for a, n, label in found] for found in phrases], _PLACES),
        pa.array([
            [dict(zip(("label", "first_word", "last_word", "matched", "covered"), span)) for span in automaton.spans(found)] if found else []
            for found in matches
        ], _SPANS),
    ]
    return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(first)), *lists], ["doc_id", "n_words", "phrases", "spans"])


_PLACES = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string())]))
_SPANS = pa.list_(pa.struct([
    ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("matched", pa.int64()), ("covered", pa.float64()),
]))


def licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """What licences every document states: phrases counted and placed, labels of phrases and of spans.

    ``score`` is the largest share of a template that a span covers, and 1 where a phrase stands.
    """
    found = license_spans(read_documents(spark, base_dir))
    named, labels = F.col("phrases.label"), F.concat("phrases.label", "spans.label")

    def listed(names):
        return F.array_join(F.sort_array(F.array_distinct(names)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        listed(named).alias("base_labels"), listed(labels).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("spans.covered"), F.lit(0.0)))).alias("score"),
    )
