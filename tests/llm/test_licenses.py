import random
import re

import pytest

from adkpi.llm import licenses
from adkpi.llm.license_texts import PHRASES, TEMPLATES

from .rows import ODD, SCHEMA, frame, lower, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(lower(text or ""))


def test_phrases_match_a_search_of_all_places(spark):
    texts = ["MIT License, mit-license; the\nApache  LICENSE", "mit", "license", "smit license mité license general public license",
             "a general public\x00license gnu general public apache license mit mit license"]
    rows = ODD + list(enumerate(texts, 20))
    expected = []
    for i, text in rows:
        own = words(text)
        hits = [(p, p + n - 1, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())]
                for p in range(len(own)) if own[p : p + n] == phrase.split()]
        expected.append((str(i), len(own), sorted(hits)))
    got = licenses.license_spans(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_words, sorted(map(tuple, r.phrases))) for r in got) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_equal_a_search_of_all_runs(seed):
    rng = random.Random(seed)
    texts = [[rng.choice("abc") for _ in range(rng.randint(1, 14))] for _ in range(4)]
    automaton = licenses.LicenseAutomaton([("x", " ".join(t)) for t in texts], {"a b": "ab"})
    code = {w: int(automaton.codes(licenses._words([w])[0])[0]) for w in "abc"}
    held = lambda run: [(n, p + len(run) - 1) for n, t in enumerate(texts) for p in range(len(t) - len(run) + 1) if t[p : p + len(run)] == run]
    document = [rng.choice("abc") for _ in range(60)]
    longest = [max(n for n in range(i + 1) if n == 0 or held(document[i - n : i])) for i in range(61)]
    maximal = [(i, n) for i, n in enumerate(longest) if n >= licenses.LONG_MATCH and (i == 60 or longest[i + 1] <= n)]
    _, matches = automaton.read([code[w] for w in document], 0)
    assert [(end, n) for end, n, _ in matches] == maximal
    for end, n, state in matches:
        assert automaton.ends[state] == held(document[end - n : end])


def test_changed_and_embedded_licenses_are_covered(spark):
    mit = next(text for label, text in TEMPLATES if label == "mit" and len(text) > 500)
    own = words(mit)
    changed = own[:40] + ["acme"] + own[41:90] + ["new", "words", "here"] + own[95:]
    rows = [(1, prose(1, 50) + " " + " ".join(changed) + " " + prose(2, 50)), (2, " ".join(own[:60])), (3, "Licensed under CC BY-NC 4.0."),
            (4, "the software is free of charge and you may use this file as a copy of the work")]
    got = {r.doc_id: r.spans for r in licenses.license_spans(frame(spark, rows)).collect()}
    (span,) = got[1]
    assert (span.label, span.first_word, span.last_word) == ("mit", 50, 50 + len(changed) - 1) and 0.9 < span.covered < 1
    assert got[2] == [] and got[4] == [] and [s.label for s in got[3]] == ["cc-by-nc"]


def test_no_documents(spark):
    assert licenses.license_spans(spark.createDataFrame([], SCHEMA)).count() == 0
