import math
from collections import Counter

import numpy as np
import pytest

from adkpi.llm import fingerprints, language, personal_data, quality, text_probability

from .rows import ODD, SCHEMA, WORD, frame, lower, prose


def in_language(seed, syllables, words=40):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(words))


def test_languages_of_texts_kept_apart(spark):
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "eu", "ng", "ö"], "cc": ["que", "é", "oi", "la"]}
    rows = [(k, in_language(k, s), name, "s", None, "k", 1) for n, (name, s) in enumerate(sounds.items()) for k in range(n * 100, n * 100 + 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit(docs.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in language.predictions(docs, model).collect()}
    apart = [r for r in rows if r[0] % 4 == 2]
    assert np.mean([got[r[0]].lang_pred == r[2] for r in apart]) > 0.95 and all(0 <= r.score <= 1 for r in got.values())
    assert model.languages == ["aa", "bb", "cc"]
    odd = {(r.doc_id, r.lang_pred) for r in language.predictions(frame(spark, ODD), model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (8, "und")} <= odd and (4, "und") not in odd


def test_language_without_labels(spark):
    docs = frame(spark, [(4, "some text"), (8, None)]).drop("lang").selectExpr("*", "CAST(NULL AS string) AS lang")
    assert {r.lang_pred for r in language.predictions(docs, language.fit(docs)).collect()} == {"und"}
    assert language.known_language(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_of_texts_kept_apart(spark):
    """Made-up junk (shouting, or one word over and over) among prose."""
    def text(k):
        if k % 4:
            return prose(k, 60).capitalize() + "."
        return f"W{k} " * 50 if k % 8 else " ".join(w.upper() + "!!" for w in prose(k, 40).split())

    docs = frame(spark, [(k, text(k)) for k in range(400)])
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400, 2)] + [(1, None)], "doc_id long, quality int")
    weights = quality.fit(docs.where("doc_id % 5 > 0"), labels.where("doc_id % 5 > 0"))
    got = quality.scores(docs, weights).where("doc_id % 5 = 0").collect()
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in got]) > 0.95
    assert quality.scores(frame(spark, ODD), weights).where("score BETWEEN 0 AND 1").count() == len(ODD)


@pytest.mark.parametrize("share", [0.2, 0.5, 0.8])
def test_share_of_good_texts_needs_no_bad_ones(share):
    rng = np.random.default_rng(3)
    draw = lambda n, good: np.hstack([rng.normal(2.0 * good, 1, (n, 4)), np.ones((n, 1))])
    mixed = rng.permutation(np.vstack([draw(int(4000 * share), 1), draw(int(4000 * (1 - share)), 0)]))
    assert quality.good_share(draw(1000, 1), mixed) == pytest.approx(share, abs=0.07)


def test_risk_is_that_of_known_classes(spark):
    """With many texts the positive-unlabelled risk is least where that of fully marked texts is."""
    rng = np.random.default_rng(4)
    good, bad = (np.hstack([rng.normal(m, 1, (6000, 2)), np.ones((6000, 1))]) for m in (1.0, 0.0))
    got = quality.fit_risk(good[:3000], np.vstack([good[3000:], bad[:3000]]), 0.5, steps=2000)
    x, y = np.vstack([good, bad]), np.repeat([1.0, 0.0], 6000)
    w = np.zeros(3)
    for _ in range(30):  # Newton's method on the marked texts
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (p - y))
    assert got == pytest.approx(w, abs=0.25)


def test_quality_without_good_texts(spark):
    weights = quality.fit(frame(spark, ODD), spark.createDataFrame([(1, 0)], "doc_id long, quality int"))
    assert quality.scores(frame(spark, ODD), weights).where("score < 0.001 AND predicted = 0").count() == len(ODD)


# Made-up personal data.
PERSONAL = (
    "Write to ann.lee@mail1.example.com or call +1 (375) 555-4393 now. Card 4111 1111 1111 1111, not 4111111111111112. "
    "Host 10.0.0.255, not 10.0.0.256 or 1.2.3. a@b.c_d@e.f @x.y +12"
)


def test_patterns():
    found = [(personal_data.KINDS[k], PERSONAL[a:b]) for k, a, b in personal_data.pattern_spans(PERSONAL)]
    assert found == [
        ("email", "ann.lee@mail1.example.com"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (375) 555-4393"),
    ]


def test_field_keeps_the_patterns_and_adds_numbers_written_another_way(spark):
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "378282246310005"]
    rows = [(k, f"{prose(k, 20)} pay {cards[k % 4]} then {k} and {cards[k % 4]} {prose(k + 1, 9)}") for k in range(80)]
    other = "card 4111111111111111 again as 4111/1111/1111/1111 in room 12"
    wrong = other.replace("4111/", "4011/")  # the same last digits, but one wrong digit before them
    docs = frame(spark, rows + [(900, other), (901, PERSONAL), (902, None), (903, wrong)])
    got = {r.doc_id: r for r in personal_data.find_spans(docs, personal_data.learn_field(docs)).collect()}
    assert [other[s.start : s.end] for s in got[900].added] == ["4111/1111/1111/1111"] and got[903].added == []
    assert len(got[901].base) == 6 and got[902].base == got[902].added == []


def test_messages_give_exact_marginals_without_loops():
    """On a chain of three words, beliefs equal the sums over all labellings."""
    from itertools import product

    rng = np.random.default_rng(5)
    n = len(personal_data.KINDS) + 1
    near, far = rng.normal(size=(n, n)), rng.normal(size=(n, n))
    field = personal_data.SkipChainField(rng.normal(size=(personal_data.FEATURE_BUCKETS, n)), near, (far + far.T) / 2)
    words = personal_data.Words("1a 2b 3c", [])
    words.possible = [[True] * n] * 3
    assert words.near == [(0, 1), (1, 2)] and words.far == []
    own = field.single[np.array(words.features)].sum(axis=1)
    exact = np.zeros((3, n))
    for labels in product(range(n), repeat=3):
        weight = np.exp(sum(own[i, v] for i, v in enumerate(labels)) + near[labels[0], labels[1]] + near[labels[1], labels[2]])
        for i, v in enumerate(labels):
            exact[i, v] += weight
    assert field.beliefs(words) == pytest.approx(exact / exact.sum(axis=1, keepdims=True), abs=1e-4)


def test_fingerprints_of_neighbours(spark):
    rows = [(i, t) for i, t in ODD if i != 5] + [(30, prose(1, 300)), (31, prose(2, 300)), (32, prose(1, 300) + " more"), (33, "a")]
    got = {r.doc_id: r for r in fingerprints.neighbours(frame(spark, rows)).collect()}
    text, ids = dict(rows), sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    import hashlib

    for i, after in zip(ids, ids[1:] + ids[:1]):
        own, half = text[i] or "", len(text[i] or "") // 2
        edited = own[: len(own) - half] + (text[after] or "")[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
    assert got[4].fingerprint == got[9].fingerprint == got[33].fingerprint != got[30].fingerprint
    assert 0.15 < got[30].near_edited < 0.7 and got[30].near_next < 0.1
    assert fingerprints.neighbours(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprint_does_not_depend_on_the_texts_around():
    import pyarrow as pa

    texts = [prose(6, 300), "a", prose(6, 300), prose(7, 300), "ab", "", "a", None, "some words", prose(6, 300), "a"]
    together = fingerprints.fingerprints(pa.array(texts))
    for text, got in zip(texts, together):
        assert (got == fingerprints.fingerprints(pa.array([text], pa.string()))[0]).all(), text
    assert (together[1] != together[5]).any()


def test_shifted_text_keeps_most_of_its_phrases():
    import pyarrow as pa

    text = prose(5, 800)
    own, shifted = fingerprints.fingerprints(pa.array([text, "Some words before. " + text]))
    assert (own == shifted).mean() > 0.8


@pytest.mark.parametrize("order,block_bytes", [(1, 5_000_000), (2, 5_000_000), (3, 5_000_000), (2, 10_000), (3, 10_000)])
def test_probabilities_match_plain_counting(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(text_probability, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(text_probability, "RANGE_GRAMS", block_bytes // 4)
    rows = ODD + [(k, prose(k, 30, 12)) for k in range(20, 40)]
    docs = frame(spark, rows).selectExpr("*", "coalesce(doc_id % 3 <> 1, true) AS learn")
    texts = [(i, i is None or i % 3 != 1, [*WORD.findall(lower(t or "")), "<end>"]) for i, t in rows]
    counts = [Counter() for _ in range(order)]
    for _, learn, words in texts:
        for n in range(order):
            if learn:
                counts[n].update(tuple(words[k - n : k + 1]) for k in range(n, len(words)))
    once = Counter(g[:-1] for c in counts[1:] for g, n in c.items() if n == 1)
    total, types = sum(counts[0].values()), len(counts[0])

    def probability(history, word):
        p = (counts[0][word,] + 0.5) / (total + 0.5 * (types + 1))
        for n in range(1, min(len(history), order - 1) + 1):
            state = tuple(history[-n:])
            seen = counts[n - 1][state]
            if seen:
                new = (once[state] + text_probability.NEW_PRIOR) / (seen + text_probability.NEW_PRIOR + text_probability.SEEN_PRIOR)
                p = (1 - new) * counts[n][*state, word] / seen + new * p
        return p

    expected = sorted(
        (str(i), len(w), sum((x,) in counts[0] for x in w), round(sum(math.log10(probability(w[:k][-4:], x)) for k, x in enumerate(w)), 4))
        for i, _, w in texts
    )
    got = text_probability.text_scores(docs, order).collect()
    assert {r.train_tokens for r in got} == {total}
    for r, e in zip(sorted((str(r.doc_id), r.n_tokens, r.n_known, r.score) for r in got), expected):
        assert r[:3] == e[:3] and r[3] == pytest.approx(e[3], rel=1e-6, abs=1e-3)


def test_scores_know_two_words_back(spark):
    rows = [(k, ("a x p", "b x q")[k % 2]) for k in range(40)] + [(100, "a x p"), (101, "a x q")]
    got = {r.doc_id: r.score for r in text_probability.text_scores(frame(spark, rows).selectExpr("*", "doc_id < 100 AS learn")).collect()}
    assert got[100] > got[101] + 0.5


def test_blocks_ask_for_their_phrases_in_few_bytes():
    import pyarrow as pa

    block = text_probability.Block(pa.table({"text": [prose(k, 500, 5000) for k in range(100)], "learn": [True] * 100}), 3)
    asked = block.asks(0, block.learnt, 4)
    data = sum(len(value) for row in asked.to_pylist() if row["size"] for value in row.values() if isinstance(value, bytes))
    assert data < 5 * sum(len(grams) for grams in block.grams[1:])


def test_probability_of_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA + ", learn boolean")
    assert text_probability.text_scores(docs).count() == 0
    only = frame(spark, [(1, "a b"), (2, None)]).selectExpr("*", "false AS learn")
    assert {r.train_tokens for r in text_probability.text_scores(only).collect()} == {0}
