import contextlib
import hashlib
import io
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from adkpi.llm import exact_copies, near_copies, repeats, wordbytes
from adkpi.llm.components import components

from .rows import ODD, SCHEMA, WORD, frame, lower, prose


def test_words_equal_the_pattern():
    texts = [t for _, t in ODD] + ["A a\x0bB", " x", "y ", "é É"]
    data, at = wordbytes.utf8(pa.array(texts))
    hashes, first = wordbytes.word_hashes(data, at)
    words = [WORD.findall(lower(t or "")) for t in texts]
    assert np.diff(first).tolist() == [len(w) for w in words]
    pairs = set(zip([w for ws in words for w in ws], hashes.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_exact_copies(spark):
    rows = ODD + [(10, "A b"), (11, "Ab"), (12, "A\nb  "), (13, "Ab  "), (14, "ab")]
    got = exact_copies.copy_groups(frame(spark, rows), all_digests=True).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    expected = sorted(
        (str(i), str(min(members)[2]), len(members), i == min(members)[2], hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items() for _, _, i in members
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in got) == expected
    left = exact_copies.without_copies(frame(spark, rows))
    assert left.schema == frame(spark, rows).schema
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(e[0] for e in expected if e[3])


def test_unique_texts_are_not_hashed_in_full(spark):
    got = {r.doc_id: r for r in exact_copies.copy_groups(frame(spark, [(1, "one"), (2, "other"), (3, "one")])).collect()}
    assert got[2].text_sha256 is None and got[2].kept and got[3].keep_id == 1 and not got[3].kept


def near_rows():
    """Copies with a few words changed, a chain of small changes, and unrelated texts."""
    rows, number = list(ODD), 100
    for base in range(4):
        words = prose(base, 120).split()
        for k in range(12):
            changed = list(words)
            for j in range(k % 5):
                changed[(17 * k + 29 * j) % 120] = f"new{base}-{k}-{j}"
            rows.append((number + k, " ".join(changed)))
        number += 20
    chain = prose(9, 100).split()
    for k in range(8):
        chain[k * 12] = f"step{k}"
        rows.append((300 + k, " ".join(chain)))
    return rows + [(400, "One two THREE"), (401, "one  two three"), (402, "one two")]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_near_groups_match_all_pairs(spark, words, percent):
    rows = near_rows()
    sets = []
    for _, text in rows:
        w = WORD.findall(lower(text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None)
             for g in set(group) if any(rows[k][0] is not None for k in range(len(rows)) if group[k] == g)}
    expected = sorted((str(i), len(s), str(least.get(g))) for (i, _), s, g in zip(rows, sets, group))
    got = near_copies.near_groups(frame(spark, rows), words, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected


def test_only_likely_pairs_are_compared_in_full(spark, monkeypatch):
    # Rings of texts where each half stands in two texts: all runs are equally rare, but no pair is alike.
    rows = []
    for ring in range(6):
        parts = [prose(10 * ring + k, 60, 10**6) for k in range(4)]
        rows += [(10 * ring + k, f"{parts[k]} {parts[(k + 1) % 4]}") for k in range(4)]
    rows += [(100, prose(99, 120)), (101, prose(99, 120) + " end")]
    compared, full_sets = set(), near_copies._full_sets

    def watched(texts, keys, words):
        compared.update(r.key for r in keys.collect())
        return full_sets(texts, keys, words)

    monkeypatch.setattr(near_copies, "_full_sets", watched)
    got = {r.doc_id: r.component_id for r in near_copies.near_groups(frame(spark, rows)).collect()}
    assert got == {i: min(i, 100) for i, _ in rows}
    assert len(compared) == 2


def test_outlines_never_tell_less_than_two_sets_share():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (1, 3, 7, 8, 40, 500, 2500)] + [np.arange(1000, dtype=np.uint64), np.arange(500, 900, dtype=np.uint64)]
    for x in sets:
        for y in sets:
            most = near_copies.most_shared(near_copies.outline(x), near_copies.outline(y), len(x), len(y))
            assert len(np.intersect1d(x, y)) <= most <= min(len(x), len(y))


def test_rows_that_surely_stay_are_not_moved(spark):
    left = exact_copies.without_copies(frame(spark, [(k, prose(k // 2 if k < 4 else k, 20)) for k in range(40)]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        left.explain("extended")
    plan = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    stay, doubtful = plan.split("Union", 1)[1].split("Join LeftAnti", 1)
    assert "Relation" in stay and "Relation" in doubtful and left.count() == 38


@pytest.mark.parametrize("drop", [exact_copies.without_copies, near_copies.one_of_each])
def test_one_row_of_each_text_stays_whatever_its_id(spark, drop):
    twice, shared, clean, nameless = (prose(k, 60) for k in range(4))
    rows = [(1, twice), (1, twice), (2, shared), (3, shared), (3, clean), (None, shared), (None, nameless), (None, nameless)]
    left = drop(frame(spark, rows))
    assert left.schema == frame(spark, rows).schema
    assert sorted((str(r.doc_id), r.text) for r in left.collect()) == sorted([("1", twice), ("2", shared), ("3", clean), ("None", nameless)])


def test_components_of_chains_stars_and_pairs(spark):
    edges = [(k, k + 1) for k in range(40)] + [(1000, k) for k in range(1001, 1030)] + [(5000, 4999), (7, 7)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r.component].add(r.node)
    assert sorted(map(len, groups.values())) == [2, 30, 41] and all(g in members for g, members in groups.items())


def repeat_rows():
    """Passages that recur in other texts, across an edit, and within one text."""
    passage, other = prose(1, 120, 10**6), prose(2, 70, 10**6)
    return ODD + [
        (20, prose(3, 90) + passage), (21, passage + prose(4, 60)), (22, prose(5, 30) + passage[100:620] + "!"),
        (23, other + "|" + other), (24, passage[:399]), (25, passage[5:405]), (26, prose(6, 300)), (27, prose(6, 300)), (28, "é" * 700),
    ]


def test_repeated_passages_match_all_positions(spark):
    rows = repeat_rows()
    n, seen = repeats.LENGTH, defaultdict(int)
    texts = [(t or "").encode() for _, t in rows]
    for t in texts:
        for p in range(len(t) - n + 1):
            seen[t[p : p + n]] += 1
    expected = []
    for (i, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 2, dtype=int)
        for p in range(len(t) - n + 1):
            if seen[t[p : p + n]] > 1:
                gone[p + 1 : p + n + 1] = 1
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        expected.append((str(i), len(t), int(gone.sum()), int((np.diff(gone) > 0).sum()), kept))
    got = repeats.without_repeats(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.text_kept)) for r in got) == sorted(expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_copies.copy_groups(none).count() == near_copies.near_groups(none).count() == repeats.without_repeats(none).count() == 0
