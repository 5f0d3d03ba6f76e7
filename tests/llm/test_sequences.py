import bisect
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from adkpi.llm import mixing, packing

from .rows import ODD, SCHEMA, frame, prose

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]


def test_encoder_equals_the_tokenizer():
    texts = [t or "" for _, t in ODD] + [
        "  two  spaces", "a 　b", "a  　b", "  x ", "tab\t x \n\n y ", " ", "it's I'LL 12,5 «x»   ∑", "x\n", "😀 é́",
    ]
    whole = tokenizers.Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    ids, at = packing.BatchEncoder(TOKENIZER_DIR)(pa.array(texts))
    expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == expected


def test_added_tokens_in_texts_equal_the_tokenizer():
    end = "<|endoftext|>"
    texts = [
        end, f"a{end}b", f"a {end} b", f"a  {end}  b", f" {end} ", f"{end}{end} {end}\n{end}", f"x\n {end}'s", "a <|endof", "text|> b", f"é {end}é", "<|endoftext |>",
    ]
    whole = tokenizers.Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))
    ids, at = packing.BatchEncoder(TOKENIZER_DIR)(pa.array(texts))
    expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == expected


def plain_best_fit(lengths, size):
    """The number of sequences that placing one piece after another needs, longest first."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        k = bisect.bisect_left(gaps, length)
        room = gaps.pop(k) if k < len(gaps) else size
        bisect.insort(gaps, room - length)
    return len(gaps)


@pytest.mark.parametrize("merge_ranges", ["true", "false"])
def test_supersteps_pack_as_tightly_as_plain_best_fit(spark, merge_ranges):
    rng = random.Random(3)
    lengths = [256] * 40 + [100] * 300 + [min(256, int(rng.lognormvariate(4, 1)) + 1) for _ in range(1500)]
    pieces = spark.createDataFrame([(k // 2, 0, n) for k, n in enumerate(lengths)], "doc_id long, piece int, length long")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, merge_ranges)  # unmerged, most gaps lie in other ranges than their pieces
    try:
        got = packing.pack(pieces, 256).collect()
    finally:
        spark.conf.set(setting, before)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == np.cumsum([0, *[n for _, n in places]])[:-1].tolist() and sum(places[-1]) <= 256
    assert sorted(r.length for r in got) == sorted(lengths)
    assert len(sequences) <= 1.005 * plain_best_fit(lengths, 256) + 1


def test_packed_pieces_restore_the_documents(spark):
    rows = ODD + [(k, prose(k, 20 * k)) for k in range(10, 60)]
    got = packing.pack(packing.token_pieces(frame(spark, rows), TOKENIZER_DIR, 256, with_ids=True), 256).collect()
    encode = packing.BatchEncoder(TOKENIZER_DIR)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == 256
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.piece, r.ids))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *[n for _, n in places]])[:-1].tolist() and sum(places[-1]) <= 256
    for i, text in rows:
        if i != 5:  # two rows share this id
            ids = [x for _, _, part in sorted(documents[i]) for x in part]
            assert ids == [*encode(pa.array([text], pa.string()))[0].tolist(), packing.END_TOKEN]
    assert len(documents[5]) == 2 and len(sequences) <= 1.02 * sum(r.length for r in got) / 256 + 1


def test_quotas_share_all_words_within_the_limit():
    got = mixing.quotas({"b": 100, "a": 10, None: 1000, "c": 500})
    assert got["a"] == 30 and got["b"] == 300 and sum(got.values()) == pytest.approx(1610)
    assert got[None] == pytest.approx(5 * got["c"])


def test_overlapping_sources_are_rerouted_before_texts_repeat():
    taken = mixing.route({("a",): 100, ("a", "b"): 100}, {"a": 100.0, "b": 100.0})
    assert taken == {("a",): pytest.approx(100), ("a", "b"): pytest.approx(100)}


def test_shares_of_the_mix_need_no_python_rows(spark):
    docs = frame(spark, [(k, "some words") for k in range(8)])
    plan = mixing.repetitions(docs, F.array("source"))[1]
    assert "LocalTableScan" in plan._jdf.queryExecution().toString()


def test_mix_comes_near_its_targets(spark):
    rows = ODD + [(k, prose(k, 5 + k % 40)) for k in range(100, 1000)]
    docs = frame(spark, rows).withColumn("source", F.expr("concat('s', CAST(sqrt(doc_id % 100) / 3 AS int))"))
    documents, plan = mixing.repetitions(docs, F.array("source"))
    taken = documents.groupBy("sources").agg(F.sum(F.expr("size * times")).alias("taken"), F.max("times").alias("most"))
    for r in taken.join(plan, "sources").collect():
        assert abs(r.taken - r.target) <= max(60, 0.02 * r.target) or r.source_size > 15_000
        assert r.most <= mixing.MAX_REPEATS
    again = mixing.repetitions(docs, F.array("source"))[0]
    assert documents.exceptAll(again).count() == 0
    mixed = mixing.mixed(docs)
    assert mixed.schema == docs.schema and mixed.count() == documents.agg(F.sum("times")).first()[0]


def test_pipeline_on_odd_rows_and_on_nothing(spark):
    rows = ODD + [(k, prose(k % 30, 50 + k % 30)) for k in range(20, 80)]
    docs = frame(spark, rows)
    for name, step in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, step(spark, docs, "").checkpoint()
        assert docs.columns == before.columns, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count() > 0
    none = spark.createDataFrame([], SCHEMA)
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, none, "").count() == 0
