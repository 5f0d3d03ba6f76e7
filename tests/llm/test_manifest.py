import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adkpi.llm import manifest

from .rows import ODD, SCHEMA, frame


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests):
    """Root and each digest's siblings on the way there, by plain recursion."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
    root, above = climb([sha(*run) for run in runs])
    return root, [[(run[:k], run[k + 1 :])] + rest for run, rest in zip(runs, above) for k in range(len(run))]


def expected(rows):
    trees = defaultdict(list)
    for r in rows:
        fields = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
        leaf = sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])
        trees[r.source].append((r.doc_id is not None, r.doc_id or 0, leaf, r.doc_id))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf for _, _, leaf, _ in sorted(trees[s])]) for s in order}
    root, above = climb([tops[s][0] for s in order]) if order else (None, [])
    return sorted(
        (str(i), leaf, tops[s][0], root, sha(*[d for left, right in path + rest for d in left + right]))
        for s, rest in zip(order, above) for (_, _, leaf, i), path in zip(sorted(trees[s]), tops[s][1])
    )


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_plain_recursion(spark, levels):
    docs = frame(spark, ODD + [(k, f"text {k}\n") for k in range(100, 160)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") == 120, "Ünï").when(F.col("doc_id") == 121, "").otherwise(F.col("source")))
    rows = manifest.merkle_manifest(docs.select("doc_id", "source", manifest.leaf_digest().alias("leaf")), levels)
    got = rows.select("*", manifest.proof_digest(F.col("proof")).alias("sha"), manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.sha) for r in got) == expected(docs.collect())
    assert all(r.folded == r.root for r in got)


def test_changed_documents_do_not_verify(spark):
    docs = frame(spark, [(k, f"line {k}\nend" if k % 3 else f"line {k}") for k in range(30)])
    changed = F.replace(F.col("text"), F.lit("\n"), F.lit(""))
    leaves = docs.select("doc_id", "source", manifest.leaf_digest().alias("leaf"), manifest.leaf_digest(text=changed).alias("found"))
    got = manifest.merkle_manifest(leaves).withColumn("folded", manifest.folded_root(F.col("found"), F.col("proof"))).collect()
    assert len(got) == 30 and all((r.folded == r.root) == (r.doc_id % 3 == 0) for r in got)


def test_one_document_and_none(spark):
    one = manifest.dataset_manifest(frame(spark, [(1, "only")])).collect()
    assert len(one) == 1 and one[0].leaf == one[0].subroot == one[0].root and one[0].proof == ""
    assert manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
