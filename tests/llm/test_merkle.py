"""The manifest against a plain tree. All rows are made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def beside(levels, at):
    return [(level[at >> h ^ 1] if at >> h ^ 1 < len(level) else None, bool(at >> h & 1)) for h, level in enumerate(levels[:-1])]


@pytest.mark.parametrize("height", [10, 2])
def test_proofs_lead_to_the_root(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "LEVELS", height)
    sizes = {None: 21, "": 1, "b": 16, "ü": 5, "a": 4, "c": 2}
    rows = [(i, lang, f"text {i % 30}" if i % 7 else None) for i, lang in enumerate(
        lang for lang, n in sizes.items() for _ in range(n))]
    rows += [(None, "b", "x"), (3, "b", "y"), (3, "b", "y")]  # missing and repeated ids
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = {lang: sorted((i is not None, i or 0, sha(text(i), text(lang), text(t))) for i, l, t in rows if l == lang)
             for lang in sorted(sizes, key=lambda l: (l is not None, (l or "").encode()))}
    trees = [tree([leaf for *_, leaf in leaves]) for leaves in parts.values()]
    top = tree([levels[-1][0] for levels in trees])
    want = [(i if known else None, leaf, trees[p][-1][0], top[-1][0], beside(trees[p], at) + beside(top, p))
            for p, leaves in enumerate(parts.values()) for at, (known, i, leaf) in enumerate(leaves)]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(3)
    df = df.withColumn("leaf", merkle.digest_of("doc_id", "lang", "text"))
    proofs = merkle.proofs(merkle.build(df, "lang", ["doc_id"], "leaf", ["doc_id"]))
    found = proofs.withColumn("same", merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).withColumn(
        "changed", merkle.fold(F.sha2("leaf", 256), F.col("path")) == F.col("root")).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], str(r[4]))
    assert sorted(((r.row.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found), key=key) == sorted(
        want, key=key)
    assert all(r.same and not r.changed for r in found)


def test_smallest_manifests(spark):
    df = spark.createDataFrame([(1, "a", "00")], "doc_id bigint, lang string, leaf string")
    proof = merkle.proofs(merkle.build(df, "lang", ["doc_id"], "leaf", ["doc_id"])).collect()
    assert [(r.leaf, r.subroot, r.root, r.path) for r in proof] == [("00", "00", "00", [])]
    assert merkle.proofs(merkle.build(df.limit(0), "lang", ["doc_id"], "leaf", ["doc_id"])).count() == 0
