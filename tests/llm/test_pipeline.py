"""The corpus pipeline, and its stages on columns named like those that they work with."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import decontaminate, mixing, simhash, suffixes

HELPERS = ["_key", "_row", "_text", "_print", "_source", "_range", "_id", "_size", "_spans", "id", "fingerprint", "best"]


@pytest.fixture(scope="module")
def docs(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = ["one two three four", "one two three four", None, "", f"start {passage} end", f"other words {passage} here"]
    rows = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    return rows.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in HELPERS))


def assert_helpers_stay(found, docs, added=()):
    assert found.columns == [*docs.columns, *added]
    rows = found.collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in HELPERS)
    return {r.doc_id: r for r in rows}


def test_columns_of_any_name_pass_through(docs):
    assert set(assert_helpers_stay(simhash.drop_near_duplicates(docs), docs)) == {0, 2, 4, 5}
    cut = assert_helpers_stay(suffixes.remove_repeats(docs), docs)
    assert cut[0].text == "one two three four" and cut[4].text.startswith("start") and "shared30" not in cut[4].text
    sized = docs.withColumn("n", mixing.word_count("text"))
    mixed = assert_helpers_stay(mixing.mix_sources(sized, "source", "n", ["doc_id"]), sized, mixing.ADDED)
    assert len(mixed) == 6 and sum(r.taken for r in mixed.values()) > 0


def test_short_benchmark_items_are_found_word_for_word(spark, docs):
    items = spark.createDataFrame([(1, "two three"), (2, "Four"), (3, "two four"), (4, ""), (5, None)], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.doc_word) for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    assert found == {(0, 1, 1), (1, 1, 1), (0, 2, 3), (1, 2, 3)}
    assert decontaminate.benchmark_overlaps(docs, items, shortest=2).where("item_id = 2").count() == 0
    assert decontaminate.drop_contaminated(docs, items, shortest=3).count() == 6


@pytest.mark.parametrize("empty", [False, True])
def test_whole_pipeline(spark, data_root, tmp_path, empty):
    """All stages on the table copy with nulls and repeated rows, and on tables without rows."""
    folder = f"{data_root}/odd"
    if empty:
        for name in ("documents", "labels", "benchmark"):
            spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"file://{tmp_path}/{name}.parquet")
        folder = f"file://{tmp_path}"
    before = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*before.columns, "size", *mixing.ADDED]
    rows = found.collect()
    assert bool(rows) != empty
    assert all(r.text and r.n_chars == len(r.text) and 0 < r.taken <= 3 * r["size"] for r in rows)
    assert len({r.text for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in before.select("doc_id").collect()}
