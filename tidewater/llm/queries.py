"""The operators applied to the tables of a data folder, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (alignment, decontaminate, language, licenses, merkle, mixing, packing, quality, simhash,
                           suffixes, token_counts, topk, warc)
from tidewater.session import work_dir
from tidewater.sources.tables import read_table


def _remainder(key: str, n: int):
    """A stable split of ids into ``n`` parts."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, equal payloads once, and list them as read back."""
    index = warc.archive_pages(read_table(spark, tables_dir, "pages"), work_dir(spark, "warc"))
    return warc.read_records(index)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    scores = quality.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                                    learn_from=_remainder("doc_id", 5) != 0)
    return scores.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that documents hold, word for word or with some words replaced."""
    return decontaminate.benchmark_overlaps(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "benchmark"))


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning."""
    found = language.identify(read_table(spark, tables_dir, "documents"), learn_from=_remainder("doc_id", 3) != 1)
    return found.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    rows = read_table(spark, tables_dir, "embeddings").where(topk.is_finite("embedding"))
    return topk.top_k(rows.select("vec_id", topk.quantised("embedding").alias("vector")), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What documents lose when all passages of 200 bytes and more that occur twice are removed."""
    report = suffixes.repeat_report(read_table(spark, tables_dir, "documents"))
    return report.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of every document."""
    sizes = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(sizes, "source", "size", ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Words and tokens of every document; ``ranks`` is a token rank file, by default that of ``TOKENIZER_DIR``."""
    ranks = ranks or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.tiktoken"
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     token_counts.read_ranks(spark, ranks), keep=["doc_id"])


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences; ``tokenizers`` is a folder, by default ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer, keep=["doc_id"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                              os.path.join(folder, "piece_bpe_32k.model"), keep=["doc_id"])
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = alignment.with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256")))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                          "groups_sha256")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest of every document with its proof, and which ones a changed copy of the table fails.

    The copy has one more character counted for every seventh id.
    """
    before, after = ["doc_id", "source", "lang"], ["text"]
    changed = F.when(_remainder("doc_id", 7) == 0, merkle.digest_of(*before, F.col("n_chars").cast("bigint") + 1, *after))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", merkle.digest_of(*before, "n_chars", *after).alias("leaf"), changed.alias("changed"))
    found = merkle.proofs(merkle.build(rows, "lang", ["doc_id"], "leaf", keep=["doc_id", "changed"]))
    folded = merkle.fold(F.coalesce("row.changed", "leaf"), F.col("path"))
    return found.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(F.concat_ws("", "path.beside"), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
