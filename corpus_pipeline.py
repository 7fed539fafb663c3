"""A training corpus from raw documents, in five stages.

Each stage takes the documents that its predecessor kept, written as Parquet
and read again, and the folder of the other tables. The last one adds how many
words of each document the training mix takes.

Documents without text count as empty ones: they are scored like others, and all
of them together are one near-duplicate group. The mix leaves out what has no words.
Repeated rows are near-duplicates too, so one of them stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, mixing, quality, simhash, suffixes
from tidewater.operators.joins import materialize
from tidewater.sources.tables import read_table

#: Benchmark items with fewer words are everyday phrases, which documents may hold.
SHORTEST_ITEM = 5


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that occur more than once from the texts."""
    cut = suffixes.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"), shortest=SHORTEST_ITEM)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Weigh the sources: documents with their size and the words that the mix takes, without those it leaves out."""
    sized = docs.withColumn("size", mixing.word_count("text"))
    return mixing.mix_sources(sized, "source", "size", ["doc_id"]).where("taken > 0")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
