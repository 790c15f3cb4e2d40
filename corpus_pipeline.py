"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the data folder. Its result
is written to shared storage and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint.llm import decontamination, packing, personal_data, quality, similarity
from segmint.llm.storage import stored
from segmint.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the quality rules, more strictly on bad hosts."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 0.8 of its 5-word shingles."""
    return similarity.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def personal_data_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows of 1024 ids."""
    return packing.pack_corpus(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data_removal),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
