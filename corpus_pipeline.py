"""The training-corpus pipeline: from the documents table to a cleaned, de-duplicated and weighted mix.

Each stage takes (spark, docs, tables_dir) and returns the documents that the next stage works on.  The result of a
stage is written as Parquet in the session's shared checkpoint folder and read again, so a later failure never
repeats an earlier stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipfolio.llm import decontaminate, mixing, privacy, quality, simhash
from zipfolio.llm.texts import read_table
from zipfolio.sources.store import shared_work_dir


def clean_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove failing lines, and documents that lose too much text or repeat themselves."""
    return quality.clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_leaking_documents(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return privacy.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its target; ``copy`` numbers the repeats."""
    return mixing.repeat_documents(docs)


STAGES = [
    ("quality rules", clean_text),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = shared_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
