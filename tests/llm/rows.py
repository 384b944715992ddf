"""Small document tables with odd rows; every text is made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string, mix string, leaks string"
ODD_TEXTS = [None, "", " \t\n ", "a", "ÉTÉ là", "word " * 30_000, "x" * 200_000, "\x00 nul \x00", "line\r\nline\r\nline"]


def sentence(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Rows with columns whose names the operators also use; ids count from 0 and the last row has none."""
    sources = sources or [None if i % 5 == 4 else f"s{i % 3}" for i in range(len(texts))]
    rows = [(i if i < len(texts) - 1 else None, t, None if i % 4 == 3 else "en", s, len(t or ""), "q", "m", "l")
            for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, ordinary ones, and every row twice."""
    rng = random.Random(1)
    docs = documents(spark, ODD_TEXTS + [sentence(rng, 40) for _ in range(4)])
    return docs.unionByName(docs)
