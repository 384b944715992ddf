"""Periodic runs against a search of every period."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents
from zipfolio.llm import periodic


def runs_of(words):
    """Every run (start, length, period), period by period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            run = words[start:end + q]
            if end > start and len(run) >= max(6, 4 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                found.append((start, len(run), q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts(rng, number):
    for _ in range(number):
        words = []
        for _ in range(rng.randint(0, 8)):
            part = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 7))]
            words += (part * rng.choice([1, 1, 4, 5, 7]))[:-rng.randint(1, 3)]
        yield words + words[-20:] * rng.randint(0, 1)


def test_runs_match_a_search_of_every_period():
    for words in periodic_texts(random.Random(1), 1500):
        assert periodic.find_runs([ord(w) for w in words]) == runs_of(words)


def test_grammar_derives_the_words():
    for words in periodic_texts(random.Random(2), 200):
        if len(words) > 1:
            numbers = [ord(w) for w in words]
            derived = {n: [n] for n in numbers}
            for i, (left, right) in enumerate(periodic.grammar(numbers)):
                derived[max(numbers) + 1 + i] = derived[left] + derived[right]
            assert derived[max(derived)] == numbers


def test_documents_keep_the_first_period_of_each_run(spark):
    rng = random.Random(3)
    blanks = [" ", "\n", " \t ", "\r\n"]
    texts = ["".join(w + rng.choice(blanks) for w in words) for words in periodic_texts(rng, 120)]
    texts += [None, "", "no break " * 9, "one two three " * 400 + "end", "x " * 5, "x " * 6]
    docs = documents(spark, texts).withColumn("runs", F.lit("kept"))
    rows = {r.doc_id: r for r in periodic.run_digests(docs).collect()}
    full = {r.doc_id: r.found for r in docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("found")).collect()}
    for i, text in enumerate(texts):
        doc_id = i if i < len(texts) - 1 else None
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        dropped = {at for start, n, q in runs for at in range(start + q, start + n)}
        collapsed = " ".join(w for at, w in enumerate(words) if at not in dropped)
        assert ([tuple(r) for r in full[doc_id].runs], full[doc_id].collapsed) == (runs, collapsed)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        got = rows[doc_id]
        assert (got.n_runs, got.start, got.length, got.period) == (len(runs), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert got.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_odd_documents_and_none(spark):
    docs = odd_documents(spark)
    rows = periodic.run_digests(docs).collect()
    assert len(rows) == docs.count() and max(r.length or 0 for r in rows) == 30_000
    assert periodic.run_digests(docs.where(F.lit(False))).count() == 0
