"""Language identification with interpolated Kneser-Ney character models, one for each language.

A model is made of real characters: letters in lower case, with everything between words as one boundary.  Three
characters of 21 bits make one 64-bit number, so every trigram has a number of its own in any alphabet, and the model
grows with what the corpus holds.  Spark counts the trigrams of all training texts.  Tasks look trigrams up in sorted
arrays that have the cost in bits under every language beside them, and take the language with the lowest cost for
each character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.texts import materialise, read_table, slices

CHARACTER_BITS = 21
ORDER = 3
DISCOUNT = 0.75
UNKNOWN = "und"
# Share of a language's own training texts that its rejection limit lets through.
ACCEPTED = 0.999
# Steepness with which a difference in bits for each character turns into a score.
SHARPNESS = 8.0


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """The lower-case letter of every code point that is a letter, 0 for the others."""
    letters = (chr(point) for point in range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in letters), np.int64, 0x110000)


def _trigrams(text: str | None) -> np.ndarray:
    """Trigram numbers of a text, one for each letter and each word end; empty for a text without letters."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate(([0], _lower_letters()[points], [0]))
    if not letters.any():
        return letters[:0]
    letters = letters[(letters > 0) | np.concatenate(([True], letters[:-1] > 0))]
    letters = np.concatenate(([0], letters))
    return (letters[:-2] << 2 * CHARACTER_BITS) | (letters[1:-1] << CHARACTER_BITS) | letters[2:]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts for each slice of texts and language."""
    for batch in batches:
        at = 0
        for texts in slices(batch["text"]):
            found: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"].slice(at, len(texts)).to_pylist(), texts, strict=True):
                found.setdefault(lang, []).append(_trigrams(text.as_py()))
            at += len(texts)
            for lang, grams in found.items():
                seen, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n)],
                                                 ["lang", "gram", "n"])


def _shorter(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of each gram."""
    return grams & ((1 << order * CHARACTER_BITS) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class Level:
    """Grams of one order that some language has seen and the contexts they follow, both sorted.  ``costs`` are the bits of the
    last character after its context, ``leave`` those of a context that turns to the shorter one; a column for each language."""

    grams: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    leave: np.ndarray


def _level(order: int, counts: list[tuple[np.ndarray, np.ndarray]], below: Level | None) -> Level:
    """Interpolated costs of all grams under every language, from each language's grams and their counts."""
    grams = np.unique(np.concatenate([g for g, _ in counts]))
    contexts, context = np.unique(grams >> CHARACTER_BITS, return_inverse=True)
    lower = np.full((len(grams), len(counts)), 1 / (len(grams) + 1)) if below is None else np.exp2(
        -below.costs[_find(below.grams, _shorter(grams, order - 1))[0]])
    costs, leave = np.empty(lower.shape), np.empty((len(contexts), len(counts)))
    for lang, (own, n) in enumerate(counts):
        times = np.zeros(len(grams))
        times[_find(grams, own)[0]] = n
        total = np.bincount(context, times)
        weight = np.where(total > 0, DISCOUNT * np.bincount(context, times > 0) / np.maximum(total, 1), 1.0)
        chance = np.maximum(times - DISCOUNT, 0) / np.maximum(total, 1)[context] + weight[context] * lower[:, lang]
        costs[:, lang], leave[:, lang] = -np.log2(chance), -np.log2(weight)
    return Level(grams, costs, contexts, leave)


@dataclass(frozen=True)
class LanguageModel:
    """Levels for one, two and three characters."""

    languages: list[str]
    levels: list[Level]

    def _costs(self, order: int, grams: np.ndarray) -> np.ndarray:
        """Bits of the last character of each gram, a column for each language.  A gram that no language has seen leaves its
        context for the shorter one; a character that none has seen counts like any other rare one."""
        if not order:
            return np.full((len(grams), len(self.languages)), np.log2(len(self.levels[0].grams) + 1))
        level = self.levels[order - 1]
        at, seen = _find(level.grams, grams)
        costs = level.costs[at]
        if not seen.all():
            new = grams[~seen]
            at, known = _find(level.contexts, new >> CHARACTER_BITS)
            costs[~seen] = np.where(known[:, None], level.leave[at], 0.0) + self._costs(order - 1, _shorter(new, order - 1))
        return costs

    def bits(self, text: str | None) -> np.ndarray | None:
        """Cross-entropy in bits for each character under every language; None without letters."""
        grams, n = np.unique(_trigrams(text), return_counts=True)
        return n @ self._costs(ORDER, grams) / n.sum() if grams.size and self.languages else None


def train_model(labelled: DataFrame) -> LanguageModel:
    """A model of every language in ``labelled`` (text, lang).  Rows without a language teach nothing."""
    counts = (labelled.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(_count_trigrams, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toPandas()
    return _model_of(counts)


def _model_of(counts: pd.DataFrame) -> LanguageModel:
    """Shorter contexts count in how many places a gram occurs, not how often."""
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], [])
    own = [counts[counts["lang"] == lang] for lang in languages]
    by_order = [[(c["gram"].to_numpy(), c["n"].to_numpy()) for c in own]]
    for order in range(ORDER - 1, 0, -1):
        by_order.append([np.unique(_shorter(grams, order), return_counts=True) for grams, _ in by_order[-1]])
    levels: list[Level] = []
    for order, grams in enumerate(reversed(by_order), 1):
        levels.append(_level(order, grams, levels[-1] if levels else None))
    return LanguageModel(languages, levels)


def identify(text: Column, model: LanguageModel) -> Column:
    """struct(lang, bits, score): the likeliest language, its bits for each character and a score from 0 to 1.
    A text that is null or has no letter gives ``und``, null bits and score 0."""
    @F.arrow_udf("struct<lang: string, bits: double, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            bits = model.bits(t.as_py())
            if bits is None:
                out.append((UNKNOWN, None, 0.0))
            else:
                best = int(bits.argmin())
                out.append((model.languages[best], float(bits[best]),
                            float(1 / np.exp2(SHARPNESS * (bits[best] - bits)).sum())))
        return pa.StructArray.from_arrays([pa.array([x[k] for x in out], t) for k, t in
                                           enumerate((pa.string(), pa.float64(), pa.float64()))], ["lang", "bits", "score"])

    return of(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the documents is held out from training, by a checksum
    of the id; documents without an id are not.  ``rejected`` marks texts that cost more bits than nearly all
    training texts of that language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = train_model(docs.where("not held_out"))
    guessed = materialise(docs.select("doc_id", "held_out", "lang", identify(F.col("text"), model).alias("guess")))
    limits = (guessed.where("not held_out and lang = guess.lang").groupBy(F.col("lang").alias("of_lang"))
              .agg(F.percentile_approx("guess.bits", ACCEPTED).alias("most_bits")))
    # One row for each language of the model, so the limits go to the documents and a common language stays spread.
    return (guessed.join(F.broadcast(limits), F.col("guess.lang") == F.col("of_lang"), "left")
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score",
                    F.coalesce(F.col("guess.bits") > F.col("most_bits"), F.lit(True)).alias("rejected")))
