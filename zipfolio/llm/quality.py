"""Quality rules for documents: lines are cleaned first, then documents that lose too much text are rejected.

Everything is a DataFrame expression, so the work stays in the JVM and needs no shuffle.  A line fails when it
is a navigation row, a row of symbols or exclamation marks, a short line around a known boilerplate phrase, or a
fragment without closing punctuation.  Failing lines are removed; a document that loses more than ``max_lost`` of its
characters that way is rejected, as is one with too few words or too many repeated passages.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.texts import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
MAX_LOST = 0.3
SYMBOLS = "[#*$%&|<>]"
NAVIGATION = "[|»•·›]"
CODE = r"[#*$%&<>{}=~^\\]"
BLANKS = r"[\x20\x09-\x0D]+"
BOILERPLATE = ("cookie policy", "uses cookies", "privacy policy", "terms of use", "terms of service", "all rights reserved",
               "enable javascript", "lorem ipsum", "subscribe to our newsletter", "click here", "skip to content")
# Words of a line that a boilerplate phrase can make fail; a longer one is a paragraph that mentions it.
BOILERPLATE_WORDS = 25
CLOSED = r"[.!?…:;,\"'”’»)。！？]\s*$"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _count_of(text: Column, part: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more; ``windows`` holds a hash for each window in text order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    equal = F.zip_with(F.slice(placed, F.lit(1), F.size(placed) - 1), F.slice(placed, F.lit(2), F.size(placed)),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    places = F.sort_array(F.array_distinct(F.flatten(equal)))
    start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("covered"))
    return F.aggregate(places, start, lambda done, i: F.struct(
        i.alias("last"), (done["covered"] + F.least(F.lit(WINDOW_WORDS), i - done["last"])).alias("covered")),
        lambda done: done["covered"])


def _fails(line: Column) -> Column:
    """True for a line that is not running text."""
    def judge(seen: Column) -> Column:
        words, low = seen["words"], seen["low"]
        return ((F.regexp_count(line, F.lit(NAVIGATION)) >= F.greatest(F.lit(2), words / 4))
                | (F.regexp_count(line, F.lit(CODE)) * 3 > words) & (words > 1)
                | (_count_of(line, "!") * 2 > words) & (words > 2)
                | (words < 3) & ~F.regexp_like(line, F.lit(CLOSED))
                | (words <= BOILERPLATE_WORDS) & reduce(or_, [F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE]))

    # The one-element array makes Spark work out both values once, not at every use.
    return F.exists(F.array(F.struct((_count_of(line, " ") + 1).alias("words"), F.lower(line).alias("low"))), judge)


def judge_documents(docs: DataFrame, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                    max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with a struct column ``quality`` (one of that name is replaced): n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, lost (share of characters in failing lines), clean_text, base_failed and kept.

    A null or empty text has no words and fails.  Lines are the parts between line feeds; lines without a word
    neither fail nor repeat.
    """
    own = {n: f"_quality_{n}" for n in ("words", "windows", "lines", "kept_lines", "text")}
    col = {n: F.col(c) for n, c in own.items()}
    shifted = [F.slice(col["words"], F.lit(k + 1), F.greatest(F.size(col["words"]) - WINDOW_WORDS + 1, F.lit(0)))
               for k in range(WINDOW_WORDS)]
    split = (docs.withColumn(own["text"], F.coalesce("text", F.lit("")))
             .withColumn(own["words"], _words(col["text"]))
             .withColumn(own["lines"], F.filter(F.split(col["text"], "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]"))))
             .withColumn(own["windows"], F.transform(F.arrays_zip(*[x.alias(f"w{k}") for k, x in enumerate(shifted)]),
                                                     lambda w: F.xxhash64(w)))
             .withColumn(own["kept_lines"], F.filter(col["lines"], lambda x: ~_fails(x))))
    n_words = F.size(col["words"])
    repeated = F.when(F.size(F.array_distinct(col["windows"])) == F.size(col["windows"]), 0).otherwise(
        _repeated_words(col["windows"]))
    all_chars = F.length(F.array_join(col["lines"], ""))
    measured = split.withColumn("quality", F.struct(
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join(col["words"], "")).cast("long").alias("word_chars"),
        F.regexp_count(col["text"], F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(col["lines"]) - F.size(F.array_distinct(col["lines"]))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.when(all_chars > 0, 1 - F.length(F.array_join(col["kept_lines"], "")) / all_chars).otherwise(0.0).alias("lost"),
        F.when(F.size(col["kept_lines"]) == F.size(col["lines"]), F.col("text"))
        .otherwise(F.array_join(col["kept_lines"], "\n")).alias("clean_text")))
    failed = ((F.col("quality.n_words") < min_words)
              | (100 * F.col("quality.n_repeat_words") > max_repeat_percent * F.col("quality.n_words")))
    return (measured.drop(*own.values())
            .withColumn("quality", F.col("quality").withField("base_failed", failed))
            .withColumn("quality", F.col("quality").withField(
                "kept", ~F.col("quality.base_failed") & (F.col("quality.lost") <= max_lost))))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``; n_chars follows the text."""
    had = docs.columns
    judged = judge_documents(docs.withColumnRenamed("quality", "_quality_before"))
    # Spark would move a plain filter below the judgement and judge every text twice; it leaves one on exploded rows.
    kept = judged.withColumn("quality", F.explode(F.array("quality"))).where("quality.kept")
    kept = kept.withColumn("text", F.col("quality.clean_text")).drop("quality")
    kept = kept.withColumnRenamed("_quality_before", "quality")
    return (kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in had
            else kept).select(*[f"`{c}`" for c in had])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether it is kept."""
    judged = judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")])
