"""Mixing sources to target weights by entropy balancing.

Every source gets a target of words.  Among all document rates that reach the target, the mix takes those
closest in relative entropy to one copy each, with at most ``MAX_COPIES`` copies: exp(tilt * size), cut at the
maximum, with one tilt for each source.  The tilt is the root of the convex dual's gradient and is found by
Newton steps.  The dual separates by source and needs only how many documents of each size a source has, so
Spark solves all sources at once from counts that were aggregated before they were shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zipfolio.llm.texts import materialise, read_table, word_count

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
# Documents of equal source and size that are ranked together when some of them get one more copy.
RANKED_TOGETHER = 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share ``total_share`` of all sizes.
    No target exceeds ``most`` times its source's size; what that leaves over is shared again by weight.  The
    windows run over one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(most)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The level once the sources before a row are full; the highest is the one at which no source overflows.
    level = (F.sum("source_size").over(everything) * total_share - filled) / open_weight
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def _tilt(size: np.ndarray, n: np.ndarray, target: float, most: float) -> np.ndarray:
    """Document rates by size whose expected words equal the target.  Documents without words keep the rate of 1."""
    held = size > 0
    rates = np.where(held, float(most), 1.0)
    if not held.any() or target >= most * (size * n).sum():
        return rates
    x, words = size[held] / size[held].mean(), (size * n)[held].astype(float)
    low, high, tilt = -np.inf, np.log(most) / x.min(), 0.0
    for _ in range(200):
        rate = np.exp(np.minimum(tilt * x, np.log(most)))
        miss = (words * rate).sum() - target
        if abs(miss) <= 1e-9 * target:
            break
        low, high = (low, tilt) if miss > 0 else (tilt, high)
        slope = (words * x * rate)[tilt * x < np.log(most)].sum()
        step = tilt - miss / slope if slope > 0 else high
        if not low < step < high:  # outside the bracket: halve it, or look further down while it is open
            step = (low + high) / 2 if np.isfinite(low) else 2 * min(tilt, -1.0)
        tilt = step
    rates[held] = np.exp(np.minimum(tilt * x, np.log(most)))
    return rates


def _plan_source(group: pd.DataFrame, most: int) -> pd.DataFrame:
    """Copies for each size of one source: rates by entropy balancing, rounded from the largest size down, each
    size making up for the words that rounding has won or lost so far."""
    group = group.sort_values("size", ascending=False, ignore_index=True)
    size, n = group["size"].to_numpy(), group["n"].to_numpy()
    rates = _tilt(size, n, float(group["target"].iloc[0]), most)
    extra, owed = [], 0.0
    base = np.floor(rates + 1e-9).astype(int)
    for s, k, rate, floor in zip(size.tolist(), n.tolist(), rates.tolist(), base.tolist(), strict=True):
        wanted = k * (rate - floor)
        more = 0 if floor >= most or s == 0 else int(min(k, max(0, round(wanted + owed / s))))
        owed += (wanted - more) * s
        extra.append(more)
    return group.assign(base=base, extra=extra)[["source", "size", "n", "source_size", "target", "base", "extra"]]


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                  most: int = MAX_COPIES) -> DataFrame:
    """``docs`` with a struct column ``mix`` (one of that name is replaced): size in words, source_size, target and
    copies, the number of times the mix takes the document (0 to ``most``).

    A null source is a source of its own.  A document without words has size 0.  Which of several equally
    large documents get the additional copy follows from a hash of id and text, so reruns agree.
    """
    sized = docs.withColumn("mix", F.struct(
        F.col("source").alias("source"), word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key")))
    counts = materialise(sized.groupBy("mix.source", "mix.size").agg(F.count("*").alias("n")))
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, total_share, most)
    plan = (counts.join(targets, counts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .groupBy("source").applyInPandas(
                lambda group: _plan_source(group, most),
                "source string, size long, n long, source_size long, target double, base long, extra long")
            .select(F.struct("*").alias("_plan")))
    joined = sized.join(plan, F.col("mix.source").eqNullSafe(F.col("_plan.source")) & (F.col("mix.size") == F.col("_plan.size")))
    parts = F.ceil(F.col("_plan.n") / RANKED_TOGETHER)
    joined = joined.withColumn("_part", F.pmod(F.col("mix.key"), parts))
    together = Window.partitionBy("mix.source", "mix.size", "_part")
    share = F.col("_plan.extra") * F.count("*").over(together) / F.col("_plan.n")
    # A whole group gives its exact number; a part gives its share, rounded up or down by a fixed draw.
    draw = F.when(parts == 1, 0.5).otherwise(F.pmod(F.xxhash64("mix.source", "mix.size", "_part"), F.lit(1000)) / 1000)
    chosen = (F.row_number().over(together.orderBy("mix.key")) <= F.floor(share + draw)).cast("long")
    return (joined.withColumn("mix", F.struct(F.col("mix.size").alias("size"), F.col("_plan.source_size").alias("source_size"),
                                              F.col("_plan.target").alias("target"),
                                              (F.col("_plan.base") + chosen).alias("copies")))
            .drop("_plan", "_part"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its copy number (from 1) in ``copy``."""
    mixed = mix_documents(docs.drop("copy")).where("mix.copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies")))).drop("mix")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source", "mix.copies")
