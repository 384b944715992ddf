"""Comparing the distribution of every measure with the month before.

Each month's values go into mergeable quantile sketches, one for each measure, so all measures and months take a single
pass over the rows and one small shuffle.  The distance of two distributions is the largest difference between
their cumulative shares.  It is taken between equally spaced quantiles of both months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipfolio.functions.periods import month_index

# Entries of a sketch; a cumulative share is then off by about 0.001.
SKETCH_SIZE = 4096
# Quantiles that stand for a month's values; they put a cumulative share off by at most half of 1 / GRID.
GRID = 500


def measure_distributions(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per month and measure: year, month, measure, n_rows, missing (the share of null and NaN values) and
    sketch (of the other values; null when there are none)."""
    values = {c: F.when(~F.isnan(c), F.col(c)) for c in measures}
    wide = rows.groupBy("year", "month").agg(
        F.count("*").alias("n_rows"), *[F.count(v).alias(f"{c}_n") for c, v in values.items()],
        *[F.kll_sketch_agg_double(v, SKETCH_SIZE).alias(f"{c}_sketch") for c, v in values.items()])
    return wide.select("year", "month", "n_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), ((F.col("n_rows") - F.col(f"{c}_n")) / F.col("n_rows")).alias("missing"),
                 F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sketch")).alias("sketch")) for c in measures])))


def _quantiles(sketch: str, step: int) -> Column:
    """The sketch's values at equally spaced shares, each with a step that a value adds to a running difference."""
    ranks = F.array(*[F.lit((i + 0.5) / GRID) for i in range(GRID)])
    return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda v: F.struct(v.alias("value"), F.lit(step).alias("step")))


def month_drift(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per measure and month whose previous calendar month has rows too: missing_prev, missing, and distance,
    from 0 (same distribution) to 1, with an error below 0.01; null when either month has no value."""
    months = measure_distributions(rows, measures).withColumn("_month", month_index())
    before = months.select("measure", (F.col("_month") + 1).alias("_month"), F.col("missing").alias("missing_prev"),
                           F.col("sketch").alias("_before"))
    pairs = months.join(before, ["measure", "_month"]).withColumn("_steps", F.array_sort(F.concat(_quantiles("sketch", 1), _quantiles("_before", -1))))
    start = F.expr("named_struct('gap', 0, 'widest', 0, 'value', double(null))")
    # Shares are compared where the value changes, after all steps at the value before.
    widest = F.aggregate("_steps", start, lambda at, step: F.struct(
        (at["gap"] + step["step"]).alias("gap"),
        F.when(at["value"] == step["value"], at["widest"]).otherwise(F.greatest(at["widest"], F.abs(at["gap"]))).alias("widest"),
        step["value"].alias("value")), lambda at: at["widest"])
    return pairs.select("year", "month", "measure", "missing_prev", "missing", (widest / GRID).alias("distance"))
