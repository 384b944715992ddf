"""Key checks: null keys, repeated keys, and uniqueness of lookup keys.

Repeated keys are found with a grouped count (partial aggregation first, so a key held by a third of the
rows is counted without landing whole on one task) joined back on the key; the join's skewed keys are
split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_key_status(df: DataFrame, key: str = "zip9_code") -> DataFrame:
    """Add ``key_status``: 'null_key' for a null key, 'repeated_key' for every row whose key occurs more than
    once, else 'ok'.  Nothing is dropped or changed."""
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key, F.lit(True).alias("_repeated")))
    joined = df.join(repeated, key, "left")
    status = (F.when(F.col(key).isNull(), F.lit("null_key"))
              .when(F.col("_repeated"), F.lit("repeated_key"))
              .otherwise(F.lit("ok")))
    return joined.select(*df.columns, status.alias("key_status"))


def require_unique_key(df: DataFrame, key: str, what: str = "table") -> DataFrame:
    """Return ``df`` unchanged after checking that ``key`` is never null and never repeated; raise
    ``ValueError`` otherwise.  One aggregate job."""
    got = df.agg(F.count(F.lit(1)).alias("n"), F.count(key).alias("n_key"),
                 F.count_distinct(key).alias("n_distinct")).first()
    if got["n_key"] != got["n"]:
        raise ValueError(f"{what}: {got['n'] - got['n_key']} rows have a null {key}")
    if got["n_distinct"] != got["n_key"]:
        raise ValueError(f"{what}: {got['n_key'] - got['n_distinct']} repeated values of {key}")
    return df


def repeated_keys(df: DataFrame, keys: list[str], key: str) -> DataFrame:
    """Per (keys..., key) with a non-null ``key`` occurring more than once: ``n_rows`` (occurrences) and
    ``n_versions`` (distinct whole rows among them).  Whole rows are de-duplicated first with a partial
    aggregate, so repeated copies collapse before the shuffle."""
    whole = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (whole.groupBy(*keys, key)
            .agg(F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1))
