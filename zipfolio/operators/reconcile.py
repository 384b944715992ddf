"""Multiset comparison of two tables with the same schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _plain(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def reconcile(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose count differs between ``left`` and ``right``: ``side`` ('left_only' when left holds the
    row more often, else 'right_only'), ``n`` (the difference), then the columns.  Null equals null.
    Column names and types must match in order (nullability is ignored), else ``ValueError``.

    Both tables are tagged +1 / -1 and summed per distinct row in one aggregate, so equal rows cancel
    without a join and repeated rows collapse before the shuffle.
    """
    if _plain(left.schema) != _plain(right.schema):
        raise ValueError(f"schemas differ: {_plain(left.schema)} vs {_plain(right.schema)}")
    cols = left.columns
    tagged = left.withColumn("_d", F.lit(1)).unionByName(right.withColumn("_d", F.lit(-1)))
    diff = tagged.groupBy(*cols).agg(F.sum("_d").alias("_d")).where(F.col("_d") != 0)
    side = F.when(F.col("_d") > 0, F.lit("left_only")).otherwise(F.lit("right_only"))
    return diff.select(side.alias("side"), F.abs("_d").cast("bigint").alias("n"), *cols)
