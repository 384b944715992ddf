"""Column profiles and filters behind an interactive table explorer.

The explorer offers one filter per column, chosen by profiling the column on the rows that earlier filters
left: a column with fewer than 10 distinct values is categorical (whatever its type); otherwise numeric
columns get a range slider, timestamps a date range and everything else a case-insensitive regular
expression.  Profiles are single aggregate jobs that return a handful of numbers; filters are plain
``where`` clauses that Spark pushes down to the scan where it can.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATEGORICAL_BELOW = 10
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

_TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def kind_for(data_type: T.DataType, n_distinct: int) -> str:
    """Filter kind of a column: categorical, numeric, datetime or text (tested in that order)."""
    if n_distinct < CATEGORICAL_BELOW:
        return "categorical"
    if isinstance(data_type, T.NumericType):
        return "numeric"
    if isinstance(data_type, _TIMESTAMP_TYPES):
        return "datetime"
    return "text"


def _stack(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def filter_kinds(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``n_distinct`` (exact count of distinct non-null values) and
    ``kind``.  One aggregate over all columns."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(f"_{i}") for i, c in enumerate(columns)]).first()
    types = {f.name: f.dataType for f in df.schema.fields}
    out = [(c, int(counts[f"_{i}"]), kind_for(types[c], int(counts[f"_{i}"]))) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(out, "column_name string, n_distinct bigint, kind string")


def sketchable(c: Column, data_type: T.DataType) -> Column:
    """A value a sketch accepts (int, long or string) that is distinct exactly when the
    input value is: integers as long, text as is, everything else as its 64-bit hash (null stays null)."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    if isinstance(data_type, T.StringType):
        return c
    return F.when(c.isNotNull(), F.xxhash64(c))


def approx_distinct(c: Column, data_type: T.DataType, lg_entries: int = 14) -> Column:
    """Theta-sketch estimate of distinct non-null values: exact up to 2^lg_entries values, about 1% off above.
    The sketch is a compact binary buffer, so dozens of columns can be estimated in one aggregate."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(sketchable(c, data_type), lg_entries))


def approx_filter_kinds(df: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Filter kinds for a large table in one aggregate over every column.  The kinds are exact, because the
    counts that decide them lie far below the size up to which the sketches are exact."""
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = df.agg(*[approx_distinct(F.col(c), types[c], lg_entries).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    out = [(c, kind_for(types[c], int(n)), int(n)) for c, n in zip(df.columns, counts, strict=True)]
    return df.sparkSession.createDataFrame(out, "column_name string, kind string, approx_distinct bigint")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The choices of a categorical filter: each distinct value (null included) as text, with its rows."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def numeric_ranges(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Slider ranges: per numeric column, min and max over non-null values and step (max - min) / 100,
    as doubles (all null for a column without values).  One aggregate, then one row per column."""
    columns = list(columns or numeric_columns(df))
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("min_value"),
                     F.col(f"hi{i}").alias("max_value")) for i, c in enumerate(columns)]
    long = wide.select(_stack(rows))
    return long.orderBy("pos").select("column_name", "min_value", "max_value",
                                      ((F.col("max_value") - F.col("min_value")) / 100).alias("step"))


# -------------------------------------------------------------------------------------------- filters

def filter_categorical(df: DataFrame, column: str, values: Sequence[Any] | None = None) -> DataFrame:
    """Keep rows whose value is one of ``values``; ``None`` among them selects null.  With no choice
    (``values`` is None) every value is chosen and all rows stay."""
    if values is None:
        return df
    plain = [v for v in values if v is not None]
    conds = []
    if plain:
        conds.append(F.col(column).isin(plain))
    if any(v is None for v in values):
        conds.append(F.col(column).isNull())
    if not conds:
        return df.where(F.lit(False))
    return df.where(reduce(lambda a, b: a | b, conds))


def filter_numeric_range(df: DataFrame, column: str, low: float | None = None,
                         high: float | None = None) -> DataFrame:
    """Keep rows with ``low <= value <= high``; a missing bound is the column's own minimum or maximum,
    so the default keeps every non-null row.  Null never passes."""
    c = F.col(column)
    cond = c.isNotNull()
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return df.where(cond)


def _midnight(d: date | datetime | str) -> Column:
    if isinstance(d, datetime):
        d = d.date()
    text = d.isoformat() if isinstance(d, date) else str(d)[:10]
    return F.to_timestamp_ntz(F.lit(text + " 00:00:00"))


def filter_date_range(df: DataFrame, column: str, start: date | str | None = None,
                      end: date | str | None = None) -> DataFrame:
    """Keep rows whose timestamp lies between midnight at the start of ``start`` and midnight at the start
    of ``end``, both inclusive (so later times on the end date fail).  Applied only when both dates are
    given; null never passes."""
    if start is None or end is None:
        return df
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.TimestampType):
        c = F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return df.where((c >= _midnight(start)) & (c <= _midnight(end)))


def text_predicate(column: str, pattern: str) -> Column:
    """Case-insensitive (all letters, not only ASCII), unanchored regular expression on the value as text."""
    return F.col(column).cast("string").rlike("(?iu)" + pattern)


def filter_text(df: DataFrame, column: str, pattern: str | None) -> DataFrame:
    """Keep rows whose text matches ``pattern`` anywhere; null never matches; an empty pattern keeps all."""
    if not pattern:
        return df
    return df.where(text_predicate(column, pattern))


def coerce_datetimes(df: DataFrame) -> DataFrame:
    """Turn text columns into ``timestamp_ntz`` (wall-clock time kept) when every non-null value starts
    with an ISO ``yyyy-MM-dd`` date and parses whole; other columns are returned unchanged.  The ISO prefix
    rule keeps codes such as ZIP ``10001`` from being read as years.  One aggregate decides all columns."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df

    def bad(c: str) -> Column:
        x = F.col(c)
        ok = x.rlike(ISO_DATE_PREFIX) & x.try_cast("timestamp_ntz").isNotNull()
        return F.count_if(x.isNotNull() & ~ok)

    got = df.agg(*[bad(c).alias(f"_{i}") for i, c in enumerate(text_cols)]).first()
    convert = {c for i, c in enumerate(text_cols) if got[f"_{i}"] == 0}
    return df.select(*[F.col(c).try_cast("timestamp_ntz").alias(c) if c in convert else F.col(c)
                       for c in df.columns])


# ------------------------------------------------------------------------------------------- explorer

@dataclass
class ColumnFilter:
    """One explorer filter.  ``kind`` is chosen from the profile when not given.  ``value`` is a list of
    choices (categorical), a (low, high) pair (numeric), a (start, end) pair (datetime) or a pattern
    (text); None means the filter's default, which keeps every row the kind allows."""

    column: str
    value: Any = None
    kind: str | None = None
    profile: dict[str, Any] = field(default_factory=dict)


def profile_column(df: DataFrame, column: str) -> dict[str, Any]:
    """Profile one column on ``df``: kind, and the defaults its filter offers (choices, range, dates)."""
    n = df.select(F.count_distinct(column).alias("n")).first()["n"]
    kind = kind_for(df.schema[column].dataType, n)
    prof: dict[str, Any] = {"kind": kind, "n_distinct": n}
    if kind == "categorical":
        prof["choices"] = [r[0] for r in df.select(column).distinct().collect()]
    elif kind in ("numeric", "datetime"):
        r = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
        prof["min"], prof["max"] = r["lo"], r["hi"]
        if kind == "numeric" and r["lo"] is not None:
            prof["step"] = (float(r["hi"]) - float(r["lo"])) / 100
    return prof


def explore(df: DataFrame, filters: Sequence[ColumnFilter]) -> DataFrame:
    """Apply explorer filters in order (ANDed).  Each column is profiled on the rows the earlier filters
    left, which decides its kind and its default.  An empty list returns the input."""
    for f in filters:
        f.profile = profile_column(df, f.column)
        kind = f.kind or f.profile["kind"]
        if kind == "categorical":
            values = f.value if f.value is not None else f.profile.get("choices")
            df = filter_categorical(df, f.column, values)
        elif kind == "numeric":
            lo, hi = f.value if f.value is not None else (f.profile.get("min"), f.profile.get("max"))
            df = filter_numeric_range(df, f.column, lo, hi)
        elif kind == "datetime":
            if f.value is not None:
                df = filter_date_range(df, f.column, *f.value)
        else:
            df = filter_text(df, f.column, f.value)
    return df
