"""The monthly transformation: 53 credit columns in, 63 processed columns out.

    credit ⋈ demographics (inner, on zip9_code) → fill gaps with 0 → loan counts and consistency flag
           → ⟕ geography (exact zip5) → processed layout

Everything is built from Spark built-ins and runs as one lazy plan: one shuffle join with the demographic
listing (which has the credit data's own grain, so it is never broadcast), a broadcast lookup of the
ZIP geography behind a size check, and one projection for the derived columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipfolio import schemas
from zipfolio.functions import loans


def join_demographics(credit: DataFrame, demographics: DataFrame) -> DataFrame:
    """Inner equi-join on ``zip9_code`` alone: null codes never match, a code listed twice yields two rows,
    a credit row without a listing vanishes.  The credit row's ``zip5`` wins.  Output: the credit columns
    in their order, then the five demographic values, unchanged.  Extra credit columns (such as ``year``,
    ``month``) are carried along after the 53."""
    extra = [c for c in credit.columns if c not in schemas.SNAPSHOT_COLUMNS]
    demo = demographics.select("zip9_code", *schemas.DEMOGRAPHIC_VALUES)
    joined = credit.join(demo, "zip9_code", "inner")
    return joined.select(*schemas.SNAPSHOT_COLUMNS, *schemas.DEMOGRAPHIC_VALUES, *extra)


def impute_numeric(df: DataFrame, exceptions: tuple[str, ...] = schemas.IMPUTE_EXCEPTIONS,
                   value: float = 0) -> DataFrame:
    """Fill null and NaN with zero in every numeric column except ``exceptions`` (by default the two
    utilisation ratios and the first mortgage's loan-to-value).  Idempotent."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in exceptions
               and f.name not in schemas.KEYS and f.name not in schemas.PERIOD_COLUMNS]
    return df.fillna(value, subset=numeric) if numeric else df


def with_loan_features(df: DataFrame, imputed: bool = False) -> DataFrame:
    """Add ``count_mtg_event``, ``count_heq_event`` and ``mtg_heq_valid_flag`` (never null).  With
    ``imputed`` the slot columns are known to hold no null or NaN, and the simpler expressions are used."""
    return df.withColumns({
        "count_mtg_event": loans.count_slots_in_use("mortgage", imputed),
        "count_heq_event": loans.count_slots_in_use("homeequity", imputed),
        "mtg_heq_valid_flag": loans.loans_consistent(imputed),
    })


def join_geography(df: DataFrame, geography: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``state`` and ``major_city`` by exact ``zip5`` lookup (case, spaces and leading zeros matter);
    both null when the code is unknown or null.  The row count never changes: the geography key is unique.
    With ``strict`` an unknown or null ZIP code is an error instead (checked with one anti-join job).
    """
    geo = geography.select("zip5", "state", "major_city")
    if strict:
        unknown = df.select("zip5").join(geo.select("zip5"), "zip5", "left_anti").limit(5).collect()
        if unknown:
            raise ValueError(f"ZIP codes missing from the geography, e.g. {[r['zip5'] for r in unknown]}")
    return df.join(geo, "zip5", "left").select(*df.columns, "state", "major_city")


def transform_credit(credit: DataFrame, demographics: DataFrame, geography: DataFrame) -> DataFrame:
    """The monthly transformation.  Output: the 63 processed columns in order, followed by any extra
    credit columns (such as ``year`` and ``month``)."""
    extra = [c for c in credit.columns if c not in schemas.SNAPSHOT_COLUMNS]
    merged = join_demographics(credit.select(*schemas.SNAPSHOT_COLUMNS, *extra), demographics)
    filled = impute_numeric(merged)
    featured = with_loan_features(filled, imputed=True)
    out = join_geography(featured, geography)
    return out.select(*schemas.PROCESSED_COLUMNS, *extra)


def pack_measures(df: DataFrame) -> DataFrame:
    """Gather the 51 measure columns into one ``measures`` array (file order), keeping the other columns.
    A compact view of the processed layout for comparisons and exports."""
    rest = [c for c in df.columns if c not in schemas.MEASURES]
    packed = F.array(*[F.col(c) for c in schemas.MEASURES]).alias("measures")
    pos = rest.index("zip9_code") + 1
    return df.select(*rest[:pos], packed, *rest[pos:])


def unpack_measures(df: DataFrame) -> DataFrame:
    """Inverse of :func:`pack_measures`."""
    pos = df.columns.index("measures")
    before, after = df.columns[:pos], df.columns[pos + 1:]
    spread = [F.col("measures")[i].alias(c) for i, c in enumerate(schemas.MEASURES)]
    return df.select(*before, *spread, *after)
