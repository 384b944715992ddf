"""Building blocks of the DuckDB reference SQL that states what the jobs return.

Each statement reads the source tables as views named after them (``credit_snapshots``, ``demographics``,
``zip_geography``, ``region_zips``, ...).  The statements are assembled from the same column layouts the
engine uses, so the 51 measure columns are never spelled out by hand.  DuckDB differs from Spark in a few
places, handled here: rounding goes through the shortest decimal text of the double (Spark rounds half up
on that text), a zero weight sum gives null through ``NULLIF``, integer sums are cast to ``BIGINT``, and an
empty city list is ``''``.
"""

from __future__ import annotations

from zipfolio import schemas

_PAT = r"^zip9_coded_([0-9]{4})([0-9]{2})_pv\.csv$"
_MONTH_RAW = f"TRY_CAST(NULLIF(regexp_extract(source_file, '{_PAT}', 2), '') AS INTEGER)"
_YEAR_RAW = f"TRY_CAST(NULLIF(regexp_extract(source_file, '{_PAT}', 1), '') AS INTEGER)"
_MONTH = f"(CASE WHEN {_MONTH_RAW} BETWEEN 1 AND 12 THEN {_MONTH_RAW} END)"
_YEAR = f"(CASE WHEN {_MONTH_RAW} BETWEEN 1 AND 12 THEN {_YEAR_RAW} END)"

SNAP = ", ".join(schemas.SNAPSHOT_COLUMNS)
DOUBLE_FILLED = [c for c in schemas.MEASURES if c not in schemas.IMPUTE_EXCEPTIONS] + ["age"]
INT_FILLED = ["household_count", "person_count", "homebuyers", "first_homebuyers"]

# credit rows with their period
CREDIT = f"(SELECT *, {_YEAR} AS year, {_MONTH} AS month FROM credit_snapshots)"


def number(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END)"


def count_slots(family: str) -> str:
    return " + ".join(f"(CASE WHEN {number(c)} <> 0 THEN 1 ELSE 0 END)" for c in schemas.slot_limits(family))


def flag() -> str:
    parts = []
    for fam in schemas.LOAN_FAMILIES:
        for i in schemas.SLOTS:
            cols = schemas.slot_columns(fam, i)
            on = " AND ".join(f"{number(c)} <> 0" for c in cols)
            off = " AND ".join(f"{number(c)} = 0" for c in cols)
            parts.append(f"(({on}) OR ({off}))")
    return " AND ".join(parts)


def delivered(year: int, month: int) -> str:
    """One period's delivered rows as is."""
    return f"(SELECT * FROM {CREDIT} WHERE year = {year} AND month = {month})"


def current(where: str = "TRUE", pick: str = "max") -> str:
    """Current versions: latest received_at per (period, zip9_code), identical rows once; null codes only
    de-duplicated.  ``pick="min"`` gives the first delivered versions instead."""
    return f"""(WITH d AS (SELECT DISTINCT {SNAP}, year, month, received_at FROM {CREDIT} WHERE {where}),
     l AS (SELECT year, month, zip9_code, {pick}(received_at) AS latest_at FROM d
           WHERE zip9_code IS NOT NULL GROUP BY year, month, zip9_code)
SELECT d.* FROM d JOIN l ON d.year IS NOT DISTINCT FROM l.year AND d.month IS NOT DISTINCT FROM l.month
     AND d.zip9_code = l.zip9_code AND d.received_at = l.latest_at
UNION ALL SELECT * FROM d WHERE zip9_code IS NULL)"""


def joined(src: str) -> str:
    """Inner demographic join, credit columns then demographics, no filling; keeps year/month if present."""
    return f"""(SELECT c.*, dm.age, dm.household_count, dm.person_count, dm.homebuyers, dm.first_homebuyers
FROM {src} c JOIN demographics dm ON c.zip9_code = dm.zip9_code)"""


def processed(src: str, extra: str = "") -> str:
    """The 63 processed columns (measures spread), plus ``extra`` columns of the source."""
    filled = []
    for c in schemas.MEASURES:
        filled.append(f"{number('j.' + c)} AS {c}" if c in DOUBLE_FILLED else f"j.{c}")
    filled.append(f"{number('j.age')} AS age")
    filled += [f"CAST(coalesce(j.{c}, 0) AS INTEGER) AS {c}" for c in INT_FILLED]
    derived = [f"CAST({count_slots('mortgage')} AS INTEGER) AS count_mtg_event",
               f"CAST({count_slots('homeequity')} AS INTEGER) AS count_heq_event",
               f"({flag()}) AS mtg_heq_valid_flag", "g.state", "g.major_city"]
    ex = f", {extra}" if extra else ""
    return f"""(SELECT j.zip5, j.zip9_code, {", ".join(filled)}, {", ".join(derived)}{ex}
FROM {joined(src)} j LEFT JOIN zip_geography g ON j.zip5 = g.zip5)"""


def packed(src: str, extra: str = "") -> str:
    """Processed columns with the 51 measures gathered into ``measures``."""
    meas = ", ".join(schemas.MEASURES)
    rest = ", ".join(c for c in schemas.PROCESSED_COLUMNS if c not in schemas.MEASURES and c not in schemas.KEYS)
    ex = f", {extra}" if extra else ""
    return f"SELECT zip5, zip9_code, CAST([{meas}] AS DOUBLE[]) AS measures, {rest}{ex} FROM {src}"


def round3(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE)"


def wavg(x: str) -> str:
    return round3(f"sum({x} * person_count) / NULLIF(sum(person_count), 0)")


def report_measures(extra: str = "") -> str:
    ex = f"{extra}, " if extra else ""
    return f"""{wavg('bankcard_limit')} AS bankcard_limit_avg, {wavg('bankcard_balance')} AS bankcard_balance_avg,
{wavg('bankcard_trades')} AS bankcard_trades_avg, {ex}CAST(count(*) AS BIGINT) AS zip9_code_count,
coalesce(string_agg(DISTINCT major_city, ', ' ORDER BY major_city), '') AS covered_major_cities,
CAST(sum(household_count) AS BIGINT) AS household_count_total, CAST(sum(person_count) AS BIGINT) AS person_count_total,
CAST(sum(homebuyers) AS BIGINT) AS homebuyers_total, CAST(sum(first_homebuyers) AS BIGINT) AS first_homebuyers_total"""


def report(src: str, keys: str = "zip5, state") -> str:
    return f"(SELECT {keys}, {report_measures()} FROM {src} GROUP BY {keys})"


REPORT_COLS = ", ".join(schemas.REPORT_COLUMNS)
APRIL = processed(delivered(2019, 4))
APRIL_REPORT = report(APRIL)
ALL_CURRENT = processed(current("month IS NOT NULL"), "year, month")
MULTI_REPORT = report(ALL_CURRENT, "year, month, zip5, state")
REGION = "(SELECT DISTINCT zip5 FROM region_zips WHERE zip5 IS NOT NULL)"



# The current versions of April 2019, transformed.
APRIL_CURRENT = processed(current("year = 2019 AND month = 4"))
