"""The reporting period of a credit row.

The monthly files carry their period only in their name, ``zip9_coded_YYYYMM_pv.csv``; rows keep that name in
``source_file``.  These helpers turn the name into integer ``year`` and ``month`` columns and back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of a monthly credit file: zip9_coded_<year><month>_pv.csv
SOURCE_FILE_PATTERN = r"^zip9_coded_([0-9]{4})([0-9]{2})_pv\.csv$"


def source_file_name(year: int, month: int) -> str:
    """File name of one period's credit delivery."""
    return f"zip9_coded_{year:04d}{month:02d}_pv.csv"


def period_month(source_file: str | Column = "source_file") -> Column:
    """Month (1-12) named by ``source_file``; null when the name does not parse or the month is out of range."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    month = F.regexp_extract(c, SOURCE_FILE_PATTERN, 2).try_cast("int")
    return F.when(month.between(1, 12), month)


def period_year(source_file: str | Column = "source_file") -> Column:
    """Year named by ``source_file``; null when the name does not follow the pattern or the month is not 1-12."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.when(period_month(c).isNotNull(), F.regexp_extract(c, SOURCE_FILE_PATTERN, 1).try_cast("int"))


def is_period(year: int, month: int | None = None, source_file: str = "source_file") -> Column:
    """Rows of one period, or of one year when ``month`` is None.  The file name pattern is anchored, so the
    rows of a period are exactly those whose ``source_file`` equals that period's file name: an equality
    (or IN) filter that Parquet can push down to skip row groups, instead of a regular expression."""
    months = range(1, 13) if month is None else [int(month)]
    names = [source_file_name(int(year), m) for m in months]
    return F.col(source_file) == names[0] if len(names) == 1 else F.col(source_file).isin(names)


def period_label(year: str | Column = "year", month: str | Column = "month") -> Column:
    """``YYYY/MM`` label of a period, as the dashboard shows it."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.format_string("%04d/%02d", y, m)


def month_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0, so that consecutive calendar months differ by one (December -> January too)."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)
