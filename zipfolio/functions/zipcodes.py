"""ZIP code forms as they arrive in the credit files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clean ZIP5 is exactly five ASCII digits; \z anchors at the very end, so a trailing newline fails.
FIVE_DIGITS = r"^[0-9]{5}\z"


def is_clean_zip5(name: str = "zip5") -> Column:
    """True for exactly five ASCII digits, false otherwise (null for null)."""
    return F.col(name).rlike(FIVE_DIGITS)


def zip5_form(name: str = "zip5") -> Column:
    """Classify a ZIP code text: null, ok, short (1-4 digits), padded (five digits inside white space),
    zip_plus4 (NNNNN-NNNN) or other."""
    c = F.col(name)
    return (F.when(c.isNull(), F.lit("null"))
            .when(c.rlike(FIVE_DIGITS), F.lit("ok"))
            .when(c.rlike(r"^[0-9]{1,4}\z"), F.lit("short"))
            .when(c.rlike(r"^\s*[0-9]{5}\s*\z"), F.lit("padded"))
            .when(c.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.lit("zip_plus4"))
            .otherwise(F.lit("other")))


def repair_zip5(name: str = "zip5") -> Column:
    """The five-digit code that a badly written ZIP code stands for: without white space around it, with lost leading zeros
    put back, or the first part of NNNNN-NNNN.  Null for anything else; a clean code stays as it is."""
    code = F.regexp_replace(F.col(name), r"^[\x09-\x0D\x20]+|[\x09-\x0D\x20]+\z", "")
    return (F.when(code.rlike(r"^[0-9]{1,5}\z"), F.lpad(code, 5, "0"))
            .when(code.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.left(code, F.lit(5))))
