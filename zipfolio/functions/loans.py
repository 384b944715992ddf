"""Loan-slot features of a credit row.

Each of the ten loan slots (five mortgage, five home-equity) has a limit, a balance and an open share.
A slot is *in use* when its limit is non-zero, negatives included; slots need not be contiguous.  A slot is
*consistent* when its three values are all zero or all non-zero: an undrawn line (limit set, zero balance)
is inconsistent.  Null and NaN count as zero, which is also what they become after imputation.

The expressions are generated as SQL text from the slot description and parsed by Spark in one call: a
flag over thirty columns is a large expression tree, and building it node by node from Python costs far
more driver time than running it.  ``clean=True`` drops the null and NaN guards for input that has already
been imputed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zipfolio.schemas import LOAN_FAMILIES, SLOTS, slot_columns, slot_limits


def nonzero_sql(name: str, clean: bool = False) -> str:
    """SQL for 'value is present, not NaN and not zero' (never null)."""
    if clean:
        return f"(`{name}` <> 0)"
    return f"coalesce(`{name}` <> 0 AND NOT isnan(`{name}`), false)"


def slots_in_use_sql(family: str, clean: bool = False) -> str:
    return " + ".join(f"CAST({nonzero_sql(c, clean)} AS INT)" for c in slot_limits(family))


def consistent_sql(clean: bool = False) -> str:
    parts = []
    for family in LOAN_FAMILIES:
        for i in SLOTS:
            lim, bal, opn = (nonzero_sql(c, clean) for c in slot_columns(family, i))
            parts.append(f"({lim} = {bal} AND {bal} = {opn})")
    return " AND ".join(parts)


def count_slots_in_use(family: str, clean: bool = False) -> Column:
    """Number (0-5, int) of the family's five limits that are non-zero."""
    return F.expr(slots_in_use_sql(family, clean))


def count_mortgages(clean: bool = False) -> Column:
    return count_slots_in_use("mortgage", clean).alias("count_mtg_event")


def count_home_equity(clean: bool = False) -> Column:
    return count_slots_in_use("homeequity", clean).alias("count_heq_event")


def loans_consistent(clean: bool = False) -> Column:
    """``mtg_heq_valid_flag``: in each of the ten slots, limit, balance and open share are all non-zero or
    all zero.  Never null."""
    return F.expr(consistent_sql(clean)).alias("mtg_heq_valid_flag")
