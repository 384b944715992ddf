"""Column layouts of every table the engine reads or writes.

Column order is part of each layout: the monthly credit file binds its 53 columns by position, and the
processed store keeps the 63 processed columns in a fixed order.  Loan slots are a repeating group
({mortgage, homeequity} x 1..5 x {limit, balance, open}) flattened into named columns; the helpers below
generate those names from the slot description instead of spelling them out.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAN_FAMILIES = ("mortgage", "homeequity")
SLOTS = (1, 2, 3, 4, 5)
SLOT_PARTS = ("limit", "balance", "open")


def slot_columns(family: str, slot: int) -> list[str]:
    """The limit, balance and open-share columns of one loan slot, e.g. ``mortgage3_limit``."""
    return [f"{family}{slot}_{part}" for part in SLOT_PARTS]


def slot_limits(family: str) -> list[str]:
    """The five limit columns of a loan family."""
    return [f"{family}{i}_limit" for i in SLOTS]


def _family_block(family: str, total_name: str) -> list[str]:
    cols = [c for i in SLOTS for c in slot_columns(family, i)]
    cols += [f"total_{total_name}_limit", f"total_{total_name}_balance", f"total_{total_name}_trades",
             f"{family}1_loan_to_value"]
    return cols


# The 51 numeric measures of a monthly credit row, in file order.
MEASURES: list[str] = (
    ["bankcard_limit", "bankcard_balance", "bankcard_trades", "bankcard_util",
     "total_revolving_limit", "total_revolving_balance", "total_revolving_trades", "total_revolving_util"]
    + _family_block("mortgage", "mortgage")
    + _family_block("homeequity", "homeequity")
    + ["autoloan_open", "studentloan_open", "bankcard_open", "homeequity_open", "mortgage_open"]
)

KEYS = ["zip5", "zip9_code"]
SNAPSHOT_COLUMNS: list[str] = KEYS + MEASURES  # the fixed 53-column monthly layout
DELIVERY_COLUMNS = ["source_file", "received_at"]

DEMOGRAPHIC_VALUES = ["age", "household_count", "person_count", "homebuyers", "first_homebuyers"]
DEMOGRAPHIC_COLUMNS = KEYS + DEMOGRAPHIC_VALUES

DERIVED_COLUMNS = ["count_mtg_event", "count_heq_event", "mtg_heq_valid_flag"]
GEOGRAPHY_VALUES = ["state", "major_city"]
PROCESSED_COLUMNS: list[str] = SNAPSHOT_COLUMNS + DEMOGRAPHIC_VALUES + DERIVED_COLUMNS + GEOGRAPHY_VALUES
PERIOD_COLUMNS = ["year", "month"]

# Numeric columns that keep their gaps when everything else is filled with zero.
IMPUTE_EXCEPTIONS = ("bankcard_util", "total_revolving_util", "mortgage1_loan_to_value")

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("zip5", T.StringType()), T.StructField("zip9_code", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)

DELIVERY_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("received_at", T.TimestampNTZType())]
)

DEMOGRAPHIC_SCHEMA = T.StructType([
    T.StructField("zip5", T.StringType()),
    T.StructField("zip9_code", T.LongType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("household_count", T.IntegerType()),
    T.StructField("person_count", T.IntegerType()),
    T.StructField("homebuyers", T.IntegerType()),
    T.StructField("first_homebuyers", T.IntegerType()),
])

GEOGRAPHY_SCHEMA = T.StructType([
    T.StructField("zip5", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("major_city", T.StringType()),
])

PROCESSED_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + DEMOGRAPHIC_SCHEMA.fields[2:]
    + [T.StructField("count_mtg_event", T.IntegerType()),
       T.StructField("count_heq_event", T.IntegerType()),
       T.StructField("mtg_heq_valid_flag", T.BooleanType()),
       T.StructField("state", T.StringType()),
       T.StructField("major_city", T.StringType())]
)

PERIOD_FIELDS = [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
STORED_SCHEMA = T.StructType(PROCESSED_SCHEMA.fields + PERIOD_FIELDS)

REPORT_SCHEMA = T.StructType([
    T.StructField("zip5", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("bankcard_limit_avg", T.DoubleType()),
    T.StructField("bankcard_balance_avg", T.DoubleType()),
    T.StructField("bankcard_trades_avg", T.DoubleType()),
    T.StructField("zip9_code_count", T.LongType()),
    T.StructField("covered_major_cities", T.StringType()),
    T.StructField("household_count_total", T.LongType()),
    T.StructField("person_count_total", T.LongType()),
    T.StructField("homebuyers_total", T.LongType()),
    T.StructField("first_homebuyers_total", T.LongType()),
])
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

# Report columns a map or a numeric filter can show.
REPORT_METRICS = [c for c in REPORT_COLUMNS if c not in ("zip5", "state", "covered_major_cities")]

BOUNDARY_GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
