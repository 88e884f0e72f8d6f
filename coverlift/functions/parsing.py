"""Parse dates, amounts and holding keys from the string columns of the raw extracts.

Leading and trailing spaces are ignored, and malformed values become null. Each cast is guarded by a
regex because Spark's casts are too lenient: they accept ``2020`` as a date and ``NaN`` or ``1d`` as a number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_PATTERN = r"^ *(?!0000)\d{4}-\d{1,2}-\d{1,2}(?:[ T]|\z)"
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
KEY_PATTERN = r"^ *[+-]?\d++(?:\.0*+)? *\z"

# Raw string columns to parse, grouped by target type.
DATE_COLUMNS = (
    "issue_date",
    "term_date",
    "begin_dt",
    "owner_dob",
    "insured_dob",
    "first_plan",
)
KEY_COLUMNS = ("hldg_key",)
NUMBER_COLUMNS = (
    "premium",
    "prem_hist",
    "prem_sparc",
    "prem_siera",
    "perm_face_amount",
    "term_face_amount",
    "ntl_face_amount",
    "di_premium",
    "di_ben",
    "accum_val_net_prem_amt",
    "fa_init_pay",
    "va_init_pay",
)
COLUMN_TYPES = {
    **dict.fromkeys(DATE_COLUMNS, "date"),
    **dict.fromkeys(KEY_COLUMNS, "key"),
    **dict.fromkeys(NUMBER_COLUMNS, "number"),
}


def parse_date(column: str) -> Column:
    """Parse a valid year-month-day date, ignoring any time component after a space or ``T``."""
    return F.expr(
        f"if(`{column}` RLIKE r'{DATE_PATTERN}', try_cast(`{column}` AS date), NULL)"
    )


def parse_number(column: str) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    # Modulo infinity preserves finite values and turns an overflow into NaN, so only one cast is needed.
    cast_sql = f"nanvl(try_cast(`{column}` AS double) % double('Infinity'), NULL)"
    return F.expr(f"if(`{column}` RLIKE r'{NUMBER_PATTERN}', {cast_sql}, NULL)")


def parse_key(column: str) -> Column:
    """Parse a 64-bit integer key without precision loss. ``012`` and ``12.0`` both parse as 12."""
    cast_sql = f"try_cast(substring_index(`{column}`, '.', 1) AS bigint)"
    return F.expr(f"if(`{column}` RLIKE r'{KEY_PATTERN}', {cast_sql}, NULL)")


PARSERS = {"date": parse_date, "number": parse_number, "key": parse_key}


def parse_column(column: str) -> Column:
    """Parse a raw column according to its type in ``COLUMN_TYPES``."""
    return PARSERS[COLUMN_TYPES[column]](column)


def parse_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Replace the date, amount and key columns of a raw table with their parsed values."""
    return raw_df.withColumns(
        {name: parse_column(name) for name in raw_df.columns if name in COLUMN_TYPES}
    )
