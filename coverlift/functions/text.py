"""Column expression helpers for strings, flags and static code lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_DIGITS = 5


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Sequence[str]) -> Column:
    """Build an array literal from the given strings."""
    return F.expr(f"array({', '.join(map(sql_literal, values))})")


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def empty_to_null(column: str) -> Column:
    """Replace empty strings with null."""
    return F.expr(f"if(`{column}` = '', NULL, `{column}`)")


def slugify(text: Column | str) -> Column:
    """Lowercase the text and replace each space with an underscore, without trimming."""
    return F.replace(F.lower(text), F.lit(" "), F.lit("_"))


def pad_zip(zip_code: Column) -> Column:
    """Format a numeric ZIP code as a zero-padded string. Longer codes are not truncated."""
    zip_str = zip_code.cast("string")
    return F.when(
        F.length(zip_str) < ZIP_DIGITS, F.lpad(zip_str, ZIP_DIGITS, "0")
    ).otherwise(zip_str)


def recode(code: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the code in ``mapping``, returning null if it is not found."""
    entries = ", ".join(
        sql_literal(text) for entry in mapping.items() for text in entry
    )
    return F.try_element_at(F.expr(f"map({entries})"), code)


def position_in(values: Sequence[str], value: Column) -> Column:
    """Return the 1-based index of ``value`` in ``values``, or null if it is not found.

    Taking ``min`` over indices uses a hash aggregate, whereas ``min`` over strings requires a
    sort aggregate.
    """
    entries = ", ".join(
        f"{sql_literal(text)}, {index}" for index, text in enumerate(values, 1)
    )
    return F.try_element_at(F.expr(f"map({entries})"), value)


def value_at(values: Sequence[str], position: Column) -> Column:
    """Return the value at a 1-based index. This is the inverse of `position_in`."""
    # Spark infers element_at on an array literal as non-nullable, even when the index is null.
    return F.try_element_at(string_array(values), position)
