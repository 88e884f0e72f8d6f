"""Resolve a life policy's annual premium from the four source systems that report it.

The expressions read the raw columns of a life table and only parse a fallback column when it is needed.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlift.functions.dates import day
from coverlift.functions.parsing import parse_column

# Last issue date for which the legacy administration system is authoritative.
SYSTEM_CUTOVER_DATE = date(2018, 12, 31)


def _premium_candidates(cutover_date: date) -> dict[str, Column]:
    """Map each premium column to its value (null where not applicable), in order of precedence.

    If the issue date is null, both administration systems remain eligible.
    """
    issue_date = parse_column("issue_date")
    cutover_lit = day(cutover_date)
    return {
        "premium": F.nullif(parse_column("premium"), F.lit(0.0)),
        "prem_hist": parse_column("prem_hist"),
        "prem_sparc": F.when(issue_date > cutover_lit, None).otherwise(
            parse_column("prem_sparc")
        ),
        "prem_siera": F.when(issue_date <= cutover_lit, None).otherwise(
            parse_column("prem_siera")
        ),
    }


def premium_source(cutover_date: date = SYSTEM_CUTOVER_DATE) -> Column:
    """Return the name of the column that supplies the premium, or ``none``."""
    source_names = (
        F.when(value.isNotNull(), name)
        for name, value in _premium_candidates(cutover_date).items()
    )
    return F.coalesce(*source_names, F.lit("none"))


def resolved_premium(
    floor_at_zero: bool, cutover_date: date = SYSTEM_CUTOVER_DATE
) -> Column:
    """Return the highest-precedence valid premium. ``floor_at_zero`` replaces negatives and nulls with 0."""
    premium = F.coalesce(*_premium_candidates(cutover_date).values())
    return F.greatest(premium, F.lit(0.0)) if floor_at_zero else premium
