"""Date arithmetic expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(value: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return F.expr(f"DATE '{value.isoformat()}'")


def add_years(start_date: Column, years: Column | int) -> Column:
    """Add years to a date. 29 February becomes 28 February in non-leap years."""
    return F.add_months(start_date, years * 12)


def years_between(
    start_date: Column, end_date: Column, decimals: int, days_per_year: float = 365
) -> Column:
    """Return the rounded number of years from ``start_date`` to ``end_date``, using a fixed year length."""
    return F.round(F.datediff(end_date, start_date) / days_per_year, decimals)


def prior_year_anniversary(issue_date: Column, target_date: Column) -> Column:
    """Return the anniversary in the calendar year before ``target_date``, or ``target_date`` if issued after it."""
    anniversary = add_years(issue_date, F.year(target_date) - F.year(issue_date) - 1)
    return F.when(issue_date > target_date, target_date).otherwise(anniversary)


def latest_anniversary(issue_date: Column, target_date: Column) -> Column:
    """Return the latest anniversary (or the issue date) on or before ``target_date``; null if issued after it."""
    years = F.year(target_date) - F.year(issue_date)
    anniversary = add_years(issue_date, years)
    latest = F.when(anniversary <= target_date, anniversary).otherwise(
        add_years(issue_date, years - 1)
    )
    return F.when(issue_date <= target_date, latest)
