"""Derive risk classes from life underwriting codes and disability occupation classes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlift.functions.text import recode

# Underwriting code -> risk class: codes shared by all life lines, followed by line-specific additions.
COMMON_CODES = {
    "UP": "UP",
    "UPNT": "UP",
    "SPNT": "SPNT",
    "PNS": "SPNT",
    "NTP": "SPNT",
    "NT": "NT",
    "SNS": "NT",
    "NA": "NT",
    "SPT": "SPT",
    "T": "T",
    "SS": "T",
}
WHOLE_LIFE_CODES = COMMON_CODES | {"SINT": "NT", "SNT": "NT", "SIT": "T", "ST": "T"}
TERM_CODES = COMMON_CODES | {"SNT": "NT", "PT": "SPT", "ST": "T"}
NON_TRADITIONAL_CODES = COMMON_CODES | {"SINT": "NT", "SIT": "T"}

LIFE_RISK_CLASSES = tuple(sorted(set(COMMON_CODES.values())))

# Occupation classes: the valid format, the classes that are not collapsed, and missing-value placeholders.
OCCUPATION_PATTERN = r"^[1-6][A-Za-z]\z"
DISTINCT_OCCUPATIONS = ("3A", "3P", "4A", "4P", "5A", "5P")
MISSING_OCCUPATIONS = ("", "NA")


@dataclass(frozen=True)
class UnderwritingRiskRule:
    """Risk rule for a life product line, based on an exact-match lookup of underwriting codes."""

    codes: Mapping[str, str]
    column: str = "risk"
    guard: str = "unknown_risk"

    def risk_class(self) -> Column:
        """Return the risk class for the code, or null if the code is missing or unknown."""
        return recode(F.col(self.column), self.codes)

    def is_bad(self) -> Column:
        """Return whether the code is non-null and absent from the mapping."""
        return F.isnotnull(self.column) & F.isnull(self.risk_class())


@dataclass(frozen=True)
class OccupationRiskRule:
    """Risk rule for disability cover. A class is a digit and a letter, with rare letters mapped to A."""

    column: str = "occupation_class"
    guard: str = "malformed_occupation"

    def risk_class(self) -> Column:
        """Return the collapsed occupation class, or null if the value is missing or malformed."""
        raw_class = F.col(self.column)
        upper_class = F.upper(raw_class)
        fallback_class = F.concat(F.substring(raw_class, 1, 1), F.lit("A"))
        collapsed_class = F.when(
            upper_class.isin(*DISTINCT_OCCUPATIONS), upper_class
        ).otherwise(fallback_class)
        return F.when(raw_class.rlike(OCCUPATION_PATTERN), collapsed_class)

    def is_bad(self) -> Column:
        """Return whether the value is non-null and neither a valid class nor a missing-value placeholder."""
        raw_class = F.col(self.column)
        return (
            raw_class.isNotNull()
            & ~raw_class.isin(*MISSING_OCCUPATIONS)
            & ~raw_class.rlike(OCCUPATION_PATTERN)
        )
