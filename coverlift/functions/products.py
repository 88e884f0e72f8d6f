"""Map a policy's product name or code to a sub-product label. Unrecognised products map to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlift.functions.text import to_flag, slugify

# Whole life: recognised product name prefixes and limited-pay periods in years.
WHOLE_LIFE_PREFIXES = "Whole Life Legacy |House Whole Life "
PAYMENT_YEARS = "10|12|15|20"

# Term life: the three consecutive parts of a product code, and the term lengths that share one label.
TERM_PREFIXES = "HAVENTSIT|HAVENTSE|HAVENTSI|HAVENT|HAVENT2|MMCT|CP|TERM|VT|CVT|ET"
TERM_LENGTHS = "03|5|05|10|15|20|25|30|ART"
TERM_SUFFIXES = "EH|H|G|E|REND"
SHORT_TERM_LENGTHS = "03|5|05"

# Other product lines: LIKE patterns per label. The first match takes precedence.
NON_TRADITIONAL_CODES = {
    "vl_nonprop": ("NONPROP", "ONPROP"),
    "vl_prop": ("STRAT%", "SVUL%", "VL%"),
    "ul": ("UL",),
}
DISABILITY_NAMES = {"radius": ("%RADIUS%",), "max": ("MAX%",)}
FIXED_ANNUITY_NAMES = {
    "odyssey": ("%ODYSSEY%",),
    "index": ("%INDEX%",),
    "voyage": ("%VOYAGE%",),
    "retireease": ("%RETIREEASE%", "%SINGLE PREM IMMEDIATE%"),
}
THIRD_PARTY_ANNUITY_PREFIX = "VA NP"

# Payment modes that indicate no recurring billing.
UNBILLED_MODE_PATTERN = r"^(Unknown)?\z|(?i:NBL|No Bill)"


def _first_matching_label(
    value: Column, patterns_by_label: dict[str, tuple[str, ...]]
) -> Column:
    matches = (
        F.when(value.like(pattern), label)
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    )
    return F.coalesce(*matches)


def whole_life_label(name: Column) -> Column:
    """Extract the label after a recognised prefix, e.g. ``65`` or ``hecv``. A bare ``10`` becomes ``10_pay``."""
    prefix_pattern = f"(?s)^(?:{WHOLE_LIFE_PREFIXES})(?=.)"
    suffix = slugify(F.regexp_replace(name, prefix_pattern, ""))
    label = F.regexp_replace(suffix, rf"^({PAYMENT_YEARS})\z", "$1_pay")
    return F.when(name.rlike(prefix_pattern), label)


def term_label(code: Column) -> Column:
    """Replace each prefix-length-suffix match in the code with its term length: ``TERM10G`` becomes ``10``."""
    code_pattern = rf"(?:{TERM_PREFIXES}|^)({TERM_LENGTHS})(?:{TERM_SUFFIXES}|\z)"
    term_length = F.regexp_replace(code, code_pattern, "$1")
    label = slugify(
        F.regexp_replace(term_length, rf"^(?:{SHORT_TERM_LENGTHS})\z", "3or5")
    )
    return F.when(code.rlike(code_pattern), label)


def non_traditional_label(code: Column) -> Column:
    """Classify a code as universal life, proprietary variable life or third-party variable life."""
    return _first_matching_label(code, NON_TRADITIONAL_CODES)


def disability_label(name: Column) -> Column:
    """Return the disability product family, matching the name case-insensitively."""
    return _first_matching_label(F.upper(name), DISABILITY_NAMES)


def fixed_annuity_label(name: Column) -> Column:
    """Return the fixed-annuity product family, matching the name case-insensitively."""
    return _first_matching_label(F.upper(name), FIXED_ANNUITY_NAMES)


def variable_annuity_label(code: Column) -> Column:
    """Return ``nonprop`` for a third-party product and ``prop`` otherwise."""
    return F.when(code.startswith(THIRD_PARTY_ANNUITY_PREFIX), "nonprop").otherwise(
        "prop"
    )


def has_ecp(name: Column) -> Column:
    """Return 1 if a term product's name ends in ECP (case-insensitive), else 0."""
    return to_flag(name.rlike(r"(?i)ECP\z"))


def is_single_premium(payment_mode: Column) -> Column:
    """Return 1 if the payment mode is missing or indicates no billing, else 0."""
    return to_flag(payment_mode.isNull() | payment_mode.rlike(UNBILLED_MODE_PATTERN))
