"""Data quality checks for unrecognised codes that the cleaning rules would silently ignore."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.lines import WHOLE_LIFE, ProductLine
from coverlift.operators.riders import find_skewed_holdings, rider_codes
from coverlift.operators.skew import salted_lookup_join
from coverlift.sources.schemas import parse_schema
from coverlift.sources.tables import Workspace

log = logging.getLogger(__name__)

LONG_TERM_CARE_PREFIX = "ltc"
LONG_TERM_CARE_GUARD = "ltc_variants"
# Messages list at most this many codes and point to the table with the full list.
MAX_REPORTED_CODES = 20
FINDINGS = parse_schema("code string, occurrences bigint")


class DataQualityError(ValueError):
    """Raised in strict mode when a product line contains codes that its rules do not cover."""


@dataclass(frozen=True)
class CheckResult:
    """The result of one data quality check on one product line.

    Attributes:
        codes: Number of distinct codes flagged by the check.
        occurrences: Number of rows or holdings with those codes.
        commonest: The most frequent flagged codes and their counts, used in messages.
        allowed_codes: Maximum number of flagged codes for the check to pass.
        saved_at: The Parquet directory with every flagged ``code`` and its ``occurrences``.
    """

    line: str
    guard: str
    codes: int
    occurrences: int
    commonest: dict[str, int]
    allowed_codes: int
    saved_at: str

    @property
    def passed(self) -> bool:
        return self.codes <= self.allowed_codes

    def __str__(self) -> str:
        code_list = ", ".join(
            f"{code!r} ({count})" for code, count in self.commonest.items()
        )
        n_omitted = self.codes - len(self.commonest)
        suffix = f" and {n_omitted} more" if n_omitted else ""
        return f"{self.line}: {self.guard}: {code_list}{suffix} (all listed in {self.saved_at})"


def count_risk_codes(policies: DataFrame, line: ProductLine) -> DataFrame:
    """Count the line's retained ``policies`` by risk code, adding each code's risk class and ``is_bad`` flag."""
    counts = policies.groupBy(line.risk.column).count()
    return counts.select(
        F.col(line.risk.column).alias("code"),
        line.risk.risk_class().alias("risk_class"),
        line.risk.is_bad().alias("is_bad"),
        F.col("count").alias("row_count"),
    )


def count_long_term_care_codes(policies: DataFrame, riders: DataFrame) -> DataFrame:
    """Count holdings per long-term-care rider code in the whole-life `clean_policy_rows` output."""
    holdings = policies.select("hldg_key").distinct()
    ltc_riders = riders.where(F.lower("prod_cd").startswith(LONG_TERM_CARE_PREFIX))
    skewed_keys = find_skewed_holdings([ltc_riders])
    matched_df = salted_lookup_join(
        rider_codes(ltc_riders),
        holdings,
        ["hldg_key"],
        "left_semi",
        "code",
        skewed_keys,
    )
    return matched_df.groupBy("code").agg(F.count("*").alias("holdings"))


def _build_check_result(
    line: ProductLine,
    check_name: str,
    counts: DataFrame,
    allowed_codes: int,
    workspace: Workspace | None,
) -> CheckResult:
    table = (workspace or Workspace(counts.sparkSession)).table(
        f"findings/{line.name}_{check_name}", FINDINGS
    )
    saved_df = table.save(counts.toDF(*FINDINGS.names))
    top_codes = dict(
        saved_df.orderBy(F.desc("occurrences"), "code")
        .limit(MAX_REPORTED_CODES)
        .collect()
    )
    totals = len(top_codes), sum(top_codes.values())
    if len(top_codes) == MAX_REPORTED_CODES:
        totals = saved_df.agg(F.count("*"), F.sum("occurrences")).first()
    return CheckResult(
        line.name,
        check_name,
        *totals,
        top_codes,
        allowed_codes,
        table.versions.folder(),
    )


def check_risk_codes(
    code_counts: DataFrame, line: ProductLine, workspace: Workspace | None = None
) -> CheckResult:
    """Check that the output of `count_risk_codes` contains no invalid codes."""
    return _build_check_result(
        line,
        line.risk.guard,
        code_counts.where("is_bad").select("code", "row_count"),
        0,
        workspace,
    )


def check_long_term_care(
    code_counts: DataFrame, workspace: Workspace | None = None
) -> CheckResult:
    """Check that `count_long_term_care_codes` found at most one code, as the exclusion rule handles only one."""
    return _build_check_result(
        WHOLE_LIFE, LONG_TERM_CARE_GUARD, code_counts, 1, workspace
    )


def run_line_checks(
    labelled_df: DataFrame,
    line: ProductLine,
    riders: DataFrame | None = None,
    workspace: Workspace | None = None,
) -> list[CheckResult]:
    """Run all checks for a product line on its `labelled_rows`. Whole life requires the raw ``riders``.

    Flagged codes are saved under ``findings`` in the workspace, or in scratch space if none is given.
    """
    results = []
    if line.risk:
        results.append(
            check_risk_codes(count_risk_codes(labelled_df, line), line, workspace)
        )
    if line is WHOLE_LIFE:
        results.append(
            check_long_term_care(
                count_long_term_care_codes(labelled_df, riders), workspace
            )
        )
    return results


def report_check_results(results: list[CheckResult], strict: bool = False) -> None:
    """Log each result, listing the codes of failed checks. In strict mode, raise if any check failed."""
    for result in results:
        if result.passed:
            log.info("Guard passed for %s: %s", result.line, result.guard)
        else:
            log.warning("Guard failed for %s", result)
    failures = [str(result) for result in results if not result.passed]
    if strict and failures:
        raise DataQualityError("; ".join(failures))
