"""Jobs that transform the raw extracts into the cleaned client, rider and policy tables."""

import operator

from pyspark.sql import DataFrame, SparkSession

from coverlift import lines
from coverlift.lines import ProductLine
from coverlift.operators import guards
from coverlift.operators.clients import build_client_table
from coverlift.operators.frames import create_summary_df
from coverlift.operators.policies import build_feature_table, labelled_rows
from coverlift.operators.riders import distinct_riders
from coverlift.session import run_in_parallel
from coverlift.sources.raw import Sources
from coverlift.sources.tables import Workspace


def publish_clients(
    sources: Sources, workspace: Workspace, table_format: str = "parquet"
) -> DataFrame:
    """Save the client table and return the reloaded DataFrame."""
    clients_df = build_client_table(sources["demographics"], sources["zipincome"])
    return workspace.dataset("client").save(clients_df, table_format)


class _LabelledLine:
    """A product line's rows, labelled once and shared by its data quality checks and cleaned table."""

    def __init__(self, sources: Sources, line: ProductLine) -> None:
        self.line = line
        self.riders = sources["riders"] if line.riders else None
        self.rows = labelled_rows(sources[line.name], line)

    def check(self, workspace: Workspace | None) -> list[guards.CheckResult]:
        return guards.run_line_checks(self.rows, self.line, self.riders, workspace)

    def save(self, workspace: Workspace, table_format: str = "parquet") -> DataFrame:
        features_df = build_feature_table(self.rows, self.line, self.riders)
        return workspace.dataset(self.line.dataset).save(features_df, table_format)


def publish_line(
    sources: Sources,
    workspace: Workspace,
    line: ProductLine,
    strict: bool = False,
    table_format: str = "parquet",
) -> DataFrame:
    """Run a line's data quality checks, save its cleaned table, and return the reloaded DataFrame.

    Failed checks are logged, and the offending codes are saved under ``findings``. In strict mode a
    failure raises `DataQualityError` before anything is written to the workspace, and the codes are
    saved to the scratch space instead.
    """
    labelled_line = _LabelledLine(sources, line)

    def run_checks() -> None:
        guards.report_check_results(
            labelled_line.check(None if strict else workspace), strict
        )

    def save_table() -> DataFrame:
        return labelled_line.save(workspace, table_format)

    if strict:
        run_checks()
        return save_table()
    _, saved_df = run_in_parallel(
        sources.spark, operator.call, [run_checks, save_table]
    )
    return saved_df


def clean_clients(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save ``client``: one row per agreement and owner, with self-insurance, age gap and income.

    Deduplication prefers the self-insured row. In-force policies get an open end date.
    """
    return publish_clients(Sources(spark, source_dir), Workspace(spark, output_dir))


def client_csv_reload(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip ``client`` through CSV, preserving all values and types.

    This includes leading zeros, long IDs, the literal string NA and notes with quotes or line breaks.
    """
    return publish_clients(
        Sources(spark, source_dir), Workspace(spark, output_dir), "csv"
    )


def clean_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct rider codes for each holding, after normalising the holding key."""
    return distinct_riders(Sources(spark, source_dir)["riders"])


def perm_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Save ``permdata``: face amount, premium, risk class, riders and products for whole life.

    Unknown risk codes and multiple long-term-care rider codes are logged, or fail the job in strict mode.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    return publish_line(sources, workspace, lines.WHOLE_LIFE, strict)


def term_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Save ``termdata``: face amount, premium, risk class, waiver rider and term lengths for term life.

    Unknown risk codes are logged, or fail the job in strict mode.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    return publish_line(sources, workspace, lines.TERM_LIFE, strict)


def ntl_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Save ``ntldata``: non-traditional life, without amounts or riders for third-party products.

    Unknown risk codes are logged, or fail the job in strict mode.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    return publish_line(sources, workspace, lines.NON_TRADITIONAL_LIFE, strict)


def di_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Save ``didata``: one row per disability agreement with risk, amounts, riders and product family.

    Malformed occupation classes are logged, or fail the job in strict mode.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    return publish_line(sources, workspace, lines.DISABILITY, strict)


def fa_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save ``fadata``: the initial payment and product families of fixed annuities."""
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    return publish_line(sources, workspace, lines.FIXED_ANNUITY)


def va_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save ``vadata``: in-house or third-party variable annuities, with payment and single-premium flag."""
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    return publish_line(sources, workspace, lines.VARIABLE_ANNUITY)


def guarded_publish(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each product line that passes its data quality checks, and return a status row per line.

    A rejected line is logged with the failed check and the most frequent offending codes, and the full
    list is saved under ``findings``. Its existing table is left unchanged, and other lines are not blocked.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)

    def publish_if_valid(line: ProductLine) -> tuple:
        labelled_line = _LabelledLine(sources, line)
        check_results = labelled_line.check(workspace)
        guards.report_check_results(check_results)
        passed = all(result.passed for result in check_results)
        saved_row_count = labelled_line.save(workspace).count() if passed else None
        ltc_results = [
            result
            for result in check_results
            if result.guard == guards.LONG_TERM_CARE_GUARD
        ]
        invalid_row_count = sum(
            result.occurrences for result in check_results if result not in ltc_results
        )
        return (
            line.name,
            invalid_row_count,
            sum(result.codes for result in ltc_results),
            passed,
            saved_row_count,
        )

    return create_summary_df(
        spark,
        run_in_parallel(spark, publish_if_valid, lines.ALL_LINES),
        "line string, bad_code_rows bigint, ltc_variants bigint, published boolean,"
        "saved_rows bigint",
    )
