"""Shared inputs for owner-level jobs: the ledger and the saved model table."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from coverlift.functions.parsing import parse_raw_columns
from coverlift.lines import ALL_LINES, MODELLED_LINES, ProductLine
from coverlift.operators.clients import preferred_rows, with_zip_income
from coverlift.operators.frames import union_by_name
from coverlift.operators.ledger import (
    PROFILE_COLUMNS,
    PURCHASE_COLUMNS,
    aggregate_by_agreement,
    ledger,
    only_agreements,
)
from coverlift.operators.owners import model_table
from coverlift.operators.policies import (
    filter_recognised_products,
    clean_policy_rows,
    unpivot_product_label,
)
from coverlift.operators.riders import find_skewed_holdings, with_riders
from coverlift.operators.skew import SkewedKeys, find_skewed_keys
from coverlift.settings import DEFAULT_COHORT, CohortSettings
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import SOURCE_SCHEMAS, parse_schema
from coverlift.sources.tables import Workspace


class CohortMismatchError(ValueError):
    """Raised when the saved model table was built with a different snapshot, target or rule set."""


def policy_keys(sources: Sources) -> DataFrame:
    """Return the line, agreement ID and parsed holding key of every raw policy row, regardless of product."""
    sources.check(line.name for line in ALL_LINES)
    key_dfs = (
        sources[line.name].selectExpr(
            f"'{line.name}' AS line", "agreement_id", "hldg_key"
        )
        for line in ALL_LINES
    )
    return parse_raw_columns(union_by_name(key_dfs))


def recognised_agreements(
    sources: Sources,
    lines: Sequence[ProductLine] = (),
    agreement_ids_df: DataFrame | None = None,
) -> DataFrame:
    """Return agreements with a recognised product in any line, with totals for ``lines`` only.

    If given, ``agreement_ids_df`` must hold distinct IDs; other agreements are dropped before the rider join.
    """

    def load_policies(line_group: Sequence[ProductLine]) -> DataFrame:
        policies_df = union_by_name(
            (
                clean_policy_rows(sources[line.name], line)
                if line in lines
                else filter_recognised_products(sources[line.name], line).selectExpr(
                    "agreement_id"
                )
            )
            for line in line_group
        )
        return (
            policies_df
            if agreement_ids_df is None
            else only_agreements(policies_df, agreement_ids_df)
        )

    rider_lines = [line for line in lines if line.riders]
    policy_dfs = [
        load_policies([line for line in ALL_LINES if line not in rider_lines])
    ]
    if rider_lines:
        skewed_keys = find_skewed_holdings(sources[line.name] for line in rider_lines)
        policy_dfs.append(
            with_riders(
                load_policies(rider_lines), sources["riders"], rider_lines, skewed_keys
            )
        )
    return aggregate_by_agreement(union_by_name(policy_dfs), lines)


def load_or_build_agreements(sources: Sources, workspace: Workspace) -> DataFrame:
    """Return the `recognised_agreements` IDs, saved sorted and rebuilt only when a line's files change."""
    table = workspace.table(
        "primary/recognised_agreements", parse_schema("agreement_id bigint")
    )
    metadata = {"sources": sources.stamp(line.name for line in ALL_LINES)}
    if table.exists() and table.notes() == metadata:
        return table.read()
    return table.save(
        recognised_agreements(sources).orderBy("agreement_id"), notes=metadata
    )


def find_skewed_agreements(sources: Sources) -> SkewedKeys:
    """Find skewed agreement IDs in the client rows, reading only the raw key column."""
    return find_skewed_keys(
        sources["demographics"].where("agreement_id IS NOT NULL"), ["agreement_id"]
    )


def build_raw_ledger(
    sources: Sources, lines: Sequence[ProductLine] = (), profiles: bool = False
) -> DataFrame:
    """Build the ledger directly from the raw tables.

    Includes totals for ``lines`` and, if ``profiles`` is set, the owner's gender, birth date and income.
    """
    sources.check(["demographics", *(line.name for line in ALL_LINES)])
    demographics_df = sources["demographics"].where("agreement_id IS NOT NULL")
    skewed_keys = find_skewed_agreements(sources)
    required_columns = (
        PURCHASE_COLUMNS + PROFILE_COLUMNS if profiles else PURCHASE_COLUMNS
    )
    clients_df = preferred_rows(
        demographics_df, required_columns, by_agreement=not skewed_keys
    )
    if profiles:
        clients_df = with_zip_income(clients_df, sources["zipincome"])
    return ledger(clients_df, recognised_agreements(sources, lines), skewed_keys)


def build_feature_ledger(sources: Sources) -> DataFrame:
    """Build the ledger with all columns required by the model table."""
    sources.check(SOURCE_SCHEMAS)
    return build_raw_ledger(sources, MODELLED_LINES, profiles=True)


def load_ledger(workspace: Workspace, crowded: SkewedKeys | None = None) -> DataFrame:
    """Build the same ledger as `build_feature_ledger` from the seven cleaned tables of a processing run.

    Pass the result of `find_skewed_agreements` as ``crowded`` to avoid sampling the client table
    for skew, which for CSV requires parsing it.
    """
    policies_df = union_by_name(
        unpivot_product_label(workspace.dataset(line.dataset).read(), line)
        for line in ALL_LINES
    )
    return ledger(
        workspace.dataset("client").read(),
        aggregate_by_agreement(policies_df, MODELLED_LINES),
        crowded,
    )


def build_model_table_from_raw(
    sources: Sources, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Build the model table as a single query plan over the raw tables."""
    return model_table(build_feature_ledger(sources), sources["fp_client"], cohort)


def save_model_table(
    workspace: Workspace,
    model_df: DataFrame,
    cohort: CohortSettings,
    file_format: str = "parquet",
) -> DataFrame:
    """Save ``model_df`` as the workspace's model table, with its cohort settings as table metadata."""
    return workspace.dataset("model_data").save(
        model_df, file_format, notes={"cohort": asdict(cohort)}
    )


def load_cohort_settings(
    workspace: Workspace, expected: CohortSettings | None = None
) -> CohortSettings:
    """Load the saved model table's cohort settings, falling back to the defaults if it has none.

    Raises `CohortMismatchError` if ``expected`` is given and does not match.
    """
    saved_settings = workspace.dataset("model_data").notes().get("cohort")
    cohort = (
        CohortSettings.from_notes(saved_settings) if saved_settings else DEFAULT_COHORT
    )
    if expected not in (None, cohort):
        expected_values = asdict(expected)
        mismatches = [
            f"{name} {actual}, not {expected_values[name]}"
            for name, actual in asdict(cohort).items()
            if actual != expected_values[name]
        ]
        raise CohortMismatchError(
            f"the model table in {workspace.folder} has {'; '.join(mismatches)}; build it anew"
        )
    return cohort


def load_or_build_model_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    cohort: CohortSettings | None = None,
) -> DataFrame:
    """Load the model table from ``output_dir``, or build it from the sources and save it if missing.

    If ``cohort`` is given, a table saved with different settings raises `CohortMismatchError`.
    Otherwise any saved table is accepted.
    """
    workspace = Workspace(spark, output_dir)
    if workspace.dataset("model_data").exists():
        load_cohort_settings(workspace, cohort)
        return workspace.dataset("model_data").read()
    cohort = cohort or DEFAULT_COHORT
    return save_model_table(
        workspace,
        build_model_table_from_raw(Sources(spark, source_dir), cohort),
        cohort,
    )
