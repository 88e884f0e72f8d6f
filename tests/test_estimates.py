"""Test that approximate aggregates stay within their error bounds of the exact results."""

from collections import defaultdict

from coverlift.definitions import build_sql_definition
from coverlift.lines import ALL_LINES, MAJOR_PRODUCTS
from coverlift.plans import estimates
from coverlift.sources.schemas import SOURCE_SCHEMAS
from tests.building import read_sources
from tests.comparing import run_sql


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_source_profile(spark, rough_dir):
    tables = read_sources(rough_dir)
    profile = estimates.approx_source_profile(spark, rough_dir).collect()
    assert len(profile) == sum(map(len, SOURCE_SCHEMAS.values()))
    for row in profile:
        values = [record[row.column_name] for record in tables[row.source]]
        assert (row.row_count, row.null_rows) == (len(values), values.count(None))
        assert is_close(row.distinct_estimate, len(set(values) - {None}))


def test_empty_sources(spark, empty_dir):
    profile = estimates.approx_source_profile(spark, empty_dir).collect()
    assert [row[2:] for row in profile] == [(0, 0, 0)] * sum(
        map(len, SOURCE_SCHEMAS.values())
    )
    assert estimates.approx_owner_reach(spark, empty_dir).isEmpty()
    assert estimates.approx_amount_quantiles(spark, empty_dir).isEmpty()


def test_owner_reach(spark, rough_dir):
    owners_by_group = defaultdict(list)
    for row in run_sql(
        build_sql_definition("parsed_demographics"), rough_dir
    ).to_pylist():
        line = (row["major_product"] or "").lower().replace(" ", "_")
        if row["owner_ssn"] and row["issue_date"] and line in MAJOR_PRODUCTS:
            year = str(row["issue_date"].year)
            for group in ((line, year), (line, "all"), ("all", year), ("all", "all")):
                owners_by_group[group].append(row["owner_ssn"])

    reach = estimates.approx_owner_reach(spark, rough_dir).collect()
    assert {row[:2]: row.row_count for row in reach} == {
        group: len(owners) for group, owners in owners_by_group.items()
    }
    assert all(
        is_close(row.owners_estimate, len(set(owners_by_group[row[:2]])))
        for row in reach
    )


def test_amount_quantiles(spark, rough_dir):
    size_columns = {line.name: line.size_column for line in ALL_LINES}
    amounts_by_group = defaultdict(list)
    for row in run_sql(build_sql_definition("parsed_policies"), rough_dir).to_pylist():
        amount = row[size_columns[row["line"]]]
        if amount is not None and row["issue_date"]:
            amounts_by_group[row["line"], row["issue_date"].year].append(amount)

    quantiles = estimates.approx_amount_quantiles(spark, rough_dir).collect()
    assert len(quantiles) == len(amounts_by_group) * len(estimates.PERCENTILES)
    for row in quantiles:
        sorted_amounts = sorted(amounts_by_group[row.line, row.issue_year])
        ranks = [
            rank
            for rank, amount in enumerate(sorted_amounts, 1)
            if amount == row.estimate
        ]
        assert row.row_count == len(sorted_amounts)
        assert (
            min(abs(rank - len(sorted_amounts) * row.pct / 100) for rank in ranks)
            <= 0.005 * len(sorted_amounts) + 1
        )
