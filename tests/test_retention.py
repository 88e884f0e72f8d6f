"""Tests for lapse risk and policy replacements, using synthetic policies and the sample tables."""

from datetime import date

import pytest

from coverlift.definitions import build_sql_definition
from coverlift.learning.metrics import auc
from coverlift.plans.retention import lapse_risk, policy_replacements
from tests.building import write_sources
from tests.comparing import assert_tables_equal, run_sql


def book(source_dir, policies) -> str:
    """Write source tables from (agreement, owner, line, issue date, end date) tuples; no end date means in force."""
    columns = ("agreement_id", "owner_ssn", "major_product", "issue_date", "term_date")
    clients = [
        dict(zip(columns, row, strict=True), policy_status="TR" if row[4] else "IF")
        for row in policies
    ]
    return write_sources(
        source_dir,
        demographics=clients,
        va=[{"agreement_id": row[0]} for row in policies],
    )


def test_purchase_replaces_older_policy_with_nearest_end_date(spark, tmp_path):
    old_policies = [
        (1, "tie", "PERM", "2005-01-01", "2020-06-11"),
        (3, "tie", "TERM", "2005-01-01", "2020-05-22"),
        (2, "tie", None, "2006-01-01", "2020-05-22"),
        (4, "edge", "TERM", "2005-01-01", "2020-08-31"),
        (5, "beyond", "TERM", "2005-01-01", "2020-03-01"),
        (6, "backwards", "TERM", "2020-05-30", "2020-05-29"),
        (7, "same day", "TERM", "2020-06-01", "2020-06-05"),
        (8, "same day", "FA", "2020-05-31", "2020-06-05"),
    ]
    owners = sorted({row[1] for row in old_policies})
    purchases = [
        (100 + i, owner, "VA", "2020-06-01", None) for i, owner in enumerate(owners)
    ]
    actual = (
        policy_replacements(spark, book(tmp_path, old_policies + purchases + purchases))
        .where("agreement_id >= 100")
        .collect()
    )
    assert all(row[2:4] == ("va", date(2020, 6, 1)) for row in actual)
    assert sorted((row.owner_ssn, *row[4:]) for row in actual) == [
        ("backwards", None, None, None),
        ("beyond", None, None, None),
        ("edge", 4, "term", 91),
        ("same day", 8, "fa", 4),
        ("tie", 2, None, -10),
    ]


def test_lapse_model_trains_on_prior_year_without_label_leakage(spark, tmp_path):
    def score_scenario(name, perm_end_date):
        end_dates = {"TERM": ["2021-07-01", None], "PERM": [perm_end_date, None]}
        lines = [line for line in end_dates for _ in range(200)]
        policies = [
            (n, f"owner {n}", line, "2015-01-01", end_dates[line][n % 2])
            for n, line in enumerate(lines)
        ]
        rows = lapse_risk(
            spark,
            book(tmp_path / name, [*policies, (999, "new", "PET", "2021-12-01", None)]),
        ).collect()
        return {row.line: row.score for row in rows}, sum(row.ended for row in rows)

    (base_scores, base_lapses), (spike_scores, spike_lapses) = score_scenario(
        "calm", "2023-01-02"
    ), score_scenario("stormy", "2023-01-01")
    assert (base_lapses, spike_lapses) == (0, 100) and base_scores == pytest.approx(
        spike_scores
    )
    assert base_scores["perm"] < base_scores["pet"] < base_scores["term"] < 0.5


def test_score_falls_back_to_lapse_rate_without_both_classes(
    spark, empty_dir, tmp_path
):
    recent_policy = (2, "b", "TERM", "2021-06-01", None)
    assert lapse_risk(spark, book(tmp_path / "none", [recent_policy])).collect() == [
        ("b", 2, "term", 0, 0)
    ]
    all_ended_dir = book(
        tmp_path / "all", [(1, "a", "TERM", "2015-01-01", "2022-01-01"), recent_policy]
    )
    assert lapse_risk(spark, all_ended_dir).collect() == [("b", 2, "term", 0, 1)]
    assert lapse_risk(spark, empty_dir).isEmpty()


def test_all_in_force_policies_are_scored_despite_missing_values(spark, rough_dir):
    scored_df = lapse_risk(spark, rough_dir)
    ended_expr = "(term_date <= DATE '2023-01-01')::INT AS ended"
    in_force_sql = f"SELECT owner_ssn, agreement_id, line, {ended_expr} FROM ({build_sql_definition('purchase_history')}) WHERE in_force"
    assert_tables_equal(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"),
        run_sql(in_force_sql, rough_dir),
    )


@pytest.mark.slow
def test_lapse_scores_are_calibrated_with_auc_in_expected_range(spark, data_dir):
    scored_df = lapse_risk(spark, f"{data_dir}/sf0.1").withColumnRenamed(
        "ended", "target"
    )
    assert 0.56 <= auc(scored_df) <= 0.75
    assert scored_df.selectExpr("avg(score - target)").first()[0] == pytest.approx(
        0, abs=0.01
    )
