"""Test reports and audits against hand-calculated results for a small set of synthetic policies."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from coverlift.operators.clients import OPEN_END_DATE
from coverlift.operators.frames import create_summary_df
from coverlift.operators.statistics import population_stability_index
from coverlift.plans import (
    audits,
    cleaning,
    codes,
    cohort,
    diagnostics,
    maintenance,
    portfolio,
    reports,
)
from coverlift.sources.schemas import MODEL_DATA
from coverlift.sources.tables import Workspace
from coverlift.streaming import changes
from tests.building import write_sources

BASE_TIME = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    tables = defaultdict(list)

    def add_policy(
        agreement_id,
        owner_ssn,
        line,
        issue_date,
        term_date=None,
        demographics=None,
        **policy_fields,
    ):
        status_fields = {
            "policy_status": "TR" if term_date else "IF",
            "issue_date": issue_date,
            "term_date": term_date,
        }
        base_row = {
            "agreement_id": agreement_id,
            "owner_ssn": owner_ssn,
            "major_product": line.replace("di", "DIS INC"),
        }
        tables["demographics"].append(base_row | status_fields | (demographics or {}))
        tables[line].append(
            {"agreement_id": agreement_id, "hldg_key": str(agreement_id)}
            | policy_fields
        )

    def add_change(change_id, op, status, offset_hours, delay_hours=0):
        changed_at = BASE_TIME + timedelta(hours=offset_hours)
        metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(hours=delay_hours),
        }
        row = {"op": op, "agreement_id": 6, "owner_ssn": "bo", "policy_status": status}
        tables["policy_changes"].append(
            metadata | row | {"major_product": status and "TERM"}
        )

    owner_fields = {"owner_dob": "1980-01-01", "owner_zip": "00501"}
    add_policy(
        1,
        "an",
        "fa",
        "2017-03-01",
        demographics=owner_fields,
        prod_typ_nme="Odyssey",
        fa_init_pay="1000",
    )
    add_policy(
        2,
        "an",
        "fa",
        "2017-03-11",
        demographics={"owner_dob": "1980-1-1"},
        prod_typ_nme="Index",
        fa_init_pay="n/a",
    )
    add_policy(
        3,
        "an",
        "va",
        "2017-03-31",
        demographics={"owner_dob": "1980-01-31"},
        prod_typ_cde="VA NP",
        va_init_pay="5",
    )
    add_policy(4, "an", "di", "2022-04-01", prod_typ_nme="Radius")
    add_policy(
        5,
        "bo",
        "term",
        "2014-12-01",
        "2015-02-01",
        prod_typ_cde="TERM10",
        term_face_amount="7",
    )
    late_record = {"begin_dt": "2022-06-01", "owner_zip": "99999"}
    add_policy(
        6,
        "bo",
        "term",
        "2020-01-01",
        demographics=late_record,
        prod_typ_cde="TERM20",
        term_face_amount="1e5",
        premium="30",
    )
    add_policy(7, "cy", "term", "2014-12-15", "2017-12-14", prod_typ_cde="TERM10")
    add_policy(
        8,
        "di",
        "va",
        "2012-01-01",
        demographics={"major_product": "FA"},
        prod_typ_cde="VA",
        va_init_pay="9",
    )
    tables["fa"].append(
        {
            "agreement_id": 1,
            "hldg_key": "01",
            "prod_typ_nme": "Voyage",
            "fa_init_pay": "50",
        }
    )
    tables["di"] += [
        {"agreement_id": 9, "hldg_key": "10", "prod_typ_nme": "Radius"},
        {"agreement_id": 9, "hldg_key": "9", "prod_typ_nme": "Other"},
    ]
    tables["riders"] = [
        {"hldg_key": key, "prod_cd": code}
        for key, code in (("6", "WP"), ("06", "wp"), ("77", "WP"))
    ]
    tables["fp_client"] = [{"hashed_gov_id": key} for key in ("an", "nobody", "")]
    tables["zipincome"] = [{"zip": 501}, {"zip": 502}]

    add_change(1, "I", "IF", 0)
    add_change(2, "U", "LP", 1, delay_hours=25)
    add_change(2, "U", "LP", 1, delay_hours=25)
    add_change(3, "U", "IF", 721, delay_hours=24)
    add_change(4, "U", "IF", 721.001)
    add_change(5, "D", None, 722)
    return write_sources(tmp_path_factory.mktemp("worked"), **tables)


def timestamp_at_hour(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


EXPECTED = {
    cleaning.fa_features: [
        (1, 50, 0, 1, 0, 1),
        (1, 1000, 0, 1, 0, 1),
        (2, None, 1, 0, 0, 0),
    ],
    cleaning.va_features: [(3, None, None, 0, 1), (8, 9, 1, 1, 0)],
    cohort.purchase_history: [
        ("an", 1, "fa", date(2017, 3, 1), OPEN_END_DATE, True, True, False),
        ("an", 2, "fa", date(2017, 3, 11), OPEN_END_DATE, True, True, False),
        ("an", 3, "va", date(2017, 3, 31), OPEN_END_DATE, True, True, False),
        ("an", 4, "dis_inc", date(2022, 4, 1), OPEN_END_DATE, False, False, True),
        ("bo", 5, "term", date(2014, 12, 1), date(2015, 2, 1), True, False, False),
        ("bo", 6, "term", date(2020, 1, 1), OPEN_END_DATE, True, True, False),
        ("cy", 7, "term", date(2014, 12, 15), date(2017, 12, 14), True, False, False),
        ("di", 8, "fa", date(2012, 1, 1), OPEN_END_DATE, True, True, False),
    ],
    cohort.outcome_labels: [("an", 0, 0, 0, 1, 0, 0), ("bo", 0, 0, 0, 0, 0, 0)],
    cohort.holding_flags: [("an", 0, 0, 0, 0, 1, 1), ("bo", 0, 1, 0, 0, 0, 0)],
    cohort.annuity_rollup: [("an", 1050, "index", 0, None, "nonprop")],
    cohort.cohort_funnel: [
        (1, "history", 4, 1, 0),
        (2, "in_force", 3, 1, 1),
        (3, "recent", 2, 1, 1),
        (4, "lacks_target", 2, 1, 0),
        (5, "quiet_period", 2, 1, 0),
        (6, "planning_record", 1, 1, 1),
        (7, "no_long_term_care", 1, 1, 0),
    ],
    # The disability policy is issued thirteen months after its owner's snapshot date.
    cohort.anniversary_cohort: [
        ("an", date(2021, 3, 1), 3, 0),
        ("bo", date(2021, 12, 1), 1, 0),
    ],
    cohort.late_recording_effect: [
        (False, False, 2, 0),
        (True, False, 1, 0),
        (True, True, 1, 1),
    ],
    portfolio.next_purchase_paths: [
        ("fa", "fa", 1, 1, 10),
        ("fa", "va", 1, 1, 20),
        ("term", "term", 1, 1, 1857),
        ("va", "dis_inc", 1, 1, 1827),
    ],
    portfolio.inforce_book_totals: [
        (line, risk, band, 1, 100_000, 30)
        for line in ("all", "term")
        for risk in ("all", "none")
        for band in ("all", "medium")
    ],
    portfolio.rider_attach_rates: [("term", "wp", 1, 1 / 3)],
    audits.link_audit: [
        ("agreement", 8, 0, 1),
        ("holding", 1, 9, 1),
        ("planning", 1, 3, 1),
        ("zip", 1, 1, 1),
    ],
    audits.duplicate_agreements: [(1, 2, "fa", 1, 1), (9, 2, "di", 2, 0)],
    audits.owner_conflicts: [("an", 2, 0, 1, 30)],
    audits.line_mismatches: [("fa", "va", 1)],
    codes.unmapped_products: [("di", "Other", 1, 1)],
    # Agreement 9 is deduplicated to holding key 9, then dropped because that row has no product label.
    cleaning.di_features: [(4, *[None] * 9, 0, 1)],
    maintenance.policy_status_history: [
        (6, "bo", "IF", timestamp_at_hour(0), timestamp_at_hour(1)),
        (6, "bo", "IF", timestamp_at_hour(721), timestamp_at_hour(722)),
        (6, "bo", "LP", timestamp_at_hour(1), timestamp_at_hour(721)),
    ],
    changes.stream_daily_changes: [
        (date(2024, 1, 1), "term", 2, 1, 1, 1),
        (date(2024, 1, 31), "other", 1, 0, 0, 0),
        (date(2024, 1, 31), "term", 2, 0, 0, 0),
    ],
    # The first reinstatement is exactly 720 hours after the lapse; the second misses the window by a few seconds.
    changes.stream_reinstatements: [
        (2, 3, 6, "bo", timestamp_at_hour(1), timestamp_at_hour(721))
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(spark, book, job):
    assert sorted(map(tuple, job(spark, book).collect())) == EXPECTED[job]


def test_cross_sell_matrix_counts_owners_once_per_unheld_line(spark, book):
    matrix = {
        row[:2]: row[2:] for row in portfolio.cross_sell_matrix(spark, book).collect()
    }
    assert len(matrix) == 30
    assert matrix["fa", "dis_inc"] == (2, 1, 0.5) and matrix["fa", "va"] == (1, 0, 0)
    assert matrix["va", "fa"] == matrix["perm", "term"] == (0, 0, None)


def test_inforce_counts_across_sixty_month_boundary(spark, book):
    monthly_rows = (
        portfolio.inforce_by_month(spark, book)
        .where("line = 'term'")
        .orderBy("month_start")
        .collect()
    )
    assert monthly_rows[60].month_start == date(2015, 1, 1)
    assert [row.policies for row in monthly_rows] == [0] * 59 + [1, 2] + [1] * 35 + [
        0
    ] * 24 + [1] * 48
    assert all(row.owners == row.policies for row in monthly_rows)


def test_survival_rate_is_unchanged_in_years_without_terminations(spark, book):
    # Two policies terminate after 62 and 1,095 days; the third is right-censored at 1,460 days.
    yearly_rows = (
        portfolio.policy_persistency(spark, book)
        .where("line = 'term'")
        .orderBy("policy_year")
        .collect()
    )
    assert [row[1:4] for row in yearly_rows] == [
        (1, 3, 1),
        (2, 2, 0),
        (3, 2, 0),
        (4, 2, 1),
        (5, 1, 0),
    ]
    assert [row.survival for row in yearly_rows] == pytest.approx(
        [2 / 3] * 3 + [1 / 3] * 2
    )


def test_third_party_life_policies_have_null_amounts_and_riders(spark, tmp_path):
    columns = (
        "agreement_id",
        "hldg_key",
        "minor_prod_cde",
        "ntl_face_amount",
        "premium",
        "risk",
    )
    policies = [
        (1, "1", "UL", "250E3", "-5", "SINT"),
        (2, "1.0", "ONPROP", "100", "10", "SS"),
        (3, "3", "SVUL II", "n/a", "12", "ST"),
        (4, "1", "ul", "100", "10", "NT"),
    ]
    riders = [
        {"hldg_key": key, "prod_cd": code}
        for key, code in (("01", "DBR"), ("1", "vuliii wmc"), ("3", "WP"))
    ]
    source_dir = write_sources(
        tmp_path,
        ntl=[dict(zip(columns, row, strict=True)) for row in policies],
        riders=riders,
    )
    assert sorted(cleaning.ntl_features(spark, source_dir).collect()) == [
        (1, 250_000, 0, "NT", 1, 0, 0, 0, 0, 1),
        (2, None, None, "T", None, None, None, 1, 0, 0),
        (3, None, 12, None, None, None, None, 0, 1, 0),
    ]


def test_parse_audit_distinguishes_missing_from_unparseable_values(spark, book):
    audit = {row[:2]: row[2:] for row in audits.parse_audit(spark, book).collect()}
    assert audit["fa", "fa_init_pay"] == ("number", 0, 1, 2) and audit[
        "riders", "hldg_key"
    ] == ("key", 0, 0, 3)
    assert audit["demographics", "owner_dob"] == ("date", 5, 0, 3) and audit[
        "perm", "premium"
    ] == ("number", 0, 0, 0)


def test_report_versions_use_point_in_time_ages_and_labels(spark, book):
    assert sorted(reports.report_version_history(spark, book).collect()) == [
        (1, date(2020, 1, 1), 0, 1, 40, False),
        (2, date(2021, 1, 1), 0, 1, 41, False),
        (3, date(2022, 1, 1), 1, 1, 42, True),
    ]


def test_owner_keys_are_repaired_transitively(spark, tmp_path):
    rows = [
        (1, 1, "b"),
        (2, 1, "b"),
        (3, 1, "a"),
        (3, 2, "a"),
        (4, 2, ""),
        (3, None, "a"),
        (6, 3, None),
    ]
    rows += [(7, 4, "x"), (8, 4, "y"), (9, None, "z"), (9, None, None)]
    demographics = [
        dict(zip(("agreement_id", "owner_id", "owner_ssn"), row), insured_id=1)
        for row in rows
    ]
    source_dir = write_sources(
        tmp_path, demographics=demographics, fp_client=[{"hashed_gov_id": "y"}]
    )
    assert set(maintenance.repair_owner_keys(spark, source_dir).collect()) == {
        (1, "b", "b", "kept"),
        (1, "a", "b", "replaced"),
        (2, "a", "b", "replaced"),
        (2, None, "b", "filled"),
        (None, "a", "b", "replaced"),
        (3, None, None, "unresolved"),
        (4, "x", "y", "replaced"),
        (4, "y", "y", "kept"),
        (None, "z", "z", "kept"),
    }


@pytest.fixture(scope="module")
def diagnose(spark, tmp_path_factory):
    columns = ("owner_ssn", "target", "zip_income", "age", "term_prod")
    owners = [
        ("a", 1, 30.0, 20, "10"),
        ("b", 0, 20.0, 30, "10"),
        ("c", 1, 20.0, 50, None),
        ("d", 0, None, 40, "10"),
    ]
    rows = [
        dict.fromkeys(MODEL_DATA.names) | dict(zip(columns, owner, strict=True))
        for owner in owners
    ]
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("four_owners")))
    workspace.dataset("model_data").save(spark.createDataFrame(rows, MODEL_DATA))
    return lambda job: job(spark, "/no/sources", workspace.folder)


def test_roc_curve_groups_tied_scores_at_one_threshold(diagnose):
    assert sorted(diagnose(diagnostics.roc_curve).collect()) == [
        (20, 2, 1, 0, 0, 1, 1),
        (30, 1, 0, 1, 1, 0.5, 0),
    ]


def test_weight_of_evidence_per_category(diagnose):
    rows = sorted(
        diagnose(diagnostics.category_target_rates)
        .where("feature = 'term_prod'")
        .collect()
    )
    assert [row[1:4] for row in rows] == [("10", 3, 1), ("none", 1, 1)]
    assert [row.weight_of_evidence for row in rows] == pytest.approx(
        [math.log(1.5 / 2.5), math.log(3)]
    )


def test_rank_correlation_uses_pairwise_complete_rows(diagnose):
    pair_df = diagnose(diagnostics.feature_correlations).where(
        "feature_a = 'age' AND feature_b = 'zip_income'"
    )
    assert pair_df.first()[2:] == (3, pytest.approx(-math.sqrt(3) / 2))


def test_psi_has_separate_bins_for_nulls_and_values_above_baseline(spark):
    baseline_df, current_df = (
        create_summary_df(spark, zip(values), "x double")
        for values in ([1, 1, 2, 2], [1, 2, 3, None])
    )
    expected_psi = 2 * 0.25 * math.log(2) + 2 * (0.25 - 0.0001) * math.log(2500)
    assert population_stability_index(baseline_df, current_df, ["x"]).collect() == [
        ("x", 4, pytest.approx(expected_psi))
    ]
