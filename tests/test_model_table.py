"""Tests for the model table's eligibility rules and features, checked against hand-computed values."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from coverlift.plans.model_tables import model_data, model_data_corrected
from coverlift.settings import DEFAULT_COHORT
from tests.building import write_sources

RECOGNISED_PRODUCTS = {
    "perm": {"prod_typ_nme": "Whole Life Legacy 65"},
    "term": {"prod_typ_cde": "TERM20"},
    "ntl": {"minor_prod_cde": "UL"},
    "di": {"prod_typ_nme": "Radius"},
}


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    """Write source tables of synthetic owners, each named after the rule it tests."""
    tables = defaultdict(list)

    def add_policy(
        owner,
        line,
        issue_date,
        term_date=None,
        riders=(),
        owner_dob="1980-01-01",
        **policy_fields,
    ):
        agreement_id = len(tables["demographics"]) + 1
        tables["demographics"].append(
            {
                "agreement_id": agreement_id,
                "owner_ssn": owner,
                "major_product": "DIS INC" if line == "di" else line.upper(),
                "policy_status": "TR" if term_date else "IF",
                "issue_date": issue_date,
                "term_date": term_date,
                "owner_dob": owner_dob,
                "owner_zip": "00501",
            }
        )
        tables[line].append(
            {"agreement_id": agreement_id, "hldg_key": str(agreement_id)}
            | RECOGNISED_PRODUCTS[line]
            | policy_fields
        )
        tables["riders"] += [
            {"hldg_key": f"{agreement_id}.0", "prod_cd": code} for code in riders
        ]

    add_policy("buyer", "term", "2019-01-01")
    add_policy("buyer", "di", "2022-06-01", owner_dob="1970-01-01")
    add_policy("on_every_bound", "perm", "2016-01-01", riders=["WP", "wp", "wp"])
    add_policy("on_every_bound", "di", "2023-01-01")
    add_policy("dormant", "perm", "2015-12-31")
    add_policy("holds_target", "term", "2019-01-01")
    add_policy("holds_target", "di", "2020-01-01")
    add_policy("target_just_ended", "term", "2019-01-01", riders=["OTHER"])
    add_policy("target_just_ended", "di", "2020-01-01", term_date="2022-01-01")
    add_policy("target_just_ended", "di", "2023-01-02")
    add_policy("quiet_91_days", "term", "2021-10-02")
    add_policy("quiet_92_days", "term", "2021-10-01")
    add_policy("unplanned", "term", "2019-01-01")
    add_policy("long_term_care", "perm", "2019-01-01", riders=["LTCR"])
    add_policy("only_old_in_force", "perm", "2009-12-31")
    add_policy("only_old_in_force", "term", "2019-01-01", term_date="2020-01-01")
    add_policy("old_target", "di", "2009-06-01")
    add_policy("old_target", "term", "2019-01-01")
    add_policy("two_terms", "term", "2017-01-01", risk="NT", term_face_amount="100000")
    add_policy(
        "two_terms",
        "term",
        "2020-01-01",
        risk="UP",
        term_face_amount="250E3",
        prod_typ_cde="VT10",
    )
    add_policy(
        "two_terms",
        "term",
        "2022-01-02",
        risk="T",
        term_face_amount="1",
        prod_typ_cde="ART",
    )
    add_policy(
        "third_party",
        "ntl",
        "2019-01-01",
        riders=["DBR"],
        minor_prod_cde="NONPROP",
        ntl_face_amount="5",
    )

    planning_clients = {row["owner_ssn"] for row in tables["demographics"]} - {
        "unplanned"
    }
    tables["fp_client"] = [
        {
            "hashed_gov_id": owner,
            "first_plan": "2022-01-01" if owner == "on_every_bound" else "2020-01-01",
        }
        for owner in planning_clients
    ]
    tables["zipincome"] = [{"zip": 501, "median_income": 61000.0}]
    return write_sources(tmp_path_factory.mktemp("book"), **tables)


def collect_by_owner(df):
    return {row.owner_ssn: row.asDict() for row in df.collect()}


@pytest.fixture(scope="module")
def owners(spark, book):
    return collect_by_owner(model_data(spark, book))


EXPECTED = {
    "buyer": {
        "target": 1,
        "client_years": 3.0,
        "age": 52,
        "zip_income": 61000,
        "perm_prod": None,
    },
    "on_every_bound": {
        "target": 1,
        "client_years": 6.0,
        "fp_client": 0,
        "perm_rider_wp": 2,
    },
    "target_just_ended": {"target": 0, "recent_purchase": 2.0, "term_rider_wp": 0},
    "quiet_92_days": {
        "target": 0,
        "recent_purchase": 0.3,
        "term_rider_wp": None,
        "age": 42,
    },
    "old_target": {"target": 0, "client_years": 3.0, "fp_client": 1},
    "two_terms": {"term_risk": "NT", "term_prod": "10", "term_face_amount": 350000},
    "third_party": {
        "ntl_face_amount": 0,
        "ntl_rider_dbr": None,
        "ntl_prod": "vl_nonprop",
    },
}


def test_includes_only_eligible_owners(owners):
    assert owners.keys() == EXPECTED.keys()


@pytest.mark.parametrize("owner", EXPECTED)
def test_features_match_expected_values(owners, owner):
    assert {name: owners[owner][name] for name in EXPECTED[owner]} == EXPECTED[owner]


def test_corrected_model_data_fixes_eligibility_risk_and_age(spark, book):
    owners = collect_by_owner(model_data_corrected(spark, book))
    assert owners.keys() == EXPECTED.keys() | {"unplanned"}
    assert owners["unplanned"]["fp_client"] == 0
    assert owners["two_terms"]["term_risk"] == "UP"
    assert owners["buyer"]["age"] == 42


def test_snapshot_and_target_are_configurable(spark, book):
    cohort = replace(DEFAULT_COHORT, snapshot=date(2021, 1, 1), target="term")
    owners = collect_by_owner(model_data(spark, book, cohort=cohort))
    assert owners.keys() == {"on_every_bound", "dormant", "third_party"}
    assert owners["dormant"]["age"] == 41
