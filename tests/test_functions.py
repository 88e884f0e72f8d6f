"""Test row-level column expressions against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from coverlift import lines
from coverlift.functions import dates, parsing, premiums, products, text
from coverlift.operators.frames import create_summary_df
from tests.building import make_raw_df


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each input to its expected value."""

    def assert_expression(expression, cases: dict, schema: str = "x string") -> None:
        result_df = create_summary_df(spark, zip(cases), schema).select("*", expression)
        assert dict(result_df.collect()) == cases

    return assert_expression


def test_parse_date(check):
    valid_cases = {
        "2020-1-5": date(2020, 1, 5),
        " 2020-01-05 ": date(2020, 1, 5),
        "2020-01-05 23:59:59": date(2020, 1, 5),
        "2020-01-05T01:00": date(2020, 1, 5),
        "9999-12-31": date(9999, 12, 31),
    }
    invalid_inputs = [
        None,
        "",
        "2020",
        "2020-01",
        "2019-02-30",
        "03/15/2019",
        "0000-01-01",
        "2020-01-05\n",
    ]
    check(parsing.parse_date("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_number(check):
    valid_cases = {
        "250E3": 250000.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1e-2": 0.01,
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "12,500",
        "$1.00",
        "1d",
        "0x10",
        "١٢",
    ]
    check(parsing.parse_number("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_key(check):
    valid_cases = {
        " 0012 ": 12,
        "12.00": 12,
        "-3": -3,
        "900719925474099301": 900719925474099301,
    }
    invalid_inputs = [None, "", "PENDING", "4471.5", "1e3", "9223372036854775808"]
    check(parsing.parse_key("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_postal_codes_are_padded_but_never_truncated(check):
    check(
        text.pad_zip(F.col("x")),
        {501: "00501", 12345: "12345", 1234567: "1234567"},
        "x bigint",
    )


def test_positions_round_trip_and_preserve_nulls(check):
    values = ("it's", "back\\slash")
    round_trip = text.value_at(values, text.position_in(values, F.col("x")))
    check(round_trip, {value: value for value in values} | {"other": None, None: None})


def test_whole_life_labels(check):
    cases = {
        "Whole Life Legacy 10": "10_pay",
        "House Whole Life 20 Pay": "20_pay",
        "Whole Life Legacy 100": "100",
        "Whole Life Legacy HECV": "hecv",
        "Whole Life Legacy 20 ": "20_",
        "Whole Life Legacy ": None,
        "whole life legacy 10": None,
        None: None,
    }
    check(products.whole_life_label(F.col("x")), cases)


def test_term_labels(check):
    cases = {
        "TERM10G": "10",
        "MMCT15EH": "15",
        "HAVENT220": "20",
        "HAVENT25": "25",
        "ART": "art",
        "VT05": "3or5",
        "CP5": "3or5",
        "XTERM10G": "x10",
        "TERM40": None,
        "TERM10\n": None,
        None: None,
    }
    check(products.term_label(F.col("x")), cases)


def test_keyword_labels(check):
    x = F.col("x")
    check(
        products.non_traditional_label(x),
        {
            "ONPROP": "vl_nonprop",
            "STRAT1": "vl_prop",
            "VL2": "vl_prop",
            "UL": "ul",
            "ULX": None,
        },
    )
    check(
        products.disability_label(x),
        {"MaxElect": "max", "Max Radius": "radius", "Flex Max": None},
    )
    check(
        products.fixed_annuity_label(x),
        {
            "Single Prem Immediate": "retireease",
            "Voyage Index": "index",
            "Odyssey Index": "odyssey",
        },
    )
    check(
        products.variable_annuity_label(x),
        {"VA NP1": "nonprop", "X VA NP": "prop", None: "prop"},
    )


def test_product_flags(check):
    check(
        products.has_ecp(F.col("x")),
        {"Term 20 ecp": 1, "ECP Term": 0, "ECP\n": 0, None: 0},
    )
    single_premium_cases = dict.fromkeys(["nbl", "NO BILL", "", None, "Unknown"], 1)
    billed_cases = dict.fromkeys(["unknown", "Monthly", " ", "\n"], 0)
    check(products.is_single_premium(F.col("x")), single_premium_cases | billed_cases)


@pytest.mark.parametrize(
    ("line", "classes"),
    [
        (lines.WHOLE_LIFE, {"PT": None, "SINT": "NT", "ST": "T"}),
        (lines.TERM_LIFE, {"PT": "SPT", "SINT": None, "ST": "T"}),
        (lines.NON_TRADITIONAL_LIFE, {"PT": None, "SINT": "NT", "ST": None}),
    ],
)
def test_life_risk_classes(check, line, classes):
    classes = classes | {"NA": "NT", "UPNT": "UP", "": None, "nt": None}
    check(line.risk.risk_class(), classes | {None: None}, "risk string")
    is_unknown_by_code = {
        code: risk_class is None for code, risk_class in classes.items()
    }
    check(line.risk.is_bad(), is_unknown_by_code | {None: False}, "risk string")


def test_occupation_classes(check):
    rule = lines.DISABILITY.risk
    schema = "occupation_class string"
    check(
        rule.risk_class(),
        {"4p": "4P", "2P": "2A", "5D": "5A", "7A": None, "NA": None},
        schema,
    )
    valid_codes = ["4p", "", "NA", None]
    malformed_codes = ["7A", "na", "3A ", "3A\n", "5É"]
    check(
        rule.is_bad(),
        dict.fromkeys(valid_codes, False) | dict.fromkeys(malformed_codes, True),
        schema,
    )


def test_anniversaries(check):
    target_date = dates.day(date(2022, 6, 1))
    issue_dates = [
        date(2015, 3, 10),
        date(2016, 2, 29),
        date(2015, 6, 2),
        date(2023, 1, 1),
    ]
    expected_prior = [
        date(2021, 3, 10),
        date(2021, 2, 28),
        date(2021, 6, 2),
        date(2022, 6, 1),
    ]
    expected_latest = [date(2022, 3, 10), date(2022, 2, 28), date(2021, 6, 2), None]
    check(
        dates.prior_year_anniversary(F.col("x"), target_date),
        dict(zip(issue_dates, expected_prior, strict=True)),
        "x date",
    )
    check(
        dates.latest_anniversary(F.col("x"), target_date),
        dict(zip(issue_dates, expected_latest, strict=True)),
        "x date",
    )


def test_premium_resolution(spark):
    cases = {
        ("2018-12-31", "10", "20", "30", "40"): ("premium", 10, 10),
        ("2018-12-31", "0", "0", "30", "40"): ("prem_hist", 0, 0),
        ("2018-12-31", "0", None, "30", "40"): ("prem_sparc", 30, 30),
        ("2019-01-01", "n/a", None, "30", "40"): ("prem_siera", 40, 40),
        (None, None, None, None, "40"): ("prem_siera", 40, 40),
        ("2019-01-01", None, None, "30", None): ("none", None, 0),
        ("2019-01-01", "-5", "20", "30", "40"): ("premium", -5, 0),
    }
    columns = ("issue_date", "premium", "prem_hist", "prem_sparc", "prem_siera")
    raw_df = make_raw_df(
        spark, "perm", (dict(zip(columns, case, strict=True)) for case in cases)
    )
    resolved_df = raw_df.select(
        premiums.premium_source(),
        premiums.resolved_premium(False),
        premiums.resolved_premium(True),
    )
    assert list(map(tuple, resolved_df.collect())) == list(cases.values())
