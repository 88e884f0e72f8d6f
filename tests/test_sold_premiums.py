"""Tests for sold premium totals per owner, using synthetic policies."""

from coverlift.operators.clients import preferred_rows
from coverlift.plans import campaigns
from coverlift.settings import DEFAULT_COHORT
from coverlift.sources.raw import Sources
from tests.building import write_sources


def test_only_client_rows_with_disability_premiums_are_ranked(
    spark, tmp_path, monkeypatch
):
    ranked_row_counts = []

    def preferred_rows_spy(df, needed):
        ranked_row_counts.append(df.count())
        return preferred_rows(df, needed)

    monkeypatch.setattr(campaigns, "preferred_rows", preferred_rows_spy)
    holdings = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "c"),
        (None, "d"),
        *((i, "a") for i in range(10, 60)),
    ]
    purchase = {"major_product": "DIS INC", "issue_date": "2022-06-01"}
    demographics = [
        purchase | {"agreement_id": agreement, "owner_ssn": owner}
        for agreement, owner in holdings
    ]
    premiums = [(1, "100"), (1, "100"), (2, "20.5"), (3, "0"), (None, "7")]
    di = [
        {"agreement_id": agreement, "di_premium": amount, "prod_typ_nme": "Radius"}
        for agreement, amount in premiums
    ]
    sources = Sources(spark, write_sources(tmp_path, demographics=demographics, di=di))
    assert dict(campaigns.sold_premiums(sources, DEFAULT_COHORT).collect()) == {
        "a": 120.5,
        "b": 100.0,
    }
    assert ranked_row_counts == [4]
