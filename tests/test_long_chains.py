"""Tests for connected components on long chains of linked people."""

from itertools import pairwise

from coverlift.operators import components
from coverlift.operators.frames import create_summary_df
from coverlift.operators.identities import resolve_households
from coverlift.plans.portfolio import linked_person_groups
from coverlift.sources.scratch import stored
from tests.building import make_raw_df, write_sources

CHAINED_RECORDS = [
    {"owner_id": person, "insured_id": person + 1, "owner_ssn": f"owner {person}"}
    for person in range(40)
]


def count_size_estimate_digits(df) -> int:
    """Return the number of digits in the plan's sizeInBytes estimate, which the optimiser multiplies at each join."""
    return len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_resolve_households_does_not_inflate_plan_size_estimate(spark):
    actual = resolve_households(make_raw_df(spark, "demographics", CHAINED_RECORDS))
    assert dict(actual.collect()) == {row["owner_ssn"]: 0 for row in CHAINED_RECORDS}
    assert count_size_estimate_digits(actual) < 60


def test_linked_person_groups_does_not_inflate_plan_size_estimate(spark, tmp_path):
    actual = linked_person_groups(
        spark, write_sources(tmp_path, demographics=CHAINED_RECORDS)
    )
    assert sorted(actual.collect()) == [(person, 0, 41) for person in range(41)]
    assert count_size_estimate_digits(actual) < 60


def test_long_chain_needs_few_materialisations(spark, tmp_path, monkeypatch):
    materialised_dfs = []
    monkeypatch.setattr(
        components, "stored", lambda df: materialised_dfs.append(df) or stored(df)
    )
    chain = [{"owner_id": person, "insured_id": person + 1} for person in range(3000)]
    actual = linked_person_groups(spark, write_sources(tmp_path, demographics=chain))
    assert sorted(actual.collect()) == [(person, 0, 3001) for person in range(3001)]
    assert len(materialised_dfs) <= 5


def test_graph_is_contracted_until_edges_fit_in_one_task(spark, monkeypatch):
    original_remaining_roots = components._remaining_roots

    def checked_remaining_roots(batches):
        batches = list(batches)
        assert sum(batch.num_rows for batch in batches) <= 20
        return original_remaining_roots(iter(batches))

    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
    monkeypatch.setattr(components, "_remaining_roots", checked_remaining_roots)
    chains = [range(-40, 40), range(2**62, 2**62 + 30), range(100, 102)]
    edges_df = create_summary_df(
        spark,
        [edge for chain in chains for edge in pairwise(chain)],
        "a bigint, b bigint",
    )
    actual = components.connected_components(edges_df)
    assert sorted(actual.collect()) == sorted(
        (node, chain[0], len(chain)) for chain in chains for node in chain
    )
    assert count_size_estimate_digits(actual) < 60
