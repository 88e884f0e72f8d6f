"""Identity resolution: group owner keys and person IDs into customers and households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.operators.components import connected_components
from coverlift.operators.frames import first_per_key
from coverlift.operators.skew import salted_lookup_join
from coverlift.sources.scratch import truncate_lineage

OWNER_KEY = "nullif(owner_ssn, '') AS owner_ssn"


def _pairs_with_min_id(demographics: DataFrame) -> DataFrame:
    """Return distinct (person ID, owner key) pairs, with the key's lowest person ID as ``anchor``."""
    pairs = truncate_lineage(
        demographics.selectExpr("owner_id", OWNER_KEY).dropna("all").distinct()
    )
    min_ids = pairs.groupBy("owner_ssn").agg(F.min("owner_id").alias("anchor"))
    joined_df = salted_lookup_join(pairs, min_ids, ["owner_ssn"], "left", "owner_id")
    return truncate_lineage(
        joined_df.withColumn("anchor", F.coalesce("anchor", "owner_id"))
    )


def _pairs_with_group_id(demographics: DataFrame, through_insured: bool) -> DataFrame:
    """Return distinct (person ID, owner key) pairs with ``group_id``: the lowest connected person ID, or null."""
    pairs = _pairs_with_min_id(demographics)
    edges = pairs.selectExpr("owner_id AS a", "anchor AS b")
    if through_insured:
        edges = edges.union(demographics.select("owner_id", "insured_id"))
    groups = connected_components(edges).selectExpr(
        "node AS anchor", "component AS group_id"
    )
    return salted_lookup_join(pairs, groups, ["anchor"], "left", "owner_ssn").drop(
        "anchor"
    )


def resolve_households(demographics: DataFrame) -> DataFrame:
    """Map each ``owner_ssn`` to a single ``group_id``, shared by everyone connected to any of its person IDs."""
    pairs = _pairs_with_group_id(demographics, through_insured=True)
    return pairs.select("owner_ssn", "group_id").dropna().distinct()


def resolve_master_keys(demographics: DataFrame, fp_client: DataFrame) -> DataFrame:
    """Map each distinct (``owner_id``, ``owner_ssn``) pair to its customer's ``master_ssn``.

    Among connected keys, the master is the one with the most agreements. Ties go to a key present in the
    financial planning data, then to the lowest key. The master is null if the customer has no key.
    """
    pairs = truncate_lineage(_pairs_with_group_id(demographics, through_insured=False))
    agreements_by_owner = demographics.selectExpr(OWNER_KEY, "agreement_id").groupBy(
        "owner_ssn"
    )
    planning_keys = fp_client.selectExpr(
        "hashed_gov_id AS owner_ssn", "true AS planned"
    ).distinct()
    candidates = (
        pairs.select("owner_ssn", "group_id")
        .dropna()
        .distinct()
        .join(
            agreements_by_owner.agg(
                F.count_distinct("agreement_id").alias("agreements")
            ),
            "owner_ssn",
        )
        .join(planning_keys, "owner_ssn", "left")
    )
    priority_order = [
        F.desc("agreements"),
        F.desc_nulls_last("planned"),
        F.asc("owner_ssn"),
    ]
    master_keys = first_per_key(candidates, ["group_id"], priority_order).selectExpr(
        "group_id", "owner_ssn AS master"
    )
    resolved_df = salted_lookup_join(
        pairs, master_keys, ["group_id"], "left", "owner_ssn"
    )
    return resolved_df.selectExpr(
        "owner_id", "owner_ssn", "coalesce(master, owner_ssn) AS master_ssn"
    )
