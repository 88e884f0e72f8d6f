"""Campaign jobs: propensity scores, score explanations, lead lists, offers and segments."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from operator import call

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlift.learning.amounts import with_estimated_amount
from coverlift.learning.boosting import fit_model
from coverlift.learning.encoding import standardise_columns
from coverlift.learning.explanations import explain_scores
from coverlift.learning.metrics import rank_by_score
from coverlift.learning.segments import with_segment
from coverlift.learning.splits import with_split
from coverlift.lines import DISABILITY, MAJOR_PRODUCTS
from coverlift.operators.allocation import allocate
from coverlift.operators.clients import preferred_rows
from coverlift.operators.frames import union_by_name
from coverlift.operators.identities import resolve_households
from coverlift.operators.ledger import PURCHASE_COLUMNS, ledger, only_agreements
from coverlift.operators.neighbours import nearest_neighbours
from coverlift.operators.owners import with_snapshot_flags
from coverlift.operators.policies import clean_policy_rows
from coverlift.plans.inputs import (
    find_skewed_agreements,
    load_cohort_settings,
    load_or_build_model_table,
)
from coverlift.plans.model_tables import (
    build_scratch_snapshot_tables,
    model_data_all_targets,
)
from coverlift.plans.modelling import TRAIN, fit_on_train, publish_model
from coverlift.session import run_in_parallel
from coverlift.settings import (
    DEFAULT_COHORT,
    VERSION_1,
    VERSION_2,
    CohortSettings,
    ModelSettings,
)
from coverlift.sources.raw import Sources
from coverlift.sources.scratch import truncate_lineage, stored
from coverlift.sources.tables import Workspace

CAMPAIGN_DATE = date(2024, 1, 1)
SEGMENT_FEATURES = ("age", "zip_income", "client_years", "recent_purchase")


def score_propensity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_1,
) -> DataFrame:
    """Predict each modelled owner's purchase probability with a model fitted on the training split only."""
    model, split_df = fit_on_train(
        load_or_build_model_table(spark, source_dir, output_dir), settings
    )
    return model.score(split_df).select("owner_ssn", "target", "split", "score")


def score_reasons(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_2,
) -> DataFrame:
    """Return the feature contributions to each owner's score, ranked by magnitude.

    The top contributions give agents talking points. An owner's contributions sum to the difference
    between their score and the baseline score, in log-odds.
    """
    model, split_df = fit_on_train(
        load_or_build_model_table(spark, source_dir, output_dir), settings
    )
    return explain_scores(model, split_df)


def _score_prospects(
    workspace: Workspace,
    source_dir: str,
    campaign_date: date,
    settings: ModelSettings,
    cohort: CohortSettings,
) -> DataFrame:
    snapshot_dates = [cohort.snapshot, campaign_date]
    labelled_df, prospects_df = build_scratch_snapshot_tables(
        workspace.spark, source_dir, snapshot_dates, cohort
    )
    model = publish_model(fit_model(labelled_df, settings), workspace)
    return model.score(prospects_df).select("owner_ssn", "age", "score")


def campaign_leads(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    campaign_date: date = CAMPAIGN_DATE,
    one_in: int = 10,
    settings: ModelSettings = VERSION_2,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Rank the owners eligible on the campaign date, and save the top-ranked as that date's lead list.

    The model is trained on all owners in the cohort's snapshot, whose outcomes are known, then saved
    and reloaded for scoring. The top 1 / ``one_in`` of owners are selected, rounded up.
    """
    workspace = Workspace(spark, output_dir)
    ranked_df = rank_by_score(
        _score_prospects(workspace, source_dir, campaign_date, settings, cohort)
    )
    leads_df = ranked_df.selectExpr(
        "owner_ssn",
        "age",
        "score",
        "place AS lead_rank",
        f"(place - 1) * {one_in} < all_owners AS selected",
    )
    workspace.save(
        f"campaigns/leads/campaign_date={campaign_date}", leads_df.where("selected")
    )
    return leads_df


def top_prospect_per_household(
    scored_df: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Return the highest-scoring owner in each household, with the household's count of scored ``owners``."""
    return (
        scored_df.join(resolve_households(demographics), "owner_ssn", "left")
        .groupBy("group_id", F.expr("if(group_id IS NULL, owner_ssn, NULL)"))
        .agg(
            F.expr("min(struct(-score, owner_ssn, score)) AS best"),
            F.count("*").alias("owners"),
        )
        .select("best.owner_ssn", "best.score", "group_id", "owners")
    )


def household_leads(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    campaign_date: date = CAMPAIGN_DATE,
    settings: ModelSettings = VERSION_2,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Return the top prospect in each group of linked people, so that a household or firm gets one offer.

    Prospects and scores match `campaign_leads`. Groups come from `linked_person_groups` and are merged
    when an owner has person numbers in more than one. An owner without a person number forms a group
    of one, with a null ``group_id``.
    """
    scored_df = _score_prospects(
        Workspace(spark, output_dir), source_dir, campaign_date, settings, cohort
    )
    return top_prospect_per_household(
        scored_df, Sources(spark, source_dir)["demographics"]
    )


def similar_buyers(
    spark: SparkSession,
    source_dir: str,
    campaign_date: date = CAMPAIGN_DATE,
    features: Sequence[str] = SEGMENT_FEATURES,
    count: int = 5,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Find the nearest neighbours among past buyers for each prospect on the campaign date, ranked by distance.

    Agents can use these buyers as reference cases. ``distance`` is the exact Euclidean distance over
    features standardised on the cohort's owners. Self-matches are excluded.
    """
    labelled_df, prospects_df = build_scratch_snapshot_tables(
        spark, source_dir, [cohort.snapshot, campaign_date], cohort
    )
    point_cols = [
        F.col("owner_ssn").alias("key"),
        vector_to_array(standardise_columns(labelled_df, features)).alias("point"),
    ]
    neighbours_df = nearest_neighbours(
        prospects_df.select(point_cols),
        labelled_df.where("target = 1").select(point_cols),
        count,
    )
    return neighbours_df.selectExpr(
        "key AS owner_ssn",
        "rank AS similarity_rank",
        "neighbour AS buyer_ssn",
        "distance",
    )


def sold_premiums(sources: Sources, cohort: CohortSettings) -> DataFrame:
    """Sum the premiums of each owner's disability purchases in the outcome period as ``sold_premium``.

    Client rows are filtered to agreements with a premium before they are cleaned and ranked.
    """
    positive_premium_df = clean_policy_rows(sources["di"], DISABILITY).where(
        "di_premium > 0"
    )
    premiums_df = stored(positive_premium_df.select("agreement_id", "di_premium"))
    policyholders_df = only_agreements(
        sources["demographics"], premiums_df.select("agreement_id")
    )
    return (
        with_snapshot_flags(
            ledger(
                preferred_rows(policyholders_df, PURCHASE_COLUMNS),
                premiums_df,
                find_skewed_agreements(sources),
            ),
            cohort,
        )
        .where(f"in_outcome AND line = '{cohort.target}'")
        .groupBy("owner_ssn")
        .agg(F.sum("di_premium").alias("sold_premium"))
    )


def expected_premium(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_1,
) -> DataFrame:
    """Compute each modelled owner's expected premium as purchase probability times estimated premium.

    ``sold_premium`` is the total premium of an owner's disability purchases in the outcome period, and
    ``premium_estimate`` is fitted to it on the training split. Ranking by expected premium can put a less
    likely large sale ahead of a likely small one. The model table's target must be the disability line.
    """
    sources = Sources(spark, source_dir)
    workspace = Workspace(spark, output_dir)
    model_df = load_or_build_model_table(spark, source_dir, workspace.folder)
    cohort = load_cohort_settings(
        workspace,
        replace(load_cohort_settings(workspace), target=DISABILITY.major_product),
    )
    split_df = with_split(model_df, settings.split)

    def estimate_premiums() -> DataFrame:
        premiums_df = stored(
            split_df.join(sold_premiums(sources, cohort), "owner_ssn", "left")
        )
        return stored(
            with_estimated_amount(
                premiums_df, premiums_df.where(TRAIN), "sold_premium", settings
            )
        )

    # Boosting runs many short iterations, which leaves capacity to estimate premiums concurrently.
    model, estimates_df = run_in_parallel(
        spark,
        call,
        [lambda: fit_model(split_df.where(TRAIN), settings), estimate_premiums],
    )
    scored_df = model.score(estimates_df)
    premium_exprs = [
        "estimate AS premium_estimate",
        "score * estimate AS expected_premium",
    ]
    return scored_df.selectExpr(
        "owner_ssn", "target", "split", "sold_premium", "score", *premium_exprs
    )


def next_best_product(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = VERSION_2,
) -> DataFrame:
    """Train one model per product line, and rank each owner's eligible offers by score."""
    offers_df = model_data_all_targets(spark, source_dir, output_dir)

    def score_line(line: str) -> DataFrame:
        model, split_df = fit_on_train(
            offers_df.where(F.col("target_line") == line), settings, len(MAJOR_PRODUCTS)
        )
        return model.score(split_df).select(
            "target_line", "owner_ssn", "target", "split", "score"
        )

    # An owner has at most one row per line.
    offer_rank_window = Window.partitionBy("owner_ssn").orderBy(
        F.desc("score"), "target_line"
    )
    scored_df = union_by_name(run_in_parallel(spark, score_line, MAJOR_PRODUCTS))
    return scored_df.withColumn("offer_rank", F.row_number().over(offer_rank_window))


def offer_allocation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    one_in: int = 10,
    settings: ModelSettings = VERSION_2,
) -> DataFrame:
    """Allocate the offers from `next_best_product` to maximise expected purchases, and save the leads.

    Each owner gets at most one offer, and each line's capacity is the owner count divided by ``one_in``,
    rounded up. An owner may therefore get their second-best line to free capacity for an owner with no
    alternative. The total score of the ``offered`` rows is within 0.02% of the optimum. These rows are
    saved partitioned by line.
    """
    workspace = Workspace(spark, output_dir)
    scored_df = truncate_lineage(
        next_best_product(spark, source_dir, workspace.folder, settings)
    )
    capacity = -(-scored_df.where("offer_rank = 1").count() // one_in)
    candidates_df = scored_df.selectExpr(
        "owner_ssn AS key", "target_line AS option", "score AS value"
    )
    allocated_df = allocate(
        candidates_df, dict.fromkeys(MAJOR_PRODUCTS, capacity)
    ).withColumnRenamed("key", "owner_ssn")
    output_exprs = [
        "target_line",
        "owner_ssn",
        "target",
        "split",
        "score",
        "option <=> target_line AS offered",
    ]
    offers_df = stored(
        scored_df.join(allocated_df, "owner_ssn", "left").selectExpr(*output_exprs)
    )
    workspace.save(
        "campaigns/offers", offers_df.where("offered"), partition_by=["target_line"]
    )
    return offers_df


def owner_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = SEGMENT_FEATURES,
    segments: int = 5,
    seed: int = 3,
) -> DataFrame:
    """Cluster the modelled owners by age, income, tenure and recency, for planning campaigns."""
    segmented_df = with_segment(
        load_or_build_model_table(spark, source_dir, output_dir),
        features,
        segments,
        seed,
    )
    return segmented_df.select("owner_ssn", "target", "segment")
