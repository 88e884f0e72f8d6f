"""Tests for model training and scoring, using a synthetic model table with a known signal and edge-case rows."""

import math
import random
from dataclasses import replace
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlift.definitions import build_sql_definition
from coverlift.learning.baseline import OWNER_PREDICTORS, REG_PARAM
from coverlift.learning.boosting import PropensityModel, fit_model
from coverlift.learning.bootstrap import resample_weights, compute_bootstrap_aucs
from coverlift.learning.encoding import MISSING_SENTINEL, FEATURES_COLUMN, fit_encoder
from coverlift.learning.explanations import explain_scores, compute_shapley_table
from coverlift.learning.splits import with_split
from coverlift.lines import MODELLED_LINES
from coverlift.operators.frames import create_summary_df
from coverlift.plans import assurance, campaigns, follow_up, modelling
from coverlift.plans.model_tables import model_data, model_data_corrected
from coverlift.settings import DEFAULT_COHORT, FEATURES, VERSION_2
from coverlift.sources.schemas import MODEL_DATA
from coverlift.sources.tables import Workspace
from coverlift.streaming.scoring import stream_score_owners
from tests.building import make_raw_df
from tests.comparing import assert_tables_equal, run_sql

NUM_OWNERS = 3000
FAST_MODEL_SETTINGS = replace(
    VERSION_2, name="Short", rounds=6, learning_rate=0.2, feature_share=1.0
)


@pytest.fixture(scope="module")
def planted_output(spark, tmp_path_factory):
    """Write a model table whose purchase probability depends only on age and term product, and return its workspace path."""
    rng = random.Random(5)

    def make_owner(index: int) -> dict:
        age = None if index % 20 == 0 else rng.randint(20, 80)
        product = rng.choice([None, "art", "10", "20"])
        probability = (
            0.05 + 0.6 * (age is not None and age < 40) + 0.25 * (product == "10")
        )
        return dict.fromkeys(MODEL_DATA.names) | {
            "owner_ssn": f"owner{index}",
            "target": int(rng.random() < probability),
            "age": age,
            "zip_income": rng.choice([None, 0.0, rng.uniform(2e4, 2e5)]),
            "client_years": round(rng.uniform(0.3, 12), 1),
            "recent_purchase": round(rng.uniform(0.3, 6), 1),
            "fp_client": 1,
            "term_prod": product,
            "term_face_amount": product and rng.choice([-5.0, 0.0, 1e12]),
        }

    output_dir = str(tmp_path_factory.mktemp("planted"))
    df = spark.createDataFrame(list(map(make_owner, range(NUM_OWNERS))), MODEL_DATA)
    Workspace(spark, output_dir).dataset("model_data").save(df)
    return output_dir


@pytest.fixture(scope="module")
def planted(spark, planted_output):
    return Workspace(spark, planted_output).dataset("model_data").read()


@pytest.fixture(scope="module")
def model(planted):
    return modelling.fit_on_train(planted, FAST_MODEL_SETTINGS)[0]


@pytest.fixture(scope="module")
def prospects(spark, rough_dir):
    return model_data(
        spark,
        rough_dir,
        cohort=replace(DEFAULT_COHORT, snapshot=campaigns.CAMPAIGN_DATE),
    ).toPandas()


@pytest.fixture
def run(spark, planted_output):
    return lambda job, **options: job(
        spark, "/no/sources", planted_output, **options
    ).toPandas()


def pairwise_auc(pdf) -> float:
    score_diffs = np.subtract.outer(
        *(pdf.score[pdf.target == label].to_numpy() for label in (1, 0))
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def log_loss(pdf) -> float:
    return -np.log(np.where(pdf.target == 1, pdf.score, 1 - pdf.score)).mean()


def standardise(pdf) -> np.ndarray:
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).fillna(0).to_numpy()


def test_split_has_expected_proportions_and_is_independent_of_partitioning(
    run, planted
):
    split = run(modelling.split_dataset).set_index("owner_ssn").split
    for name, fraction in {
        "train": 8 / 15,
        "validation": 4 / 15,
        "test": 1 / 5,
    }.items():
        assert abs((split == name).sum() - NUM_OWNERS * fraction) <= 4 * math.sqrt(
            NUM_OWNERS * fraction * (1 - fraction)
        )
    sample_df = with_split(planted.sample(0.5, seed=1).repartition(3)).select(
        "owner_ssn", "split"
    )
    assert dict(sample_df.collect()).items() <= split.to_dict().items()


def test_feature_vectors_are_finite_and_distinct_for_distinct_inputs(run, planted):
    features = ("age", "term_prod", "term_face_amount", "perm_prod")
    encoded = run(
        modelling.encode_features,
        settings=replace(FAST_MODEL_SETTINGS, features=features),
    )
    pdf = encoded.merge(planted.toPandas())
    assert np.isfinite(np.stack(pdf.features)).all() and len(pdf) == NUM_OWNERS
    pdf["vector"] = pdf.features.map(tuple)
    assert list(pdf.duplicated(list(features))) == list(pdf.duplicated("vector"))


def test_encoder_distinguishes_null_from_zero_and_sentinel(spark):
    df = create_summary_df(
        spark, [(None,), (0.0,), (MISSING_SENTINEL,)], "amount double"
    )
    assert (
        fit_encoder(df, ["amount"])
        .transform(df)
        .select(FEATURES_COLUMN)
        .distinct()
        .count()
        == 3
    )


def test_trains_trees_under_extreme_class_imbalance(spark):
    df = spark.range(10_000).selectExpr(
        "string(id) AS owner_ssn", "int(id < 4) AS target", "id DIV 500 AS age"
    )
    model = fit_model(df, replace(FAST_MODEL_SETTINGS, features=("age",)))
    scores = dict(model.score(df).groupBy("age").avg("score").collect())
    assert (
        model.trees.getNumTrees == FAST_MODEL_SETTINGS.rounds and scores[0] > scores[1]
    )


def test_scores_unseen_categories_and_nan_values(model, planted):
    edge_case_df = planted.withColumns(
        {"term_prod": F.lit("new"), "zip_income": F.lit(float("nan"))}
    )
    assert (
        model.score(edge_case_df).where("score BETWEEN 0 AND 1").count() == NUM_OWNERS
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(model, planted):
    flipped_df = with_split(planted).withColumn(
        "target", F.expr("if(split = 'train', target, 1 - target)")
    )
    refitted_model, _ = modelling.fit_on_train(
        flipped_df.repartition(5), FAST_MODEL_SETTINGS
    )
    assert_tables_equal(refitted_model.score(planted), model.score(planted))


def test_model_learns_signal_and_metrics_match_reference(run):
    scored = run(campaigns.score_propensity, settings=FAST_MODEL_SETTINGS)
    test_pdf = scored[scored.split == "test"]
    (result,) = run(modelling.compare_models, models=[FAST_MODEL_SETTINGS]).itertuples()
    assert (result.test_rows, result.test_buyers) == (
        len(test_pdf),
        test_pdf.target.sum(),
    )
    assert result.auc == pytest.approx(pairwise_auc(test_pdf)) and result.auc > 0.8

    lift = run(modelling.lift_by_decile, settings=FAST_MODEL_SETTINGS).sort_values(
        "decile"
    )
    ranked = test_pdf.sort_values(["score", "owner_ssn"], ascending=[False, True])
    assert list(lift.buyers) == list(
        ranked.groupby(10 * np.arange(len(test_pdf)) // len(test_pdf)).target.sum()
    )


def test_final_learning_curve_loss_matches_saved_model(
    spark, run, planted, planted_output
):
    curve = run(modelling.train_classifier, settings=FAST_MODEL_SETTINGS).set_index(
        "round_no"
    )
    loaded_model = PropensityModel.load(spark, f"{planted_output}/models/short")
    scored = loaded_model.score(with_split(planted)).toPandas()
    assert loaded_model.settings == FAST_MODEL_SETTINGS
    for split in ("train", "validation"):
        assert curve[f"{split}_loss"][FAST_MODEL_SETTINGS.rounds] == pytest.approx(
            log_loss(scored[scored.split == split])
        )
    assert curve.train_loss[FAST_MODEL_SETTINGS.rounds] < curve.train_loss[1]


@pytest.mark.parametrize(
    ("kept", "score"), [("target = 0", 0), ("target = 1", 1), ("false", 0)]
)
def test_single_class_or_empty_training_data_gives_constant_score(
    spark, planted, tmp_path, kept, score
):
    fit_model(planted.where(kept), FAST_MODEL_SETTINGS).save(spark, str(tmp_path))
    constant_model = PropensityModel.load(spark, str(tmp_path))
    assert constant_model.score(planted).select("score").distinct().collect() == [
        (score,)
    ]
    assert all(0 <= loss < math.inf for loss in constant_model.loss_curve(planted))


def test_tuning_evaluates_only_best_candidate_on_test_set(run):
    grid = run(
        modelling.tune_model,
        settings=FAST_MODEL_SETTINGS,
        depths=(3, 1),
        learning_rates=(0.01, 0.2),
    )
    assert list(grid.max_depth) == [1, 1, 3, 3] and list(grid.learning_rate) == [
        0.01,
        0.2,
        0.01,
        0.2,
    ]
    assert list(grid.index[grid.chosen]) == [grid.validation_auc.idxmax()]
    assert list(grid.test_auc > 0.8) == list(grid.chosen)


def test_cross_validation_has_no_label_leakage(spark, run, planted, tmp_path):
    scored = (
        run(modelling.cross_validate_model, settings=FAST_MODEL_SETTINGS, folds=3)
        .set_index("owner_ssn")
        .sort_index()
    )
    assert (
        len(scored) == NUM_OWNERS
        and set(scored.fold) == {1, 2, 3}
        and pairwise_auc(scored) > 0.8
    )

    first_fold = list(scored.index[scored.fold == 1])
    masked_target = F.when(F.col("owner_ssn").isin(first_fold), 0).otherwise(
        F.col("target")
    )
    Workspace(spark, str(tmp_path)).dataset("model_data").save(
        planted.withColumn("target", masked_target)
    )
    rescored = modelling.cross_validate_model(
        spark, "/no/sources", str(tmp_path), FAST_MODEL_SETTINGS, folds=3
    ).toPandas()
    assert np.allclose(
        rescored.set_index("owner_ssn").score[first_fold], scored.score[first_fold]
    )


def test_feature_importance_ranks_signal_features_first(run):
    ranking = run(
        modelling.feature_importance, settings=FAST_MODEL_SETTINGS
    ).sort_values("importance_rank")
    assert list(ranking.feature[:2]) == ["age", "term_prod"] and set(
        ranking.feature
    ) == set(FEATURES)
    assert ranking.set_index("feature").auc_drop["fp_client"] == 0


def test_leaf_shapley_values_match_average_over_all_permutations():
    cover_fractions = np.array([0.2, 0.5, 0.9])
    for bitmask, shapley_values in enumerate(compute_shapley_table(cover_fractions)):
        expected = np.zeros(3)
        for order in permutations(range(3)):
            probabilities = cover_fractions.copy()
            for feature in order:
                before = probabilities.prod()
                probabilities[feature] = bitmask >> feature & 1
                expected[feature] += (probabilities.prod() - before) / 6
        assert shapley_values == pytest.approx(expected)


def test_contributions_sum_to_log_odds_and_have_correct_direction(model, planted):
    explanations = explain_scores(model, planted).toPandas()
    train = model.score(with_split(planted).where(modelling.TRAIN)).toPandas()
    base_log_odds = np.log(train.score / (1 - train.score)).mean()
    owners = explanations.groupby("owner_ssn").agg(
        {"contribution": "sum", "score": "first"}
    )
    assert len(owners) == NUM_OWNERS
    assert np.allclose(
        base_log_odds + owners.contribution, np.log(owners.score / (1 - owners.score))
    )
    assert np.allclose(explanations.base_score, 1 / (1 + math.exp(-base_log_odds)))

    age_reasons = explanations[
        (explanations.feature == "age") & explanations.value.notna()
    ]
    assert (
        (age_reasons.direction == "up") == (age_reasons.value.astype(int) < 40)
    ).mean() > 0.95
    ranked = explanations.assign(strength=explanations.contribution.abs()).sort_values(
        "reason_rank"
    )
    assert ranked.groupby("owner_ssn").strength.is_monotonic_decreasing.all()


def test_logistic_baseline_minimises_regularised_loss(run, planted):
    odds_ratios = run(modelling.logistic_baseline).set_index("predictor").odds_ratio
    pdf = planted.toPandas()
    holding_flags = {
        f"holds_{line.name}": pdf[line.size_column].notna() for line in MODELLED_LINES
    }
    predictors = pdf[list(OWNER_PREDICTORS)].assign(**holding_flags).astype(float)
    design_matrix = standardise(predictors)
    weights = np.log(odds_ratios[predictors.columns].to_numpy())
    errors = (
        1 / (1 + np.exp(-design_matrix @ weights) / odds_ratios["intercept"])
        - pdf.target.to_numpy()
    )
    gradient = [
        errors.mean(),
        *(design_matrix.T @ errors / NUM_OWNERS + 2 * REG_PARAM * weights),
    ]
    assert np.abs(gradient).max() < 1e-7


def test_segments_are_compact_converged_and_numbered_by_size(
    spark, small_dir, tmp_path
):
    pdf = model_data(spark, small_dir, str(tmp_path)).toPandas()
    segments = campaigns.owner_segments(spark, small_dir, str(tmp_path)).toPandas()
    pdf = pdf.merge(segments)
    points = standardise(pdf[list(campaigns.SEGMENT_FEATURES)])
    labels = pdf.segment.to_numpy() - 1
    centroids = [points[labels == segment].mean(axis=0) for segment in range(5)]
    distances = np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert distances[labels, np.arange(len(labels))].sum() <= 0.55 * (points**2).sum()


def test_streaming_scores_match_batch_and_restart_is_idempotent(
    spark, planted, planted_output, model
):
    expected = model.score(with_split(planted)).select(
        "owner_ssn", "target", "split", "score"
    )
    for _ in range(2):
        assert_tables_equal(
            stream_score_owners(
                spark, "/no/sources", planted_output, FAST_MODEL_SETTINGS
            ),
            expected,
        )


def test_streaming_rescores_updated_model_table(spark, planted, tmp_path):
    for df in (planted.where("age < 60"), planted.where("age > 30")):
        Workspace(spark, str(tmp_path)).dataset("model_data").save(df)
        streamed_df = stream_score_owners(
            spark, "/no/sources", str(tmp_path), FAST_MODEL_SETTINGS
        )
    assert_tables_equal(
        streamed_df,
        campaigns.score_propensity(
            spark, "/no/sources", str(tmp_path), FAST_MODEL_SETTINGS
        ),
    )


def test_campaign_leads_selects_top_decile_as_of_campaign_date(
    spark, rough_dir, tmp_path
):
    leads_df = campaigns.campaign_leads(
        spark, rough_dir, str(tmp_path), settings=FAST_MODEL_SETTINGS
    )
    prospects_df = model_data(
        spark,
        rough_dir,
        cohort=replace(DEFAULT_COHORT, snapshot=campaigns.CAMPAIGN_DATE),
    )
    assert_tables_equal(
        leads_df.select("owner_ssn", "age"), prospects_df.select("owner_ssn", "age")
    )

    ranked = leads_df.toPandas().sort_values(
        ["score", "owner_ssn"], ascending=[False, True]
    )
    assert list(ranked.lead_rank) == list(range(1, len(ranked) + 1))
    assert list(ranked.selected) == list(
        ranked.lead_rank <= math.ceil(len(ranked) / 10)
    )
    saved_df = spark.read.parquet(
        f"{tmp_path}/campaigns/leads/campaign_date=2024-01-01/v000001.parquet"
    )
    assert_tables_equal(saved_df, leads_df.where("selected"))


def test_backtest_scores_current_cohort_with_prior_year_model(
    spark, rough_dir, rough_output
):
    prior_df = model_data(
        spark, rough_dir, cohort=replace(DEFAULT_COHORT, snapshot=date(2021, 1, 1))
    )
    current_df = Workspace(spark, rough_output).dataset("model_data").read()
    expected = (
        fit_model(prior_df, FAST_MODEL_SETTINGS)
        .score(current_df)
        .select("owner_ssn", "target", "score")
    )
    assert_tables_equal(
        modelling.out_of_time_backtest(spark, rough_dir, FAST_MODEL_SETTINGS), expected
    )


def test_owner_with_two_person_ids_merges_households(spark):
    links = [
        ("both", 1, 1),
        ("both", 7, 8),
        ("spouse", 8, 8),
        ("parent", 2, 1),
        ("alone", 5, 5),
        ("", 5, 5),
        ("", 7, 7),
    ]
    columns = ("owner_ssn", "owner_id", "insured_id")
    demographics_df = make_raw_df(
        spark, "demographics", (dict(zip(columns, link, strict=True)) for link in links)
    )
    scores = {
        "both": 0.2,
        "spouse": 0.3,
        "parent": 0.3,
        "alone": 0.1,
        "unnumbered": 0.4,
        "unnumbered too": 0.5,
    }
    scored_df = create_summary_df(
        spark, scores.items(), "owner_ssn string, score double"
    )
    assert set(
        campaigns.top_prospect_per_household(scored_df, demographics_df).collect()
    ) == {
        ("parent", 0.3, 1, 3),
        ("alone", 0.1, 5, 1),
        ("unnumbered", 0.4, None, 1),
        ("unnumbered too", 0.5, None, 1),
    }


def test_household_leads_has_at_most_one_lead_per_linked_group(
    spark, rough_dir, prospects
):
    leads = campaigns.household_leads(
        spark, rough_dir, settings=FAST_MODEL_SETTINGS
    ).toPandas()
    memberships_sql = f"""
        SELECT DISTINCT owner_ssn, group_id
        FROM demographics JOIN ({build_sql_definition("linked_person_groups")}) ON person_id = owner_id
    """
    assert (
        run_sql(memberships_sql, rough_dir)
        .to_pandas()
        .merge(leads.owner_ssn)
        .group_id.is_unique
    )
    assert set(leads.owner_ssn) < set(
        prospects.owner_ssn
    ) and leads.owners.sum() == len(prospects)


def test_similar_buyers_are_nearest_neighbours_excluding_self(
    spark, rough_dir, rough_output, prospects
):
    history = Workspace(spark, rough_output).dataset("model_data").read().toPandas()
    features = list(campaigns.SEGMENT_FEATURES)
    buyers = history[history.target == 1]
    queries, candidates = (
        ((pdf[features] - history[features].mean()) / history[features].std(ddof=0))
        .fillna(0)
        .to_numpy()
        for pdf in (prospects, buyers)
    )
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    distances[
        np.equal.outer(prospects.owner_ssn.to_numpy(), buyers.owner_ssn.to_numpy())
    ] = np.inf
    actual = campaigns.similar_buyers(spark, rough_dir).toPandas()
    by_rank = actual.pivot(
        index="owner_ssn", columns="similarity_rank", values="distance"
    )
    assert np.allclose(by_rank.loc[prospects.owner_ssn], np.sort(distances)[:, :5])


def test_sold_premiums_are_summed_and_estimates_are_calibrated(
    spark, rough_dir, rough_output
):
    sold_premium_sql = f"""
        SELECT owner_ssn, sum(di_premium) AS sold_premium
        FROM ({build_sql_definition("purchase_history")}) JOIN ({build_sql_definition("di_features")}) USING (agreement_id)
        WHERE in_outcome AND line = 'dis_inc' AND di_premium > 0 GROUP BY owner_ssn
    """
    actual = campaigns.expected_premium(
        spark, rough_dir, rough_output, FAST_MODEL_SETTINGS
    ).toPandas()
    expected = actual[["owner_ssn"]].merge(
        run_sql(sold_premium_sql, rough_dir).to_pandas(), how="left"
    )
    assert np.allclose(actual.sold_premium, expected.sold_premium, equal_nan=True)
    train_buyers = actual[actual.sold_premium.notna() & (actual.split == "train")]
    assert train_buyers.premium_estimate.mean() == pytest.approx(
        train_buyers.sold_premium.mean()
    )
    assert np.allclose(actual.expected_premium, actual.score * actual.premium_estimate)


def test_bootstrap_aucs_match_explicit_resampling(spark, planted, as_if_large):
    df = (
        planted.limit(400)
        .selectExpr("owner_ssn", "target", "round(client_years / 4) AS score")
        .cache()
    )
    pdf = df.withColumn("draw", F.expr("xxhash64(3, owner_ssn)")).toPandas()
    weights = resample_weights(pdf.draw.to_numpy(), 20)
    expected = [
        pairwise_auc(pdf.loc[pdf.index.repeat(repeats)])
        for repeats in weights.T.astype(int)
    ]
    actual = (
        compute_bootstrap_aucs(df, ["score"], 20, seed=3)
        .toPandas()
        .sort_values("resample")
    )
    assert np.allclose(actual.score, expected)
    assert weights[:, 1:].mean() == pytest.approx(1, abs=0.05) and weights[
        :, 1:
    ].var() == pytest.approx(1, abs=0.1)


def test_confidence_intervals_contain_point_estimates(run):
    models = (
        FAST_MODEL_SETTINGS,
        replace(FAST_MODEL_SETTINGS, name="Stump", max_depth=1),
    )
    actual = run(assurance.auc_confidence, models=models).set_index("measure")
    assert actual.estimate["difference"] == pytest.approx(
        actual.estimate["Short"] - actual.estimate["Stump"]
    )
    assert (
        actual.estimate.between(actual.ci_low, actual.ci_high).all()
        and (actual.resamples == 1000).all()
    )
    assert ((actual.ci_high - actual.ci_low) / actual.std_error).between(3.3, 4.5).all()


def test_fairness_metrics_compare_each_band_to_highest_selection_rate(spark):
    owners = [
        ("a", 1, 0.9, "f", 39, 49999.0),
        ("b", 0, 0.9, "F", 40, 5e4),
        ("c", 0, 0.2, "M ", 60, 1e5),
    ]
    schema = "owner_ssn string, target int, score double, owner_gender string, age int, zip_income double"
    df = create_summary_df(spark, [*owners, ("d", 1, 0.1, "M", None, 1e5)], schema)
    audit_df = assurance.fairness_metrics_by_band(
        df.select(df.columns[:3]), df.drop("target", "score"), one_in=4
    )
    actual = {row[:2]: row[2:] for row in audit_df.collect()}
    assert len(actual) == 10
    assert actual["gender", "F"] == (2, 1, 1, 0.9, 0.5, 1) and actual[
        "gender", "unknown"
    ] == (1, 0, 0, 0.2, None, 0)
    assert actual["age", "under_40"] == (1, 1, 1, 0.9, None, 1) and actual[
        "income", "high"
    ][4:] == (0, 0)


def test_planning_effect_matches_reference_propensity_weighting(
    spark, rough_dir, empty_dir
):
    owners = model_data_corrected(spark, rough_dir).toPandas()
    owners = owners.merge(
        run_sql(build_sql_definition("outcome_labels"), rough_dir).to_pandas(),
        on="owner_ssn",
    )
    holding_flags = [owners[line.size_column].notna() for line in MODELLED_LINES]
    values = np.column_stack(
        [owners[list(OWNER_PREDICTORS[:4])], *holding_flags]
    ).astype(float)
    features = np.nan_to_num(
        (values - np.nanmean(values, axis=0)) / np.nanstd(values, axis=0)
    )
    features, ridge = np.column_stack([features, np.ones(len(features))]), np.diag(
        [2 * REG_PARAM * len(features)] * 9 + [0]
    )
    treated = owners.fp_client.to_numpy() == 1
    coefficients = np.zeros(10)
    for _ in range(20):
        p = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (p - treated) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            features.T * (p * (1 - p)) @ features + ridge, gradient
        )
    weights = (p / (1 - p))[~treated]

    actual = assurance.planning_effect(spark, rough_dir)
    assert len(rows := actual.collect()) == 6
    for line, *metrics in rows:
        bought = owners[line].to_numpy()
        sizes = [treated.sum(), len(weights), weights.sum() ** 2 / (weights**2).sum()]
        rates = [
            bought[treated].mean(),
            bought[~treated].mean(),
            np.average(bought[~treated], weights=weights),
        ]
        assert metrics == pytest.approx(
            [*sizes, *rates, rates[0] / rates[2] if rates[2] else None], rel=1e-5
        )
    empty_df = assurance.planning_effect(spark, empty_dir)
    assert empty_df.dtypes == actual.dtypes and empty_df.isEmpty()


def test_campaign_results_reflect_all_policy_changes(
    spark, rough_dir, tmp_path, prospects
):
    results = follow_up.campaign_results(
        spark, rough_dir, str(tmp_path), settings=FAST_MODEL_SETTINGS
    ).toPandas()
    outcomes_sql = f"""
        SELECT owner_ssn, CASE
            WHEN bool_or(is_target AND issue_date > '2024-01-01') THEN 'bought'
            WHEN bool_or(is_target AND term_date > '2024-03-31') THEN 'already_holds'
            WHEN bool_or(term_date > '2024-03-31') THEN 'open' ELSE 'left' END AS outcome
        FROM (SELECT *, replace(lower(major_product), ' ', '_') = 'dis_inc' AS is_target
              FROM ({build_sql_definition("merge_policy_changes")}))
        WHERE issue_date BETWEEN '2010-01-01' AND '2024-03-31'
            AND agreement_id IN (SELECT agreement_id FROM ({build_sql_definition("policy_features")})
                                 UNION SELECT agreement_id FROM ({build_sql_definition("di_features")}))
        GROUP BY owner_ssn
    """
    expected = (
        prospects[["owner_ssn"]]
        .merge(run_sql(outcomes_sql, rough_dir).to_pandas(), how="left")
        .fillna("left")
    )
    assert dict(results[["owner_ssn", "outcome"]].values) == dict(expected.values)
    assert (
        results.bought_on.notna() == (results.outcome == "bought")
    ).all() and results.outcome.nunique() > 2
    (remaining_path,) = tmp_path.glob("campaigns/follow_up/*/remaining_leads/v*")
    assert (
        spark.read.parquet(str(remaining_path)).count()
        == (results.selected & (results.outcome == "open")).sum()
    )


def test_next_best_product_ranks_all_eligible_offers_per_owner(spark, rough_dir):
    offers = campaigns.next_best_product(
        spark, rough_dir, settings=FAST_MODEL_SETTINGS
    ).toArrow()
    keys = ["target_line", "owner_ssn", "target"]
    assert_tables_equal(
        offers.select(keys),
        run_sql(build_sql_definition("model_data_all_targets"), rough_dir).select(keys),
    )
    ranked = offers.to_pandas().sort_values(
        ["score", "target_line"], ascending=[False, True]
    )
    assert (ranked.offer_rank == ranked.groupby("owner_ssn").cumcount() + 1).all()
    assert (
        ranked.groupby("owner_ssn").split.nunique() == 1
    ).all() and ranked.score.between(0, 1).all()


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        (modelling.encode_features, 0),
        (modelling.compare_models, 2),
        (modelling.train_classifier, 100),
        (modelling.tune_model, 4),
        (modelling.cross_validate_model, 0),
        (modelling.lift_by_decile, 0),
        (modelling.feature_importance, 31),
        (modelling.logistic_baseline, 0),
        (assurance.auc_confidence, 3),
        (campaigns.expected_premium, 0),
        (campaigns.score_reasons, 0),
        (campaigns.owner_segments, 0),
        (stream_score_owners, 0),
    ],
)
def test_jobs_handle_empty_model_table(spark, empty_dir, empty_output, job, row_count):
    assert len(job(spark, empty_dir, empty_output).collect()) == row_count


def test_default_models_predict_held_out_purchases(spark, data_dir):
    results = modelling.compare_models(spark, f"{data_dir}/sf0.1").collect()
    assert [(row.rounds, row.max_depth) for row in results] == [(100, 6), (150, 3)]
    assert all(row.test_buyers >= 150 and 0.63 <= row.auc <= 0.9 for row in results)
