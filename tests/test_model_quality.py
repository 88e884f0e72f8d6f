"""Model quality tests using the full training settings on the largest sample dataset."""

import math

import pytest

from coverlift.learning.metrics import auc, compute_lift_table
from coverlift.plans import assurance, campaigns, modelling
from coverlift.plans.cohort import owner_demographics
from coverlift.plans.model_tables import model_data
from coverlift.session import run_in_parallel
from coverlift.sources.scratch import truncate_lineage

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    """Map each job to its result. The jobs run in parallel because training leaves most cores idle."""
    source_dir = f"{data_dir}/sf0.1"
    output_dir = str(tmp_path_factory.mktemp("full_size"))
    model_data(spark, source_dir, output_dir)
    job_args = {
        campaigns.next_best_product: [source_dir],
        campaigns.campaign_leads: [source_dir],
        modelling.out_of_time_backtest: [source_dir],
        modelling.tune_model: [source_dir, output_dir],
        modelling.cross_validate_model: [source_dir, output_dir],
        modelling.feature_importance: [source_dir, output_dir],
        assurance.auc_confidence: [source_dir, output_dir],
        campaigns.expected_premium: [source_dir, output_dir],
        owner_demographics: [source_dir],
    }
    return dict(
        zip(
            job_args,
            run_in_parallel(
                spark,
                lambda job: truncate_lineage(job(spark, *job_args[job])),
                job_args,
            ),
            strict=True,
        )
    )


def test_auc_difference_has_lower_std_error_than_either_model(results):
    first, second, difference = results[assurance.auc_confidence].collect()
    for row in (first, second):
        assert row.test_buyers >= 150 and 0.63 <= row.estimate <= 0.9
        assert 0.17 <= row.std_error * math.sqrt(row.test_buyers) <= 0.33
        assert difference.std_error < row.std_error


def test_scores_and_premiums_are_calibrated_and_rank_held_out_owners(results):
    premium_df = results[campaigns.expected_premium]
    assert (
        compute_lift_table(premium_df.where(modelling.TEST))
        .where("decile = 3")
        .first()
        .captured
        >= 0.42
    )
    pdf = premium_df.toPandas()
    train = pdf[pdf.split == "train"]
    held_out = pdf[pdf.split != "train"].dropna()
    assert train.score.mean() == pytest.approx(train.target.mean(), abs=0.03)
    assert held_out.sold_premium.rank().corr(held_out.premium_estimate.rank()) >= 0.1


def test_age_is_a_top_feature_and_selected_leads_are_younger(results):
    age_importance = (
        results[modelling.feature_importance].where("feature = 'age'").first()
    )
    assert (
        age_importance.importance_rank <= 3 and 0.63 <= age_importance.base_auc <= 0.9
    )
    mean_age = dict(
        results[campaigns.campaign_leads].groupBy("selected").avg("age").collect()
    )
    assert mean_age[True] < mean_age[False]


def test_auc_is_in_expected_range_for_every_holdout_strategy(results):
    assert 0.63 <= results[modelling.tune_model].where("chosen").first().test_auc <= 0.9
    assert 0.65 <= auc(results[modelling.cross_validate_model]) <= 0.9
    assert 0.65 <= auc(results[modelling.out_of_time_backtest]) <= 0.9
    assert (
        0.65 <= auc(results[campaigns.next_best_product].where(modelling.TEST)) <= 0.9
    )


def test_prior_year_model_is_calibrated_in_every_large_band(results):
    audit_df = assurance.fairness_metrics_by_band(
        results[modelling.out_of_time_backtest], results[owner_demographics], one_in=10
    )
    bands = audit_df.toPandas().set_index("band")
    large_bands = bands[bands.buyers >= 300]
    assert (
        len(large_bands)
        and (
            (large_bands.mean_score - large_bands.buyers / large_bands.owners).abs()
            <= 0.05
        ).all()
    )
    assert bands.impact_ratio["under_40"] > bands.impact_ratio["60_plus"]
