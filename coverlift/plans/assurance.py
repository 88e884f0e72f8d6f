"""Validation jobs: AUC confidence intervals, fairness metrics and treatment effect estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.functions.text import sql_literal
from coverlift.learning.baseline import fit_logistic_baseline
from coverlift.learning.bootstrap import compute_bootstrap_aucs
from coverlift.learning.metrics import compute_auc_by_group, rank_by_score
from coverlift.learning.splits import with_split
from coverlift.lines import MAJOR_PRODUCTS
from coverlift.operators.frames import create_summary_df
from coverlift.plans.cohort import outcome_labels, owner_demographics
from coverlift.plans.inputs import load_or_build_model_table
from coverlift.plans.model_tables import model_data_corrected
from coverlift.plans.modelling import TEST, fit_all_on_train, out_of_time_backtest
from coverlift.settings import (
    DEFAULT_COHORT,
    DEFAULT_MODELS,
    VERSION_2,
    CohortSettings,
    ModelSettings,
)
from coverlift.sources.scratch import truncate_lineage

# Attribute -> SQL expression for its band; null means unknown.
BANDS = {
    "gender": "if(upper(owner_gender) IN ('F', 'M'), upper(owner_gender), NULL)",
    "age": "CASE WHEN age < 40 THEN 'under_40' WHEN age < 60 THEN '40_to_59' WHEN age >= 60 THEN '60_plus' END",
    "income": """CASE WHEN zip_income < 50000 THEN 'low' WHEN zip_income < 100000 THEN 'middle'
                      WHEN zip_income >= 100000 THEN 'high' END""",
}
PLANNING_EFFECT = """line string, planners bigint, others bigint, effective_others double, planner_rate double,
                     other_rate double, adjusted_rate double, lift double"""


def auc_confidence(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    models: tuple[ModelSettings, ModelSettings] = DEFAULT_MODELS,
    resamples: int = 1000,
    seed: int = 3,
) -> DataFrame:
    """Estimate two models' test AUCs and their difference, with bootstrap standard errors and 95% intervals.

    The bootstrap is paired: both models use the same resamples of the test owners, so the difference has
    much lower variance than either AUC. If its confidence interval contains 0, the test set cannot
    determine which model is better.
    """
    settings_a, settings_b = models
    if settings_a.split != settings_b.split:
        raise ValueError(
            "the two models must share their split to be compared on the same owners"
        )
    model_df = load_or_build_model_table(spark, source_dir, output_dir)
    test_df = with_split(model_df, settings_a.split).where(TEST)
    for score_col, model in zip("ab", fit_all_on_train(model_df, models), strict=True):
        test_df = model.score(test_df).withColumnRenamed("score", score_col)
    test_df = truncate_lineage(test_df.select("owner_ssn", "target", "a", "b"))
    buyer_count = test_df.where("target = 1").count()

    def build_summary_sql(measure: str, value_sql: str) -> str:
        resampled_sql = f"if(resample > 0, {value_sql}, NULL)"
        return f"""struct(
            {sql_literal(measure)} AS measure, {buyer_count}L AS test_buyers, int(count({resampled_sql})) AS resamples,
            max(if(resample = 0, {value_sql}, NULL)) AS estimate, stddev({resampled_sql}) AS std_error,
            percentile({resampled_sql}, 0.025) AS ci_low, percentile({resampled_sql}, 0.975) AS ci_high)"""

    summaries_sql = ", ".join(
        map(
            build_summary_sql,
            (settings_a.name, settings_b.name, "difference"),
            ("a", "b", "a - b"),
        )
    )
    aucs_df = compute_bootstrap_aucs(test_df, ["a", "b"], resamples, seed)
    return aucs_df.agg(F.expr(f"array({summaries_sql}) AS measures")).select(
        F.inline("measures")
    )


def fairness_metrics_by_band(
    scored_df: DataFrame, profiles_df: DataFrame, one_in: int
) -> DataFrame:
    """Compute the `score_fairness` metrics from scored owners and their gender, age and income."""
    ranked_df = rank_by_score(scored_df).withColumn(
        "selected", F.expr(f"(place - 1) * {one_in} < all_owners")
    )
    stack_args = ", ".join(
        f"'{attribute}', coalesce({band_sql}, 'unknown')"
        for attribute, band_sql in BANDS.items()
    )
    banded_df = truncate_lineage(
        ranked_df.join(profiles_df, "owner_ssn", "left")
    ).selectExpr(
        "target",
        "score",
        "selected",
        f"stack({len(BANDS)}, {stack_args}) AS (attribute, band)",
    )
    group_keys = ["attribute", "band"]
    agg_exprs = [
        "count(*) AS owners",
        "count_if(selected) AS selected_owners",
        "avg(score) AS mean_score",
    ]
    selection_rate = "selected_owners / owners"
    return (
        banded_df.groupBy(*group_keys)
        .agg(*map(F.expr, agg_exprs))
        .join(compute_auc_by_group(banded_df, group_keys), group_keys)
        .select(*group_keys, "owners", "buyers", "selected_owners", "mean_score", "auc")
        .withColumn(
            "impact_ratio",
            F.expr(
                f"{selection_rate} / max({selection_rate}) OVER (PARTITION BY attribute)"
            ),
        )
    )


def score_fairness(
    spark: SparkSession,
    source_dir: str,
    one_in: int = 10,
    settings: ModelSettings = VERSION_2,
    cohort: CohortSettings = DEFAULT_COHORT,
) -> DataFrame:
    """Report backtest scores, selection counts and AUC by gender, age and postal-code income.

    The top 1 / ``one_in`` of owners by score are selected for an offer. ``impact_ratio`` is the disparate
    impact ratio: a band's selection rate divided by the highest rate among the bands of its attribute.
    A low value indicates an under-selected band.
    """
    scored_df = out_of_time_backtest(spark, source_dir, settings, cohort)
    return fairness_metrics_by_band(
        scored_df, owner_demographics(spark, source_dir, cohort), one_in
    )


def planning_effect(
    spark: SparkSession, source_dir: str, cohort: CohortSettings = DEFAULT_COHORT
) -> DataFrame:
    """Estimate the effect of having a financial plan on each line's purchase rate by propensity weighting.

    Raw rates are confounded by age, income and holdings. The logistic baseline estimates the odds of having
    a plan for every owner in `model_data_corrected`, and owners without a plan are weighted by those odds
    to resemble the planners. ``lift`` is the planners' rate divided by the weighted ``adjusted_rate``.
    ``effective_others`` is the effective sample size; if it is far below ``others``, a few owners dominate
    the estimate. The result is empty unless both groups are present.
    """
    propensity_fit = fit_logistic_baseline(
        truncate_lineage(model_data_corrected(spark, source_dir, cohort)), "fp_client"
    )
    if propensity_fit is None:
        return create_summary_df(spark, [], PLANNING_EFFECT)
    weight_sql = "if(fp_client = 0, exp(log_odds), NULL) AS weight"
    weighted_owners_df = propensity_fit.rows.selectExpr(
        "owner_ssn", "fp_client", weight_sql
    )
    outcomes_df = weighted_owners_df.join(
        outcome_labels(spark, source_dir, cohort), "owner_ssn"
    )
    rates_df = (
        outcomes_df.unpivot(
            ["fp_client", "weight"], list(MAJOR_PRODUCTS), "line", "bought"
        )
        .groupBy("line")
        .agg(
            F.expr("count_if(fp_client = 1) AS planners"),
            F.expr("count_if(fp_client = 0) AS others"),
            F.expr("pow(sum(weight), 2) / sum(weight * weight) AS effective_others"),
            F.expr("avg(if(fp_client = 1, bought, NULL)) AS planner_rate"),
            F.expr("avg(if(fp_client = 0, bought, NULL)) AS other_rate"),
            F.expr("sum(weight * bought) / sum(weight) AS adjusted_rate"),
        )
    )
    return rates_df.withColumn("lift", F.try_divide("planner_rate", "adjusted_rate"))
