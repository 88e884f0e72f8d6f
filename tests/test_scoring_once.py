"""Tests that model evaluation does not recompute scores unnecessarily."""

from pyspark.sql import functions as F

from coverlift.learning import metrics


def test_auc_filter_does_not_recompute_score(spark, monkeypatch, capsys):
    original_distribution = metrics.distribution
    monkeypatch.setattr(
        metrics,
        "distribution",
        lambda df, *args: df.explain() or original_distribution(df, *args),
    )
    scored_df = spark.range(10).select(
        F.expr("int(id > 5) AS target"), F.expr("cbrt(nullif(id, 7)) AS score")
    )
    assert metrics.auc(scored_df) == 1.0
    assert capsys.readouterr().out.upper().count("CBRT") == 1
