"""Customer segmentation using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.learning.encoding import FEATURES_COLUMN, standardise_columns
from coverlift.learning.splits import checkpoint_for_training
from coverlift.session import run_in_parallel

# A single k-means initialisation often converges to a poor local optimum.
NUM_INITIALISATIONS = 4
MAX_ITERATIONS = 50
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.005


def with_segment(
    df: DataFrame, features: Sequence[str], num_segments: int, seed: int
) -> DataFrame:
    """Add ``segment``, the row's k-means cluster on the standardised features. Segment 1 is the largest."""
    row_count = df.count()
    if row_count == 0:
        return df.withColumn("segment", F.lit(1))

    scaled_df = df.withColumn(FEATURES_COLUMN, standardise_columns(df, features))
    train_df = checkpoint_for_training(scaled_df, row_count, FEATURES_COLUMN)

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments,
            seed=seed + seed_offset,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        return (
            estimator.setFeaturesCol(FEATURES_COLUMN)
            .setPredictionCol("_cluster")
            .fit(train_df)
        )

    models = run_in_parallel(df.sparkSession, fit_kmeans, range(NUM_INITIALISATIONS))
    # Round the cost so that floating-point summation order does not break ties between equivalent models.
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / row_count, 9)
    )
    sizes = best_model.summary.clusterSizes
    clusters_by_size = sorted(range(len(sizes)), key=lambda cluster: -sizes[cluster])
    segment_ids = F.lit(
        [clusters_by_size.index(cluster) + 1 for cluster in range(len(sizes))]
    )
    return best_model.transform(scaled_df).select(
        *df.columns, segment_ids[F.col("_cluster")].alias("segment")
    )
