"""Reproduce MLlib's row and feature sampling for trees, so a seed behaves the same at any data size."""

from collections.abc import Iterator
from itertools import islice, repeat

from pyspark.sql import DataFrame, SparkSession


def sample_rows_for_binning(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows used to compute bin boundaries. Uses the JVM sampler, as Python's would select different rows."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )


def _java_random_ints(seed: int) -> Iterator[int]:
    """Yield the sequence specified by ``java.util.Random.nextInt``."""
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 11) % 2**48
        yield (state >> 16) - (state >> 47 << 32)


def sample_feature_subsets(
    spark: SparkSession, seed: int, n: int, k: int, num_nodes: int
) -> Iterator[list[int]]:
    """Yield ``k`` of ``n`` feature indices for each tree node, chosen by reservoir sampling."""
    if k == n:
        yield from repeat(list(range(n)), num_nodes)
        return
    random_ints = _java_random_ints(seed)
    rand_sql = ", ".join(
        f"rand({(high << 32) + next(random_ints)}L)"
        for high in islice(random_ints, num_nodes)
    )
    indices_sql = ", ".join(map(str, range(k, n)))
    random_rows = spark.sql(
        f"SELECT place, array({rand_sql}) FROM VALUES {indices_sql} AS later(place)"
    ).collect()
    for node in range(num_nodes):
        reservoir = list(range(k))
        for feature_index, random_values in random_rows:
            if (
                replacement_index := int(random_values[node] * (feature_index + 1))
            ) < k:
                reservoir[replacement_index] = feature_index
        yield reservoir
