"""Deterministic, hash-based assignment of owners to splits and folds.

Each assignment comes from a hash of the owner key and a seed. It is independent of row order,
partitioning and the other rows in the table, and is the same in batch and streaming jobs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlift.settings import DEFAULT_SPLIT, SplitSettings
from coverlift.sources.scratch import truncate_lineage

MAX_ROWS_PER_TASK = 500_000


def uniform_hash(seed: int, salt: str) -> Column:
    """Hash the owner key to a uniform value in [0, 1). Different salts give independent values."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}, '{salt}', owner_ssn), 11) / pow(2, 53)"
    )


def with_split(df: DataFrame, settings: SplitSettings = DEFAULT_SPLIT) -> DataFrame:
    """Add ``split``: ``train``, ``validation`` or ``test``."""
    hash_value = uniform_hash(settings.seed, "split")
    split_name = (
        F.when(hash_value < settings.test_share, "test")
        .when(
            hash_value < settings.test_share + settings.validation_share, "validation"
        )
        .otherwise("train")
    )
    return df.withColumn("split", split_name)


def with_fold(df: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add ``fold``, from 1 to ``num_folds``."""
    return df.withColumn(
        "fold", (uniform_hash(seed, "fold") * num_folds).cast("int") + 1
    )


def checkpoint_for_training(df: DataFrame, row_count: int, *columns: str) -> DataFrame:
    """Checkpoint ``columns`` with partitioning and row order determined only by the owner keys.

    Estimators sample by row position, so this makes training reproducible. They also make hundreds
    of passes over the data and merge one result per task on each pass, so the partition count grows
    only with the square root of the row count until partitions reach `MAX_ROWS_PER_TASK`.
    """
    num_partitions = max(
        2, math.isqrt(row_count // 2000), math.ceil(row_count / MAX_ROWS_PER_TASK)
    )
    partitioned_df = df.select("owner_ssn", *columns).repartition(
        num_partitions, "owner_ssn"
    )
    return truncate_lineage(
        partitioned_df.sortWithinPartitions("owner_ssn").select(*columns)
    )
