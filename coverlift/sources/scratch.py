"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` path, setting it as the checkpoint directory if none is set.

    Only local sessions may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="coverlift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/coverlift-{uuid.uuid4().hex}"


def stored(df: DataFrame, writer_options: Mapping[str, int] | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in scratch storage and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning downstream.
    ``writer_options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.options(**(writer_options or {})).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint and return the checkpointed DataFrame."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()
