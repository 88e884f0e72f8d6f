"""Helpers for reading Parquet tables as streams and running queries over all available data."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from coverlift.sources import files
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import RAW_SCHEMAS
from coverlift.sources.tables import Workspace

# A backlog is split into at least this many micro-batches, and more if it is very large.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
DATA_FILE_GLOB = "[^_.]*"
# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# These streams never drop late rows, so their state cannot expire. RocksDB keeps state off-heap, and
# changelog checkpointing makes commit cost scale with batch size rather than state size.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_folder_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream existing and new Parquet files from a directory, limiting the files per micro-batch."""
    file_count = files.count_glob_matches(spark, path, DATA_FILE_GLOB)
    files_per_batch = min(max(1, file_count // MIN_BATCHES), MAX_FILES_PER_BATCH)
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def repartition_for_batches(df: DataFrame) -> DataFrame:
    """Repartition ``df`` so that its output files fill several multi-file micro-batches."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(MIN_BATCHES * math.ceil(parallelism / MIN_BATCHES))


def ingest_new_rows(source_df: DataFrame, source_path: str, inbox_dir: str) -> None:
    """Append the rows of a full table that are not yet in ``inbox_dir``, preserving duplicates.

    Rows visible in the inbox count as ingested, so an interrupted run is completed by the next one.
    A successful run writes a marker file, and the table at ``source_path`` is not compared again
    until it changes.
    """
    spark = source_df.sparkSession
    marker_path = f"{inbox_dir}/_taken-{files.stamp(spark, source_path)}"
    if files.exists(spark, marker_path):
        return
    if files.count_glob_matches(spark, inbox_dir, DATA_FILE_GLOB):
        source_df = source_df.exceptAll(
            spark.read.schema(source_df.schema).parquet(inbox_dir)
        )
    repartition_for_batches(source_df).write.mode("append").parquet(inbox_dir)
    files.write_text_file(spark, marker_path)


def read_source_stream(sources: Sources, name: str, workspace: Workspace) -> DataFrame:
    """Read a raw table as a stream with its declared schema.

    A directory that receives new files is streamed in place. Single files and landed extracts are
    replaced in full, so their new rows are copied to an inbox directory, which is streamed instead.
    Rows later deleted from such a source are not retracted.
    """
    stream_path = sources.path(name)
    if sources.is_landed(name) or not files.is_directory(sources.spark, stream_path):
        source_path = stream_path
        stream_path = workspace.path(f"inbox/{name}")
        ingest_new_rows(sources[name], source_path, stream_path)
    elif files.count_glob_matches(sources.spark, stream_path, DATA_FILE_GLOB):
        sources.check([name])
    return read_folder_stream(sources.spark, stream_path, RAW_SCHEMAS[name])


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a potentially skewed stream, no matter how late a duplicate arrives.

    Spark's streaming deduplication shuffles every duplicate to the task that holds its key's state.
    To reduce skew, duplicates within each Arrow batch are dropped map-side first.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates()


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    workspace: Workspace, writers: dict[str, DataStreamWriter]
) -> None:
    """Run the named queries over all available data, resuming from their checkpoints in the workspace."""
    queries = []
    try:
        with _with_default_conf(workspace.spark, STATE_STORE_CONF):
            for name, writer in writers.items():
                checkpoint_dir = workspace.path(f"progress/{name}")
                queries.append(
                    writer.trigger(availableNow=True).start(
                        checkpointLocation=checkpoint_dir
                    )
                )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append_streams(
    workspace: Workspace, streams: dict[str, DataFrame]
) -> list[DataFrame]:
    """Append each stream to its named table with exactly-once semantics, and return the tables."""
    paths = {name: workspace.path(f"live/{name}") for name in streams}
    writers = {
        name: df.writeStream.format("parquet").option("path", paths[name])
        for name, df in streams.items()
    }
    run_available_now(workspace, writers)
    return [
        workspace.spark.read.schema(df.schema).parquet(paths[name])
        for name, df in streams.items()
    ]
