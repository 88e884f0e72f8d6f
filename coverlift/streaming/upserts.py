"""Merge-on-read upserts of micro-batches into a Parquet table.

Rewriting a large table for every small batch would be too expensive. Instead, each batch writes
only its own top-ranked row per key, and readers deduplicate across batches. Periodic compaction
writes a full snapshot that supersedes all earlier batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverlift.operators.frames import first_per_key, union_by_name
from coverlift.sources import files
from coverlift.sources.schemas import parse_schema
from coverlift.sources.tables import SUCCESS_MARKER, VERSION_PATTERN, Table

METADATA_SCHEMA = parse_schema("_batch bigint, _deleted boolean")


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key.

    Attributes:
        preference: Sort order for deduplicating rows with the same key. Ties go to the latest batch.
        compact_every: Number of batches between compactions.
        sorted_by: Columns to sort by on write, so that filters on them can skip data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    preference: Sequence[Column] = ()
    compact_every: int = 100
    sorted_by: Sequence[str] = ()

    def upsert(
        self, batch_df: DataFrame, batch_id: int, delete_where: str = "false"
    ) -> DataFrame:
        """Insert, update or delete the keys in ``batch_df``, and return the batch's rows that were written.

        This is idempotent, so a restarted stream can safely replay a batch.
        """
        changes_df = batch_df.selectExpr(
            *self.schema.names,
            f"{batch_id}L AS _batch",
            f"({delete_where}) IS TRUE AS _deleted",
        )
        if (batch_id + 1) % self.compact_every:
            write_type = "changes"
            output_df = self._winners(changes_df)
        else:
            write_type = "whole"
            output_df = self._winners(union_by_name([self.log(), changes_df])).where(
                "NOT _deleted"
            )
        if self.sorted_by:
            output_df = output_df.orderBy(*self.sorted_by)
        table = Table(
            self.spark, f"{self.path}/{batch_id:012d}-{write_type}", self._stored_schema
        )
        return (
            table.save(output_df)
            .where(f"_batch = {batch_id}")
            .selectExpr(*self.schema.names)
        )

    def log(self) -> DataFrame:
        """Read the latest snapshot and later changes without deduplicating. Filter by key, then call `resolve`."""
        markers = files.matches(
            self.spark, self.path, f"*/{VERSION_PATTERN}/{SUCCESS_MARKER}"
        )
        latest_versions = dict(marker.split("/")[:2] for marker in markers)
        latest_snapshot = max(
            (batch_dir for batch_dir in latest_versions if batch_dir.endswith("whole")),
            default="",
        )
        paths = [
            f"{self.path}/{batch_dir}/{version}"
            for batch_dir, version in latest_versions.items()
            if batch_dir >= latest_snapshot
        ]
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def resolve(self, log_df: DataFrame) -> DataFrame:
        """Return the current row for each non-deleted key in all or part of the `log`."""
        return (
            self._winners(log_df).where("NOT _deleted").selectExpr(*self.schema.names)
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.resolve(self.log())

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, *METADATA_SCHEMA])

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [*self.preference, F.desc("_batch")])
