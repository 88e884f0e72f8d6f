"""Access to the raw extracts from the policy warehouse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from coverlift.session import run_in_parallel
from coverlift.sources import files
from coverlift.sources.schemas import LANDING_SCHEMAS, RAW_SCHEMAS, require_columns
from coverlift.sources.tables import VersionStore


class Sources:
    """Provides access by name to the raw tables in a source directory.

    A table is either the Parquet file or directory ``<name>.parquet``, or the output an extract job
    landed under ``<name>``. Its schema is validated on first access: simply applying the declared
    schema would fill missing columns with nulls and let a run silently succeed without the data.
    """

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.folder = source_dir.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of the table's Parquet data."""
        delivered_path = self._delivered(name)
        if files.exists(self.spark, delivered_path):
            return delivered_path
        landing_store = VersionStore(self.spark, f"{self.folder}/{name}")
        if landing_store.latest() is None:
            raise FileNotFoundError(f"source {name} not found: {delivered_path}")
        return landing_store.folder()

    def is_landed(self, name: str) -> bool:
        """Return whether the table comes from an extract job, which lands a new version on each run."""
        return self.path(name) != self._delivered(name)

    def stamp(self, names: Iterable[str]) -> dict[str, str]:
        """Return a fingerprint per table that changes when its files change. No rows are read."""
        paths = {name: self.path(name) for name in names}
        return {
            name: f"{files.stamp(self.spark, path)} {files.size(self.spark, path)}"
            for name, path in paths.items()
        }

    def check(self, names: Iterable[str]) -> None:
        """Open and validate the tables in parallel, so that a job fails fast on an invalid source."""
        run_in_parallel(
            self.spark, self.__getitem__, [n for n in names if n not in self._opened]
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        path = self.path(name)
        expected_schema = (
            RAW_SCHEMAS[name]
            if path == self._delivered(name)
            else LANDING_SCHEMAS[name]
        )
        require_columns(name, self.spark.read.parquet(path).schema, expected_schema)
        return (
            self.spark.read.schema(expected_schema)
            .parquet(path)
            .toDF(*RAW_SCHEMAS[name].names)
        )

    def _delivered(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
