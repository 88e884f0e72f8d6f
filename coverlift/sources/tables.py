"""Versioned storage for tables and reports.

Each write creates a new version directory, such as ``client/v000002.csv``, which is committed by
a success marker. Readers use the latest committed version. As a result, writes are atomic, a failed
job leaves the previous version intact, and a job can read the table it is replacing. Nothing is
overwritten or deleted; `VersionStore.superseded` lists the directories that are safe to remove.

A small change to a Parquet table is written as a patch, such as ``client/v000003.patch``. It holds the keys
deleted and the rows inserted since the last full snapshot, and is merged with that snapshot on read.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverlift.operators.frames import null_safe_filter_join, union_by_name
from coverlift.operators.skew import filter_by_keys
from coverlift.sources import files
from coverlift.sources.schemas import DATASET_SCHEMAS, parse_schema, require_types
from coverlift.sources.scratch import new_scratch_path

VERSION_PATTERN = "v" + "[0-9]" * 6 + ".*"
SUCCESS_MARKER = "_SUCCESS"
METADATA_FILE = "_notes.json"
# Every read joins against the patch, so rewrite the full table once more than this fraction has changed.
MAX_PATCH_FRACTION = 0.1

# Per-format options that preserve values on a write/read round trip. The exception is that CSV reads
# empty strings as null, but the cleaned tables contain none.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable, so limit their size.
        "maxRecordsPerFile": 1_000_000,
    },
}


def _notes(spark: SparkSession, version_dir: str) -> dict:
    return json.loads(
        files.read_text_file(spark, f"{version_dir}/{METADATA_FILE}") or "{}"
    )


def _apply_patch(
    base_df: DataFrame,
    patch_df: DataFrame,
    key_columns: Sequence[str],
    inserts_df: DataFrame,
) -> DataFrame:
    unchanged_df = null_safe_filter_join(
        base_df, patch_df.where("_cleared").select(*key_columns), "left_anti"
    )
    return union_by_name([unchanged_df, inserts_df.drop("_cleared")])


@dataclass(frozen=True)
class VersionStore:
    """The version directories under one path. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    mark: str = SUCCESS_MARKER

    def finished(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        markers = files.matches(self.spark, self.path, f"{VERSION_PATTERN}/{self.mark}")
        return [marker.split("/")[0] for marker in markers]

    def latest(self) -> str | None:
        """Return the name of the latest committed version, or None if there is none."""
        return max(self.finished(), default=None)

    def folder(self, version: str | None = None) -> str:
        """Return the directory of a committed version, defaulting to the latest."""
        committed = self.finished()
        version = version or max(committed, default=None)
        if version not in committed:
            raise FileNotFoundError(
                f"{self.path} has no finished version {version or ''}".strip()
            )
        return f"{self.path}/{version}"

    def next_name(self, extension: str) -> str:
        """Return the next version name, numbered after all existing versions, including uncommitted ones."""
        all_versions = files.matches(self.spark, self.path, VERSION_PATTERN)
        next_number = int(all_versions[-1][1:].split(".")[0]) + 1 if all_versions else 1
        return f"v{next_number:06d}.{extension}"

    def superseded(self) -> list[str]:
        """List older directories that the current version does not depend on, for a retention job to delete."""
        latest = self.latest()
        if latest is None:
            return []
        base_version = _notes(self.spark, f"{self.path}/{latest}").get("base")
        all_versions = files.matches(self.spark, self.path, VERSION_PATTERN)
        return [
            f"{self.path}/{name}"
            for name in all_versions
            if name < latest and name != base_version
        ]


@dataclass(frozen=True)
class Table:
    """A versioned table with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def versions(self) -> VersionStore:
        return VersionStore(self.spark, self.path)

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def save(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of the table and read it back.

        ``notes`` is provenance metadata. It is written before the data, so a committed version never lacks it.
        ``validate`` runs on the written data before the commit. If it raises, the table is unchanged.
        """
        require_types(self.path, df.schema, self.schema)
        return self._write(
            df.selectExpr(*self.schema.names),
            file_format,
            file_format,
            partition_by,
            notes,
            validate,
        )

    def replace(self, keys_df: DataFrame, df: DataFrame, notes: Mapping) -> DataFrame:
        """Atomically delete the rows matching ``keys_df``, insert ``df``, and return the updated table.

        Key matching is null-safe, and the key columns must be the same on every call. ``df`` may add
        columns, which are null in the unchanged rows. CSV and JSON tables are read by external programs,
        so they are always rewritten in full, in their existing format.
        """
        require_types(self.path, df.schema, self.schema)
        evolved_table = Table(self.spark, self.path, df.schema)
        previous_notes = self.notes()
        notes = {**notes, "schema": df.schema.jsonValue()}
        if self.file_format() == "parquet":
            base_version = previous_notes.get("base", self.versions.latest())
            patch_df = union_by_name(
                [
                    df.selectExpr("*", "false AS _cleared"),
                    keys_df.selectExpr("*", "true AS _cleared"),
                ]
            )
            if "base" in previous_notes:
                patch_df = union_by_name(
                    [
                        patch_df,
                        null_safe_filter_join(
                            evolved_table._patch(self.versions.folder()),
                            keys_df,
                            "left_anti",
                        ),
                    ]
                )
            if (
                patch_df.where("_cleared").count()
                <= MAX_PATCH_FRACTION * self.read(base_version).count()
            ):
                return evolved_table._write(
                    patch_df,
                    "patch",
                    "parquet",
                    (),
                    {**notes, "base": base_version, "key": keys_df.columns},
                )
        existing_df = Table(
            self.spark, self.path, self._stored_schema(previous_notes)
        ).read()
        return evolved_table.save(
            union_by_name(
                [null_safe_filter_join(existing_df, keys_df, "left_anti"), df]
            ),
            self.file_format(),
            notes=notes,
        )

    def compact(self) -> DataFrame:
        """Rewrite a patched table as a full snapshot, so any Parquet reader finds all rows in the latest version."""
        notes = self.notes()
        if "base" not in notes:
            return self.read()
        full_table = Table(self.spark, self.path, self._stored_schema(notes))
        full_table.save(
            full_table.read(),
            notes={
                name: value
                for name, value in notes.items()
                if name not in ("base", "key")
            },
        )
        return self.read()

    def read(self, version: str | None = None) -> DataFrame:
        """Read the named version, defaulting to the latest."""
        return self._load(self.versions.folder(version))

    def rows_of(self, keys_df: DataFrame, salt_column: str) -> DataFrame:
        """Apply `filter_by_keys` to the current version. Filtering precedes the patch merge, which may shuffle."""
        notes = self.notes()
        base_df = filter_by_keys(self.read(notes.get("base")), keys_df, salt_column)
        if "base" not in notes:
            return base_df
        patch_df = self._patch(self.versions.folder())
        return _apply_patch(
            base_df,
            patch_df,
            notes["key"],
            filter_by_keys(patch_df.where("NOT _cleared"), keys_df, salt_column),
        )

    def notes(self) -> dict:
        """Return the metadata of the current version."""
        return _notes(self.spark, self.versions.folder())

    def file_format(self) -> str:
        return self.notes().get("base", self.versions.folder()).rsplit(".", 1)[1]

    def _write(
        self,
        df: DataFrame,
        extension: str,
        file_format: str,
        partition_by: Sequence[str],
        notes: Mapping | None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        version_dir = f"{self.path}/{self.versions.next_name(extension)}"
        if notes:
            files.write_text_file(
                self.spark,
                f"{version_dir}/{METADATA_FILE}",
                json.dumps(notes, default=str),
            )
        (
            df.write.format(file_format)
            .options(**FORMAT_OPTIONS[file_format])
            .option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", validate is None
            )
            .partitionBy(*partition_by)
            .mode("append" if notes else "error")
            .save(version_dir)
        )
        saved_df = self._load(version_dir)
        if validate:
            validate(saved_df)
            files.write_text_file(self.spark, f"{version_dir}/{SUCCESS_MARKER}", "")
        return saved_df

    def _stored_schema(self, notes: Mapping) -> StructType:
        return (
            StructType.fromJson(notes["schema"]) if "schema" in notes else self.schema
        )

    def _patch(self, version_dir: str) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.schema, *parse_schema("_cleared boolean")])
        ).parquet(version_dir)

    def _load(self, version_dir: str) -> DataFrame:
        notes = _notes(self.spark, version_dir)
        if "base" in notes:
            patch_df = self._patch(version_dir)
            return _apply_patch(
                self.read(notes["base"]),
                patch_df,
                notes["key"],
                patch_df.where("NOT _cleared"),
            )
        file_format = version_dir.rsplit(".", 1)[1]
        reader = self.spark.read.format(file_format).options(
            **FORMAT_OPTIONS[file_format]
        )
        # Only CSV resolves columns by position, so it needs the full stored schema.
        schema = self._stored_schema(notes) if file_format == "csv" else self.schema
        return reader.schema(schema).load(version_dir).selectExpr(*self.schema.names)


def dataset_layer(dataset: str) -> str:
    """Return the data layer: ``features`` for the model table, ``primary`` for the cleaned tables."""
    return "features" if dataset == "model_data" else "primary"


def dataset_path(dataset: str) -> str:
    """Return a dataset's path relative to the workspace."""
    return f"{dataset_layer(dataset)}/{dataset}"


class Workspace:
    """The output directory of a run. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (output_dir or new_scratch_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, self.path(name), schema)

    def dataset(self, name: str) -> Table:
        """Return one of the seven cleaned tables, or the model table, by name."""
        return self.table(dataset_path(name), DATASET_SCHEMAS[name])

    def save(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a table with its own schema and read it back."""
        return self.table(name, df.schema).save(df, file_format, partition_by)
