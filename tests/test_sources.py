"""Tests for reading sources and saving tables atomically, without data loss or duplication."""

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from coverlift.operators.frames import create_summary_df
from coverlift.plans.cleaning import clean_clients
from coverlift.sources.raw import Sources
from coverlift.sources.schemas import (
    SOURCE_SCHEMAS,
    SchemaError,
    conform_to_schema,
    parse_schema,
)
from coverlift.sources.scratch import new_scratch_path, get_scratch_root
from coverlift.sources.tables import Table, Workspace
from tests.building import make_arrow_table
from tests.comparing import assert_tables_equal

# Synthetic strings that exercise quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    None,
    "01234",
    "NA",
    "null",
    "  padded  ",
    " ",
    'say "hi", twice',
    '"',
    '""',
    '\\"',
    "ends with \\",
    "one\ntwo\r\nthree\rfour\n",
    "\r",
    "#not a comment",
    "\ufeffmark\x00nul\ttab",
    "Zürgau 保留 🙂",
    "long " * 50_000,
]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_values_round_trip_through_save(spark, tmp_path, file_format):
    dates = [date(1500, 2, 28), date(2222, 1, 1), date(9999, 12, 31), None]
    rows = [
        (text, 900719925474099301, dates[i % 4], 0.1 + 0.2, text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    schema_ddl = "first string, id bigint, day date, amount double, last string"
    input_df = create_summary_df(spark, [*rows, (None,) * 5], schema_ddl)
    assert_tables_equal(
        Workspace(spark, str(tmp_path)).save("notes", input_df, file_format), input_df
    )


def test_save_replaces_table_and_keeps_previous_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"), parse_schema("id bigint"))
    assert not table.exists()
    table.save(spark.range(3), "csv")
    table.save(table.read().where("id > 0"))
    assert table.versions.finished() == ["v000001.csv", "v000002.parquet"]
    assert (table.read().count(), table.read("v000001.csv").count()) == (2, 3)
    assert table.versions.superseded() == [f"{table.path}/v000001.csv"]
    with pytest.raises(FileNotFoundError):
        table.read("v000009.csv")


def test_small_changes_are_written_as_patches_until_compaction(spark, tmp_path):
    schema_ddl = "id bigint, state string"
    table = Table(spark, str(tmp_path / "states"), parse_schema(schema_ddl))
    expected = dict.fromkeys([None, *range(49)], "old")
    table.save(create_summary_df(spark, expected.items(), schema_ddl))

    def replace_and_verify(deleted_keys, upserts):
        for key in deleted_keys:
            expected.pop(key, None)
        expected.update(upserts)
        keys_df = create_summary_df(spark, zip(deleted_keys), "id bigint")
        saved_df = table.replace(
            keys_df, create_summary_df(spark, upserts.items(), schema_ddl), {}
        )
        assert_tables_equal(
            saved_df, create_summary_df(spark, expected.items(), schema_ddl)
        )
        return table.versions.latest()

    assert (
        replace_and_verify([None, 1, 2, 60], {None: "new", 1: "new", 60: "new"})
        == "v000002.patch"
    )
    assert replace_and_verify([1, 2], {2: "back"}) == "v000003.patch"
    assert table.versions.superseded() == [f"{table.path}/v000002.patch"]
    assert table.read("v000002.patch").where("state = 'new'").count() == 3

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(1),
            spark.range(1).selectExpr("id", "string(raise_error('lost')) AS state"),
            {},
        )
    assert dict(table.read().collect()) == expected
    assert replace_and_verify([3, 4], {}).endswith(".parquet")
    assert f"{table.path}/v000001.parquet" in table.versions.superseded()


def test_failed_save_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"), parse_schema("id bigint"))
    table.save(spark.range(3))
    with pytest.raises(PySparkException):
        table.save(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert table.read().count() == 3
    assert table.save(spark.range(5)).count() == table.read().count() == 5


def test_save_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(SchemaError, match="id should be string"):
        Table(spark, str(tmp_path), parse_schema("id string")).save(spark.range(1))


def test_scratch_paths_are_unique_and_under_shared_root(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_scratch_root(spark)
    )


def test_source_check_fails_on_missing_column_or_table(spark, tmp_path):
    pq.write_table(
        make_arrow_table("riders", []).drop_columns("prod_cd"),
        tmp_path / "riders.parquet",
    )
    sources = Sources(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="riders: prod_cd"):
        sources.check(["riders"])
    with pytest.raises(FileNotFoundError, match="perm"):
        sources.check(["perm"])


def test_conform_to_schema_applies_only_safe_casts(spark):
    schema = parse_schema("id bigint, day string")
    df = spark.sql("SELECT DATE '2020-01-05' AS day, 7BD AS id, 1 AS extra")
    assert conform_to_schema("result", df, schema).collect() == [(7, "2020-01-05")]
    for incompatible_df in (df.drop("day"), df.selectExpr("day AS id", "day")):
        with pytest.raises(SchemaError):
            conform_to_schema("result", incompatible_df, schema)


@pytest.fixture(scope="module")
def database_url(spark, tiny_dir):
    """Load the ten source tables into an embedded in-memory Derby database and return its JDBC URL."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.field", "java.lang.System.err"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    for name in SOURCE_SCHEMAS:
        df = Sources(spark, tiny_dir)[name]
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)
    return url
