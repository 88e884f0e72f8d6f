"""Helpers for building raw test tables. All people, policies and anomalies are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from coverlift.functions.parsing import COLUMN_TYPES
from coverlift.sources.schemas import RAW_SCHEMAS

# Synthetic edge-case and malformed values, by column type.
EDGE_CASE_VALUES = {
    "date": [
        "",
        "2020",
        "2020-1-5",
        " 2016-02-29 ",
        "2019-02-30",
        "9999-12-31",
        "2022-01-01T00:00",
    ],
    "number": [
        "",
        "NaN",
        "1e999",
        "-0",
        " 250E3 ",
        "1d",
        ".5",
        "12,500",
        "-7.25",
        "\t3",
    ],
    "key": [
        "",
        "12.0",
        " 012 ",
        "+12",
        "4471.5",
        "9223372036854775807",
        "9223372036854775808",
        "1e3",
    ],
    "text": [
        "",
        " ",
        "NA",
        "null",
        'a,"b"\\\r\nc',
        "Élan",
        "IF",
        "LP",
        "wP",
        "LTCR",
        "DIS INC",
        "TERM10\n",
    ],
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named raw schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[name]))


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), RAW_SCHEMAS[name])


def write_sources(source_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to ``source_dir`` and return its path. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def read_sources(source_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in RAW_SCHEMAS
    }


def with_dirty_data(
    tables: dict[str, list[dict]], seed: int = 7
) -> dict[str, list[dict]]:
    """Return the tables with random nulls, edge-case values, values from other rows and duplicates injected."""
    rng = random.Random(seed)
    protected_columns = {
        "zipincome": {"zip"},
        "policy_changes": {
            "change_id",
            "op",
            "changed_at",
            "received_at",
            "agreement_id",
            "owner_ssn",
        },
    }

    def corrupt_rows(name: str, rows: list[dict]) -> list[dict]:
        string_columns = {
            field.name
            for field in RAW_SCHEMAS[name]
            if field.dataType.typeName() == "string"
        }
        if name == "policy_changes":
            rows = list({row["change_id"]: row for row in rows}.values())
        dirty_rows = [dict(row) for row in rows]
        for row in dirty_rows:
            for column in sorted(row.keys() - protected_columns.get(name, set())):
                draw = rng.random()
                if draw < 0.02:
                    row[column] = None
                elif draw < 0.04:
                    row[column] = rng.choice(rows)[column]
                elif draw < 0.06 and column in string_columns:
                    row[column] = rng.choice(
                        EDGE_CASE_VALUES[COLUMN_TYPES.get(column, "text")]
                    )
        if name != "zipincome":
            dirty_rows += rng.choices(dirty_rows, k=len(dirty_rows) // 20)
        rng.shuffle(dirty_rows)
        return dirty_rows

    return {name: corrupt_rows(name, rows) for name, rows in tables.items()}


def with_skewed_keys(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return skewed tables: a third of the rows share one agreement, and a third one owner and holding."""
    hot_key_overrides = [
        {"agreement_id": 42},
        {"owner_ssn": "big-employer", "owner_id": 1, "hldg_key": "77"},
        {},
    ]
    return {
        name: [
            row
            | {
                column: value
                for column, value in hot_key_overrides[index % 3].items()
                if column in row
            }
            for index, row in enumerate(rows)
        ]
        for name, rows in tables.items()
        if name != "policy_changes"
    }
