"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from coverlift.sources.schemas import parse_schema


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set a column that is expensive to compute, and drop the rows where it is null.

    Predicate pushdown would move a plain filter below the projection and evaluate the expression
    twice. The filter cannot be pushed below a generator, so the value is wrapped in ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value))).where(f"{name} IS NOT NULL")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order; null is treated as a regular key.

    Spark applies the one-row limit within each input partition before the shuffle, so even a
    skewed key shuffles at most one row per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def null_safe_filter_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe ``left_semi`` or ``left_anti`` join on all columns of ``keys_df``."""
    join_condition = F.expr(
        " AND ".join(f"stored.{name} <=> listed.{name}" for name in keys_df.columns)
    )
    return df.alias("stored").join(keys_df.alias("listed"), join_condition, how)


def create_summary_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a job's result rows, such as one per table or model."""
    schema = parse_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
