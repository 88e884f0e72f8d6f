"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unwrap_row(df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo `wrap_row` and append ``added_columns``, which replace any original columns of the same name."""
    replaced_names = {name.lower() for name in added_columns}
    original_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *added_columns
    )


def document_key() -> Column:
    """Return a ``key`` column that distinguishes documents with null or duplicate ids and sorts by id, nulls last."""
    id_is_null = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(id_is_null, "doc_id", F.xxhash64("text").alias("digest")).alias(
        "key"
    )
