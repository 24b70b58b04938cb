"""Helpers for adding columns to a corpus with arbitrary column names and null or duplicate ids."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from gridflow.session import reliable_checkpoint


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup(
    docs: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``docs`` to ``lookup_df`` and add the columns returned by ``derive_columns``.

    ``lookup_df`` must be unique on its ``key`` column. ``derive_columns`` receives the matched row
    as a struct, which is null if there is no match. The join is null-safe.
    """
    struct_name = unique_column_name(docs, "found")
    match = col(struct_name)
    joined_df = docs.join(
        lookup_df.select(struct("*").alias(struct_name)),
        join_key.eqNullSafe(match.key),
        "left",
    )
    return joined_df.withColumns(dict(derive_columns(match))).drop(struct_name)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique row key that increases with ``doc_id``; return the DataFrame and the key's name.

    If the ids are unique, the key is the id. If any is null or duplicated, a surrogate key is
    generated and checkpointed so that it stays stable across task retries.
    """
    key_name = unique_column_name(docs, "row_key")
    row_count, distinct_id_count = docs.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return docs.withColumn(key_name, col("doc_id").cast("long")), key_name
    sorted_df = docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    return (
        reliable_checkpoint(
            sorted_df.withColumn(key_name, monotonically_increasing_id())
        ),
        key_name,
    )
