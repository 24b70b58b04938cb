"""Generic row filters for any message type."""

from pyspark.sql import DataFrame


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to Parquet."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
