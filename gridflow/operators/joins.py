"""Equi-joins that tolerate skewed join keys.

None of these joins assumes that either side is small. Adaptive query execution (AQE) broadcasts a
side that is small at runtime, and otherwise splits skewed partitions across multiple tasks.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from gridflow.session import reliable_checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup``, which must have one row per key, to ``df``.

    Keys are compared with null-safe equality, which also protects against skew. Spark splits a
    skewed join only when both sides come directly from a shuffle and nothing downstream relies on
    its partitioning. With plain equality, a lookup just aggregated by the join key would violate
    that condition, whereas null-safe equality gives the join its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key exists in ``other``."""
    return lookup_join(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key does not exist in ``other``."""
    return lookup_join(df, other.select(*keys), keys, "left_anti")


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``lookup`` and add a broadcast hint if its estimated size is within ``max_bytes``.

    The estimate assumes numeric and string columns only. AQE would also detect a small table, but
    only after shuffling the other side of the join.
    """
    lookup = reliable_checkpoint(lookup)
    string_values = concat_ws(
        "", *(name for name, dtype in lookup.dtypes if dtype == "string")
    )
    row_bytes = octet_length(string_values) + 8 * (1 + len(lookup.columns))
    (total_bytes,) = lookup.agg(F.sum(row_bytes)).first()
    return broadcast(lookup) if (total_bytes or 0) <= max_bytes else lookup


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery, usable in any other DataFrame."""
    return df.agg(aggregate).scalar()
