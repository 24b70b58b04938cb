"""Deduplication, top-N, row numbering and running totals that avoid single-task group sorts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from gridflow.operators.joins import lookup_join
from gridflow.session import reliable_checkpoint

ARRIVAL_ORDER = ("received_at", "seq")

# Sorting this many full readings uses about 200 MB per task. One Parquet split can hold millions.
ROWS_PER_SORT = 500_000

Aggregate = Callable[[Column | str], Column]

# Null-safe functions for merging two partial results of each aggregate.
_COMBINERS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def descending(columns: Sequence[str]) -> list[Column]:
    return [desc(column) for column in columns]


def aliased_aggregates(totals: Mapping[str, Aggregate]) -> list[Column]:
    """Return an aggregate expression for each column, aliased to the column's name."""
    return [agg_fn(name).alias(name) for name, agg_fn in totals.items()]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so each task shuffles only its top rows for a
    hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = rows.withColumn("position", position).filter(col("position") <= limit)
    return ranked.withColumn("position", col("position").cast("bigint"))


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row by ``order``."""
    return top_n_per_key(rows, keys, descending(order), 1).drop("position")


def get_latest_rows(
    rows: DataFrame, limit: int, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest ``limit`` rows by ``order``, with a 1-based ``position`` column."""
    sort_cols = descending(order)
    # The unpartitioned window is safe because it runs after the limit.
    position = row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return rows.orderBy(*sort_cols).limit(limit).withColumn("position", position)


def with_position(
    rows: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``, per key or globally if no keys are given."""
    with_ones = rows.withColumn("position", lit(1).cast("bigint"))
    return with_running_totals(with_ones, keys, order, {"position": F.sum})


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Aggregate],
) -> DataFrame:
    """Replace each column named in ``totals`` with its running ``F.sum``, ``F.min`` or ``F.max``.

    Equivalent to a cumulative window partitioned by ``keys``, but a key may span any number of
    tasks. Rows are evenly range-partitioned by the sort order, each partition is aggregated
    independently, and a key's totals from preceding partitions are merged in as an offset. The
    partitions are checkpointed because their boundaries are sampled and must not be recomputed.
    """
    ranges = reliable_checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = ["_range", *keys]
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning on the range ID would give some tasks several ranges and others none. Use at
    # least two partitions, or Spark would keep downstream joins and aggregations in a single one.
    by_range = ranges.repartitionById(max(ranges.rdd.getNumPartitions(), 2), "_range")
    partials = by_range.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in totals.items()}
    )
    # Only a range's first key can have an offset, so this broadcasts at most one row per partition.
    offsets = broadcast(_compute_range_offsets(ranges, keys, totals))
    combined = {
        name: _COMBINERS[agg_fn](col(name), col(f"_carried.{name}"))
        for name, agg_fn in totals.items()
    }
    return (
        lookup_join(partials, offsets, range_keys)
        .withColumns(combined)
        .drop("_range", "_carried")
    )


def _compute_range_offsets(
    ranges: DataFrame, keys: Sequence[str], totals: Mapping[str, Aggregate]
) -> DataFrame:
    """For each key that spans ranges, return its totals over the ranges preceding each one.

    The window has one row per key and range, so it stays small even when ``keys`` is empty.
    """
    window = Window.partitionBy(*keys).orderBy("_range")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = struct(
        *(agg_fn(name).over(preceding).alias(name) for name, agg_fn in totals.items())
    )
    return (
        ranges.groupBy("_range", *keys)
        .agg(*aliased_aggregates(totals))
        .withColumns({"_carried": offsets, "_previous": lag("_range").over(window)})
        .filter(col("_previous").isNotNull())
        .select("_range", *keys, "_carried")
    )
