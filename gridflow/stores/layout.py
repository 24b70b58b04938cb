"""Table partitioning schemes and time-based lookups."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from gridflow.functions.clock import floor_timestamp
from gridflow.operators.joins import semi_join
from gridflow.sources.tables import BlockPartitioning, LogTable

# Raw readings are purged one cycle at a time.
CYCLE_PARTITIONING = BlockPartitioning("cycle_id", 1)

# For tables that every micro-batch writes and reads back.
TWO_HOUR_PARTITIONING = BlockPartitioning("cycle_id", 8)

# For tables that are written in bulk.
DAILY_PARTITIONING = BlockPartitioning("cycle_id", 96)


def six_hour_partitioning(time_column: str) -> BlockPartitioning:
    """Return the partitioning for tables that are queried by time instead of by cycle."""
    return BlockPartitioning(time_column, 6 * 3600)


def read_nearby_rows(
    table: LogTable,
    df: DataFrame,
    key: str,
    bucket_size: timedelta,
    max_offset: int = 1,
) -> DataFrame:
    """Read the rows of a time-partitioned table that match ``df`` on ``key`` and are close in time.

    Timestamps are floored to fixed buckets, and rows match if at most ``max_offset`` buckets apart.
    This covers everything within ``max_offset * bucket_size``. Only the relevant partitions are read.
    """
    time_column = table.spec.blocks.column
    bucket = floor_timestamp(col(time_column), bucket_size)
    nearby_buckets = array(
        *(col("_period") + i * bucket_size for i in range(-max_offset, max_offset + 1))
    )
    lookup_keys = df.select(key, bucket.alias("_period")).distinct()
    lookup_keys = lookup_keys.withColumn("_period", explode(nearby_buckets))
    stored = table.read(
        table.touched_by(lookup_keys.withColumnRenamed("_period", time_column))
    )
    matched_df = semi_join(
        stored.withColumn("_period", bucket), lookup_keys, [key, "_period"]
    )
    return matched_df.drop("_period")
