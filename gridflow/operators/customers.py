"""Meter-level consumption reports. Inputs are billable readings, one per meter and cycle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from gridflow.functions.clock import CYCLE_HOURS, DAY, HOUR, event_time, floor_timestamp
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join
from gridflow.session import reliable_checkpoint

HIGH_CONSUMER_RATIO = 1.3
ANONYMITY_THRESHOLD = 50


def build_hourly_statement(billable_readings: DataFrame) -> DataFrame:
    """Compute each meter's energy and peak power by UTC hour, with a daily running total."""
    daily_window = Window.partitionBy("meter_id", "day").orderBy("hour_start")
    return (
        billable_readings.withColumn("hour_start", floor_timestamp(event_time(), HOUR))
        .withColumn("day", floor_timestamp(col("hour_start"), DAY))
        # Repartition so the hourly aggregation and the running total share one shuffle.
        .repartition("meter_id", "day")
        .groupBy("meter_id", "day", "hour_start")
        .agg(
            count("*").alias("reading_count"),
            F.sum("energy_consumption").alias("energy"),
            (F.max("energy_consumption") / CYCLE_HOURS).alias("peak_kw"),
        )
        .withColumn("day_energy_so_far", F.sum("energy").over(daily_window))
        .drop("day")
    )


def compare_to_peers(
    billable_readings: DataFrame, high_ratio: float = HIGH_CONSUMER_RATIO
) -> DataFrame:
    """Compare each meter's mean energy with the average across meters in its district."""
    meter_stats = reliable_checkpoint(
        filter_not_null(billable_readings, "district")
        .groupBy("district", "meter_id")
        .agg(
            count("*").alias("cycle_count"),
            avg("energy_consumption").alias("mean_energy"),
        )
    )
    district_stats = meter_stats.groupBy("district").agg(
        avg("mean_energy").alias("district_mean_energy"), count("*").alias("peer_count")
    )
    # Round so that floating-point error from summation order cannot flip a ratio at the threshold.
    is_high_consumer = coalesce(F.round("ratio", 12) >= high_ratio, lit(False))
    return (
        lookup_join(meter_stats, district_stats, ["district"])
        .withColumn("ratio", try_divide("mean_energy", "district_mean_energy"))
        .withColumn("high_consumer", is_high_consumer)
    )


def anonymous_load(
    billable_readings: DataFrame, min_meters: int = ANONYMITY_THRESHOLD
) -> DataFrame:
    """Aggregate load per cycle into groups of at least ``min_meters`` meters.

    Districts below the threshold are pooled. The pool is suppressed if it is still too small.
    """
    aggregates = [
        F.sum("meter_count").alias("meter_count"),
        F.sum("energy").alias("total_energy_consumption"),
    ]
    masked_district = when(col("meter_count") >= min_meters, col("district"))
    scope = when(masked_district.isNull(), "pooled").otherwise("district")
    return (
        billable_readings.groupBy("cycle_id", "district")
        .agg(
            count("*").alias("meter_count"), F.sum("energy_consumption").alias("energy")
        )
        .groupBy("cycle_id", scope.alias("scope"), masked_district.alias("district"))
        .agg(*aggregates)
        .filter(col("meter_count") >= min_meters)
    )
