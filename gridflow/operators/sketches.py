"""Fixed-size sketches for distinct counts and quantiles that are expensive to compute exactly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from gridflow.functions.clock import format_date, seconds_between, sent_at
from gridflow.functions.labels import first_matching_label
from gridflow.operators.filters import filter_not_null
from gridflow.operators.readings import filter_meter_readings

LATENCY_TARGET_SECONDS = 30

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2_000

_VOLTAGE_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
_LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def meter_summaries(readings: DataFrame) -> DataFrame:
    """Compute a reading count and an HLL sketch of meter IDs per district and UTC arrival date."""
    return (
        filter_not_null(filter_meter_readings(readings), "meter_id", "district")
        .groupBy("district", format_date(col("received_at")).alias("day"))
        .agg(
            count("*").alias("reading_count"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("meter_id")).alias("meter_sketch"),
        )
    )


def estimate_distinct_meters(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct meters by district and day, by each, and overall."""
    has_district = col("district").isNotNull()
    has_day = col("day").isNotNull()
    scope = first_matching_label(
        {
            "district_day": has_district & has_day,
            "district": has_district,
            "day": has_day,
        },
        "total",
    )
    totals = summaries.cube("district", "day").agg(
        F.sum("reading_count").alias("reading_count"),
        hll_sketch_estimate(hll_union_agg("meter_sketch")).alias("distinct_meters"),
    )
    return totals.select(scope.alias("scope"), "*")


def compute_voltage_distribution(readings: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of voltage per district."""
    return (
        filter_not_null(filter_meter_readings(readings), "district", "voltage")
        .groupBy("district")
        .agg(
            count("*").alias("reading_count"),
            F.min("voltage").alias("min_voltage"),
            F.max("voltage").alias("max_voltage"),
            *_approx_quantiles("voltage", _VOLTAGE_QUANTILES),
        )
    )


def compute_delivery_latency(
    readings: DataFrame, target_seconds: float = LATENCY_TARGET_SECONDS
) -> DataFrame:
    """Summarize send-to-arrival latency in seconds per cycle. Clock skew can make it negative."""
    return (
        filter_not_null(filter_meter_readings(readings), "cycle_id")
        .withColumn("delay", seconds_between(sent_at(), col("received_at")))
        .groupBy("cycle_id")
        .agg(
            count("delay").alias("reading_count"),
            count_if(col("delay") >= target_seconds).alias("over_target_count"),
            F.max("delay").alias("max_delay"),
            *_approx_quantiles("delay", _LATENCY_QUANTILES),
        )
        .filter(col("reading_count") > 0)
    )


def _approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
