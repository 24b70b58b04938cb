"""Aggregate meter readings into district load.

Totals are mergeable: merging the totals of two sets of readings gives the totals of their union.
Streaming and late-data jobs rely on this to update stored rows without rereading raw readings.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct

from gridflow.functions.clock import CYCLE, seconds_between, sent_at
from gridflow.functions.digits import mask_digits, extract_digits, restore_digits
from gridflow.functions.exact import percent
from gridflow.operators.ordering import ROWS_PER_SORT, newest_per_key
from gridflow.operators.readings import (
    CHECK_COUNT_COLUMNS,
    READING_KEY,
    check_count_aggregates,
    filter_complete_readings,
    fault_count_aggregates,
)
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD, district_status

DISTRICT_KEY = ("cycle_id", "district")
ZONE_KEY = (*DISTRICT_KEY, "zone_type")
DISTRICT_ATTRIBUTES = ("zone_type", "city", "latitude", "longitude", "concentrator_id")

_FAULT_COUNT_COLUMNS = ("overload_count", "voltage_drop_count")
_ADDITIVE_COLUMNS = (
    "total_energy_consumption",
    "total_meters",
    *_FAULT_COUNT_COLUMNS,
    *CHECK_COUNT_COLUMNS.values(),
    "invalid_record_count",
)


def load_totals(
    flagged_readings: DataFrame,
    keys: Sequence[str] = DISTRICT_KEY,
    size: int | None = None,
) -> DataFrame:
    """Aggregate flagged readings into load totals by ``keys``, skipping incomplete readings.

    Duplicate and implausible readings are included. Non-key attributes come from the most recently
    received reading.

    Selecting a string in an aggregate forces a sort-based aggregation, so batch input is counted
    first and pre-aggregated if it is too large to sort cheaply. Streaming input allows only one
    aggregation. Pass an approximate row count as ``size`` to skip the count.
    """
    readings = filter_complete_readings(flagged_readings)
    attributes = _non_key_attributes(keys)
    totals = readings.groupBy(*keys).agg(
        *_latest_attributes(attributes, "received_at"),
        *_load_aggregations(),
        F.max("timestamp").alias("last_meter_timestamp"),
        F.max("received_at").alias("last_received_at"),
    )
    if (
        flagged_readings.isStreaming
        or (flagged_readings.count() if size is None else size) <= ROWS_PER_SORT
    ):
        return totals
    return merge_load_totals(_subtotals(readings, [*keys, *attributes]), keys).select(
        totals.columns
    )


def merge_load_totals(
    totals: DataFrame, keys: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """Merge partial load totals into one row per combination of ``keys``."""
    return totals.groupBy(*keys).agg(
        *_latest_attributes(_non_key_attributes(keys), "last_received_at"),
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        _weighted_mean("avg_voltage", "total_meters"),
        _weighted_mean("avg_current", "total_meters"),
        F.max("last_meter_timestamp").alias("last_meter_timestamp"),
        F.max("last_received_at").alias("last_received_at"),
    )


def aggregate_alert_totals(readings: DataFrame) -> DataFrame:
    """Aggregate only the totals needed for alerts, by cycle and district.

    Selecting a string in an aggregate forces a sort-based aggregation. Readings are therefore
    pre-aggregated by zone type, so only the subtotals are sorted to find the latest zone type.
    """
    zone_totals = (
        filter_complete_readings(readings)
        .groupBy(*ZONE_KEY)
        .agg(
            F.sum("energy_consumption").alias("total_energy_consumption"),
            avg("voltage").alias("avg_voltage"),
            count("*").alias("total_meters"),
            *fault_count_aggregates(),
            F.max("received_at").alias("last_received_at"),
        )
    )
    sum_cols = ("total_energy_consumption", "total_meters", *_FAULT_COUNT_COLUMNS)
    return zone_totals.groupBy(*DISTRICT_KEY).agg(
        *_latest_attributes(["zone_type"], "last_received_at"),
        _weighted_mean("avg_voltage", "total_meters"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def aggregate_by_attributes(flagged_readings: DataFrame) -> DataFrame:
    """Aggregate load totals by cycle, district and each combination of district attributes."""
    return load_totals(flagged_readings, (*DISTRICT_KEY, *DISTRICT_ATTRIBUTES))


def assessed(totals: DataFrame, share: float = FAULT_SHARE_THRESHOLD) -> DataFrame:
    """Add ``quality_score`` (the percentage of valid readings) and ``district_status``."""
    invalid_rate = percent(col("invalid_record_count"), col("total_meters"))
    return totals.withColumns(
        {"quality_score": 100 - invalid_rate, "district_status": district_status(share)}
    )


def aggregate_latest_valid_readings(flagged_readings: DataFrame) -> DataFrame:
    """Aggregate each meter's latest valid reading per cycle, ignoring invalid corrections."""
    latest_valid = newest_per_key(
        flagged_readings.filter(col("invalid_record") == 0), READING_KEY
    )
    return latest_valid.groupBy(*DISTRICT_KEY).agg(
        count("*").alias("total_meters"),
        F.sum("energy_consumption").alias("total_energy_consumption"),
        avg("voltage").alias("avg_voltage"),
        avg("current").alias("avg_current"),
        F.max(sent_at()).alias("last_event_time"),
    )


def is_late_arrival(allowed_lateness: timedelta = CYCLE) -> Column:
    """Check whether a reading's arrival delay exceeds ``allowed_lateness``; false if unknown."""
    delay = seconds_between(sent_at(), col("received_at"))
    return coalesce(delay > allowed_lateness.total_seconds(), lit(False))


def count_readings_by_zone(readings: DataFrame) -> DataFrame:
    """Count complete readings and their faults by cycle, district and zone type."""
    return (
        filter_complete_readings(readings)
        .groupBy(*ZONE_KEY)
        .agg(
            count("*").alias("meter_count"),
            avg("energy_consumption").alias("avg_energy_per_meter"),
            *fault_count_aggregates(),
        )
    )


def merge_representation_counts(counts: DataFrame) -> DataFrame:
    """Merge partial representation counts into one row per cycle, district and zone type."""
    return counts.groupBy(*ZONE_KEY).agg(
        *(F.sum(name).alias(name) for name in ("meter_count", *_FAULT_COUNT_COLUMNS)),
        _weighted_mean("avg_energy_per_meter", "meter_count"),
    )


def representation_rates(counts: DataFrame, expected_meters: int) -> DataFrame:
    """Add each group's share of ``expected_meters`` and its fault rates. Values are not clamped."""
    meter_count = col("meter_count")
    return counts.withColumns(
        {
            "meter_share_percent": percent(meter_count, lit(expected_meters)),
            "overload_rate_percent": percent(col("overload_count"), meter_count),
            "voltage_drop_rate_percent": percent(
                col("voltage_drop_count"), meter_count
            ),
        }
    )


def _load_aggregations() -> list[Column]:
    return [
        F.sum("energy_consumption").alias("total_energy_consumption"),
        avg("voltage").alias("avg_voltage"),
        avg("current").alias("avg_current"),
        count("*").alias("total_meters"),
        *fault_count_aggregates(),
        *check_count_aggregates(),
        F.sum("invalid_record").alias("invalid_record_count"),
    ]


def _subtotals(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate load totals by ``keys`` and ``timestamp`` format, without a sort.

    Timestamps within a group differ only in their digits, so they can be compared numerically.
    """
    timestamp = col("timestamp")
    digits = col("_digits")
    return (
        readings.withColumn("_digits", extract_digits(timestamp))
        .groupBy(*keys, mask_digits(timestamp, digits).alias("_mask"))
        .agg(
            *_load_aggregations(),
            F.max(digits).alias("_digits"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("last_meter_timestamp", restore_digits(col("_mask"), digits))
    )


def _non_key_attributes(keys: Sequence[str]) -> list[str]:
    return [name for name in DISTRICT_ATTRIBUTES if name not in keys]


def _latest_attributes(attributes: Sequence[str], order_col: str) -> list[Column]:
    latest = F.max(struct(order_col, *attributes))
    return [latest[name].alias(name) for name in attributes]


def _weighted_mean(mean_col: str, weight_col: str) -> Column:
    return (F.sum(col(mean_col) * col(weight_col)) / F.sum(weight_col)).alias(mean_col)
