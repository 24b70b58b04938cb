"""Data quality audits of stored meter readings: validity, completeness and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.inputs import (
    expected_districts,
    resolve_meter_count,
    read_input,
    stream_input,
)
from gridflow.operators import cycles, fleet, quality, sketches
from gridflow.operators.consumption import count_readings_by_zone, representation_rates
from gridflow.operators.readings import (
    DEFAULT_LIMITS,
    ReadingLimits,
    filter_complete_readings,
    with_validation_flags,
)
from gridflow.session import reliable_checkpoint
from gridflow.sources.files import BATCH_BYTES
from gridflow.sources.tables import Warehouse
from gridflow.stores.quality import (
    METER_SUMMARIES,
    QUALITY_ALERTS,
    REPORT_SCHEMA,
    replace_quality_alerts,
)
from gridflow.streaming.readings import start_meter_summaries
from gridflow.streaming.runner import supervise_queries


def reading_quality_flags(
    spark: SparkSession, data_dir: str, limits: ReadingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Flag each reading for missing fields, out-of-range measurements and inconsistent energy."""
    return _read_flagged_readings(spark, data_dir, limits).select(
        "seq",
        "cycle_id",
        "meter_id",
        "missing_required_field",
        "invalid_voltage",
        "invalid_current",
        "invalid_energy",
        "expected_energy",
        "energy_consistency_error",
        "inconsistent_energy",
        "invalid_record",
    )


def cycle_quality_report(
    spark: SparkSession,
    data_dir: str,
    districts: int | None = None,
    meters: int | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Audit each cycle's data quality and fleet coverage with exact counts."""
    counts = quality.compute_exact_cycle_counts(
        _read_flagged_readings(spark, data_dir, limits)
    )
    report = quality.quality_report(
        counts,
        expected_districts(spark, data_dir, districts),
        resolve_meter_count(spark, data_dir, meters),
    )
    return report.select(*REPORT_SCHEMA)


def quality_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    districts: int | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Raise each cycle's data-quality alerts from exact counts, replacing any estimated ones."""
    warehouse = Warehouse(spark, output)
    counts = quality.compute_exact_cycle_counts(
        _read_flagged_readings(spark, data_dir, limits)
    )
    report = reliable_checkpoint(
        quality.with_quality_grade(
            counts, expected_districts(spark, data_dir, districts)
        )
    )
    replace_quality_alerts(warehouse, report)
    return warehouse.keyed(QUALITY_ALERTS).read().select(*QUALITY_ALERTS.schema)


def representation_report(
    spark: SparkSession, data_dir: str, meters: int | None = None
) -> DataFrame:
    """Compute each district's representation and fault rates for all stored cycles."""
    counts = count_readings_by_zone(read_input(spark, data_dir, "meter_readings"))
    return representation_rates(counts, resolve_meter_count(spark, data_dir, meters))


def cycle_progress(
    spark: SparkSession, data_dir: str, districts: int | None = None
) -> DataFrame:
    """Count the districts that reported in each cycle, and show whether the cycle is complete."""
    readings = filter_complete_readings(read_input(spark, data_dir, "meter_readings"))
    return cycles.compute_cycle_progress(
        readings, expected_districts(spark, data_dir, districts)
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List meters with duplicate readings in a cycle: replays, re-sends and corrections."""
    return fleet.find_duplicate_readings(read_input(spark, data_dir, "meter_readings"))


def meter_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's gaps of consecutive missed cycles, and flag those that are ongoing."""
    return fleet.find_reporting_gaps(read_input(spark, data_dir, "meter_readings"))


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of installed meters with no readings, per cycle and district."""
    return fleet.compute_silent_meter_shares(
        read_input(spark, data_dir, "meter_readings"),
        read_input(spark, data_dir, "meter_registry"),
    )


def topology_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the readings' grid topology fields against the meter registry."""
    return fleet.find_registry_mismatches(
        read_input(spark, data_dir, "meter_readings"),
        read_input(spark, data_dir, "meter_registry"),
    )


def topology_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct meters, distributors and concentrators per district and in total."""
    return fleet.count_distinct_devices(read_input(spark, data_dir, "meter_readings"))


def approx_meter_coverage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Estimate distinct meters by district and day from summaries that are retained after a purge.

    Runs are incremental: files already summarised into this output are skipped.
    """
    warehouse = Warehouse(spark, output)
    readings = stream_input(spark, data_dir, "meter_readings", batch_bytes)
    projected_readings = readings.select("level", "meter_id", "district", "received_at")
    supervise_queries(start_meter_summaries(projected_readings, warehouse))
    return sketches.estimate_distinct_meters(warehouse.log(METER_SUMMARIES).read())


def approx_voltage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate meter voltage quantiles per district to expose tails that the mean hides."""
    return sketches.compute_voltage_distribution(
        read_input(spark, data_dir, "meter_readings")
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery latency of readings per cycle, against the 30-second target."""
    return sketches.compute_delivery_latency(
        read_input(spark, data_dir, "meter_readings")
    )


def _read_flagged_readings(
    spark: SparkSession, data_dir: str, limits: ReadingLimits
) -> DataFrame:
    return with_validation_flags(read_input(spark, data_dir, "meter_readings"), limits)
