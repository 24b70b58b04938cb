"""Load and risk jobs for each level of the grid hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from gridflow.functions.clock import format_iso_timestamp
from gridflow.inputs import district_rows, read_input
from gridflow.operators import consumption, districts, hierarchy, incidents, risk
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.filters import filter_not_null
from gridflow.operators.hierarchy import DISTRICT_FIELDS
from gridflow.operators.readings import (
    DEFAULT_LIMITS,
    ReadingLimits,
    failed_checks,
    with_validation_flags,
)
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.schemas import (
    CONCENTRATOR_TOPIC,
    DISTRIBUTOR_TOPIC,
    FAULT_COUNT_FIELDS,
    LOAD_METRIC_FIELDS,
)
from gridflow.session import reliable_checkpoint
from gridflow.sources.messages import encode
from gridflow.sources.tables import Warehouse
from gridflow.stores.raw import write_outbox

_CONCENTRATOR_COLUMNS = (
    *hierarchy.CONCENTRATOR_KEY,
    "district",
    "zone_type",
    "total_energy_consumption",
    "avg_voltage",
    "avg_current",
    "total_meters",
    "total_distributors",
    *FAULT_COUNT_FIELDS,
)


def district_consumption(
    spark: SparkSession,
    data_dir: str,
    limits: ReadingLimits = DEFAULT_LIMITS,
    fault_share: float = FAULT_SHARE_THRESHOLD,
) -> DataFrame:
    """Backfill each district's load, faults, quality score and risk status for every cycle."""
    readings = with_validation_flags(
        read_input(spark, data_dir, "meter_readings"), limits
    )
    return consumption.assessed(
        consumption.aggregate_by_attributes(readings), fault_share
    ).select(
        "cycle_id",
        "city",
        "district",
        "zone_type",
        "latitude",
        "longitude",
        "concentrator_id",
        *LOAD_METRIC_FIELDS,
        "invalid_voltage_count",
        "invalid_current_count",
        "invalid_energy_count",
        "inconsistent_energy_count",
        "invalid_record_count",
        "quality_score",
        "district_status",
        "last_meter_timestamp",
    )


def clean_district_consumption(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Sum district load from one valid reading per meter and cycle; quarantine invalid readings."""
    readings = read_input(spark, data_dir, "meter_readings")
    flagged = with_validation_flags(readings, limits)
    invalid = flagged.filter(col("invalid_record") == 1).select(
        *readings.columns, failed_checks().alias("failed_checks")
    )
    Warehouse(spark, output).publish("invalid_readings", invalid)
    return consumption.aggregate_latest_valid_readings(flagged)


def district_alerts(
    spark: SparkSession, data_dir: str, fault_share: float = FAULT_SHARE_THRESHOLD
) -> DataFrame:
    """Raise a voltage or overload alert for every cycle and district at risk."""
    totals = consumption.aggregate_alert_totals(
        read_input(spark, data_dir, "meter_readings")
    )
    return risk.build_risk_alerts(totals, fault_share).select(
        *DISTRICT_KEY,
        "alert_type",
        "zone_type",
        "total_energy_consumption",
        "avg_voltage",
        "total_meters",
        *FAULT_COUNT_FIELDS,
    )


def distributor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll meter readings up to one row per cycle and distributor."""
    return hierarchy.roll_up_to_distributors(
        read_input(spark, data_dir, "meter_readings")
    )


def concentrator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll distributor reports up to concentrators, with meter-weighted means and a risk status."""
    reports = hierarchy.get_latest_feeder_reports(
        read_input(spark, data_dir, "distributor_reports")
    )
    rollup = hierarchy.roll_up_to_concentrators(
        reports, read_input(spark, data_dir, "district_registry")
    )
    return rollup.select(*_CONCENTRATOR_COLUMNS, "capacity", "district_status")


def hierarchy_rollup_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll readings up to distributors, then concentrators, and publish both levels as JSON."""
    warehouse = Warehouse(spark, output)
    registry = read_input(spark, data_dir, "district_registry")
    readings = filter_not_null(
        read_input(spark, data_dir, "meter_readings"),
        "energy_consumption",
        "voltage",
        "current",
    )
    rollup = hierarchy.roll_up_to_distributors(
        readings.drop(*DISTRICT_FIELDS), hierarchy.FEEDER_KEY
    )
    distributors = reliable_checkpoint(
        rollup.select("level", *hierarchy.FEEDER_KEY, *LOAD_METRIC_FIELDS)
    )
    concentrators = reliable_checkpoint(
        hierarchy.roll_up_to_registered_concentrators(distributors, registry)
    )
    rollups_by_topic = {
        DISTRIBUTOR_TOPIC: hierarchy.enrich_from_registry(distributors, registry),
        CONCENTRATOR_TOPIC: concentrators,
    }
    for topic, df in rollups_by_topic.items():
        timestamped = df.withColumn(
            "timestamp", format_iso_timestamp(current_timestamp())
        )
        write_outbox(warehouse, topic, encode(timestamped, topic))
    return concentrators.select(*_CONCENTRATOR_COLUMNS, "district_status")


def rollup_message_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate stored distributor and concentrator reports and publish them as JSON messages."""
    warehouse = Warehouse(spark, output)

    def publish(table: str, topic: str) -> DataFrame:
        messages = encode(read_input(spark, data_dir, table).distinct(), topic, "seq")
        stored = warehouse.publish(f"sent/{topic}", messages)
        write_outbox(warehouse, topic, stored)
        return stored

    distributors = publish("distributor_reports", DISTRIBUTOR_TOPIC)
    return distributors.unionByName(publish("district_reports", CONCENTRATOR_TOPIC))


def energy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each distributor's delivered energy with its metered energy to find losses."""
    return hierarchy.reconcile_energy(
        read_input(spark, data_dir, "distributor_reports"),
        read_input(spark, data_dir, "meter_readings"),
    )


def district_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report district capacity utilization, with saturation and voltage traffic-light statuses."""
    district_df = district_rows(spark, data_dir)
    return risk.compute_saturation(
        district_df, read_input(spark, data_dir, "district_registry")
    )


def low_load_windows(spark: SparkSession, data_dir: str, hours: int = 3) -> DataFrame:
    """Find each district's lowest-load hours of the day for maintenance planning."""
    return districts.find_lowest_load_windows(district_rows(spark, data_dir), hours)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an incident log by merging a district's alerts in consecutive cycles into episodes."""
    return districts.merge_alert_episodes(district_rows(spark, data_dir))


def voltage_incident_areas(
    spark: SparkSession, data_dir: str, within_km: float = incidents.NEIGHBOUR_KM
) -> DataFrame:
    """Cluster voltage alerts from nearby districts and adjacent cycles into wide-area incidents."""
    registry = read_input(spark, data_dir, "district_registry")
    alerts = incidents.geolocate_voltage_alerts(
        district_rows(spark, data_dir), registry
    )
    return incidents.assign_incident_areas(alerts, within_km)
