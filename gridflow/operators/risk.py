"""Rules for deriving capacity, risk status and alerts from district metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gridflow.functions.exact import exact_product, percent
from gridflow.functions.labels import (
    first_matching_label,
    map_lookup,
    traffic_light_status,
)
from gridflow.operators.joins import lookup_join

NORMAL_STATUS = "normal"

# A fault type counts as a risk when it affects more than this fraction of the meters.
FAULT_SHARE_THRESHOLD = 0.02

# Grid capacity in kWh per meter per cycle, by zone type.
ZONE_LIMITS = {"Residential": 0.55, "Commercial": 0.95}
DEFAULT_ZONE_LIMIT = 0.75

# Bounds of the control room's orange status: load as a percentage of capacity, and mean voltage.
SATURATION_THRESHOLDS = (60, 80)
VOLTAGE_THRESHOLDS = (210, 220)


def exceeds_fault_share(count_col: str, share: float = FAULT_SHARE_THRESHOLD) -> Column:
    """Check whether a fault count exceeds ``share`` of ``total_meters``, treating nulls as 0."""
    return coalesce(count_col, lit(0)) > coalesce("total_meters", lit(0)) * share


def district_status(share: float = FAULT_SHARE_THRESHOLD) -> Column:
    """Return a district's monitoring status. Voltage drops take precedence over overloads."""
    risks = {
        "voltage_risk": exceeds_fault_share("voltage_drop_count", share),
        "overload_risk": exceeds_fault_share("overload_count", share),
    }
    return first_matching_label(risks, NORMAL_STATUS)


def concentrator_status(share: float = FAULT_SHARE_THRESHOLD) -> Column:
    """Return a concentrator's status. Requires a ``capacity`` column.

    Saturation takes precedence, followed by overloads and then voltage drops.
    """
    risks = {
        "saturation_risk": col("total_energy_consumption") > col("capacity"),
        "overload_risk": exceeds_fault_share("overload_count", share),
        "voltage_risk": exceeds_fault_share("voltage_drop_count", share),
    }
    return first_matching_label(risks, NORMAL_STATUS)


def build_risk_alerts(
    districts: DataFrame, share: float = FAULT_SHARE_THRESHOLD
) -> DataFrame:
    """Return the district rows that are at risk, with their status as ``alert_type``."""
    classified = districts.withColumn("alert_type", district_status(share))
    return classified.filter(col("alert_type") != NORMAL_STATUS)


def capacity(zone_limits: Mapping[str, float] = ZONE_LIMITS) -> Column:
    """Return capacity in kWh per cycle: zone limit * ``total_meters`` * ``factor`` (1 if null)."""
    return exact_product(
        map_lookup(col("zone_type"), zone_limits, DEFAULT_ZONE_LIMIT),
        col("total_meters"),
        coalesce("factor", lit(1.0)),
    )


def with_capacity(
    df: DataFrame, registry: DataFrame, zone_limits: Mapping[str, float] = ZONE_LIMITS
) -> DataFrame:
    """Add ``capacity``, looking up each district's factor in the district registry."""
    with_factor = lookup_join(df, registry.select("district", "factor"), ["district"])
    return with_factor.withColumn("capacity", capacity(zone_limits)).drop("factor")


def compute_saturation(districts: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute capacity utilization and traffic-light statuses for saturation and voltage."""
    energy = col("total_energy_consumption")
    voltage = col("avg_voltage")
    low, high = VOLTAGE_THRESHOLDS
    voltage_rules = {
        "green": voltage > high,
        "orange": voltage >= low,
        "red": voltage < low,
    }
    return with_capacity(districts, registry).select(
        "cycle_id",
        "district",
        "capacity",
        percent(energy, col("capacity")).alias("saturation_percent"),
        traffic_light_status(energy, col("capacity"), SATURATION_THRESHOLDS).alias(
            "saturation_light"
        ),
        first_matching_label(voltage_rules).alias("voltage_light"),
    )
