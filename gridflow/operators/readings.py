"""Meter reading filters and validation. All except ``get_billable_readings`` support streaming."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    greatest,
    isnull,
    when,
)

from gridflow.functions.clock import CYCLE_HOURS
from gridflow.operators.filters import filter_not_null
from gridflow.operators.ordering import newest_per_key

READING_KEY = ("cycle_id", "meter_id")

# Fields required to locate a reading in the grid and include it in load totals.
REQUIRED_FIELDS = (
    "cycle_id",
    "meter_id",
    "distributor_id",
    "concentrator_id",
    "district",
    "zone_type",
    "energy_consumption",
    "voltage",
    "current",
    "timestamp",
)

# Maps each validation flag to its count column in reports.
CHECK_COUNT_COLUMNS = {
    "missing_required_field": "missing_values_count",
    "invalid_voltage": "invalid_voltage_count",
    "invalid_current": "invalid_current_count",
    "invalid_energy": "invalid_energy_count",
    "inconsistent_energy": "inconsistent_energy_count",
}

FAULT_STATUSES = ("overload", "voltage_drop")


@dataclass(frozen=True)
class ReadingLimits:
    """Valid ranges for household meter readings, in V, A and kWh. Bounds are inclusive."""

    voltage: tuple[float, float] = (170, 250)
    current: tuple[float, float] = (0, 200)
    energy: tuple[float, float] = (0, 10)
    energy_tolerance: float = 0.5


DEFAULT_LIMITS = ReadingLimits()


def is_meter_level() -> Column:
    return col("level") == "meter"


def filter_meter_readings(df: DataFrame) -> DataFrame:
    """Return meter-level readings, excluding rollups and self-tests."""
    return df.filter(is_meter_level())


def filter_complete_readings(df: DataFrame) -> DataFrame:
    """Return readings that have every required field, without validating their values."""
    return filter_meter_readings(df).filter(~_lacks_required_field())


def with_validation_flags(
    df: DataFrame, limits: ReadingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return readings with a 0/1 failure flag per check and an overall ``invalid_record`` flag.

    A null input fails its check. Energy is inconsistent when it differs by more than the tolerance
    from the energy expected from the reading's voltage and current over one cycle.
    """
    expected = col("voltage") * col("current") / 1000 * CYCLE_HOURS
    error = F.abs(col("energy_consumption") - expected)
    checks = {
        "missing_required_field": _lacks_required_field().cast("int"),
        "invalid_voltage": _failure_flag(col("voltage").between(*limits.voltage)),
        "invalid_current": _failure_flag(col("current").between(*limits.current)),
        "invalid_energy": _failure_flag(
            col("energy_consumption").between(*limits.energy)
        ),
        "expected_energy": expected,
        "energy_consistency_error": error,
        "inconsistent_energy": _failure_flag(error <= limits.energy_tolerance),
    }
    flagged = filter_meter_readings(df).withColumns(checks)
    return flagged.withColumn("invalid_record", greatest(*CHECK_COUNT_COLUMNS))


def failed_checks() -> Column:
    """Return an array with the names of the checks that a flagged reading failed."""
    return array_compact(
        array(*(when(col(flag) == 1, flag) for flag in CHECK_COUNT_COLUMNS))
    )


def get_billable_readings(
    df: DataFrame, limits: ReadingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the latest reading with in-range energy for each meter and cycle."""
    in_range = filter_keyed_readings(df).filter(
        col("energy_consumption").between(*limits.energy)
    )
    return newest_per_key(in_range, READING_KEY)


def filter_keyed_readings(df: DataFrame) -> DataFrame:
    """Return readings with a non-null ``meter_id`` and ``cycle_id``."""
    return filter_not_null(filter_meter_readings(df), *READING_KEY)


def fault_count_aggregates() -> list[Column]:
    """Return aggregate expressions for ``overload_count`` and ``voltage_drop_count``."""
    return [
        count_if(col("status") == status).alias(f"{status}_count")
        for status in FAULT_STATUSES
    ]


def check_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the failures for each validation flag."""
    return [
        F.sum(flag).alias(count_col) for flag, count_col in CHECK_COUNT_COLUMNS.items()
    ]


def _lacks_required_field() -> Column:
    return reduce(or_, (isnull(field) for field in REQUIRED_FIELDS))


def _failure_flag(is_valid: Column) -> Column:
    return when(is_valid, 0).otherwise(1)
