"""Sessionization of voltage drops and overloads per distributor."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from gridflow.functions.clock import CYCLE, floor_timestamp, seconds_between
from gridflow.operators.filters import filter_not_null
from gridflow.operators.readings import (
    FAULT_STATUSES,
    fault_count_aggregates,
    filter_meter_readings,
)

SESSION_GAP = 2 * CYCLE


def filter_fault_readings(readings: DataFrame) -> DataFrame:
    """Return meter readings with a fault status and a non-null distributor ID."""
    faults = filter_meter_readings(readings).filter(col("status").isin(*FAULT_STATUSES))
    keyed_faults = filter_not_null(faults, "distributor_id")
    return keyed_faults.select("received_at", "distributor_id", "status", "voltage")


def build_partial_sessions(
    faults: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each distributor's faults in tumbling windows of length ``gap``.

    Faults in the same window are less than ``gap`` apart, so they belong to the same session. This
    yields one row per distributor and window, regardless of how many faults are reported.
    """
    return (
        faults.groupBy(
            "distributor_id", floor_timestamp(col("received_at"), gap).alias("period")
        )
        .agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("last_fault_at"),
            *fault_count_aggregates(),
            F.min("voltage").alias("min_voltage"),
        )
        .drop("period")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge partial or previously computed sessions that are less than ``gap`` apart."""
    window = Window.partitionBy("distributor_id").orderBy(
        "session_start", "last_fault_at"
    )
    previous_end = F.max("last_fault_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(previous_end, col("session_start")) >= gap.total_seconds()
    )
    return (
        sessions.withColumn("after_gap", is_new_session)
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy("distributor_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_fault_at").alias("last_fault_at"),
            F.sum("overload_count").alias("overload_count"),
            F.sum("voltage_drop_count").alias("voltage_drop_count"),
            F.min("min_voltage").alias("min_voltage"),
        )
        .drop("session")
    )
