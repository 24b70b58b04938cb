"""Batch jobs for table maintenance: archiving, merging, closing cycles and purging."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridflow.inputs import expected_districts, read_input, stream_input
from gridflow.operators import cycles
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join, scalar_aggregate
from gridflow.operators.readings import (
    DEFAULT_LIMITS,
    ReadingLimits,
    with_validation_flags,
)
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.operators.temporal import split_by_arrival_time
from gridflow.schemas import LOAD_METRIC_FIELDS
from gridflow.sources.files import BATCH_BYTES
from gridflow.sources.tables import Warehouse
from gridflow.stores.districts import DISTRICT_HISTORY, get_late_revisions
from gridflow.stores.ledger import CycleLedger
from gridflow.stores.raw import (
    RETAINED_READINGS,
    build_archive_manifest,
    archive_readings,
)
from gridflow.streaming.readings import start_late_merge, start_retention_copy
from gridflow.streaming.runner import supervise_queries


def reading_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the readings, deduplicated by message, and return the archive manifest."""
    warehouse = Warehouse(spark, output)
    archive_readings(warehouse, read_input(spark, data_dir, "meter_readings"))
    return build_archive_manifest(warehouse)


def district_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert district reports in batches, keeping the latest report for each key."""
    table = Warehouse(spark, output).keyed(DISTRICT_HISTORY)
    reports = filter_not_null(
        read_input(spark, data_dir, "district_reports"), *DISTRICT_KEY
    )
    for batch in split_by_arrival_time(reports, batches):
        table.upsert_changed(batch)
    return table.read().select(
        *DISTRICT_KEY,
        "seq",
        "city",
        "concentrator_id",
        "zone_type",
        *LOAD_METRIC_FIELDS,
        "received_at",
    )


def late_reading_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
    fault_share: float = FAULT_SHARE_THRESHOLD,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Merge late readings into stored district totals and return revised totals and statuses."""
    warehouse = Warehouse(spark, output)
    readings = with_validation_flags(
        stream_input(spark, data_dir, "meter_readings", batch_bytes), limits
    )
    supervise_queries(start_late_merge(readings, warehouse, fault_share=fault_share))
    return get_late_revisions(warehouse, fault_share).select(
        *DISTRICT_KEY,
        "late_readings",
        "total_meters",
        "total_energy_consumption",
        "avg_voltage",
        "status_before",
        col("district_status").alias("status_after"),
    )


def raw_reading_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    purge: bool = True,
    grace_seconds: float = cycles.PURGE_GRACE_PERIOD.total_seconds(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Purge the readings of completed cycles from a stored copy and return per-cycle audit counts.

    Rows copied by an earlier run are only soft-deleted, and count toward ``rows_after`` until their
    files are removed.
    """
    warehouse = Warehouse(spark, output)
    readings = read_input(spark, data_dir, "meter_readings")
    ledger = CycleLedger(warehouse, opening=read_input(spark, data_dir, "cycle_ledger"))
    retention_table = warehouse.log(RETAINED_READINGS)
    readings_stream = stream_input(spark, data_dir, "meter_readings", batch_bytes)
    supervise_queries(start_retention_copy(readings_stream, warehouse))
    now = scalar_aggregate(readings, F.max("received_at"))
    grace_period = timedelta(seconds=grace_seconds)
    if purge:
        ledger.purge(retention_table, now, grace_period)
    purgeable = cycles.get_purgeable_cycles(ledger.read(), now, grace_period).select(
        "cycle_id", lit(True).alias("due"), "deleted_meter_documents"
    )
    audit = lookup_join(
        cycles.count_rows_per_cycle(readings, "rows_before"), purgeable, ["cycle_id"]
    )
    remaining_counts = cycles.count_rows_per_cycle(
        retention_table.on_storage(), "rows_after"
    )
    return (
        lookup_join(audit, remaining_counts, ["cycle_id"])
        .fillna({"due": False, "deleted_meter_documents": 0, "rows_after": 0})
        .select(
            "cycle_id", "due", "rows_before", "deleted_meter_documents", "rows_after"
        )
    )


def newly_completed_cycles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    districts: int | None = None,
) -> DataFrame:
    """Close and return the ledger's open cycles for which all concentrators have reported."""
    expected_count = expected_districts(spark, data_dir, districts)
    ledger = CycleLedger(
        Warehouse(spark, output), opening=read_input(spark, data_dir, "cycle_ledger")
    )
    closed_cycles = ledger.catch_up(
        concentrators=read_input(spark, data_dir, "district_reports"),
        distributors=read_input(spark, data_dir, "distributor_reports"),
        readings=read_input(spark, data_dir, "meter_readings"),
        expected=expected_count,
    )
    return closed_cycles.select(
        "cycle_id", "status", "concentrator_count", *cycles.AUDIT_COUNT_COLUMNS
    )
