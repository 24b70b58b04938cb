"""Tables for the live data quality report, its alerts, and summaries of reporting meters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridflow.operators import quality
from gridflow.operators.cycles import count_rows_per_cycle
from gridflow.operators.filters import filter_not_null
from gridflow.operators.fleet import Fleet
from gridflow.operators.readings import CHECK_COUNT_COLUMNS
from gridflow.schemas import Schema
from gridflow.session import cached
from gridflow.sources.tables import TableSpec, Warehouse, collect_affected_values
from gridflow.stores.layout import TWO_HOUR_PARTITIONING
from gridflow.stores.ledger import CycleLedger

REPORT_SCHEMA: Schema = {
    "cycle_id": "bigint",
    "total_records": "bigint",
    **dict.fromkeys(CHECK_COUNT_COLUMNS.values(), "bigint"),
    "invalid_records_count": "bigint",
    "invalid_rate": "double",
    "quality_score": "double",
    "quality_status": "string",
    **dict.fromkeys(quality.DISTINCT_COUNT_COLUMNS.values(), "bigint"),
    "duplicate_count": "bigint",
    "missing_districts_count": "bigint",
    "meter_coverage_rate": "double",
}

QUALITY_REPORT = TableSpec(
    "quality_report",
    {
        **REPORT_SCHEMA,
        **{f"{field}_sketch": "binary" for field in quality.SKETCHED_FIELDS},
    },
    keys=("cycle_id",),
    blocks=TWO_HOUR_PARTITIONING,
    stamp="processed_at",
)

QUALITY_ALERTS = TableSpec(
    "quality_alerts",
    {
        "cycle_id": "bigint",
        "alert_type": "string",
        "message": "string",
        "quality_score": "double",
    },
    keys=("cycle_id", "alert_type"),
    blocks=TWO_HOUR_PARTITIONING,
    stamp="created_at",
)

REPORTING_DISTRICTS = TableSpec(
    "heard_districts",
    {"cycle_id": "bigint", "district": "string"},
    keys=("cycle_id", "district"),
    blocks=TWO_HOUR_PARTITIONING,
)

METER_SUMMARIES = TableSpec(
    "meter_summaries",
    {
        "district": "string",
        "day": "string",
        "reading_count": "bigint",
        "meter_sketch": "binary",
    },
)


def add_to_quality_report(
    warehouse: Warehouse, flagged: DataFrame, load: str, fleet: Fleet
) -> None:
    """Merge flagged readings into the per-cycle quality report and refresh those cycles' alerts.

    District counts are exact; meter counts are estimated with a sketch. Alerts for an open cycle use
    these estimates, so ``duplicates`` may be wrong until the cycle closes and its exact audit applies.
    """
    table = warehouse.keyed(QUALITY_REPORT)
    districts_table = warehouse.log(REPORTING_DISTRICTS)
    if table.loads.has(load):
        return
    required_cols = (
        "cycle_id",
        *quality.DISTINCT_COUNT_COLUMNS,
        *CHECK_COUNT_COLUMNS,
        "invalid_record",
    )
    with cached(
        filter_not_null(flagged, "cycle_id").select(*required_cols)
    ) as readings:
        affected_cycles = collect_affected_values(readings, "cycle_id")
        districts_table.append_new(
            readings.select(*districts_table.spec.keys).dropna().distinct(), load
        )
        district_counts = count_rows_per_cycle(
            districts_table.read(affected_cycles), "district_count"
        )
        audits = quality.with_duplicate_and_missing_counts(
            CycleLedger(warehouse).audits(affected_cycles), fleet.districts
        )

        def build_report(counts: DataFrame) -> DataFrame:
            counts = counts.join(district_counts, "cycle_id", "left").fillna(
                {"district_count": 0}
            )
            return quality.quality_report(counts, fleet.districts, fleet.meters)

        def update_alerts(report: DataFrame) -> None:
            replace_quality_alerts(
                warehouse, quality.apply_audit_counts(report, audits), load
            )

        counts = quality.compute_approx_cycle_counts(readings)
        table.accumulate(
            counts, load, quality.merge_sketched_counts, build_report, update_alerts
        )


def settle_quality_alerts(
    warehouse: Warehouse, audits: DataFrame, fleet: Fleet
) -> None:
    """Recompute the duplicate and coverage alerts of closing cycles from their exact audit counts."""
    table = warehouse.keyed(QUALITY_ALERTS)
    closing_cycles = audits.select("cycle_id")
    report = closing_cycles.join(
        warehouse.keyed(QUALITY_REPORT).matching(closing_cycles), "cycle_id", "left"
    )
    audit_counts = quality.with_duplicate_and_missing_counts(audits, fleet.districts)
    audited_report = quality.apply_audit_counts(report, audit_counts)
    is_coverage_alert = col("alert_type").isin(*quality.COVERAGE_ALERTS)
    alerts = quality.build_quality_alerts(audited_report).filter(is_coverage_alert)
    table.upsert(
        alerts, replacing=table.matching(closing_cycles).filter(is_coverage_alert)
    )


def replace_quality_alerts(
    warehouse: Warehouse, report: DataFrame, load: str | None = None
) -> None:
    """Replace all stored alerts for the report's cycles with the alerts that the report triggers."""
    table = warehouse.keyed(QUALITY_ALERTS)
    existing_alerts = table.matching(report.select("cycle_id"))
    table.upsert(quality.build_quality_alerts(report), load, replacing=existing_alerts)
