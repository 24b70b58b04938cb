"""Tables for district load, district alerts, cycle progress and the representation report."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from gridflow.operators.consumption import (
    DISTRICT_KEY,
    ZONE_KEY,
    is_late_arrival,
    assessed,
    load_totals,
    merge_load_totals,
    merge_representation_counts,
    count_readings_by_zone,
    representation_rates,
)
from gridflow.operators.cycles import compute_cycle_progress
from gridflow.operators.ordering import ARRIVAL_ORDER
from gridflow.operators.readings import CHECK_COUNT_COLUMNS
from gridflow.operators.risk import (
    FAULT_SHARE_THRESHOLD,
    district_status,
    build_risk_alerts,
)
from gridflow.schemas import (
    FAULT_COUNT_FIELDS,
    INPUT_SCHEMAS,
    LOAD_METRIC_FIELDS,
    LOCATION_FIELDS,
)
from gridflow.session import cached, estimate_row_count
from gridflow.sources.tables import TableSpec, Warehouse
from gridflow.stores.layout import DAILY_PARTITIONING, TWO_HOUR_PARTITIONING

DISTRICT_LOAD = TableSpec(
    "district_load",
    {
        "cycle_id": "bigint",
        "city": "string",
        **LOCATION_FIELDS,
        **LOAD_METRIC_FIELDS,
        **dict.fromkeys(CHECK_COUNT_COLUMNS.values(), "bigint"),
        "invalid_record_count": "bigint",
        "quality_score": "double",
        "district_status": "string",
        "last_meter_timestamp": "string",
        "last_received_at": "timestamp",
    },
    keys=DISTRICT_KEY,
    blocks=TWO_HOUR_PARTITIONING,
    stamp="processed_at",
)

DISTRICT_ALERTS = TableSpec(
    "district_alerts",
    {
        "cycle_id": "bigint",
        "district": "string",
        "alert_type": "string",
        "zone_type": "string",
        **LOAD_METRIC_FIELDS,
    },
    keys=(*DISTRICT_KEY, "alert_type"),
    blocks=TWO_HOUR_PARTITIONING,
    stamp="created_at",
)

CYCLE_PROGRESS = TableSpec(
    "cycle_progress",
    {
        "cycle_id": "bigint",
        "district_count": "bigint",
        "expected_districts": "bigint",
        "status": "string",
    },
    keys=("cycle_id",),
    blocks=TWO_HOUR_PARTITIONING,
    stamp="updated_at",
)

REPRESENTATION = TableSpec(
    "representation",
    {
        "cycle_id": "bigint",
        "district": "string",
        "zone_type": "string",
        "meter_count": "bigint",
        "avg_energy_per_meter": "double",
        **FAULT_COUNT_FIELDS,
        "meter_share_percent": "double",
        "overload_rate_percent": "double",
        "voltage_drop_rate_percent": "double",
    },
    keys=ZONE_KEY,
    blocks=TWO_HOUR_PARTITIONING,
    stamp="processed_at",
)

# Maps each count used to derive the district status to its late-readings-only counterpart.
_LATE_COUNT_COLUMNS = {
    "total_meters": "late_readings",
    "overload_count": "late_overloads",
    "voltage_drop_count": "late_voltage_drops",
}

LATE_READINGS = TableSpec(
    "late_readings",
    {
        "cycle_id": "bigint",
        "district": "string",
        **dict.fromkeys(_LATE_COUNT_COLUMNS.values(), "bigint"),
    },
    keys=DISTRICT_KEY,
    blocks=DAILY_PARTITIONING,
    stamp="merged_at",
)

DISTRICT_HISTORY = TableSpec(
    "district_history",
    INPUT_SCHEMAS["district_reports"],
    keys=DISTRICT_KEY,
    blocks=DAILY_PARTITIONING,
    newest=ARRIVAL_ORDER,
)


def add_load_totals(
    warehouse: Warehouse,
    totals: DataFrame,
    load: str,
    expected_districts: int | None = None,
    fault_share: float = FAULT_SHARE_THRESHOLD,
) -> None:
    """Merge totals into the district table, raising and clearing alerts for the affected keys.

    If ``expected_districts`` is set, cycle progress is updated too. Each table commits the load
    separately, so retrying an interrupted call completes the remaining writes idempotently.
    """
    table = warehouse.keyed(DISTRICT_LOAD)
    alerts_table = warehouse.keyed(DISTRICT_ALERTS)
    if table.loads.has(load):
        return
    # Districts that are not in this batch are only needed to compute cycle progress.
    lookup_cols = DISTRICT_KEY if expected_districts is None else ["cycle_id"]
    with cached(totals), cached(
        table.matching(totals.select(*lookup_cols).distinct())
    ) as stored:

        def update_downstream(updated_df: DataFrame) -> None:
            keys = updated_df.select(*DISTRICT_KEY)
            alerts_table.upsert(
                build_risk_alerts(updated_df, fault_share),
                load,
                replacing=alerts_table.matching(keys),
            )
            if expected_districts is not None:
                reported_keys = stored.select(*DISTRICT_KEY).union(keys)
                warehouse.keyed(CYCLE_PROGRESS).upsert(
                    compute_cycle_progress(reported_keys, expected_districts), load
                )

        finalize = partial(assessed, share=fault_share)
        table.accumulate(
            totals, load, merge_load_totals, finalize, update_downstream, stored
        )


def add_punctual_then_late(
    warehouse: Warehouse,
    readings: DataFrame,
    load: str,
    fault_share: float = FAULT_SHARE_THRESHOLD,
) -> None:
    """Merge flagged readings into the district table, on-time ones first, and track late counts."""

    def sum_late_counts(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy(*DISTRICT_KEY)
            .sum(*_LATE_COUNT_COLUMNS.values())
            .toDF(*counts.columns)
        )

    flagged_df = readings.withColumn("late", is_late_arrival())
    totals = load_totals(
        flagged_df, (*DISTRICT_KEY, "late"), estimate_row_count(readings)
    )
    with cached(totals):
        on_time_df, late_df = (
            totals.filter(condition).drop("late") for condition in ("NOT late", "late")
        )
        add_load_totals(
            warehouse, on_time_df, f"{load}-punctual", fault_share=fault_share
        )
        add_load_totals(warehouse, late_df, f"{load}-late", fault_share=fault_share)
        counts = late_df.withColumnsRenamed(_LATE_COUNT_COLUMNS).select(
            *LATE_READINGS.schema
        )
        warehouse.keyed(LATE_READINGS).accumulate(counts, load, sum_late_counts)


def get_late_revisions(
    warehouse: Warehouse, fault_share: float = FAULT_SHARE_THRESHOLD
) -> DataFrame:
    """Return the district rows that have ``late_readings``, with an added ``status_before`` column.

    ``status_before`` is the status excluding late readings, or null if every reading was late.
    """
    late_table = warehouse.keyed(LATE_READINGS)
    stored = warehouse.keyed(DISTRICT_LOAD).matching(late_table.written_keys())
    revised_df = late_table.read().join(stored, list(DISTRICT_KEY))
    on_time_df = revised_df.select(
        struct("*").alias("revised"),
        *(
            (col(total_col) - col(late_col)).alias(total_col)
            for total_col, late_col in _LATE_COUNT_COLUMNS.items()
        ),
    )
    status_before = when(col("total_meters") > 0, district_status(fault_share))
    return on_time_df.select("revised.*", status_before.alias("status_before"))


def add_representation(
    warehouse: Warehouse, readings: DataFrame, load: str, expected_meters: int
) -> None:
    """Merge readings into the representation report."""
    add_rates = partial(representation_rates, expected_meters=expected_meters)
    warehouse.keyed(REPRESENTATION).accumulate(
        count_readings_by_zone(readings), load, merge_representation_counts, add_rates
    )
