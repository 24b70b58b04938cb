"""Meter reading flows: windowed aggregation, fault sessionization, deduplication and merging.

Each flow merges its micro-batches into warehouse tables. Results are independent of batch order.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from gridflow.functions.clock import CYCLE, floor_timestamp, seconds_between, sent_at
from gridflow.functions.labels import first_matching_label
from gridflow.operators import faults, sketches
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import semi_join
from gridflow.operators.ordering import aliased_aggregates
from gridflow.operators.readings import (
    filter_complete_readings,
    fault_count_aggregates,
    filter_keyed_readings,
)
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.schemas import FAULT_COUNT_FIELDS, INPUT_SCHEMAS
from gridflow.session import cached
from gridflow.sources.tables import TableSpec, Warehouse, cut_by_count
from gridflow.stores.districts import add_punctual_then_late
from gridflow.stores.layout import six_hour_partitioning
from gridflow.stores.quality import METER_SUMMARIES
from gridflow.stores.raw import RETAINED_READINGS, UNIQUE_READINGS
from gridflow.streaming.runner import start_flow

CLOCK_SKEW_TOLERANCE = timedelta(minutes=30)

QUARTER_HOUR_LOAD = TableSpec(
    "quarter_hour_load",
    {
        "window_start": "timestamp",
        "district": "string",
        "reading_count": "bigint",
        "total_energy_consumption": "double",
        "avg_voltage": "double",
        **FAULT_COUNT_FIELDS,
    },
    keys=("window_start", "district"),
    blocks=six_hour_partitioning("window_start"),
)

CLOCK_SKEWED_READINGS = TableSpec(
    "mistimed_readings", {**INPUT_SCHEMAS["meter_readings"], "reason": "string"}
)

FAULT_SESSIONS = TableSpec(
    "fault_sessions",
    {
        "distributor_id": "string",
        "session_start": "timestamp",
        "last_fault_at": "timestamp",
        **FAULT_COUNT_FIELDS,
        "min_voltage": "double",
    },
    keys=("distributor_id", "last_fault_at"),
    blocks=six_hour_partitioning("last_fault_at"),
)


def start_quarter_hour_aggregation(
    readings: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
) -> StreamingQuery:
    """Aggregate readings by district and 15-minute event-time window.

    Readings whose event and arrival times differ by more than ``tolerance`` go to a quarantine table.
    Windows are stored in a table rather than in streaming state, where a watermark would drop
    out-of-order batches. Each batch reads only the windows it affects, so the others add no cost.
    """
    delay = seconds_between(col("event_time"), col("received_at"))
    max_skew = tolerance.total_seconds()
    quarantine_rules = {
        "unreadable_time": delay.isNull(),
        "late": delay > max_skew,
        "early": delay < -max_skew,
    }
    flagged_readings = (
        filter_complete_readings(readings)
        .withColumn("event_time", explode(array(sent_at())))
        .withColumn("reason", first_matching_label(quarantine_rules))
    )
    sum_aggs = dict.fromkeys(
        ["reading_count", "total_energy_consumption", *FAULT_COUNT_FIELDS], F.sum
    )
    weighted_avg_voltage = F.sum(col("avg_voltage") * col("reading_count")) / F.sum(
        "reading_count"
    )

    def merge_windows(windows: DataFrame) -> DataFrame:
        grouped = windows.groupBy(*QUARTER_HOUR_LOAD.keys)
        return grouped.agg(
            *aliased_aggregates(sum_aggs), weighted_avg_voltage.alias("avg_voltage")
        )

    def write_batch(batch_df: DataFrame, load: str) -> None:
        windows = (
            batch_df.filter(col("reason").isNull())
            .groupBy(
                floor_timestamp(col("event_time"), CYCLE).alias("window_start"),
                "district",
            )
            .agg(
                count("*").alias("reading_count"),
                F.sum("energy_consumption").alias("total_energy_consumption"),
                avg("voltage").alias("avg_voltage"),
                *fault_count_aggregates(),
            )
        )
        warehouse.log(CLOCK_SKEWED_READINGS).append(
            filter_not_null(batch_df, "reason"), load
        )
        warehouse.keyed(QUARTER_HOUR_LOAD).accumulate(windows, load, merge_windows)

    return start_flow(
        flagged_readings, warehouse, "quarter_hours", write_batch, interval
    )


def start_fault_sessions(
    readings: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
    gap: timedelta = faults.SESSION_GAP,
) -> StreamingQuery:
    """Group each distributor's faults into sessions that end after ``gap`` of inactivity.

    A streaming session window would only emit a session after it closes. This table also includes
    open sessions: each batch is merged with the stored sessions that had not closed before it.
    """
    table = warehouse.keyed(FAULT_SESSIONS)

    def upsert_sessions(batch_df: DataFrame, load: str) -> None:
        with cached(faults.build_partial_sessions(batch_df, gap)) as partial_sessions:
            (cutoff_seconds,) = partial_sessions.agg(
                F.min(col("session_start") - gap).cast("bigint")
            ).first()
            if cutoff_seconds is None:
                return
            first_partition = FAULT_SESSIONS.blocks.start_of(cutoff_seconds)
            existing_df = table.read(
                [
                    partition
                    for partition in table.loads.blocks()
                    if partition >= first_partition
                ]
            )
            existing_df = existing_df.filter(
                col("last_fault_at") >= timestamp_seconds(lit(cutoff_seconds))
            )
            affected_df = semi_join(existing_df, partial_sessions, ["distributor_id"])
            sessions = faults.merge_sessions(
                affected_df.unionByName(partial_sessions), gap
            )
            table.upsert(sessions, load, replacing=affected_df)

    return start_flow(
        faults.filter_fault_readings(readings),
        warehouse,
        "fault_sessions",
        upsert_sessions,
        interval,
    )


def start_deduplication(
    readings: DataFrame, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Store readings deduplicated by meter and cycle.

    Duplicates can arrive arbitrarily late, so streaming state would have to retain every key
    indefinitely. Instead, each batch is checked against the stored readings for the same cycles.
    """
    partitioner = partial(cut_by_count, estimate=True)
    sink = partial(warehouse.log(UNIQUE_READINGS).append_new, cut=partitioner)
    return start_flow(
        filter_keyed_readings(readings), warehouse, "unique_readings", sink, interval
    )


def start_late_merge(
    flagged_readings: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
    fault_share: float = FAULT_SHARE_THRESHOLD,
) -> StreamingQuery:
    """Maintain the district table and its alerts, recording revisions caused by late readings."""
    sink = partial(add_punctual_then_late, warehouse, fault_share=fault_share)
    return start_flow(
        flagged_readings, warehouse, "districts+late_merge", sink, interval
    )


def start_meter_summaries(
    readings: DataFrame, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Append summaries of which meters reported. These are retained after the readings are purged."""

    def append_summaries(batch_df: DataFrame, load: str) -> None:
        warehouse.log(METER_SUMMARIES).append(sketches.meter_summaries(batch_df), load)

    return start_flow(
        readings, warehouse, "meter_summaries", append_summaries, interval
    )


def start_retention_copy(
    readings: DataFrame, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Copy readings to a table partitioned by cycle, so they can be purged without rewriting files."""
    table = warehouse.log(RETAINED_READINGS)

    def append_batch(batch_df: DataFrame, load: str) -> None:
        table.append(batch_df.hint("rebalance", "cycle_id"), load)

    return start_flow(readings, warehouse, "retention", append_batch, interval)
