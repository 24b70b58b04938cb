"""Detect cycle completion and audit the messages received by that point."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from gridflow.functions.clock import seconds_between
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join, anti_join
from gridflow.operators.ordering import ARRIVAL_ORDER, top_n_per_key, with_position
from gridflow.operators.readings import is_meter_level, filter_meter_readings

COMPLETED = "completed"
PROCESSING = "processing"

PURGE_GRACE_PERIOD = timedelta(seconds=10)

# Audit columns counting a cycle's concentrator reports, distributor reports and readings.
AUDIT_COUNT_COLUMNS = (
    "district_aggregation_count",
    "distributor_aggregation_count",
    "meter_count_before_delete",
)

# Exact counts of 'meter'-level readings, computed by the audit at cycle close.
READING_COUNT_COLUMNS = (
    "total_records",
    "late_records",
    "distinct_meters",
    "district_count",
)


def compute_cycle_progress(df: DataFrame, expected_districts: int) -> DataFrame:
    """Count reporting districts per cycle, marking a cycle completed once all have reported."""
    district_count = count_distinct("district")
    return df.groupBy("cycle_id").agg(
        district_count.alias("district_count"),
        lit(expected_districts).cast("bigint").alias("expected_districts"),
        when(district_count >= expected_districts, COMPLETED)
        .otherwise(PROCESSING)
        .alias("status"),
    )


def completed(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("status") == COMPLETED)


def filter_open_cycles(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep rows whose cycle is not marked completed in the ledger."""
    return anti_join(filter_not_null(df, "cycle_id"), completed(ledger), ["cycle_id"])


def find_fully_reported_cycles(
    concentrator_reports: DataFrame, ledger: DataFrame, expected_concentrators: int
) -> DataFrame:
    """Return open cycles in which at least the expected number of concentrators have reported."""
    counts = concentrator_reports.groupBy("cycle_id").agg(
        count_distinct("concentrator_id").alias("concentrator_count")
    )
    return filter_open_cycles(counts, ledger).filter(
        col("concentrator_count") >= expected_concentrators
    )


def find_closing_messages(
    concentrator_reports: DataFrame, expected_concentrators: int
) -> DataFrame:
    """Return the arrival time and sequence number of the report that closed each cycle.

    A cycle closes when its distinct concentrator count reaches ``expected_concentrators``.
    """
    first_reports = top_n_per_key(
        filter_not_null(concentrator_reports, "concentrator_id"),
        ["cycle_id", "concentrator_id"],
        ARRIVAL_ORDER,
        limit=1,
    )
    return (
        with_position(
            first_reports.select("cycle_id", *ARRIVAL_ORDER),
            ARRIVAL_ORDER,
            ["cycle_id"],
        )
        .filter(col("position") == expected_concentrators)
        .selectExpr("cycle_id", "received_at AS completed_at", "seq AS closing_seq")
    )


def union_arrivals(
    concentrators: DataFrame, distributors: DataFrame, readings: DataFrame
) -> DataFrame:
    """Union the cycle and arrival columns of the three inputs, tagged with ``tier`` 0 to 2."""
    tier_dfs = (
        df.select("cycle_id", *ARRIVAL_ORDER, lit(tier).alias("tier"))
        for tier, df in enumerate((concentrators, distributors, readings))
    )
    return reduce(DataFrame.union, tier_dfs)


def complete_with_audit_counts(cycles: DataFrame, messages: DataFrame) -> DataFrame:
    """Mark ``cycles`` completed and add message counts per tier, including duplicates.

    ``messages`` is the output of ``union_arrivals``.
    """
    counts = messages.groupBy("cycle_id").agg(*_tier_count_aggregates(lit(True)))
    return cycles.join(counts, "cycle_id").withColumn("status", lit(COMPLETED))


def audit_cycles_at_close(
    closing_messages: DataFrame, messages: DataFrame
) -> DataFrame:
    """Audit cycles as of their closing message, counting later readings in ``late_meter_count``."""
    is_late = _is_after_close()
    is_reading = col("tier") == AUDIT_COUNT_COLUMNS.index("meter_count_before_delete")
    return (
        lookup_join(messages, closing_messages, ["cycle_id"], "inner")
        .groupBy(*closing_messages.columns)
        .agg(
            *_tier_count_aggregates(~is_late),
            count_if(is_late & is_reading).alias("late_meter_count"),
        )
        .withColumn("status", lit(COMPLETED))
    )


def count_readings_at_close(
    closing_messages: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute ``READING_COUNT_COLUMNS`` per closing cycle. Distinct counts exclude late readings."""
    is_on_time = ~_is_after_close()
    counts_by_meter = (
        lookup_join(
            filter_meter_readings(readings), closing_messages, ["cycle_id"], "inner"
        )
        .groupBy("cycle_id", "meter_id", "district")
        .agg(
            count_if(is_on_time).alias("punctual"), count_if(~is_on_time).alias("late")
        )
    )

    def count_distinct_on_time(col_name: str) -> Column:
        return count_distinct(when(col("punctual") > 0, col(col_name)))

    aggregates = (
        F.sum("punctual"),
        F.sum("late"),
        count_distinct_on_time("meter_id"),
        count_distinct_on_time("district"),
    )
    return (
        counts_by_meter.groupBy("cycle_id")
        .agg(*aggregates)
        .toDF("cycle_id", *READING_COUNT_COLUMNS)
    )


def late_count_aggregates() -> list[Column]:
    """Return total and 'meter'-level count aggregates for readings received after cycle close."""
    meter_level_count = count_if(is_meter_level())
    return [
        count("*").alias("late_meter_count"),
        meter_level_count.alias("late_records"),
    ]


def add_late_counts(closed_cycles: DataFrame, late_counts: DataFrame) -> DataFrame:
    """Add new late counts to ``closed_cycles`` and return only the updated cycles.

    ``late_counts`` has the columns produced by ``late_count_aggregates``.
    """
    count_cols = ("late_meter_count", "late_records")
    increments = late_counts.groupBy("cycle_id").agg(
        *(F.sum(name).alias(f"more_{name}") for name in count_cols)
    )
    totals = {name: col(name) + col(f"more_{name}") for name in count_cols}
    return (
        closed_cycles.join(increments, "cycle_id")
        .withColumns(totals)
        .select(*closed_cycles.columns)
    )


def get_purgeable_cycles(
    ledger: DataFrame, now: Column | None, grace_period: timedelta = PURGE_GRACE_PERIOD
) -> DataFrame:
    """Return completed cycles past their grace period, or all of them if ``now`` is None."""
    if now is None:
        return completed(ledger)
    elapsed_seconds = seconds_between(col("completed_at"), now)
    return completed(ledger).filter(elapsed_seconds >= grace_period.total_seconds())


def count_rows_per_cycle(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("cycle_id").agg(count("*").alias(output_col))


def _is_after_close() -> Column:
    received_at = col("received_at")
    completed_at = col("completed_at")
    return (received_at > completed_at) | (
        (received_at == completed_at) & (col("seq") > col("closing_seq"))
    )


def _tier_count_aggregates(condition: Column) -> list[Column]:
    return [
        count_if(condition & (col("tier") == tier)).alias(name)
        for tier, name in enumerate(AUDIT_COUNT_COLUMNS)
    ]
