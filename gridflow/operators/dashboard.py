"""Control room dashboard reports. Inputs have one row per cycle and district."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    explode,
    format_string,
    lit,
    when,
)

from gridflow.functions.clock import hour_of_day, format_hour_minute
from gridflow.functions.exact import exact_sum, percent, format_two_decimals
from gridflow.functions.text import format_summary_line
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.districts import max_reported_cycle, collect_series
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join
from gridflow.operators.ordering import get_latest_rows, with_position
from gridflow.operators.risk import (
    FAULT_SHARE_THRESHOLD,
    NORMAL_STATUS,
    district_status,
    build_risk_alerts,
)

HEATMAP_ROWS = 100
ALERT_FEED_LENGTH = 300

_ENERGY = "total_energy_consumption"


def filter_districts(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Filter to the named districts, or return all rows if ``names`` is None."""
    return df if names is None else df.filter(col("district").isin(list(names)))


def with_cycle_status(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``cycle_status`` from the ledger, defaulting to 'unknown' for unmatched cycles."""
    statuses = ledger.select("cycle_id", col("status").alias("cycle_status"))
    return lookup_join(df, statuses, ["cycle_id"]).fillna({"cycle_status": "unknown"})


def rank_districts(
    districts: DataFrame, metric_col: str = _ENERGY, partition_col: str = "cycle_id"
) -> DataFrame:
    """Add ``position``, ranking by ``metric_col`` descending with nulls last, then by district."""
    return with_position(
        districts, [desc_nulls_last(metric_col), "district"], [partition_col]
    )


def compute_cycle_kpis(
    districts: DataFrame, ledger: DataFrame, fault_share: float = FAULT_SHARE_THRESHOLD
) -> DataFrame:
    """Compute each cycle's energy, meters, unweighted mean voltage, at-risk count and status."""
    kpis = districts.groupBy("cycle_id").agg(
        *_load_aggregates(),
        count_if(district_status(fault_share) != NORMAL_STATUS).alias("risk_count"),
    )
    return with_cycle_status(kpis.withColumnRenamed(_ENERGY, "total_energy"), ledger)


def compute_zone_shares(districts: DataFrame) -> DataFrame:
    """Aggregate load by cycle and zone type, with each zone's percentage of the cycle's energy."""
    grouped_by_zone = filter_not_null(districts, "zone_type").groupBy(
        "cycle_id", "zone_type"
    )
    cycle_energy = F.round(F.sum(_ENERGY).over(Window.partitionBy("cycle_id")), 10)
    share = percent(col(_ENERGY), cycle_energy)
    return grouped_by_zone.agg(*_load_aggregates()).withColumn(
        "energy_share_percent", share
    )


def build_minute_heatmap(districts: DataFrame, limit: int = HEATMAP_ROWS) -> DataFrame:
    """Sum energy by district and minute over the latest ``limit`` rows, with 0 in empty cells."""
    latest = get_latest_rows(districts, limit).withColumn(
        "minute", format_hour_minute(col("received_at"))
    )
    cell_energy = when(col("minute") == col("time_label"), col(_ENERGY))
    return (
        latest.withColumn("minutes", collect_set("minute").over(Window.partitionBy()))
        .withColumn("time_label", explode("minutes"))
        .groupBy("district", "time_label")
        .agg(coalesce(F.sum(cell_energy), lit(0.0)).alias(_ENERGY))
    )


def pivot_heatmap(
    df: DataFrame, label: Column, labels: Sequence[str | int]
) -> DataFrame:
    """Pivot energy into one row per district and one column per label, with 0 in empty cells."""
    labelled = df.withColumn("label", label)
    return (
        labelled.groupBy("district")
        .pivot("label", list(labels))
        .sum(_ENERGY)
        .fillna(0.0)
    )


def build_hourly_heatmap(districts: DataFrame) -> DataFrame:
    """Pivot each district's energy by UTC hour of arrival into columns ``h00`` to ``h23``."""
    pivoted = pivot_heatmap(districts, hour_of_day(col("received_at")), range(24))
    return pivoted.toDF("district", *(f"h{hour:02d}" for hour in range(24)))


def collect_voltage_series(districts: DataFrame) -> DataFrame:
    """Collect each district's cycle IDs and non-null mean voltages as arrays in cycle order."""
    points = collect_series("avg_voltage")
    return (
        filter_not_null(districts, "avg_voltage")
        .groupBy("district")
        .agg(
            points["cycle_id"].alias("cycle_ids"),
            points["avg_voltage"].alias("voltages"),
            count("*").alias("point_count"),
            F.min("avg_voltage").alias("min_voltage"),
            F.max("avg_voltage").alias("max_voltage"),
        )
    )


def build_alert_summaries(
    districts: DataFrame, fault_share: float = FAULT_SHARE_THRESHOLD
) -> DataFrame:
    """Return at-risk rows with a one-line ``summary`` that formats null metrics as 0."""

    def format_metric(label: str, col_name: str, unit: str) -> Column:
        value = format_two_decimals(coalesce(col_name, lit(0.0)))
        return format_string(f"{label}=%s {unit}", value)

    summary = format_summary_line(
        col("district"),
        col("alert_type"),
        format_metric("Consumption", _ENERGY, "kWh"),
        format_metric("Voltage", "avg_voltage", "V"),
    )
    return build_risk_alerts(districts, fault_share).withColumn("summary", summary)


def build_alert_feed(districts: DataFrame, limit: int = ALERT_FEED_LENGTH) -> DataFrame:
    """Return the latest ``limit`` alerts with their summaries and a 1-based ``position``."""
    return build_alert_summaries(get_latest_rows(build_risk_alerts(districts), limit))


def get_filter_options(reports: DataFrame) -> DataFrame:
    """Return sorted filter options, defaulting to the latest cycle and all of its districts."""
    keyed_reports = filter_not_null(reports, *DISTRICT_KEY)

    def build_options(selector: str, col_name: str) -> DataFrame:
        is_default = F.max("cycle_id") == max_reported_cycle(reports)
        options = keyed_reports.groupBy(col(col_name).alias("choice")).agg(
            is_default.alias("is_default")
        )
        return with_position(options, ["choice"]).select(
            lit(selector).alias("selector"),
            col("choice").cast("string"),
            "position",
            "is_default",
        )

    return build_options("cycle", "cycle_id").unionByName(
        build_options("district", "district")
    )


def _load_aggregates() -> list[Column]:
    return [
        coalesce(exact_sum(col(_ENERGY)), lit(0.0)).alias(_ENERGY),
        avg("avg_voltage").alias("avg_voltage"),
        coalesce(F.sum("total_meters"), lit(0)).alias("total_meters"),
        count("*").alias("district_count"),
    ]
