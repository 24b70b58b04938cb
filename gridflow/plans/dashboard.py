"""Control room dashboard reports built from the district history."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridflow.inputs import district_rows, read_input
from gridflow.operators import dashboard
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.districts import (
    get_latest_district_reports,
    max_reported_cycle,
    latest_states,
)
from gridflow.operators.forecasts import get_latest_forecasts, with_forecast
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD, district_status
from gridflow.schemas import ARRIVAL_FIELDS, LOAD_METRIC_FIELDS
from gridflow.session import reliable_checkpoint, run_concurrently
from gridflow.sources.tables import Warehouse


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cycle: int | None = None,
    districts: Sequence[str] | None = None,
    heatmap_rows: int = dashboard.HEATMAP_ROWS,
    fault_share: float = FAULT_SHARE_THRESHOLD,
) -> DataFrame:
    """Refresh the dashboard tables and return the cycle's snapshot, ranked by consumption.

    Defaults to the latest cycle and all of its districts.
    """
    warehouse = Warehouse(spark, output)
    reports = read_input(spark, data_dir, "district_reports")
    ledger = read_input(spark, data_dir, "cycle_ledger")
    if cycle is None:
        (cycle,) = spark.range(1).select(max_reported_cycle(reports)).first()
    cycle_reports = reliable_checkpoint(
        get_latest_district_reports(reports).filter(col("cycle_id") == cycle)
    )
    selected_reports = dashboard.filter_districts(cycle_reports, districts)
    chart_columns = (
        *DISTRICT_KEY,
        *ARRIVAL_FIELDS,
        "avg_voltage",
        "total_energy_consumption",
    )
    history = get_latest_district_reports(
        dashboard.filter_districts(reports, districts)
    ).select(*chart_columns)
    history = reliable_checkpoint(
        history.join(selected_reports, "district", "left_semi")
    )
    forecast_log = read_input(spark, data_dir, "forecast_log")
    forecasts = get_latest_forecasts(
        forecast_log.filter(col("predicted_cycle_id") == cycle)
    )
    tables = {
        "snapshot": _build_snapshot(selected_reports, ledger, forecasts, fault_share),
        "kpis": dashboard.compute_cycle_kpis(selected_reports, ledger, fault_share),
        "zones": dashboard.compute_zone_shares(selected_reports),
        "alerts": dashboard.build_alert_summaries(cycle_reports, fault_share),
        "voltage_history": dashboard.collect_voltage_series(history),
        "heatmap": dashboard.build_minute_heatmap(history, heatmap_rows),
    }
    write_tasks = (
        partial(warehouse.publish, f"dashboard/{name}", df)
        for name, df in tables.items()
    )
    snapshot, *_ = run_concurrently(spark, *write_tasks)
    return snapshot


def cycle_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and status of each cycle."""
    ledger = read_input(spark, data_dir, "cycle_ledger")
    return dashboard.compute_cycle_kpis(district_rows(spark, data_dir), ledger)


def district_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by energy consumption within each cycle."""
    reports = district_rows(spark, data_dir)
    return dashboard.rank_districts(
        reports.select(*DISTRICT_KEY, "zone_type", "total_energy_consumption")
    )


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cycle's load by zone type, with each zone's share of the total."""
    return dashboard.compute_zone_shares(district_rows(spark, data_dir))


def recent_heatmap(
    spark: SparkSession, data_dir: str, newest: int = dashboard.HEATMAP_ROWS
) -> DataFrame:
    """Build the live heatmap of energy by district and minute from the latest district rows."""
    return dashboard.build_minute_heatmap(district_rows(spark, data_dir), newest)


def hourly_heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a matrix of energy by district and hour of day from the full history."""
    return dashboard.build_hourly_heatmap(district_rows(spark, data_dir))


def voltage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's mean voltage as a series ordered by cycle, for charting."""
    return dashboard.collect_voltage_series(district_rows(spark, data_dir))


def latest_district_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's latest state with its staleness in cycles and an anomaly flag."""
    reports = read_input(spark, data_dir, "district_reports")
    staleness = max_reported_cycle(reports) - col("cycle_id")
    return latest_states(reports).withColumn("cycles_behind", staleness)


def recent_alert_feed(
    spark: SparkSession, data_dir: str, length: int = dashboard.ALERT_FEED_LENGTH
) -> DataFrame:
    """List recent district alerts as one-line summaries, flagging those in the latest cycle."""
    reports = read_input(spark, data_dir, "district_reports")
    return dashboard.build_alert_feed(
        get_latest_district_reports(reports), length
    ).select(
        "position",
        *DISTRICT_KEY,
        "alert_type",
        col("received_at").alias("created_at"),
        (col("cycle_id") == max_reported_cycle(reports)).alias("in_latest_cycle"),
        "summary",
    )


def selector_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cycle and district filter options for reports, with the default selection."""
    return dashboard.get_filter_options(read_input(spark, data_dir, "district_reports"))


def _build_snapshot(
    reports: DataFrame, ledger: DataFrame, forecasts: DataFrame, fault_share: float
) -> DataFrame:
    ranked_reports = dashboard.with_cycle_status(
        dashboard.rank_districts(reports), ledger
    )
    return with_forecast(ranked_reports, forecasts).select(
        "district",
        "cycle_id",
        "position",
        "zone_type",
        "latitude",
        "longitude",
        *LOAD_METRIC_FIELDS,
        district_status(fault_share).alias("district_status"),
        "cycle_status",
        "predicted_consumption",
    )
