"""District history: deduplicated reports, latest state per district and patterns over time.

All functions except ``get_latest_district_reports`` expect one row per cycle and district. Each
district then has at most 96 rows a day regardless of its size, so grouping or ordering by district
alone cannot overload a task through data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
)

from gridflow.functions.clock import hour_of_day, sent_at
from gridflow.functions.exact import exact_ratio, exact_sum
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import scalar_aggregate
from gridflow.operators.ordering import ARRIVAL_ORDER, newest_per_key
from gridflow.operators.risk import (
    FAULT_SHARE_THRESHOLD,
    NORMAL_STATUS,
    VOLTAGE_THRESHOLDS,
    district_status,
    build_risk_alerts,
)
from gridflow.operators.temporal import with_run_id

_STATE_METRICS = [
    "total_energy_consumption",
    "avg_voltage",
    "total_meters",
    "overload_count",
    "voltage_drop_count",
]


def get_latest_district_reports(reports: DataFrame) -> DataFrame:
    """Keep the latest report per cycle and district to apply corrections and deduplicate replays."""
    return newest_per_key(filter_not_null(reports, *DISTRICT_KEY), DISTRICT_KEY)


def max_reported_cycle(reports: DataFrame) -> Column:
    """Return the maximum ``cycle_id`` reported by any district, as a scalar column."""
    return scalar_aggregate(filter_not_null(reports, *DISTRICT_KEY), F.max("cycle_id"))


def latest_states(
    reports: DataFrame,
    low_voltage: float = VOLTAGE_THRESHOLDS[0],
    fault_share: float = FAULT_SHARE_THRESHOLD,
) -> DataFrame:
    """Return each district's latest report for its most recent cycle, filling null metrics with 0.

    A district is ``anomalous`` if it has low voltage, has any voltage drops or is at risk.
    """
    latest = newest_per_key(
        filter_not_null(reports, *DISTRICT_KEY),
        ["district"],
        ["cycle_id", *ARRIVAL_ORDER],
    )
    is_anomalous = (
        (col("avg_voltage") < low_voltage)
        | (col("voltage_drop_count") > 0)
        | (col("district_status") != NORMAL_STATUS)
    )
    return (
        latest.select("district", "cycle_id", *_STATE_METRICS)
        .fillna(0, _STATE_METRICS)
        .withColumn("district_status", district_status(fault_share))
        .withColumn("anomalous", is_anomalous)
    )


def merge_alert_episodes(districts: DataFrame) -> DataFrame:
    """Merge a district's alerts of the same type in consecutive cycles into one row."""
    last_reported_cycle = F.max("cycle_id").over(Window.partitionBy("district"))
    alerts = build_risk_alerts(districts.withColumn("last_heard", last_reported_cycle))
    return (
        with_run_id(alerts, ["district", "alert_type"])
        .fillna(0, ["voltage_drop_count", "overload_count"])
        .groupBy("district", "alert_type", "run")
        .agg(
            F.min("cycle_id").alias("first_cycle"),
            F.max("cycle_id").alias("last_cycle"),
            count("*").alias("cycle_count"),
            F.min("avg_voltage").alias("min_voltage"),
            F.sum("voltage_drop_count").alias("voltage_drop_count"),
            F.sum("overload_count").alias("overload_count"),
            bool_or(col("cycle_id") == col("last_heard")).alias("ongoing"),
        )
        .select(
            "district",
            "first_cycle",
            "last_cycle",
            "alert_type",
            "cycle_count",
            "min_voltage",
            "voltage_drop_count",
            "overload_count",
            "ongoing",
        )
    )


def find_lowest_load_windows(districts: DataFrame, window_hours: int = 3) -> DataFrame:
    """Find each district's time-of-day window of ``window_hours`` hours with the lowest mean load.

    Windows wrap past midnight and require a report in every hour. The earliest start breaks ties.
    """
    hourly_totals = (
        filter_not_null(districts, "total_energy_consumption")
        .groupBy("district", hour_of_day(sent_at()).alias("hour"))
        .agg(
            exact_sum(col("total_energy_consumption")).alias("energy"),
            count("*").alias("report_count"),
        )
    )
    start_hours = array(
        *(pmod(col("hour") - offset, lit(24)) for offset in range(window_hours))
    )
    window_totals = (
        hourly_totals.withColumn("start_hour", explode(start_hours))
        .filter(col("start_hour").isNotNull())
        .repartition("district")
        .groupBy("district", "start_hour")
        .agg(
            exact_sum(col("energy")).alias("energy"),
            F.sum("report_count").alias("report_count"),
            count("*").alias("hours_covered"),
        )
        .withColumn(
            "window_mean_energy", exact_ratio(col("energy"), col("report_count"))
        )
    )
    lowest_load_window = min_by(
        struct("start_hour", "report_count", "window_mean_energy"),
        when(
            col("hours_covered") == window_hours,
            struct("window_mean_energy", "start_hour"),
        ),
    )
    # Every report falls in the same number of windows, so the pooled mean equals the district mean.
    overall_mean = F.sum("energy") / F.sum("report_count")
    return (
        window_totals.groupBy("district")
        .agg(
            lowest_load_window.alias("quietest"),
            overall_mean.alias("overall_mean_energy"),
        )
        .filter(col("quietest").isNotNull())
        .select("district", "quietest.*", "overall_mean_energy")
    )


def collect_series(*columns: str) -> Column:
    """Return an aggregate that collects ``columns`` into an array of structs sorted by cycle."""
    return sort_array(collect_list(struct("cycle_id", *columns)))
