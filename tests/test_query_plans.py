"""Tests for shuffles and scans in the physical plans of large jobs."""

import re

import pytest

from gridflow.cli import discover_jobs
from tests.compare import physical_plan

JOBS = discover_jobs()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("meter_message_decode", 0),
        ("reading_quality_flags", 0),
        ("weather_conditions", 0),
        ("district_consumption", 1),
        ("district_alerts", 2),
        ("distributor_rollup", 2),
        ("representation_report", 1),
        ("approx_voltage_quantiles", 1),
        ("forecast_features", 1),
        ("meter_hourly_statement", 2),
        ("alert_episodes", 2),
        ("district_forecast_backtest", 2),
    ],
)
def test_shuffle_count(spark, tiny_data, name, shuffles):
    plan = physical_plan(JOBS[name](spark, tiny_data))

    assert plan.count("Exchange ") == shuffles
    assert "Python" not in plan


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, tiny_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    plan = physical_plan(JOBS["voltage_history"](spark, tiny_data))

    columns = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert set(columns) == {"seq", "received_at", "cycle_id", "district", "avg_voltage"}
    assert "PushedFilters: [IsNotNull(cycle_id), IsNotNull(district)]" in plan


def test_readings_are_partially_deduplicated_before_shuffle(spark, tiny_data):
    plan = physical_plan(JOBS["meter_hourly_statement"](spark, tiny_data))

    assert re.search(r"WindowGroupLimit .* Partial", plan.rpartition("Exchange ")[2])


@pytest.mark.parametrize("name", ["district_alerts", "distributor_rollup"])
def test_raw_readings_are_hash_aggregated_without_sorting(spark, tiny_data, name):
    pre_shuffle_plan = physical_plan(JOBS[name](spark, tiny_data)).rpartition(
        "Exchange "
    )[2]

    assert "HashAggregate" in pre_shuffle_plan
    assert "Sort" not in pre_shuffle_plan
