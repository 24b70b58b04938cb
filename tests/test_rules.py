"""Test grid business rules against hand-computed boundary cases."""

import pytest

from gridflow.operators import (
    customers,
    dashboard,
    districts,
    fleet,
    forecasts,
    hierarchy,
    news,
    quality,
    risk,
    weather,
)
from gridflow.operators.consumption import aggregate_latest_valid_readings, load_totals
from gridflow.operators.readings import (
    get_billable_readings,
    failed_checks,
    with_validation_flags,
)
from tests.builders import (
    at,
    make_bulletin,
    district,
    make_forecast,
    make_input_df,
    make_observation,
    make_reading,
    collect_records,
    report,
    values,
)


def collect_column_by_seq(df, column):
    return [row[column] for row in collect_records(df, "seq")]


def test_reading_validation_rules(spark):
    cases = [
        (170.0, 4.0, 0.2, []),
        (250.0, 4.0, 0.2, []),
        (169.99, 4.0, 0.2, ["invalid_voltage"]),
        (250.01, 4.0, 0.2, ["invalid_voltage"]),
        (200.0, 200.0, 10.0, []),
        (200.0, 200.01, 10.0, ["invalid_current"]),
        (200.0, 200.0, 10.01, ["invalid_energy"]),
        (200.0, 4.0, -0.01, ["invalid_energy"]),
        (200.0, 0.0, 0.5, []),
        (200.0, 0.0, 0.51, ["inconsistent_energy"]),
        (
            None,
            4.0,
            0.2,
            ["missing_required_field", "invalid_voltage", "inconsistent_energy"],
        ),
    ]
    rows = [
        make_reading(voltage=v, current=i, energy_consumption=e) for v, i, e, _ in cases
    ]

    validated_df = with_validation_flags(
        make_input_df(spark, "meter_readings", [*rows, make_reading(level=None)])
    )

    assert collect_column_by_seq(
        validated_df.withColumn("failed", failed_checks()), "failed"
    ) == [c[3] for c in cases]
    assert values(
        load_totals(validated_df), "total_meters", "invalid_record_count"
    ) == [(10, 6)]


def test_invalid_correction_does_not_overwrite_valid_reading(spark):
    rows = [
        make_reading(energy_consumption=0.1),
        make_reading(energy_consumption=0.3, received_at=at(1)),
        make_reading(energy_consumption=0.4, voltage=400.0, received_at=at(2)),
    ]

    totals_df = aggregate_latest_valid_readings(
        with_validation_flags(make_input_df(spark, "meter_readings", rows * 2))
    )

    assert values(totals_df, "total_meters", "total_energy_consumption") == [(1, 0.3)]


@pytest.mark.parametrize(
    ("drops", "overloads", "energy", "monitored", "rolled_up"),
    [
        (2, 2, 55.0, "normal", "normal"),
        (3, 0, 20.0, "voltage_risk", "voltage_risk"),
        (0, 3, 20.0, "overload_risk", "overload_risk"),
        (3, 3, 20.0, "voltage_risk", "overload_risk"),
        (3, 3, 55.00001, "voltage_risk", "saturation_risk"),
    ],
)
def test_monitoring_and_rollup_status_rules(
    spark, drops, overloads, energy, monitored, rolled_up
):
    row = report(
        voltage_drop_count=drops,
        overload_count=overloads,
        total_energy_consumption=energy,
    )
    reports_df = make_input_df(spark, "distributor_reports", [row])
    registry_df = make_input_df(spark, "district_registry", [district("North")])

    assert reports_df.select(risk.district_status()).first()[0] == monitored
    assert (
        hierarchy.roll_up_to_concentrators(reports_df, registry_df)
        .first()
        .district_status
        == rolled_up
    )


def test_avg_voltage_is_meter_weighted_in_rollup_and_unweighted_in_dashboard(spark):
    rows = [
        report(distributor_id="D1", district=None, avg_voltage=220.0, total_meters=1),
        report(distributor_id="D2", avg_voltage=230.0, total_meters=3),
        report(distributor_id="D3", avg_voltage=None, total_meters=50),
    ]
    reports_df = make_input_df(spark, "distributor_reports", rows)

    rollup_df = hierarchy.roll_up_to_concentrators(
        reports_df, make_input_df(spark, "district_registry", [])
    )
    kpis_df = dashboard.compute_cycle_kpis(
        reports_df, make_input_df(spark, "cycle_ledger", [])
    )

    assert values(rollup_df, "avg_voltage", "total_meters", "district") == [
        (227.5, 54, None)
    ]
    assert values(kpis_df, "avg_voltage", "cycle_status") == [(225.0, "unknown")]


def test_quality_grades_and_low_score_alert(spark):
    rows = [
        make_reading(
            cycle_id=invalid_count,
            meter_id=f"M{n}",
            voltage=260.0 if n < invalid_count else 200.0,
        )
        for invalid_count in (0, 2, 5, 10, 11)
        for n in range(100)
    ]

    counts_df = quality.compute_exact_cycle_counts(
        with_validation_flags(make_input_df(spark, "meter_readings", rows))
    )
    graded_df = quality.with_quality_grade(counts_df, expected_districts=1)

    grades = [grade for _, grade in values(graded_df, "cycle_id", "quality_status")]
    assert grades == ["excellent", "excellent", "good", "acceptable", "poor"]
    assert values(
        quality.build_quality_alerts(graded_df), "alert_type", "cycle_id"
    ) == [
        *(("invalid_voltage", cycle) for cycle in (2, 5, 10, 11)),
        *(("low_quality_score", cycle) for cycle in (10, 11)),
    ]


def test_coverage_is_not_clamped_and_null_meter_id_counts_as_duplicate(spark):
    rows = [make_reading(meter_id=meter) for meter in ("a", "a", "b", None)]

    counts_df = quality.compute_exact_cycle_counts(
        with_validation_flags(make_input_df(spark, "meter_readings", rows))
    )
    result_df = quality.quality_report(
        counts_df, expected_districts=0, expected_meters=1
    )

    columns = ("duplicate_count", "missing_districts_count", "meter_coverage_rate")
    assert values(result_df, *columns) == [(2, -1, 200.0)]


def test_detects_reporting_gaps_of_any_length(spark):
    cycles_by_meter = {"a": [1, 2, 2, 5, 1023, 1024, 9000], "b": [1025]}
    rows = [
        make_reading(meter_id=m, cycle_id=c)
        for m, cycles in cycles_by_meter.items()
        for c in cycles
    ]

    gaps_df = fleet.find_reporting_gaps(make_input_df(spark, "meter_readings", rows))

    columns = ("meter_id", "first_missing_cycle", "last_missing_cycle", "still_silent")
    assert values(gaps_df, *columns) == [
        ("a", 3, 4, False),
        ("a", 6, 1022, False),
        ("a", 1025, 8999, False),
        ("b", 1026, 9000, True),
    ]


def test_small_districts_are_pooled_and_small_pools_are_suppressed(spark):
    meter_counts = {
        (1, "large"): 50,
        (1, "small"): 49,
        (1, None): 1,
        (2, "large"): 50,
        (2, "small"): 49,
    }
    rows = [
        make_reading(cycle_id=cycle, district=name, meter_id=f"{name}-{n}")
        for (cycle, name), meter_count in meter_counts.items()
        for n in range(meter_count)
    ]

    export_df = customers.anonymous_load(
        get_billable_readings(make_input_df(spark, "meter_readings", rows * 2))
    )

    assert values(export_df, "cycle_id", "scope", "district", "meter_count") == [
        (1, "district", "large", 50),
        (1, "pooled", None, 50),
        (2, "district", "large", 50),
    ]


def test_lowest_load_window_can_span_midnight(spark):
    rows = [
        report(
            cycle_id=hour,
            timestamp=f"2025-05-19T{hour:02d}:30:00",
            total_energy_consumption=1.0 if hour in (23, 0, 1) else 9.0,
        )
        for hour in range(24)
    ]

    lowest_load_df = districts.find_lowest_load_windows(
        make_input_df(spark, "district_reports", rows)
    )

    columns = ("start_hour", "window_mean_energy", "overall_mean_energy")
    assert values(lowest_load_df, *columns) == [(23, 1, 8)]


def test_weather_thresholds_are_exclusive_for_conditions_and_inclusive_for_risks(spark):
    rows = [
        make_observation(
            temperature=10.0, humidity=70.0, cloudiness=75.0, wind_speed=35.0
        ),
        make_observation(
            temperature=33.0, humidity=71.0, cloudiness=76.0, wind_speed=36.0
        ),
        make_observation(**dict.fromkeys(weather.MEASURES)),
    ]

    result_df = weather.classify_weather(
        make_input_df(spark, "weather_observations", rows)
    )

    assert collect_column_by_seq(result_df, "weather_condition") == [
        "partly_cloudy",
        "cloudy",
        "partly_cloudy",
    ]
    assert collect_column_by_seq(result_df, "heating_risk") == [True, False, False]
    assert collect_column_by_seq(result_df, "wind_risk") == [True, True, False]


def test_risk_scores_for_known_and_unknown_labels(spark):
    labels = [
        ("incident", "high"),
        ("maintenance", "medium"),
        ("tariff", "HIGH"),
        (None, None),
    ]
    rows = [
        make_bulletin(category=category, severity=severity)
        for category, severity in labels
    ]

    scored_df = news.with_risk_score(
        news.fill_missing_labels(make_input_df(spark, "news_bulletins", rows))
    )

    assert collect_column_by_seq(scored_df, "risk_score") == [0.95, 0.525, 0.15, 0.12]


def test_news_joins_to_highest_cycle_regardless_of_arrival_order(spark):
    reports = [
        report(district="steady", cycle_id=2, avg_voltage=210.0),
        report(district="steady", cycle_id=1, avg_voltage=100.0, received_at=at(60)),
        report(district="sagging", avg_voltage=209.9),
        report(district="one drop", voltage_drop_count=1),
    ]
    bulletins = [
        make_bulletin(district=name)
        for name in ("steady", "sagging", "one drop", "elsewhere")
    ]

    joined_df = news.with_latest_state(
        make_input_df(spark, "news_bulletins", bulletins),
        make_input_df(spark, "district_reports", reports),
    )

    assert collect_column_by_seq(joined_df, "correlated_with_physical_anomaly") == [
        False,
        True,
        True,
        False,
    ]
    assert collect_column_by_seq(joined_df, "latest_district_status") == [
        "normal"
    ] * 3 + ["unknown"]


def test_forecast_errors_for_zero_negative_and_borderline_loads(spark):
    cases = [(100.0, 90.0), (0.0, 5.0), (-10.0, None), (1.0, 0.85), (1.0, 0.8499)]
    reports = [
        report(cycle_id=n, total_energy_consumption=actual)
        for n, (actual, _) in enumerate(cases)
    ]
    forecast_log = [
        make_forecast(predicted_cycle_id=n, predicted_consumption=predicted)
        for n, (_, predicted) in enumerate(cases)
    ]

    errors_df = forecasts.compute_forecast_errors(
        make_input_df(spark, "district_reports", reports),
        make_input_df(spark, "forecast_log", forecast_log),
    )

    assert collect_column_by_seq(errors_df, "percentage_error") == pytest.approx(
        [10, 0, -100, 15, 15.01]
    )
    assert values(forecasts.filter_large_errors(errors_df), "cycle_id") == [(4,)]
