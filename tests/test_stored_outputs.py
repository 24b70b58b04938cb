"""Tests for the warehouse tables written by batch jobs, including on reruns."""

from gridflow.plans.consumption import clean_district_consumption
from gridflow.plans.dashboard import dashboard_refresh_job
from gridflow.plans.quality import quality_alerts
from gridflow.plans.storage import (
    district_table_upsert,
    late_reading_merge,
    reading_archive,
)
from gridflow.stores.districts import DISTRICT_ALERTS, DISTRICT_LOAD
from tests.builders import (
    at,
    make_reading,
    collect_records,
    report,
    values,
    write_tables,
)


def test_late_reading_merge_raises_and_retracts_alerts_idempotently(
    spark, tmp_path, warehouse
):
    def make_late_reading(**fields):
        return make_reading(
            timestamp=at().isoformat(), received_at=at(15, 0.001), **fields
        )

    rows = [
        make_reading(district="calmed", status="overload"),
        *(make_late_reading(district="calmed") for _ in range(49)),
        make_reading(
            district="worsened", timestamp=at().isoformat(), received_at=at(15)
        ),
        make_late_reading(district="worsened", status="voltage_drop"),
        make_reading(
            district="untouched",
            status="overload",
            timestamp="n/a",
            received_at=at(999),
        ),
        make_late_reading(district="new"),
    ]
    data_dir = write_tables(tmp_path / "data", meter_readings=rows)

    late_reading_merge(spark, data_dir, warehouse.root)
    first_run_records = collect_records(
        warehouse.keyed(DISTRICT_LOAD).read(), "district"
    )
    revised_df = late_reading_merge(spark, data_dir, warehouse.root)

    assert values(
        revised_df, "district", "total_meters", "status_before", "status_after"
    ) == [
        ("calmed", 50, "overload_risk", "normal"),
        ("new", 1, None, "normal"),
        ("worsened", 2, "normal", "voltage_risk"),
    ]
    alerts = values(warehouse.keyed(DISTRICT_ALERTS).read(), "district", "alert_type")
    assert alerts == [("untouched", "overload_risk"), ("worsened", "voltage_risk")]
    assert (
        collect_records(warehouse.keyed(DISTRICT_LOAD).read(), "district")
        == first_run_records
    )


def test_archive_deduplicates_overlapping_loads(spark, tmp_path, warehouse):
    rows = [
        make_reading(),
        make_reading(),
        make_reading(cycle_id=None, energy_consumption=None),
        make_reading(),
    ]
    for index, batch in enumerate([rows[:3], rows[1:] * 2, rows]):
        data_dir = write_tables(tmp_path / str(index), meter_readings=batch)
        manifest_df = reading_archive(spark, data_dir, warehouse.root)

    assert values(manifest_df, "cycle_id", "stored_rows") == [(None, 1), (1, 3)]


def test_correction_replaces_all_values_regardless_of_arrival_order(
    spark, tmp_path, warehouse
):
    original = report()
    correction = report(avg_voltage=None)
    for index, batch in enumerate([[correction, report(district=None)], [original]]):
        data_dir = write_tables(tmp_path / str(index), district_reports=batch)
        result_df = district_table_upsert(spark, data_dir, warehouse.root)

    assert values(result_df, "seq", "avg_voltage") == [(correction["seq"], None)]


def test_reauditing_a_cycle_replaces_its_quality_alerts(spark, tmp_path, warehouse):
    batches = [
        [
            make_reading(voltage=260.0),
            make_reading(cycle_id=2),
            make_reading(cycle_id=2),
        ],
        [make_reading()],
    ]
    for index, rows in enumerate(batches):
        data_dir = write_tables(tmp_path / str(index), meter_readings=rows)
        alerts_df = quality_alerts(spark, data_dir, warehouse.root, districts=1)

    assert values(alerts_df, "cycle_id", "alert_type") == [(2, "duplicates")]


def test_invalid_readings_are_quarantined_with_their_failed_checks(
    spark, tmp_path, warehouse
):
    rows = [
        make_reading(),
        make_reading(meter_id=None, voltage=260.0),
        make_reading(level="selftest", voltage=0.0),
    ]
    data_dir = write_tables(tmp_path / "data", meter_readings=rows)

    clean_district_consumption(spark, data_dir, warehouse.root)

    assert values(warehouse.published("invalid_readings"), "seq", "failed_checks") == [
        (rows[1]["seq"], ["missing_required_field", "invalid_voltage"])
    ]


def test_dashboard_applies_filters_but_shows_alerts_for_all_districts(
    spark, tmp_path, warehouse
):
    rows = [
        report(
            cycle_id=cycle,
            district=name,
            overload_count=overloads,
            received_at=at(15 * cycle),
        )
        for cycle in (1, 2)
        for name, overloads in (("North", 0), ("South", 9))
    ]
    data_dir = write_tables(tmp_path / "data", district_reports=rows)

    def read_dashboard_table(name, *columns):
        return values(warehouse.published(f"dashboard/{name}"), *columns)

    dashboard_refresh_job(spark, data_dir, warehouse.root)
    assert read_dashboard_table("kpis", "cycle_id", "total_energy", "risk_count") == [
        (2, 40.0, 1)
    ]

    dashboard_refresh_job(spark, data_dir, warehouse.root, cycle=1, districts=["North"])
    assert read_dashboard_table("snapshot", "cycle_id", "district", "cycle_status") == [
        (1, "North", "unknown")
    ]
    assert read_dashboard_table("kpis", "cycle_id", "total_energy", "risk_count") == [
        (1, 20.0, 0)
    ]
    assert read_dashboard_table("zones", "district_count", "energy_share_percent") == [
        (1, 100.0)
    ]
    assert read_dashboard_table("alerts", "cycle_id", "summary") == [
        (1, "South | overload_risk | Consumption=20.00 kWh | Voltage=220.00 V")
    ]
    assert read_dashboard_table("voltage_history", "district", "cycle_ids") == [
        ("North", [1, 2])
    ]
    assert read_dashboard_table("heatmap", "district", "time_label") == [
        ("North", "12:15"),
        ("North", "12:30"),
    ]
