"""Tests for closing cycles and purging their readings."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridflow.operators.fleet import Fleet
from gridflow.plans.storage import newly_completed_cycles, raw_reading_purge
from gridflow.schemas import CONCENTRATOR_TOPIC, DISTRIBUTOR_TOPIC, METER_TOPIC
from gridflow.sources.files import Folder
from gridflow.stores.ledger import CycleLedger
from gridflow.stores.raw import LANDING_TABLES, RETAINED_READINGS
from gridflow.streaming.ingestion import MeterReports
from gridflow.streaming.landing import CycleCloser
from gridflow.streaming.runner import supervise_queries
from tests.builders import (
    FileStreamSource,
    at,
    district,
    make_input_df,
    message,
    make_reading,
    report,
    values,
    write_tables,
)

AUDIT_COLUMNS = (
    "completed_at",
    "district_aggregation_count",
    "distributor_aggregation_count",
    "meter_count_before_delete",
    "late_meter_count",
)
DELETION_COLUMNS = ("raw_meter_deleted", "deleted_meter_documents")


def entry(cycle_id, status="completed", completed_at=None):
    return {
        "cycle_id": cycle_id,
        "status": status,
        "completed_at": completed_at,
        "raw_meter_deleted": False,
    }


def meter(second, **fields):
    return message(METER_TOPIC, make_reading(received_at=at(0, second), **fields))


def concentrator(second, concentrator_id):
    return message(
        CONCENTRATOR_TOPIC,
        report(received_at=at(0, second), concentrator_id=concentrator_id),
    )


def closing(warehouse, num_concentrators, **settings):
    return CycleCloser(
        warehouse, MeterReports(Fleet(num_concentrators), names=()), **settings
    )


def test_cycle_closes_once_and_is_purged_after_grace_period(spark, tmp_path, warehouse):
    source = FileStreamSource(spark, tmp_path, "broker_messages")
    ledger = CycleLedger(warehouse)
    readings = warehouse.log(LANDING_TABLES[METER_TOPIC])

    def process_batch(*messages):
        supervise_queries(closing(warehouse, 2).start(source.deliver(messages)))

    distributor_message = message(DISTRIBUTOR_TOPIC, report())
    process_batch(
        meter(0),
        distributor_message,
        *(concentrator(1, name) for name in ("C1", "C1", None))
    )
    assert values(ledger.read(), "cycle_id") == []

    process_batch(
        meter(5),
        concentrator(5, "C2"),
        meter(5),
        concentrator(6, "C3"),
        meter(14, cycle_id=2),
    )
    assert values(ledger.read(), *AUDIT_COLUMNS, *DELETION_COLUMNS) == [
        (at(0, 5), 4, 1, 2, 1, False, None)
    ]
    assert readings.read().count() == 4

    process_batch(meter(15, cycle_id=2))
    assert values(ledger.read(), *DELETION_COLUMNS) == [(True, 3)]

    process_batch(meter(9000), concentrator(9000, "C4"))
    assert values(ledger.read(), *AUDIT_COLUMNS, *DELETION_COLUMNS) == [
        (at(0, 5), 4, 1, 2, 2, True, 4)
    ]
    assert values(readings.read(), "cycle_id") == [(2,), (2,)]
    assert not Path(warehouse.root, METER_TOPIC, "block=1").exists()
    assert warehouse.log(LANDING_TABLES[CONCENTRATOR_TOPIC]).read().count() == 6


def test_purge_can_be_disabled(spark, tmp_path, warehouse):
    messages = FileStreamSource(spark, tmp_path, "broker_messages").deliver(
        [meter(0), concentrator(1, "C1")]
    )

    supervise_queries(
        closing(warehouse, 1, purge=False, grace=timedelta(0)).start(messages)
    )

    assert values(CycleLedger(warehouse).read(), "status", *DELETION_COLUMNS) == [
        ("completed", False, None)
    ]
    assert warehouse.log(LANDING_TABLES[METER_TOPIC]).read().count() == 1


def test_cycle_without_readings_is_marked_purged(spark, tmp_path, warehouse):
    messages = FileStreamSource(spark, tmp_path, "broker_messages").deliver(
        [concentrator(1, "C1")]
    )

    supervise_queries(closing(warehouse, 1, grace=timedelta(0)).start(messages))

    assert values(CycleLedger(warehouse).read(), *AUDIT_COLUMNS, *DELETION_COLUMNS) == [
        (at(0, 1), 1, 0, 0, 0, True, 0)
    ]


def test_interrupted_purge_resumes_without_double_counting(
    spark, warehouse, monkeypatch
):
    def crash(*_):
        raise ConnectionError

    ledger = CycleLedger(
        warehouse, opening=make_input_df(spark, "cycle_ledger", [entry(1)])
    )
    readings = warehouse.log(RETAINED_READINGS)
    readings.append(
        make_input_df(
            spark,
            "meter_readings",
            [make_reading(), make_reading(), make_reading(cycle_id=2)],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "remove", crash)
        ledger.purge(readings, now=None)

    ledger.purge(readings, now=None)

    assert values(ledger.read(), *DELETION_COLUMNS) == [(True, 2)]
    assert values(readings.read(), "cycle_id") == [(2,)]


def test_purge_is_idempotent_and_only_deletes_cycles_past_grace_period(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data",
        meter_readings=[
            make_reading(cycle_id=c, received_at=at(0, 10))
            for c in (None, 1, 1, 2, 3, 4, 5)
        ],
        cycle_ledger=[
            entry(1, completed_at=at()),
            entry(2, completed_at=at(0, 0.001)),
            entry(3),
            entry(4, "processing", at(-60)),
        ],
    )
    expected_retained = [(cycle, False, 0, 1) for cycle in (2, 3, 4, 5)]

    for _ in range(2):
        audit = raw_reading_purge(spark, data_dir, warehouse.root)
        columns = ("cycle_id", "due", "deleted_meter_documents", "rows_after")
        assert values(audit, *columns) == [
            (None, False, 0, 1),
            (1, True, 2, 0),
            *expected_retained,
        ]


def test_catch_up_job_closes_each_cycle_once(spark, tmp_path, warehouse):
    senders_by_cycle = {1: ("C1", "C2"), 2: ("C1", "C2", "C2"), 3: ("C1", "C1", None)}
    data_dir = write_tables(
        tmp_path / "data",
        district_registry=[district("North"), district("South")],
        district_reports=[
            report(cycle_id=c, concentrator_id=s)
            for c in senders_by_cycle
            for s in senders_by_cycle[c]
        ],
        cycle_ledger=[entry(1), entry(2, "processing")],
    )

    first_run = newly_completed_cycles(spark, data_dir, warehouse.root)
    second_run = newly_completed_cycles(spark, data_dir, warehouse.root)

    assert values(first_run, "cycle_id", "district_aggregation_count") == [(2, 3)]
    assert second_run.count() == 0
    stored_rows = values(
        CycleLedger(warehouse).read(), "cycle_id", "status", "raw_meter_deleted"
    )
    assert stored_rows == [(1, "completed", False), (2, "completed", False)]


def test_ledger_is_consistent_with_files_from_previous_run(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        meter_readings=[
            make_reading(cycle_id=cycle, received_at=at(1)) for cycle in (1, 1, 2)
        ],
        cycle_ledger=[entry(1, completed_at=at())],
    )

    def run_purge():
        audit = raw_reading_purge(spark, data_dir, warehouse.root).filter(
            "cycle_id = 1"
        )
        files = Path(warehouse.root, RETAINED_READINGS.name, "block=1").rglob(
            "*.parquet"
        )
        assert audit.first().rows_after == sum(
            pq.read_metadata(file).num_rows for file in files
        )
        return values(
            CycleLedger(warehouse).read(), *DELETION_COLUMNS, "hidden_meter_documents"
        )

    raw_reading_purge(spark, data_dir, warehouse.root, purge=False)
    assert run_purge() == [(False, 0, 2)]
    assert values(warehouse.log(RETAINED_READINGS).read(), "cycle_id") == [(2,)]

    for folder in warehouse.loads(RETAINED_READINGS.name).expired_folders():
        shutil.rmtree(folder)
    assert run_purge() == [(True, 2, 0)]


def test_fleet_size_is_required_without_registry(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "data", district_reports=[report()])

    with pytest.raises(FileNotFoundError, match="give the setting 'districts'"):
        newly_completed_cycles(spark, data_dir, warehouse.root)

    assert (
        newly_completed_cycles(spark, data_dir, warehouse.root, districts=2).count()
        == 0
    )
