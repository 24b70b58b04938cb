"""Tests for the ingestion service across batches, restarts and failures."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridflow.operators.consumption import assessed, load_totals
from gridflow.operators.fleet import Fleet
from gridflow.operators.readings import with_validation_flags
from gridflow.plans.ingestion import quality_stream_job
from gridflow.schemas import METER_TOPIC, NEWS_TOPIC, WEATHER_TOPIC
from gridflow.sources.broker import make_topic_subscriber
from gridflow.sources.files import Folder
from gridflow.sources.messages import decode_readings
from gridflow.sources.tables import Warehouse
from gridflow.stores.districts import (
    CYCLE_PROGRESS,
    DISTRICT_ALERTS,
    DISTRICT_LOAD,
    REPRESENTATION,
)
from gridflow.stores.quality import QUALITY_ALERTS, QUALITY_REPORT
from gridflow.stores.raw import NEWS, WEATHER
from gridflow.streaming.ingestion import (
    MeterReports,
    start_meter_reports,
    start_ingestion_service,
)
from gridflow.streaming.runner import (
    start_flow,
    materialize_before_sink,
    supervise_queries,
)
from tests.builders import (
    FileStreamSource,
    at,
    make_bulletin,
    message,
    make_observation,
    make_reading,
    collect_records,
    values,
)
from tests.compare import query

FLEET = Fleet(districts=2, meters=100)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "broker_messages")


def serve(messages, warehouse):
    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root)
    supervise_queries(
        *start_ingestion_service(
            make_topic_subscriber(messages),
            reopened_warehouse,
            MeterReports(FLEET),
            interval=None,
        )
    )


def test_later_batches_update_totals_retract_alerts_and_complete_cycle(feed, warehouse):
    def read_values(spec, *columns):
        return values(warehouse.keyed(spec).read(), *columns)

    first_batch = [
        make_reading(status="voltage_drop", voltage=180.0),
        make_reading(cycle_id=40, status="overload"),
    ]
    serve(feed.deliver([message(METER_TOPIC, row) for row in first_batch]), warehouse)
    assert read_values(DISTRICT_ALERTS, "cycle_id", "alert_type") == [
        (1, "voltage_risk"),
        (40, "overload_risk"),
    ]
    assert read_values(CYCLE_PROGRESS, "cycle_id", "status") == [
        (1, "processing"),
        (40, "processing"),
    ]
    assert (1, "district_coverage") in read_values(
        QUALITY_ALERTS, "cycle_id", "alert_type"
    )

    late_batch = [
        make_reading(meter_id=f"M{n}", received_at=at(9000), voltage=230.0)
        for n in range(1, 50)
    ]
    late_batch.append(make_reading(meter_id="M99", district="South"))
    serve(feed.deliver([message(METER_TOPIC, row) for row in late_batch]), warehouse)
    assert read_values(
        DISTRICT_LOAD, "cycle_id", "district", "total_meters", "avg_voltage"
    ) == [
        (1, "North", 50, 229.0),
        (1, "South", 1, 200.0),
        (40, "North", 1, 200.0),
    ]
    assert read_values(DISTRICT_ALERTS, "cycle_id", "alert_type") == [
        (40, "overload_risk")
    ]
    assert read_values(CYCLE_PROGRESS, "cycle_id", "status") == [
        (1, "completed"),
        (40, "processing"),
    ]
    assert read_values(QUALITY_REPORT, "total_records", "distinct_meters") == [
        (1, 1),
        (51, 50),
    ]
    assert read_values(QUALITY_ALERTS, "cycle_id", "alert_type") == [
        (1, "duplicates"),
        (40, "district_coverage"),
    ]
    assert read_values(
        REPRESENTATION, "meter_share_percent", "voltage_drop_rate_percent"
    )[-1] == (50, 2)


@pytest.mark.parametrize(
    "failing", [DISTRICT_LOAD, DISTRICT_ALERTS], ids=lambda spec: spec.name
)
def test_crash_between_table_commits_causes_no_data_loss_or_duplicates(
    feed, warehouse, monkeypatch, failing
):
    original_rename = Folder.rename

    def crash_on_commit(folder, *names):
        if folder.path.endswith(failing.name):
            raise ConnectionError("storage went away")
        original_rename(folder, *names)

    messages = feed.deliver([message(METER_TOPIC, make_reading(status="overload"))])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(Folder, "rename", crash_on_commit)
        serve(messages, warehouse)
    serve(messages, warehouse)

    assert values(warehouse.keyed(DISTRICT_LOAD).read(), "total_meters") == [(1,)]
    assert values(warehouse.keyed(DISTRICT_ALERTS).read(), "overload_count") == [(1,)]
    assert values(warehouse.keyed(QUALITY_REPORT).read(), "total_records") == [(1,)]
    assert values(warehouse.keyed(REPRESENTATION).read(), "meter_count") == [(1,)]


def test_replayed_batch_writes_no_data(feed, warehouse):
    rows = {
        METER_TOPIC: make_reading(),
        WEATHER_TOPIC: make_observation(),
        NEWS_TOPIC: make_bulletin(),
    }
    messages = feed.deliver([message(*entry) for entry in rows.items()])
    serve(messages, warehouse)
    files_before = sorted(Path(warehouse.root).rglob("*.parquet"))

    # Spark replays a query's last batch if its commit log entry is missing.
    commits = list(Path(warehouse.root).glob("progress/*/commits/*"))
    for commit in commits:
        commit.unlink()
    serve(messages, warehouse)

    assert commits and all(commit.exists() for commit in commits)
    assert sorted(Path(warehouse.root).rglob("*.parquet")) == files_before
    assert [warehouse.log(spec).read().count() for spec in (WEATHER, NEWS)] == [1, 1]


def test_load_totals_as_stateful_aggregation_is_idempotent_on_replay(feed, warehouse):
    totals = assessed(load_totals(with_validation_flags(decode_readings(feed.stream))))
    table = warehouse.keyed(DISTRICT_LOAD)
    for _ in range(3):
        for commit in sorted(
            Path(warehouse.root).glob("progress/totals/commits/[0-9]*")
        )[-1:]:
            commit.unlink()
            commit.with_name(f".{commit.name}.crc").unlink()
        feed.deliver([message(METER_TOPIC, make_reading())])
        supervise_queries(
            start_flow(
                totals,
                warehouse,
                "totals",
                materialize_before_sink(table.upsert),
                None,
                "update",
            )
        )

    assert values(table.read(), "total_meters") == [(3,)]


def test_failing_query_stops_other_queries(feed, warehouse):
    def failing_sink(batch, load):
        raise ValueError("bad batch")

    messages = feed.deliver([message(NEWS_TOPIC, make_bulletin())])
    interval = timedelta(seconds=1)
    healthy_query = start_flow(
        messages, warehouse, "healthy", lambda batch, load: None, interval
    )

    with pytest.raises(StreamingQueryException, match="bad batch"):
        supervise_queries(
            healthy_query,
            start_flow(messages, warehouse, "failing", failing_sink, interval),
        )
    assert not healthy_query.isActive


def test_rejects_two_queries_writing_to_same_report(feed, warehouse):
    supervise_queries(
        start_meter_reports(feed.stream, warehouse, MeterReports(FLEET, ["quality"]))
    )
    supervise_queries(
        start_meter_reports(feed.stream, warehouse, MeterReports(FLEET, ["districts"]))
    )

    with pytest.raises(ValueError, match="already feeds"):
        start_meter_reports(feed.stream, warehouse, MeterReports(FLEET))


def test_streaming_quality_report_is_exact_except_for_distinct_counts(
    spark, small_data
):
    expected_rows = query(
        small_data, "FROM cycle_quality WHERE origin = 'streamed' ORDER BY cycle_id"
    )
    approx_columns = {
        "distinct_meters",
        "district_count",
        "zone_type_count",
        "meter_coverage_rate",
    }
    approx_columns |= {"duplicate_count", "missing_districts_count"}

    actual_rows = collect_records(quality_stream_job(spark, small_data), "cycle_id")

    for row, expected in zip(actual_rows, expected_rows, strict=True):
        assert row["duplicate_count"] == row["total_records"] - row["distinct_meters"]
        for name, value in row.items():
            assert value == pytest.approx(
                expected[name], abs=2 if name in approx_columns else 1e-9
            )
