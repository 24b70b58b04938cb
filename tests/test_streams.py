"""Streaming tests for readings, reports and news. Queries stop and restart after each input batch."""

import pyarrow.parquet as pq
import pytest

from gridflow.plans import streams
from gridflow.schemas import NEWS_TOPIC
from gridflow.stores.forecasts import FORECAST_ALERTS
from gridflow.stores.raw import UNIQUE_READINGS
from gridflow.streaming import readings as flows
from gridflow.streaming.forecasts import start_forecast_alerts
from gridflow.streaming.news import CHECKED_INCIDENTS, start_incident_checks
from gridflow.streaming.runner import supervise_queries
from tests.builders import (
    FileStreamSource,
    at,
    make_bulletin,
    make_forecast,
    make_input_df,
    message,
    make_reading,
    collect_records,
    report,
    values,
    write_tables,
)
from tests.compare import query


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "meter_readings")


def test_window_aggregation_is_stateless_and_counts_accepted_readings_in_any_order(
    feed, warehouse
):
    def make_timed_reading(event_minute, arrival_minute):
        return make_reading(
            timestamp=at(event_minute).isoformat(), received_at=at(arrival_minute)
        )

    batches = [
        [
            make_timed_reading(0, 0),
            make_timed_reading(74, 44),
            make_timed_reading(9000, 44),
            make_reading(timestamp="n/a"),
        ],
        [make_timed_reading(600, 600)],
        [
            make_timed_reading(14, 44),
            make_timed_reading(13, 44),
            make_timed_reading(15, 44),
        ],
    ]
    for rows in batches:
        supervise_queries(
            window_query := flows.start_quarter_hour_aggregation(
                feed.deliver(rows), warehouse
            )
        )

    stored_df = warehouse.keyed(flows.QUARTER_HOUR_LOAD).read()
    expected = [(at(0), 2), (at(15), 1), (at(60), 1), (at(600), 1)]
    assert values(stored_df, "window_start", "reading_count") == expected
    quarantined_df = warehouse.log(flows.CLOCK_SKEWED_READINGS).read()
    assert values(quarantined_df, "reason") == [
        ("early",),
        ("late",),
        ("unreadable_time",),
    ]
    assert window_query.lastProgress["stateOperators"] == []


def test_session_stays_open_across_restarts_and_closes_at_gap_boundary(feed, warehouse):
    batches = [
        [make_reading(status="overload", received_at=at(-10))],
        [
            make_reading(
                status="voltage_drop", voltage=180.0, received_at=at(20, -0.000001)
            )
        ],
        [make_reading(status="overload", voltage=None, received_at=at(50, -0.000001))],
    ]
    for rows in batches:
        supervise_queries(flows.start_fault_sessions(feed.deliver(rows), warehouse))

    sessions_df = warehouse.keyed(flows.FAULT_SESSIONS).read()
    columns = ("session_start", "overload_count", "voltage_drop_count", "min_voltage")
    assert values(sessions_df, *columns) == [
        (at(-10), 1, 1, 180.0),
        (at(50, -0.000001), 1, 0, None),
    ]


def test_very_late_fault_merges_adjacent_sessions(feed, warehouse):
    for minutes in ([0, *range(40, 2_000, 20)], [20]):
        rows = [
            make_reading(status="overload", received_at=at(minute))
            for minute in minutes
        ]
        supervise_queries(flows.start_fault_sessions(feed.deliver(rows), warehouse))

    sessions_df = warehouse.keyed(flows.FAULT_SESSIONS).read()
    assert values(sessions_df, "session_start", "last_fault_at") == [(at(0), at(1_980))]


def test_readings_are_deduplicated_regardless_of_arrival_gap(feed, warehouse):
    original = make_reading()
    for rows in (
        [original],
        [make_reading(cycle_id=900)],
        [original, make_reading(received_at=at(99_999))],
    ):
        supervise_queries(flows.start_deduplication(feed.deliver(rows), warehouse))

    stored_df = warehouse.log(UNIQUE_READINGS).read()
    assert values(stored_df, "cycle_id", "received_at") == [(1, at()), (900, at())]


def test_deduplication_keeps_one_intact_input_row_per_key(spark, rough_data):
    deduplicated = collect_records(streams.stream_reading_dedup(spark, rough_data))

    inputs_by_seq = {row["seq"]: row for row in query(rough_data, "FROM readings")}
    keys = {(row["cycle_id"], row["meter_id"]) for row in inputs_by_seq.values()}
    assert sorted((row["cycle_id"], row["meter_id"]) for row in deduplicated) == sorted(
        key for key in keys if None not in key
    )
    assert all(row.items() <= inputs_by_seq[row["seq"]].items() for row in deduplicated)


def test_replayed_report_alerts_once_and_correction_alerts_separately(
    spark, tmp_path, warehouse
):
    report_source = FileStreamSource(spark, tmp_path, "district_reports")
    forecasts_df = make_input_df(
        spark, "forecast_log", [make_forecast(predicted_consumption=20.0)]
    )
    above_forecast, near_forecast, below_forecast = (
        report(total_energy_consumption=e) for e in (40.0, 21.0, 10.0)
    )
    for rows in (
        [above_forecast, above_forecast],
        [above_forecast, near_forecast, below_forecast],
    ):
        supervise_queries(
            start_forecast_alerts(report_source.deliver(rows), forecasts_df, warehouse)
        )

    alerts = values(warehouse.log(FORECAST_ALERTS).read(), "seq", "percentage_error")
    assert alerts == [(above_forecast["seq"], 50.0), (below_forecast["seq"], 100.0)]


@pytest.mark.parametrize("news_turn", [0, 1, 2])
def test_incidents_are_confirmed_regardless_of_stream_arrival_order(
    spark, tmp_path, feed, warehouse, news_turn
):
    def make_voltage_drop(received_at, voltage):
        return make_reading(
            status="voltage_drop", voltage=voltage, received_at=received_at
        )

    news_source = FileStreamSource(spark, tmp_path, "news_bulletins")
    incidents = [
        make_bulletin(category="incident", district=name) for name in ("North", "South")
    ]
    batches = [
        (
            feed,
            [make_voltage_drop(at(-15, -1), 150.0), make_voltage_drop(at(-15), 190.0)],
        ),
        (feed, [make_voltage_drop(at(15), 185.0), make_voltage_drop(at(15, 1), 150.0)]),
    ]
    batches.insert(news_turn, (news_source, incidents))
    for source, rows in batches:
        source.deliver(rows)
        supervise_queries(
            start_incident_checks(news_source.stream, feed.stream, warehouse)
        )

    checked_df = warehouse.keyed(CHECKED_INCIDENTS).read()
    assert values(
        checked_df, "district", "drop_count", "min_voltage", "first_drop_at"
    ) == [
        ("North", 2, 185.0, at(-15)),
        ("South", 0, None, None),
    ]


def test_news_scoring_resumes_with_the_saved_classifier(spark, tmp_path, warehouse):
    def run_scoring(training_label, title):
        training_rows = [
            make_bulletin(title="Panne générale", category=training_label),
            make_bulletin(),
        ] * 5
        data_dir = write_tables(tmp_path / "data", news_bulletins=training_rows)
        messages = [message(NEWS_TOPIC, make_bulletin(title=title, severity="high"))]
        pq.write_table(
            make_input_df(spark, "broker_messages", messages).toArrow(),
            messages_dir / f"{title}.parquet",
        )
        return streams.stream_news_scoring(spark, data_dir, warehouse.root)

    messages_dir = tmp_path / "data" / "broker_messages.parquet"
    messages_dir.mkdir(parents=True)
    run_scoring("incident", "Panne générale")
    scored_df = run_scoring("maintenance", "PANNE GÉNÉRALE")

    assert (
        values(scored_df, "predicted_category", "risk_score")
        == [("incident", 0.95)] * 2
    )


def test_news_scoring_beats_majority_class_baseline(spark, small_data):
    scored_pdf = streams.stream_news_scoring(spark, small_data).toPandas()

    accuracy = (scored_pdf.predicted_category == scored_pdf.original_category).mean()
    assert scored_pdf.seq.is_unique
    assert (
        accuracy
        >= scored_pdf.original_category.value_counts(normalize=True).max() + 0.25
    )
