"""Tests for message decoding and encoding. All malformed payloads are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from gridflow.plans.consumption import hierarchy_rollup_job, rollup_message_publish
from gridflow.schemas import (
    CONCENTRATOR_TOPIC,
    DISTRIBUTOR_TOPIC,
    METER_TOPIC,
    NEWS_TOPIC,
    WEATHER_TOPIC,
)
from gridflow.sources import broker, messages
from gridflow.stores.raw import NEWS, read_outbox
from gridflow.streaming.ingestion import start_news_ingestion
from gridflow.streaming.runner import supervise_queries
from tests.builders import (
    FileStreamSource,
    at,
    make_bulletin,
    make_input_df,
    message,
    make_raw_message,
    make_reading,
    collect_records,
    values,
)
from tests.compare import physical_plan

INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"meter"',
    "[]",
    '[{"level": "meter"}]',
    '{"level": "meter"',
    '{"level": "meter",}',
    '{"level": "meter"} and more',
    '{"level": "meter"}}',
    '{"level": "meter"}]',
    '{"level": "meter"}, {}]',
    '{"level": "meter", "extra": [1',
    '{"level": "meter"}, {"level": "meter"}',
    "{'level': 'meter'}",
    '{"level": "meter", "voltage": NaN}',
    '{"level": "meter", "cycle_id": 01}',
]


def make_messages_df(spark, topic, payloads):
    return make_input_df(
        spark,
        "broker_messages",
        [make_raw_message(topic, payload) for payload in payloads],
    )


def test_payload_is_unreadable_unless_single_valid_json_object(spark):
    decoded_df = messages.decode_topic(
        make_messages_df(spark, METER_TOPIC, INVALID_PAYLOADS), METER_TOPIC
    )

    assert values(decoded_df, "readable", "level") == [(False, None)] * len(
        INVALID_PAYLOADS
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payload = (
        '{"cycle_id": 3.0, "voltage": "220", "current": {"level": "x"}, "latitude": [1], '
        '"longitude": "NaN", "energy_consumption": 2, "meter_id": 17, "Status": "overload", '
        '"district": " \\u00c9tang ", "extra": {"city": "nested"}, "level": "meter"}'
    )

    (row,) = collect_records(
        messages.decode_readings(make_messages_df(spark, METER_TOPIC, [payload]))
    )

    fields = {name: row[name] for name in row.keys() - {"seq", "received_at"}}
    assert {name: value for name, value in fields.items() if value is not None} == {
        "level": "meter",
        "energy_consumption": 2.0,
        "meter_id": "17",
        "district": " Étang ",
    }


def test_payload_is_parsed_once_despite_downstream_filters(spark, tiny_data):
    messages_df = spark.read.parquet(f"{tiny_data}/broker_messages.parquet")
    readings_df = messages.decode_readings(messages_df).filter(
        "voltage > 0 AND district IS NOT NULL"
    )

    assert physical_plan(readings_df).count("from_json") == 1


def test_decode_weather_keeps_unreadable_messages_with_defaults(spark):
    payloads = [
        '{"temperature": "31", "humidity": 40, "wind_risk": "true", "cooling_risk": true}',
        "",
    ]

    weather_df = messages.decode_weather(
        make_messages_df(spark, WEATHER_TOPIC, payloads)
    )

    assert values(
        weather_df, "readable", "temperature", "humidity", "wind_risk", "cooling_risk"
    ) == [
        (False, 0.0, 0.0, False, False),
        (True, 0.0, 40.0, False, True),
    ]


def test_rejected_messages_report_first_matching_reason(spark):
    cases = [
        ("heartbeats", None, "unknown_topic"),
        (NEWS_TOPIC, "", "empty_payload"),
        (NEWS_TOPIC, " ", "not_json_object"),
        (NEWS_TOPIC, "{}", None),
        (METER_TOPIC, '{"level": "Meter"}', "wrong_level"),
        (METER_TOPIC, '{"level": "meter", "cycle_id": "4"}', "no_cycle"),
        (DISTRIBUTOR_TOPIC, '{"cycle_id": 4}', None),
    ]
    messages_df = make_input_df(
        spark, "broker_messages", [make_raw_message(*case[:2]) for case in cases]
    )

    rejected = values(
        messages.get_rejected_messages(messages_df), "seq", "topic", "payload", "reason"
    )

    assert [row[1:] for row in rejected] == [case for case in cases if case[2]]


def test_published_reports_decode_to_source_rows(spark, rough_data, warehouse):
    expected = {}
    table_by_topic = {
        DISTRIBUTOR_TOPIC: "distributor_reports",
        CONCENTRATOR_TOPIC: "district_reports",
    }
    for topic, table in table_by_topic.items():
        for row in (
            pq.read_table(f"{rough_data}/{table}.parquet")
            .drop("received_at")
            .to_pylist()
        ):
            seq = row.pop("seq")
            expected[topic, seq] = {
                name: value for name, value in row.items() if value is not None
            }

    published = rollup_message_publish(spark, rough_data, warehouse.root).collect()

    assert len(published) == len(expected)
    assert {
        (row.topic, row.seq): json.loads(row.payload) for row in published
    } == expected
    assert not any("\\u" in row.payload for row in published)
    for topic in table_by_topic:
        files = Path(warehouse.root, "outbox", topic).rglob("*.txt")
        lines = [
            line for file in files for line in file.read_text("utf-8").splitlines()
        ]
        assert sorted(lines) == sorted(
            row.payload for row in published if row.topic == topic
        )


def test_both_rollup_levels_are_published_with_matching_totals(
    spark, tiny_data, warehouse
):
    result = collect_records(hierarchy_rollup_job(spark, tiny_data, warehouse.root))

    for topic, level in (
        (DISTRIBUTOR_TOPIC, "distributor"),
        (CONCENTRATOR_TOPIC, "concentrator"),
    ):
        outbox_df = read_outbox(warehouse, topic).selectExpr(
            "*", "now() AS received_at"
        )
        published = collect_records(messages.decode_grid_topic(outbox_df, topic))
        assert {(row["level"], row["time_defaulted"]) for row in published} == {
            (level, False)
        }
        assert all(
            row["city"] and row["district"] and row["latitude"] for row in published
        )
        for column in ("total_meters", "overload_count", "voltage_drop_count"):
            assert sum(row[column] for row in published) == sum(
                row[column] for row in result
            )


def test_kafka_records_convert_to_messages_with_unique_seq(spark):
    payload = message(METER_TOPIC, make_reading(district="Étang"))["payload"].encode()
    kafka_df = spark.createDataFrame(
        [
            (payload, "grid.meters", partition, offset, at())
            for partition in (0, 1)
            for offset in (0, 1)
        ],
        "value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )

    messages_df = broker.from_kafka_records(kafka_df, {METER_TOPIC: "grid.meters"})
    readings = collect_records(messages.decode_readings(messages_df))

    assert len({row["seq"] for row in readings}) == 4
    assert {(row["district"], row["received_at"]) for row in readings} == {
        ("Étang", at())
    }


def test_subscription_skips_backlog_and_resumes_after_restart(
    spark, tmp_path, warehouse
):
    source = FileStreamSource(spark, tmp_path, "broker_messages")
    for minute, title in enumerate(["backlog", "first", "second"]):
        source.deliver(
            [message(NEWS_TOPIC, make_bulletin(title=title, received_at=at(-minute)))]
        )
        supervise_queries(
            start_news_ingestion(
                broker.subscribe_to_log(warehouse, str(source.folder)), warehouse
            )
        )

    assert values(warehouse.log(NEWS).read(), "title") == [("first",), ("second",)]
