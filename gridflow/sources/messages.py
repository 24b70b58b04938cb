"""Decode, encode and validate JSON messages.

A message DataFrame has the columns ``seq``, ``received_at``, ``topic`` and ``payload``. All
functions support both batch and streaming DataFrames.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    when,
)

from gridflow.functions.clock import sent_at
from gridflow.functions.labels import first_matching_label
from gridflow.operators.readings import filter_meter_readings
from gridflow.schemas import (
    GRID_TOPICS,
    METER_TOPIC,
    NEWS_TOPIC,
    PAYLOAD_SCHEMAS,
    TOPICS,
    WEATHER_TOPIC,
    Schema,
    to_ddl,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The field name is random so that producers cannot forge the end of a well-formed payload.
_END_SENTINEL = f"end_{uuid.uuid4().hex[:12]}"


def parse_payloads(messages: DataFrame, schema: Schema) -> DataFrame:
    """Parse payloads into the fields of ``schema``, flagging single JSON objects as ``readable``.

    A missing or mistyped field becomes null without affecting the others. Spark's parser stops
    after the first value and ignores trailing text, so the payload is parsed as the first element
    of an array whose closing sentinel is reached only if the payload is well formed.
    """
    wrapped_payload = concat(
        lit("["), col("payload"), lit(f',{{"{_END_SENTINEL}":true}}]')
    )
    element_ddl = to_ddl({**schema, _END_SENTINEL: "boolean"})
    elements = from_json(
        wrapped_payload, f"array<struct<{element_ddl}>>", _STRICT_JSON_OPTIONS
    )
    is_single_value = (size("_elements") == 2) & get("_elements", 1)[_END_SENTINEL]
    # The explode blocks predicate pushdown, which would re-parse the payload for each filter.
    return (
        messages.withColumn("_elements", explode(array(elements)))
        .withColumn("_object", when(is_single_value, get("_elements", 0)))
        .select(
            *messages.columns, col("_object").isNotNull().alias("readable"), "_object.*"
        )
        .drop(_END_SENTINEL)
    )


def decode_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Decode the messages of ``topic`` into typed columns, keeping rows for malformed payloads."""
    topic_messages = messages.filter(col("topic") == topic)
    return parse_payloads(topic_messages, PAYLOAD_SCHEMAS[topic]).drop(
        "topic", "payload"
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode meter readings and add ``event_time``, which is null for unparseable timestamps."""
    readings = filter_meter_readings(decode_topic(messages, METER_TOPIC))
    return readings.drop("readable").withColumn("event_time", sent_at())


def decode_weather(messages: DataFrame) -> DataFrame:
    """Decode all weather messages, defaulting missing measurements to 0 and risk flags to false."""
    fill_values = {"double": 0.0, "boolean": False}
    defaults = {
        name: fill_values[data_type]
        for name, data_type in PAYLOAD_SCHEMAS[WEATHER_TOPIC].items()
        if data_type in fill_values
    }
    return decode_topic(messages, WEATHER_TOPIC).fillna(defaults)


def decode_news(messages: DataFrame) -> DataFrame:
    """Decode all news messages, leaving their text unchanged."""
    return decode_topic(messages, NEWS_TOPIC)


def decode_grid_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Decode a grid topic's well-formed messages, defaulting ``event_time`` to the arrival time."""
    return (
        decode_topic(messages, topic)
        .filter("readable")
        .drop("readable")
        .withColumn("event_time", sent_at())
        .withColumns(
            {
                "time_defaulted": col("event_time").isNull(),
                "event_time": coalesce("event_time", "received_at"),
            }
        )
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with all original columns and the first ``reason`` that applies."""
    topic, payload = col("topic"), col("payload")
    reason = first_matching_label(
        {
            "unknown_topic": ~topic.isin(*TOPICS),
            "empty_payload": payload.isNull() | (payload == ""),
            "not_json_object": ~col("readable"),
            "wrong_level": (topic == METER_TOPIC) & ~col("level").eqNullSafe("meter"),
            "no_cycle": topic.isin(*GRID_TOPICS) & col("cycle_id").isNull(),
        }
    )
    parsed = parse_payloads(messages, {"level": "string", "cycle_id": "bigint"})
    return parsed.select(*messages.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def encode(df: DataFrame, topic: str, *passthrough_columns: str) -> DataFrame:
    """Serialize each row as a flat JSON message for ``topic``, keeping ``passthrough_columns``.

    The payload contains the topic's schema fields that are present in ``df``. Nulls are omitted.
    """
    fields = [name for name in PAYLOAD_SCHEMAS[topic] if name in df.columns]
    return df.select(
        lit(topic).alias("topic"),
        *passthrough_columns,
        to_json(struct(*fields)).alias("payload"),
    )
