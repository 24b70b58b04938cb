"""Raw tables for incoming messages, and the outbox for outgoing messages."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit

from gridflow.operators.ordering import ARRIVAL_ORDER
from gridflow.operators.readings import READING_KEY
from gridflow.schemas import (
    ARRIVAL_FIELDS,
    GRID_TOPICS,
    INPUT_SCHEMAS,
    METER_TOPIC,
    NEWS_TOPIC,
    PAYLOAD_SCHEMAS,
    WEATHER_TOPIC,
)
from gridflow.session import run_concurrently, small_splits
from gridflow.sources.messages import decode_grid_topic
from gridflow.sources.tables import (
    TableSpec,
    Warehouse,
    cut_by_integer_key,
    sampled_key,
)
from gridflow.stores.layout import (
    CYCLE_PARTITIONING,
    TWO_HOUR_PARTITIONING,
    six_hour_partitioning,
)

LANDING_TABLES = {
    topic: TableSpec(
        topic,
        {
            **ARRIVAL_FIELDS,
            **PAYLOAD_SCHEMAS[topic],
            "event_time": "timestamp",
            "time_defaulted": "boolean",
        },
        blocks=CYCLE_PARTITIONING if topic == METER_TOPIC else TWO_HOUR_PARTITIONING,
    )
    for topic in GRID_TOPICS
}

WEATHER, NEWS = (
    TableSpec(
        topic,
        {**ARRIVAL_FIELDS, "readable": "boolean", **PAYLOAD_SCHEMAS[topic]},
        blocks=six_hour_partitioning("received_at"),
        stamp="processed_at",
    )
    for topic in (WEATHER_TOPIC, NEWS_TOPIC)
)

READING_ARCHIVE = TableSpec(
    "reading_archive",
    INPUT_SCHEMAS["meter_readings"],
    keys=("seq",),
    blocks=TWO_HOUR_PARTITIONING,
)

RETAINED_READINGS = TableSpec(
    "retained_readings", INPUT_SCHEMAS["meter_readings"], blocks=CYCLE_PARTITIONING
)

UNIQUE_READINGS = TableSpec(
    "unique_readings",
    INPUT_SCHEMAS["meter_readings"],
    keys=READING_KEY,
    blocks=TWO_HOUR_PARTITIONING,
    newest=ARRIVAL_ORDER,
)


def land_grid_messages(warehouse: Warehouse, messages: DataFrame, load: str) -> None:
    """Append each grid topic's parseable messages to its landing table."""

    def land_topic(topic: str) -> None:
        warehouse.log(LANDING_TABLES[topic]).append(
            decode_grid_topic(messages, topic), load
        )

    run_concurrently(
        warehouse.spark, *(partial(land_topic, topic) for topic in GRID_TOPICS)
    )


def archive_readings(warehouse: Warehouse, readings: DataFrame) -> None:
    """Append readings whose ``seq`` is not already in the archive.

    The scan that finds the affected partitions also collects the minimum and maximum ``seq``.
    Duplicates can only fall within that range, so the archive read is limited to it. The same scan
    samples the keys used to range-partition the readings.
    """
    archive = warehouse.log(READING_ARCHIVE)
    seq = col("seq")
    observation = Observation()
    observed_df = readings.withColumn("_drawn", sampled_key("seq")).observe(
        observation,
        F.min(seq).alias("first"),
        F.max(seq).alias("last"),
        collect_list("_drawn").alias("draw"),
    )
    with small_splits(warehouse.spark):
        affected_partitions = archive.touched_by(observed_df)
        existing_df, partitioner = archive.read(affected_partitions), cut_by_integer_key
        # The lookup is only guaranteed to have scanned every reading if it found partitions.
        if affected_partitions:
            metrics = observation.get
            existing_df = existing_df.filter(
                seq.isNull() | seq.between(metrics["first"], metrics["last"])
            )
            partitioner = partial(partitioner, offered_draw=metrics["draw"])
        archive.append_new(readings, stored=existing_df, cut=partitioner)


def build_archive_manifest(warehouse: Warehouse) -> DataFrame:
    """Summarize the archived readings by cycle."""
    return (
        warehouse.log(READING_ARCHIVE)
        .read()
        .groupBy("cycle_id")
        .agg(
            count("*").alias("stored_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.max("received_at").alias("last_received_at"),
            F.sum("energy_consumption").alias("total_energy_consumption"),
        )
    )


def write_outbox(warehouse: Warehouse, topic: str, messages: DataFrame) -> None:
    """Write a topic's outgoing messages to its own folder as UTF-8 JSON lines."""
    warehouse.publish(f"outbox/{topic}", messages.select("payload"), file_format="text")


def read_outbox(warehouse: Warehouse, topic: str) -> DataFrame:
    """Read the messages most recently written to a topic's outbox."""
    lines = warehouse.published(f"outbox/{topic}", file_format="text")
    return lines.select(lit(topic).alias("topic"), col("value").alias("payload"))
