"""Subscribe and publish to broker topics.

Kafka requires the ``spark-sql-kafka-0-10`` package on the classpath. A message log stored as a
directory of Parquet files has no extra dependencies. Both sources produce the same message schema.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from gridflow.schemas import INPUT_SCHEMAS, TOPICS, to_ddl
from gridflow.sources.files import BATCH_BYTES
from gridflow.sources.tables import TableSpec, Warehouse

# A message's seq encodes its Kafka offset and partition, and supports up to this many partitions.
_MAX_PARTITIONS = 2**16

_BACKLOG_SPEC = TableSpec("subscription_backlog", {"file": "string"})

# Returns the message stream for the given topics.
Subscribe = Callable[[Sequence[str]], DataFrame]


def subscribe_to_kafka(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str] = TOPICS,
    names: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Stream messages from ``topics``, starting at the latest offsets.

    ``names`` maps logical topic names to broker topic names where they differ. The stream does not
    fail if the broker has discarded unread messages. ``options`` are passed to the Kafka source.
    """
    options = build_kafka_options(servers, topics, names) | options
    return from_kafka_records(spark.readStream.load(format="kafka", **options), names)


def build_kafka_options(
    servers: str, topics: Sequence[str], names: Mapping[str, str] | None = None
) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join((names or {}).get(topic, topic) for topic in topics),
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def make_topic_subscriber(messages: DataFrame) -> Subscribe:
    """Return a function that filters a multi-topic stream to the requested topics."""
    return lambda topics: messages.filter(col("topic").isin(*topics))


def from_kafka_records(
    records: DataFrame, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert Kafka records to the message schema. ``seq`` is unique within a topic."""
    topic_cases = (
        when(col("topic") == name, topic) for topic, name in (names or {}).items()
    )
    return records.select(
        (col("offset") * _MAX_PARTITIONS + col("partition")).alias("seq"),
        col("timestamp").alias("received_at"),
        coalesce(*topic_cases, "topic").alias("topic"),
        col("value").cast("string").alias("payload"),
    )


def publish_to_kafka(messages: DataFrame, servers: str) -> None:
    """Publish each payload to its topic directly from the executors."""
    records = messages.select("topic", col("payload").alias("value"))
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def subscribe_to_log(
    warehouse: Warehouse,
    log: str,
    topics: Sequence[str] = TOPICS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream new messages for ``topics`` from the Parquet directory ``log``.

    The first subscription records the log's existing files in the warehouse so that they are
    excluded from the stream. Files deleted before they are read are skipped.
    """
    spark = warehouse.spark
    schema = to_ddl(INPUT_SCHEMAS["broker_messages"])
    options = {"ignoreMissingFiles": "true", "recursiveFileLookup": "true"}
    file_path = col("_metadata.file_path").alias("file")
    backlog = warehouse.log(_BACKLOG_SPEC)
    if not backlog.loads.has("first"):
        existing_messages = spark.read.schema(schema).options(**options).parquet(log)
        backlog.append(existing_messages.select(file_path).distinct(), "first")
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **options
    )
    messages = reader.parquet(log).select("*", file_path)
    return make_topic_subscriber(
        messages.join(backlog.read(), "file", "left_anti").drop("file")
    )(topics)
