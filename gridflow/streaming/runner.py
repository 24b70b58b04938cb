"""Start and supervise checkpointed streaming queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridflow.functions.clock import to_interval_string
from gridflow.session import cached
from gridflow.sources.files import Folder
from gridflow.sources.tables import Warehouse

# Takes a micro-batch and its load ID, which is stable across retries of the batch.
BatchSink = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.2


def get_checkpoint_folder(warehouse: Warehouse, flow_name: str) -> Folder:
    """Return the folder for a flow's offsets and state, stored alongside the tables it writes."""
    return warehouse.folder(f"progress/{flow_name}")


def start_flow(
    stream_df: DataFrame,
    warehouse: Warehouse,
    flow_name: str,
    sink: BatchSink,
    interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes a micro-batch to ``sink`` every ``interval``.

    Without an interval, the query processes all available input and stops. A flow that combines
    several flows uses their names joined by ``+``.
    """
    _check_no_conflicting_flow(warehouse, flow_name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deleting the checkpoint resets batch IDs but also changes the query ID, so load IDs stay unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, f"{flow_name}-{query_id}-{batch_id}")

    trigger = (
        {"processingTime": to_interval_string(interval)}
        if interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", get_checkpoint_folder(warehouse, flow_name).path)
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def materialize_before_sink(sink: BatchSink) -> BatchSink:
    """Materialize each batch exactly once, then pass it to ``sink`` unless it is empty.

    Spark only commits a batch's state when the batch is evaluated, and a sink that has already
    written a retried batch would skip evaluating it.
    """

    def materialize_and_write(batch_df: DataFrame, load: str) -> None:
        with cached(batch_df):
            if batch_df.count() > 0:
                sink(batch_df, load)

    return materialize_and_write


def supervise_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _check_no_conflicting_flow(warehouse: Warehouse, flow_name: str) -> None:
    """Raise if another flow writes the same tables, as separate offsets would double-count messages."""
    for existing_flow in get_checkpoint_folder(warehouse, "").children():
        overlap = set(existing_flow.split("+")) & set(flow_name.split("+"))
        if overlap and existing_flow != flow_name:
            raise ValueError(
                f"The flow '{existing_flow}' already feeds {sorted(overlap)} in this warehouse"
            )
