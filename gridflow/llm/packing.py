"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer truncations improve language modeling" (2024). Document chunks are
hash-partitioned into pools that are packed independently. Spark sorts each pool by length and tasks
stream through the chunks, so a task only tracks the remaining capacity of its open windows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gridflow.llm.text import let
from gridflow.llm.tokens import TOKEN_ID_DTYPE
from gridflow.llm.workers import add_library_to_worker_path, release_memory

DOCUMENTS_PER_POOL = 4_096


def pack_sequences(
    docs: DataFrame,
    window: int,
    documents_per_pool: int = DOCUMENTS_PER_POOL,
    seed: int = 0,
) -> DataFrame:
    """Pack each document's token ``ids`` into sequences of at most ``window`` tokens.

    Only documents longer than the window are split, into full windows plus a remainder. Returns one
    row per chunk with its ``doc_id``, ``start`` position in the document, ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Chunks in a sequence are
    contiguous, but sequence ids may have gaps. All other columns are dropped.

    Duplicate rows are packed separately and a null ``doc_id`` is preserved. Rows with no tokens
    produce no chunks. Chunks of equal length are ordered deterministically.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    add_library_to_worker_path(docs.sparkSession)
    num_pools = max(1, math.ceil(docs.count() / documents_per_pool))
    num_partitions = min(
        num_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    chunks = docs.select(
        "doc_id", inline(let(col("ids"), lambda ids: _split_into_chunks(ids, window)))
    )
    chunk_hash = xxhash64(lit(seed), "doc_id", "start", "ids")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, windows = None, None
        for batch in batches:
            release_memory()
            assignments = np.empty((2, len(batch)), np.int64)
            rows = zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist(), strict=True
            )
            for row_idx, (pool, length) in enumerate(rows):
                if pool != current_pool:
                    current_pool = pool
                    windows = WindowSegmentTree(window)
                window_id, offset = windows.place(length)
                assignments[:, row_idx] = window_id * num_pools + pool, offset
            output_batch = batch.drop_columns("pool").append_column(
                "sequence_id", pa.array(assignments[0])
            )
            yield output_batch.append_column("offset", pa.array(assignments[1]))

    return (
        chunks.withColumn("pool", pmod(chunk_hash, lit(num_pools)).cast("int"))
        .repartitionById(num_partitions, "pool")
        .sortWithinPartitions(
            "pool", desc("length"), xxhash64("doc_id"), "start", "ids"
        )
        .mapInArrow(
            pack_partition, f"{chunks.schema.toDDL()}, sequence_id long, offset long"
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return each sequence's unpadded ``ids`` and the start ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def _split_into_chunks(ids: Column, window: int) -> Column:
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    num_tokens = floor(F.length(ids) / bytes_per_token)

    def build_chunk(start: Column) -> Column:
        return struct(
            start.alias("start"),
            least(num_tokens - start, lit(window)).alias("length"),
            substring(
                ids, (start * bytes_per_token + 1).cast("int"), window * bytes_per_token
            ).alias("ids"),
            num_tokens.alias("doc_tokens"),
        )

    return when(
        num_tokens > 0,
        transform(sequence(lit(0), num_tokens - 1, lit(window)), build_chunk),
    )


class WindowSegmentTree:
    """A segment tree over the open windows of one pool, indexed by remaining capacity.

    A leaf stores its index if some window has exactly that capacity, and each internal node stores
    the maximum of its children. Finding the best-fit window for a chunk takes O(log window) time.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 2 ** window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window or a new one. Return the window id and offset."""
        if self._most_room[1] >= length:
            capacity = self._tightest(length)
            window_id = self._by_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, window_id = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._by_room[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )
