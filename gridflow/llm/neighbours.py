"""Approximate nearest neighbor search by inner product, using one pruned graph per shard.

Input DataFrames have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or
if its vector is null, all zeros, or has a null or non-finite component. Duplicate ids are resolved
by keeping the lexicographically largest vector. Only vectors of the same dimension are compared.

Each task holds one shard and one block of queries, both of bounded size. Shards are assigned by
hashing the id, so a heavily duplicated vector is spread across all shards and does not cause skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridflow.llm.proximity import (
    ProximityGraph,
    PruningConfig,
    beam_search,
    build_graph,
    scale_and_pad,
)
from gridflow.llm.workers import add_library_to_worker_path
from gridflow.operators.ordering import top_n_per_key
from gridflow.session import reliable_checkpoint

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 16_384

_NUM_PROBE_QUERIES = 64
_INDEX_SCHEMA = (
    "dimension int, shard long, node long, vec_ids array<long>, vector array<double>,"
    " edges array<int>, entry boolean"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    pruning: PruningConfig | None = None,
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Build a vector index with one row per graph node, which can be stored as a regular table.

    Identical vectors within a shard are deduplicated into one node that lists their ``vec_ids``.
    """
    add_library_to_worker_path(vectors.sparkSession)
    pruning = pruning or PruningConfig()

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, row_to_node = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        vec_ids = rows["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        graph = build_graph(unique_vectors, pruning)
        node_ids = np.arange(len(unique_vectors))
        return pa.table(
            {
                "dimension": rows["dimension"][: len(unique_vectors)],
                "shard": rows["part"][: len(unique_vectors)],
                "node": node_ids,
                "vec_ids": np.split(vec_ids, np.bincount(row_to_node).cumsum()[:-1]),
                "vector": list(unique_vectors),
                "edges": list(graph.edges[:-1]),
                "entry": np.isin(node_ids, graph.entries),
            }
        )

    shards = _assign_random_partitions(
        vectors, _num_partitions(vectors, shard_vectors)
    ).groupBy("dimension", "part")
    return reliable_checkpoint(shards.applyInArrow(index_shard, _INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` matches for each query, excluding the query's own id.

    The result has the columns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the
    double-precision inner product, and ties are broken by the smaller id. Each task first compares
    a sample of its queries against brute-force search and increases the beam width until the
    sample reaches the target ``recall``.
    """
    add_library_to_worker_path(index.sparkSession)

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return _MATCH_SCHEMA.empty_table()
        return _IndexShard(nodes).matches(query_block.sort_by("vec_id"), k, recall)

    (last_shard,) = index.agg(coalesce(F.max("shard"), lit(0))).first()
    num_blocks = _num_partitions(queries, block_queries)

    def explode_range(last: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(last)))

    group_keys = ["dimension", "shard", "part"]
    shards = index.withColumn("part", explode_range(num_blocks - 1)).groupBy(group_keys)
    query_blocks = (
        _assign_random_partitions(queries, num_blocks)
        .withColumn("shard", explode_range(last_shard))
        .groupBy(group_keys)
    )
    candidates = shards.cogroup(query_blocks).applyInArrow(
        search_shard, from_arrow_schema(_MATCH_SCHEMA)
    )
    top_k = top_n_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", col("position").cast("int").alias("rank"), "vec_id", "score"
    )


def _num_partitions(vectors: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(vectors.count() / rows_per_partition))


def _assign_random_partitions(vectors: DataFrame, num_partitions: int) -> DataFrame:
    """Return one valid vector per id, with its ``dimension`` and hash partition (``part``)."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return (
        vectors.where(is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
        .withColumn("dimension", size("vector"))
        .withColumn("part", pmod(xxhash64("vec_id"), lit(num_partitions)))
    )


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


class _IndexShard:
    """An in-memory index shard, loaded from its node rows."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self._ids = nodes["vec_ids"].to_pylist()
        self._vectors = _to_matrix(nodes["vector"])
        self._points = scale_and_pad(self._vectors)
        edges = np.pad(
            _to_matrix(nodes["edges"]), [(0, 1), (0, 0)], constant_values=len(nodes)
        )
        self._graph = ProximityGraph(edges, np.flatnonzero(nodes["entry"].to_numpy()))

    def matches(self, query_block: pa.Table, k: int, recall: float) -> pa.Table:
        queries = _to_matrix(query_block["vector"])
        query_ids = query_block["vec_id"].to_pylist()
        probes = queries[:: math.ceil(len(queries) / _NUM_PROBE_QUERIES)]
        beam_width = self._sufficient_beam(probes, k + 1, recall)
        beams = beam_search(self._graph, self._points, queries, beam_width)
        rows = [
            (query_id, *match)
            for query_id, query, nodes in zip(query_ids, queries, beams, strict=True)
            for match in self._best(query_id, query, nodes, k)
        ]
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_MATCH_SCHEMA)))

    def _sufficient_beam(self, probes: np.ndarray, k: int, recall: float) -> int:
        k = min(k, len(self._vectors))
        exact_scores = probes @ self._vectors.T
        top_k_masks = exact_scores >= np.sort(exact_scores, axis=1)[:, [-k]]
        beam_width = 4 * k
        while beam_width < len(self._vectors):
            beams = beam_search(self._graph, self._points, probes, beam_width)
            hits = [
                mask[nodes].sum()
                for mask, nodes in zip(top_k_masks, beams, strict=True)
            ]
            if np.minimum(hits, k).mean() >= recall * k:
                break
            beam_width += beam_width // 2
        return beam_width

    def _best(
        self, query_id: int, query: np.ndarray, nodes: np.ndarray, k: int
    ) -> list[tuple[int, float]]:
        # Sum left to right so that a pair gets the same floating-point score in every shard.
        scores = (self._vectors[nodes] * query).cumsum(axis=1)[:, -1]
        top_mask = scores >= np.sort(scores)[-k - 1 :][0]
        matches = [
            (vec_id, score)
            for node, score in zip(
                nodes[top_mask].tolist(), scores[top_mask].tolist(), strict=True
            )
            for vec_id in self._ids[node][: k + 1]
            if vec_id != query_id
        ]
        return sorted(matches, key=lambda match: (-match[1], match[0]))[:k]
