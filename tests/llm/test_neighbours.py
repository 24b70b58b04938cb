import math

import numpy as np
import pytest

from gridflow.llm.neighbours import build_index, search_index
from gridflow.llm.proximity import (
    PruningConfig,
    beam_search,
    build_graph,
    scale_and_pad,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, score string, part string"


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "clash", "clash") for row in rows], VECTOR_SCHEMA
    ).coalesce(2)


def measure_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that the reported scores and ranks are exact."""
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        true_top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [(-row.score, row.vec_id) for row in neighbours] == sorted(
            (-scores[row.vec_id], row.vec_id)
            for row in neighbours
            if row.vec_id != query_id
        )
        hits += len({row.vec_id for row in neighbours} & set(true_top_k))
    return hits / (k * len(query_ids))


def test_narrow_beam_search_has_high_recall_on_sparse_graph():
    vectors = np.random.default_rng(1).normal(size=(2_000, 16))

    graph = build_graph(vectors, PruningConfig(degree=16))
    beams = beam_search(graph, scale_and_pad(vectors), vectors[:100], beam=40)

    true_top_k = np.argsort(-vectors[:100] @ vectors.T)[:, :10]
    assert graph.edges.shape[1] == 16
    assert (
        np.mean([np.isin(true_ids, beam) for true_ids, beam in zip(true_top_k, beams)])
        >= 0.9
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 0.7])
def test_recall_across_shards_and_blocks_with_many_duplicate_vectors(
    spark, spread_of_lengths
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3_000, 32)) * rng.lognormal(
        0, spread_of_lengths, (3_000, 1)
    )
    vectors[::3] = vectors[0]
    df = make_vectors_df(spark, enumerate(vectors.tolist()))

    index = build_index(df, shard_vectors=1_500)
    results = search_index(
        index, df.filter("vec_id % 20 = 0"), k=20, block_queries=80
    ).collect()

    assert measure_recall(results, vectors, range(0, 3_000, 20), 20) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        *[(3, [2.0, -5.0])] * 2,
        (4, [-1e150, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0],
    ]
    df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])]
    )

    results = sorted(search_index(build_index(df), df, k=20).collect())

    assert results[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e150)]
    assert [row.query_id for row in results] == sorted([1, 2, 3, 4] * 3)


def test_empty_index_returns_no_rows(spark):
    df = make_vectors_df(spark, [])

    assert search_index(build_index(df), df, k=3).collect() == []
