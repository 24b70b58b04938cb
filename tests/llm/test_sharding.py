from collections import Counter

import numpy as np
import pytest

from gridflow.llm.sharding import sample_communication_matrix, shuffle_into_shards
from tests.llm.corpus import documents, preserves_extra_columns, uses_python_udf


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    positions = sorted((row.slot, row.shard) for row in rows)
    assert positions == [divmod(index, num_shards) for index in range(len(rows))]


def test_communication_matrix_has_exact_marginals_above_one_billion_rows():
    sizes = np.array([40_000_000_000, 0, 7, 20_000_000_000])

    matrix = sample_communication_matrix(sizes, 4, np.random.default_rng(0))

    assert matrix.min() >= 0
    assert matrix.sum(axis=1).tolist() == sizes.tolist()
    assert matrix.sum(axis=0).tolist() == [15_000_000_002] * 3 + [15_000_000_001]


def test_communication_matrix_counts_are_hypergeometric():
    rng = np.random.default_rng(1)

    samples = [
        sample_communication_matrix(np.array([4, 4]), 2, rng)[0, 0]
        for _ in range(7_000)
    ]

    assert np.bincount(samples) / 100 == pytest.approx([1, 16, 36, 16, 1], abs=1.2)


def test_shuffle_is_uniform_and_independent_of_row_order_and_partitioning(
    spark, many_partitions
):
    rows = [(doc_id, "the same text") for doc_id in range(3_001)]
    shuffled_df = shuffle_into_shards(documents(spark, rows), 5)

    sharded_rows = sorted(shuffled_df.collect())

    assert_shards_balanced_and_contiguous(sharded_rows, 5)
    assert sharded_rows == sorted(
        shuffle_into_shards(documents(spark, rows[::-1], 1), 5).collect()
    )
    columns = np.array([(row.doc_id, row.shard, row.slot) for row in sharded_rows]).T
    assert np.abs(np.corrcoef(columns) - np.eye(3)).max() < 0.06
    assert (np.diff(columns[1]) == 0).mean() == pytest.approx(1 / 5, abs=0.03)
    assert not uses_python_udf(shuffled_df)


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_assigns_a_slot_to_every_edge_case_row(spark, shards):
    rows = [(1, "a")] * 9 + [(None, None)] * 3 + [(2, ""), (3, "long " * 200_000)]

    sharded_rows = shuffle_into_shards(documents(spark, rows), shards).collect()

    assert_shards_balanced_and_contiguous(sharded_rows, shards)
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert preserves_extra_columns(sharded_rows)


def test_empty_corpus_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 3).collect() == []
