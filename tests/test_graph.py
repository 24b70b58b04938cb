"""Tests for plan size estimates and temporary file cleanup in connected components."""

from gridflow.operators import graph


def make_chain_edges(spark, num_edges: int):
    return spark.range(num_edges).selectExpr("id AS node", "id + 1 AS neighbour")


def test_size_estimates_do_not_compound_across_iterations(spark):
    labels = graph.connected_components(make_chain_edges(spark, 100))

    estimate = labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimate.bit_length() < 256
    assert [row["count"] for row in labels.groupBy("component").count().collect()] == [
        101
    ]


def test_labels_remain_readable_after_temp_file_cleanup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph, "fresh_folder", lambda _: str(tmp_path / "passes"))

    labels = graph.connected_components(make_chain_edges(spark, 3))

    assert not list(tmp_path.iterdir())
    assert labels.count() == 4
