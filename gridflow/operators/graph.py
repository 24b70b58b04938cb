"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from gridflow.operators.joins import lookup_join
from gridflow.session import reliable_checkpoint, fresh_folder
from gridflow.sources.files import Folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(node, neighbour)`` edges with a representative ``component`` node.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours. On average this removes a constant fraction of the nodes for any graph shape, so
    even a long chain converges in a logarithmic number of iterations, each on a smaller graph.
    Nodes without an edge to another node are excluded.

    Intermediate results are materialised as Parquet so that Spark has accurate size statistics. A
    checkpoint would inherit the size estimate of its joins, a product whose digit count triples
    with each iteration. After a dozen iterations, that number alone would exhaust the heap.
    """
    temp_dir = Folder(edges.sparkSession, fresh_folder(edges.sparkSession))
    mappings = []
    remaining_edges = _stored(_to_undirected_edges(edges), f"{temp_dir.path}/links-0")
    while not remaining_edges.isEmpty():
        iteration = len(mappings)
        mapping = _stored(
            _select_merge_targets(remaining_edges, salt=iteration),
            f"{temp_dir.path}/merge-{iteration}",
        )
        contracted = _to_undirected_edges(
            _relabel_nodes(
                _relabel_nodes(remaining_edges, "node", mapping), "neighbour", mapping
            )
        )
        remaining_edges = _stored(contracted, f"{temp_dir.path}/links-{iteration + 1}")
        mappings.append(mapping)
    labels = (
        mappings.pop()
        if mappings
        else remaining_edges.select("node", col("node").alias("component"))
    )
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    labels = reliable_checkpoint(labels)
    temp_dir.remove("")
    return labels


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(
            least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    def salted_hash(column: str) -> Column:
        return xxhash64(lit(salt), column)

    target = when(
        salted_hash("node") < salted_hash("neighbour"), col("node")
    ).otherwise(col("neighbour"))
    return (
        edges.select(
            explode(array("node", "neighbour")).alias("node"), target.alias("target")
        )
        .groupBy("node")
        .agg(min_by("target", salted_hash("target")).alias("component"))
    )


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = lookup_join(rows, targets, [column])
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
