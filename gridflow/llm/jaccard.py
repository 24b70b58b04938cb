"""N-gram Jaccard self-join: MinHash LSH finds candidate pairs, and full n-gram sets verify them.

Texts are split on ASCII whitespace and words are compared without normalization. A text with fewer
than ``n`` words has a single n-gram, so it matches only its exact duplicates. Null and blank texts
match nothing. Every row is a document: repeated rows count as duplicates, and null ids sort last.

Texts with identical n-gram sets are deduplicated to one representative (``original``) before the
bands are shuffled, and :mod:`gridflow.llm.tiles` verifies the rest. This avoids skew from a whole
group of duplicates or near-duplicates landing in one task.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    xxhash64,
)

from gridflow.llm.frames import with_row_key
from gridflow.llm.minhash import Banding, compute_signatures
from gridflow.llm.tiles import TEXTS_PER_BLOCK, Tile, find_candidate_tiles, verify_tiles
from gridflow.llm.workers import add_library_to_worker_path
from gridflow.operators.graph import connected_components
from gridflow.operators.joins import lookup_join
from gridflow.session import reliable_checkpoint


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their ``n``-grams is at least ``threshold``.
    ``recall`` is the probability of finding a pair exactly at the threshold; more similar pairs
    are found with higher probability.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    block_texts: int = TEXTS_PER_BLOCK


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Cluster near-duplicates, returning each ``doc_id`` with its ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id in the document's connected component. ``n_links`` is the number
    of other documents it matches, including exact duplicates.
    """
    self_join = _SimilaritySelfJoin(docs, config)
    clusters_df = lookup_join(
        self_join.classes(), self_join.ids("label", "class_id"), ["label"]
    )
    joined_df = self_join.ids("key", "doc_id").join(clusters_df, "key", "left")
    return joined_df.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns."""
    self_join = _SimilaritySelfJoin(docs, config)
    duplicates_df = self_join.classes().filter(col("key") != col("label"))
    deduped_df = self_join.docs.join(
        duplicates_df.select(col("key").alias(self_join.key)),
        self_join.key,
        "left_anti",
    )
    return deduped_df.drop(self_join.key)


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``text_hash`` (xxhash64) and cluster id ``group`` for each distinct matched text."""
    self_join = _SimilaritySelfJoin(docs, config)
    hashes_df = self_join.docs.select(
        col(self_join.key).alias("key"), xxhash64("text").alias("text_hash")
    )
    matched_df = hashes_df.join(self_join.classes(), "key")
    return matched_df.groupBy("text_hash").agg(xxhash64(F.min("label")).alias("group"))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return matching pairs as ``left_id``, ``right_id`` and ``jaccard``, smaller id on the left.

    An exact duplicate is paired only with its representative, at similarity 1, and implicitly
    shares all of that representative's matches.
    """
    self_join = _SimilaritySelfJoin(docs, config)

    def extract_pairs(tile: Tile) -> pa.Table:
        left, right = np.nonzero(np.triu(tile.similarity >= config.threshold))
        columns = [tile.keys[left], tile.keys[right], tile.similarity[left, right]]
        return pa.table(columns, names=["original", "key", "jaccard"])

    duplicates_df = self_join.members.filter(col("key") != col("original"))
    pairs_df = self_join.verified(
        extract_pairs, "original long, key long, jaccard double"
    ).union(duplicates_df.select("original", "key", lit(1.0)))
    pairs_df = lookup_join(pairs_df, self_join.ids("original", "left_id"), ["original"])
    pairs_df = lookup_join(pairs_df, self_join.ids("key", "right_id"), ["key"])
    return pairs_df.select("left_id", "right_id", "jaccard")


class _SimilaritySelfJoin:
    """Self-join stages shared by the public operators. Rows are identified by a unique ``key``."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        add_library_to_worker_path(docs.sparkSession)
        self._rule = config
        banding = Banding.for_recall(config.threshold, config.recall)
        self.docs, self.key = with_row_key(docs)
        self._texts = self.docs.select(
            col(self.key).alias("key"), col("text").cast("binary").alias("text")
        )
        signatures_df = reliable_checkpoint(
            compute_signatures(self._texts, config.n, banding)
        )
        digests_df = signatures_df.groupBy("digest").agg(
            F.min("key").alias("original"), count("*").alias("copies")
        )
        self.members = reliable_checkpoint(
            lookup_join(signatures_df, digests_df, ["digest"]).drop("digest")
        )

    def ids(self, key_alias: str, id_alias: str) -> DataFrame:
        return self.docs.select(
            col(self.key).alias(key_alias), col("doc_id").alias(id_alias)
        )

    def verified(
        self, process_tile: Callable[[Tile], pa.Table], schema: str
    ) -> DataFrame:
        representatives_df = self.members.filter(col("key") == col("original"))
        candidates = find_candidate_tiles(representatives_df, self._rule.block_texts)
        return verify_tiles(self._texts, candidates, self._rule.n, process_tile, schema)

    def classes(self) -> DataFrame:
        """Return each matched ``key`` with ``n_links`` and ``label``, its cluster's smallest key."""
        threshold = self._rule.threshold

        def find_tile_components(tile: Tile) -> pa.Table:
            adjacency = tile.similarity >= threshold
            columns = [
                tile.keys,
                tile.keys[_find_component_roots(adjacency)],
                adjacency @ tile.copies,
            ]
            return pa.table(columns, names=["original", "root", "links"]).filter(
                adjacency.any(axis=1)
            )

        tile_components_df = self.verified(
            find_tile_components, "original long, root long, links long"
        )
        joined_df = lookup_join(
            self.members, _merge_components(tile_components_df), ["original"]
        )
        return joined_df.select(
            "key",
            coalesce("label", "original").alias("label"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        ).filter(col("n_links") > 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (next_roots == roots).all():
            return roots
        roots = next_roots[next_roots]


def _merge_components(tile_components_df: DataFrame) -> DataFrame:
    """Sum the link counts per ``original`` and merge components that span multiple tiles."""
    totals_df = reliable_checkpoint(
        tile_components_df.groupBy("original")
        .agg(collect_set("root").alias("roots"), F.sum("links").alias("links"))
        .withColumn("node", array_min("roots"))
    )
    edges_df = totals_df.select("node", explode("roots").alias("neighbour"))
    components_df = connected_components(edges_df)
    min_nodes_df = components_df.groupBy("component").agg(F.min("node").alias("least"))
    labelled_df = lookup_join(
        totals_df, lookup_join(components_df, min_nodes_df, ["component"]), ["node"]
    )
    return labelled_df.select(
        "original", "links", coalesce("least", "node").alias("label")
    )
