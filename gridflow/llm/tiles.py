"""Exact verification of all candidates that share an LSH band, without materializing pair rows.

Each text with a candidate is assigned to one *block* of bounded size, usually the same block as its
candidates. Two blocks that share a band bucket form a *tile*, and a task compares the texts in a
tile using matrix multiplication. Each pair belongs to one tile regardless of how many bands it
shares, so it is counted once. Buckets of any size are fully verified by splitting them into tiles
across tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    pmod,
    xxhash64,
)

from gridflow.llm.minhash import hash_ngram_set
from gridflow.operators.joins import lookup_join
from gridflow.session import reliable_checkpoint

TEXTS_PER_BLOCK = 256
NGRAMS_PER_BLOCK = 2**20

_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Tile:
    """A tile's sorted ``keys``, their ``copies`` counts and the pairwise similarity matrix.

    Pairs that belong to another tile, or to no tile, have similarity 0.
    """

    keys: np.ndarray
    copies: np.ndarray
    similarity: np.ndarray


def find_candidate_tiles(
    signatures: DataFrame, block_texts: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Return each ``key`` that shares a band, with its ``copies``, ``block`` and partner blocks."""
    entries_df = signatures.select(
        "key", "size", "copies", explode("bands").alias("bucket")
    )
    shared_buckets_df = (
        entries_df.groupBy("bucket")
        .agg(F.min("key").alias("first"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    grouped_df = reliable_checkpoint(
        lookup_join(entries_df, shared_buckets_df.drop("members"), ["bucket"], "inner")
        .groupBy("key", "size", "copies")
        .agg(F.min("first").alias("home"), collect_list("bucket").alias("buckets"))
    )
    blocks_needed = greatest(count("*") / block_texts, F.sum("size") / NGRAMS_PER_BLOCK)
    block_counts_df = grouped_df.groupBy("home").agg(ceil(blocks_needed).alias("parts"))
    block = xxhash64("home", pmod(xxhash64("key"), "parts")).alias("block")
    blocked_df = reliable_checkpoint(
        lookup_join(grouped_df, block_counts_df, ["home"]).select(
            "key", "copies", "buckets", block
        )
    )
    members_df = blocked_df.select(
        "key", "copies", "block", explode("buckets").alias("bucket")
    )
    bucket_blocks_df = members_df.groupBy("bucket").agg(
        collect_set("block").alias("blocks")
    )
    partners = array_distinct(flatten(collect_list("blocks"))).alias("partners")
    # Group by key alone so the result can be joined to the texts without being shuffled again.
    return (
        lookup_join(members_df, bucket_blocks_df, ["bucket"])
        .groupBy("key")
        .agg(F.max("copies").alias("copies"), F.max("block").alias("block"), partners)
    )


def verify_tiles(
    texts: DataFrame,
    candidates: DataFrame,
    n: int,
    result_fn: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Compute each tile's Jaccard similarities on full ``n``-gram sets and apply ``result_fn``."""

    def verify_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        similarity = jaccard_matrix(
            [hash_ngram_set(text.as_py(), n) for text in table["text"]]
        )
        blocks = table["block"].to_numpy()
        if table["low"][0] != table["high"][0]:
            similarity[blocks[:, None] == blocks] = 0
        np.fill_diagonal(similarity, 0)
        return result_fn(
            Tile(table["key"].to_numpy(), table["copies"].to_numpy(), similarity)
        )

    exploded_df = texts.join(candidates, "key").withColumn(
        "partners", explode("partners")
    )
    tiled_df = exploded_df.withColumns(
        {"low": least("block", "partners"), "high": greatest("block", "partners")}
    )
    return (
        tiled_df.drop("partners")
        .groupBy("low", "high")
        .applyInArrow(verify_tile, schema)
    )


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise Jaccard similarity of non-empty sets. The diagonal is not meaningful."""
    sizes = np.array([len(ngrams) for ngrams in sets])
    intersections = np.zeros((len(sets), len(sets)))
    for incidence in _iter_incidence_chunks(np.concatenate(sets), sizes):
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _iter_incidence_chunks(
    ngrams: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column chunks of the set-by-n-gram incidence matrix, for n-grams in two or more sets."""
    order = np.argsort(ngrams)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.append(False, np.diff(ngrams[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    rows = rows[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(sizes))
    for start in range(0, n_columns, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        chunk = np.zeros((len(sizes), min(chunk_width, n_columns - start)), np.float32)
        chunk[rows[cells], columns[cells] - start] = 1
        yield chunk
