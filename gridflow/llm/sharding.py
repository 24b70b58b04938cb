"""Uniform shuffle into shards of exact sizes, using a hypergeometric communication matrix.

Follows Gustedt, "Efficient sampling of random permutations" (2008). Rows are assigned to blocks by
hash rather than by Spark partition, so the result is independent of input partitioning and task
retries. Rows are processed with built-in functions only.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from gridflow.llm.frames import with_lookup, with_row_key
from gridflow.session import reliable_checkpoint

# Maximum cells in the matrix and in each broadcast table. At least one per shard is always allowed.
MAX_MATRIX_CELLS = 2**18
_MIN_BLOCK_ROWS = 128


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Shard sizes differ by at most one row, with the larger shards first. Every row gets a unique
    slot, including duplicates and rows with nulls. Identical texts are assigned independently.

    1. Sample the number of rows that each block sends to each shard.
    2. Permute each block and derive shard boundaries from those counts. This needs only row keys.
    3. Exchange the rows. This is the only shuffle of the text data.
    4. Permute each shard again. Shards are split into random stripes, so a shard does not have to
       fit in a single task.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    docs, key_name = with_row_key(docs)
    n_rows = docs.count()
    n_blocks = _num_partitions(n_rows, shards)
    n_stripes = _num_partitions(n_rows / shards, shards)

    def salted_hash(salt: str) -> Column:
        # Hashing a single long is injective, so there are no ties between rows.
        return xxhash64(lit(f"{seed}:{salt}"), key_name)

    block = pmod(salted_hash("block"), lit(n_blocks))
    keys_df = docs.select(block.alias("key"), salted_hash("send").alias("draw"))
    sharded_df = with_lookup(
        docs,
        block,
        broadcast(
            reliable_checkpoint(_compute_shard_boundaries(keys_df, shards, seed))
        ),
        lambda match: {"shard": _bisect_right(match.cuts, salted_hash("send"), shards)},
    )
    stripe = col("shard").cast("long") * n_stripes + pmod(
        salted_hash("stripe"), lit(n_stripes)
    )
    rank = (
        row_number().over(Window.partitionBy(stripe).orderBy(salted_hash("place"))) - 1
    )
    offsets_df = _compute_stripe_offsets(
        sharded_df.select("shard", stripe.alias("key"))
    )
    result_df = with_lookup(
        sharded_df,
        stripe,
        broadcast(offsets_df),
        lambda match: {"slot": match.start + rank},
    )
    return result_df.drop(key_name)


def sample_communication_matrix(
    block_sizes: np.ndarray, shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each block sends to each shard under a uniform random permutation."""
    base_size, remainder = divmod(int(block_sizes.sum()), shards)
    capacity = base_size + (np.arange(shards) < remainder)
    matrix = np.zeros((len(block_sizes), shards), np.int64)
    for block, size in enumerate(block_sizes):
        matrix[block] = _sample_hypergeometric(capacity, size, rng)
        capacity -= matrix[block]
    return matrix


def _sample_hypergeometric(
    capacity: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``count`` free slots uniformly without replacement and return the counts per shard.

    NumPy's sampler is limited to a billion slots. Instead, each slot is selected by a Bernoulli
    trial, and any surplus or shortfall is corrected the same way. Every step treats all slots
    equally, so all subsets of size ``count`` are equally likely.
    """
    sampled = np.zeros_like(capacity)
    while shortfall := count - sampled.sum():
        pool = capacity - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def _num_partitions(n_rows: float, shards: int) -> int:
    return max(1, min(math.ceil(n_rows / _MIN_BLOCK_ROWS), MAX_MATRIX_CELLS // shards))


def _compute_shard_boundaries(keys_df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return, for each block, the sorted ``draw`` values that separate consecutive shards."""
    sizes = np.array(
        sorted(keys_df.groupBy("key").count().collect()), np.int64
    ).reshape(-1, 2)
    matrix = sample_communication_matrix(
        sizes[:, 1], shards, np.random.default_rng(seed)
    )
    end_ranks = pa.table(
        {"key": np.repeat(sizes[:, 0], shards), "rank": matrix.cumsum(axis=1).ravel()}
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("draw")) - 1
    return (
        keys_df.withColumn("rank", rank)
        .join(
            broadcast(keys_df.sparkSession.createDataFrame(end_ranks)), ["key", "rank"]
        )
        .groupBy("key")
        .agg(sort_array(collect_list("draw")).alias("cuts"))
    )


def _bisect_right(boundaries: Column, value: Column, max_length: int) -> Column:
    """Count the boundaries <= ``value`` by binary search over up to ``max_length`` sorted values."""
    steps = lit([2**power for power in reversed(range(max_length.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda pos, step: when(
            get(boundaries, pos + step - 1) <= value, pos + step
        ).otherwise(pos),
    )


def _compute_stripe_offsets(df: DataFrame) -> DataFrame:
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("key"))
    sizes_df = df.groupBy("shard", "key").count()
    return sizes_df.select("key", (running_total - col("count")).alias("start"))
