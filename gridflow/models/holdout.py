"""Deterministic pseudo-random train/test splits.

Rows are assigned by a hash of their key, so a split is unaffected by input order, partitioning or
task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, when, xxhash64

from gridflow.operators.joins import lookup_join
from gridflow.operators.ordering import with_position

SEED = 42

TEST_FRACTION = 0.25
# Small datasets hold out a larger fraction so that there are enough rows to evaluate on.
SMALL_SET_ROWS = 40
SMALL_SET_TEST_FRACTION = 0.3

MIN_LOAD_ROWS = 36
# Hard lower bound on the rows needed for a random split, regardless of ``min_rows``.
MIN_SPLIT_ROWS = 5
MIN_TEXTS = 10
MIN_CLASSES = 2

_HASH_BUCKETS = 2**40

# Target rows per training task. Small datasets are still spread over a few smaller tasks.
_ROWS_PER_TASK = 500_000
_MIN_TASKS = 2
_MAX_LIGHT_TASKS = 8


def get_test_fraction(row_count: int) -> float:
    return SMALL_SET_TEST_FRACTION if row_count < SMALL_SET_ROWS else TEST_FRACTION


def random_split(
    df: DataFrame, keys: Sequence[str], min_rows: int = MIN_LOAD_ROWS, seed: int = SEED
) -> DataFrame:
    """Add ``split`` ('train' or 'test'). Return no rows if there are fewer than ``min_rows``."""
    min_rows = max(min_rows, MIN_SPLIT_ROWS)
    hash_fraction = pmod(_seeded_hash(keys, seed), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    row_count = df.limit(max(min_rows, SMALL_SET_ROWS)).count()
    split_df = df.withColumn(
        "split", _split_label(hash_fraction < get_test_fraction(row_count))
    )
    return split_df if row_count >= min_rows else split_df.limit(0)


def count_by_class(df: DataFrame, label_col: str) -> DataFrame:
    return df.groupBy(label_col).agg(count("*").alias("class_size"))


def stratified_split(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    min_rows: int = MIN_TEXTS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` that holds out the same fraction per class and overall, to within one row.

    Uses systematic sampling: rows are sorted by class, then by hash, and selected at regular
    intervals. If any class has only one row, classes are ignored and ``stratified`` is false.
    Returns no rows if there are too few rows or classes.
    """
    class_sizes = count_by_class(df, label_col)
    class_count, row_count, min_class_size = class_sizes.agg(
        count("*"), F.sum("class_size"), F.min("class_size")
    ).first()
    if class_count < MIN_CLASSES or row_count < min_rows:
        df = df.limit(0)
    stratified = class_count > 0 and min_class_size > 1
    ranked_df = with_position(
        df, [*([label_col] if stratified else []), _seeded_hash(keys, seed), *keys]
    )
    position = col("position")
    test_fraction = get_test_fraction(row_count or 0)
    is_test = floor(position * test_fraction) > floor((position - 1) * test_fraction)
    return lookup_join(ranked_df, class_sizes, [label_col]).select(
        *df.columns,
        "class_size",
        lit(class_count).cast("bigint").alias("class_count"),
        lit(stratified).alias("stratified"),
        _split_label(is_test).alias("split"),
    )


def is_test_row() -> Column:
    return col("split") == "test"


def get_train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(~is_test_row())


def get_test_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(is_test_row())


def num_training_partitions(row_count: int, rows_per_light_task: int) -> int:
    light_tasks = min(_MAX_LIGHT_TASKS, math.ceil(row_count / rows_per_light_task))
    return max(_MIN_TASKS, light_tasks, math.ceil(row_count / _ROWS_PER_TASK))


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], row_count: int, rows_per_light_task: int = 5_000
) -> DataFrame:
    """Repartition by ``keys`` and sort by them within each partition.

    MLlib seeds its sampling per partition, so this makes training reproducible on any cluster.
    """
    num_partitions = num_training_partitions(row_count, rows_per_light_task)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def _seeded_hash(keys: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *keys)


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")
