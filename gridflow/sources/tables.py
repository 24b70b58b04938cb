"""Warehouse tables: append-only logs, keyed tables with upserts, and fully overwritten reports."""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    pmod,
    rand,
    when,
)

from gridflow.operators.joins import semi_join, anti_join
from gridflow.operators.ordering import ROWS_PER_SORT, newest_per_key
from gridflow.schemas import Schema, conform_to_schema, to_ddl, empty_frame
from gridflow.session import cached, estimate_row_count, fresh_folder
from gridflow.sources.files import BATCH_BYTES, Folder
from gridflow.sources.loads import (
    BLOCK_COLUMN,
    LOAD_COLUMN,
    LoadStore,
    block_partition_dir,
)

Transform = Callable[[DataFrame], DataFrame]

# Range-partitions a large DataFrame by the given keys, so each range is small enough to sort in a task.
RangeSplitter = Callable[[DataFrame, Sequence[str]], DataFrame]

# Values of a table's partitioning column, as cycle IDs or epoch seconds. None means all partitions.
AffectedValues = Sequence[int | None] | None

_LIVE_COLUMN = "live"
_RANGE_COLUMN = "_range"
_STORED_COLUMN = "_stored"

# Above this many distinct values, skip partition pruning and scan the whole table.
_MAX_TOUCHED = 1_000

# Sampling this many keys per range balances the range sizes to within about 5%.
_SAMPLES_PER_RANGE = 500


def collect_affected_values(rows: DataFrame, column: Column | str) -> AffectedValues:
    """Collect an integer column's distinct values for partition pruning, or None if too many."""
    distinct_rows = rows.select(column).distinct().limit(_MAX_TOUCHED + 1).collect()
    return (
        [value for (value,) in distinct_rows]
        if len(distinct_rows) <= _MAX_TOUCHED
        else None
    )


def cut_by_count(
    rows: DataFrame, keys: Sequence[str], estimate: bool = False
) -> DataFrame:
    """Range-partition a large input by any keys, using one pass to count and one to sample bounds.

    With ``estimate``, the row count is estimated from file sizes instead.
    """
    size = estimate_row_count(rows) if estimate else rows.count()
    if size <= ROWS_PER_SORT:
        return rows
    return rows.repartitionByRange(_num_range_partitions(rows, size), *keys)


def cut_by_integer_key(
    rows: DataFrame, keys: Sequence[str], offered_draw: Sequence[int] | None = None
) -> DataFrame:
    """Range-partition a large input by one integer key, estimating size and bounds in a single pass.

    ``repartitionByRange`` samples its bounds the same way, but decodes whole rows rather than just
    the key column. If ``sampled_key`` has already been collected for the incoming rows, pass it as
    ``offered_draw`` so that only the stored rows are scanned.
    """
    (key,) = keys
    fraction = _sample_fraction()
    unsampled_df = rows if offered_draw is None else rows.filter(col(_STORED_COLUMN))
    sample = (
        unsampled_df.select(key)
        .sample(fraction, seed=0)
        .fillna(0)
        .toArrow()[key]
        .to_numpy()
    )
    sample = np.append(sample, offered_draw or [])
    if (size := len(sample) / fraction) <= ROWS_PER_SORT:
        return rows
    num_ranges = _num_range_partitions(rows, size)
    bounds = np.unique(
        np.quantile(sample.astype(float), np.arange(1, num_ranges) / num_ranges)
    ).tolist()
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=key, outputCol=_RANGE_COLUMN
    )
    range_id = coalesce(col(_RANGE_COLUMN).cast("int"), lit(0))
    return (
        bucketizer.transform(rows)
        .withColumn(_RANGE_COLUMN, range_id)
        .repartitionById(num_ranges, _RANGE_COLUMN)
    )


def sampled_key(key: str) -> Column:
    """Return the integer key for rows randomly sampled to compute range bounds, otherwise null."""
    return when(rand(seed=0) < _sample_fraction(), coalesce(key, lit(0)))


def _sample_fraction() -> float:
    return min(_SAMPLES_PER_RANGE / ROWS_PER_SORT, 1.0)


def _num_range_partitions(rows: DataFrame, size: float) -> int:
    return max(
        math.ceil(size / ROWS_PER_SORT),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class BlockPartitioning:
    """Partition a table into blocks of ``span`` cycles, or ``span`` seconds of a time column."""

    column: str
    span: int

    def start(self) -> Column:
        value = col(self.column).cast("bigint")
        return value - pmod(value, lit(self.span))

    def start_of(self, value: int | None) -> int | None:
        return None if value is None else value - value % self.span


@dataclass(frozen=True)
class TableSpec:
    """The schema, keys and partitioning of a table.

    ``newest`` lists the ordering columns used to deduplicate rows with the same key; without it,
    the last write wins. ``stamp`` names an extra column that is filled with the write timestamp.
    """

    name: str
    schema: Schema
    keys: Sequence[str] = ()
    blocks: BlockPartitioning | None = None
    newest: Sequence[str] = ()
    stamp: str | None = None

    @property
    def columns(self) -> Schema:
        return {**self.schema, self.stamp: "timestamp"} if self.stamp else self.schema


class Warehouse:
    """A directory of tables and their streaming checkpoints.

    If ``root`` is omitted, a new directory on the session's shared storage is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or fresh_folder(spark)
        self._loads: dict[str, LoadStore] = {}

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}")

    def loads(self, table_name: str) -> LoadStore:
        return self._loads.setdefault(table_name, LoadStore(self.folder(table_name)))

    def log(self, spec: TableSpec) -> "LogTable":
        return LogTable(self, spec)

    def keyed(self, spec: TableSpec) -> "KeyedTable":
        return KeyedTable(self, spec)

    def publish(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``rows`` as a new version of a report and return them read back from storage."""
        loads = self.loads(name)
        with loads.committing(None) as load_id:
            version_path = f"{loads.folder.path}/{LOAD_COLUMN}={load_id}"
            rows.write.save(version_path, file_format)
        return self.spark.read.load(version_path, file_format, rows.schema)

    def is_published(self, name: str) -> bool:
        return self.loads(name).last() is not None

    def published_or_empty(self, name: str, schema: Schema) -> DataFrame:
        """Read a report's latest version conformed to ``schema``, or no rows if it is unpublished."""
        if not self.is_published(name):
            return empty_frame(self.spark, schema)
        return conform_to_schema(self.published(name), schema)

    def published(self, name: str, file_format: str = "parquet") -> DataFrame:
        """Read the latest version of a report."""
        loads = self.loads(name)
        if (load_id := loads.last()) is None:
            raise FileNotFoundError(
                f"Nothing has been published at {loads.folder.path}"
            )
        return self.spark.read.load(
            f"{loads.folder.path}/{LOAD_COLUMN}={load_id}", file_format
        )


class _BaseTable:
    """Write and scan logic shared by log tables and keyed tables."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self.loads = warehouse.loads(spec.name)
        self._spark = warehouse.spark
        self._folder = self.loads.folder

    def touched_by(self, rows: DataFrame) -> AffectedValues:
        """Return the partitions that ``rows`` fall into, or None if pruning would not help."""
        if self.spec.blocks is None or not self.loads.exist():
            return None
        return collect_affected_values(rows, self.spec.blocks.start())

    def _file_schema(self) -> Schema:
        return self.spec.columns

    def _scan_schema(self) -> Schema:
        partition_cols = (
            [BLOCK_COLUMN, LOAD_COLUMN] if self.spec.blocks else [LOAD_COLUMN]
        )
        return {**self._file_schema(), **dict.fromkeys(partition_cols, "bigint")}

    def _write(
        self,
        rows: DataFrame,
        name: str | None,
        regroup: bool = False,
        sorted_by_block: bool = False,
    ) -> int:
        """Commit a load and return its ID. ``regroup`` rebalances the rows into well-sized files.

        With ``sorted_by_block``, the rows must include the block column and are not sorted again.
        """
        if self.spec.stamp and self.spec.stamp not in rows.columns:
            rows = rows.withColumn(self.spec.stamp, current_timestamp())
        block_field = {BLOCK_COLUMN: "bigint"} if sorted_by_block else {}
        rows = conform_to_schema(rows, {**self._file_schema(), **block_field})
        with self.loads.committing(name) as load_id:
            if self.spec.blocks:
                block = (
                    col(BLOCK_COLUMN) if sorted_by_block else self.spec.blocks.start()
                )
                rows = rows.withColumns(
                    {BLOCK_COLUMN: block, LOAD_COLUMN: lit(load_id)}
                )
                rows = rows.hint("rebalance", BLOCK_COLUMN) if regroup else rows
                rows.write.partitionBy(BLOCK_COLUMN, LOAD_COLUMN).parquet(
                    self._folder.path, mode="append"
                )
            else:
                rows = rows.hint("rebalance") if regroup else rows
                rows.write.parquet(f"{self._folder.path}/{LOAD_COLUMN}={load_id}")
        return load_id

    def _scan(
        self, touched: AffectedValues = None, with_expired: bool = False
    ) -> DataFrame:
        paths = self._paths(touched) if self.loads.exist() else []
        if not paths:
            return empty_frame(self._spark, self._scan_schema())
        load_filter = self.loads.committed() if with_expired else self.loads.visible()
        reader = self._spark.read.schema(to_ddl(self._scan_schema()))
        return (
            reader.option("basePath", self._folder.path)
            .parquet(*paths)
            .filter(load_filter)
        )

    def _paths(self, touched: AffectedValues) -> list[str]:
        """Return the partition paths for the ``touched`` values, to avoid listing the others."""
        if touched is None or self.spec.blocks is None:
            return [self._folder.path]
        partition_dirs = sorted(
            {block_partition_dir(self.spec.blocks.start_of(value)) for value in touched}
        )
        return [
            f"{self._folder.path}/{name}"
            for name in partition_dirs
            if self._folder.exists(name)
        ]


class LogTable(_BaseTable):
    """An append-only table. A missing table reads as empty."""

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append ``rows`` without a shuffle, unless the named load is already committed."""
        if not self.loads.has(load):
            self._write(rows, load)

    def append_new(
        self,
        rows: DataFrame,
        load: str | None = None,
        stored: DataFrame | None = None,
        cut: RangeSplitter = cut_by_count,
    ) -> None:
        """Deduplicate ``rows`` by key and append those whose key is not in the table yet.

        If the existing rows for these keys (or a superset) have already been read, pass them as
        ``stored``.
        """
        if self.loads.has(load):
            return
        if stored is None:
            stored = self.read(self.touched_by(rows))
        keys = self.spec.keys
        order = [_STORED_COLUMN, *self.spec.newest]
        partitioning = self.spec.blocks
        block = (
            partitioning.start()
            if partitioning and partitioning.column in keys
            else None
        )
        new_df = _winners(rows, stored.select(*keys), keys, order, cut, block)
        self._write(new_df, load, sorted_by_block=block is not None)

    def read(
        self, touched: AffectedValues = None, with_load: bool = False
    ) -> DataFrame:
        """Read all rows, or only the partitions that contain the ``touched`` values."""
        return self._scan(touched).select(
            *self.spec.columns, *([LOAD_COLUMN] if with_load else [])
        )

    def on_storage(self, touched: AffectedValues = None) -> DataFrame:
        """Like ``read``, but include soft-deleted rows whose files still exist."""
        return self._scan(touched, with_expired=True).select(*self.spec.columns)

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream the existing loads (at least one is required). Drain it before the next append."""
        reader = self._spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        stream_df = reader.schema(to_ddl(self._scan_schema())).parquet(
            self._folder.path
        )
        return stream_df.filter(self.loads.visible()).select(*self.spec.columns)


class KeyedTable(_BaseTable):
    """A merge-on-read table with one row per key. A missing table reads as empty.

    Upserts write only the changed rows, and reads resolve the latest version of each key. A lookup
    scans all loads in the affected partitions, but sorts only the rows of the requested keys.
    """

    def _file_schema(self) -> Schema:
        return {**self.spec.columns, _LIVE_COLUMN: "boolean"}

    def read(self, touched: AffectedValues = None) -> DataFrame:
        """Read all current rows, or only the partitions that contain the ``touched`` values."""
        return self._current(self._scan(touched))

    def written_keys(self) -> DataFrame:
        """Return the keys of all rows, including superseded and deleted ones, without a shuffle."""
        return self._scan().select(*self.spec.keys)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys``, which has some or all of the key columns."""
        return self._current(
            semi_join(self._scan(self.touched_by(keys)), keys, keys.columns)
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        latest_df = newest_per_key(
            versions, self.spec.keys, [*self.spec.newest, LOAD_COLUMN, _LIVE_COLUMN]
        )
        return latest_df.filter(_LIVE_COLUMN).select(*self.spec.columns)

    def upsert(
        self,
        rows: DataFrame,
        load: str | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert or replace ``rows``, which must be unique by key.

        Existing rows passed as ``replacing`` are tombstoned in the same commit, unless ``rows``
        contains their key. This is how an alert is cleared once its condition no longer holds.
        """
        if self.loads.has(load):
            return
        changes = rows.select(*self.spec.schema, lit(True).alias(_LIVE_COLUMN))
        if replacing is not None:
            changes = changes.union(replacing.select(*self.spec.schema, lit(False)))
        self._write(changes, load, regroup=True)

    def upsert_changed(self, rows: DataFrame) -> None:
        """Upsert only the rows that would change the table, so that a rerun writes no rows."""
        keys = self.spec.keys
        order_cols = self.spec.newest
        stored = self.read(self.touched_by(rows))
        if order_cols:
            self.upsert(
                _winners(
                    rows,
                    stored.select(*keys, *order_cols),
                    keys,
                    [*order_cols, _STORED_COLUMN],
                )
            )
        else:
            self.upsert(anti_join(rows, stored, list(self.spec.schema)))

    def accumulate(
        self,
        totals: DataFrame,
        load: str,
        merge: Transform,
        finalize: Transform | None = None,
        update_downstream: Callable[[DataFrame], None] | None = None,
        stored: DataFrame | None = None,
    ) -> None:
        """Merge partial aggregates into the stored totals, exactly once per load name.

        ``merge`` aggregates to one row per key, and ``finalize`` adds the derived columns.
        ``update_downstream`` receives the updated rows before they are committed, so a retry is
        either a no-op or sees identical rows. If the existing rows for these keys (or a superset)
        have already been read, pass them as ``stored``.
        """
        if self.loads.has(load):
            return
        with ExitStack() as cache_stack:
            if self.loads.exist():
                cache_stack.enter_context(cached(totals))
                keys = totals.select(*self.spec.keys)
                if stored is None:
                    stored = self.matching(keys)
                else:
                    stored = semi_join(stored, keys, keys.columns)
                totals = merge(stored.select(*totals.columns).unionByName(totals))
            updated_df = finalize(totals) if finalize else totals
            if update_downstream:
                update_downstream(cache_stack.enter_context(cached(updated_df)))
            self.upsert(updated_df, load)

    def compact(self, values: Sequence[int]) -> None:
        """Rewrite the partitions that contain ``values`` as one load, dropping superseded rows."""
        current_df = self.read(values).withColumn(_LIVE_COLUMN, lit(True))
        load_id = self._write(current_df, None, regroup=True)
        for block in {self.spec.blocks.start_of(value) for value in values}:
            self.loads.drop(block, keeping=load_id)


def _winners(
    offered: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cut: RangeSplitter = cut_by_count,
    block: Column | None = None,
) -> DataFrame:
    """Return the ``offered`` rows that rank highest by ``order`` for their key across both inputs.

    One shuffle deduplicates both within the batch and against the table. Large inputs are
    range-partitioned by key before sorting; otherwise each task would sort its entire input split.
    ``block``, which must be derived from the key, is added as a column and used as the first sort key.
    """
    candidates = offered.withColumn(_STORED_COLUMN, lit(False)).unionByName(
        stored.withColumn(_STORED_COLUMN, lit(True)), allowMissingColumns=True
    )
    candidates = cut(candidates, keys)
    if _RANGE_COLUMN in candidates.columns:
        # Spark cannot infer that the key determines the range, and would otherwise shuffle again.
        keys = [*keys, _RANGE_COLUMN]
    if block is not None:
        candidates = candidates.withColumn(BLOCK_COLUMN, block)
        keys = [BLOCK_COLUMN, *keys]
    return (
        newest_per_key(candidates, keys, order)
        .filter(~col(_STORED_COLUMN))
        .drop(_STORED_COLUMN, _RANGE_COLUMN)
    )
