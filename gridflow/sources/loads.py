"""Marker-file commit protocol that makes table appends safe to retry.

Every write is a *load*: a plain append under ``<table>/[block=N/]load=<id>``. A marker in
``_pending`` hides the load while it is written, and moving that marker to ``_loads`` commits it. A
load may be named, for example after its micro-batch, so that a retry can detect that it is already
committed. Nothing is overwritten, so a job that fails at any point leaves its tables in their last
committed state. IDs increment from 1, and ``_begun`` holds a marker for each allocated ID.
"""

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

from gridflow.functions.labels import constant_array
from gridflow.sources.files import Folder

LOAD_COLUMN = "load"
BLOCK_COLUMN = "block"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def block_partition_dir(block: int | None) -> str:
    return f"{BLOCK_COLUMN}={_NULL_PARTITION if block is None else block}"


def _load_path(block: int, load_id: int | None) -> str:
    return f"{block_partition_dir(block)}/{LOAD_COLUMN}={load_id}"


class LoadStore:
    """Tracks the loads in a table's directory. Supports only one writer at a time."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written_in_this_run: set[int] = set()

    def exist(self) -> bool:
        """Return whether the table may contain a committed load."""
        return self.folder.exists("_loads")

    def has(self, name: str | None) -> bool:
        """Return whether a load with the given name has been committed."""
        return name is not None and bool(self.folder.children(f"_loads/{name}"))

    @contextmanager
    def committing(self, name: str | None) -> Iterator[int]:
        """Yield the next load ID and commit the load if the ``with`` block succeeds."""
        max_load_id = self._highest()
        load_id = max([max_load_id, *self._pending()]) + 1
        name = name or str(load_id)
        self._written_in_this_run.add(load_id)
        self.folder.touch(f"_pending/{name}@{load_id}")
        for allocated_id in range(max_load_id + 1, load_id + 1):
            self.folder.touch(f"_begun/{allocated_id}")
        yield load_id
        self.folder.rename(f"_pending/{name}@{load_id}", f"_loads/{name}/{load_id}")

    def committed(self) -> Column:
        """Return a partition filter that matches only the loads committed so far.

        A load's ``_pending`` marker is written before its ``_begun`` marker, so reading the highest
        ID before listing pending loads ensures that no uncommitted load is included.
        """
        return (col(LOAD_COLUMN) <= self._highest()) & ~col(LOAD_COLUMN).isin(
            self._pending()
        )

    def visible(self) -> Column:
        """Return a partition filter that matches committed loads that have not expired."""
        if not (cutoffs := self._expired_on_storage()):
            return self.committed()
        blocks, load_ids = (
            constant_array(ids, "bigint") for ids in (cutoffs, cutoffs.values())
        )
        cutoff_id = try_element_at(map_from_arrays(blocks, load_ids), col(BLOCK_COLUMN))
        return self.committed() & (col(LOAD_COLUMN) > coalesce(cutoff_id, lit(0)))

    def last(self) -> int | None:
        """Return the ID of the latest committed load, if any."""
        allocated_ids = range(self._highest(), 0, -1)
        pending_ids = self._pending()
        return next(
            (load_id for load_id in allocated_ids if load_id not in pending_ids), None
        )

    def blocks_on_storage(self) -> list[int]:
        """Return the blocks that have files, whether or not they are visible to readers."""
        return [
            block for block in self._numbered(BLOCK_COLUMN) if self._in_block(block)
        ]

    def blocks_of(self, load_id: int | None) -> list[int]:
        """Return the blocks that the given load wrote to."""
        return [
            block
            for block in self._numbered(BLOCK_COLUMN)
            if self.folder.exists(_load_path(block, load_id))
        ]

    def expired_blocks(self) -> list[int]:
        """Return the blocks in which any load has ever been soft-deleted."""
        return list(self._expired_through())

    def blocks(self) -> list[int]:
        """Return the blocks that have not been dropped."""
        cutoffs = self._expired_through()
        return [
            block
            for block in self._numbered(BLOCK_COLUMN)
            if block not in cutoffs
            or max(self._in_block(block), default=0) > cutoffs[block]
        ]

    def drop(self, block: int, keeping: int | None = None) -> None:
        """Drop all loads in a block except the one with ID ``keeping``.

        Files written by this run are deleted. This run does not own files from earlier runs, so
        they are soft-deleted: an expiry marker hides them from readers, and ``expired_folders``
        lists them for the storage administrator.
        """
        dropped_ids = set(self._in_block(block)) - {keeping}
        if earlier_load_ids := dropped_ids - self._written_in_this_run:
            self.folder.touch(f"_expired/{block}_{max(earlier_load_ids)}")
        for load_id in sorted(dropped_ids & self._written_in_this_run):
            self.folder.remove(_load_path(block, load_id))
        if dropped_ids and not self.folder.children(block_partition_dir(block)):
            self.folder.remove(block_partition_dir(block))

    def expired_folders(self) -> list[str]:
        """Return the directories of soft-deleted loads whose files are still in storage."""
        return [
            f"{self.folder.path}/{_load_path(block, load_id)}"
            for block, cutoff_id in self._expired_through().items()
            for load_id in self._in_block(block)
            if load_id <= cutoff_id
        ]

    def _highest(self) -> int:
        """Find the highest allocated ID by binary search, as listing all markers scales poorly."""

        def is_unallocated(load_id: int) -> bool:
            return not self.folder.exists(f"_begun/{load_id}")

        upper_bound = 1
        while not is_unallocated(upper_bound):
            upper_bound *= 4
        return bisect_left(range(1, upper_bound), True, key=is_unallocated)

    def _pending(self) -> list[int]:
        markers = (marker.rsplit("@", 1) for marker in self.folder.children("_pending"))
        # Object stores rename by copying, so an interrupted rename can leave both markers in place.
        return [
            int(load_id)
            for name, load_id in markers
            if not self.folder.exists(f"_loads/{name}/{load_id}")
        ]

    def _expired_through(self) -> dict[int, int]:
        markers = (marker.split("_") for marker in self.folder.children("_expired"))
        return dict(sorted((int(block), int(load_id)) for block, load_id in markers))

    def _expired_on_storage(self) -> dict[int, int]:
        cutoffs = self._expired_through().items()
        return {
            block: cutoff_id
            for block, cutoff_id in cutoffs
            if min(self._in_block(block), default=cutoff_id + 1) <= cutoff_id
        }

    def _in_block(self, block: int) -> list[int]:
        return self._numbered(LOAD_COLUMN, block_partition_dir(block))

    def _numbered(self, column: str, parent_dir: str = "") -> list[int]:
        partitions = (name.partition("=") for name in self.folder.children(parent_dir))
        return [
            int(value)
            for name, _, value in partitions
            if name == column and value != _NULL_PARTITION
        ]
