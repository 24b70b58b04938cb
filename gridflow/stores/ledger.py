"""The cycle ledger, which closes cycles and later purges their raw readings."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    when,
)

from gridflow.functions.labels import constant_array
from gridflow.operators import cycles
from gridflow.operators.joins import broadcast_if_small
from gridflow.schemas import (
    CONCENTRATOR_TOPIC,
    DISTRIBUTOR_TOPIC,
    INPUT_SCHEMAS,
    METER_TOPIC,
    empty_frame,
)
from gridflow.session import reliable_checkpoint
from gridflow.sources.tables import (
    LOAD_COLUMN,
    LogTable,
    TableSpec,
    AffectedValues,
    Warehouse,
    collect_affected_values,
)
from gridflow.stores.layout import DAILY_PARTITIONING
from gridflow.stores.raw import LANDING_TABLES

LEDGER = TableSpec(
    "cycle_ledger",
    {
        **INPUT_SCHEMAS["cycle_ledger"],
        "closing_seq": "bigint",
        **dict.fromkeys(cycles.AUDIT_COUNT_COLUMNS, "bigint"),
        "late_meter_count": "bigint",
        **dict.fromkeys(cycles.READING_COUNT_COLUMNS, "bigint"),
        "counted_through_load": "bigint",
        "raw_meter_deleted_at": "timestamp",
        "deleted_meter_documents": "bigint",
        "hidden_meter_documents": "bigint",
        "purged_through_load": "bigint",
    },
    keys=("cycle_id",),
    blocks=DAILY_PARTITIONING,
    stamp="updated_at",
)


class CycleLedger:
    """The persisted state of every cycle."""

    def __init__(self, warehouse: Warehouse, opening: DataFrame | None = None):
        """Open the ledger, seeding it with the ``opening`` entries if it does not exist yet."""
        self._warehouse = warehouse
        self._table = warehouse.keyed(LEDGER)
        if opening is not None and not self._table.loads.exist():
            self._record(opening)

    def read(self, affected_cycles: AffectedValues = None) -> DataFrame:
        return self._table.read(affected_cycles)

    def audits(self, affected_cycles: AffectedValues = None) -> DataFrame:
        """Return the entries of cycles that were closed by an ingested message and audited at close."""
        return self.read(affected_cycles).filter(col("closing_seq").isNotNull())

    def catch_up(
        self,
        concentrators: DataFrame,
        distributors: DataFrame,
        readings: DataFrame,
        expected: int,
    ) -> DataFrame:
        """Close, as of now, the open cycles reported by ``expected`` concentrators and return them."""
        complete_df = cycles.find_fully_reported_cycles(
            concentrators, self.read(), expected
        )
        audit_df = cycles.complete_with_audit_counts(
            complete_df, cycles.union_arrivals(concentrators, distributors, readings)
        )
        closed_df = self._warehouse.publish("newly_closed_cycles", audit_df)
        self._record(
            closed_df.withColumns(
                {"completed_at": current_timestamp(), "raw_meter_deleted": lit(False)}
            )
        )
        return closed_df

    def last_landed_cycles(self) -> AffectedValues:
        """Return the cycles that have readings or concentrator reports in the latest load."""
        reports, _, readings = self._landed()
        recent_df = reports.read(
            reports.loads.blocks_of(reports.loads.last()), with_load=True
        )
        reported_ids = collect_affected_values(
            recent_df.filter(col(LOAD_COLUMN) == reports.loads.last()), "cycle_id"
        )
        if reported_ids is None:
            return None
        return list(
            {*reported_ids, *readings.loads.blocks_of(readings.loads.last())} - {None}
        )

    def close(
        self,
        expected: int,
        affected_cycles: AffectedValues = None,
        on_close: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Close the ingested cycles reported by ``expected`` concentrators; 0 disables closing.

        A cycle is audited as of the message that completed it, and subsequent readings are counted
        as late. Each entry stores the last counted load as a high-water mark, so the result does not
        depend on how often this is called. ``on_close`` receives new entries before they are written.
        """
        if expected < 1:
            return
        readings = self._landed()[-1]
        entries = self.read(affected_cycles)
        audited_df = self.audits(affected_cycles)
        grouped_readings = readings.read(affected_cycles, with_load=True).groupBy(
            "cycle_id", LOAD_COLUMN
        )
        new_late_counts = (
            grouped_readings.agg(*cycles.late_count_aggregates())
            .join(audited_df.select("cycle_id", "counted_through_load"), "cycle_id")
            .filter(col(LOAD_COLUMN) > col("counted_through_load"))
        )
        changes = cycles.add_late_counts(audited_df, new_late_counts)
        if (
            closed_df := self._newly_closed(affected_cycles, entries, expected)
        ) is not None:
            if on_close:
                on_close(closed_df := reliable_checkpoint(closed_df))
            changes = changes.unionByName(closed_df, allowMissingColumns=True)
        self._record(
            changes.withColumn("counted_through_load", lit(readings.loads.last() or 0))
        )

    def purge(
        self,
        readings: LogTable,
        now: Column | None,
        grace_period: timedelta = cycles.PURGE_GRACE_PERIOD,
    ) -> None:
        """Delete the raw readings of purgeable cycles, including late arrivals, and update the ledger.

        ``readings`` must have one partition per cycle. Rows are first recorded as soft-deleted, and
        count as deleted only once their files are removed. A run does not remove files written by an
        earlier run, so ``raw_meter_deleted`` stays false for those cycles until a later purge finds
        the files gone. An interrupted purge can be retried without double-counting rows.
        """
        loads = readings.loads
        visible_ids = loads.blocks()
        stored_ids = loads.blocks_on_storage()
        # A running stream purges after every batch, so avoid scanning the ledger's full history.
        recent_ids = (
            [*visible_ids, *loads.expired_blocks()]
            if visible_ids and now is not None
            else None
        )
        is_deletion_unrecorded = ~col("raw_meter_deleted") & ~_is_in_cycles(stored_ids)
        pending_df = self.read(recent_ids).filter(
            _is_in_cycles(visible_ids) | is_deletion_unrecorded
        )
        purgeable_df = cycles.get_purgeable_cycles(pending_df, now, grace_period)
        # Collects one ID per partition to drop: at most 96 per day, regardless of grid size.
        purgeable_ids = [
            row.cycle_id for row in purgeable_df.select("cycle_id").collect()
        ]
        if not purgeable_ids:
            return
        self._record(
            _with_soft_delete_counts(
                purgeable_df, readings.read(purgeable_ids, with_load=True)
            )
        )
        for cycle_id in set(purgeable_ids).intersection(visible_ids):
            loads.drop(cycle_id)
        remaining_ids = set(purgeable_ids).intersection(loads.blocks_on_storage())
        entries = self.read(purgeable_ids).filter(_is_in_cycles(purgeable_ids))
        self._record(
            _with_deletion_counts(
                entries, readings.on_storage(list(remaining_ids)), list(remaining_ids)
            )
        )

    def _landed(self) -> list[LogTable]:
        topics = (CONCENTRATOR_TOPIC, DISTRIBUTOR_TOPIC, METER_TOPIC)
        return [self._warehouse.log(LANDING_TABLES[topic]) for topic in topics]

    def _newly_closed(
        self, affected_cycles: AffectedValues, entries: DataFrame, expected: int
    ) -> DataFrame | None:
        """Build entries for the affected cycles that are fully reported but still open, if any."""
        tables = self._landed()
        complete_df = cycles.find_fully_reported_cycles(
            tables[0].read(affected_cycles), entries, expected
        )
        cycle_ids = [row.cycle_id for row in complete_df.select("cycle_id").collect()]
        if not cycle_ids:
            return None
        landing_dfs = [
            table.read(cycle_ids).filter(_is_in_cycles(cycle_ids)) for table in tables
        ]
        closing_messages = broadcast_if_small(
            cycles.find_closing_messages(landing_dfs[0], expected)
        )
        return (
            cycles.audit_cycles_at_close(
                closing_messages, cycles.union_arrivals(*landing_dfs)
            )
            .join(
                cycles.count_readings_at_close(closing_messages, landing_dfs[-1]),
                "cycle_id",
                "left",
            )
            .fillna(0, list(cycles.READING_COUNT_COLUMNS))
            .withColumn("raw_meter_deleted", lit(False))
        )

    def _record(self, entries: DataFrame) -> None:
        empty_df = empty_frame(entries.sparkSession, LEDGER.schema)
        self._table.upsert(empty_df.unionByName(entries, allowMissingColumns=True))


def _is_in_cycles(cycle_ids: Sequence[int]) -> Column:
    return array_contains(constant_array(cycle_ids, "bigint"), col("cycle_id"))


def _count(column_name: str) -> Column:
    return coalesce(column_name, lit(0))


def _with_soft_delete_counts(purgeable_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the readings loaded since the last purge to each purgeable cycle's soft-delete count."""
    new_count = F.sum(
        when(col(LOAD_COLUMN) > _count("purged_through_load"), col("count"))
    )
    return (
        purgeable_df.join(readings.groupBy("cycle_id", LOAD_COLUMN).count(), "cycle_id")
        .groupBy(*purgeable_df.columns)
        .agg(new_count.alias("uncounted"), F.max(LOAD_COLUMN).alias("last_load"))
        .withColumns(
            {
                "raw_meter_deleted": lit(False),
                "hidden_meter_documents": _count("hidden_meter_documents")
                + _count("uncounted"),
                "purged_through_load": greatest("last_load", "purged_through_load"),
            }
        )
    )


def _with_deletion_counts(
    entries: DataFrame, remaining_df: DataFrame, cycles_with_files: Sequence[int]
) -> DataFrame:
    """Count soft-deleted readings as deleted, except those still on storage in ``remaining_df``."""
    deleted_count = _count("hidden_meter_documents") - _count("left")
    is_fully_deleted = ~_is_in_cycles(cycles_with_files)
    return entries.join(
        cycles.count_rows_per_cycle(remaining_df, "left"), "cycle_id", "left"
    ).withColumns(
        {
            "raw_meter_deleted": is_fully_deleted,
            "raw_meter_deleted_at": when(is_fully_deleted, current_timestamp()),
            "deleted_meter_documents": _count("deleted_meter_documents")
            + deleted_count,
            "hidden_meter_documents": _count("left"),
        }
    )
