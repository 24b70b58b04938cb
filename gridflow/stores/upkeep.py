"""Warehouse maintenance: compacting tables and listing expired folders."""

from collections.abc import Sequence

from gridflow.schemas import METER_TOPIC
from gridflow.sources.tables import Warehouse
from gridflow.stores.districts import (
    CYCLE_PROGRESS,
    DISTRICT_ALERTS,
    DISTRICT_HISTORY,
    DISTRICT_LOAD,
    REPRESENTATION,
)
from gridflow.stores.forecasts import COMPARISONS, FORECASTS
from gridflow.stores.ledger import LEDGER
from gridflow.stores.quality import QUALITY_ALERTS, QUALITY_REPORT
from gridflow.stores.raw import LANDING_TABLES, RETAINED_READINGS

# Tables that are partitioned by cycle and receive frequent upserts.
_UPSERTED_TABLES = (
    DISTRICT_LOAD,
    DISTRICT_ALERTS,
    CYCLE_PROGRESS,
    REPRESENTATION,
    QUALITY_REPORT,
    QUALITY_ALERTS,
    DISTRICT_HISTORY,
    LEDGER,
    FORECASTS,
    COMPARISONS,
)
_PURGED_TABLES = (LANDING_TABLES[METER_TOPIC], RETAINED_READINGS)


def compact_cycles(warehouse: Warehouse, cycles: Sequence[int]) -> None:
    """Compact the given cycles, dropping superseded rows. Must not run while a flow is writing."""
    for table in map(warehouse.keyed, _UPSERTED_TABLES):
        if table.loads.exist():
            table.compact(cycles)


def expired_folders(warehouse: Warehouse) -> list[str]:
    """List folders made obsolete by a purge or compaction but not yet deleted from storage."""
    table_loads = (
        warehouse.loads(spec.name) for spec in (*_PURGED_TABLES, *_UPSERTED_TABLES)
    )
    return [folder for loads in table_loads for folder in loads.expired_folders()]
