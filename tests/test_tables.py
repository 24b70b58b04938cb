import time
from dataclasses import replace
from pathlib import Path

import pytest

from gridflow.inputs import read_input
from gridflow.sources.files import Folder
from gridflow.sources.tables import BlockPartitioning, TableSpec, Warehouse
from tests.builders import values
from tests.compare import physical_plan

SPEC = TableSpec(
    "things",
    {"cycle_id": "bigint", "name": "string", "amount": "bigint"},
    keys=("cycle_id", "name"),
    blocks=BlockPartitioning("cycle_id", 1),
    stamp="written_at",
)


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "cycle_id bigint, name string, amount bigint"
    )


def read_table_rows(table):
    return values(table.read(), *SPEC.schema)


def list_data_files(warehouse):
    return sorted(Path(warehouse.root).rglob("*.parquet"))


def test_missing_tables_read_as_empty_but_missing_directory_raises(
    spark, tmp_path, warehouse
):
    for table in (warehouse.log(SPEC), warehouse.keyed(SPEC)):
        assert table.read().columns == [*SPEC.schema, "written_at"]
        assert read_table_rows(table) == []
    assert read_input(spark, str(tmp_path), "district_reports").count() == 0
    with pytest.raises(FileNotFoundError):
        read_input(spark, str(tmp_path / "mistyped"), "district_reports")


def test_appending_a_named_load_is_idempotent(warehouse, things):
    table = warehouse.log(SPEC)
    for load_name in ("first", "second", "first"):
        table.append(things((1, load_name, 0)), load_name)

    assert read_table_rows(table) == [(1, "first", 0), (1, "second", 0)]


def test_uncommitted_load_is_not_visible(warehouse, things, monkeypatch):
    def fail_rename(*_):
        raise ConnectionError

    table = warehouse.log(SPEC)
    table.append(things((1, "kept", 0)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", fail_rename)
        table.append(things((1, "retried", 0)), "load")
    assert read_table_rows(table) == [(1, "kept", 0)]

    table.append(things((1, "retried", 0)), "load")
    assert read_table_rows(table) == [(1, "kept", 0), (1, "retried", 0)]


def test_load_is_committed_once_its_marker_is_copied(warehouse, things, monkeypatch):
    monkeypatch.setattr(
        Folder, "rename", lambda folder, _, new_name: folder.touch(new_name)
    )
    table = warehouse.log(SPEC)
    for _ in range(2):
        table.append(things((1, "once", 0)), "load")

    assert read_table_rows(table) == [(1, "once", 0)]


def test_append_new_deduplicates_with_null_safe_keys(warehouse, things):
    table = warehouse.log(SPEC)
    table.append_new(things((1, "a", 1), (1, "a", 1), (None, None, 1)))
    table.append_new(things((1, "a", 2), (2, "a", 2), (None, None, 2)))

    assert read_table_rows(table) == [(None, None, 1), (1, "a", 1), (2, "a", 2)]


def test_upsert_updates_and_deletes_without_affecting_other_keys(warehouse, things):
    table = warehouse.keyed(SPEC)
    table.upsert(things((1, "a", 1), (1, "b", 1), (1, None, 1), (2, "a", 1)))
    first_cycle_df = table.matching(things((1, None, None)).select("cycle_id"))
    table.upsert(things((1, None, None), (1, "c", 2)), replacing=first_cycle_df)
    assert read_table_rows(table) == [(1, None, None), (1, "c", 2), (2, "a", 1)]

    table.upsert(things((1, "a", 3)))
    assert (1, "a", 3) in read_table_rows(table)


def test_unchanged_rows_are_not_rewritten(warehouse, things):
    table = warehouse.keyed(SPEC)
    table.upsert_changed(things((1, "a", None), (1, None, 1)))
    files = list_data_files(warehouse)
    table.upsert_changed(things((1, "a", None), (1, None, 1)))
    assert list_data_files(warehouse) == files

    table.upsert_changed(things((1, "a", 5)))
    assert read_table_rows(table) == [(1, None, 1), (1, "a", 5)]


def test_upsert_ignores_stale_out_of_order_rows(warehouse, things):
    table = warehouse.keyed(replace(SPEC, newest=["amount"]))
    table.upsert_changed(things((1, "a", 5), (1, "a", 4), (1, "b", 5)))
    table.upsert_changed(things((1, "a", 3), (1, "b", 6)))

    assert read_table_rows(table) == [(1, "a", 5), (1, "b", 6)]


def test_lookup_prunes_unrelated_partitions(warehouse, things):
    table = warehouse.keyed(SPEC)
    table.upsert(things((1, "a", 1), (2, "a", 1), (3, "a", 1)))

    files = table.read(table.touched_by(things((2, "z", 0), (9, "z", 0)))).inputFiles()

    assert files and all("/block=2/" in file for file in files)


def test_dropping_a_partition_deletes_only_files_from_the_current_run(
    spark, warehouse, things
):
    warehouse.log(SPEC).append(things((1, "earlier run", 0), (2, "other cycle", 0)))
    previous_run_files = list_data_files(warehouse)
    table = Warehouse(spark, warehouse.root).log(SPEC)
    table.append(things((1, "this run", 0)))

    table.loads.drop(1)

    assert read_table_rows(table) == [(2, "other cycle", 0)]
    assert list_data_files(warehouse) == previous_run_files
    assert table.loads.expired_folders() == [str(previous_run_files[0].parent)]
    assert table.loads.blocks() == [2]
    table.append(things((1, "straggler", 0)))
    assert read_table_rows(table) == [(1, "straggler", 0), (2, "other cycle", 0)]
    assert table.loads.blocks() == [1, 2]


def test_compaction_keeps_exactly_the_current_rows(spark, warehouse, things):
    table = warehouse.keyed(SPEC)
    table.upsert(things((1, "a", 1), (1, "b", 1), (2, "a", 1)))
    table.upsert(things((1, "a", 2), (2, "a", 2)), replacing=things((1, "b", 1)))
    rows_before = values(table.read(), *SPEC.columns)

    table.compact([1])

    assert values(table.read(), *SPEC.columns) == rows_before
    raw_df = spark.read.parquet(table.loads.folder.path)
    assert values(raw_df, "cycle_id", "amount") == [(1, 2), (2, 1), (2, 2)]


def test_published_report_returns_only_latest_version_even_if_empty(warehouse, things):
    assert not warehouse.is_published("report")
    warehouse.publish("report", things((1, "old", 0)))
    warehouse.publish("report", things((2, "new", 0)))
    assert values(warehouse.published("report"), "name") == [("new",)]

    warehouse.publish("report", things())
    assert values(warehouse.published("report"), "name") == []


def test_last_write_wins_despite_clock_rollback(warehouse, things, monkeypatch):
    warehouse.keyed(SPEC).upsert(things((1, "a", 1)))
    monkeypatch.setattr(time, "time_ns", lambda: 0)

    Warehouse(warehouse.spark, warehouse.root).keyed(SPEC).upsert(things((1, "a", 2)))

    assert read_table_rows(warehouse.keyed(SPEC)) == [(1, "a", 2)]


def test_reader_snapshot_excludes_later_loads(spark, warehouse, things):
    table = warehouse.log(SPEC)
    table.append(things((1, "before", 0)))
    snapshot_filter = table.loads.visible()

    table.append(things((1, "after", 0)))

    raw_df = spark.read.parquet(table.loads.folder.path)
    assert values(raw_df.filter(snapshot_filter), "name") == [("before",)]


def test_load_ids_increment_past_abandoned_loads(warehouse):
    loads = warehouse.loads("things")
    loads.folder.touch("_pending/crashed@1")

    for expected_id in range(2, 20):
        with loads.committing(None) as load_id:
            assert (load_id, loads.last()) == (
                expected_id,
                expected_id - 1 if expected_id > 2 else None,
            )


def test_lookup_filters_keys_before_ranking_versions(warehouse, things):
    table = warehouse.keyed(SPEC)
    table.upsert(things((1, "a", 1)))

    plan = physical_plan(table.matching(things((1, "a", 0)).select(*SPEC.keys)))

    assert plan.rindex("Window") < plan.index("LeftSemi")
