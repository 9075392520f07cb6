"""Test that table changes are committed atomically."""

from __future__ import annotations

import atexit

import pytest

from basketry.errors import BasketryError, ConcurrentChangeError, MissingTableError
from basketry.sources import scratch
from basketry.sources.files import HadoopFileSystem
from basketry.sources.scratch import (
    CHECKPOINT_SETTING,
    create_local_dataframe,
    materialize,
    replace_materialized,
)
from basketry.sources.store import TableStore
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from tests.comparing import to_multiset


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(
        spark, records, "value string, part bigint"
    )


def test_changes_are_invisible_until_commit(store, rows):
    with store.change() as txn:
        txn.replace("first", rows(("a", 1)))
        txn.replace("second", rows(("b", 2)))
        assert to_multiset(txn.read("first")) == to_multiset([("a", 1)])
        assert not store.latest().tables
    assert set(TableStore(store.spark, store.root).latest().tables) == {
        "first",
        "second",
    }


def test_failed_write_rolls_back_transaction(store, rows):
    with store.change() as txn:
        txn.replace("table", rows(("old", 1)))
    failing_df = rows(("new", 1), ("new", 0)).selectExpr("value", "1 DIV part AS part")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), store.change() as txn:
        txn.replace("other", rows(("new", 1)))
        txn.replace("table", failing_df)
    assert to_multiset(store.read("table")) == to_multiset([("old", 1)])
    assert "other" not in store.latest()


def test_reader_is_isolated_from_later_commits(store, rows):
    with store.change() as txn:
        txn.replace("table", rows(("old", 1)))
    previous_release = store.latest()
    with store.change() as txn:
        txn.replace("table", rows(("new", 1)))
    assert to_multiset(previous_release.read("table")) == to_multiset([("old", 1)])
    assert store.unused_folders() == [
        f"{store.root}/{previous_release.table('table').folders[0]}"
    ]


def test_second_concurrent_commit_is_rejected(store, rows):
    concurrent_store = TableStore(store.spark, store.root)
    with pytest.raises(ConcurrentChangeError), store.change() as slow_txn:
        slow_txn.replace("table", rows(("slow", 1)))
        with concurrent_store.change() as quick_txn:
            quick_txn.replace("table", rows(("quick", 1)))
    assert to_multiset(store.read("table")) == to_multiset([("quick", 1)])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(store, rows):
    with store.change() as txn:
        txn.replace("table", rows(("a", 1), ("b", 2), ("c", 3), ("d", None)), "part")
    unchanged_folders = store.latest().table("table").folders_of([1])
    with store.change() as txn:
        txn.replace_partitions(
            "table", rows(("B", 2), ("D", None)), "part", [2, 3, None]
        )
    release = store.latest()
    expected = to_multiset([("a", 1), ("B", 2), ("D", None)])
    assert release.table("table").folders_of([1]) == unchanged_folders
    assert (
        to_multiset(release.read("table"))
        == to_multiset(store.spark.sql(release.sql("table")))
        == expected
    )
    assert to_multiset(release.read("table", [None, 9])) == to_multiset([("D", None)])


@pytest.mark.parametrize(("partition_by", "folders"), [(None, 1), ("part", 3)])
def test_compaction_merges_appends_and_preserves_rows(
    store, rows, partition_by, folders
):
    batches = [[("a", 1), ("b", None), ("c", 2)], [("a", 1), ("d", None)]]
    with store.change() as txn:
        for batch in batches:
            assert to_multiset(
                txn.append("table", rows(*batch), partition_by)
            ) == to_multiset(batch)
    assert to_multiset(store.spark.sql(store.latest().sql("table"))) == to_multiset(
        batches[0] + batches[1]
    )
    with store.change() as txn:
        txn.compact("table", small_bytes=10)
        assert txn.tables == store.latest().tables
        txn.compact("table")
    assert len(store.latest().table("table").folders) == folders
    assert to_multiset(store.read("table")) == to_multiset(batches[0] + batches[1])


def test_missing_table_raises_and_declared_table_is_empty(store):
    with pytest.raises(MissingTableError):
        store.read("table")
    with store.change() as txn:
        txn.declare("table", "ids array<bigint>")
    for empty_df in (store.read("table"), store.spark.sql(store.latest().sql("table"))):
        assert (empty_df.dtypes, empty_df.count()) == ([("ids", "array<bigint>")], 0)


def test_warehouse_views_track_latest_release_and_can_be_restored(
    spark, warehouse, rows
):
    view = f"{warehouse.name}.notes"
    for value in ("old", "new"):
        with warehouse.change() as txn:
            txn.replace("notes", rows((value, 1)))
        assert to_multiset(spark.table(view)) == to_multiset([(value, 1)])
    spark.sql(f"DROP VIEW {view}")
    Warehouse(spark, warehouse.name).register_views()
    assert to_multiset(spark.table(view)) == to_multiset([("new", 1)])
    with warehouse.change() as txn:
        txn.drop("notes")
    assert not spark.catalog.tableExists(view)


def test_warehouse_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, "shop LOCATION '/elsewhere'")


def test_materialize_writes_to_configured_checkpoint_dir(configure, tmp_path, rows):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(CHECKPOINT_SETTING, tmp_path)
    files = materialize(rows(("a", 1)), "step").inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.basketry.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(BasketryError, match="all executors share"):
        scratch.new_scratch_folder(spark.newSession(), "step")


def test_replace_materialized_deletes_previous_iteration_but_keeps_input_table(
    spark, store, rows
):
    with store.change() as txn:
        input_df = txn.replace("given", rows(("a", 1)))
    first_df = replace_materialized(input_df, input_df, "pass")
    (first_file,) = first_df.inputFiles()
    assert to_multiset(replace_materialized(first_df, first_df, "pass")) == to_multiset(
        [("a", 1)]
    )
    assert not HadoopFileSystem(spark, first_file).exists(first_file)
    assert to_multiset(store.read("given")) == to_multiset([("a", 1)])


def test_scratch_database_is_dropped_on_exit(spark, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr(atexit, "register", lambda *call: exit_handlers.append(call))
    name = create_scratch_warehouse(spark).name
    assert spark.catalog.databaseExists(name)
    for handler, *args in exit_handlers:
        handler(*args)
    assert not spark.catalog.databaseExists(name)
