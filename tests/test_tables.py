"""Test that table writes are atomic and preserve committed files."""

from unittest.mock import MagicMock

import pytest

from tests.support import awkward
from tests.support.rows import as_multiset, make_df, to_local_path, snapshot_mtimes
from tillbook import files
from tillbook.schema import TABLES
from tillbook.sources.published import ConcurrentWriteError
from tillbook.sources.tables import LoadId


@pytest.fixture
def numbers(spark):
    return lambda *values: make_df(spark, "n int", [(value,) for value in values])


def read_values(table):
    return sorted(row.n for row in table.read().collect())


def test_create_tables_applies_schemas_and_is_idempotent(spark, store):
    store.create_tables()
    for spec in TABLES:
        assert store.table(spec.name).exists
        assert (
            store.table(spec.name).read().schema == spec.schema
            and store.table(spec.name).read().isEmpty()
        )
    store.table("ventas").append(make_df(spark, "ventas", awkward.SALES))
    mtimes_before = snapshot_mtimes(to_local_path(store.uri))
    store.create_tables()
    assert snapshot_mtimes(to_local_path(store.uri)) == mtimes_before


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.table("absent").read()


def test_replace_overwrites_rows_and_schema_and_can_read_from_same_table(
    store, numbers
):
    table = store.table("t")
    table.replace(numbers(1, 2))
    old_snapshot = table.read()
    assert table.replace(old_snapshot.selectExpr("string(n + 1) AS n")) == 2
    assert read_values(table) == ["2", "3"] and as_multiset(
        old_snapshot
    ) == as_multiset(numbers(1, 2))


def test_append_preserves_existing_files_and_rejects_type_mismatch(spark, store):
    table = store.table("t")
    table.append(make_df(spark, "n int, text string", [(1, "a")]))
    mtimes_before = snapshot_mtimes(to_local_path(table.uri))
    table.append(make_df(spark, "text string, n int", [("b", 2)]))
    assert (
        read_values(table) == [1, 2]
        and mtimes_before.items() <= snapshot_mtimes(to_local_path(table.uri)).items()
    )
    with pytest.raises(ValueError, match="holds"):
        table.append(make_df(spark, "n bigint, text string", [(3, "c")]))


def test_append_allows_new_and_missing_columns(spark, store, numbers):
    table = store.table("t")
    for df in (
        numbers(1),
        make_df(spark, "source string, n int", [("b", 2)]),
        numbers(3),
    ):
        table.append(df)
    assert as_multiset(table.read()) == as_multiset([(1, None), (2, "b"), (3, None)])


def test_append_is_idempotent_per_load_id(store, numbers):
    table = store.table("t")
    for source, batch_id in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        table.append(numbers(batch_id), LoadId(source, batch_id))
    assert read_values(table) == [0, 0, 1]


def test_partitions_are_read_and_replaced_independently_and_partitioning_persists(
    store, numbers
):
    store.table("t", partition_by="concat('a/b: %', nullif(n div 10, 0))").replace(
        numbers(1, 11, 12, 21)
    )
    table = store.table("t")
    unaffected_dirs = table.partitions()["none"]
    affected_partitions = table.partitions_of(numbers(13, 22))
    assert as_multiset(table.read(affected_partitions)) == as_multiset(
        numbers(11, 12, 21)
    )
    table.replace_partitions(affected_partitions, numbers(13))
    assert (
        read_values(table) == [1, 13] and table.partitions()["none"] == unaffected_dirs
    )


def test_compaction_preserves_rows_and_load_ids_and_supersedes_old_directories(
    store, numbers
):
    table = store.table("t")
    for batch_id in range(3):
        table.append(numbers(batch_id), LoadId("a", batch_id))
    (old_dirs,) = table.partitions().values()
    assert table.superseded() == []
    table.compact()
    assert (
        read_values(table) == [0, 1, 2]
        and table.has(LoadId("a", 2))
        and table.superseded() == old_dirs
    )


def test_compaction_respects_target_file_size_and_skips_compact_partitions(
    spark, store
):
    table = store.table("t", partition_by="id < 0")
    target_bytes = 40_000
    table.append(spark.range(-1, 0).selectExpr("id", "xxhash64(id) AS noise"))
    for batch_id in range(10):
        table.append(
            spark.range(1000 * batch_id, 1000 * batch_id + 1000).selectExpr(
                "id", "xxhash64(id) AS noise"
            )
        )
    rows = as_multiset(table.read())
    unaffected_dirs = table.partitions()["true"]
    partition_bytes = sum(table.file_sizes()["false"])
    assert table.compact(target_bytes) == 10_000
    assert (
        as_multiset(table.read()) == rows
        and table.partitions()["true"] == unaffected_dirs
    )
    assert (
        1 < len(table.file_sizes()["false"]) <= 2 * partition_bytes / target_bytes
        and max(table.file_sizes()["false"]) < 1.3 * target_bytes
    )
    mtimes_before = snapshot_mtimes(to_local_path(table.uri))
    assert (
        table.compact(target_bytes) == 0
        and snapshot_mtimes(to_local_path(table.uri)) == mtimes_before
    )


def test_interrupted_compaction_leaves_table_unchanged(store, numbers, monkeypatch):
    table = store.table("t")
    for batch_id in range(3):
        table.append(numbers(batch_id))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_bytes", MagicMock(side_effect=KeyboardInterrupt))
        table.compact()
    assert (
        read_values(table) == [0, 1, 2]
        and table.compact() == 3
        and read_values(table) == [0, 1, 2]
    )


def test_concurrent_write_is_detected(store, numbers):
    table = store.table("t")
    with pytest.raises(ConcurrentWriteError), table.draft():
        store.table("t").replace(numbers(1))
    assert read_values(table) == [1]
