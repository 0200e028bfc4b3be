"""Tests for warehouse tables, input folders and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from quartermill.catalog import compact_table, run_sql
from quartermill.sources import files
from quartermill.sources.inputs import DataFolder
from quartermill.sources.scratch import materialize, new_scratch_path
from quartermill.sources.tables import ConcurrentWriteError, KeyedTable
from tests.support.comparison import collect_sorted_tuples
from tests.support.made_up import make_dataframe, write_tables


def test_append_and_replace(spark, warehouse):
    table = warehouse.table("numbers", "id bigint")
    assert not table.exists() and collect_sorted_tuples(table.read()) == []
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(2, 3))
    assert collect_sorted_tuples(table.read(after_commit=1)) == [(2,)]
    table.replace(table.read().filter("id > 0"))
    assert collect_sorted_tuples(table.read()) == [(1,), (2,)]
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('made to fail')) AS id"
            )
        )
    # Simulate a crash during commit, which leaves data files without a _SUCCESS marker.
    spark.range(50).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(table.next_folder("addition"))
    table.append(spark.range(2, 3))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_write_from_stale_read_is_rejected_and_can_be_retried(spark, warehouse, write):
    slow_writer = warehouse.table("numbers")
    fast_writer = warehouse.table("numbers")
    fast_writer.replace(spark.range(1))
    next_id_df = slow_writer.read().selectExpr("max(id) + 1 AS id")
    fast_writer.append(spark.range(1, 2))
    slow_writer.read()
    with pytest.raises(ConcurrentWriteError):
        getattr(slow_writer, write)(next_id_df)
    slow_writer.append(slow_writer.read().selectExpr("max(id) + 1 AS id"))
    assert collect_sorted_tuples(fast_writer.read()) == [(0,), (1,), (2,)]


def test_only_later_of_two_concurrent_writes_commits(spark, warehouse, monkeypatch):
    def touch_then_write_concurrently(*args) -> bool:
        monkeypatch.undo()
        created = files.touch(*args)
        warehouse.table("numbers").append_absent(spark.range(2), ["id"])
        return created

    monkeypatch.setattr(files, "touch", touch_then_write_concurrently)
    with pytest.raises(ConcurrentWriteError):
        warehouse.table("numbers").append_absent(spark.range(3), ["id"])
    assert collect_sorted_tuples(warehouse.table("numbers").read()) == [(0,), (1,)]


def test_two_writers_cannot_share_a_commit_folder(spark, warehouse, monkeypatch):
    first_writer = warehouse.table("numbers")
    second_writer = warehouse.table("numbers")
    folder = second_writer.next_folder("addition")
    monkeypatch.setattr(second_writer, "next_folder", lambda kind: folder)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(1))
    assert collect_sorted_tuples(first_writer.read()) == [(0,)]


def test_keyed_table_upserts_deletes_and_auto_compacts_only_deltas(spark, warehouse):
    schema = "name string, amount double"
    changelog = warehouse.table("amounts")
    table = KeyedTable(spark, changelog.path, schema, ["name"], max_commits=2)
    table.upsert(
        make_dataframe(spark, schema, [("a", 1.0), ("b", 1.0), ("c", 1.0), ("e", 1.0)])
    )
    for rows in ([("a", None), ("b", -1.0), ("c", -1.0)], [("d", 2.0)], [("c", 3.0)]):
        table.upsert(make_dataframe(spark, schema, rows), withdraw_if="amount <=> -1")
    expected = [("a", None), ("c", 3), ("d", 2), ("e", 1)]
    assert collect_sorted_tuples(table.read()) == expected
    assert [folder.rpartition("-")[2] for folder in changelog.folders()] == [
        "snapshot",
        "fold",
        "addition",
    ]
    assert ("e",) not in collect_sorted_tuples(changelog.read(after_commit=1), "name")
    table.compact()
    assert (
        collect_sorted_tuples(table.read()) == expected
        and len(changelog.folders()) == 1
    )


def test_compaction_preserves_rows_in_one_folder(spark, warehouse):
    table = warehouse.table("numbers")
    for start in range(3):
        table.append(spark.range(start, start + 1))
    assert collect_sorted_tuples(compact_table(spark, warehouse.path, "numbers")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert len(table.folders()) == 1


def test_streaming_table_is_empty_during_first_write(spark, warehouse):
    Path(warehouse.table("restatement_alerts").next_folder("addition")).mkdir(
        parents=True
    )
    assert (
        run_sql(spark, warehouse.path, "SELECT new_eps FROM restatement_alerts").count()
        == 0
    )


def test_bookmark_tracks_high_water_mark(warehouse):
    bookmark = warehouse.bookmark("job")
    assert bookmark.position() is None
    for position in (-3, 9, 10, 10):
        bookmark.advance(position)
    assert bookmark.position() == 10


def test_warehouse_table_takes_precedence_over_input_files(spark, warehouse):
    data = DataFolder(
        spark, write_tables(Path(warehouse.path), watchlist=[("OLD", None)])
    )
    warehouse.adopt("watchlist", data).append(
        data.watchlist().selectExpr("'NEW' AS symbol", "added_on")
    )
    assert collect_sorted_tuples(data.watchlist(), "symbol") == [("NEW",), ("OLD",)]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table companies"):
        DataFolder(spark, str(tmp_path)).companies()


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
