"""Tests for publishing tables atomically."""

from types import SimpleNamespace

import pytest

from mastwatch import InputError
from mastwatch.sources.filesystem import Folder
from mastwatch.workspace import materialize, get_shared_dir, staged
from tests.builders import day
from tests.comparison import collect_sorted_rows


@pytest.fixture
def rows(spark):
    def build_df(*pairs: tuple[int, int]):
        values = ", ".join(
            f"(DATE '{day(offset)}', {value})" for offset, value in pairs
        )
        return spark.sql(f"VALUES {values} AS t(run_day, value)")

    return build_df


def read_values(store, table="t") -> list[int]:
    return [value for (value,) in collect_sorted_rows(store.read(table), "value")]


def test_failed_update_is_not_committed(store, rows):
    store.publish("t", rows((0, 1)))
    with pytest.raises(KeyboardInterrupt), store.update() as txn:
        txn.replace("t", rows((0, 2)))
        txn.replace("other", rows((0, 3)))
        txn.notes["done"] = True
        assert read_values(txn) == [2] and read_values(store) == [1]
        raise KeyboardInterrupt
    assert read_values(store) == [1]
    assert "other" not in store.snapshot() and store.snapshot().notes == {}


def test_replace_overwrites_only_listed_partitions_even_without_new_rows(store, rows):
    store.publish("t", rows((0, 1), (1, 2), (2, 3)), ["run_day"])
    with store.update() as txn:
        txn.replace("t", rows((1, 20)), ["run_day"], [day(1), day(2)])
    assert collect_sorted_rows(store.read("t")) == [(day(0), 1), (day(1), 20)]
    assert collect_sorted_rows(store.snapshot().read("t", [day(1), day(9)])) == [
        (day(1), 20)
    ]


def test_append_returns_only_new_rows(store, rows):
    for value in (1, 2):
        with store.update() as txn:
            assert collect_sorted_rows(
                txn.append("t", rows((0, value)), ["run_day"])
            ) == [(day(0), value)]
    assert read_values(store) == [1, 2]


def test_partition_overwrite_preserves_columns_of_other_partitions(store, rows):
    store.publish("t", rows((0, 1)).selectExpr("*", "'old' AS note"), ["run_day"])
    with store.update() as txn:
        txn.replace("t", rows((1, 2)), ["run_day"], [day(1)])
    assert collect_sorted_rows(store.read("t"), "value", "note") == [
        (1, "old"),
        (2, None),
    ]


@pytest.mark.parametrize("partition_by", [[], ["run_day"]])
def test_empty_table_preserves_schema(store, rows, partition_by):
    stored_df = store.publish("t", rows((0, 1)).filter("false"), partition_by)
    assert (
        stored_df.dtypes == [("run_day", "date"), ("value", "int")]
        and stored_df.count() == 0
    )


def test_old_snapshot_stays_readable_and_its_folders_are_listed_as_superseded(
    store, rows
):
    store.publish("t", rows((0, 1)))
    old_snapshot = store.snapshot()
    assert store.superseded_folders() == []
    store.publish(
        "t", old_snapshot.read("t").selectExpr("run_day", "value + 1 AS value")
    )
    assert read_values(old_snapshot) == [1] and read_values(store) == [2]
    assert store.superseded_folders() == old_snapshot.folders("t")


def test_later_commit_fails_on_write_conflict(store, rows):
    with pytest.raises(FileExistsError), store.update() as txn:
        txn.replace("t", rows((0, 1)))
        store.publish("t", rows((0, 2)))
    assert read_values(store) == [2]


def test_reading_unknown_table_raises(store):
    with pytest.raises(InputError, match="no published table 'findings'"):
        store.read("findings")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_staging_cleanup_removes_only_staged_table(spark):
    other_df = materialize(spark.range(3), "staging-test")
    with staged(spark.range(2), "staging-test") as staged_df:
        assert staged_df.count() == 2
    assert len(Folder(spark, get_shared_dir(spark)).names("staging-test-*")) == 1
    assert other_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_latest_manifest_is_found_without_directory_listing(store, monkeypatch):
    monkeypatch.setattr(Folder, "_glob", None)
    for version in range(1, 20):
        with store.update():
            pass
        assert store.snapshot().number == version
