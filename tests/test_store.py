"""Test commits, snapshots and the partition layout of the hires table."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from muster import jobs
from muster.schemas import HIRES, HIRE_COLUMNS
from muster.store import tables
from muster.store.editions import publish
from muster.store.scratch import materialize, shared_folder
from muster.store.tables import (
    PENDING_HIRES,
    ensure_partitioned_by_year,
    read_current_hires,
    upsert_hires,
    open_working_store,
)
from muster.store.versions import ConcurrentWriteError, Store
from tests.support import SCHEMAS, assert_same_rows, make_dataframe, make_hire, rows


def upsert(store, *hires):
    with store.transaction() as transaction:
        upsert_hires(
            transaction, make_dataframe(store.spark, SCHEMAS[HIRES.name].toDDL(), hires)
        )


def read_stored_hires(store, year=None):
    return rows(read_current_hires(store.snapshot(), year).select(*HIRE_COLUMNS))


def test_snapshot_is_isolated_from_later_commits(spark, location):
    store, snapshots = Store(spark, location), []
    for size in range(10):
        with store.transaction() as transaction:
            transaction.replace("numbers", spark.range(size))
        snapshots.append(store.snapshot())
    assert [snapshot.version for snapshot in snapshots] == list(range(1, 11))
    assert [snapshot.read("numbers").count() for snapshot in snapshots] == list(
        range(10)
    )


def test_failed_write_rolls_back_all_tables(spark, location):
    store = Store(spark, location)
    with store.transaction() as transaction:
        transaction.replace("first", spark.range(1))
    with pytest.raises(SparkRuntimeException), store.transaction() as transaction:
        transaction.replace("first", spark.range(2))
        failing_column = when(col("id") == 7, raise_error("lost")).otherwise(1)
        transaction.replace("second", spark.range(8).select(failing_column.alias("id")))
    assert store.snapshot().read("first").count() == 1
    with pytest.raises(LookupError, match="second"):
        store.snapshot().read("second")


def test_concurrent_write_rejects_later_commit(spark, location):
    store = Store(spark, location)
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_transaction:
        slow_transaction.replace("numbers", spark.range(1))
        with store.transaction() as fast_transaction:
            fast_transaction.replace("numbers", spark.range(2))
    assert store.snapshot().read("numbers").count() == 2


def test_initialization_creates_only_missing_tables_and_does_not_modify_source(
    spark, make_source, location
):
    source = make_source(
        departments=[(1, "Alpha")], hired_employees=[make_hire(1), make_hire(2)]
    )
    Path(source, "jobs.parquet").unlink()
    paths_before = sorted(Path(source).rglob("*"))
    expected = {"departments": 1, "jobs": 0, "hired_employees": 2}
    assert dict(rows(jobs.table_census(spark, source, location))) == expected
    assert dict(rows(jobs.table_census(spark, make_source(), location))) == expected
    assert Store(spark, location).snapshot().version == 1
    assert sorted(Path(source).rglob("*")) == paths_before


def test_missing_source_raises_without_creating_store(spark, tmp_path, location):
    with pytest.raises(FileNotFoundError):
        open_working_store(spark, str(tmp_path / "typo"), location)
    assert not Path(location).exists()


def test_temporary_store_inherits_source_tables_without_modifying_them(spark, location):
    with Store(spark, location).transaction() as transaction:
        transaction.replace("numbers", spark.range(2))
    with open_working_store(spark, location).transaction() as temp_transaction:
        temp_transaction.append("numbers", spark.range(3))
    assert temp_transaction.read("numbers").count() == 5
    assert dict(rows(jobs.table_census(spark, location)))["numbers"] == 2


def test_small_upserts_defer_compaction_until_pending_limit_is_exceeded(
    spark, make_source, location, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_SHARE", 100)
    monkeypatch.setattr(tables, "MAX_PENDING_WRITES", 2)
    source = make_source(
        hired_employees=[make_hire(1, "2019-01-01"), make_hire(2, "2020-01-01")]
    )
    store = open_working_store(spark, source, location)
    with store.transaction() as transaction:
        ensure_partitioned_by_year(transaction)
    folders_before = {
        folder.year: folder for folder in store.snapshot().folders(HIRES.name)
    }

    upsert(store, make_hire(2, "2022-01-01"))
    upsert(store, make_hire(2, "2021-01-01"))
    assert set(store.snapshot().folders(HIRES.name)) == set(folders_before.values())
    assert read_stored_hires(store, 2020) == read_stored_hires(store, 2022) == []
    assert read_stored_hires(store, 2021) == [make_hire(2, "2021-01-01")]
    assert dict(rows(jobs.table_census(spark, location)))[HIRES.name] == 2

    upsert(store, make_hire(3))
    folders_after = {
        folder.year: folder for folder in store.snapshot().folders(HIRES.name)
    }
    assert PENDING_HIRES not in store.snapshot().tables
    assert (
        folders_after.keys() == {2019, 2021}
        and folders_after[2019] == folders_before[2019]
    )
    assert_same_rows(
        read_stored_hires(store),
        [make_hire(1, "2019-01-01"), make_hire(2, "2021-01-01"), make_hire(3)],
    )
    assert all(
        "year=2021" in file
        for file in read_current_hires(store.snapshot(), 2021).inputFiles()
    )


def test_publish_replaces_larger_output_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "_notes").write_text("kept")
    for size in (5, 2):
        publish(spark.range(0, size, numPartitions=size), str(tmp_path), "json", "json")
    assert sorted(rows(spark.read.json(str(tmp_path)))) == [(0,), (1,)]
    assert (tmp_path / "_notes").read_text() == "kept"


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert shared_folder(make_stub_session("local[2]", None)).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))
