"""Tests for stored tables and the jobs that update them."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from crewbalance.sources.storage import CHECKPOINT_DIR_SETTING, get_shared_dir
from crewbalance.sources.stored import StoredTable
from tests.support import create_df, collect_sorted_tuples

JAN, FEB, MAR = (dt.date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.overwrite_by_month(
        create_df(spark, "period date, n int", [(JAN, 1), (FEB, 2), (MAR, 3)])
    )
    return stored_table


def test_replace_months_can_read_from_target_and_preserves_other_partitions(table):
    january_files = table.read([JAN]).inputFiles()
    table.replace_months(
        table.read([FEB]).selectExpr("period", "n * 10 AS n"), [FEB, MAR], batch=4
    )
    assert collect_sorted_tuples(table.read()) == [(JAN, 1), (FEB, 20)]
    assert table.read([JAN]).inputFiles() == january_files
    assert (table.version, table.note) == (2, {"batch": 4})


def test_failed_update_leaves_table_unchanged(spark, table):
    with pytest.raises(ValueError, match="outside the months"):
        table.replace_months(create_df(spark, "period date, n int", [(JAN, 9)]), [FEB])
    assert collect_sorted_tuples(table.read()) == [(JAN, 1), (FEB, 2), (MAR, 3)]
    assert len(table.unused_folders()) == 1


def test_append_adds_rows_and_increments_version(spark, tmp_path):
    for i in range(9):
        assert StoredTable(spark, str(tmp_path)).version == i
        StoredTable(spark, str(tmp_path)).append(create_df(spark, "n int", [(i,)]))
    assert collect_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [
        (i,) for i in range(9)
    ]


def test_compaction_preserves_rows_and_commit_metadata(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    for batch_id in range(3):
        stored_table.append(create_df(spark, "n int", [(batch_id,)]), batch=batch_id)
    stored_table.compact()
    assert (collect_sorted_tuples(stored_table.read()), stored_table.note) == (
        [(0,), (1,), (2,)],
        {"batch": 2},
    )
    assert (
        len(stored_table.read().inputFiles()),
        len(stored_table.unused_folders()),
    ) == (1, 3)


def test_compaction_skips_month_partitioned_table(table):
    table.compact()
    assert table.version == 1


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def make_fake_cluster_session(conf: dict, checkpoint_dirs: list) -> SimpleNamespace:
    """Return a fake cluster SparkSession that records each checkpoint directory set on it."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(make_fake_cluster_session({}, [None]))


@pytest.mark.parametrize("earlier", [None, "file:/local/1234"])
def test_checkpoints_use_configured_dir(earlier):
    checkpoint_dirs = [earlier]
    session = make_fake_cluster_session(
        {CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}, checkpoint_dirs
    )
    assert get_shared_dir(session) == get_shared_dir(session) == "hdfs:///shared/"
    assert checkpoint_dirs == [earlier, "hdfs:///shared/"]
