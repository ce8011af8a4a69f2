from unittest.mock import Mock

import pytest

from strataframe import workspace
from strataframe.cli import run_job
from strataframe.files import exists
from tests.comparing import assert_rows_equal


def make_fake_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.side_effect = [
        None,
        "file:/made-for-this-session",
    ]
    return session


def test_shared_dir_uses_session_config():
    session = make_fake_session("yarn", "hdfs:///work/")
    assert workspace.get_shared_dir(session, "runs") == "hdfs:///work/strataframe/runs"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_session(master, None))


def test_local_session_gets_default_shared_dir():
    shared_dir = workspace.get_shared_dir(make_fake_session("local[2]", None))
    assert shared_dir == "file:/made-for-this-session/strataframe"


def test_snapshots_are_written_to_shared_dir(spark):
    files = workspace.snapshot(spark.range(3)).inputFiles()
    shared_dir = workspace.get_shared_dir(spark).removeprefix("file:")
    assert files and all(shared_dir in file for file in files)


def test_scratch_scope_deletes_only_its_own_snapshots(spark):
    def create_snapshot_file():
        return workspace.snapshot(spark.range(3, numPartitions=1)).inputFiles()[0]

    unscoped_file = create_snapshot_file()
    with workspace.scratch_scope(spark):
        with pytest.raises(LookupError), workspace.scratch_scope(spark):
            inner_file = create_snapshot_file()
            raise LookupError
        outer_file = workspace.run_concurrently(spark, {"step": create_snapshot_file})[
            "step"
        ]
        assert exists(spark, outer_file) and not exists(spark, inner_file)
    assert (
        exists(spark, unscoped_file)
        and exists(spark, create_snapshot_file())
        and not exists(spark, outer_file)
    )


def test_run_job_keeps_output_and_deletes_snapshots(spark, tmp_path):
    snapshot_files = []

    def numbers(session, _):
        df = workspace.snapshot(session.range(3))
        snapshot_files.extend(df.inputFiles())
        return df

    assert_rows_equal(
        run_job(spark, numbers, "", str(tmp_path)).read(), [(0,), (1,), (2,)]
    )
    assert snapshot_files and not any(exists(spark, file) for file in snapshot_files)


@pytest.mark.parametrize("extra_rows", [0, 1])
def test_stats_are_written_to_disk_above_inline_row_limit(spark, extra_rows):
    row_count = workspace.MOST_INLINE_ROWS + extra_rows
    stats_df = workspace.materialize_stats(spark.range(row_count))
    assert bool(stats_df.inputFiles()) == bool(extra_rows)
    assert_rows_equal(stats_df, [(i,) for i in range(row_count)])


def test_spread_repartitions_only_small_inputs(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "a b%20c")
    spark.range(100, numPartitions=1).write.parquet(path)
    df = spark.read.parquet(path)
    assert (
        workspace.spread(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(workspace, "ROW_GROUP_BYTES", 10)
    assert workspace.spread(df) is df


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace.cached(spark.range(7)) as df:
        workspace.run_concurrently(spark, {"fine": df.count, "failing": lambda: 1 / 0})
    assert not df.storageLevel.useMemory
