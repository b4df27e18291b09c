"""Tests for scratch directory resolution and error handling in concurrent actions."""

from types import SimpleNamespace

import pytest

from creditloom import runtime


def session(master, checkpoint_dir):
    """Build a SparkSession stub with only what is needed to resolve the scratch directory."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = session("yarn", "hdfs:///shared/")
    paths = {runtime.new_scratch_path(cluster_session, "edges") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/edges-") for path in paths)


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(session(master, None), "edges")


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir():
    local_session = session("local[*]", None)
    assert (
        len(
            {
                runtime.new_scratch_path(local_session, "edges").rsplit("/", 1)[0]
                for _ in range(2)
            }
        )
        == 1
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
