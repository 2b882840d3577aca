from pathlib import Path
from types import SimpleNamespace

import pytest

from gridledger.sources import scratch
from gridledger.sources.snapshots import Snapshot
from tests.rows import values


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    writer = Snapshot(spark, str(tmp_path))
    writer.append(left=spark.range(1), right=spark.range(1))
    writer.commit()
    writer.append(left=spark.range(1, 2))
    writer.replace(right=writer.read("right").selectExpr("id + 5 AS id"))

    def read_ids(snapshot):
        return values(snapshot.read("left"), "id"), values(snapshot.read("right"), "id")

    assert read_ids(Snapshot(spark, str(tmp_path))) == ([0], [0])
    writer.commit()
    assert read_ids(Snapshot(spark, str(tmp_path))) == ([0, 1], [5])
    assert read_ids(Snapshot(spark, str(tmp_path), version=1)) == ([0], [0])


def test_second_concurrent_commit_fails(spark, tmp_path):
    first = Snapshot(spark, str(tmp_path))
    second = Snapshot(spark, str(tmp_path))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_snapshot_defaults_to_latest_version(spark, tmp_path):
    writer = Snapshot(spark, str(tmp_path))
    for version in range(1, 12):
        writer.marks["batch"] = version
        writer.commit()
        assert Snapshot(spark, str(tmp_path)).marks == {"batch": version}


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        files = [
            Path(file.removeprefix("file://"))
            for file in scratch.materialize(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert values(outer_df, "id") == [0, 1, 2]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
