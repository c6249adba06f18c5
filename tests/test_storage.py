import os
from types import SimpleNamespace

import pytest
from staygrade.session import run_in_parallel, create_local_df
from staygrade.sources import editions, filesystem, keyed_tables, scratch
from staygrade.sources.datasets import version_path
from staygrade.sources.keyed_tables import read_keyed, upsert


def publish_range(spark, folder, size, then=None):
    with editions.publish(spark, folder, size=size) as edition:
        edition.write("numbers", spark.range(size), "csv")
        if then:
            raise then


def test_reads_latest_committed_edition(spark, folder):
    with pytest.raises(FileNotFoundError):
        editions.require_latest(spark, folder)
    publish_range(spark, folder, 1)
    publish_range(spark, folder, 2)
    assert editions.require_latest(spark, folder).read("numbers").count() == 2
    assert [
        edition.details["size"] for edition in editions.iter_editions(spark, folder)
    ] == [2, 1]


def test_failed_publish_cleans_up_only_its_own_files(spark, folder):
    publish_range(spark, folder, 1)
    files_before = os.listdir(folder)
    with pytest.raises(RuntimeError):
        publish_range(spark, folder, 2, then=RuntimeError)
    assert os.listdir(folder) == files_before


def test_ignores_uncommitted_edition_from_interrupted_run(spark, folder):
    publish_range(spark, folder, 1)
    with pytest.raises(KeyboardInterrupt):
        publish_range(spark, folder, 2, then=KeyboardInterrupt)
    assert editions.require_latest(spark, folder).details == {"size": 1}
    publish_range(spark, folder, 3)
    assert editions.require_latest(spark, folder).details == {"size": 3}
    assert len(editions.list_superseded(spark, folder)) == 2


def test_append_does_not_supersede_earlier_editions(spark, folder):
    for size in (1, 2):
        with editions.publish(spark, folder, appends=True) as edition:
            edition.write("numbers", spark.range(size))
    assert editions.read_all(spark, folder, "numbers").count() == 3
    assert editions.list_superseded(spark, folder) == []


def test_reads_appended_editions_without_opening_every_manifest(
    spark, folder, monkeypatch
):
    for i in range(11):
        with editions.publish(spark, folder, appends=True) as edition:
            edition.write("numbers", spark.range(i, i + 1, 1, 1))
    read_calls, read_json = [], filesystem.read_json
    monkeypatch.setattr(
        filesystem,
        "read_json",
        lambda *args: read_calls.append(args) or read_json(*args),
    )
    assert sorted(
        row.id for row in editions.read_all(spark, folder, "numbers").collect()
    ) == [*range(11)]
    assert len(read_calls) == 3


@pytest.mark.parametrize("name", ["", "..", "../v1", "a/b"])
def test_version_path_rejects_path_traversal(name):
    with pytest.raises(ValueError, match="version name"):
        version_path("data", name)


def test_upsert_replaces_rows_by_key_across_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_tables, "MAX_LAYERS", 2)
    expected = {}
    for updates in ({"a": 1, None: 1}, {"b": 2}, {"a": None}, {}, {None: 5, "c": 5}):
        upsert(
            create_local_df(spark, updates.items(), "key string, value int"),
            folder,
            ["key"],
        )
        expected |= updates
        assert sorted(read_keyed(spark, folder).collect(), key=str) == sorted(
            create_local_df(spark, expected.items(), "key string, value int").collect(),
            key=str,
        )
        assert len(editions.require_latest(spark, folder).details["layers"]) <= 2
    upsert(create_local_df(spark, [("d", 6)], "key string, value int"), folder, ["key"])
    assert len(editions.list_superseded(spark, folder)) == 4


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        (scoped_df,) = run_in_parallel(
            spark, lambda: scratch.materialize(spark.range(3))
        )
    assert not any(filesystem.exists(spark, file) for file in scoped_df.inputFiles())
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
