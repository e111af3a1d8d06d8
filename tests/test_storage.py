"""Test atomic writes, the keyed table and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tenderlens.plans.concurrency import run_concurrently
from tenderlens.session import wide_rows
from tenderlens.sinks.keyed_table import KeyedTable
from tenderlens.sinks.layouts import BY_SOURCE_FILE
from tenderlens.storage.versions import Versions
from tenderlens.storage.workspace import materialize, scratch, get_shared_folder


def test_version_commits_are_atomic_and_immutable(root, out):
    versions = Versions(root)
    with pytest.raises(ZeroDivisionError), versions.commit() as staging_dir:
        staging_dir.write_text("note", f"{1 / 0}")
    assert list(out.iterdir()) == []
    with versions.commit() as staging_dir:
        staging_dir.write_text("note", "è first")
        assert versions.numbers() == []
    with pytest.raises(FileExistsError), versions.commit(0) as staging_dir:
        staging_dir.write_text("note", "second")
    assert [folder.read_text("note") for folder in versions.folders()] == ["è first"]


def test_source_names_round_trip_as_partition_values(spark, root):
    rows = [(name, 1) for name in ("", "007", "2025-01-01", "a/b=c", "null")]
    stored_df = BY_SOURCE_FILE.save(
        spark.createDataFrame(rows, "src string, n int"), root
    )
    assert sorted(stored_df.collect()) == rows


def test_keyed_table_across_snapshots_and_replays(spark, root):
    schema = "key int, value int"
    table = KeyedTable(root, "key", schema, snapshot_every=3)
    expected_states = [{}]
    for version in range(6):
        changes = {
            version: version,
            version // 2: version,
            99: None if version % 2 else version,
        }
        table.upsert(spark.createDataFrame(list(changes.items()), schema), version)
        expected_states.append(expected_states[-1] | changes)
    table.upsert(spark.createDataFrame([(0, -1)], schema), 5)

    assert sorted(table.read().collect()) == sorted(expected_states[-1].items())
    assert all("version=000002" not in file for file in table.read().inputFiles())
    for version in (0, 3, 4):
        assert dict(table.read(before=version).collect()) == expected_states[version]
    keys_df = spark.createDataFrame([(1,), (2,), (2,), (50,)], "key int")
    assert sorted(table.read(keys_df).collect()) == [(1, 3), (2, 5)]


def test_scratch_deletes_tables_from_all_threads_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch(spark):
        (scratch_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_file = Path(urlsplit(scratch_df.inputFiles()[0]).path)
        assert scratch_file.is_relative_to(urlsplit(get_shared_folder(spark).path).path)
    assert not scratch_file.exists() and outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=context
    )
    assert get_shared_folder(configured_session).path == "hdfs:///work/tenderlens"


def test_wide_rows_restores_session_config(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    session.conf.unset(config_key)
    assert (
        wide_rows(lambda job_session: job_session.conf.get(config_key))(session)
        == "8000"
    )
    assert session.conf.get(config_key, None) is None
