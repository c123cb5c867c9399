"""Tests for shared folders, plain tables and incrementally updated tables."""

import shutil
import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import session_settings
from vouchercast.sources import storage
from vouchercast.sources.reports import report_table


@pytest.fixture
def amounts(spark):
    return lambda **amounts_by_key: report_table(
        spark, amounts_by_key.items(), "key string, amount bigint"
    )


def sum_by_key(df):
    return df.groupBy("key").agg(F.sum("amount").alias("amount"))


def get_input_folders(df, depth=1):
    return sorted(
        {"/".join(path.split("/")[-1 - depth : -1]) for path in df.inputFiles()}
    )


def copy_table_excluding(source, excluded_paths, target):
    """Copy a table without ``excluded_paths`` to simulate deletion by a retention policy."""
    shutil.copytree(
        source,
        target,
        ignore=lambda folder, names: [
            n for n in names if f"{folder}/{n}" in excluded_paths
        ],
    )
    return str(target)


def make_stub_session(master, **settings):
    """Return a minimal session stub for ``get_shared_folder`` that records ``setCheckpointDir`` calls."""
    checkpoint_folders = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_folders.append,
    )
    return SimpleNamespace(
        conf=settings, sparkContext=context, checkpoint_folders=checkpoint_folders
    )


def test_staged_tables_and_default_outputs_are_under_shared_folder(spark):
    output_folders = {storage.resolve_output_folder(spark, None) for _ in range(2)}
    assert len(output_folders) == 2
    shared_path = urlparse(storage.get_shared_folder(spark)).path
    for path in [*output_folders, *storage.stage(spark.range(3)).inputFiles()]:
        assert urlparse(path).path.startswith(shared_path)


def test_cluster_requires_configured_shared_folder():
    session = make_stub_session(
        "yarn", **{storage.SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert (
        [storage.get_shared_folder(session)]
        == session.checkpoint_folders
        == ["hdfs:///shared"]
    )
    with pytest.raises(ValueError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(make_stub_session("yarn"))


def test_local_mode_falls_back_to_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert storage.get_shared_folder(make_stub_session("local[4]")).startswith(
        str(tmp_path)
    )


def test_write_table_removes_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, amounts, tmp_path
):
    path = str(tmp_path / "table")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        storage.write_table(amounts(a=1, b=2), path, ["key"])
        assert storage.write_table(amounts(b=3), path, ["key"]).collect() == [("b", 3)]
