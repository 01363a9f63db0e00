"""Tests for path resolution, single-file I/O and scratch storage."""

from unittest.mock import MagicMock

import pytest
from pyarrow import fs

from tests.support.rows import to_local_path
from tillbook import files, scratch
from tillbook.session import run_concurrently


@pytest.mark.parametrize(
    ("path", "uri"),
    [
        ("/shop/", "hdfs://cluster/shop"),
        ("hdfs:///shop", "hdfs://cluster/shop"),
        ("hdfs://other/shop", "hdfs://other/shop"),
        ("s3a://bucket/shop", "s3a://bucket/shop"),
        ("file:/mnt/shop", "file:/mnt/shop"),
    ],
)
def test_qualify_path_uses_default_filesystem_unless_specified(monkeypatch, path, uri):
    monkeypatch.setattr(files, "_default_file_system", lambda spark: "hdfs://cluster")
    assert files.qualify_path(None, path) == uri


def test_write_bytes_is_idempotent_when_rename_cannot_overwrite(tmp_path, monkeypatch):
    def move(source, target):
        if to_local_path(target).exists():
            raise OSError("made-up failure")
        to_local_path(source).rename(target)

    mock_fs = MagicMock(wraps=fs.LocalFileSystem(), move=move)
    monkeypatch.setitem(
        files._filesystem_cache, "hdfs://cluster", (mock_fs, str(tmp_path))
    )
    for _ in range(2):
        files.write_bytes("hdfs://cluster/a/b", b"same")
    with pytest.raises(OSError):
        files.write_bytes("hdfs://cluster/a/b", b"different")
    assert {path.name: path.read_bytes() for path in (tmp_path / "a").iterdir()} == {
        "b": b"same"
    }
    assert list(files.list_folder("hdfs://cluster/a")) == ["b"]


def test_materialize_uses_shared_folder_and_short_lived_tables_are_deleted(spark):
    long_lived_df = scratch.materialize(spark.range(3))
    with scratch.short_lived(spark):
        (short_lived_df,) = run_concurrently(
            spark, lambda: scratch.materialize(long_lived_df)
        )
        paths = [to_local_path(uri) for uri in short_lived_df.inputFiles()]
        assert all(
            path.exists()
            and path.is_relative_to(to_local_path(scratch.get_shared_folder(spark)))
            for path in paths
        )
    assert paths and not any(path.exists() for path in paths)
    assert long_lived_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = MagicMock(conf={"spark.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
