"""Tests for single-file I/O on the local file system and on one that PyArrow treats as non-local."""

import pytest
from pyarrow import fs

from lensmood.sources import files, object_files
from tests.builders import read_files_under


@pytest.fixture(params=["local", "remote"])
def root(request, tmp_path, monkeypatch):
    if request.param == "local":
        return f"{tmp_path}/data"
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(files, "_filesystems", {"remote://host": (remote_fs, "data")})
    return "remote://host"


def test_file_names_and_contents_are_preserved_verbatim(root, tmp_path):
    for content in (b"an older and longer file", b"new"):
        files.write(f"{root}/folder/a%20b?#.gz", content, staging=f"{root}/drafts")
    assert read_files_under(tmp_path) == {"data/folder/a%20b?#.gz": b"new"}
    assert files.read(f"{root}/folder/a%20b?#.gz") == b"new"
    assert [entry[:3] for entry in files.entries(f"{root}/folder")] == [
        ("a%20b?#.gz", False, 3)
    ]
    assert sorted(entry[:2] for entry in files.entries(root)) == [
        ("drafts", True),
        ("folder", True),
    ]
    assert not files.is_file(f"{root}/folder") and not files.is_file(f"{root}/absent")


def test_retry_reuses_staging_file_of_interrupted_write(tmp_path, monkeypatch):
    class InterruptedFileSystem(fs.LocalFileSystem):
        def move(self, source, target):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            files, "locate", lambda location: (InterruptedFileSystem(), location)
        )
        files.write(f"{tmp_path}/x", b"first", staging=f"{tmp_path}/drafts")
    files.write(f"{tmp_path}/x", b"second", staging=f"{tmp_path}/drafts")
    assert read_files_under(tmp_path) == {"x": b"second"}


def test_concurrent_reads_preserve_order_and_return_none_for_missing_objects(root):
    for n in range(0, 30, 2):
        files.write(f"{root}/folder/{n}", bytes([n]), staging=f"{root}/drafts")
    locations = [*(f"{root}/folder/{n}" for n in range(30)), f"{root}/folder"]
    contents = [
        content
        for content, _ in object_files.map_concurrently(
            files.read_object, locations, root
        )
    ]
    assert contents == [None if n % 2 else bytes([n]) for n in range(30)] + [None]


def test_is_inside_matches_descendants_but_not_siblings(root):
    cases = {
        "in": True,
        "in/deep/er": True,
        "out/../in/x": True,
        "inner": False,
        "in/../out": False,
    }
    assert {
        path: files.is_inside(f"{root}/{path}", f"{root}/in") for path in cases
    } == cases


def test_qualify_location_normalizes_equivalent_local_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    equivalent_paths = [
        "out",
        "./out/",
        tmp_path / "out",
        f"file:{tmp_path}/out",
        f"file://{tmp_path}/out/",
    ]
    assert {files.qualify_location(spark, path) for path in equivalent_paths} == {
        f"{tmp_path}/out"
    }
