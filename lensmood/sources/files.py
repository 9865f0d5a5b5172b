"""Single-file I/O on any filesystem that PyArrow supports.

Spark's file sources treat `[`, `%`, `:` and a leading `_` or `.` as special, skip empty files and
cannot write to a specific file name. Object storage must handle all these cases, so it uses this module.
"""

import hashlib
import math
import os
import posixpath
from collections.abc import Iterator
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession

_filesystems: dict[str, tuple[fs.FileSystem, str]] = {}


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size_bytes: int | None = None
    modified_micros: int | None = None


def qualify_location(spark: SparkSession, location: str | os.PathLike) -> str:
    """Return a fully qualified location that Spark and PyArrow resolve to the same path."""
    location = os.fspath(location).rstrip("/")
    if location.startswith("file:") or "://" in location:
        return plain(location)
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(location)
    return f"{default_fs.rstrip('/')}/{location.lstrip('/')}"


def plain(uri: str) -> str:
    """Convert a URI to a qualified location by stripping the `file:` scheme from local paths."""
    return (
        "/" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else uri
    )


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified location to its filesystem and path, without URL-decoding."""
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    scheme, _, remainder = location.partition("://")
    authority, _, path = remainder.partition("/")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    if root_uri not in _filesystems:
        _filesystems[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystems[root_uri]
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def is_inside(location: str, directory: str) -> bool:
    """Return whether `location` is `directory` or a path under it, after resolving `..` and local symlinks."""
    resolve = os.path.realpath if directory.startswith("/") else posixpath.normpath
    return f"{resolve(location)}/".startswith(f"{resolve(directory).rstrip('/')}/")


def require_outside(location: str, directory: str, description: str) -> None:
    """Raise `ValueError` if `location` is inside a directory that the same job lists, reads or deletes from."""
    if is_inside(location, directory):
        raise ValueError(f"The {description} {location} must lie outside {directory}.")


def make_folder(location: str) -> None:
    """Create a directory and any missing parents."""
    filesystem, path = locate(location)
    filesystem.create_dir(path)


def is_file(location: str) -> bool:
    """Return whether `location` is an existing file."""
    filesystem, path = locate(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return os.path.isfile(path)
    return filesystem.get_file_info(path).is_file


def is_folder(location: str) -> bool:
    """Return whether `location` is an existing directory and not a symlink."""
    filesystem, path = locate(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return os.path.isdir(path) and not os.path.islink(path)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def entries(directory: str, n_measured: float = math.inf) -> Iterator[DirectoryEntry]:
    """List a directory non-recursively. Local symlinks are listed as files and never followed.

    Local and mounted directories are listed lazily, but each file's size and modification time need a separate
    stat call. Both are omitted after the first `n_measured` entries and can be fetched later with `stat_file`.
    """
    filesystem, path = locate(directory)
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as listing:
            for index, item in enumerate(listing):
                if item.is_dir(follow_symlinks=False):
                    yield DirectoryEntry(item.name, True)
                elif entry := (
                    stat_file(item.path)
                    if index < n_measured
                    else DirectoryEntry(item.name, False)
                ):
                    yield entry
        return
    for info in filesystem.get_file_info(fs.FileSelector(path)):
        if info.is_file:
            yield DirectoryEntry(
                info.base_name, False, info.size, info.mtime_ns // 1000
            )
        else:
            yield DirectoryEntry(info.base_name, True)


def stat_file(path: str) -> DirectoryEntry | None:
    """Return a local or mounted file's entry with size and modification time, or None if it no longer exists."""
    try:
        stat_result = os.lstat(path)
    except FileNotFoundError:
        return None
    return DirectoryEntry(
        os.path.basename(path),
        False,
        stat_result.st_size,
        stat_result.st_mtime_ns // 1000,
    )


def read(location: str, max_bytes: int | None = None) -> bytes:
    """Read a file's contents, up to `max_bytes` if given."""
    filesystem, path = locate(location)
    with filesystem.open_input_file(path) as source:
        return source.read(max_bytes)


def read_object(location: str) -> tuple[bytes | None, str | None]:
    """Return a file's bytes and its stored content type, if any. Both are None if the file does not exist."""
    filesystem, path = locate(location)
    try:
        with filesystem.open_input_file(path) as source:
            return (
                source.read(),
                source.metadata().get("Content-Type", b"").decode() or None,
            )
    except (OSError, ValueError):
        if is_file(location):
            raise
        return None, None


def write(
    location: str, content: bytes, staging: str, content_type: str | None = None
) -> None:
    """Write a file atomically, so readers see either the old content or the complete new content.

    Object stores write atomically and also store the content type. On other filesystems, the content is
    written to a temporary file in `staging`, which must be on the same filesystem, and then renamed. The
    temporary name is derived from the target path, so a retry overwrites any file left by a killed writer.
    """
    filesystem, path = locate(location)
    if filesystem.type_name in ("s3", "gcs", "abfs"):
        metadata = {"Content-Type": content_type} if content_type else None
        with filesystem.open_output_stream(
            path, compression=None, metadata=metadata
        ) as sink:
            sink.write(content)
        return
    staging_dir = locate(staging)[1]
    temp_path = f"{staging_dir}/.{hashlib.sha256(path.encode()).hexdigest()}"
    filesystem.create_dir(staging_dir)
    filesystem.create_dir(posixpath.dirname(path))
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            sink.write(content)
        filesystem.move(temp_path, path)
    except (OSError, ValueError):
        filesystem.delete_file(temp_path)
        raise
