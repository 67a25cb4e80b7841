"""Small-file I/O and staged commits on any Hadoop-compatible file system. Pre-existing data is never deleted."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

OUTPUT_MARKER = "_echosift"
STAGING_FOLDER = "_staging"
SWAPPING_FOLDER = "_swapping"
REPLACED_FOLDER = "_replaced"

_LEFT_BY_A_FAILED_WRITE = {"_temporary"}


class FileStatus(NamedTuple):
    """A file's full path, size in bytes and modification time in UTC."""

    path: str
    size: int
    modified_at: datetime


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically in every process."""
    return _get_filesystem_and_path(spark, path)[1].toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def list_files(spark: SparkSession, path: str) -> Iterator[FileStatus]:
    """Yield the files matching a path or glob pattern, and the files directly inside matching directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    for match in fs.globStatus(hadoop_path) or ():
        for status in fs.listStatus(match.getPath()):
            if status.isFile():
                modified_at = datetime.fromtimestamp(
                    status.getModificationTime() / 1000, UTC
                ).replace(tzinfo=None)
                yield FileStatus(
                    status.getPath().toString(), status.getLen(), modified_at
                )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def now_iso() -> str:
    """Return the current UTC time as an ISO 8601 string ending in ``Z``."""
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


class ScratchFolder:
    """A temporary directory under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = posixpath.join(parent, f"scratch-{uuid.uuid4().hex}")
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)


def new_staging_path(parent: str) -> str:
    """Return a unique staging path that is hidden from readers of ``parent``."""
    return posixpath.join(parent, STAGING_FOLDER, uuid.uuid4().hex)


def put_in_place(spark: SparkSession, finished: str, path: str) -> None:
    """Commit a completed output by moving it to ``path``.

    Any previous output is first moved to a sibling ``_swapping`` directory, where `resolve_committed_path` finds it if
    this process is killed. It is restored if the commit fails, and otherwise archived under ``_replaced``.
    """
    if exists(spark, path):
        _finalize_swap(spark, path)
        _move(spark, path, _sibling_path(path, SWAPPING_FOLDER))
    try:
        _move(spark, finished, path)
    finally:
        _finalize_swap(spark, path)


def resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Return the location of the last committed output: ``path``, or its backup if `put_in_place` was interrupted."""
    backup_path = _sibling_path(path, SWAPPING_FOLDER)
    return (
        backup_path if not exists(spark, path) and exists(spark, backup_path) else path
    )


def list_committed_names(spark: SparkSession, folder: str) -> list[str]:
    """Like `list_names`, but include outputs that are only reachable through `resolve_committed_path`."""
    return sorted(
        {
            *list_names(spark, folder),
            *list_names(spark, posixpath.join(folder, SWAPPING_FOLDER)),
        }
    )


@contextmanager
def appearing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a file or directory, and commit it to ``path`` if the block succeeds."""
    staging_path = new_staging_path(posixpath.dirname(path.rstrip("/")))
    yield staging_path
    put_in_place(spark, staging_path, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces the output at ``path`` if the block succeeds.

    The previous output stays readable until the new one is complete, and a failed write does not block a retry.
    If ``path`` contains anything other than this library's output, leave it untouched and raise ``FileExistsError``.
    """
    names = list_names(spark, path)
    if OUTPUT_MARKER not in names and set(names) - _LEFT_BY_A_FAILED_WRITE:
        raise FileExistsError(
            f"{path} holds something other than a finished output of this library."
        )
    with appearing(spark, path) as staging_path:
        yield staging_path
        write_text(spark, posixpath.join(staging_path, OUTPUT_MARKER), "")


def _sibling_path(path: str, *subdirs: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, *subdirs, name)


def _finalize_swap(spark: SparkSession, path: str) -> None:
    """Archive any backup of the previous output, or restore it if ``path`` does not exist."""
    backup_path = _sibling_path(path, SWAPPING_FOLDER)
    if exists(spark, backup_path):
        archive_path = _sibling_path(path, REPLACED_FOLDER, now_iso().replace(":", ""))
        _move(spark, backup_path, archive_path if exists(spark, path) else path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}.")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
