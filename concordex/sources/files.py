"""File listing and small-file I/O via the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis


class FileEntry(NamedTuple):
    """Metadata for a file or folder; ``modified`` is in milliseconds since the epoch."""

    name: str
    path: str
    size: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's non-hidden entries, sorted by name.

    If ``path`` is a file, list only that file. If it does not exist, return an empty list.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(filter(_is_visible, map(_entry_from_status, statuses)))


def list_leaf_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """Recursively list the files Spark would read from ``path``, sorted by path.

    Spark performs the listing, and the result is collected in a single transfer.
    """
    files_df = spark.read.format("binaryFile").load(
        escape_glob(path), recursiveFileLookup=True
    )
    table = (
        files_df.select("path", "length", unix_millis("modificationTime"))
        .toArrow()
        .sort_by("path")
    )
    return [
        FileEntry(uri.rpartition("/")[2], uri, size, mtime)
        for uri, size, mtime in zip(*table.to_pydict().values())
    ]


def count_entries(spark: SparkSession, path: str) -> int:
    """Count the entries :func:`list_entries` would return, without fetching them from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        1
        if fs.isFile(hadoop_path)
        else len(
            fs.globStatus(_get_fs_and_path(spark, f"{escape_glob(path)}/[^._]*")[1])
            or []
        )
    )


def get_last_entry(spark: SparkSession, folder: str) -> FileEntry | None:
    """Return a folder's last non-hidden entry by name, without fetching the others from the JVM."""
    fs, pattern = _get_fs_and_path(spark, f"{escape_glob(folder)}/*")
    sorted_statuses = fs.globStatus(pattern) or []
    return next(
        filter(_is_visible, map(_entry_from_status, reversed(sorted_statuses))), None
    )


def escape_glob(path: str) -> str:
    """Escape the characters that Spark readers and Hadoop treat as glob wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_folder_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. Fetching all their paths from the JVM would take minutes on a large table."""
    return len(df._jdf.inputFiles())


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the paths of a DataFrame's input files."""
    return [unquote(uri) for uri in df.inputFiles()]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder of ``parent``. Only the subfolder is deleted when the application exits."""
    path, fs, hadoop_path = _create_unique_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named subfolder of ``parent``. Only the subfolder is deleted when the context exits."""
    path, fs, hadoop_path = _create_unique_folder(spark, parent)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _create_unique_folder(
    spark: SparkSession, parent: str
) -> tuple[str, JavaObject, JavaObject]:
    path = f"{parent.rstrip('/')}/concordex-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _entry_from_status(status: JavaObject) -> FileEntry:
    path = status.getPath().toString()
    return FileEntry(
        path.rpartition("/")[2], path, status.getLen(), status.getModificationTime()
    )


def _is_visible(entry: FileEntry) -> bool:
    return not entry.name.startswith((".", "_"))
