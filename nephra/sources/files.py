"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


def _resolve_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass local checksum sidecar files, which would make a hand-edited JSON file unreadable.
    return (fs.getRawFileSystem() if fs.getScheme() == "file" else fs), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _resolve_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return ``[path]`` for a file, or the paths of the non-hidden entries for a directory."""
    fs, hadoop_path = _resolve_filesystem_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        return [path]
    return [f"{path}/{name}" for name in children(spark, path)]


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a plain or compressed text file, including its line ending, without a full scan."""
    fs, hadoop_path = _resolve_filesystem_and_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    buffer = b""
    with closing(
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    ) as stream:
        while len(buffer.splitlines()) < 2 and (chunk := stream.readNBytes(4096)):
            buffer += chunk
    return b"".join(buffer.splitlines(keepends=True)[:1]).decode("utf-8-sig")


def create_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and register it for deletion when the application exits. Fail if it already exists."""
    fs, hadoop_path = _resolve_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def write_json(
    spark: SparkSession, path: str, content: dict[str, Any], indent: int | None = 2
) -> None:
    fs, hadoop_path = _resolve_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content, indent=indent).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Parse a JSON file. Return None if it is missing or malformed, for example after an interrupted write."""
    fs, hadoop_path = _resolve_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def mark_complete(spark: SparkSession, folder: str, **metadata: Any) -> None:
    """Write a completion marker inside ``folder``. Overwriting the directory also removes the marker."""
    write_json(spark, f"{folder}/{_FINISHED}", {"finished": True, **metadata})


def mark_incomplete(spark: SparkSession, folder: str) -> None:
    """Invalidate the completion marker before rewriting ``folder``, since directory overwrites are not atomic."""
    if exists(spark, f"{folder}/{_FINISHED}"):
        write_json(spark, f"{folder}/{_FINISHED}", {"finished": False})


def read_completion_marker(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return the marker written by :func:`mark_complete`, or None if ``folder`` is missing or partially written."""
    marker = read_json(spark, f"{folder}/{_FINISHED}")
    return marker if marker and marker["finished"] else None


def _state_file_path(path: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.state"


@contextmanager
def rewriting(spark: SparkSession, paths: Iterable[str]) -> Iterator[None]:
    """Mark tables as incomplete until the ``with`` block succeeds, so none is valid before all are written.

    The state files are stored next to the tables so that overwriting a table does not delete them.
    """
    state_paths = [_state_file_path(path) for path in paths]
    for state_path in state_paths:
        write_json(spark, state_path, {"finished": False})
    yield
    for state_path in state_paths:
        write_json(spark, state_path, {"finished": True})


def is_partially_written(spark: SparkSession, path: str) -> bool:
    """Return whether a :func:`rewriting` block for ``path`` has started but not completed."""
    state_path = _state_file_path(path)
    return exists(spark, state_path) and read_json(spark, state_path) != {
        "finished": True
    }
