"""File utilities built on the Hadoop FileSystem API, for local disk, HDFS and object stores."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_owned_temp_dirs: set[str] = set()


class FileEntry(NamedTuple):
    """A file's modification time in epoch milliseconds, path, and size in bytes."""

    modified: int
    location: str
    length: int


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_files_recursive(spark: SparkSession, location: str) -> Iterator[FileEntry]:
    """Yield every file at or under ``location``, including empty and hidden ones that Spark skips."""
    fs, path = _resolve_hadoop_path(spark, location)
    pending = fs.globStatus(path)
    if pending is None:
        raise FileNotFoundError(f"nothing lies at {location}")
    pending = list(pending)
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(fs.listStatus(status.getPath()))
        else:
            yield FileEntry(
                status.getModificationTime(), str(status.getPath()), status.getLen()
            )


def escape_glob(file: str) -> str:
    """Escape glob metacharacters in ``file`` so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)


def copy_file(spark: SparkSession, file: str, target: str) -> str:
    """Copy ``file`` to ``target``, which must not exist, and return its fully qualified path."""
    (src_fs, src_path), (dst_fs, dst_path) = _resolve_hadoop_path(
        spark, file
    ), _resolve_hadoop_path(spark, target)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(src_fs, src_path, dst_fs, dst_path, False, False, dst_fs.getConf())
    return str(dst_fs.makeQualified(dst_path))


def find_first_data_file(spark: SparkSession, location: str) -> str:
    """Return the first non-empty, non-hidden file found at or under ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    data_file = _find_first_file(fs, fs.globStatus(path) or [])
    if data_file is None:
        raise FileNotFoundError(f"no data files at {location}")
    return data_file


def _find_first_file(fs: JavaObject, statuses: Any) -> str | None:
    for status in statuses:
        path = status.getPath()
        if path.getName().startswith(("_", ".")):
            continue
        if status.isDirectory():
            if data_file := _find_first_file(fs, fs.listStatus(path)):
                return data_file
        elif status.getLen():
            return path.toString()
    return None


def read_leading_bytes(spark: SparkSession, file: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` does not exist or contains only Spark output files.

    Spark's overwrite mode empties the target directory, so this guards against a mistyped path.
    """
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return
    _, output_glob = _resolve_hadoop_path(
        spark, f"{folder}/{{part-*,_SUCCESS,_temporary,.*.crc}}"
    )
    if len(fs.globStatus(output_glob) or []) != len(fs.listStatus(path)):
        raise FileExistsError(f"{folder} holds something other than a written table")


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique directory in ``parent``. Only that directory is deleted on JVM exit."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _owned_temp_dirs.add(folder)
    return folder


def remove_temp_subdir(spark: SparkSession, folder: str) -> None:
    """Delete a direct child of a directory that ``create_temp_dir`` created in this process."""
    parent, _, name = folder.rpartition("/")
    if parent not in _owned_temp_dirs or not name.strip("."):
        raise PermissionError(f"{folder} was not made by this run")
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def write_json(spark: SparkSession, file: str, document: dict[str, Any]) -> None:
    """Write a small JSON object, overwriting any existing file."""
    content = json.dumps(document, indent=2, default=str).encode()
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, file: str) -> dict[str, Any] | None:
    """Read a small JSON object. Return ``None`` if the file is missing or partially written."""
    fs, path = _resolve_hadoop_path(spark, file)
    if not fs.exists(path):
        return None
    try:
        return json.loads(
            read_leading_bytes(spark, file, fs.getFileStatus(path).getLen())
        )
    except json.JSONDecodeError:
        return None


def read_latest_json(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return the last valid JSON object in ``folder``, ordered by file name."""
    documents = (
        read_json(spark, f"{folder}/{name}")
        for name in reversed(list_dir(spark, folder))
    )
    return next(filter(None, documents), None)
