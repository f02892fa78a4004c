"""Helpers for small control files (markers, manifests, training state) on any Hadoop file system.

Paths are resolved through the session's Hadoop configuration, as in Spark's own readers.
"""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Folders created by this process. Only these may be deleted.
_own_folders: set[str] = set()


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on any machine."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def count_entries(spark: SparkSession, folder: str, glob: str = "[^._]*") -> int:
    """Count entries matching ``glob`` (non-hidden by default) without fetching each name."""
    fs, pattern = _resolve(spark, f"{folder}/{glob}")
    return len(fs.globStatus(pattern))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Create a folder that this run may later delete. Return ``False`` if it already exists."""
    fs, hadoop_path = _resolve(spark, folder)
    if fs.exists(hadoop_path):
        return False
    fs.mkdirs(hadoop_path)
    _own_folders.add(folder)
    return True


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Raise if it already exists."""
    if not create_owned_folder(spark, folder):
        raise FileExistsError(folder)
    fs, hadoop_path = _resolve(spark, folder)
    fs.deleteOnExit(hadoop_path)


def remove_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if this run created it, and return whether it was deleted."""
    if folder not in _own_folders:
        return False
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _own_folders.remove(folder)
    return True


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically by renaming a temporary file. Raise if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def read_json(spark: SparkSession, path: str) -> Any:
    """Return the value stored in a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new JSON file atomically. Raise if it already exists."""
    publish_bytes(spark, path, json.dumps(value).encode())


def ensure_run_settings(
    spark: SparkSession, folder: str, settings: dict[str, Any]
) -> None:
    """Save a new run's settings in its folder, or verify that they match when resuming."""
    path = f"{folder}/_settings.json"
    if not exists(spark, path):
        write_json_atomic(spark, path, settings)
    elif (saved_settings := read_json(spark, path)) != json.loads(json.dumps(settings)):
        raise ValueError(f"{folder} holds a run with other settings: {saved_settings}")
