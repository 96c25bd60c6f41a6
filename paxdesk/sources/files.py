"""File utilities for any file system that Spark can access: local, HDFS or an object store."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input path does not exist: {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match a glob pattern, in ascending order."""
    fs, hadoop_path = _resolve(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, with a scheme and no relative components."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_json(spark: SparkSession, path: str) -> dict | list:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, document: dict | list) -> None:
    """Write a small JSON document."""
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def create_json(spark: SparkSession, path: str, document: dict) -> None:
    """Create a JSON document atomically; raise ``FileExistsError`` if ``path`` already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer has already created {path}")


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
