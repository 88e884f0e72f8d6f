"""Path and small text file helpers for any Hadoop-compatible file system. None of them delete data."""

import hashlib
import re
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def stamp(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the file's path, size and modification time."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return hashlib.sha256(
        f"{path} {status.getLen()} {status.getModificationTime()}".encode()
    ).hexdigest()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def count_glob_matches(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the paths in ``directory`` that match the glob ``pattern``."""
    return len(_glob(spark, directory, pattern))


def matches(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``directory``, that match the glob ``pattern``."""
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in _glob(spark, directory, pattern))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def _glob(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", directory)
    fs, hadoop_path = _resolve_path(spark, f"{escaped_dir}/{pattern}")
    return fs.globStatus(hadoop_path) or ()
