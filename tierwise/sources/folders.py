"""File and directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 8


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def directory_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths matching a glob `pattern`, relative to `directory`; empty if the directory does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    if not (
        matches := spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.globStatus(hadoop_path)
        )
    ):
        return []
    # Fetching a joined string takes one JVM call, whereas iterating over the list would take several per entry.
    paths = (
        spark._jvm.scala.collection.mutable.ArraySeq.make(matches)
        .mkString("\n")
        .split("\n")
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create the directory `path` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_files(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Move each file to its target path on the same file system, creating parent directories as needed."""
    if not (moves := list(moves)):
        return
    to_path, (fs, _) = spark._jvm.org.apache.hadoop.fs.Path, _resolve_hadoop_path(
        spark, moves[0][0]
    )

    def move(source: str, target: str) -> None:
        destination = to_path(target)
        if not (
            fs.mkdirs(destination.getParent())
            and fs.rename(to_path(source), destination)
        ):
            raise OSError(f"could not move {source} to {target}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move, *zip(*moves)))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


class ManagedDirectory:
    """A new, uniquely named directory under `parent`. Each instance can delete only its own directory."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self._path = f"{parent}/{purpose}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory path."""
        return self._path

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether `path` equals or is under `directory`, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(directory))


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
